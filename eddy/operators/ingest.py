"""Cleaning raw click deliveries: validation, quarantine, de-duplication, merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_NULL_USER = "null_user"
REASON_NULL_EVENT_TIME = "null_event_time"


def invalid_reason(df: DataFrame) -> Column:
    """Why a click is unusable, or null when it is valid."""
    return (
        F.when(F.col("user_name").isNull(), F.lit(REASON_NULL_USER))
        .when(F.col("event_ms").isNull(), F.lit(REASON_NULL_EVENT_TIME))
        .otherwise(F.lit(None).cast("string"))
    )


def valid_clicks(df: DataFrame) -> DataFrame:
    """Clicks with both a user and an event time; everything else is kept as sent."""
    return df.where(F.col("user_name").isNotNull() & F.col("event_ms").isNotNull())


def quarantined_clicks(df: DataFrame) -> DataFrame:
    """Invalid clicks, one per click_id: click_id, reason, user_name, url, event_ms."""
    bad = df.select("click_id", invalid_reason(df).alias("reason"), "user_name", "url", "event_ms")
    return distinct_clicks(bad.where(F.col("reason").isNotNull()))


def distinct_clicks(df: DataFrame) -> DataFrame:
    """One row per click_id; copies of a delivery are equal in every column.

    De-duplication is an aggregate with a map-side partial step, so even a
    click delivered millions of times costs one row per task in the shuffle.
    """
    return df.distinct()


def new_clicks(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Clicks of ``batch`` whose click_id the table does not hold yet, once each.

    Ids rise with time, so of a large table only the files within the batch's
    range of ids are read.
    """
    low, high = batch.agg(F.min("click_id"), F.max("click_id")).first()
    known = table.where(F.col("click_id").between(low, high)).select("click_id")
    return distinct_clicks(batch).join(known, "click_id", "left_anti")
