"""Ingest jobs: raw click files into a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.operators.ingest import distinct_clicks, new_clicks, quarantined_clicks, valid_clicks
from eddy.session import fresh_dir, stored
from eddy.sources.tables import CLICK_COLUMNS, CLICK_LOG_SCHEMA, read_click_log, table_path

# Clean table: valid clicks, one row per click_id.
CLEAN_CLICKS_SQL = """SELECT DISTINCT click_id, user_name, url, event_ms, arrived_at, source_shard
FROM click_log WHERE user_name IS NOT NULL AND event_ms IS NOT NULL"""

# Quarantine: invalid clicks, one row per click_id, with the first failing check.
QUARANTINED_CLICKS_SQL = """SELECT DISTINCT click_id,
  CASE WHEN user_name IS NULL THEN 'null_user' ELSE 'null_event_time' END AS reason, user_name, url, event_ms
FROM click_log WHERE user_name IS NULL OR event_ms IS NULL"""


def ingest_clicks(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Load raw click files into ``out_dir/clean`` and ``out_dir/quarantine``.

    Reads with the declared schema, sets invalid rows aside with a reason,
    drops repeated deliveries and overwrites both tables, so a rerun on the
    same input gives the same tables. Returns the clean table.
    """
    raw = read_click_log(spark, raw_path)
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    quarantined_clicks(raw).write.mode("overwrite").parquet(quarantine_path)
    distinct_clicks(valid_clicks(raw)).write.mode("overwrite").parquet(clean_path)
    return spark.read.schema(CLICK_LOG_SCHEMA).parquet(clean_path)


def click_log_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean click table built from the raw click log."""
    out = out_dir or fresh_dir(spark, "click_log_ingest")
    return ingest_clicks(spark, table_path(base_dir, "click_log"), out).select(*CLICK_COLUMNS)


def click_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid clicks, each once, with the reason (null_user or null_event_time)."""
    return quarantined_clicks(read_click_log(spark, table_path(base_dir, "click_log")))


def merge_clicks(spark: SparkSession, table_path_: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of clicks into the clean table at ``table_path_`` by click_id.

    Valid clicks not yet in the table are appended once; clicks already there
    stay unchanged, so merging the same batch again appends nothing. Returns
    the table after the merge.
    """
    table = spark.read.schema(CLICK_LOG_SCHEMA).parquet(table_path_)
    fresh = new_clicks(valid_clicks(batch), table).select(*CLICK_COLUMNS)
    # The anti-join reads the table being appended to, so store the new rows first.
    staged = stored(fresh)
    staged.write.mode("append").parquet(table_path_)
    return spark.read.schema(CLICK_LOG_SCHEMA).parquet(table_path_)
