"""Event-time and arrival-time windows, watermarks and window aggregates.

Windows are epoch-aligned ``[start, start + size)`` intervals, as Spark's
``window`` computes them. Sliding windows assign each row to size/slide
windows; aggregation runs partially on each task before the shuffle, so a
hot key costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_time(epoch_ms: Column) -> Column:
    """Epoch milliseconds as a timestamp (UTC instant); null stays null."""
    return F.timestamp_millis(epoch_ms)


def with_event_time(
    df: DataFrame, epoch_ms_col: str, *, time_col: str = "event_time", out_of_order: str | None = "2 seconds"
) -> DataFrame:
    """Assign event time from a millisecond column and declare a bounded watermark.

    On a stream the watermark bounds state and drops late rows from event-time
    windows; on a table it has no effect, so batch results count every row.
    """
    out = df.withColumn(time_col, event_time(F.col(epoch_ms_col)))
    if out_of_order:
        out = out.withWatermark(time_col, out_of_order)
    return out


def window_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: str,
    slide: str | None = None,
    *,
    out: str = "n",
) -> DataFrame:
    """Rows per key and window: keys, window_start, window_end, ``out``."""
    win = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    return (
        df.groupBy(*keys, win.alias("_w"))
        .agg(F.count(F.lit(1)).alias(out))
        .select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), out)
    )


def window_first_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: str,
    order: Sequence[str],
    fields: Sequence[str],
    *,
    out: str = "n",
) -> DataFrame:
    """Per key and tumbling window: the first row in ``order`` and the row count."""
    first = F.min_by(F.struct(*[F.col(c) for c in fields]), F.struct(*[F.col(c) for c in order]))
    return (
        df.groupBy(*keys, F.window(F.col(time_col), size).alias("_w"))
        .agg(first.alias("_first"), F.count(F.lit(1)).alias(out))
        .select(*keys, F.col("_w.start").alias("window_start"), *[F.col(f"_first.{c}").alias(c) for c in fields], out)
    )


def top_key_per_window(counts: DataFrame, key: str, *, count_col: str = "n") -> DataFrame:
    """For each window_start, a key with the largest count (any one of tied keys)."""
    best = F.max(F.struct(F.col(count_col), F.col(key).alias("_k")))
    return counts.groupBy("window_start").agg(best.alias("_b")).select(
        "window_start", F.col("_b._k").alias(key), F.col(f"_b.{count_col}").alias(count_col)
    )
