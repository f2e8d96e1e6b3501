"""One-pass sketches with bounded memory: heavy hitters, quantiles, distinct counts.

Quantiles and distinct counts use Spark's own mergeable sketches
(``percentile_approx`` and ``hll_sketch_agg``).
Heavy hitters use Misra-Gries summaries: each task folds its Arrow batches
into at most ``k`` counters, summaries are added key-wise, and the merged
summary is reduced by its (k+1)-th largest counter. Every estimate is then
at most the true count and at least the true count less N/(k+1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.session import ship_library, stored


def _misra_gries_batches(col: str, k: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            values = pdf[col]
            total += len(values)
            summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        keys = list(summary.index) + [None]  # the null key carries the task's row count
        yield pd.DataFrame({col: pd.Series(keys, dtype=object), "_cnt": list(summary.values) + [total]})

    return fold


def heavy_hitters(df: DataFrame, col: str, *, support: float, error: float, out: str = "est_n") -> DataFrame:
    """Values whose share of the non-null rows may reach ``support``, with estimated counts.

    Guarantees, with N the number of non-null values: every value with count
    >= support*N is reported; none with count < (support-error)*N is; each
    estimate lies in [count - error*N, count]. Memory per task is bounded by
    k = ceil(1/error) counters plus one Arrow batch. Task summaries are added
    key-wise (each underestimates by at most its rows/(k+1), so the sum by at
    most N/(k+1)); the merged table has at most k rows per task and is
    stored once, since it is read twice.
    """
    ship_library(df.sparkSession)
    k = math.ceil(1.0 / error)
    values = df.select(col).where(F.col(col).isNotNull())
    schema = f"`{col}` {values.schema[col].dataType.simpleString()}, _cnt long"
    partial = values.mapInPandas(_misra_gries_batches(col, k), schema)
    merged = stored(partial.groupBy(col).agg(F.sum("_cnt").alias(out)))
    total_row = merged.where(F.col(col).isNull()).select(out).first()
    total = int(total_row[0]) if total_row else 0
    return merged.where(F.col(col).isNotNull() & (F.col(out) >= F.lit((support - error) * total)))


def approx_quantiles(value: Column, probabilities: list[float], *, accuracy: int = 10_000) -> Column:
    """Array of quantile estimates with rank error at most 1/accuracy of the rows."""
    return F.percentile_approx(value, probabilities, accuracy)


def approx_distinct(value: Column, *, log_size: int = 14) -> Column:
    """HyperLogLog estimate of the distinct non-null values, within about 1 % for 2^14 buckets.

    The sketch of a group starts small and grows with its values. It takes
    hashes, as it would pass over empty strings.
    """
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(log_size)))
