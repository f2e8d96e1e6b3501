"""Word counts: final totals, per-file totals and running counts per word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.rolling import running_count
from eddy.operators.scan import Carry


def word_totals(words: DataFrame, keys: Sequence[str] = ("word",), *, out: str = "n") -> DataFrame:
    """Occurrences per key; partial counts are combined before the shuffle."""
    return words.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def running_word_count(
    words: DataFrame,
    order: Sequence[str],
    *,
    word_col: str = "word",
    block_col: str = "block",
    out: str = "n",
    carry: Carry | None = None,
) -> DataFrame:
    """For every token, its word's count so far in ``order`` (a unique order)."""
    return running_count(words, [word_col], out=out, order=order, block_col=block_col, carry=carry)


def word_count_windows(
    words: DataFrame,
    size: int,
    order: Sequence[str],
    *,
    word_col: str = "word",
    block_col: str = "block",
    carry: Carry | None = None,
) -> DataFrame:
    """Count windows of ``size`` occurrences per word; remainders never emit.

    Returns word, window_no, n and the ``order`` columns of the window's last
    occurrence.
    """
    counted = running_count(words, [word_col], out="_eddy_n", order=order, block_col=block_col, carry=carry)
    return counted.where(F.col("_eddy_n") % size == 0).select(
        word_col,
        (F.col("_eddy_n") / size).cast("long").alias("window_no"),
        F.lit(size).cast("long").alias("n"),
        *order,
    )
