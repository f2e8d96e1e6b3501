"""Rolling keyed aggregates: one output row per input row, in arrival order.

These restate a keyed stream's running ``sum``, ``max``, ``maxBy`` and
``reduce`` as batch operators over a table that carries a unique order column
(``seq``) and a block column (see ``ordering.with_sequence``). All of them run
as two-level prefix scans (``scan.keyed_running``), so a hot key is spread
over many tasks. Given a ``carry``, they continue from earlier batches of a
stream and leave their totals for the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.scan import Carry, keyed_running


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    *,
    out: str = "n",
    order: Sequence[str] = ("seq",),
    block_col: str = "block",
    carry: Carry | None = None,
) -> DataFrame:
    """Number of rows of the row's key up to and including it (1, 2, 3, ...)."""
    return keyed_running(
        df, keys, [(out, "sum", F.lit(1).cast("long"))], order=order, block_col=block_col, carry=carry
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    out: str,
    order: Sequence[str] = ("seq",),
    block_col: str = "block",
    carry: Carry | None = None,
) -> DataFrame:
    """Running total of ``value`` per key; nulls add nothing."""
    return keyed_running(
        df, keys, [(out, "sum", F.coalesce(F.col(value), F.lit(0)))], order=order, block_col=block_col, carry=carry
    )


def rolling_max_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    field: str,
    first_cols: Sequence[str],
    *,
    order_col: str = "seq",
    block_col: str = "block",
    carry: Carry | None = None,
) -> DataFrame:
    """Per key: the key's first row with ``field`` replaced by its running maximum.

    ``first_cols`` take the values of the key's first row in order, whatever
    later rows hold, so the output row need not match any input row. Nulls
    in ``field`` are skipped; the maximum stays null until a value is seen.
    """
    first = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in first_cols])
    res = keyed_running(
        df,
        keys,
        [("_eddy_max", "max", F.col(field)), ("_eddy_first", "min", first)],
        order=[order_col],
        block_col=block_col,
        carry=carry,
    )
    for c in first_cols:
        res = res.withColumn(c, F.col(f"_eddy_first.{c}"))
    return res.withColumn(field, F.col("_eddy_max")).drop("_eddy_max", "_eddy_first")


def rolling_max_by(
    df: DataFrame,
    keys: Sequence[str],
    field: str,
    row_cols: Sequence[str],
    *,
    order_col: str = "seq",
    block_col: str = "block",
    carry: Carry | None = None,
) -> DataFrame:
    """Per key: the whole row with the largest ``field`` so far; earlier rows win ties.

    ``row_cols`` (and ``field`` itself) take the held row's values. The held
    row starts as the key's first row. A later row replaces it only
    if its value is non-null and strictly greater; a null held value ranks
    below any value. Ranking rows by (has value, value, -order) makes this a
    running maximum, which is associative and so scans in parallel.
    """
    dtype = df.schema[field].dataType
    row_cols = list(row_cols) + ([field] if field not in row_cols else [])
    rank = F.struct(
        F.col(field).isNotNull().alias("_has"),
        F.coalesce(F.col(field), F.lit(0).cast(dtype)).alias("_v"),
        (-F.col(order_col)).alias("_o"),
        F.struct(*[F.col(c) for c in row_cols]).alias("_row"),
    )
    res = keyed_running(df, keys, [("_eddy_best", "max", rank)], order=[order_col], block_col=block_col, carry=carry)
    for c in row_cols:
        res = res.withColumn(c, F.col(f"_eddy_best._row.{c}"))
    return res.drop("_eddy_best")


def running_leader(
    updates: DataFrame,
    key_col: str,
    *,
    count_col: str = "n",
    order_col: str = "seq",
    block_col: str = "block",
    carry: Carry | None = None,
) -> DataFrame:
    """Global running leader over a stream of per-key count updates.

    The fold "keep the leader unless its count is strictly greater than the
    new update's" equals a running maximum of (count, order): ties go to the
    later update. Returns order_col, key_col and count_col of the leader.
    """
    best = F.struct(
        F.col(count_col).alias("n"), F.col(order_col).alias("o"), F.col(key_col).alias("k")
    )
    res = keyed_running(updates, [], [("_eddy_lead", "max", best)], order=[order_col], block_col=block_col, carry=carry)
    return res.select(
        order_col, F.col("_eddy_lead.k").alias(key_col), F.col("_eddy_lead.n").alias(count_col)
    )


def final_leader(df: DataFrame, key_col: str, order_cols: Sequence[str], *, count_col: str = "n") -> DataFrame:
    """The key with the most rows; ties go to the key whose last row comes latest.

    This is the last value of ``running_leader`` without numbering rows: a
    grouped count with the last order key per key, then one global maximum.
    Both steps aggregate partially before any shuffle.
    """
    per_key = df.groupBy(key_col).agg(
        F.count(F.lit(1)).alias(count_col),
        F.max(F.struct(*[F.col(c) for c in order_cols])).alias("_eddy_last"),
    )
    best = per_key.agg(
        F.max(F.struct(F.col(count_col), F.col("_eddy_last"), F.col(key_col).alias("_k"))).alias("_b")
    )
    return best.select(F.col("_b._k").alias(key_col), F.col(f"_b.{count_col}").alias(count_col))


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    *,
    order_col: str = "seq",
    block_col: str = "block",
    end_col: str = "end_seq",
    carry: Carry | None = None,
) -> DataFrame:
    """Count windows of ``size`` rows per key with unit weights.

    Rows numbered 1, 2, ... per key form window k from row size*(k-1)+1 to
    size*k. Only complete windows emit; the remainder never does. Output:
    keys, window_no, n (= size, the sum of unit weights), end_col (order of
    the window's last row).
    """
    counted = running_count(df, keys, out="_eddy_n", order=[order_col], block_col=block_col, carry=carry)
    return counted.where(F.col("_eddy_n") % size == 0).select(
        *keys,
        (F.col("_eddy_n") / size).cast("long").alias("window_no"),
        F.lit(size).cast("long").alias("n"),
        F.col(order_col).alias(end_col),
    )
