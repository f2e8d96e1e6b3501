"""Global order without a single-task window.

``Window.orderBy(...)`` with no partition moves every row into one task. The
operators here range-partition the table into balanced blocks instead, number
rows inside each block, and add each block's offset from a table with one row
per block. The result is a dense 1-based position (``seq``) and the block
number, which later prefix scans reuse as their unit of parallel work.

The range partitioner draws its bounds from a sample, so two evaluations of
the same range shuffle can disagree about block edges. The partitioned rows
are therefore written once as a reliable checkpoint (in the session's
checkpoint directory) and everything is derived from that copy. This
also cuts the lineage: a lost executor re-reads the checkpoint, not the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.session import blocks_for, stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def in_blocks(
    df: DataFrame, order: Sequence[str | Column], *, block_col: str = "block", num_blocks: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``order`` and record each row's block number.

    Blocks are ordered: every row of block ``b`` precedes every row of block
    ``b + 1``. The range partitioner samples the keys, so blocks stay even
    when time or ids are skewed. Store the result, or what is made from it row
    by row, before it is read twice, as each evaluation draws its own bounds.
    """
    ranged = df.repartitionByRange(num_blocks or blocks_for(df), *_cols(order))
    return ranged.withColumn(block_col, F.spark_partition_id())


def with_blocks(df: DataFrame, order: Sequence[str | Column], *, num_blocks: int | None = None) -> DataFrame:
    """``df`` in ordered blocks, stored."""
    return stored(in_blocks(df, order, num_blocks=num_blocks))


def with_sequence(
    df: DataFrame,
    order: Sequence[str | Column],
    *,
    seq_col: str = "seq",
    block_col: str = "block",
    num_blocks: int | None = None,
    tiebreak: str | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``seq``, the dense 1-based position of each row in ``order``.

    Rows that tie on ``order`` are numbered consecutively in an arbitrary
    order, which is only safe when such rows are identical (copies). The plan
    has one range shuffle of the data plus an aggregate of one row per block;
    the offsets table is broadcast, and its size is the block count. ``keep``
    names the columns to carry; others are neither shuffled nor stored.
    """
    n = num_blocks or blocks_for(df)
    keys = _cols(order) + ([F.col(tiebreak)] if tiebreak else [])
    rowid = "_eddy_rowid"
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(rowid, F.monotonically_increasing_id())
        .withColumn(block_col, F.shiftright(F.col(rowid), _ROW_BITS).cast("int"))
    )
    if keep is not None:
        ranged = ranged.select(*keep, rowid, block_col)
    elif tiebreak:
        ranged = ranged.drop(tiebreak)
    ranged = stored(ranged)
    sizes = ranged.groupBy(block_col).agg(F.count(F.lit(1)).alias("_eddy_size"))
    offsets = sizes.select(
        block_col,
        (F.sum("_eddy_size").over(Window.orderBy(block_col)) - F.col("_eddy_size")).alias(
            "_eddy_offset"
        ),
    )
    out = ranged.join(F.broadcast(offsets), block_col).withColumn(
        seq_col,
        F.col("_eddy_offset") + F.col(rowid).bitwiseAND(F.lit(_ROW_MASK)) + F.lit(1),
    )
    return out.drop(rowid, "_eddy_offset")
