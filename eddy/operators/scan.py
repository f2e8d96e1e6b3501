"""Prefix scans per key that stay parallel when one key is hot.

A running aggregate ``agg(x) over (partition by key order by seq)`` places a
key's rows in one task; a key holding a third of the table then stalls the
job. Here the scan runs in two levels over ordered blocks (see
``ordering.with_blocks``):

1. inside each (key, block) pair, a windowed running aggregate;
2. per (key, block), the block total, and from it the carry: the aggregate of
   all earlier blocks of the key (a window over a table with at most one row
   per key and block);
3. the carry joined back on (key, block) and combined with the local value.

Every task is bounded by the block size, whatever the key distribution. Only
associative aggregates qualify: ``sum``, ``max`` and ``min``; ``max``/``min``
over structs give arg-max, first-row and last-row scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Carry:
    """One total per key, handed from one batch of rows to the next.

    ``earlier`` holds what the batches before left, ``later`` what a scan of
    this batch leaves: null-safe key columns (see ``null_safe_keys``) and one
    column per running aggregate.
    """

    earlier: DataFrame | None = None
    later: DataFrame | None = None


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def _default_for(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.IntegralType, T.FractionalType, T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.TimestampType):
        return F.lit(0).cast("timestamp")
    raise TypeError(f"unsupported key type {dtype}")


def null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable keys by (is-null flag, value-or-default) column pairs.

    Grouping treats null as one key, but an equi-join drops nulls. The pair
    keeps null as its own group and gives joins and windows the same hash
    partitioning, so the join after a window needs no extra shuffle.
    """
    names: list[str] = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        flag, value = f"_eddy_k{i}_null", f"_eddy_k{i}_val"
        df = df.withColumn(flag, F.col(k).isNull()).withColumn(
            value, F.coalesce(F.col(k), _default_for(dtype))
        )
        names += [flag, value]
    return df, names


def keyed_running(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[tuple[str, str, Column]],
    *,
    order: Sequence[str] = ("seq",),
    block_col: str = "block",
    carry: Carry | None = None,
) -> DataFrame:
    """Add running aggregates per key in ``order``, inclusive of the current row.

    ``aggs`` holds ``(output column, kind, input expression)`` with kind
    ``sum``, ``max`` or ``min``. ``df`` must carry ``block_col`` from
    ``with_blocks``/``with_sequence``; ``order`` must be unique per row.
    With no keys the scan is global: the carry table has one row per block
    and is broadcast. With ``carry`` the aggregates go on from earlier batches:
    a key's earlier total counts as its block before the first.
    """
    work, kcols = null_safe_keys(df, keys)
    part = [*kcols, block_col]
    for name, _, expr in aggs:
        work = work.withColumn(f"_eddy_in_{name}", expr)
    w_local = (
        Window.partitionBy(*part)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = work.select(
        "*",
        *[_AGG[kind](f"_eddy_in_{name}").over(w_local).alias(f"_eddy_loc_{name}") for name, kind, _ in aggs],
    )
    summary = work.groupBy(*part).agg(
        *[_AGG[kind](f"_eddy_in_{name}").alias(f"_eddy_blk_{name}") for name, kind, _ in aggs]
    )
    if carry is not None:
        if carry.earlier is not None:
            before = [F.col(name).alias(f"_eddy_blk_{name}") for name, _, _ in aggs]
            first = F.lit(-1).cast("int").alias(block_col)
            summary = summary.unionByName(carry.earlier.select(*kcols, first, *before))
        carry.later = summary.groupBy(*kcols).agg(*[_AGG[kind](f"_eddy_blk_{name}").alias(name) for name, kind, _ in aggs])
    w_carry = Window.orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    if kcols:
        w_carry = w_carry.partitionBy(*kcols)
    carries = summary.select(
        *part,
        *[_AGG[kind](f"_eddy_blk_{name}").over(w_carry).alias(f"_eddy_car_{name}") for name, kind, _ in aggs],
    )
    if not kcols:
        carries = F.broadcast(carries)
    out = local.join(carries, on=part, how="inner")
    for name, kind, _ in aggs:
        out = out.withColumn(name, _combine(kind, F.col(f"_eddy_car_{name}"), F.col(f"_eddy_loc_{name}")))
    drop = [*kcols] + [f"_eddy_{p}_{name}" for name, _, _ in aggs for p in ("in", "loc", "car")]
    return out.drop(*drop)


def keyed_previous(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], *, out: str = "previous",
    order_col: str = "seq", block_col: str = "block",
) -> DataFrame:
    """Add the struct ``out``: ``fields`` of the key's row before this one, null at its first row.

    Works in blocks like ``keyed_running``: a key's first row in a block looks
    at the key's last row in an earlier one.
    """
    work, kcols = null_safe_keys(df, keys)
    part = [*kcols, block_col]
    row = F.struct(order_col, *fields)
    local = work.withColumn("_eddy_before", F.lag(row).over(Window.partitionBy(*part).orderBy(order_col)))
    last = work.groupBy(*part).agg(F.max(row).alias("_eddy_last"))
    carry = last.select(
        *part, F.lag("_eddy_last").over(Window.partitionBy(*kcols).orderBy(block_col)).alias("_eddy_carry")
    )
    return (
        local.join(carry, part)
        .withColumn(out, F.coalesce("_eddy_before", "_eddy_carry"))
        .drop(*kcols, "_eddy_before", "_eddy_carry")
    )
