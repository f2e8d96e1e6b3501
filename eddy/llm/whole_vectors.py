"""Embeddings rounded down to whole numbers, with exact inner products."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from eddy.llm.texts import col
from eddy.session import ship_library

LONG = np.iinfo(np.int64)


def whole_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: float, **beside: Column
) -> DataFrame:
    """``id``, ``vector`` and the columns ``beside`` of the rows whose vector has only finite components.

    ``vector`` packs floor(scale * x) of each component x as 64-bit floats,
    which hold such numbers exactly. Null vectors, and those with a component
    that is null or not finite (also after scaling), are left out.
    """
    ship_library(df.sparkSession)
    rows = df.select(
        col(id_col).cast("long").alias("id"),
        *[value.alias(name) for name, value in beside.items()],
        col(vector_col).cast("array<double>").alias("vector"),
    )
    schema = rows.select("*", F.lit(b"").alias("packed")).drop("vector").schema
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            kept, packed = [], []
            for k, values in enumerate(batch.column(batch.num_columns - 1)):
                if values.is_valid and not values.values.null_count:
                    with np.errstate(over="ignore", invalid="ignore"):
                        row = np.floor(scale * values.values.to_numpy(zero_copy_only=False).astype("<f8"))
                    if np.isfinite(row).all():
                        kept.append(k)
                        packed.append(row.tobytes())
            columns = [c.take(pa.array(kept, pa.int64())) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary())], names=arrow.names)

    return rows.mapInArrow(pack, schema).withColumnRenamed("packed", "vector")


def matrix(packed: Sequence[bytes]) -> np.ndarray:
    """Packed vectors as the rows of a matrix."""
    return np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``left`` with all of ``right``, exact; beyond a long, its limit."""
    largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0)
    if largest * left.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(left) @ whole(right).T, LONG.min, LONG.max).astype(np.int64)


def best_per_key(key: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each key's ``k`` highest scores, in that order by key; ties go to smaller ids."""
    order = np.lexsort((ids, ~score, key))
    sorted_key = key[order]
    first = np.searchsorted(sorted_key, sorted_key, "left")
    return order[np.arange(len(order)) - first < k]


def likely_best(scores: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the scores that can be among their row's ``k`` best and reach ``least``."""
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    return np.nonzero((scores >= least[:, None]) & (scores > LONG.min))


def rows_by_key(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, pa.Table]]:
    """Consecutive rows that are equal in ``keys``, as one table each."""
    waiting, current = [], None
    for batch in batches:
        values = list(zip(*[batch.column(key).to_pylist() for key in keys]))
        start = 0
        for at in range(1, len(values) + 1):
            if at == len(values) or values[at] != values[start]:
                if waiting and values[start] != current:
                    yield current, pa.Table.from_batches(waiting)
                    waiting = []
                current = values[start]
                waiting.append(batch.slice(start, at - start))
                start = at
    if waiting:
        yield current, pa.Table.from_batches(waiting)
