"""Embedding vectors as packed bytes, one row per distinct vector."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.texts import col
from eddy.session import ship_library, stored


def packed_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (packed 64-bit floats) of the rows that have a direction.

    Left out are vectors that are null, empty, zero or hold null or non-finite components.
    """
    ship_library(df.sparkSession)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for key, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                if values.is_valid and not values.values.null_count:
                    row = values.values.to_numpy(zero_copy_only=False).astype("<f8") + 0.0
                    if np.isfinite(row).all() and row.any():
                        ids.append(key)
                        packed.append(row.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], names=["id", "vector"]
            )

    return df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).cast("array<double>").alias("vector")
    ).mapInArrow(pack, "id long, vector binary")


def distinct_vectors(packed: DataFrame) -> DataFrame:
    """Each distinct vector once: ``node`` (its smallest id), ``copies`` and ``vector``, stored."""
    return stored(
        packed.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )


def unit_rows(packed: Iterable[bytes]) -> np.ndarray:
    """Packed vectors as rows of length one."""
    rows = np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
