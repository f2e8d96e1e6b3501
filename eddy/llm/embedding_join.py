"""Pairs of embeddings above a cosine, by a join in epsilon grid order.

Unit vectors are turned onto their principal axes and laid on a grid whose
cells are as wide as the largest distance of a linked pair. Sorted by cell, the
table is cut into blocks. A pair of sequence intervals whose bounding boxes lie
farther apart than that distance holds no links and is skipped; others are
divided further until blocks are left, which are compared in full.

Equal vectors are compared once, and a comparison returns counts per vector
and a spanning forest of its links, so dense groups stay linear in size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eddy.llm.components import connected_components, merge_links
from eddy.llm.texts import col, table
from eddy.llm.vectors import distinct_vectors, packed_vectors, unit_rows
from eddy.session import stored

BLOCK = 2048  # vectors in a block
AXES = 8  # leading principal axes with a grid
FAN = 8  # intervals that make up the next larger one


def linked_embeddings(
    embeddings: DataFrame,
    *,
    least_cosine: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``least_cosine``; ``component_id`` is the smallest id reachable over links;
    ``kept`` marks the vector with that id. Vectors that are null, zero or hold
    null or non-finite components link with nothing. Ids are unique longs and
    vectors of one length; other columns are not read.
    """
    packed = stored(packed_vectors(embeddings, id_col, vector_col))
    distinct = distinct_vectors(packed)
    found = stored(_compare_blocks(_blocks(distinct, least_cosine), least_cosine))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "near"))
    nodes = (
        distinct.join(links, "node", "left")
        .join(groups, "node", "left")
        .select(
            "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    known = packed.join(nodes, "vector").select("id", "n_links", "component_id")
    every = embeddings.select(col(id_col).cast("long").alias("id"))
    component = F.coalesce("component_id", "id")
    return every.join(known, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def _principal_axes(distinct: DataFrame) -> np.ndarray:
    """The principal axes of all unit vectors as columns, the leading ones first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                rows = unit_rows(batch.column(0).to_pylist())
                total = total + rows.T @ rows
        if not isinstance(total, float):
            cells = total.ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "total"]
            )

    sums = distinct.select("vector").mapInArrow(count, "cell long, total double")
    cells = sorted(sums.groupBy("cell").agg(F.sum("total")).collect())  # the square of the length
    size = math.isqrt(len(cells))
    return np.linalg.eigh(np.array([t for _, t in cells]).reshape(size, size))[1][:, ::-1]


def _blocks(distinct: DataFrame, least_cosine: float) -> DataFrame:
    """Blocks in grid order: packed columns, and the box ``low0``, ``high0``, ... on the leading axes."""
    width = math.sqrt(2 - 2 * least_cosine)
    axes = distinct.sparkSession.sparkContext.broadcast(_principal_axes(distinct)[:, :AXES])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                turned = unit_rows(batch.column(2).to_pylist()) @ axes.value
                cells = np.floor(turned / width).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))],
                    names=["node", "copies", "vector", "cell"],
                )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        waiting = pa.table({"node": pa.array([], pa.int64()), "copies": pa.array([], pa.int64()), "vector": pa.array([], pa.binary())})
        for batch in [*batches, None]:
            if batch is not None:
                waiting = pa.concat_tables([waiting, pa.Table.from_batches([batch])])
            while len(waiting) >= BLOCK or (batch is None and len(waiting)):
                own, waiting = waiting.slice(0, BLOCK), waiting.slice(BLOCK)
                node, copies, vector = (c.to_pylist() for c in own.columns)
                turned = unit_rows(vector) @ axes.value
                row = {
                    "part": part,
                    "number": number,
                    "node": np.array(node, "<i8").tobytes(),
                    "copies": np.array(copies, "<i8").tobytes(),
                    "vector": b"".join(vector),
                }
                for axis in range(turned.shape[1]):
                    row[f"low{axis}"] = float(turned[:, axis].min())
                    row[f"high{axis}"] = float(turned[:, axis].max())
                number += 1
                yield pa.RecordBatch.from_pylist([row], schema=arrow)

    placed = distinct.select("node", "copies", "vector").mapInArrow(
        place, "node long, copies long, vector binary, cell array<int>"
    )
    sides = [f"{side}{axis}" for axis in range(axes.value.shape[1]) for side in ("low", "high")]
    schema = StructType.fromDDL(
        ", ".join(
            ["part int, number int, node binary, copies binary, vector binary"]
            + [f"{side} double" for side in sides]
        )
    )
    arrow = to_arrow_schema(schema)
    parts = max(1, math.ceil(distinct.count() / (4 * BLOCK)))
    return stored(
        placed.repartitionByRange(parts, "cell", "node")
        .sortWithinPartitions("cell", "node")
        .select("node", "copies", "vector")
        .mapInArrow(pack, schema)
    ).withColumnRenamed("vector", "vectors")


def _near_blocks(boxes: DataFrame, least_cosine: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of blocks whose boxes are near enough for links.

    ``boxes`` has one row per block, numbered along the sequence by ``place``.
    """
    sides = [c for c in boxes.columns if c != "place"]
    levels, size = [boxes], boxes.count()
    while size > 1:
        merged = [(F.min if s.startswith("low") else F.max)(s).alias(s) for s in sides]
        above = levels[-1].groupBy(F.expr(f"place div {FAN}").alias("place")).agg(*merged)
        levels.append(above)
        size = math.ceil(size / FAN)
    gaps = [
        F.greatest(
            F.lit(0.0),
            F.col(f"a.{low}") - F.col(f"b.high{low[3:]}"),
            F.col(f"b.{low}") - F.col(f"a.high{low[3:]}"),
        )
        for low in sides
        if low.startswith("low")
    ]
    near = sum((gap * gap for gap in gaps), F.lit(0.0)) <= 2 - 2 * least_cosine + 1e-9
    pairs = levels.pop().select(F.col("place").alias("a"), F.col("place").alias("b"))
    for level in reversed(levels):
        inner = level.withColumn("above", F.expr(f"place div {FAN}"))
        pairs = stored(
            pairs.join(inner.alias("a"), F.col("a") == F.col("a.above"))
            .join(inner.alias("b"), F.col("b") == F.col("b.above"))
            .where((F.col("a.place") <= F.col("b.place")) & near)
            .select(F.col("a.place").alias("a"), F.col("b.place").alias("b"))
        )
    return pairs


def _compare_blocks(blocks: DataFrame, least_cosine: float) -> DataFrame:
    """``node``, its number of ``links`` in one pair of blocks, and ``near``, the smallest node of its group there."""
    in_order = Window.orderBy("part", "number")  # one row per block
    places = stored(blocks.select("part", "number", (F.row_number().over(in_order) - 1).alias("place")))
    blocks = blocks.join(places, ["part", "number"])
    boxes = stored(blocks.select("place", *[c for c in blocks.columns if c.startswith(("low", "high"))]))
    packed = blocks.select("place", "node", "copies", "vectors")
    pairs = (
        _near_blocks(boxes, least_cosine)
        .join(packed.toDF("a", "node_a", "copies_a", "vectors_a"), "a")
        .join(packed.toDF("b", "node_b", "copies_b", "vectors_b"), "b")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _links(batch.slice(row, 1).to_pylist()[0], least_cosine)

    return pairs.mapInArrow(compare, "node long, links long, near long")


def _links(pair: dict, least_cosine: float) -> pa.RecordBatch:
    """Compare all vectors of two blocks, or of one with itself."""
    same = pair["a"] == pair["b"]
    node, copies = (
        [np.frombuffer(pair[f"{name}_{side}"], "<i8") for side in "ab"] for name in ("node", "copies")
    )
    left, right = (
        unit_rows([v[k : k + len(v) // n] for k in range(0, len(v), len(v) // n)])
        for v, n in ((pair["vectors_a"], len(node[0])), (pair["vectors_b"], len(node[1])))
    )
    count = [np.zeros(len(n), np.int64) for n in node]
    shift = 0 if same else len(left)
    smallest = np.arange(shift + len(right))
    for at in range(0, len(left), 256):
        i, j = np.nonzero(left[at : at + 256] @ right.T >= least_cosine)
        i += at
        if same:
            i, j = i[i != j], j[i != j]
        count[0] += np.bincount(i, copies[1][j], len(left)).astype(np.int64)
        if not same:
            count[1] += np.bincount(j, copies[0][i], len(right)).astype(np.int64)
        merge_links(smallest, i, j + shift)
    nodes = node[0] if same else np.concatenate(node)
    links = count[0] if same else np.concatenate(count)
    linked = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes[linked]), pa.array(links[linked]), pa.array(nodes[smallest[linked]])],
        names=["node", "links", "near"],
    )


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding at a cosine of 0.9 or more."""
    return linked_embeddings(table(spark, base_dir, "embeddings"))
