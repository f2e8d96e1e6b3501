"""Exact largest inner products by a search of two cover trees at once.

Queries and data lie in one tree, whose nodes are balls: a node's centre and
covering radius hold all vectors below it, and the centres of its children lie
apart by more than half its radius. A pair of nodes, queries on one side and
data on the other, is skipped when no inner product across them can reach the
worst kth score that a query of the first node has already found.

The upper tree is fitted to a sample and places every vector. Vectors are cut
in tree order into slices, which are its lower nodes. Spark joins the pairs of
nodes level by level and sends the queries of a slice only to slices that may
hold better matches; there a task searches the slice's own subtree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.texts import col, table
from eddy.llm.whole_vectors import LONG, best_per_key, inner_products, likely_best, matrix, rows_by_key, whole_vectors
from eddy.session import stored

SAMPLE = 4096  # vectors to which the upper tree is fitted, about
SLICE = 8192  # vectors in a slice, about; never more than twice as many
LEAF = 256  # a node with fewer vectors is not divided
TRIES = 16  # centres tried for the children of a node
PRODUCTS = 1_000_000  # inner products held at a time
FAN = 8  # nodes below one node of the levels above the slices
TOGETHER = 64  # slices whose queries visit another slice in one task


@dataclass
class Node:
    """A ball around ``centre`` with the vectors ``own`` that no child holds."""

    centre: np.ndarray
    radius: float
    own: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(rows: np.ndarray) -> Node:
    """A cover tree of the rows of a matrix, by numbers of rows.

    Balls that would hold only a few vectors are left out; their vectors stay with the parent.
    """
    return _node(rows, np.arange(len(rows)), 0)


def _node(rows: np.ndarray, members: np.ndarray, centre: int) -> Node:
    away = np.linalg.norm(rows[members] - rows[centre], axis=1)
    node = Node(rows[centre], float(away.max()), members)
    if len(members) <= LEAF or not node.radius:
        return node
    for step in range(TRIES):
        if not len(node.own):
            break
        near = centre if not step else node.own[step * len(node.own) // TRIES]
        inside = np.linalg.norm(rows[node.own] - rows[near], axis=1) <= node.radius / 2
        if LEAF // 8 <= inside.sum():
            node.children.append(_node(rows, node.own[inside], near))
            node.own = node.own[~inside]
    return node


def _place(node: Node, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number, in tree order, of the node that it belongs to, and its distance from the centre."""
    place, away, number = np.zeros(len(rows), np.int64), np.zeros(len(rows)), 0

    def descend(node: Node, members: np.ndarray) -> None:
        nonlocal number
        number += 1
        place[members] = number
        away[members] = np.linalg.norm(rows[members] - node.centre, axis=1)
        if node.children:
            gaps = np.array([np.linalg.norm(rows[members] - c.centre, axis=1) for c in node.children])
            near = gaps.argmin(axis=0)
            inside = gaps.min(axis=0) <= np.array([c.radius for c in node.children])[near]
        for k, child in enumerate(node.children):
            descend(child, members[inside & (near == k)])

    descend(node, np.arange(len(rows)))
    return place, away


class Search:
    """The subtree of one slice, searched by groups of queries."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        self.ids, self.rows, self.k, self.tree = ids, rows, k, cover_tree(rows)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries (by number), ids and scores of their ``k`` best matches that score ``least`` or more."""
        norms = np.linalg.norm(queries, axis=1)
        found = np.zeros((3, 0), np.int64)
        worst = np.full(len(queries), least, np.int64)
        waiting = [self.tree]
        while waiting:
            node = waiting.pop()
            reach = queries @ node.centre + node.radius * norms
            able = np.flatnonzero(_rounded_up(reach) >= worst)
            if not len(able):
                continue
            waiting += sorted(node.children, key=lambda child: float(queries[able].sum(axis=0) @ child.centre))
            step = max(1, PRODUCTS // len(able))
            for at in range(0, len(node.own), step):
                own = node.own[at : at + step]
                scores = inner_products(queries[able], self.rows[own])
                scores[query_ids[able][:, None] == self.ids[own]] = LONG.min
                i, j = likely_best(scores, worst[able], self.k)
                found = np.concatenate([found, [able[i], self.ids[own][j], scores[i, j]]], axis=1)
                found = found[:, best_per_key(*found, self.k)]
                full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == self.k)
                ends = np.searchsorted(found[0], full, "right") - 1
                worst[full] = np.maximum(worst[full], found[2][ends])
        return tuple(found)


def _rounded_up(bound):
    """An upper bound with room for rounding errors."""
    return bound + np.abs(bound) * 1e-9 + 1


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    *,
    k: int = 5,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` best matches.

    The score is the inner product of the two vectors after each component x
    became floor(scale * x). Candidates are all rows but the query's own (all
    are returned if there are fewer than ``k``); ties go to smaller ids.
    ``is_query`` marks the rows to search for. Rows whose vector is null or
    holds null or non-finite components take no part. Ids are unique longs and
    vectors of one length; other columns are not read.
    """
    rows = stored(whole_vectors(vectors, id_col, vector_col, scale, query=F.coalesce(is_query, F.lit(False))))
    slices = _in_slices(rows)
    nodes = stored(slices.mapInArrow(_first_matches(k), _NODE))
    matches = nodes.select(F.explode("found").alias("m")).select("m.*")
    pairs = _near_nodes(nodes)
    if pairs is not None:
        matches = matches.unionByName(_search_pairs(slices, pairs, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        matches.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def _in_slices(rows: DataFrame) -> DataFrame:
    """All rows with the number of their ``slice``; slices are stretches of tree order, each in one partition."""
    size = rows.count()
    sampled = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.lit(min(1.0, SAMPLE / max(size, 1)) * 1_000_003)
    sample = [bytes(r.vector) for r in rows.where(sampled).select("vector").limit(2 * SAMPLE).collect()]
    tree = rows.sparkSession.sparkContext.broadcast(cover_tree(matrix(sample)) if sample else None)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = matrix(batch.column("vector").to_pylist())
                where = _place(tree.value, values) if tree.value else (np.zeros(len(values), np.int64), np.zeros(len(values)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *map(pa.array, where)], names=[*batch.schema.names, "place", "away"]
                )

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            slices = first + (seen + np.arange(batch.num_rows)) // (2 * SLICE)
            seen += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(slices)], names=[*batch.schema.names, "slice"])

    columns = "id long, query boolean, vector binary"
    placed = rows.select("id", "query", "vector").mapInArrow(place, f"{columns}, place long, away double")
    ordered = placed.repartitionByRange(max(1, math.ceil(size / SLICE)), "place", "away", "id")
    ordered = ordered.sortWithinPartitions("place", "away", "id").select("id", "query", "vector")
    return stored(ordered.mapInArrow(number, f"{columns}, slice long"))


_BALLS = "data_centre binary, data_radius double, query_centre binary, query_radius double, worst long"
_NODE = f"slice long, {_BALLS}, found array<struct<query_id: long, id: long, score: long>>"


def _ball(rows: np.ndarray) -> tuple[bytes, float]:
    centre = rows.mean(axis=0)
    return centre.astype("<f8").tobytes(), float(np.linalg.norm(rows - centre, axis=1).max())


def _first_matches(k: int):
    """For each slice its balls, and the best matches that its queries find in the slice itself."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (number,), rows in rows_by_key(batches, "slice"):
            ids, values = rows["id"].to_numpy(), matrix(rows["vector"].to_pylist())
            asked = np.flatnonzero(rows["query"].to_numpy())
            row = dict(zip(("data_centre", "data_radius"), _ball(values)), slice=number, found=[])
            if len(asked):
                own, other, score = Search(ids, values, k).best(ids[asked], values[asked], LONG.min)
                row["found"] = [
                    {"query_id": q, "id": i, "score": s}
                    for q, i, s in zip(ids[asked][own].tolist(), other.tolist(), score.tolist())
                ]
                full = len(own) == k * len(asked)  # else a query may still take any match
                row |= dict(zip(("query_centre", "query_radius"), _ball(values[asked])))
                row["worst"] = int(score.min()) if full else LONG.min
            yield pa.RecordBatch.from_pylist([row], schema=_NODE_ARROW)

    return search


_NODE_ARROW = pa.schema(
    [
        ("slice", pa.int64()),
        ("data_centre", pa.binary()),
        ("data_radius", pa.float64()),
        ("query_centre", pa.binary()),
        ("query_radius", pa.float64()),
        ("worst", pa.int64()),
        ("found", pa.list_(pa.struct([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]))),
    ]
)


def _around(nodes: pd.DataFrame) -> pd.DataFrame:
    """One ball around those of a few nodes, for the queries and for the data."""
    row = {"place": nodes["place"].iloc[0] // FAN, "worst": nodes["worst"].min()}
    for side in ("data", "query"):
        held = nodes[nodes[f"{side}_centre"].notna()]
        row[f"{side}_centre"] = row[f"{side}_radius"] = None
        if len(held):
            centres = matrix(held[f"{side}_centre"].tolist())
            middle = centres.mean(axis=0)
            row[f"{side}_centre"] = middle.astype("<f8").tobytes()
            row[f"{side}_radius"] = float((np.linalg.norm(centres - middle, axis=1) + held[f"{side}_radius"]).max())
    return pd.DataFrame([row]).astype({"worst": "Int64"})


def _may_match(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs of nodes across which a query may find a better match than its worst."""
    for pairs in batches:
        if len(pairs):
            centre, other = matrix(pairs["query_centre"].tolist()), matrix(pairs["data_centre"].tolist())
            radius, reach = pairs["query_radius"].to_numpy(), pairs["data_radius"].to_numpy()
            bound = (centre * other).sum(axis=1) + radius * reach
            bound += radius * np.linalg.norm(other, axis=1) + reach * np.linalg.norm(centre, axis=1)
            pairs = pairs[_rounded_up(bound) >= pairs["worst"].to_numpy()]
        yield pairs[["a", "b"]]


def _near_nodes(nodes: DataFrame) -> DataFrame | None:
    """Pairs of slices, ``queries`` and ``data``, that have to be searched; None if there is only one slice."""
    order = Window.orderBy("slice")  # one row per slice
    placed = stored(nodes.drop("found").withColumn("place", F.row_number().over(order) - 1))
    levels, size = [placed.drop("slice")], placed.count()
    if size < 2:
        return None
    while size > 1:
        above = levels[-1].groupBy(F.expr(f"place div {FAN}")).applyInPandas(_around, f"place long, {_BALLS}")
        levels.append(stored(above))
        size = math.ceil(size / FAN)
    pairs = levels.pop().select(F.col("place").alias("a"), F.col("place").alias("b"))
    for level in reversed(levels):
        above = F.expr(f"place div {FAN}")
        asking = level.where("query_centre IS NOT NULL").select(
            above.alias("up_a"), F.col("place").alias("to_a"), "query_centre", "query_radius", "worst"
        )
        asked = level.select(above.alias("up_b"), F.col("place").alias("to_b"), "data_centre", "data_radius")
        below = pairs.join(asking, F.col("a") == F.col("up_a")).join(asked, F.col("b") == F.col("up_b"))
        below = below.drop("a", "b").withColumnsRenamed({"to_a": "a", "to_b": "b"})
        pairs = stored(below.mapInPandas(_may_match, "a long, b long"))
    numbers = placed.select("place", "slice", "worst")
    return (
        pairs.where("a != b")
        .join(numbers.toDF("a", "queries", "worst"), "a")
        .join(numbers.drop("worst").toDF("b", "data"), "b")
        .select("queries", "data", "worst", F.expr(f"a div {TOGETHER}").alias("part"))
    )


def _search_pairs(slices: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Matches that queries find in other slices than their own."""
    pairs = stored(pairs)
    data = slices.join(pairs.select("data", "part").distinct(), F.col("slice") == F.col("data"))
    data = data.select("data", "part", F.lit(None).cast("long").alias("group"), F.lit(None).cast("long").alias("worst"), "id", "vector")
    asking = slices.where("query").join(pairs, F.col("slice") == F.col("queries"))
    asking = asking.select("data", "part", F.col("slice").alias("group"), "worst", "id", "vector")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for (_, _, group), rows in rows_by_key(batches, "data", "part", "group"):
            ids, values = rows["id"].to_numpy(), matrix(rows["vector"].to_pylist())
            if group is None:
                tree = Search(ids, values, k)
            else:
                own, other, score = tree.best(ids, values, rows["worst"][0].as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own]), pa.array(other), pa.array(score)], names=["query_id", "id", "score"]
                )

    return (
        data.unionByName(asking)
        .repartition("data", "part")
        .sortWithinPartitions("data", "part", F.asc_nulls_first("group"))
        .mapInArrow(search, "query_id long, id long, score long")
    )


def embedding_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest-scoring other embeddings for every fiftieth one."""
    vectors = table(spark, base_dir, "embeddings")
    found = top_inner_products(vectors, col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
