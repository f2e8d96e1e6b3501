"""Hard negatives for contrastive training, from lists that clusters of anchors share.

Anchors are clustered by direction. A candidate's inner product with any anchor
of a cluster is at most the product of their lengths times the cosine of the
smallest angle possible between them: the candidate's angle to the cluster's
centre less the cluster's widest. A task sorts its candidates by this bound
once for a cluster, and all the cluster's anchors walk that list together. An
anchor leaves as soon as the next bound is below the worst score that it still
has to beat, which proves that the rest of the list cannot matter.

The table is dealt out in slices, and anchors visit every slice in blocks. A
first walk finds each anchor's positives, a second one the negatives whose
scores lie in the band below each positive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.texts import col
from eddy.llm.whole_vectors import LONG, best_per_key, inner_products, likely_best, matrix, rows_by_key, whole_vectors
from eddy.session import stored

CLUSTERS = 16  # clusters of anchors
SAMPLE = 4096  # anchors to which the clusters are fitted, about
SLICE = 8192  # candidates in a task, about
BLOCK = 16384  # anchors that visit a slice in one task, about
TOGETHER = 1024  # anchors that walk a list at the same time
STEP = 512  # candidates that they pass at a time

Products = tuple[np.ndarray, np.ndarray, np.ndarray]  # keys, ids and scores


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Each anchor's positives with the hardest negatives below each of them.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Scores are inner products with
    the anchor after each component x became floor(scale * x); higher ones come
    first, ties go to smaller ids. Positives are an anchor's best other rows of
    its label, negatives the best rows of other labels that score between
    ``band`` percent of the positive. Fewer are returned where there are fewer,
    and nothing for a positive without such negatives.

    Rows with a null label, a null vector, or a null or non-finite component
    take no part. Ids are unique longs, labels whole numbers and vectors of one
    length; other columns are not read.
    """
    label = col(label_col).cast("long")
    rows = stored(
        whole_vectors(
            vectors.where(label.isNotNull()), id_col, vector_col, scale,
            label=label, anchor=F.coalesce(is_anchor, F.lit(False)),
        )
    )
    size, asked = rows.count(), rows.where("anchor").count()
    slices, blocks = max(1, math.ceil(size / SLICE)), max(1, math.ceil(asked / BLOCK))
    anchors = _clustered(rows.where("anchor"), asked)

    def walk(asking: DataFrame, visit: Callable) -> DataFrame:
        return _visits(rows, asking, slices, blocks).mapInArrow(visit, "anchor long, goal int, id long, score long")

    none = F.array().cast("array<long>")
    same = walk(anchors.withColumn("goals", none), _visitor(positives, same_label=True))
    chosen = stored(_first(same, positives).drop("goal", "rank"))
    share = [F.col("score").cast("decimal(20,0)") * percent / 100 for percent in band]
    # A positive that scores below zero has an empty band.
    limits = chosen.select(
        F.col("anchor").alias("id"),
        F.struct(
            F.col("id").alias("positive"),
            "score",
            F.ceil(share[0]).cast("long").alias("least"),
            F.floor(share[1]).cast("long").alias("most"),
        ).alias("goal"),
    )
    goals = stored(limits.groupBy("id").agg(F.sort_array(F.collect_list("goal")).alias("goal")))
    flat = F.flatten(F.transform("goal", lambda g: F.array(g["least"], g["most"])))
    other = walk(anchors.join(goals.select("id", flat.alias("goals")), "id"), _visitor(negatives, same_label=False))
    best = _first(other, negatives).select(
        F.col("anchor"), "goal", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    named = goals.select(F.col("id").alias("anchor"), F.posexplode("goal").alias("goal", "positive"))
    return best.join(named, ["anchor", "goal"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive.positive").alias("positive_id"),
        "rank",
        "negative_id",
        F.col("positive.score").alias("positive_score"),
        "negative_score",
    )


def _first(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _directions(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; zero rows stay zero."""
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def _centres(rows: np.ndarray) -> np.ndarray:
    """Directions of the clusters of some anchors, by spherical k-means from evenly spaced ones."""
    units = _directions(rows)
    centres = units[np.linspace(0, len(units) - 1, min(CLUSTERS, len(units))).astype(int)]
    for _ in range(8):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.any(sums, axis=1, keepdims=True), _directions(sums), centres)
    return centres


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _clustered(anchors: DataFrame, size: int) -> DataFrame:
    """Anchors with their ``cluster``, its ``centre`` and its widest angle ``wide``, stored."""
    sampled = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.lit(min(1.0, SAMPLE / max(size, 1)) * 1_000_003)
    sample = [bytes(r.vector) for r in anchors.where(sampled).select("vector").limit(2 * SAMPLE).collect()]
    centres = _centres(matrix(sample)) if sample else None

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, angle = np.zeros(batch.num_rows, np.int32), np.full(batch.num_rows, np.pi)
                packed = [b""] * batch.num_rows
                if centres is not None:
                    cosine = _directions(matrix(batch.column("vector").to_pylist())) @ centres.T
                    cluster, angle = cosine.argmax(axis=1).astype(np.int32), _angle(cosine.max(axis=1))
                    packed = [centres[c].astype("<f8").tobytes() for c in cluster]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cluster), pa.array(packed, pa.binary()), pa.array(angle)],
                    names=["id", "label", "vector", "cluster", "centre", "angle"],
                )

    placed = stored(
        anchors.select("id", "label", "vector").mapInArrow(
            nearest, "id long, label long, vector binary, cluster int, centre binary, angle double"
        )
    )
    wide = placed.groupBy("cluster").agg(F.max("angle").alias("wide"))  # one row per cluster
    return placed.drop("angle").join(F.broadcast(wide), "cluster")


def _visits(rows: DataFrame, anchors: DataFrame, slices: int, blocks: int) -> DataFrame:
    """Slices of all rows, each followed by the anchors of one block, ordered by cluster."""
    dealt = F.pmod(F.xxhash64("id"), F.lit(slices))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    empty = {name: F.lit(None).cast(kind) for name, kind in (("cluster", "int"), ("centre", "binary"), ("wide", "double"), ("goals", "array<long>"))}
    data = rows.select(dealt.alias("slice"), every(blocks).alias("block"), "id", "label", "vector", *[v.alias(n) for n, v in empty.items()])
    asking = anchors.select(every(slices).alias("slice"), block.alias("block"), "id", "label", "vector", *empty)
    return (
        data.unionByName(asking)
        .repartition(slices * blocks, "slice", "block")
        .sortWithinPartitions("slice", "block", F.asc_nulls_first("cluster"))
    )


def _visitor(k: int, same_label: bool):
    """Walks of all anchors over the lists of the slices that they visit."""

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for (_, _, cluster), rows in rows_by_key(batches, "slice", "block", "cluster"):
            ids, labels, values = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"].to_pylist())
            if cluster is None:
                held = ids, labels, values, np.linalg.norm(values, axis=1), _directions(values)
                continue
            other_ids, other_labels, others, norms, units = held
            apart = _angle(units @ np.frombuffer(rows["centre"][0].as_py(), "<f8")) - rows["wide"][0].as_py()
            bounds = norms * np.cos(np.clip(apart - 1e-7, 0, np.pi))
            order = np.argsort(-bounds, kind="stable")
            shared = other_ids[order], other_labels[order], others[order], bounds[order]
            for at in range(0, len(ids), TOGETHER):
                own = slice(at, at + TOGETHER)
                goals = rows["goals"].slice(at, TOGETHER).to_pylist()
                for goal, (anchor, found, score) in _walk(shared, ids[own], labels[own], values[own], goals, k, same_label):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[own][anchor]), pa.array(np.full(len(anchor), goal, np.int32)), pa.array(found), pa.array(score)],
                        names=["anchor", "goal", "id", "score"],
                    )

    return visit


def _walk(
    shared: tuple, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, goals: list[list[int]], k: int, same_label: bool
) -> Iterable[tuple[int, Products]]:
    """The ``k`` best candidates per goal of each anchor, from a list sorted by falling bound.

    A goal is the least and the greatest score that count; without goals an
    anchor has one that takes any score.
    """
    other_ids, other_labels, others, bounds = shared
    width = max(1, max(map(len, goals)) // 2)
    least, most = np.full((2, width, len(ids)), LONG.max)  # goals that an anchor lacks take nothing
    most[:] = LONG.min
    for anchor, pairs in enumerate(goals):
        pairs = pairs or [LONG.min, LONG.max]
        least[: len(pairs) // 2, anchor], most[: len(pairs) // 2, anchor] = pairs[::2], pairs[1::2]
    found = [np.zeros((3, 0), np.int64) for _ in range(width)]
    norms = np.linalg.norm(anchors, axis=1)
    for at in range(0, len(bounds), STEP):
        reach = norms * bounds[at]
        able = np.flatnonzero(reach + np.abs(reach) * 1e-6 + 1 >= least.min(axis=0))
        if not len(able):
            break
        step = slice(at, at + STEP)
        scores = inner_products(anchors[able], others[step])
        alike = labels[able][:, None] == other_labels[step]
        usable = alike & (ids[able][:, None] != other_ids[step]) if same_label else ~alike
        for goal in range(width):
            fits = usable & (scores <= most[goal, able][:, None])
            i, j = likely_best(np.where(fits, scores, LONG.min), least[goal, able], k)
            if len(i):
                every = np.concatenate([found[goal], [able[i], other_ids[step][j], scores[i, j]]], axis=1)
                found[goal] = every = every[:, best_per_key(*every, k)]
                full = np.flatnonzero(np.bincount(every[0], minlength=len(ids)) == k)
                worst = every[2][np.searchsorted(every[0], full, "right") - 1]
                least[goal, full] = np.maximum(least[goal, full], worst)
    return enumerate(map(tuple, found))
