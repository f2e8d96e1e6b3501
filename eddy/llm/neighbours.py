"""Approximate nearest neighbours by cosine, over a graph built by NN-descent.

Every vector keeps a list of near ones. The lists start from vectors that fall
on the same side of random planes, and improve in rounds: a join brings each
vector's neighbours, forward and backward, together, and these are compared
with each other, since neighbours of neighbours are likely neighbours. Rounds
end when few lists change. A query then starts at some vectors and moves over
the graph, always expanding the best ones found that it has not expanded yet,
until no better ones turn up.

The graph works on 32-bit unit vectors; all that a query remembers is ranked by
the exact cosine of the original vectors. Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.texts import table
from eddy.llm.vectors import distinct_vectors, packed_vectors, unit_rows
from eddy.session import default_parallelism, stored

NEIGHBOURS = 20  # kept for each vector
TREES = 8  # random orders that the first lists come from
WINDOW = 2048  # vectors compared with each other in such an order
PLANES = 24
OFFERS = 6  # of each comparison to each vector that took part
SETTLED = 0.05  # rounds end when a smaller share of the lists' entries is new
ROUNDS = 12
CROWD = 10_000  # links to one vector that a single task may gather
SIDE_BY_SIDE = 12  # neighbours' vectors in one row, which keeps a batch of rows small
BEAM = 300  # best vectors a query remembers, and expands


Groups = Iterator[tuple[int, pa.Table]]


def _groups(batches: Iterable[pa.RecordBatch]) -> Groups:
    """Rows sorted by their first column, as one table per value."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if batch.num_rows:
            key = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])).tolist()
            rows = pa.Table.from_batches([batch])
            for a, b in zip(starts, [*starts[1:], len(key)]):
                if waiting and waiting[0].column(0)[0].as_py() != key[a]:
                    yield waiting[0].column(0)[0].as_py(), pa.concat_tables(waiting)
                    waiting = []
                waiting.append(rows.slice(a, b - a))
    if waiting:
        yield waiting[0].column(0)[0].as_py(), pa.concat_tables(waiting)


def _grouped(
    df: DataFrame, key: str, work: Callable[[int, pa.Table], dict | None], schema: str, spread: Sequence[Column] = ()
) -> DataFrame:
    """Run ``work`` on the rows of each value of the long column ``key``; one row or none comes back.

    With ``spread``, each value's rows are dealt out by these columns too, and every part is worked on by itself.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        rows = []
        for value, group in _groups(batches):
            rows += work(value, group)
            if len(rows) >= 2000:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    rest = [c for c in df.columns if c != key]
    return df.select(key, *rest).repartition(key, *spread).sortWithinPartitions(key).mapInArrow(run, schema)


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(v for v in column.to_pylist() if v), kind)


def _unit(packed: list[bytes]) -> np.ndarray:
    """Packed 32-bit rows at length one, in 64 bits, so that near copies keep their order."""
    rows = np.frombuffer(b"".join(packed), "<f4").reshape(len(packed), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _offers(node: np.ndarray, similar: np.ndarray, most: int) -> list[dict]:
    """For each vector of a square of similarities, its best others."""
    np.fill_diagonal(similar, -2)
    most = min(most, len(node) - 1)
    if most < 1:
        return []
    best = np.argpartition(-similar, most - 1, axis=1)[:, :most]
    near, score = node[best], np.take_along_axis(similar, best, 1).astype("<f8")
    return [
        {"node": int(n), "near": a.tobytes(), "score": s.tobytes()} for n, a, s in zip(node, near, score)
    ]


OFFERED = "node long, near binary, score binary"


def _first_offers(unit: DataFrame, seed: int = 0) -> DataFrame:
    """Near vectors within windows of random orders: sorted by the sides of random planes.

    Near copies are on the same sides; they are sorted by the distance from one plane.
    """

    def place(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _unit(batch.column(1).to_pylist())
                for tree in range(TREES):
                    planes = np.random.default_rng([seed, tree]).normal(size=(rows.shape[1], PLANES))
                    beyond = rows @ planes
                    side = (beyond > 0) @ (1 << np.arange(PLANES, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(side + (tree << PLANES)), pa.array(beyond[:, 0]), *batch.columns],
                        names=["place", "along", "node", "unit"],
                    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        tree, node, unit = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for batch in [*batches, None]:
            if batch is not None:
                tree = np.append(tree, batch.column(0).to_numpy() >> PLANES)
                node = np.append(node, batch.column(2).to_numpy())
                unit += batch.column(3).to_pylist()
            while len(node):
                # A window ends with its order, as the next one has the same vectors again.
                size = min(WINDOW, int(np.searchsorted(tree, tree[0], "right")))
                if size == len(node) and size < WINDOW and batch is not None:
                    break
                rows = _unit(unit[:size])
                if found := _offers(node[:size], rows @ rows.T, NEIGHBOURS):
                    yield pa.RecordBatch.from_pylist(found)
                tree, node, unit = tree[size:], node[size:], unit[size:]

    placed = unit.select("node", "unit").mapInArrow(place, "place long, along double, node long, unit binary")
    parts = max(1, unit.count() * TREES // (4 * WINDOW))
    return (
        placed.repartitionByRange(parts, "place", "along", "node")
        .sortWithinPartitions("place", "along", "node")
        .mapInArrow(compare, OFFERED)
    )


def _merged(offers: DataFrame, parts: int = 1) -> DataFrame:
    """The best offers to each vector: ``near`` and ``score``, best first, and how many are ``new``.

    With several ``parts``, each vector's offers are dealt out to these and merged within them.
    """

    def best(node: int, group: pa.Table) -> list[dict]:
        near, score = _joined(group["near"], "<i8"), _joined(group["score"], "<f8")
        order = np.lexsort((near, -score))
        near, score = near[order], score[order]
        first = np.sort(np.unique(near, return_index=True)[1])[:NEIGHBOURS]
        old = _joined(group["near"].filter(group["old"]), "<i8")
        new = int((~np.isin(near[first], old)).sum())
        return [{"node": node, "near": near[first].tobytes(), "score": score[first].tobytes(), "new": new}]

    spread = [F.pmod(F.xxhash64("near", "score"), F.lit(parts))] if parts > 1 else []
    return _grouped(offers, "node", best, f"{OFFERED}, new long", spread)


def neighbour_graph(unit: DataFrame) -> DataFrame:
    """``node``, ``near`` (packed ids, best first) and ``score`` for every vector but a lone one.

    ``unit`` has ``node`` and ``unit``, the vector at length one in packed 32-bit floats.
    """
    graph = stored(_merged(_first_offers(unit).withColumn("old", F.lit(False))))
    for _ in range(ROUNDS):

        def compare(_: int, group: pa.Table) -> list[dict]:
            if len(group) > 2 * NEIGHBOURS:  # a hub looks at its own list and a spread of the rest
                group = group.sort_by([("backward", "ascending"), ("rank", "ascending")])
                group = group.slice(0, 2 * NEIGHBOURS)
            node, where = np.unique(group["other"].to_numpy(), return_index=True)
            vectors = group["unit"].to_pylist()
            rows = _unit([vectors[k] for k in where])
            return _offers(node, rows @ rows.T, OFFERS)

        met = links(graph, 2 * NEIGHBOURS).join(unit.withColumnRenamed("node", "other"), "other")
        offers = _grouped(met, "node", compare, OFFERED)
        # A vector gets offers from all that link to it, which can be a large share of the table.
        if (parts := crowding(graph)) > 1:
            offers = _merged(offers.withColumn("old", F.lit(False)), parts).select("node", "near", "score")
        lists = graph.select("node", "near", "score")
        graph = stored(
            _merged(offers.withColumn("old", F.lit(False)).union(lists.withColumn("old", F.lit(True))))
        )
        new, rows = graph.agg(F.sum("new"), F.count("*")).first()
        if not rows or new < SETTLED * rows * NEIGHBOURS:
            break
    return graph


def _forward(graph: DataFrame) -> DataFrame:
    """The graph's lists as one row per link: ``node`` and ``other``."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            near = batch.column(1).to_pylist()
            node = np.repeat(batch.column(0).to_numpy(), [len(n) // 8 for n in near])
            yield pa.RecordBatch.from_arrays(
                [pa.array(node), pa.array(np.frombuffer(b"".join(near), "<i8"))], names=["node", "other"]
            )

    return graph.select("node", "near").mapInArrow(unpack, "node long, other long")


def crowding(graph: DataFrame) -> int:
    """In how many parts the links to the vector with most of them fit into tasks."""
    most = _forward(graph).groupBy("other").count().agg(F.max("count")).first()[0] or 0
    return 1 + most // CROWD


def links(graph: DataFrame, most: int) -> DataFrame:
    """The graph's links in both directions: ``node``, ``other``, ``backward`` and a random ``rank``.

    Of the links back from a vector, the ``most`` first by rank are there. They
    are chosen within parts of its links and then among these, so that no task
    reads all links of a vector that very many have in their lists.
    """
    rank = F.xxhash64("node", "other").alias("rank")
    forward = _forward(graph)
    back = forward.select(F.col("other").alias("node"), F.col("node").alias("other")).select("*", rank)
    for part in ([F.pmod(F.xxhash64("other"), F.lit(default_parallelism(graph.sparkSession)))], []):
        first = Window.partitionBy("node", *part).orderBy("rank", "other")
        back = back.withColumn("place", F.row_number().over(first)).where(F.col("place") <= most).drop("place")
    return forward.select("node", "other", F.lit(False).alias("backward"), rank).union(
        back.select("node", "other", F.lit(True).alias("backward"), "rank")
    )


def _index(graph: DataFrame, unit: DataFrame) -> DataFrame:
    """For each node its links' ids and vectors side by side, so that expanding it needs few rows."""

    def pack(node: int, group: pa.Table) -> list[dict]:
        if len(group) > 3 * NEIGHBOURS:
            group = group.sort_by([("backward", "ascending"), ("rank", "ascending")])
            group = group.slice(0, 3 * NEIGHBOURS)
        parts = [group.slice(k, SIDE_BY_SIDE) for k in range(0, len(group), SIDE_BY_SIDE)]
        return [
            {
                "node": node,
                "others": part["other"].to_numpy().astype("<i8").tobytes(),
                "vectors": b"".join(part["unit"].to_pylist()),
            }
            for part in parts
        ]

    met = links(graph, 3 * NEIGHBOURS).join(unit.withColumnRenamed("node", "other"), "other")
    return _grouped(met, "node", pack, "node long, others binary, vectors binary")


def _search(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Each query's best nodes: ``query`` and packed ``near``, best first.

    ``queries`` has ``query``, ``unit`` and the ``node`` to start from.
    """

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                others = np.frombuffer(row["others"], "<i8")
                width = len(row["unit"])
                vectors = _unit([row["vectors"][at : at + width] for at in range(0, len(row["vectors"]), width)])
                score = (vectors @ _unit([row["unit"]])[0]).astype("<f8")
                good = score > row["least"]
                rows.append(
                    {"query": row["query"], "near": others[good].tobytes(), "score": score[good].tobytes()}
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def settle(query: int, group: pa.Table) -> list[dict]:
        near, score = _joined(group["near"], "<i8"), _joined(group["score"], "<f8")
        done = _joined(group["done"], "<i8")
        order = np.lexsort((near, -score))
        near, score = near[order], score[order]
        first = np.sort(np.unique(near, return_index=True)[1])[:BEAM]
        near, score = near[first], score[first]
        todo = near[~np.isin(near, done)]
        return [
            {
                "query": query,
                "unit": next(v for v in group["unit"].to_pylist() if v),
                "near": near.tobytes(),
                "score": score.tobytes(),
                "done": np.concatenate([done, todo]).astype("<i8").tobytes(),
                "todo": todo.tolist(),
                "least": float(score[-1]) if len(score) == BEAM else -2.0,
            }
        ]

    kept = "query long, unit binary, near binary, score binary, done binary, todo array<long>, least double"
    nothing = F.lit(b"")
    state = queries.select(
        "query", "unit", nothing.alias("near"), nothing.alias("score"), nothing.alias("done"),
        F.array("node").alias("todo"), F.lit(-2.0).alias("least"),
    )
    while True:
        frontier = state.select("query", "unit", "least", F.explode("todo").alias("node"))
        found = frontier.join(index, "node").select("query", "unit", "least", "others", "vectors")
        found = found.mapInArrow(expand, "query long, near binary, score binary")
        found = found.select("query", F.lit(None).cast("binary").alias("unit"), "near", "score", nothing.alias("done"))
        known = state.select("query", "unit", "near", "score", "done")
        state = stored(_grouped(known.union(found), "query", settle, kept))
        if state.where("size(todo) > 0").isEmpty():
            return state.select("query", "near")


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    *,
    count: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``count`` nearest other rows found for each row of ``vectors`` where ``is_query`` holds.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    cosine; equal scores are ranked by the smaller id. Vectors that are null,
    zero or hold null or non-finite components take no part. ``is_query`` is a
    condition on the column ``id``. Ids are unique longs.
    """
    packed = stored(packed_vectors(vectors, id_col, vector_col))
    distinct = distinct_vectors(packed)

    def scaled(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = [row.tobytes() for row in unit_rows(batch.column(1).to_pylist()).astype("<f4")]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(unit)], names=["node", "unit"])

    unit = stored(distinct.select("node", "vector").mapInArrow(scaled, "node long, unit binary"))
    parts = default_parallelism(vectors.sparkSession)
    index = _index(neighbour_graph(unit), unit).repartition(parts, "node").persist()
    # The smallest ids of each vector stand for its copies; one more, as a query skips itself.
    by_id = Window.partitionBy("vector").orderBy("id")
    copies = packed.withColumn("copy", F.row_number().over(by_id)).where(F.col("copy") <= count + 1)
    nodes = distinct.select("vector", "node")
    copies = stored(copies.join(nodes, "vector").select("node", "id", "vector"))
    asked = stored(packed.where(is_query).join(nodes, "vector").select(F.col("id").alias("query_id"), "node", "vector"))
    start = asked.select("node").distinct().join(unit, "node").select(F.col("node").alias("query"), "unit", "node")
    found = _search(index, start)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            best = [np.frombuffer(n, "<i8") for n in batch.column(1).to_pylist()]
            best = [np.union1d(n, [q]) for q, n in zip(batch.column(0).to_pylist(), best)]
            own = np.repeat(batch.column(0).to_numpy(), [len(n) for n in best])
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(np.concatenate([*best, np.zeros(0, "<i8")]).astype("<i8"))],
                names=["query", "other"],
            )

    def exact(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (unit_rows(batch.column(k).to_pylist()) for k in (2, 3))
                score = pa.array(np.einsum("ij,ij->i", a, b))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], score], names=["query_id", "vec_id", "score"])

    pairs = (
        asked.withColumnRenamed("vector", "own")
        .join(found.mapInArrow(unpack, "query long, other long"), F.col("node") == F.col("query"))
        .select("query_id", "own", "other")
        .join(copies, F.col("other") == F.col("node"))
        .where("id != query_id")
        .select("query_id", F.col("id").alias("vec_id"), "own", "vector")
        .mapInArrow(exact, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = stored(pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))
    index.unpersist()
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest_neighbours(table(spark, base_dir, "embeddings"), F.col("id") % 50 == 0)
