"""Connected components of a large graph, with joins and aggregates only.

Alternates two steps until every component is a star around its smallest node:
each node links its larger neighbours (then its smaller ones) to the smallest
node it sees. The number of rounds grows with the logarithm of the longest
path. A hub's neighbours are never gathered: a round takes one minimum per
node, which is combined before the shuffle, and joins it back. That join has a
shuffle of its own on both sides, which is what lets adaptive execution split
the links of a hub among several tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest reachable node) for each node that is not that smallest one.

    ``edges`` has two long columns, the linked nodes; loops, repeats and null
    ends are allowed and add nothing. Nodes without links are not returned.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    )
    edges = stored(edges.distinct())
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("component"), F.col("node"))).toDF("node", "near")
        linked = _with_least(both).where("near > node").select("near", "least")
        down = linked.where("near != least").distinct().toDF("node", "near")
        edges = _with_least(down).select(
            F.explode(
                F.array(
                    F.struct(F.col("near").alias("node"), F.col("least").alias("component")),
                    F.struct(F.col("node"), F.col("least").alias("component")),
                )
            ).alias("e")
        ).select("e.*")
        edges = stored(edges.where("node != component").distinct())
    return edges


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with ``least``, the smallest of a node and all that it is linked to."""
    smallest = links.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    # On the node itself, the join would reuse the aggregate's shuffle, and a hub's links could not be split.
    keyed = smallest.select(F.bitwise_not("node").alias("key"), "least")
    return links.join(keyed, F.bitwise_not("node") == F.col("key")).drop("key")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    if not edges.groupBy("node").count().where("count > 1").isEmpty():
        return False
    centres = edges.select("component").distinct().toDF("node")
    return edges.join(centres, "node", "left_semi").isEmpty()


def merge_links(smallest: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of rows ``i`` and ``j`` within one task.

    ``smallest`` holds the smallest row of each row's group and is kept so.
    """
    while True:
        a, b = smallest[i], smallest[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(smallest, np.maximum(a, b), np.minimum(a, b))
        while (up := smallest[smallest]).tobytes() != smallest.tobytes():
            smallest[:] = up
