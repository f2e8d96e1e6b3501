"""Shard-routing jobs: rescale, shuffle, rebalance, broadcast, global, custom routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import sharding
from eddy.plans.common import clicks_in_arrival_order, socket_lines_in_order
from eddy.session import fresh_dir, stored
from eddy.sinks.lines import write_lines
from eddy.sources.tables import read_click_log, table_path

_SEQ_CTE = "WITH s AS (SELECT row_number() OVER (ORDER BY arrived_at, click_id) AS seq, * FROM click_log)"

SPLIT_FACTOR = 2
MERGE_FACTOR = 4
SPREAD_SHARDS = 16
SHUFFLE_SEED = 42
COPIES = 3

# Each source split round-robin in two by arrival rank.
RESCALE_SPLIT_SQL = f"""{_SEQ_CTE},
r AS (SELECT click_id, source_shard, row_number() OVER (PARTITION BY source_shard ORDER BY seq) - 1 AS rank FROM s)
SELECT click_id, source_shard, rank, CAST(source_shard * 2 + rank % 2 AS INTEGER) AS shard FROM r"""


def shard_rescale_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split each of the source shards round-robin into two output shards."""
    clicks = clicks_in_arrival_order(spark, base_dir, ["click_id", "source_shard"])
    return sharding.rescale_split(clicks, "source_shard", SPLIT_FACTOR).select("click_id", "source_shard", "rank", "shard")


# Sources 0-3 to shard 0, 4-7 to shard 1.
RESCALE_MERGE_SQL = "SELECT click_id, source_shard, CAST(source_shard // 4 AS INTEGER) AS shard FROM click_log"


def shard_rescale_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge groups of four consecutive source shards into one output shard."""
    clicks = read_click_log(spark, table_path(base_dir, "click_log"))
    return clicks.select("click_id", "source_shard", sharding.rescale_merge(F.col("source_shard"), MERGE_FACTOR).alias("shard"))


def shard_shuffle(spark: SparkSession, base_dir: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Every click to a uniformly random one of 16 shards, repeatable for a seed.

    The shard is a hash of the click's id and the seed, so no data moves;
    copies of a delivery share their shard.
    """
    clicks = read_click_log(spark, table_path(base_dir, "click_log"))
    return clicks.select("click_id", sharding.random_shard(F.col("click_id"), SPREAD_SHARDS, seed).alias("shard"))


# Round-robin over 16 shards in arrival order.
REBALANCE_SQL = f"{_SEQ_CTE}\nSELECT seq, click_id, CAST((seq - 1) % 16 AS INTEGER) AS shard FROM s"


def shard_rebalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """All clicks dealt round-robin over 16 shards in arrival order."""
    clicks = clicks_in_arrival_order(spark, base_dir, ["click_id"])
    return clicks.select("seq", "click_id", sharding.round_robin(F.col("seq"), SPREAD_SHARDS).alias("shard"))


# Every click on each of three shards.
BROADCAST_SQL = "SELECT click_id, user_name, CAST(s AS INTEGER) AS shard FROM click_log, range(3) t(s)"


def shard_broadcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click copied to each of three shards."""
    clicks = read_click_log(spark, table_path(base_dir, "click_log")).select("click_id", "user_name")
    return sharding.copy_to_all(clicks, COPIES)


# Every click on the first shard.
GLOBAL_SQL = "SELECT click_id, user_name, 0 AS shard FROM click_log"


def shard_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click on shard 0, whatever the number of shards."""
    clicks = read_click_log(spark, table_path(base_dir, "click_log"))
    return clicks.select("click_id", "user_name", F.lit(0).alias("shard"))


# Socket lines dealt to three shards by receiving rank.
STRING_RESCALE_SQL = """SELECT recv_id, line, CAST((row_number() OVER (ORDER BY received_at, recv_id) - 1) % 3 AS INTEGER) AS shard
FROM socket_lines"""

STRING_SHARDS = 3


def string_rescale_shards(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines from one source instance dealt round-robin to three shards.

    Each shard's lines print to the line sink ``shards`` as ``<shard>> line``,
    written under one folder per shard.
    """
    lines = socket_lines_in_order(spark, base_dir)
    res = lines.select("recv_id", "line", sharding.round_robin(F.col("seq"), STRING_SHARDS).alias("shard"))

    def printed(d: DataFrame) -> DataFrame:
        return d.select(
            F.concat((F.col("shard") + 1).cast("string"), F.lit("> "), F.col("line")).alias("line"), "shard"
        )

    kept = stored(res)
    write_lines(printed(kept), f"{out_dir or fresh_dir(spark, 'string_rescale_shards')}/shards", partition_by="shard")
    return kept
