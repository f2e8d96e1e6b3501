"""Generated clicks: a repeatable table and a live stream.

Each click draws its user and URL uniformly from value lists. Draws come
from a hash of the click's number, the seed and a per-column salt, so the
same parameters give the same rows on any partitioning or retry, and user
and URL are independent. Lists are attached by joining on the drawn
position; the list table is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_LIST = 1_000_000  # larger value lists are joined with a shuffle instead


def _draw(n: Column, seed: int, salt: str, size: int) -> Column:
    return F.pmod(F.xxhash64(n, F.lit(seed), F.lit(salt)), F.lit(size)).cast("int")


def _list_sizes(lists: DataFrame) -> dict[str, int]:
    return {r["list_name"]: r["n"] for r in lists.groupBy("list_name").agg(F.count(F.lit(1)).alias("n")).collect()}


def _attach(df: DataFrame, lists: DataFrame, name: str, pos_col: str, out: str, size: int) -> DataFrame:
    values = lists.where(F.col("list_name") == name).select(F.col("pos").alias(pos_col), F.col("value").alias(out))
    if size <= MAX_BROADCAST_LIST:
        values = F.broadcast(values)
    return df.join(values, pos_col, "left").drop(pos_col)


def draw_clicks(times: DataFrame, lists: DataFrame, seed: int) -> DataFrame:
    """A click for each row of ``times`` (seq, timestamp_ms), on a table or a stream.

    ``lists`` holds (list_name, pos, value) with list names ``user`` and
    ``url``. Returns seq, user_name, url and timestamp_ms.
    """
    sizes = _list_sizes(lists)
    if not sizes.get("user") or not sizes.get("url"):
        raise ValueError("both a 'user' and a 'url' list are needed")
    drawn = times.select(
        "seq",
        _draw(F.col("seq"), seed, "user", sizes["user"]).alias("_user_pos"),
        _draw(F.col("seq"), seed, "url", sizes["url"]).alias("_url_pos"),
        "timestamp_ms",
    )
    with_user = _attach(drawn, lists, "user", "_user_pos", "user_name", sizes["user"])
    with_url = _attach(with_user, lists, "url", "_url_pos", "url", sizes["url"])
    return with_url.select("seq", "user_name", "url", "timestamp_ms")


def generate_clicks(
    spark: SparkSession,
    lists: DataFrame,
    *,
    rows: int,
    seed: int,
    start_ms: int,
    interval_ms: int = 1000,
) -> DataFrame:
    """``rows`` drawn clicks, numbered from 1 and ``interval_ms`` apart from ``start_ms`` on."""
    time = (F.lit(start_ms) + (F.col("id") - 1) * interval_ms).alias("timestamp_ms")
    return draw_clicks(spark.range(1, rows + 1).select(F.col("id").alias("seq"), time), lists, seed)


def live_clicks(spark: SparkSession, lists: DataFrame, *, rows_per_second: int = 1, seed: int = 0) -> DataFrame:
    """An unbounded stream of random clicks stamped with the wall clock.

    Built on the ``rate`` source: its row counter drives the draws and its
    timestamp gives the click time. Columns: seq, user_name, url, timestamp_ms.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    times = ticks.select((F.col("value") + 1).alias("seq"), F.unix_millis("timestamp").alias("timestamp_ms"))
    return draw_clicks(times, lists, seed)


def sharded_range(spark: SparkSession, n: int, shards: int) -> DataFrame:
    """Integers 1..n from ``shards`` parallel source instances: value, shard = value mod shards.

    Each instance emits the values of its residue class in increasing order,
    which makes the table a fixture for shard-routing operators.
    """
    return spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("value"), F.pmod(F.col("id"), F.lit(shards)).cast("int").alias("shard")
    )
