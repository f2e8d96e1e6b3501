"""Export jobs: single and sharded CSV files, two output channels, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.session import fresh_dir, stored
from eddy.sinks.csv import read_csv, write_csv
from eddy.sources.tables import read_click_log, table_path

USER_TOTALS_SCHEMA = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("n", T.LongType())])

SHARDED_CLICKS_SCHEMA = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("source_shard", T.IntegerType()),
    ]
)

# Per-user totals, as the single CSV file must hold them.
USER_TOTALS_SQL = "SELECT user_name, count(*) AS n FROM click_log GROUP BY user_name"


def single_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-user click totals written as one headerless CSV file and read back.

    The totals are aggregated in parallel; only the final report, one line per
    user, passes through the single writing task. The target must not exist.
    """
    target = f"{out_dir or fresh_dir(spark, 'single_csv_export')}/user_totals"
    clicks = read_click_log(spark, table_path(base_dir, "click_log"))
    totals = clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"))
    write_csv(totals, target, single_file=True)
    return read_csv(spark, target, USER_TOTALS_SCHEMA)


# The five exported columns of every click.
SHARDED_CLICKS_SQL = "SELECT click_id, user_name, url, event_ms, source_shard FROM click_log"


def sharded_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks written as headerless CSV, one folder per source shard, and read back."""
    target = f"{out_dir or fresh_dir(spark, 'sharded_csv_export')}/clicks"
    clicks = read_click_log(spark, table_path(base_dir, "click_log"))
    write_csv(clicks.select("click_id", "user_name", "url", "event_ms", "source_shard"), target, partition_by="source_shard")
    return read_csv(spark, target, SHARDED_CLICKS_SCHEMA).select(*SHARDED_CLICKS_SCHEMA.fieldNames())


# Both channels receive every click.
TWO_CHANNEL_SQL = """SELECT 'out' AS channel, click_id, event_ms FROM click_log
UNION ALL SELECT 'err' AS channel, click_id, event_ms FROM click_log"""


def two_channel_output(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same clicks written to a regular and an error channel, kept in separate folders.

    Each channel is written from one read of the input: the projection is
    stored once and both writes read the stored copy.
    """
    base = out_dir or fresh_dir(spark, "two_channel_output")
    rows = stored(read_click_log(spark, table_path(base_dir, "click_log")).select("click_id", "event_ms"))
    parts = []
    for channel in ("out", "err"):
        path = f"{base}/{channel}"
        rows.write.mode("errorifexists").parquet(path)
        parts.append(spark.read.parquet(path).select(F.lit(channel).alias("channel"), "click_id", "event_ms"))
    return parts[0].unionByName(parts[1])
