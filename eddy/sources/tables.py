"""Declared schemas and readers for the click and text tables.

Readers always pass a declared schema: no inference pass over the data, and a
file with drifted types fails loudly instead of silently changing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLICK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("source_shard", T.IntegerType()),
    ]
)
CLICK_COLUMNS = [f.name for f in CLICK_LOG_SCHEMA.fields]

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SOCKET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("recv_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

CHOICE_LISTS_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

# Arrival order of clicks and of socket lines: time of receipt, then id.
CLICK_ARRIVAL_ORDER = ["arrived_at", "click_id"]
SOCKET_ARRIVAL_ORDER = ["received_at", "recv_id"]

# Column holding a per-row source identity (file and row position). It only
# serves to split groups of identical rows when a table is range-partitioned.
ROW_TAG = "_row_tag"


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType, tag_rows: bool) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    if tag_rows:
        df = df.withColumn(
            ROW_TAG, F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        )
    return df


def read_click_log(spark: SparkSession, path: str, tag_rows: bool = False) -> DataFrame:
    """Raw click log: click_id, user_name, url, event_ms, arrived_at, source_shard."""
    return _read(spark, path, CLICK_LOG_SCHEMA, tag_rows)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files: line_id, file_path, line_no, line."""
    return _read(spark, path, TEXT_LINES_SCHEMA, False)


def read_socket_lines(spark: SparkSession, path: str, tag_rows: bool = False) -> DataFrame:
    """Lines received on a text socket: recv_id, received_at, line."""
    return _read(spark, path, SOCKET_LINES_SCHEMA, tag_rows)


def read_choice_lists(spark: SparkSession, path: str) -> DataFrame:
    """Value lists for generated clicks: list_name ('user' or 'url'), pos, value."""
    return _read(spark, path, CHOICE_LISTS_SCHEMA, False)
