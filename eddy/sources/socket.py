"""Lines typed into a text socket, read as an unbounded stream.

The ``socket`` source cannot replay after a failure, so it suits previews
and demos; jobs that must survive restarts read the same lines from files
landing in a folder (see ``eddy.streaming.jobs.socket_line_stream``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from ``host:port`` with their receive time: line, received_at."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", port)
        .option("includeTimestamp", "true").load()
        .select(F.col("value").alias("line"), F.col("timestamp").alias("received_at"))
    )
