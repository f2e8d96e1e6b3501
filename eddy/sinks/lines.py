"""Line sinks: one text line per record, written as text files.

A print statement on a worker is lost on a cluster; here every printed line
is a row of a ``line`` column, written with the text writer so it lands in
shared storage and can be read back and checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.render import print_prefix


def printed_lines(df: DataFrame, body: Column, *, label: str | None = None, shard: Column | None = None) -> DataFrame:
    """Rows of ``df`` rendered as printed lines ``prefix + body`` in column ``line``."""
    return df.select(F.concat(print_prefix(label, shard), body).alias("line"))


def write_lines(lines: DataFrame, path: str, *, partition_by: str | None = None) -> None:
    """Write a ``line`` column (plus an optional partition column) as text files.

    Fails if ``path`` exists, so a rerun never mixes with an earlier output.
    """
    writer = lines.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)
