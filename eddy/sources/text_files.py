"""Plain text files read as one record per line, with file and line number.

The text reader yields lines without positions. Lines of one file split
arrive in order inside one task, so a line's number is its index within the
split plus the line count of the file's earlier splits. The split table has
one row per file split, so it stays small next to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root``: file_path, line_no, line.

    file_path is relative to ``root``; line_no is 1-based within the file.
    Lines end at a line feed; one carriage return before it is removed too;
    everything else (spaces, tabs, empty lines) is kept.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    return number_lines(positioned_text(files), root)


def positioned_text(files: DataFrame) -> DataFrame:
    """Lines of the text reader, on a table or a stream, with their file and the place of their split in it."""
    return files.select(
        "value",
        # The path is a URI; a plus sign in it stands for itself.
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
    )


def number_lines(positioned: DataFrame, root: str) -> DataFrame:
    """Lines of whole files, in the order in which the reader gave them, as file_path, line_no and line."""
    raw = positioned.withColumn("_rid", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_split").agg(
        F.min("_rid").alias("_first_rid"), F.count(F.lit(1)).alias("_lines")
    )
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_path", "_split", "_first_rid", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_earlier")
    )
    root_uri = _qualified(positioned.sparkSession, root)
    lines = raw.join(splits, ["_path", "_split"])
    return lines.select(
        F.expr(f"substring(_path, {len(root_uri) + 2})").alias("file_path"),
        (F.col("_earlier") + F.col("_rid") - F.col("_first_rid") + 1).cast("int").alias("line_no"),
        F.regexp_replace(F.col("value"), "\r\\z", "").alias("line"),
    )


def _qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(path).toString()).rstrip("/")
