"""Headerless CSV output and read-back with a declared schema.

Fields with commas, quotes or line breaks are quoted, quotes are doubled, and
leading and trailing spaces are kept on both write and read. Null is an empty
unquoted field and the empty string a quoted one, so both survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, *, single_file: bool = False, partition_by: str | None = None) -> None:
    """Write ``df`` as headerless CSV; fails if ``path`` exists.

    ``single_file`` writes exactly one data file through one task, meant for
    small reports; ``partition_by`` writes one folder per value.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("errorifexists").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, *, folder_col: T.StructField | None = None) -> DataFrame:
    """Read headerless CSV written by ``write_csv`` with a declared schema.

    ``folder_col`` names a column written as ``name=value`` folders; its value
    is taken from each file's path. This also works where partition
    discovery does not, such as a stream sink's output read via its log.
    """
    # The reader turns a parsed value equal to nullValue into null, and a quoted
    # empty field parses to "". A NUL marker as nullValue keeps "" apart from
    # null: only an unquoted empty field is read as null.
    opts = dict(CSV_OPTIONS, nullValue="\u0000", emptyValue="", multiLine="true", mode="FAILFAST")
    df = spark.read.options(**opts).schema(schema).csv(path)
    if folder_col is not None:
        pattern = f"{folder_col.name}=([^/]*)/"
        df = df.withColumn(
            folder_col.name,
            F.regexp_extract(F.col("_metadata.file_path"), pattern, 1).cast(folder_col.dataType),
        )
    return df
