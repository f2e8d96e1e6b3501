"""Python over whole texts: one pass through Arrow, one column set appended.

The text operators share this pass. Spark keeps the partitioning, so a lost
task is simply run again; a task holds one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eddy.session import ship_library

Rows = Callable[[list[str | None]], Sequence[Sequence]]


def col(name: str):
    """A column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def append_columns(
    df: DataFrame,
    make: Callable[[], Rows],
    outputs: str,
    *,
    text_col: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with the columns ``outputs`` (a DDL string) computed from its texts.

    ``make()`` runs once per task and returns a function from a list of texts
    to one list of values per output. ``carry`` names the columns of ``df`` to
    return beside them (default: all). A carried column whose name equals an
    output's, in any case, gives way to the output.
    """
    ship_library(df.sparkSession)
    added = StructType.fromDDL(outputs)
    taken = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if carry is None else carry) if c.lower() not in taken]
    source = df.select(
        *[col(c) for c in kept], col(text_col).cast("string").alias("_text_to_read")
    )
    schema = StructType([f for f in source.schema if f.name != "_text_to_read"] + list(added))
    arrow = to_arrow_schema(added)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        rows = make()
        for batch in batches:
            values = rows(batch.column(batch.num_columns - 1).to_pylist())
            columns = [pa.array(v, type=f.type) for v, f in zip(values, arrow, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *columns], names=[*kept, *arrow.names]
            )

    return source.mapInArrow(run, schema)


def table(spark, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def labelled_sample(
    documents: DataFrame,
    label_col: str,
    *,
    per_class: int,
    most_characters: int,
    labels: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """A repeatable sample of labelled documents: ``text`` and ``label``.

    About ``per_class`` documents of each label, fewer if the table has fewer,
    chosen by a hash of the id. Null labels and texts, and texts of more than
    ``most_characters``, are left out, so the size of the sample is bounded.
    Labels are a column of ``documents``, or of a table ``labels`` with the
    same ids. The sample is then chosen by ids and lengths, and only the chosen
    ids meet the texts.
    """
    own = documents.select(col(id_col).alias("_id"), col(text_col).alias("text"))
    known = documents if labels is None else labels
    known = known.select(col(id_col).alias("_id"), col(label_col).alias("label"), *([col(text_col).alias("text")] if labels is None else []))
    if labels is None:
        short = known.where(F.length("text") <= most_characters)
    else:
        short = known.join(own.where(F.length("text") <= most_characters).select("_id"), "_id")
    usable = short.where(F.col("label").isNotNull()).withColumn("_order", F.pmod(F.xxhash64("_id"), F.lit(1_000_003)))
    counts = usable.groupBy("label").count()
    share = F.least(F.lit(1.0), F.lit(float(per_class)) / F.col("count"))
    chosen = usable.join(F.broadcast(counts), "label").where(F.col("_order") < share * 1_000_003)
    if labels is not None:
        chosen = own.join(F.broadcast(chosen.select("_id", "label")), "_id")
    return chosen.select("text", "label")
