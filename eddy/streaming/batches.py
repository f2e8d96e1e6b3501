"""Exactly-once micro-batch writers for ``foreachBatch``.

A retried micro-batch carries the same rows, so every output is written to a
folder named by its batch id in overwrite mode: a retry replaces its own
earlier attempt and never adds rows twice. Small per-batch records (rows
seen so far, a carried leader) are kept the same way and make the job
resume where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.ordering import with_sequence
from eddy.operators.scan import Carry, null_safe_keys

Outputs = Callable[[DataFrame, int], dict[str, "DataFrame | Lines"]]


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_log(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """The latest record of a batch with id below ``before`` in a per-batch log, or None.

    Batch ids normally follow one another, so the previous batch's folder is
    read directly; only after a gap is the whole log scanned.
    """
    previous = f"{path}/batch_id={before - 1}"
    if before > 0 and _path_exists(spark, previous):
        return spark.read.parquet(previous).withColumn("batch_id", F.lit(before - 1))
    if not _path_exists(spark, path):
        return None
    earlier = spark.read.parquet(path).where(F.col("batch_id") < before)
    last = earlier.agg(F.max("batch_id")).first()[0]
    return None if last is None else earlier.where(F.col("batch_id") == last)


class Lines:
    """Marks an output as a line sink: a ``line`` column written as text, in folders by ``shard_col`` if given."""

    def __init__(self, df: DataFrame, shard_col: str | None = None):
        self.df, self.shard_cols = df, [shard_col] if shard_col else []


def write_batch(df: DataFrame | Lines, path: str, batch_id: int) -> None:
    """Write one batch's rows under ``path/batch_id=<id>``, replacing a retried attempt."""
    target = f"{path}/batch_id={batch_id}"
    if isinstance(df, Lines):
        df.df.select("line", *df.shard_cols).write.mode("overwrite").partitionBy(*df.shard_cols).text(target)
    else:
        df.write.mode("overwrite").parquet(target)


def written(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """``df`` written as a batch's output and read back, for further outputs that are made from it."""
    write_batch(df, path, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All committed batches of an output, without the batch id column."""
    return spark.read.parquet(path).drop("batch_id")


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What batches before ``batch_id`` wrote to an output, or None if there is nothing."""
    if not _path_exists(spark, path):
        return None
    earlier = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    return None if earlier.isEmpty() else earlier


FULL_EVERY = 16  # batches


def carried(batch: DataFrame, keys: Sequence[str], path: str, batch_id: int) -> Carry:
    """The totals per key that earlier batches left under ``path``, for a scan of ``batch``.

    The scan's own totals (``later``) have to be written there as this batch's
    output. They cover the keys of the batch; every sixteenth batch adds all
    others. So a batch reads at most sixteen folders, however long the stream
    has run, and a retried one sees the same totals again.
    """
    spark = batch.sparkSession
    since = max(0, batch_id - 1) // FULL_EVERY * FULL_EVERY
    folders = [f"{path}/batch_id={i}" for i in range(since, batch_id)]
    folders = [folder for folder in folders if _path_exists(spark, folder)]
    if not folders:
        return Carry()
    known = spark.read.option("basePath", path).parquet(*folders)
    own, kcols = null_safe_keys(batch, keys)
    if kcols and batch_id % FULL_EVERY:
        known = known.join(own.select(*kcols).distinct(), kcols, "left_semi")
    values = [c for c in known.columns if c not in (*kcols, "batch_id")]
    last = F.max_by(F.struct(*values), "batch_id").alias("_last")
    return Carry(known.groupBy(*kcols).agg(last).select(*kcols, "_last.*"))


class WriteByBatch:
    """foreachBatch writer sending each output of ``outputs`` to ``out_dir/<name>``.

    The micro-batch is cached while its outputs are written, so the stream's
    plan (stateful steps included) runs once however many outputs there are.
    """

    def __init__(self, out_dir: str, outputs: Outputs):
        self.out_dir, self.outputs = out_dir.rstrip("/"), outputs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, df in self.outputs(batch, batch_id).items():
                write_batch(df, f"{self.out_dir}/{name}", batch_id)
        finally:
            batch.unpersist()


class SequenceBatches:
    """foreachBatch writer that numbers rows across the whole stream.

    Rows get ``seq``, their 1-based position in ``order`` over all batches so
    far, and ``block``, a stretch of that order (see ``ordering.with_sequence``):
    the position inside the batch plus the rows of earlier batches, read from a
    one-row-per-batch log. Rows that tie on ``order`` must be copies. Then
    ``outputs`` maps the numbered batch to named outputs. Batches must arrive
    in ``order``.
    """

    def __init__(self, out_dir: str, order: Sequence[str], outputs: Outputs):
        self.out_dir, self.order, self.outputs = out_dir.rstrip("/"), list(order), outputs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, log_path = batch.sparkSession, f"{self.out_dir}/_rows_seen"
        log = read_log(spark, log_path, batch_id)
        before = int(log.agg(F.max("rows_seen")).first()[0] or 0) if log is not None else 0
        # Copies are told apart only to spread them over blocks.
        tagged = batch.withColumn("_copy", F.monotonically_increasing_id())
        numbered = with_sequence(tagged, self.order, tiebreak="_copy").withColumn("seq", F.col("seq") + F.lit(before))
        rows = numbered.count()
        for name, df in self.outputs(numbered, batch_id).items():
            write_batch(df, f"{self.out_dir}/{name}", batch_id)
        write_batch(spark.range(1).select(F.lit(before + rows).cast("long").alias("rows_seen")), log_path, batch_id)
