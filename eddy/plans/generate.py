"""Generated click data sized after the real click log."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import fresh_dir
from eddy.sources.synthetic import generate_clicks, live_clicks
from eddy.sources.tables import read_choice_lists, read_click_log, table_path

GENERATOR_SEED = 7


def synthetic_clicks(spark: SparkSession, base_dir: str, seed: int = GENERATOR_SEED) -> DataFrame:
    """A repeatable synthetic twin of the click log: as many clicks as it has rows.

    Users and URLs come from the value lists; clicks are one second apart,
    starting at the first arrival second of the real log.
    """
    clicks = read_click_log(spark, table_path(base_dir, "click_log"))
    stats = clicks.agg(F.count(F.lit(1)).alias("rows"), F.min("arrived_at").alias("first")).first()
    start_ms = int(stats["first"].timestamp()) * 1000 if stats["first"] else 0
    lists = read_choice_lists(spark, table_path(base_dir, "choice_lists"))
    return generate_clicks(spark, lists, rows=int(stats["rows"]), seed=seed, start_ms=start_ms)


def live_synthetic_click_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, seconds: float = 4.0) -> DataFrame:
    """Run the live random-click stream for a while into Parquet and read back what arrived.

    A deployment runs the stream until cancelled; here it stops after
    ``seconds`` of wall-clock time.
    """
    base = out_dir or fresh_dir(spark, "live_synthetic_click_stream")
    lists = read_choice_lists(spark, table_path(base_dir, "choice_lists"))
    query = (
        live_clicks(spark, lists).writeStream.format("parquet")
        .option("path", f"{base}/clicks").option("checkpointLocation", f"{base}/checkpoint")
        .trigger(processingTime="1 second").start()
    )
    try:
        # The rate source always has new rows, so the query is stopped by the clock.
        query.awaitTermination(seconds)
    finally:
        query.stop()
    return spark.read.parquet(f"{base}/clicks")
