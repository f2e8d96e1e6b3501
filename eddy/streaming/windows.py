"""Windows of time on the click stream, closed by a clock that Spark keeps as its watermark.

Windows of arrival time close when the arrival clock has passed their end. The
clock is the latest arrival read so far. A collector that has nothing to
deliver lets it run on with a tick, a row that holds an arrival time and no
click (see ``write_tick``), so that the last windows close too. State lives in
RocksDB; built-in aggregates are summed up per task before they reach it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.render import tuple_text
from eddy.functions.udf import Accumulator, merged_result, partial_states
from eddy.operators.windows import window_first_row
from eddy.plans.windows import ClickCounter
from eddy.sources.tables import CLICK_LOG_SCHEMA
from eddy.streaming.batches import Lines, WriteByBatch, read_batches, write_batch
from eddy.streaming.jobs import click_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SIZE_MS, SLIDE_MS = 10_000, 5_000


def use_rocksdb(spark: SparkSession) -> None:
    """Keep the state of streams in RocksDB, which spills to disk and checkpoints what has changed."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def write_tick(spark: SparkSession, folder: str, at: datetime) -> None:
    """Tell the stream of a folder that all clicks that arrived before ``at`` have been delivered."""
    spark.createDataFrame([(None, None, None, None, at, None)], CLICK_LOG_SCHEMA).coalesce(1).write.parquet(folder)


def _arrivals(spark: SparkSession, source: str, files_per_trigger: int) -> DataFrame:
    """The click stream with its arrival clock; ticks move the clock and go."""
    use_rocksdb(spark)
    timed = click_stream(spark, source, files_per_trigger).withWatermark("arrived_at", "0 seconds")
    # Spark moves a condition on click_id alone below the watermark, which would then miss the ticks.
    return timed.where(F.when(F.col("click_id").isNotNull(), F.col("arrived_at")).isNotNull())


def _append(rows: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start to append ``rows`` to ``out_dir/windows``; each appears there once."""
    return (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_dir}/windows").option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def _counts(clicks: DataFrame, time_col: str, slide: str | None = None) -> DataFrame:
    """Clicks per user and 10-second window, once the watermark has passed the window's end."""
    window = F.window(time_col, "10 seconds", slide)
    counts = clicks.groupBy("user_name", window.alias("_w")).agg(F.sum("clicks").alias("n")).where("n > 0")
    return counts.select("user_name", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n")


def stream_event_time_user_windows(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Event-time 10-second tumbling counts per user with a 2-second watermark.

    A window is emitted once, when the watermark passes its end; clicks behind
    the watermark are dropped. A window still open when the input stops is
    emitted by a later run once newer clicks move the watermark on.
    """
    use_rocksdb(spark)
    _append(_counts(_by_event_time(spark, source, files_per_trigger), "event_time"), out_dir).awaitTermination()
    return spark.read.parquet(f"{out_dir}/windows")


def _by_event_time(spark: SparkSession, source: str, files_per_trigger: int, delay: str = "2 seconds") -> DataFrame:
    clicks = click_stream(spark, source, files_per_trigger).where("event_ms IS NOT NULL")
    timed = clicks.select("user_name", F.timestamp_millis("event_ms").alias("event_time"), F.lit(1).alias("clicks"))
    return timed.withWatermark("event_time", delay)


def stream_window_first_click(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Each user's first click and number of clicks per 10-second arrival window, once the window has ended.

    Open windows wait in the state store, also over a restart.
    """
    first = window_first_row(
        _arrivals(spark, source, files_per_trigger), ["user_name"], "arrived_at", "10 seconds",
        ["arrived_at", "click_id"], ["click_id", "url", "event_ms"],
    )
    _append(first, out_dir).awaitTermination()
    return spark.read.parquet(f"{out_dir}/windows")


def _by_pane(a: Column, b: Column) -> Column:
    return F.when(a["pane"] < b["pane"], -1).when(a["pane"] > b["pane"], 1).otherwise(0)


def stream_custom_window_aggregate(
    spark: SparkSession,
    source: str,
    out_dir: str,
    *,
    files_per_trigger: int = 1,
    acc: Accumulator | None = None,
    inputs: tuple[str, ...] = (),
    state_type: str = "long",
    result_type: str = "long",
) -> DataFrame:
    """A caller's aggregate over each user's 10-second arrival windows, one every 5 seconds.

    Without ``acc`` clicks are counted. Tasks add up their clicks per user and
    pane, the stretch between two window starts. The state store keeps these
    partial accumulators for each open window, a few per batch however busy a
    user is, and they are merged once the window has ended. Each result is
    printed to the line sink ``print``.
    """
    acc = acc or ClickCounter()
    # Tasks need not be able to import the caller's module.
    cloudpickle.register_pickle_by_value(sys.modules[type(acc).__module__])
    use_rocksdb(spark)
    millis = F.unix_millis("arrived_at")
    clicks = click_stream(spark, source, files_per_trigger).select(
        "*", F.timestamp_millis(millis - F.pmod(millis, F.lit(SLIDE_MS))).alias("pane"), F.col("click_id").isNull().alias("tick")
    )
    # The clock is read from the panes. As windows end where panes start, it passes their ends at the same time.
    panes = partial_states(clicks, ["tick", "user_name", "pane"], acc, inputs, state_type=state_type, empty_col="tick")
    timed = panes.withWatermark("pane", "0 seconds").where(F.when(~F.col("tick"), F.col("pane")).isNotNull())
    window = F.window("pane", f"{SIZE_MS} milliseconds", f"{SLIDE_MS} milliseconds")
    states = timed.groupBy("user_name", window.alias("_w")).agg(F.collect_list(F.struct("pane", "_state")).alias("_states"))
    shown = states.select(
        "user_name", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        merged_result(F.array_sort("_states", _by_pane)["_state"], acc, result_type).alias("n"),
    )

    def outputs(batch: DataFrame, _: int) -> dict:
        return {"windows": batch, "print": Lines(batch.select(tuple_text(F.col("user_name"), F.col("n")).alias("line")))}

    query = (
        shown.writeStream.foreachBatch(WriteByBatch(out_dir, outputs))
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_batches(spark, f"{out_dir}/windows")


def _milliseconds(time: str) -> int:
    return round(datetime.fromisoformat(time).timestamp() * 1000)


def _follow(query: StreamingQuery, see: Callable[[object], bool]) -> None:
    """Show ``see`` each batch's progress, in order, until the query ends or ``see`` returns true."""
    seen, done = -1, False
    try:
        while not done:
            ended = query.awaitTermination(0.5)
            for progress in query.recentProgress:
                if progress.batchId > seen:
                    seen, done = progress.batchId, see(progress) or done
            done = done or ended
    finally:
        query.stop()


def stream_processing_time_sliding_clicks(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Per-user click counts in 10-second windows sliding by 5 seconds of the processing clock.

    A click counts at the time when its micro-batch starts. A steady source of
    ticks keeps the clock going, so each window is emitted when it ends. The
    query stops when all landed files are read and their windows have closed.
    """
    use_rocksdb(spark)
    clicks = click_stream(spark, source, files_per_trigger).select("user_name", F.lit(1).alias("clicks"))
    ticks = spark.readStream.format("rate").load().select(F.lit(None).cast("string").alias("user_name"), F.lit(0).alias("clicks"))
    timed = clicks.unionByName(ticks).withColumn("now", F.current_timestamp()).withWatermark("now", "0 seconds")
    query = _append(_counts(timed, "now", "5 seconds"), out_dir, {"processingTime": "1 second"})
    last_click_ms = None

    def closed(progress) -> bool:
        nonlocal last_click_ms
        started = _milliseconds(progress.timestamp)
        if last_click_ms is None or any(s.numInputRows for s in progress.sources if "FileStreamSource" in s.description):
            last_click_ms = started
        return _milliseconds(progress.eventTime["watermark"]) >= last_click_ms + SIZE_MS

    _follow(query, closed)
    return spark.read.parquet(f"{out_dir}/windows")


def stream_watermark_progress(
    spark: SparkSession, source: str, out_dir: str, delay_ms: int = 2000, *, files_per_trigger: int = 1
) -> DataFrame:
    """The event-time watermark that Spark had in force in each micro-batch of the click stream.

    Per batch: batch, rows, the largest event time so far, the watermark
    (0 in the first batch) and the rows it dropped as late, as the
    query reports them while it counts clicks in event-time windows. A last
    batch without rows shows the watermark that the clicks have led to.
    """
    use_rocksdb(spark)
    counts = _counts(_by_event_time(spark, source, files_per_trigger, f"{delay_ms} milliseconds"), "event_time")
    query = (
        counts.writeStream.format("noop").outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
    )

    def keep(progress) -> bool:
        times = {name: _milliseconds(time) for name, time in progress.eventTime.items()}
        late = sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)
        row = (progress.batchId, progress.numInputRows, times.get("max"), times["watermark"], late)
        schema = "batch long, rows long, latest_ms long, watermark_ms long, late_rows long"
        write_batch(spark.createDataFrame([row], schema), f"{out_dir}/progress", progress.batchId)
        return False

    _follow(query, keep)
    batches = read_batches(spark, f"{out_dir}/progress")
    so_far = F.expr("max(latest_ms) OVER (ORDER BY batch)").alias("max_event_ms")  # one row per batch
    return batches.select("batch", "rows", so_far, "watermark_ms", "late_rows")
