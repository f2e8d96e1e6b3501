"""Streaming jobs: click and text files picked up from a folder as they land.

Every job reads new files with a declared schema, writes each micro-batch
idempotently by batch id, and resumes from ``out_dir/_checkpoint`` after a
stop. Running statistics per key are scanned in blocks inside a micro-batch,
so no task meets all rows of a key, and go on from one total per key that the
batches before left (``batches.carried``). Jobs run with an ``availableNow``
trigger: they process what has landed, then return; calling them again later
continues where they stopped. A micro-batch takes ``files_per_trigger`` files,
which its tasks read side by side. Files must land in arrival order for
order-dependent results. Windows of time are in ``streaming.windows``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.render import tuple_text
from eddy.functions.text import tokens
from eddy.functions.udf import fold_by_key
from eddy.operators import rolling
from eddy.operators.ingest import distinct_clicks, invalid_reason, new_clicks
from eddy.operators.ordering import with_blocks
from eddy.operators.wordcount import running_word_count, word_count_windows
from eddy.plans import hooks
from eddy.plans.exports import SHARDED_CLICKS_SCHEMA
from eddy.session import default_parallelism, setting, stored
from eddy.sinks.csv import CSV_OPTIONS, read_csv
from eddy.sources import replay
from eddy.sources.socket import read_socket_stream
from eddy.sources.synthetic import draw_clicks
from eddy.sources.tables import (
    CLICK_ARRIVAL_ORDER,
    CLICK_LOG_SCHEMA,
    SOCKET_ARRIVAL_ORDER,
    SOCKET_LINES_SCHEMA,
    TEXT_LINES_SCHEMA,
)
from eddy.sources.text_files import number_lines, positioned_text
from eddy.streaming.batches import (
    Lines,
    SequenceBatches,
    WriteByBatch,
    carried,
    earlier_batches,
    read_batches,
    written,
)


def click_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Click files landing under ``source`` (a folder or glob)."""
    return spark.readStream.schema(CLICK_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def _run(
    stream: DataFrame, writer: Callable, out_dir: str, until: Callable[[StreamingQuery], bool] | None = None
) -> None:
    """Process what has landed; stop earlier if ``until`` holds, which is asked every second."""
    query = (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    while not query.awaitTermination(1):
        if until and until(query):
            query.stop()


def _user_counts(out_dir: str, clicks: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Clicks of a batch with their user's count so far, and the users' totals after it."""
    carry = carried(clicks, ["user_name"], f"{out_dir}/_users", batch_id)
    return rolling.running_count(clicks, ["user_name"], carry=carry), carry.later


def _run_clicks(
    spark: SparkSession, source: str, out_dir: str, outputs: Callable, files_per_trigger: int, **options
) -> None:
    _run(click_stream(spark, source, files_per_trigger), SequenceBatches(out_dir, CLICK_ARRIVAL_ORDER, outputs), out_dir, **options)


def stream_user_running_clicks(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Running click count per user over the click stream: seq, user_name, n."""

    def outputs(clicks: DataFrame, batch_id: int) -> dict:
        counted, totals = _user_counts(out_dir, clicks, batch_id)
        return {"updates": counted.select("seq", "user_name", "n"), "_users": totals}

    _run_clicks(spark, source, out_dir, outputs, files_per_trigger)
    return read_batches(spark, f"{out_dir}/updates")


def stream_running_top_user(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Running counts per user, then the running leader, which both go on across batches."""

    def outputs(clicks: DataFrame, batch_id: int) -> dict:
        counted, totals = _user_counts(out_dir, clicks, batch_id)
        counted = stored(counted)
        carry = carried(counted, [], f"{out_dir}/_leader", batch_id)
        leaders = rolling.running_leader(counted, "user_name", carry=carry)
        return {"leaders": leaders, "_leader": carry.later, "_users": totals}

    _run_clicks(spark, source, out_dir, outputs, files_per_trigger)
    return read_batches(spark, f"{out_dir}/leaders")


def stream_fan_out_sinks(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Each micro-batch of running per-user counts delivered to two tables, once each."""

    def outputs(clicks: DataFrame, batch_id: int) -> dict:
        counted, totals = _user_counts(out_dir, clicks, batch_id)
        rows = stored(counted.select("seq", "user_name", "n"))
        return {f"sink{i}": rows.select(F.lit(i).alias("sink"), "*") for i in (1, 2)} | {"_users": totals}

    _run_clicks(spark, source, out_dir, outputs, files_per_trigger)
    return read_batches(spark, f"{out_dir}/sink1").unionByName(read_batches(spark, f"{out_dir}/sink2"))


_ROLLING_OUT = ["seq", "user_name", "click_id", "url", "event_ms", "arrived_at", "source_shard"]


def stream_user_rolling_max_time(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Per user: the first click with event_ms raised to its running maximum, after every click."""

    def outputs(clicks: DataFrame, batch_id: int) -> dict:
        carry = carried(clicks, ["user_name"], f"{out_dir}/_users", batch_id)
        first = ["click_id", "url", "arrived_at", "source_shard"]
        held = rolling.rolling_max_keep_first(clicks, ["user_name"], "event_ms", first, carry=carry)
        return {"updates": held.select(*_ROLLING_OUT), "_users": carry.later}

    _run_clicks(spark, source, out_dir, outputs, files_per_trigger)
    return read_batches(spark, f"{out_dir}/updates")


def stream_user_rolling_max_by_time(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Per user: the whole click with the largest event time so far (earlier wins ties)."""

    def outputs(clicks: DataFrame, batch_id: int) -> dict:
        carry = carried(clicks, ["user_name"], f"{out_dir}/_users", batch_id)
        row = ["click_id", "url", "event_ms", "arrived_at", "source_shard"]
        held = rolling.rolling_max_by(clicks, ["user_name"], "event_ms", row, carry=carry)
        return {"updates": held.select(*_ROLLING_OUT), "_users": carry.later}

    _run_clicks(spark, source, out_dir, outputs, files_per_trigger)
    return read_batches(spark, f"{out_dir}/updates")


def stream_user_click_triples(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Count windows of three clicks per user; open windows wait for later batches and never emit."""

    def outputs(clicks: DataFrame, batch_id: int) -> dict:
        carry = carried(clicks, ["user_name"], f"{out_dir}/_users", batch_id)
        return {"windows": rolling.count_windows(clicks, ["user_name"], 3, carry=carry), "_users": carry.later}

    _run_clicks(spark, source, out_dir, outputs, files_per_trigger)
    return read_batches(spark, f"{out_dir}/windows")


def stream_user_click_fold(
    spark: SparkSession,
    source: str,
    out_dir: str,
    *,
    files_per_trigger: int = 1,
    lift: Callable[[dict], tuple] = hooks.click_state,
    combine: Callable[[tuple, tuple], tuple] = hooks.later_url_more_clicks,
    state: T.StructType = hooks.FOLD_STATE,
    associative: bool = True,
) -> DataFrame:
    """A caller's reducer folded over each user's clicks in arrival order, with the state after every click.

    ``lift`` turns a click into a state of the type ``state`` and ``combine``
    merges an earlier state with a later one (see ``udf.fold_by_key``). One
    state per user is kept between batches, in a table of that type.
    """

    def outputs(clicks: DataFrame, batch_id: int) -> dict:
        carry = carried(clicks, ["user_name"], f"{out_dir}/_states", batch_id)
        folded = fold_by_key(clicks, ["user_name"], lift, combine, state, associative=associative, carry=carry)
        return {"updates": folded, "_states": carry.later}

    _run_clicks(spark, source, out_dir, outputs, files_per_trigger)
    return read_batches(spark, f"{out_dir}/updates")


def stream_click_time_routing(
    spark: SparkSession,
    source: str,
    out_dir: str,
    *,
    files_per_trigger: int = 1,
    setup: Callable[[int], object] = hooks.announce,
    teardown: Callable[[int, object], None] = hooks.farewell,
) -> DataFrame:
    """Clicks mapped to their event time in tasks with setup and teardown, then routed by that time.

    In every micro-batch each task calls ``setup`` before its first row and
    ``teardown`` after its last one or after a failure. Mapped values print to
    the line sink ``err``, routed ones to ``printed`` in one folder per shard.
    """

    def outputs(routed: DataFrame, _: int) -> dict:
        mapped, printed = hooks.routing_lines(routed)
        return {"routed": routed, "err": Lines(mapped), "printed": Lines(printed, "shard")}

    routed = hooks.routed_by_time(click_stream(spark, source, files_per_trigger), setup, teardown)
    _run(routed, WriteByBatch(out_dir, outputs), out_dir)
    return read_batches(spark, f"{out_dir}/routed")


def stream_synthetic_traffic(
    spark: SparkSession,
    source: str,
    out_dir: str,
    *,
    files_per_trigger: int = 1,
    lists: DataFrame,
    seed: int = 7,
    until: Callable[[StreamingQuery], bool] | None = None,
) -> DataFrame:
    """A synthetic click for every recorded one, at the same time, to test jobs without users' data.

    Only the number and the times of the clicks come from the stream; users
    and URLs are drawn from ``lists`` (see ``synthetic.draw_clicks``). Runs
    until the input ends or ``until(query)`` holds.
    """

    def outputs(clicks: DataFrame, _: int) -> dict:
        times = clicks.select("seq", F.unix_millis("arrived_at").alias("timestamp_ms"))
        return {"clicks": draw_clicks(times, lists, seed)}

    _run_clicks(spark, source, out_dir, outputs, files_per_trigger, until=until)
    return read_batches(spark, f"{out_dir}/clicks")


def stream_click_ingest(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Clean click table from the click stream: invalid rows quarantined, repeats dropped.

    A click is a repeat if an earlier batch has written its id, however long
    ago, so clicks in files that land late are kept like any others. A retried
    batch ignores its own earlier attempt.
    """
    stream = click_stream(spark, source, files_per_trigger)

    def outputs(batch: DataFrame, batch_id: int) -> dict:
        reason = invalid_reason(batch)
        found = {
            "clean": batch.where(reason.isNull()).select(*CLICK_LOG_SCHEMA.fieldNames()),
            "quarantine": batch.where(reason.isNotNull()).select(
                "click_id", reason.alias("reason"), "user_name", "url", "event_ms"
            ),
        }
        for name, rows in found.items():
            earlier = earlier_batches(spark, f"{out_dir}/{name}", batch_id)
            found[name] = distinct_clicks(rows) if earlier is None else new_clicks(rows, earlier)
        return found

    _run(stream, WriteByBatch(out_dir, outputs), out_dir)
    return read_batches(spark, f"{out_dir}/clean")


HOUR_MS = 3_600_000

# Clicks and visitors per URL and hour of event time, each click once.
HOURLY_URL_TOTALS_SQL = """WITH d AS (SELECT DISTINCT click_id, user_name, url, event_ms FROM click_log
  WHERE user_name IS NOT NULL AND event_ms IS NOT NULL)
SELECT make_timestamp((event_ms - (event_ms % 3600000 + 3600000) % 3600000) * 1000) AS hour_start, url,
  count(*) AS clicks, count(DISTINCT user_name) AS users
FROM d GROUP BY ALL"""


def stream_hourly_url_totals(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Clicks and visitors per URL and hour of event time, kept up to date by every micro-batch.

    A batch stores its new clicks and counts again the hours and URLs that
    they fall in, so a click counts in its hour however late it arrives. The
    latest count of each hour and URL holds. A retried batch replaces its own
    clicks and counts.
    """
    stream = click_stream(spark, source, files_per_trigger)
    known = stream.where("user_name IS NOT NULL AND event_ms IS NOT NULL").select(
        "click_id", "user_name", "url", (F.col("event_ms") - F.pmod("event_ms", F.lit(HOUR_MS))).alias("hour_ms")
    )

    def outputs(batch: DataFrame, batch_id: int) -> dict:
        earlier = earlier_batches(spark, f"{out_dir}/clicks", batch_id)
        clicks = counted = distinct_clicks(batch)
        if earlier is not None:
            clicks = stored(new_clicks(batch, earlier))
            touched = clicks.select(F.col("hour_ms").alias("hour"), F.col("url").alias("page")).distinct()
            again = earlier.join(
                touched, (F.col("hour_ms") == F.col("hour")) & F.col("url").eqNullSafe(F.col("page")), "left_semi"
            )
            counted = clicks.unionByName(again.select(*clicks.columns))
        totals = counted.groupBy("hour_ms", "url").agg(
            F.count("*").alias("clicks"), F.count_distinct("user_name").alias("users")
        )
        return {"clicks": clicks, "totals": totals}

    _run(known, WriteByBatch(out_dir, outputs), out_dir)
    latest = F.max(F.struct("batch_id", "clicks", "users")).alias("now")
    totals = spark.read.parquet(f"{out_dir}/totals").groupBy("hour_ms", "url").agg(latest)
    return totals.select(F.timestamp_millis("hour_ms").alias("hour_start"), "url", "now.clicks", "now.users")


def stream_sharded_csv_sink(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Clicks streamed into headerless CSV, one folder per source shard, read back.

    The file sink commits each batch's files in its metadata log, and the
    reader lists only committed files, so a restart neither loses nor
    repeats rows.
    """
    stream = click_stream(spark, source, files_per_trigger)
    query = (
        stream.select("click_id", "user_name", "url", "event_ms", "source_shard")
        .writeStream.format("csv").options(**CSV_OPTIONS).partitionBy("source_shard")
        .option("path", f"{out_dir}/csv").option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    data = T.StructType([f for f in SHARDED_CLICKS_SCHEMA.fields if f.name != "source_shard"])
    shard = SHARDED_CLICKS_SCHEMA["source_shard"]
    back = read_csv(spark, f"{out_dir}/csv", data, folder_col=shard)
    return back.select(*SHARDED_CLICKS_SCHEMA.fieldNames())


def text_line_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Text-line files (line_id, file_path, line_no, line) landing under ``source``."""
    return spark.readStream.schema(TEXT_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def stream_text_file_scan(spark: SparkSession, root: str, out_dir: str, files_per_trigger: int = 10_000) -> DataFrame:
    """Lines of plain text files as they appear below the folder ``root``: file_path, line_no, line.

    A file must be complete when it appears. It is read in one micro-batch,
    by several tasks if it is large, and its lines are numbered across them.
    Small files are taken many at a time, as each micro-batch costs seconds.
    """
    files = (
        spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger).text(root)
    )
    writer = WriteByBatch(out_dir, lambda batch, _: {"lines": number_lines(batch, root)})
    # Tasks look up the files of a micro-batch; Spark would start one for each file.
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", default_parallelism(spark)):
        _run(positioned_text(files), writer, out_dir)
    return read_batches(spark, f"{out_dir}/lines")


def stream_socket_replay(spark: SparkSession, log: str, out_dir: str) -> DataFrame:
    """Received lines stored from a line log, each with its position: seq, recv_id, received_at, line.

    The checkpoint holds the position reached. After a failure the lines since
    then are read again from the log (see ``sources.replay``).
    """
    lines = replay.read_line_log(spark, log)
    _run(lines, WriteByBatch(out_dir, lambda batch, _: {"lines": batch}), out_dir)
    return read_batches(spark, f"{out_dir}/lines")


def socket_line_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Received socket lines (recv_id, received_at, line) landing under ``source``."""
    return spark.readStream.schema(SOCKET_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def _print_counts(d: DataFrame) -> Lines:
    return Lines(d.select(tuple_text(F.col("word"), F.col("n")).alias("line")))


def _words(lines: DataFrame, order: list[str]) -> DataFrame:
    """The words of a batch's lines, in blocks. Lines are stored, as they take less room than their words."""
    return tokens(with_blocks(lines.select(*order, "line"), order), "line", [*order, "block"], token_col="word")


def _word_batches(out_dir: str, order: list[str], keep: list[str], prints: list[str]) -> WriteByBatch:
    """Writer of running word counts over lines in ``order``, which are also printed to some line sinks."""

    def outputs(lines: DataFrame, batch_id: int) -> dict:
        words = _words(lines, order)
        carry = carried(words, ["word"], f"{out_dir}/_words", batch_id)
        counted = running_word_count(words, [*order, "pos"], carry=carry).select(*keep, "pos", "word", "n")
        counted = written(counted, f"{out_dir}/counts", batch_id)
        return {"_words": carry.later} | {name: _print_counts(counted) for name in prints}

    return WriteByBatch(out_dir, outputs)


def stream_file_running_word_count(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Running word count over text-line files as they land: line_id, pos, word, n.

    Every update is printed to two line sinks, ``print1`` and ``print2``.
    """
    lines = text_line_stream(spark, source, files_per_trigger)
    _run(lines, _word_batches(out_dir, ["line_id"], ["line_id"], ["print1", "print2"]), out_dir)
    return read_batches(spark, f"{out_dir}/counts")


def socket_running_word_count(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """Running word count over received socket lines: recv_id, pos, word, n; printed to ``print``."""
    lines = socket_line_stream(spark, source, files_per_trigger)
    _run(lines, _word_batches(out_dir, SOCKET_ARRIVAL_ORDER, ["recv_id"], ["print"]), out_dir)
    return read_batches(spark, f"{out_dir}/counts")


def socket_word_triples(spark: SparkSession, source: str, out_dir: str, *, files_per_trigger: int = 1) -> DataFrame:
    """One result per three more occurrences of a word on the socket stream.

    Output word, window_no, n, end_recv_id, end_pos; each result also prints
    to the line sink ``print`` as ``(word,3)``.
    """

    def outputs(batch: DataFrame, batch_id: int) -> dict:
        words = _words(batch, SOCKET_ARRIVAL_ORDER)
        carry = carried(words, ["word"], f"{out_dir}/_words", batch_id)
        windows = word_count_windows(words, 3, [*SOCKET_ARRIVAL_ORDER, "pos"], carry=carry)
        ends = [F.col("recv_id").alias("end_recv_id"), F.col("pos").alias("end_pos")]
        windows = stored(windows.select("word", "window_no", "n", *ends))
        return {"windows": windows, "print": _print_counts(windows), "_words": carry.later}

    _run(socket_line_stream(spark, source, files_per_trigger), WriteByBatch(out_dir, outputs), out_dir)
    return read_batches(spark, f"{out_dir}/windows")


def live_socket_word_count(spark: SparkSession, host: str, port: int, out_dir: str) -> DataFrame:
    """Running word count of lines from a live text socket, until the query stops.

    Words are counted in receiving order (receive time, then position in the
    line); every update is printed to the line sink ``print``. Returns the
    counts written so far once the query ends.
    """
    start_live_socket_word_count(spark, host, port, out_dir).awaitTermination()
    return read_batches(spark, f"{out_dir}/counts")


def start_live_socket_word_count(spark: SparkSession, host: str, port: int, out_dir: str) -> StreamingQuery:
    """Start the live socket word count; the caller stops the returned query."""
    order = ["received_at"]
    return (
        read_socket_stream(spark, host, port).writeStream.foreachBatch(_word_batches(out_dir, order, order, ["print"]))
        .option("checkpointLocation", f"{out_dir}/_checkpoint").start()
    )
