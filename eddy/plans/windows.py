"""Windowed jobs over the click log: sliding and tumbling counts, first clicks,
top users per window, and sketches of delays and distinct users.

Arrival-time windows use arrived_at; event-time windows use event_ms as
epoch milliseconds and leave out clicks without an event time. Batch jobs
count every row: a watermark only drops late rows on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.render import tuple_text
from eddy.functions.udf import Accumulator, aggregate_with
from eddy.operators import approx
from eddy.operators.windows import event_time, top_key_per_window, window_counts, window_first_row, with_event_time
from eddy.plans.common import deliver
from eddy.sources.tables import read_click_log, table_path


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_click_log(spark, table_path(base_dir, "click_log"))


def _windows_sql(time_expr: str, size_s: int, slide_s: int, keys: str, where: str = "TRUE") -> str:
    size_us, slide_us = size_s * 1_000_000, slide_s * 1_000_000
    offsets = ", ".join(f"({i})" for i in range(size_s // slide_s))
    return f"""WITH b AS (SELECT {keys}, {time_expr} AS t FROM click_log WHERE {where}),
w AS (SELECT {keys}, (t // {slide_us} - o) * {slide_us} AS ws FROM b, (VALUES {offsets}) v(o))
SELECT {keys}, make_timestamp(ws) AS window_start, make_timestamp(ws + {size_us}) AS window_end, count(*) AS n
FROM w GROUP BY ALL"""


# Clicks per user in 10 s windows sliding by 5 s, by arrival time.
ARRIVAL_SLIDING_USER_CLICKS_SQL = _windows_sql("epoch_us(arrived_at)", 10, 5, "user_name")


def sliding_user_clicks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks per user in 10-second windows sliding every 5 seconds of arrival time.

    Event time and a 2-second out-of-order watermark are assigned first, as a
    stream form of this job needs them; the windows themselves use arrival
    time. Each (user,count) result prints to the line sink ``windows``.
    """
    clicks = with_event_time(_clicks(spark, base_dir), "event_ms")
    counts = window_counts(clicks, ["user_name"], "arrived_at", "10 seconds", "5 seconds")
    return deliver(
        counts,
        {"windows": lambda d: d.select(tuple_text(F.col("user_name"), F.col("n")).alias("line"))},
        spark=spark,
        name="sliding_user_clicks",
        out_dir=out_dir,
    )


# Clicks per user in 10 s tumbling windows of event time.
EVENT_TUMBLING_USER_CLICKS_SQL = _windows_sql("event_ms * 1000", 10, 10, "user_name", "event_ms IS NOT NULL")


def tumbling_user_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user in 10-second tumbling windows of event time."""
    clicks = _clicks(spark, base_dir).where(F.col("event_ms").isNotNull())
    return window_counts(clicks.withColumn("event_time", event_time(F.col("event_ms"))), ["user_name"], "event_time", "10 seconds")


# Clicks per user in 10 s windows sliding by 5 s of event time.
EVENT_SLIDING_USER_CLICKS_SQL = _windows_sql("event_ms * 1000", 10, 5, "user_name", "event_ms IS NOT NULL")


def event_time_sliding_user_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user in 10-second windows sliding every 5 seconds of event time."""
    clicks = _clicks(spark, base_dir).where(F.col("event_ms").isNotNull())
    return window_counts(
        clicks.withColumn("event_time", event_time(F.col("event_ms"))), ["user_name"], "event_time", "10 seconds", "5 seconds"
    )


# First click and count per user and 10 s arrival window.
WINDOW_FIRST_CLICK_SQL = """WITH b AS (SELECT *, epoch_us(arrived_at) // 10000000 * 10000000 AS ws FROM click_log),
f AS (SELECT user_name, ws, arg_min({'c': click_id, 'u': url, 'e': event_ms}, (arrived_at, click_id)) AS r,
  count(*) AS n FROM b GROUP BY user_name, ws)
SELECT user_name, make_timestamp(ws) AS window_start, r.c AS click_id, r.u AS url, r.e AS event_ms, n FROM f"""


def window_first_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and 10-second arrival window: the first click and the click count."""
    return window_first_row(
        _clicks(spark, base_dir), ["user_name"], "arrived_at", "10 seconds",
        ["arrived_at", "click_id"], ["click_id", "url", "event_ms"],
    )


# Busiest user per sliding arrival window; only the count is fixed under ties.
SLIDING_TOP_USER_COUNTS_SQL = """WITH c AS (""" + ARRIVAL_SLIDING_USER_CLICKS_SQL + """)
SELECT window_start, max(n) AS n FROM c GROUP BY window_start"""


def sliding_top_user_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each 10-second window sliding by 5 seconds of arrival time, a busiest user."""
    counts = window_counts(_clicks(spark, base_dir), ["user_name"], "arrived_at", "10 seconds", "5 seconds")
    return top_key_per_window(counts, "user_name")


# Clicks per URL per one-minute tumbling window of event time.
URL_MINUTE_CLICKS_SQL = """WITH b AS (SELECT url, event_ms * 1000 // 60000000 * 60000000 AS ws FROM click_log WHERE event_ms IS NOT NULL)
SELECT url, make_timestamp(ws) AS window_start, count(*) AS n FROM b GROUP BY url, ws"""


def url_minute_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per URL per one-minute tumbling window of event time."""
    clicks = _clicks(spark, base_dir).where(F.col("event_ms").isNotNull())
    counts = window_counts(clicks.withColumn("event_time", event_time(F.col("event_ms"))), ["url"], "event_time", "1 minute")
    return counts.select("url", "window_start", "n")


DELAY_PROBABILITIES = [0.5, 0.9, 0.99, 0.999]


def approx_click_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source shard: rows used and estimated delay quantiles (arrival - event time, ms).

    The delay uses arrival time floored to milliseconds; the estimates have
    rank error at most 1/10000 of the shard's rows.
    """
    clicks = _clicks(spark, base_dir).where(F.col("event_ms").isNotNull())
    micros = F.unix_micros(F.col("arrived_at"))
    delay = (micros - F.pmod(micros, F.lit(1000))) / 1000 - F.col("event_ms")
    q = approx.approx_quantiles(delay.cast("long"), DELAY_PROBABILITIES)
    res = clicks.groupBy("source_shard").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    names = ["p50_ms", "p90_ms", "p99_ms", "p999_ms"]
    return res.select("source_shard", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_users_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of event time: exact clicks and estimated distinct users (HyperLogLog)."""
    clicks = _clicks(spark, base_dir).where(F.col("event_ms").isNotNull() & F.col("user_name").isNotNull())
    return (
        clicks.groupBy(F.window(event_time(F.col("event_ms")), "1 hour").alias("_w"))
        .agg(F.count(F.lit(1)).alias("clicks"), approx.approx_distinct(F.col("user_name")).alias("est_users"))
        .select(F.col("_w.start").alias("window_start"), "clicks", "est_users")
    )


def approx_top_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most clicked URLs (share >= 0.001 of non-null URLs) with estimated counts."""
    return approx.heavy_hitters(_clicks(spark, base_dir), "url", support=0.001, error=0.0001).select("url", "est_n")


class ClickCounter(Accumulator):
    """Accumulator counting rows: starts at 0, adds 1 per row, merges by addition."""

    def create(self) -> int:
        return 0

    def add(self, acc: int, row: dict) -> int:
        return acc + 1

    def merge(self, a: int, b: int) -> int:
        return a + b

    def result(self, acc: int) -> int:
        return acc


def custom_window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user sliding arrival-window counts through a caller's accumulator.

    Rows are first assigned to their 10-second windows sliding by 5 seconds;
    the accumulator then runs per (user, window), partially per task and
    merged per key. Equals ``sliding_user_clicks`` without the sink.
    """
    clicks = _clicks(spark, base_dir).select(
        "user_name", F.window("arrived_at", "10 seconds", "5 seconds").alias("_w")
    )
    windowed = clicks.select(
        "user_name", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    )
    return aggregate_with(
        windowed, ["user_name", "window_start", "window_end"], ClickCounter(), [],
        state_type="long", result_type="long", out="n",
    )
