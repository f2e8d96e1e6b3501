"""Jobs over the click log: running per-user statistics, leaders, traces.

Every job that speaks of "arrival order" numbers the clicks by
(arrived_at, click_id) with ``clicks_in_arrival_order``; exact repeats of a
delivery count as separate clicks unless a job says otherwise. User names and
URLs are exact strings, and null forms a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.render import event_text, print_prefix, tuple_text
from eddy.operators import rolling
from eddy.operators.scan import keyed_running
from eddy.plans.common import clicks_in_arrival_order, deliver
from eddy.sinks.lines import printed_lines
from eddy.sources.tables import CLICK_ARRIVAL_ORDER, read_click_log, table_path

_SEQ_CTE = "WITH s AS (SELECT row_number() OVER (ORDER BY arrived_at, click_id) AS seq, * FROM click_log)"

# Running clicks per user: the position of each click among its user's clicks.
RUNNING_USER_CLICKS_SQL = f"""{_SEQ_CTE}
SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS n FROM s"""


def user_running_clicks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every click emits its user's number of clicks so far (seq, user_name, n).

    Each update is also printed to the line sink ``reduce`` as
    ``reduce::<shard>> (user,n)``.
    """
    clicks = clicks_in_arrival_order(spark, base_dir, ["user_name"])
    counts = rolling.running_count(clicks, ["user_name"]).select("seq", "user_name", "n", "block")
    kept = deliver(
        counts,
        {"reduce": lambda d: printed_lines(d, tuple_text(F.col("user_name"), F.col("n")), label="reduce:", shard=F.col("block"))},
        spark=spark,
        name="user_running_clicks",
        out_dir=out_dir,
    )
    return kept.select("seq", "user_name", "n")


# Running leader: the (count, seq)-largest update so far, so later updates win ties.
RUNNING_TOP_USER_SQL = f"""{_SEQ_CTE},
c AS (SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS n FROM s),
b AS (SELECT seq, max(n) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS top FROM c),
w AS (SELECT b.seq, max(c.seq) AS at_seq FROM b JOIN c ON c.n = b.top AND c.seq <= b.seq GROUP BY b.seq)
SELECT w.seq, c.user_name, c.n FROM w JOIN c ON c.seq = w.at_seq"""


def running_top_user(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """After every click, the most active user so far and that user's count.

    Two chained steps: running counts per user, then the running leader over
    those updates (a tie goes to the later update). Counts print with label
    ``reduce:`` and leaders with ``lastReduce:``.
    """
    clicks = clicks_in_arrival_order(spark, base_dir, ["user_name"])
    counts = rolling.running_count(clicks, ["user_name"]).select("seq", "user_name", "n", "block")
    stored_counts = deliver(
        counts,
        {"reduce": lambda d: printed_lines(d, tuple_text(F.col("user_name"), F.col("n")), label="reduce:", shard=F.col("block"))},
        spark=spark,
        name="running_top_user_counts",
        out_dir=f"{out_dir}/counts" if out_dir else None,
    )
    leaders = rolling.running_leader(stored_counts, "user_name")
    kept = deliver(
        leaders,
        {"lastReduce": lambda d: printed_lines(d, tuple_text(F.col("user_name"), F.col("n")), label="lastReduce:")},
        spark=spark,
        name="running_top_user_leaders",
        out_dir=f"{out_dir}/leaders" if out_dir else None,
    )
    return kept.select("seq", "user_name", "n")


# Final leader: most clicks; among ties, the user whose last click is latest.
FINAL_TOP_USER_SQL = """
SELECT user_name, n FROM (
  SELECT user_name, count(*) AS n, max({'a': arrived_at, 'c': click_id}) AS last_click
  FROM click_log GROUP BY user_name)
ORDER BY n DESC, last_click DESC LIMIT 1"""


def final_top_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user with the most clicks overall, as the running leader ends."""
    clicks = read_click_log(spark, table_path(base_dir, "click_log"))
    return rolling.final_leader(clicks, "user_name", CLICK_ARRIVAL_ORDER)


# Clicks per user over the whole log, repeats included.
USER_CLICK_TOTALS_SQL = "SELECT user_name, count(*) AS n FROM click_log GROUP BY user_name"


def user_final_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total number of clicks of each user (user_name, n)."""
    clicks = read_click_log(spark, table_path(base_dir, "click_log"))
    return clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"))


# Running clicks per URL.
RUNNING_URL_CLICKS_SQL = f"""{_SEQ_CTE}
SELECT seq, url, row_number() OVER (PARTITION BY url ORDER BY seq) AS n FROM s"""


def url_running_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click emits the count of clicks on its URL so far (seq, url, n)."""
    clicks = clicks_in_arrival_order(spark, base_dir, ["url"])
    return rolling.running_count(clicks, ["url"]).select("seq", "url", "n")


_CLICK_FIELDS = ["click_id", "url", "event_ms", "arrived_at", "source_shard"]
_ROLLING_COLUMNS = ["seq", "user_name", "click_id", "url", "event_ms", "arrived_at", "source_shard"]

# Per user: first click's fields with the running maximum of event_ms.
USER_ROLLING_MAX_TIME_SQL = f"""{_SEQ_CTE}
SELECT seq, user_name,
  first_value(click_id) OVER w AS click_id, first_value(url) OVER w AS url,
  max(event_ms) OVER w AS event_ms, first_value(arrived_at) OVER w AS arrived_at,
  first_value(source_shard) OVER w AS source_shard
FROM s WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def user_rolling_max_time(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per user after every click: the first click with event_ms raised to the running max.

    Updates print to the line sink ``max`` with label ``max:`` and a tab.
    """
    clicks = clicks_in_arrival_order(spark, base_dir)
    res = rolling.rolling_max_keep_first(
        clicks, ["user_name"], "event_ms", ["click_id", "url", "arrived_at", "source_shard"]
    ).select(*_ROLLING_COLUMNS, "block")
    kept = deliver(
        res,
        {"max": lambda d: printed_lines(d, event_text(F.col("user_name"), F.col("url"), F.col("event_ms")), label="max:\t", shard=F.col("block"))},
        spark=spark,
        name="user_rolling_max_time",
        out_dir=out_dir,
    )
    return kept.select(*_ROLLING_COLUMNS)


# Per user: the held click changes at a key's first row and at every strictly new maximum.
USER_ROLLING_MAX_BY_TIME_SQL = f"""{_SEQ_CTE},
m AS (SELECT *, max(event_ms) OVER (PARTITION BY user_name ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
      row_number() OVER (PARTITION BY user_name ORDER BY seq) AS k FROM s),
h AS (SELECT seq, max(CASE WHEN k = 1 OR (event_ms IS NOT NULL AND (prev_max IS NULL OR event_ms > prev_max))
        THEN seq END) OVER (PARTITION BY user_name ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS held FROM m)
SELECT h.seq, s.user_name, s.click_id, s.url, s.event_ms, s.arrived_at, s.source_shard
FROM h JOIN s ON s.seq = h.held"""


def user_rolling_max_by_time(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per user after every click: the whole click with the largest event time so far.

    Earlier clicks win ties; a null held time ranks below any time. Updates
    print to the line sink ``maxBy`` with label ``maxBy:`` and a tab.
    """
    clicks = clicks_in_arrival_order(spark, base_dir)
    res = rolling.rolling_max_by(clicks, ["user_name"], "event_ms", _CLICK_FIELDS).select(*_ROLLING_COLUMNS, "block")
    kept = deliver(
        res,
        {"maxBy": lambda d: printed_lines(d, event_text(F.col("user_name"), F.col("url"), F.col("event_ms")), label="maxBy:\t", shard=F.col("block"))},
        spark=spark,
        name="user_rolling_max_by_time",
        out_dir=out_dir,
    )
    return kept.select(*_ROLLING_COLUMNS)


# Count windows of three clicks per user.
USER_CLICK_TRIPLES_SQL = f"""{_SEQ_CTE},
c AS (SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS k FROM s)
SELECT user_name, k // 3 AS window_no, CAST(3 AS BIGINT) AS n, seq AS end_seq FROM c WHERE k % 3 = 0"""


def user_click_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per complete window of three clicks of a user, in arrival order."""
    clicks = clicks_in_arrival_order(spark, base_dir, ["user_name"])
    return rolling.count_windows(clicks, ["user_name"], 3)


# Watermark after each click: running maximum event time less 2 s less 1 ms.
CLICK_WATERMARK_TRACE_SQL = f"""{_SEQ_CTE}
SELECT seq, click_id, user_name, url, event_ms, arrived_at, source_shard,
  max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2001 AS watermark_ms
FROM s"""

OUT_OF_ORDER_MS = 2000  # bounded out-of-orderness of event time


def click_watermark_trace(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every click unchanged, with the watermark in force after it.

    watermark_ms is the largest event_ms so far less the 2 s bound less 1 ms;
    null until an event time is seen. Rows print to the line sink ``trace``.
    """
    clicks = clicks_in_arrival_order(spark, base_dir)
    traced = keyed_running(clicks, [], [("_max_ms", "max", F.col("event_ms"))])
    res = traced.select(
        "seq", "click_id", "user_name", "url", "event_ms", "arrived_at", "source_shard",
        (F.col("_max_ms") - F.lit(OUT_OF_ORDER_MS + 1)).alias("watermark_ms"),
        "block",
    )
    kept = deliver(
        res,
        {"trace": lambda d: printed_lines(d, event_text(F.col("user_name"), F.col("url"), F.col("event_ms")), shard=F.col("block"))},
        spark=spark,
        name="click_watermark_trace",
        out_dir=out_dir,
    )
    return kept.drop("block")


# Late clicks: event time at or behind the watermark set by earlier clicks.
LATE_CLICKS_SQL = f"""{_SEQ_CTE},
w AS (SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm FROM s)
SELECT seq, click_id, user_name, event_ms, wm AS watermark_ms FROM w
WHERE event_ms IS NOT NULL AND wm IS NOT NULL AND event_ms <= wm"""


def late_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks whose event time is at or behind the 2-second watermark before them.

    A late row never raises the running maximum, so the inclusive maximum
    equals the maximum of earlier rows exactly for late rows.
    """
    clicks = clicks_in_arrival_order(spark, base_dir, ["click_id", "user_name", "event_ms"])
    traced = keyed_running(clicks, [], [("_max_ms", "max", F.col("event_ms"))])
    wm = F.col("_max_ms") - F.lit(OUT_OF_ORDER_MS + 1)
    return traced.where(F.col("event_ms").isNotNull() & (F.col("event_ms") <= wm)).select(
        "seq", "click_id", "user_name", "event_ms", wm.alias("watermark_ms")
    )


# The click record's text form.
RENDERED_CLICK_LINES_SQL = f"""{_SEQ_CTE}
SELECT seq, 'Event{{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')
  || ''', timestamp=''' || coalesce(strftime(epoch_ms(event_ms), '%Y-%m-%d %H:%M:%S') || '.'
  || regexp_replace(lpad(CAST(((event_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0{{1,2}}$', ''), 'null')
  || '''}}' AS line FROM s"""


def rendered_click_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every click as ``Event{user='…', url='…', timestamp='…'}``, written to a text sink."""
    clicks = clicks_in_arrival_order(spark, base_dir, ["user_name", "url", "event_ms"])
    res = clicks.select("seq", event_text(F.col("user_name"), F.col("url"), F.col("event_ms")).alias("line"))
    return deliver(
        res,
        {"events": lambda d: d.select("line")},
        spark=spark,
        name="rendered_click_lines",
        out_dir=out_dir,
    )


# Running per-user counts printed by the source shard that emitted each click.
LABELLED_PRINT_LINES_SQL = f"""{_SEQ_CTE}
SELECT seq, 'reduce::' || (source_shard + 1) || '> (' || coalesce(user_name, 'null') || ','
  || row_number() OVER (PARTITION BY user_name ORDER BY seq) || ')' AS line FROM s"""


def labelled_print_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-user counts as ``reduce::<shard>> (user,n)`` lines, shard = source_shard + 1."""
    clicks = clicks_in_arrival_order(spark, base_dir, ["user_name", "source_shard"])
    counts = rolling.running_count(clicks, ["user_name"])
    res = counts.select(
        "seq",
        F.concat(
            print_prefix("reduce:", F.col("source_shard")), tuple_text(F.col("user_name"), F.col("n"))
        ).alias("line"),
    )
    return deliver(res, {"reduce": lambda d: d.select("line")}, spark=spark, name="labelled_print_lines", out_dir=out_dir)


# Deliveries seen more than once.
REPEATED_CLICKS_SQL = """SELECT click_id, count(*) AS copies, max(user_name) AS user_name
FROM click_log GROUP BY click_id HAVING count(*) > 1"""


def repeated_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click ids delivered more than once, with the number of copies and the user."""
    clicks = read_click_log(spark, table_path(base_dir, "click_log"))
    return (
        clicks.groupBy("click_id", "user_name")  # copies are equal in every column
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("click_id", "copies", "user_name")
    )


# Clicks per URL over the whole log, repeats included.
URL_CLICK_TOTALS_SQL = "SELECT url, count(*) AS n FROM click_log GROUP BY url"


def url_final_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total clicks of each URL (url, n): the last value of the running URL count."""
    clicks = read_click_log(spark, table_path(base_dir, "click_log"))
    return clicks.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
