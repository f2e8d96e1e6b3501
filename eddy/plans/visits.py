"""How users move through the site: visits, moves between pages, return on later days.

Clicks without a user are left out, and repeated deliveries count once unless
a job says otherwise. Users, URLs and pages are exact strings. A user's clicks
are followed in event-time order over blocks of the whole log, so a very
active user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators.ordering import with_sequence
from eddy.operators.rolling import running_count
from eddy.operators.scan import keyed_previous, keyed_running
from eddy.session import stored
from eddy.sources.tables import CLICK_ARRIVAL_ORDER, ROW_TAG, read_click_log, table_path

VISIT_GAP_MS = 30 * 60 * 1000  # a longer pause ends a visit
TRIPLE = 3


def _followed_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each timed click of a known user once, in event-time order, with the user's ``previous`` click."""
    clicks = read_click_log(spark, table_path(base_dir, "click_log"))
    known = clicks.where("user_name IS NOT NULL AND event_ms IS NOT NULL")
    distinct = known.select("click_id", "user_name", "url", "event_ms").distinct()
    ordered = with_sequence(distinct, ["event_ms", "click_id"], keep=["user_name", "url", "event_ms"])
    return keyed_previous(ordered, ["user_name"], ["event_ms", "url"])


_FOLLOWED_CTE = """WITH d AS (SELECT DISTINCT click_id, user_name, url, event_ms FROM click_log
  WHERE user_name IS NOT NULL AND event_ms IS NOT NULL),
f AS (SELECT *, event_ms - lag(event_ms) OVER w AS pause, lag(url) OVER w AS last_url FROM d
  WINDOW w AS (PARTITION BY user_name ORDER BY event_ms, click_id))"""

# Visits of each user, split at pauses of over half an hour.
USER_CLICK_SESSIONS_SQL = f"""{_FOLLOWED_CTE},
s AS (SELECT * EXCLUDE last_url, sum(CASE WHEN pause <= 1800000 THEN 0 ELSE 1 END)
  OVER (PARTITION BY user_name ORDER BY event_ms, click_id) AS session_no FROM f)
SELECT user_name, session_no, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS clicks,
  arg_min({{'u': url}}, {{'t': event_ms, 'c': click_id}}).u AS first_url,
  arg_max({{'u': url}}, {{'t': event_ms, 'c': click_id}}).u AS last_url
FROM s GROUP BY user_name, session_no"""


def user_click_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's visits, numbered in time order, with span, clicks, first and last URL.

    A click over half an hour after the user's previous one starts a new visit.
    """
    clicks = _followed_clicks(spark, base_dir)
    pause = F.col("event_ms") - F.col("previous.event_ms")
    starts = F.when(pause <= VISIT_GAP_MS, 0).otherwise(1).cast("long")
    visits = keyed_running(stored(clicks.withColumn("starts", starts).drop("previous")), ["user_name"],
                           [("session_no", "sum", F.col("starts"))])
    ends = visits.groupBy("user_name", "session_no").agg(
        F.min("event_ms").alias("start_ms"),
        F.max("event_ms").alias("end_ms"),
        F.count("*").alias("clicks"),
        F.min(F.struct("seq", "url")).alias("first"),
        F.max(F.struct("seq", "url")).alias("last"),
    )
    return ends.select(
        "user_name", "session_no", "start_ms", "end_ms", "clicks",
        F.col("first.url").alias("first_url"), F.col("last.url").alias("last_url"),
    )


# Moves between pages within half an hour; clicks without a URL are not followed.
PAGE_TRANSITIONS_SQL = f"""{_FOLLOWED_CTE.replace("event_ms IS NOT NULL", "event_ms IS NOT NULL AND url IS NOT NULL")}
SELECT split_part(last_url, '?', 1) AS from_page, split_part(url, '?', 1) AS to_page,
  count(*) AS moves, count(DISTINCT user_name) AS users
FROM f WHERE pause <= 1800000 GROUP BY ALL"""


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often one page is followed directly by another, and by how many users.

    A page is the URL before its first question mark. The same user's next
    click is a move if it comes within half an hour. Clicks without a URL are
    left out before clicks are paired.
    """
    clicks = read_click_log(spark, table_path(base_dir, "click_log"))
    known = clicks.where("user_name IS NOT NULL AND event_ms IS NOT NULL AND url IS NOT NULL")
    paged = known.select("click_id", "user_name", "event_ms", F.substring_index("url", "?", 1).alias("page"))
    ordered = with_sequence(paged.distinct(), ["event_ms", "click_id"], keep=["user_name", "page", "event_ms"])
    moves = keyed_previous(ordered, ["user_name"], ["event_ms", "page"]).where(
        F.col("event_ms") - F.col("previous.event_ms") <= VISIT_GAP_MS
    )
    by_user = moves.groupBy(F.col("previous.page").alias("from_page"), F.col("page").alias("to_page"), "user_name")
    return (
        by_user.agg(F.count("*").alias("n"))
        .groupBy("from_page", "to_page")
        .agg(F.sum("n").alias("moves"), F.count("*").alias("users"))
    )


# Users by first day and days since, over days of arrival.
DAILY_USER_RETENTION_SQL = """WITH d AS (SELECT DISTINCT user_name, CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS day
  FROM click_log WHERE user_name IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_name) AS first_day FROM d)
SELECT first_day, CAST(day - first_day AS INTEGER) AS day_offset, count(*) AS users FROM f GROUP BY ALL"""


def daily_user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on each day (UTC, by arrival), how many click on each later day."""
    clicks = read_click_log(spark, table_path(base_dir, "click_log")).where("user_name IS NOT NULL")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    days = clicks.select("user_name", day.alias("day")).distinct()  # a user has one row per day at most
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_name")))
    return first.groupBy("first_day", F.date_diff("day", "first_day").alias("day_offset")).agg(
        F.count("*").alias("users")
    )


# Windows of three clicks in event-time order, and whether arrival order fills them otherwise.
USER_CLICK_TRIPLES_EVENT_TIME_SQL = """WITH r AS (SELECT user_name, click_id, event_ms,
    row_number() OVER (PARTITION BY user_name ORDER BY event_ms, arrived_at, click_id) AS e,
    row_number() OVER (PARTITION BY user_name ORDER BY arrived_at, click_id) AS a
  FROM click_log WHERE event_ms IS NOT NULL),
x AS (SELECT user_name, (e + 2) // 3 AS k, list(click_id ORDER BY click_id) AS ids,
    max(CASE WHEN e % 3 = 0 THEN click_id END) AS end_click_id, max(event_ms) AS end_event_ms
  FROM r GROUP BY ALL HAVING count(*) = 3),
y AS (SELECT user_name, (a + 2) // 3 AS k, list(click_id ORDER BY click_id) AS ids FROM r GROUP BY ALL)
SELECT x.user_name, x.k AS window_no, CAST(3 AS BIGINT) AS n, end_click_id, end_event_ms, x.ids <> y.ids AS changed
FROM x JOIN y ON x.user_name IS NOT DISTINCT FROM y.user_name AND x.k = y.k"""


def user_click_triples_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete windows of three clicks per user in event-time order, repeats included.

    ``changed`` tells whether the same window in arrival order holds other
    clicks. Clicks without an event time are left out; null is a user.
    """
    clicks = read_click_log(spark, table_path(base_dir, "click_log"), tag_rows=True).where("event_ms IS NOT NULL")

    def numbered(order: list[str], by_event: bool) -> DataFrame:
        ordered = with_sequence(clicks, order, tiebreak=ROW_TAG, keep=["user_name", "click_id", "event_ms"])
        return running_count(ordered, ["user_name"]).select(
            "user_name", F.ceil(F.col("n") / TRIPLE).alias("window_no"), "n", "click_id", "event_ms",
            F.lit(by_event).alias("by_event"),
        )

    both = numbered(["event_ms", *CLICK_ARRIVAL_ORDER], True).union(numbered(CLICK_ARRIVAL_ORDER, False))
    here = F.col("by_event")
    windows = both.groupBy("user_name", "window_no").agg(
        F.sort_array(F.collect_list(F.when(here, F.col("click_id")))).alias("ids"),
        F.sort_array(F.collect_list(F.when(~here, F.col("click_id")))).alias("arrived_ids"),
        F.max(F.when(here, F.struct("n", "click_id", "event_ms"))).alias("end"),
    )
    return windows.where(F.size("ids") == TRIPLE).select(
        "user_name", "window_no", F.lit(TRIPLE).cast("long").alias("n"),
        F.col("end.click_id").alias("end_click_id"), F.col("end.event_ms").alias("end_event_ms"),
        (F.col("ids") != F.col("arrived_ids")).alias("changed"),
    )
