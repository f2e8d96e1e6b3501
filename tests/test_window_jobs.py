"""Window and sketch jobs: exact ones against SQL, estimates against their error bounds."""

from __future__ import annotations

import pytest

from eddy.plans import text, windows
from tests.helpers import assert_matches_sql, duck, rows_of

CASES = [
    ("sliding_user_clicks", windows.ARRIVAL_SLIDING_USER_CLICKS_SQL),
    ("tumbling_user_clicks", windows.EVENT_TUMBLING_USER_CLICKS_SQL),
    ("event_time_sliding_user_clicks", windows.EVENT_SLIDING_USER_CLICKS_SQL),
    ("window_first_click", windows.WINDOW_FIRST_CLICK_SQL),
    ("url_minute_clicks", windows.URL_MINUTE_CLICKS_SQL),
    ("custom_window_aggregate", windows.ARRIVAL_SLIDING_USER_CLICKS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_window_job_matches_sql(spark, data_root, name, sql):
    base = f"{data_root}/odd"
    df = getattr(windows, name)(spark, base)
    assert_matches_sql(df, duck(base), sql, name)


def test_sliding_top_user_has_top_count(spark, data_root):
    base = f"{data_root}/odd"
    con = duck(base)
    df = windows.sliding_top_user_per_window(spark, base)
    got = {r[0]: r[2] for r in rows_of(df, ["window_start", "user_name", "n"])}
    expected = dict(con.execute(f"SELECT strftime(window_start, '%Y-%m-%dT%H:%M:%S'), n FROM ({windows.SLIDING_TOP_USER_COUNTS_SQL})").fetchall())
    assert got == expected
    # The reported user really has that many clicks in the window.
    counts = {(r[0], r[1]): r[2] for r in con.execute(
        f"SELECT strftime(window_start, '%Y-%m-%dT%H:%M:%S'), user_name, n FROM ({windows.ARRIVAL_SLIDING_USER_CLICKS_SQL})").fetchall()}
    for ws, user, n in rows_of(df, ["window_start", "user_name", "n"]):
        assert counts[(ws, user)] == n


def _check_heavy(got: dict, exact: dict, total: int):
    for key, c in exact.items():
        if c >= 0.001 * total:
            assert key in got, key
    for key, est in got.items():
        c = exact[key]
        assert c >= 0.0009 * total
        assert c - 0.0001 * total <= est <= c


def test_approx_top_urls_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    con = duck(base)
    exact = dict(con.execute("SELECT url, count(*) FROM click_log WHERE url IS NOT NULL GROUP BY url").fetchall())
    got = dict(rows_of(windows.approx_top_urls(spark, base)))
    _check_heavy(got, exact, sum(exact.values()))


def test_approx_heavy_words_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    con = duck(base)
    exact = dict(con.execute(text.WORD_TOTALS_SQL).fetchall())
    got = dict(rows_of(text.approx_heavy_words(spark, base)))
    _check_heavy(got, exact, sum(exact.values()))


def test_heavy_hitters_small_k_keeps_guarantee(spark):
    from eddy.operators.approx import heavy_hitters

    # Many distinct values force the per-task summaries to shrink.
    rows = [("hot",)] * 300 + [("warm",)] * 120 + [(f"v{i}",) for i in range(600)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "w string").repartition(4)
    got = dict(rows_of(heavy_hitters(df, "w", support=0.1, error=0.05)))
    total = 1020
    assert set(got) == {"hot", "warm"}
    assert 300 - 0.05 * total <= got["hot"] <= 300
    assert 120 - 0.05 * total <= got["warm"] <= 120


def test_distinct_words_per_file_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    con = duck(base)
    exact = dict(con.execute(
        text._TOKENS_CTE.format(table="text_lines") + "\nSELECT file_path, count(DISTINCT word) FROM t GROUP BY file_path").fetchall())
    got = dict(rows_of(text.approx_distinct_words_per_file(spark, base)))
    assert set(got) == set(exact)
    for f, d in exact.items():
        assert abs(got[f] - d) <= max(2 if d < 40 else 0, 0.05 * d), (f, got[f], d)


def test_users_per_hour_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    con = duck(base)
    exact = {r[0]: (r[1], r[2]) for r in con.execute(
        "SELECT strftime(make_timestamp(event_ms * 1000 // 3600000000 * 3600000000), '%Y-%m-%dT%H:%M:%S'), count(*), count(DISTINCT user_name) "
        "FROM click_log WHERE event_ms IS NOT NULL AND user_name IS NOT NULL GROUP BY 1").fetchall()}
    got = {r[0]: (r[1], r[2]) for r in rows_of(windows.approx_users_per_hour(spark, base))}
    assert set(got) == set(exact)
    for h, (clicks, users) in exact.items():
        assert got[h][0] == clicks
        assert abs(got[h][1] - users) <= max(2 if users < 40 else 0, 0.05 * users)


def test_delay_quantiles_within_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    con = duck(base)
    delays = {}
    for shard, d in con.execute(
        "SELECT source_shard, epoch_us(arrived_at) // 1000 - event_ms FROM click_log WHERE event_ms IS NOT NULL").fetchall():
        delays.setdefault(shard, []).append(d)
    got = rows_of(windows.approx_click_delay_quantiles(spark, base))
    assert {r[0] for r in got} == set(delays)
    for shard, rows, *qs in got:
        ds = sorted(delays[shard])
        assert rows == len(ds)
        for q, est in zip(windows.DELAY_PROBABILITIES, qs):
            lo = sum(1 for d in ds if d < est)
            hi = sum(1 for d in ds if d <= est)
            target = q * rows
            assert lo - 0.001 * rows <= target <= hi + 0.001 * rows, (shard, q, est)
