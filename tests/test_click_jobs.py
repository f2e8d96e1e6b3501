"""Click-log jobs against SQL statements of the same results, run in DuckDB."""

from __future__ import annotations

import pytest

from eddy.plans import clicks
from tests.helpers import assert_matches_sql, duck

CASES = [
    ("user_running_clicks", clicks.RUNNING_USER_CLICKS_SQL),
    ("running_top_user", clicks.RUNNING_TOP_USER_SQL),
    ("final_top_user", clicks.FINAL_TOP_USER_SQL),
    ("user_final_clicks", clicks.USER_CLICK_TOTALS_SQL),
    ("url_running_clicks", clicks.RUNNING_URL_CLICKS_SQL),
    ("user_rolling_max_time", clicks.USER_ROLLING_MAX_TIME_SQL),
    ("user_rolling_max_by_time", clicks.USER_ROLLING_MAX_BY_TIME_SQL),
    ("user_click_triples", clicks.USER_CLICK_TRIPLES_SQL),
    ("click_watermark_trace", clicks.CLICK_WATERMARK_TRACE_SQL),
    ("late_clicks", clicks.LATE_CLICKS_SQL),
    ("rendered_click_lines", clicks.RENDERED_CLICK_LINES_SQL),
    ("labelled_print_lines", clicks.LABELLED_PRINT_LINES_SQL),
    ("repeated_clicks", clicks.REPEATED_CLICKS_SQL),
    ("url_final_clicks", clicks.URL_CLICK_TOTALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_click_job_matches_sql(spark, data_root, name, sql):
    # The odd table set holds nulls, repeated deliveries and repeated keys.
    base = f"{data_root}/odd"
    df = getattr(clicks, name)(spark, base)
    assert_matches_sql(df, duck(base), sql, name)


def test_running_counts_are_printed_with_label(spark, small_dir, scratch_dir):
    import re

    out = f"{scratch_dir}/sinks"
    rows = clicks.user_running_clicks(spark, small_dir, out_dir=out).count()
    lines = [r.value for r in spark.read.option("lineSep", "\n").text(f"{out}/reduce").collect()]
    assert len(lines) == rows
    assert all(re.match(r"^reduce::\d+> \(.*,\d+\)$", line, re.S) for line in lines), lines[:3]


def test_text_running_counts_reach_both_sinks(spark, scratch_dir):
    import os

    from eddy.plans import text

    os.makedirs(f"{scratch_dir}/files/a b")
    with open(f"{scratch_dir}/files/a b/é.txt", "w", encoding="utf-8", newline="") as file:
        file.write("b a\r\n\na  a \n")
    out = f"{scratch_dir}/words"
    counts = text.file_running_word_count(spark, f"{scratch_dir}/files", out_dir=out).collect()
    assert sorted(tuple(r) for r in counts) == [
        ("a b/é.txt", 1, 0, "b", 1), ("a b/é.txt", 1, 1, "a", 1), ("a b/é.txt", 2, 0, "", 1),
        ("a b/é.txt", 3, 0, "a", 2), ("a b/é.txt", 3, 1, "", 2), ("a b/é.txt", 3, 2, "a", 3),
    ]
    rows = len(counts)
    first = sorted(r.value for r in spark.read.option("lineSep", "\n").text(f"{out}/print1").collect())
    second = sorted(r.value for r in spark.read.option("lineSep", "\n").text(f"{out}/print2").collect())
    assert len(first) == rows and first == second
