"""Ingest, routing, export and caller-function jobs against SQL, plus property checks."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import pytest

from eddy.plans import exports, ingest, routing
from tests.helpers import duck, rows_of


def test_single_csv_is_one_file_and_refuses_existing_target(spark, data_root, scratch_dir):
    base = f"{data_root}/odd"
    exports.single_csv_export(spark, base, out_dir=scratch_dir)
    files = [f for f in glob.glob(f"{scratch_dir}/user_totals/*") if not os.path.basename(f).startswith(("_", "."))]
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        first = fh.readline()
    assert not first.startswith("user_name")
    with pytest.raises(Exception):
        exports.single_csv_export(spark, base, out_dir=scratch_dir)


def test_csv_round_trip_keeps_odd_values(spark, scratch_dir):
    from eddy.sinks.csv import read_csv, write_csv

    # Made-up values that stress quoting: commas, quotes, spaces, CJK, backslashes, null and empty.
    rows = [("a,b", 1), ('say "hi"', 2), ("  padded  ", 3), ("春雨", 4), ("back\\slash", 5), (None, 6), ("", 7), ("it's", 8)]
    df = spark.createDataFrame(rows, "user_name string, n long")
    write_csv(df, f"{scratch_dir}/t", single_file=True)
    back = read_csv(spark, f"{scratch_dir}/t", df.schema)
    assert Counter(rows_of(back)) == Counter(rows)


def test_shuffle_is_uniform_and_repeatable(spark, data_root):
    base = f"{data_root}/sf0.01"
    a = rows_of(routing.shard_shuffle(spark, base))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows_of(routing.shard_shuffle(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert Counter(a) == Counter(b)
    sizes = Counter(s for _, s in a)
    n = len(a)
    sd = math.sqrt(n * (1 / 16) * (15 / 16))
    assert set(sizes) <= set(range(16))
    for s in range(16):
        assert abs(sizes[s] - n / 16) <= 5 * sd
    other = Counter(rows_of(routing.shard_shuffle(spark, base, seed=7)))
    assert other != Counter(a)


def test_merge_clicks_is_idempotent(spark, scratch_dir):
    import datetime as dt

    from eddy.sources.tables import CLICK_LOG_SCHEMA

    t0 = dt.datetime(2026, 3, 2)
    rows = [
        (1, "a", "/x", 10, t0, 0),
        (2, "b", "/y", 20, t0, 1),
        (2, "b", "/y", 20, t0, 1),
        (3, None, "/z", 30, t0, 2),
        (4, "c", None, None, t0, 3),
        (5, "d", "", 0, t0, 4),
    ]
    batch = spark.createDataFrame(rows, CLICK_LOG_SCHEMA)
    table = f"{scratch_dir}/clean"
    batch.where("click_id = 1").write.parquet(table)
    after = ingest.merge_clicks(spark, table, batch)
    assert sorted(r.click_id for r in after.collect()) == [1, 2, 5]
    again = ingest.merge_clicks(spark, table, batch)
    assert sorted(r.click_id for r in again.collect()) == [1, 2, 5]


def test_synthetic_clicks_properties(spark, data_root):
    from eddy.plans import generate

    base = f"{data_root}/sf0.01"
    df = generate.synthetic_clicks(spark, base)
    rows = rows_of(df, ["seq", "user_name", "url", "timestamp_ms"])
    n = len(rows)
    assert n == 20000
    lists = duck(base).execute("SELECT list_name, value FROM choice_lists").fetchall()
    users = [v for k, v in lists if k == "user"]
    urls = [v for k, v in lists if k == "url"]
    assert sorted(r[0] for r in rows) == list(range(1, n + 1))
    start = min(r[3] for r in rows)
    assert all(r[3] == start + (r[0] - 1) * 1000 for r in rows)
    uc, lc = Counter(r[1] for r in rows), Counter(r[2] for r in rows)
    assert set(uc) <= set(users) and set(lc) <= set(urls)
    for counts, values in ((uc, users), (lc, urls)):
        p = 1 / len(values)
        sd = math.sqrt(n * p * (1 - p))
        for v in values:
            assert abs(counts[v] - n * p) <= 5 * sd
    joint = Counter((r[1], r[2]) for r in rows)
    chi2 = sum((joint[(u, l)] - uc[u] * lc[l] / n) ** 2 / (uc[u] * lc[l] / n) for u in users for l in urls)
    dof = (len(users) - 1) * (len(urls) - 1)
    assert chi2 < dof + 4.5 * math.sqrt(2 * dof)  # far inside the 0.001 critical value
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = rows_of(generate.synthetic_clicks(spark, base), ["seq", "user_name", "url", "timestamp_ms"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert Counter(again) == Counter(rows)
