"""Operators on small hand-built rows, against plain Python folds of the same rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eddy.operators import rolling
from eddy.operators.ordering import with_blocks, with_sequence
from eddy.operators.scan import keyed_running

SCHEMA = "seq long, user string, url string, ts long"

# Made up for the tests: equal times, a first row without a time, and one that is out of order.
CLICKS = [
    (1, "mia", "/start", None),
    (2, "olu", "/cart", 700),
    (3, "olu", "/pay", 700),
    (4, "mia", "/help", 950),
    (5, "olu", "/late", 300),
    (6, "mia", "/again", 950),
    (7, "mia", "/end", 960),
]


def _blocked(spark, rows, blocks=3):
    return with_blocks(spark.createDataFrame(rows, SCHEMA), ["seq"], num_blocks=blocks)


def test_running_counts_and_leader(spark):
    counts = rolling.running_count(_blocked(spark, CLICKS), ["user"])
    assert [r.n for r in counts.orderBy("seq").collect()] == [1, 1, 2, 2, 3, 3, 4]
    lead = rolling.running_leader(counts, "user").orderBy("seq").collect()
    # On equal counts the later click leads.
    assert "".join(r.user[0] for r in lead) == "moomomm"
    assert [r.n for r in lead] == [1, 1, 2, 2, 3, 3, 4]


def test_rolling_max_keeps_first_row(spark):
    res = rolling.rolling_max_keep_first(_blocked(spark, CLICKS), ["user"], "ts", ["url"]).orderBy("seq").collect()
    assert {(r.user, r.url) for r in res} == {("mia", "/start"), ("olu", "/cart")}
    assert [r.ts for r in res] == [None, 700, 700, 950, 700, 950, 960]


def test_equal_times_max_by_keeps_earlier_row(spark):
    res = rolling.rolling_max_by(_blocked(spark, CLICKS), ["user"], "ts", ["url"]).orderBy("seq").collect()
    assert [r.url for r in res] == ["/start", "/cart", "/cart", "/help", "/cart", "/help", "/end"]


def test_watermark_never_falls(spark):
    res = keyed_running(_blocked(spark, CLICKS), [], [("m", "max", F.col("ts"))]).orderBy("seq").collect()
    assert [r.m for r in res] == [None, 700, 700, 950, 950, 950, 960]


def test_count_windows_never_emit_the_remainder(spark):
    words = "a b a a b a".split(" ")
    df = with_blocks(spark.createDataFrame([(i, w) for i, w in enumerate(words)], "seq long, word string"), ["seq"], num_blocks=2)
    res = rolling.count_windows(df, ["word"], 3).collect()
    assert [(r.word, r.window_no, r.n) for r in res] == [("a", 1, 3)]


def _fold(rows, key, step, init):
    state, out = {}, {}
    for row in rows:
        k = key(row)
        state[k] = step(state[k], row) if k in state else init(row)
        out[row[0]] = state[k]
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scans_equal_python_folds_on_skewed_random_rows(spark, seed):
    rnd = random.Random(seed)
    users = ["hot"] * 8 + ["a", "b", None, "", "A"]
    rows = [(i + 1, rnd.choice(users), rnd.choice(["/x", None, ""]), rnd.choice([None, 5, 7, 7, 9, rnd.randint(0, 20)]))
            for i in range(300)]
    df = with_blocks(spark.createDataFrame(rows, SCHEMA), ["seq"], num_blocks=5)

    counts = {r.seq: r.n for r in rolling.running_count(df, ["user"]).collect()}
    assert counts == _fold(rows, lambda r: r[1], lambda s, r: s + 1, lambda r: 1)

    got = {r.seq: (r.url, r.ts) for r in rolling.rolling_max_keep_first(df, ["user"], "ts", ["url"]).collect()}

    def mx(a, b):
        return b if a is None else a if b is None else max(a, b)

    exp = _fold(rows, lambda r: r[1], lambda s, r: (s[0], mx(s[1], r[3])), lambda r: (r[2], r[3]))
    assert got == exp

    got_by = {r.seq: (r.url, r.ts) for r in rolling.rolling_max_by(df, ["user"], "ts", ["url"]).collect()}

    def better(s, r):
        if r[3] is not None and (s[1] is None or r[3] > s[1]):
            return (r[2], r[3])
        return s

    assert got_by == _fold(rows, lambda r: r[1], better, lambda r: (r[2], r[3]))

    lead = {r.seq: (r.user, r.n) for r in rolling.running_leader(rolling.running_count(df, ["user"]), "user").collect()}
    leader, cnt, exp_lead = None, {}, {}
    for s, u, _, _ in rows:
        cnt[u] = cnt.get(u, 0) + 1
        if leader is None or not leader[1] > cnt[u]:
            leader = (u, cnt[u])
        exp_lead[s] = leader
    assert lead == exp_lead


def test_sequence_numbers_copies_consecutively(spark):
    # Many identical rows (one delivery repeated) plus a few others.
    rows = [(5, "x")] * 50 + [(1, "a"), (9, "b"), (5, "y")]
    df = spark.createDataFrame(rows, "t long, v string").withColumn("tag", F.monotonically_increasing_id())
    res = with_sequence(df, ["t", "v"], tiebreak="tag", num_blocks=4).collect()
    seqs = sorted(r.seq for r in res)
    assert seqs == list(range(1, 54))
    order = [(r.t, r.v) for r in sorted(res, key=lambda r: r.seq)]
    assert order == sorted(order)


def test_builtin_paths_have_no_python_operators(spark, data_root):
    from eddy.plans.common import clicks_in_arrival_order

    clicks = clicks_in_arrival_order(spark, f"{data_root}/sf0.001")
    plan = rolling.running_leader(rolling.running_count(clicks, ["user_name"]), "user_name")
    text = plan._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_running_sum_and_word_windows_on_repeated_words(spark):
    from eddy.operators.wordcount import word_count_windows

    # The line "a b a a b a" as (seq, word) with weights 1..6.
    words = "a b a a b a".split(" ")
    df = with_blocks(
        spark.createDataFrame([(i, w, i + 1) for i, w in enumerate(words)], "seq long, word string, w long"),
        ["seq"], num_blocks=3,
    )
    sums = {r.seq: r.total for r in rolling.running_sum(df, ["word"], "w", out="total").collect()}
    assert sums == {0: 1, 1: 2, 2: 4, 3: 8, 4: 7, 5: 14}
    res = word_count_windows(df, 3, ["seq"]).collect()
    assert [(r.word, r.window_no, r.n, r.seq) for r in res] == [("a", 1, 3, 3)]


def test_single_partition_exchanges_only_over_block_tables(spark, data_root):
    from eddy.plans.common import clicks_in_arrival_order

    clicks = clicks_in_arrival_order(spark, f"{data_root}/sf0.001")
    plan = rolling.running_leader(rolling.running_count(clicks, ["user_name"]), "user_name")
    lines = plan._jdf.queryExecution().executedPlan().toString().splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "Aggregate" in lines[i + 1], lines[i : i + 2]
