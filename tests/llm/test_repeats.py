"""Runs of repeated words against a search over every period."""

from __future__ import annotations

import random

import pytest

from eddy.llm.periodic_runs import collapsed, repeated_runs, run_summary, with_runs


def runs_by_period(words, least_length, least_periods):
    """Every maximal stretch for every period; the smallest period of equal stretches counts."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                length = at - start
                if length >= max(least_length, least_periods * period):
                    found.setdefault((start, length), period)
                start = at - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least", [(24, 3), (6, 3), (8, 4)])
def test_runs_equal_a_search_over_all_periods(least):
    draw = random.Random(7)
    texts = []
    for _ in range(400):
        words = []
        for _ in range(draw.randint(0, 6)):
            base = [draw.choice("ab" if draw.random() < 0.5 else "abcdef") for _ in range(draw.randint(1, 12))]
            words += (base * draw.randint(1, 12))[: draw.randint(1, 90)]
        texts.append(words)
    assert repeated_runs(texts, *least) == [runs_by_period(words, *least) for words in texts]


def test_texts_do_not_affect_each_other():
    words = ["x", *["a", "b"] * 20, "y"]
    assert repeated_runs([words, words[:10], words[10:], []]) == [[(1, 40, 2)], [], [(0, 31, 2)], []]


def test_long_texts_of_one_word_and_without_repeats():
    assert repeated_runs([["lo"] * 50_000]) == [[(0, 50_000, 1)]]
    assert repeated_runs([list(map(str, range(50_000)))]) == [[]]


def test_collapsed_keeps_the_first_period_of_overlapping_runs():
    assert collapsed(b"z a b a b a b a b".split(), [(1, 8, 2)]) == b"z a b"
    assert collapsed(b"a a a a b b b b".split(), [(0, 4, 1), (4, 4, 1)]) == b"a b"
    assert collapsed([], []) == b""


def test_frame_with_odd_rows_and_clashing_columns(spark):
    text = "one\ttwo " * 12
    rows = [(1, text, "x"), (2, None, "x"), (3, "", None), (4, " \n", "y"), (5, text, "x"), (6, "é b " * 30, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, `Runs` string")
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in with_runs(df).collect()}
    assert got[1] == got[5] == ([(0, 24, 2)], "one two")
    assert got[2] == got[3] == got[4] == ([], "")
    assert got[6] == ([(0, 30, 1)], "é b")
    assert with_runs(df).columns == ["doc_id", "text", "runs", "collapsed"]
    assert with_runs(df.limit(0)).count() == run_summary(df.limit(0)).count() == 0


def test_summary_shows_the_run_with_most_repetitions(spark):
    text = " ".join(["a", "b"] * 15 + ["x", "y"] + ["c"] * 24 + ["z"] + ["d"] * 24)
    rows = [(1, text), (2, "no repeats")]
    got = {r.doc_id: r for r in run_summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1][1:6] == (3, 32, 24, 1, 24_000)
    assert got[2][1:6] == (0, None, None, None, None)
