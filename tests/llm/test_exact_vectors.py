"""Exact search and hard negatives against all inner products in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm import exact_search, hard_negatives
from eddy.llm.whole_vectors import LONG, inner_products

SCHEMA = "vec_id long, embedding array<double>, label int, id string, `a.b` int"


def _rows(seed=3, size=700):
    """Random directions, tight groups, equal vectors, and rows that take no part."""
    draw = np.random.default_rng(seed)
    values = draw.normal(size=(size, 6))
    values[: size // 3] = values[0] + draw.normal(scale=0.004, size=(size // 3, 6))
    values[size // 3 : size // 2] = values[1]
    values[5] = 0
    labels = draw.integers(0, 3, size).tolist()
    rows = [(k, v.tolist(), label, "x", k) for k, (v, label) in enumerate(zip(values, labels))]
    odd = [None, [1.0, None, *[0.0] * 4], [math.inf, *[0.0] * 5], [math.nan] * 6, [1e308] * 6]
    rows += [(size + k, v, 1, None, None) for k, v in enumerate(odd)]
    return [*rows, (size + 50, [1.0] * 6, None, "x", 1), (-20, [0.5] * 6, 2, "y", 2)]


def _whole(rows, labelled=False):
    return {
        key: [math.floor(256 * x) for x in v]
        for key, v, label, *_ in rows
        if v is not None and not (labelled and label is None)
        and all(x is not None and math.isfinite(256 * x) for x in v)
    }


def _ranked(query, vectors):
    scores = [(-sum(map(int.__mul__, vectors[query], v)), key) for key, v in vectors.items() if key != query]
    return [(key, -score) for score, key in sorted(scores)]


@pytest.fixture(params=[8192, 90], ids=["one slice", "many slices"])
def slices(request, monkeypatch):
    monkeypatch.setattr(exact_search, "SLICE", request.param)
    monkeypatch.setattr(hard_negatives, "SLICE", request.param)
    monkeypatch.setattr(hard_negatives, "BLOCK", request.param // 8)


def test_search_equals_all_inner_products(spark, slices):
    rows = _rows()
    found = exact_search.top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=4)
    vectors = _whole(rows)
    expected = [
        (query, rank, *match)
        for query in vectors
        if query % 20 == 0
        for rank, match in enumerate(_ranked(query, vectors)[:4], 1)
    ]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_with_few_candidates_and_none(spark):
    rows = [(0, [1.0], 1, None, 1), (50, [2.0], 1, None, 1), (51, [-1.0], 1, None, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = exact_search.top_inner_products(df, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == [
        (0, 1, 50, 131072), (0, 2, 51, -65536), (50, 1, 0, 131072), (50, 2, 51, -131072)
    ]
    assert exact_search.top_inner_products(df.limit(0), F.lit(True)).count() == 0
    assert exact_search.top_inner_products(df, F.lit(None).cast("boolean")).count() == 0


def test_hard_negatives_equal_all_inner_products(spark, slices):
    rows = _rows(4)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    vectors, labels = _whole(rows, labelled=True), {key: label for key, _, label, *_ in rows}
    expected = []
    for anchor in vectors:
        if anchor % 20 == 0:
            ranked = _ranked(anchor, vectors)
            for positive, high in [m for m in ranked if labels[m[0]] == labels[anchor]][:5]:
                fits = [m for m in ranked if labels[m[0]] != labels[anchor] and 50 * high <= 100 * m[1] <= 95 * high]
                expected += [(anchor, positive, k, key, high, score) for k, (key, score) in enumerate(fits[:3], 1)]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_of_an_empty_table_and_of_one_label(spark):
    df = spark.createDataFrame([(0, [1.0], 1, None, 1), (1, [1.0], 1, None, 1)], SCHEMA)
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(df, F.lit(True)).count() == 0


def test_inner_products_stay_exact_for_large_numbers():
    left, right = np.array([[2.0**40, 1.0]]), np.array([[2.0**20, 1.0], [2.0**40, 0.0], [-(2.0**40), 0.0]])
    assert inner_products(left, right).tolist() == [[2**60 + 1, LONG.max, LONG.min]]


def test_matches_of_every_fiftieth_embedding(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    vectors = _whole(table)
    expected = [
        (query, rank, *match)
        for query in vectors
        if query % 50 == 0
        for rank, match in enumerate(_ranked(query, vectors)[:5], 1)
    ]
    found = exact_search.embedding_matches(spark, f"{data_root}/odd")
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
