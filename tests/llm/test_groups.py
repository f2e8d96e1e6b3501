"""Operators on pairs, groups and sources, against brute force over small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eddy.llm import components, embedding_join, neighbours, simhash, source_mix


def smallest_reachable(ids, linked) -> dict:
    """Label by repeated minimum over links."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_paths_and_hubs(spark):
    rnd = random.Random(1)
    edges = [(k, k + 1) for k in range(0, 12)] + [(100, k) for k in range(101, 160)]
    edges += [(rnd.randint(200, 300), rnd.randint(200, 300)) for _ in range(40)] + [(5, 5), (None, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    whole = [(a, b) for a, b in edges if a is not None]
    expected = smallest_reachable({i for e in whole for i in e}, whole)
    assert {r["node"]: r["component"] for r in found.collect()} == {k: v for k, v in expected.items() if k != v}


def test_fingerprints_within_three_bits(spark):
    rnd = random.Random(2)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \n", "one two", "One TWO"]
    for _ in range(60):
        base = rnd.choices(words, k=rnd.randint(3, 120))
        for _ in range(rnd.randint(1, 6)):
            copy = list(base)
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    near = [(a, b) for a in prints for b in prints if a < b and ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3]
    expected = smallest_reachable(prints, near)
    found = simhash.near_duplicate_groups(rows.withColumn("node", F.lit("x"))).collect()
    assert {r["doc_id"]: (r["simhash"], r["component_id"]) for r in found} == {
        i: (prints[i], expected[i]) for i in prints
    }
    assert simhash.near_duplicate_groups(rows.limit(0)).count() == 0


def test_crowded_keys_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rnd = random.Random(3)
    prints = sorted({sum(1 << b for b in rnd.sample(range(10), 5)) | (k % 3) << 40 for k in range(500)})
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "simhash long, node long")
    found = components.connected_components(simhash.linked_fingerprints(rows, 3)).collect()
    near = [(a, b) for a, x in enumerate(prints) for b, y in enumerate(prints) if a < b and (x ^ y).bit_count() <= 3]
    expected = smallest_reachable(range(len(prints)), near)
    assert {r["node"]: r["component"] for r in found} == {k: v for k, v in expected.items() if k != v}


def vectors():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 8))
    rows = [(base[k % 40] + rng.normal(size=8) * 0.2 * (k % 3)).tolist() for k in range(200)]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1e300] * 8, [-0.0] + [1.0] * 7, [0.0] + [1.0] * 7]
    return rows + odd


def cosines(rows) -> np.ndarray:
    usable = [r is not None and None not in r and bool(np.isfinite(r).all()) and any(r) for r in rows]
    unit = np.array([np.array(r) / np.abs(r).max() if ok else np.zeros(8) for r, ok in zip(rows, usable)])
    size = np.linalg.norm(unit, axis=1, keepdims=True)
    similar = (unit / np.where(size > 0, size, 1)) @ (unit / np.where(size > 0, size, 1)).T
    similar[~np.array(usable)] = similar[:, ~np.array(usable)] = -9
    np.fill_diagonal(similar, -9)
    return similar


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "BLOCK", 16)
    rows = vectors()
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    similar = cosines(rows) >= 0.9
    expected = smallest_reachable(range(len(rows)), zip(*map(list, np.nonzero(similar))))
    found = embedding_join.linked_embeddings(table.withColumn("links", F.lit("x"))).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        i: (int(similar[i].sum()), expected[i], expected[i] == i) for i in range(len(rows))
    }
    assert embedding_join.linked_embeddings(table.limit(0)).count() == 0


def test_neighbours_of_queries(spark):
    rows = vectors()
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    similar, found = cosines(rows), {}
    for r in neighbours.nearest_neighbours(table, F.col("id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    queries = [i for i in range(0, len(rows), 10) if similar[i].max() > -9]
    assert sorted(found) == queries
    hits = 0
    for i in queries:
        scores = [s for _, s in found[i]]
        assert np.allclose(scores, [similar[i, k] for k, _ in found[i]]) and scores == sorted(scores, reverse=True)
        hits += sum(s >= np.sort(similar[i])[-5] - 1e-12 for s in scores)
    assert hits >= 0.9 * 5 * len(queries)


@pytest.mark.parametrize("spread", [1e-2, 1e-4])
def test_neighbours_among_thousands_of_near_copies(spark, spread):
    rng = np.random.default_rng(8)
    rows = rng.normal(size=32) + spread * rng.normal(size=(3000, 32))
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("id") % 50 == 0).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    hits = 0
    for query in range(0, len(rows), 50):
        others = np.argsort(-(unit @ unit[query]), kind="stable")
        nearest = set(others[others != query][:5].tolist())
        hits += len(nearest & {r["vec_id"] for r in found if r["query_id"] == query})
    assert hits >= 0.95 * 5 * len(rows) / 50, hits / (5 * len(rows) / 50)


def test_links_back_from_a_crowded_vector_are_bounded(spark, monkeypatch):
    pack = lambda *ids: np.array(ids, "<i8").tobytes()
    graph = spark.createDataFrame([(k, pack(0, k + 1)) for k in range(1, 500)], "node long, near binary")
    back = neighbours.links(graph, 40).where("backward").groupBy("node").count()
    assert {r["node"]: r["count"] for r in back.collect()} == {0: 40} | {k: 1 for k in range(2, 501)}
    monkeypatch.setattr(neighbours, "CROWD", 100)
    assert neighbours.crowding(graph) == 5
    offers = [(0, pack(k), np.array([k / 500], "<f8").tobytes(), False) for k in range(1, 500)]
    offers = spark.createDataFrame(offers, "node long, near binary, score binary, old boolean")
    parts = neighbours._merged(offers, 5).select("node", "near", "score", F.lit(False).alias("old"))
    assert neighbours._merged(parts).first()["near"] == neighbours._merged(offers).first()["near"] == pack(*range(499, 479, -1))


def test_mix_meets_its_targets(spark):
    rnd = random.Random(6)
    rows = [(k, " ".join(["w"] * rnd.randint(0, 400)), rnd.choice(["a", "a", "a", "b", "c", None])) for k in range(600)]
    rows += [(1000, None, "a"), (1001, "", "only empty"), (1002, " x  y\n", "tiny")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    mix = source_mix.mix_sources(table)
    found = {r["doc_id"]: r for r in mix.collect()}
    assert found == {r["doc_id"]: r for r in source_mix.mix_sources(table.repartition(5)).collect()}
    sizes, taken, target = {}, {}, {}
    for key, text, source in rows:
        r = found[key]
        assert r["size"] == len((text or "").split()) and 0 <= r["taken"] <= 2 * r["size"]
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r["taken"]
        target[source] = r["target"]
    # Weights by name, null last: a 5, b 2, c 1, "only empty" 5, "tiny" 2, null 1.
    weights, total, capped = {"a": 5, "b": 2, "c": 1, "only empty": 5, "tiny": 2, None: 1}, 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in capped)
        level = left / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s in weights if s not in capped and level * weights[s] > 2 * sizes[s]}
        if not over:
            break
        capped |= over
    for s in weights:
        expected = 2 * sizes[s] if s in capped else level * weights[s]
        assert abs(target[s] - expected) < 1e-6 * total and abs(taken[s] - expected) <= 3
    assert source_mix.mix_sources(table.limit(0)).count() == 0


def test_mixed_documents_have_the_words_that_the_mix_takes(spark):
    rows = [(1, " one\n two  three four " * 50, "x", "a", 0), (2, "w " * 3000, "x", "b", 0), (3, "v\tv\n" * 2000, "x", "c", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    taken = {r["doc_id"]: r["taken"] for r in source_mix.mix_sources(documents).collect()}
    words, texts = dict.fromkeys(taken, 0), {r[0]: r[1] for r in rows}
    for r in corpus_pipeline.mix_to_weights(spark, documents, "").collect():
        words[r["doc_id"]] += len(r["text"].split())
        assert texts[r["doc_id"]].startswith(r["text"])
    assert words == taken and any(n % len(texts[k].split()) for k, n in taken.items())
