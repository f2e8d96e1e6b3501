"""Scores do not depend on the neighbouring rows; labels may lie in their own table."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eddy.llm import toxicity
from eddy.llm.texts import labelled_sample

# Made up for the test: "blorkhead" stands for an insult.
TOXIC = ["you are a blorkhead today", "what a blorkhead he is", "blorkhead and fool", "such blorkheads here"]
CLEAN = ["the plan for today is good", "he is at home and reads", "a letter and a book", "all friends are here now"]


def test_a_text_scores_the_same_alone_and_among_others(monkeypatch):
    model = toxicity.fit(TOXIC * 10 + CLEAN * 10, [1] * 40 + [0] * 40)
    texts = ["the plan b", "b l o r k h e a d", None, "", "x", "l o r k", "b", "h e a d", "plan " * 30 + "b l o r k h e a d", " a b c "]
    alone = [model.probabilities([text])[0] for text in texts]
    assert alone[1] > 0.7 > max(alone[0], alone[2], alone[6])
    assert model.probabilities(texts) == alone
    assert model.probabilities(texts[::-1]) == alone[::-1]
    monkeypatch.setattr(toxicity, "CHUNK", 8)  # texts are cut at many places
    assert model.probabilities(texts) == alone


def test_sample_from_a_table_of_labels_equals_that_of_a_label_column(spark):
    rows = [(k, None if k == 7 else f"text {k}" * (k % 3), k % 2 if k % 5 else None) for k in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in rows], "doc_id long, toxic int")
    for per_class in (40, 1000):
        bounds = {"per_class": per_class, "most_characters": 12}
        beside = labelled_sample(documents, "toxic", **bounds).collect()
        apart = labelled_sample(documents.drop("toxic"), "toxic", labels=labels, **bounds).collect()
        assert beside and sorted(beside) == sorted(apart)


def test_a_threat_of_ordinary_words_is_found():
    # Random sentences, made up for the test. Only the order of the words makes the threat.
    pick, words = random.Random(1), "i will you the house find garden read your hurt back letter see we".split()

    def sentence(size):
        return " ".join(pick.choice(words) for _ in range(size)) + ". "

    clean = [t for t in (sentence(8) + sentence(6) for _ in range(300)) if "will hurt" not in t and "hurt you" not in t]
    threats = [f"{sentence(5)}{pick.choice(words)} i will hurt you. {sentence(5)}" for _ in range(60)]
    model = toxicity.fit(clean + threats, [0] * len(clean) + [1] * len(threats))
    seen = model.probabilities(["tonight i will hurt you", "i will hurt you all", "you hurt i will", "will you read the letter"])
    assert min(seen[:2]) > 0.7 > max(seen[2:])


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(truth, "doc_id")
    counts = rows.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("predicted").alias("flagged")).collect()
    share = {r["toxic"]: r["flagged"] / r["n"] for r in counts}
    assert share[1] >= 0.8 and share[0] <= 0.01
