"""Text quality, by gradient-boosted trees over statistics of the whole text.

The trees are grown on histograms: each statistic is cut into bins at quantiles
once, and a split is chosen from sums per bin. All trees have the same depth and
lie in flat arrays, so that numpy walks every text down every tree at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.texts import append_columns, labelled_sample, table

SAMPLE_PER_CLASS = 6000  # labelled documents to learn from
SAMPLE_CHARACTERS = 50_000  # longer ones are left out of the sample
TREES, DEPTH, BINS, RATE = 80, 4, 64, 0.15
MEASURED = 19  # statistics of a text
PIECE = 1 << 20  # bytes counted at once

KINDS = 8  # of bytes: lower case, upper case, digit, space, line end, sentence mark, symbol, other
KIND = np.full(256, 7, np.uint8)
for _kind, _chars in enumerate(
    [range(97, 123), range(65, 91), range(48, 58), b" \t\r\x0b\x0c", b"\n", b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"]
):
    KIND[list(_chars)] = _kind


def statistics(text: str | None) -> list[float]:
    """Shares of kinds of characters, and how words and lines repeat. Empty texts give zeros."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * MEASURED
    kinds, values = np.zeros(KINDS), np.zeros(256)
    for at in range(0, len(data), PIECE):
        values += np.bincount(np.frombuffer(data[at : at + PIECE], np.uint8), minlength=256)
    np.add.at(kinds, KIND, values)
    shares = values[values > 0] / len(data)
    seen = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    n = len(words)
    return [
        *(kinds / len(data)),
        float(np.log1p(n)),
        float(sizes.mean()),
        float(sizes.std()),
        float(sizes.max()),
        len(seen) / n,
        float(np.log(len(seen)) / np.log(n + 1)),
        max(seen.values()) / n,
        float(-(shares * np.log(shares)).sum()),
        len(set(lines)) / len(lines),
        n / len(lines),
        float(kinds[5] / n),
    ]


@dataclass
class QualityModel:
    """Trees of one depth: the children of node ``k`` are ``2k + 1`` and ``2k + 2``."""

    feature: np.ndarray  # tree, inner node
    limit: np.ndarray  # tree, inner node: greater values go right
    leaf: np.ndarray  # tree, leaf
    start: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        if len(self.feature):
            tree, row = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
            node = np.zeros((len(rows), len(tree)), np.int64)
            for _ in range(DEPTH):
                right = rows[row, self.feature[tree, node]] > self.limit[tree, node]
                node = 2 * node + 1 + right
            total += self.leaf[tree, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Boost trees on the logistic loss."""
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6))
    start = float(np.log(share / (1 - share)))
    if len(labels) < 2 or labels.min() == labels.max():
        return QualityModel(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 1)), start)
    width = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    bins = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1)
    cells = bins + np.arange(width) * BINS
    total = np.full(len(labels), start)
    inner = 2**DEPTH - 1
    features, limits, leaves = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, curve = labels - p, p * (1 - p)
        feature, limit = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(labels), np.int64)
        for depth in range(DEPTH):
            first, count = 2**depth - 1, 2**depth
            slots = ((node - first)[:, None] * width * BINS + cells).ravel()
            shape = (count, width, BINS)
            g, h = (
                np.bincount(slots, np.repeat(v, width), count * width * BINS).reshape(shape).cumsum(axis=2)
                for v in (gradient, curve)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            useful = gain[:, :, :-1].reshape(count, -1).max(axis=1) > 1e-6
            f, b = best // (BINS - 1), best % (BINS - 1)
            feature[first : first + count] = f
            limit[first : first + count] = np.where(useful, edges[f, b], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
        leaf = node - inner
        sums = [np.bincount(leaf, v, inner + 1) for v in (gradient, curve)]
        values = RATE * sums[0] / (sums[1] + 1)
        total += values[leaf]
        features.append(feature)
        limits.append(limit)
        leaves.append(values)
    return QualityModel(np.array(features), np.array(limits), np.array(leaves), start)


def train(
    documents: DataFrame, label_col: str = "quality", *, labels: DataFrame | None = None, text_col: str = "text"
) -> QualityModel:
    """A model from labelled rows (1: good; null: not used), at most about SAMPLE_PER_CLASS of each label.

    The labels are a column of ``documents`` or of ``labels``, which has the same ``doc_id``.
    """
    sample = labelled_sample(
        documents,
        label_col,
        per_class=SAMPLE_PER_CLASS,
        most_characters=SAMPLE_CHARACTERS,
        labels=labels,
        text_col=text_col,
    )

    def make():
        return lambda texts: [[statistics(t) for t in texts]]

    measured = append_columns(sample, make, "measured array<double>", carry=["label"]).collect()
    rows = sorted((int(r["label"]), r["measured"]) for r in measured)
    return fit(np.array([m for _, m in rows]).reshape(-1, MEASURED), np.array([y for y, _ in rows], float))


def with_quality(
    df: DataFrame,
    model: QualityModel,
    *,
    text_col: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``score``, the probability that each whole text is of good quality.

    Null texts and those without words are measured as all zeros.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        def rows(texts):
            measured = np.array([statistics(t) for t in texts]).reshape(-1, MEASURED)
            return [shared.value.probabilities(measured).tolist()]

        return rows

    return append_columns(df, make, "score double", text_col=text_col, carry=carry)


THRESHOLD = 0.7  # score from which a text counts as good


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, from a model that learned on three quarters of the labels.

    The rest is held out by a checksum of the id.
    """
    documents = table(spark, base_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    )
    labels = table(spark, base_dir, "labels").select("doc_id", "quality")
    model = train(documents.where("not held_out"), labels=labels)
    return with_quality(documents, model, carry=["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
