"""The language of a text, by the nearest of several centroids per language.

A text becomes a vector of letter pairs and triples, weighted by how telling
each is (TF-IDF) and normalised. Every known language has a few centroids, found
by clustering its training texts, as one average would blur its kinds of text.
The most similar centroid names the language, unless the text is farther from
it than that centroid's own texts are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.texts import append_columns, labelled_sample, table

DIMENSIONS = 4096  # that pairs and triples of letters are hashed to
CENTROIDS = 4  # of each language, at most
SAMPLE_PER_LANGUAGE = 2000  # labelled texts to learn from
SAMPLE_CHARACTERS = 20_000  # longer ones are left out of the sample
CHUNK = 1 << 20  # characters counted at once
SLACK = 1.5  # a text may be this many times as far off as nearly all training texts
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed pair and triple of letters occurs; None for texts without letters.

    All other characters between letters count as one gap.
    """
    total = None
    for at in range(0, len(text or ""), CHUNK):
        codes = np.frombuffer(
            f" {text[at : at + CHUNK].lower()} ".encode("utf-32-le", "replace"), np.uint32
        ).astype(np.int64)
        letter = _letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 0)[np.append(True, letter[1:] | letter[:-1])]
        pairs = codes[:-1] * 0x9E3779B1 + codes[1:] * 0x85EBCA77
        triples = pairs[:-1] + codes[2:] * 0xC2B2AE3D
        slots = np.concatenate([pairs ^ (pairs >> 15), triples ^ (triples >> 13)]) % DIMENSIONS
        counts = np.bincount(slots, minlength=DIMENSIONS)
        total = counts if total is None else total + counts
    return total


@dataclass
class LanguageModel:
    rarity: np.ndarray  # weight of each dimension
    centroids: np.ndarray  # unit rows
    languages: list[str]  # of each centroid
    reach: np.ndarray  # distance up to which a centroid accepts texts

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.rarity
        return weighted / max(np.linalg.norm(weighted), 1e-12)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Nearest language, similarity from 0 to 1, and whether the text is near enough."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, False
        similar = self.centroids @ self.vector(counts)
        best = int(np.argmax(similar))
        score = float(np.clip(similar[best], 0, 1))
        return self.languages[best], score, bool(1 - similar[best] <= self.reach[best])


def fit(texts: Sequence[str], languages: Sequence[str], seed: int = 0) -> LanguageModel:
    """Cluster the texts of each language; texts without letters teach nothing."""
    vectors, known = np.zeros((len(texts), DIMENSIONS), np.float32), []
    for text, lang in zip(texts, languages):
        if (counts := gram_counts(text)) is not None:
            vectors[len(known)] = counts
            known.append(lang)
    if not known:
        return LanguageModel(np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS)), [], np.zeros(0))
    vectors, label = vectors[: len(known)], np.array(known)
    rarity = np.log((1 + len(known)) / (1 + np.count_nonzero(vectors, axis=0))) + 1
    # In place, as this is the largest table that training holds.
    np.log1p(vectors, out=vectors)
    vectors *= rarity.astype(np.float32)
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    centroids, names, reach = [], [], []
    for name in sorted(set(label)):
        own = vectors[label == name]
        for centre, distances in _cluster(own, np.random.default_rng(seed)):
            centroids.append(centre)
            names.append(str(name))
            reach.append(SLACK * np.quantile(distances, 0.99) + 1e-6)
    return LanguageModel(rarity, np.array(centroids), names, np.array(reach))


def _cluster(rows: np.ndarray, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Spherical k-means: unit centres with the distances of their rows."""
    centres = rows[rng.permutation(len(rows))[:CENTROIDS]]
    for _ in range(15):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.array([rows[nearest == k].sum(axis=0) for k in np.unique(nearest)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    similar = rows @ centres.T
    nearest = np.argmax(similar, axis=1)
    return [(centres[k], 1 - similar[nearest == k, k]) for k in np.unique(nearest)]


def train(documents: DataFrame, *, label_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """A model from labelled texts, at most about SAMPLE_PER_LANGUAGE of each language."""
    sample = labelled_sample(
        documents,
        label_col,
        per_class=SAMPLE_PER_LANGUAGE,
        most_characters=SAMPLE_CHARACTERS,
        text_col=text_col,
    )
    rows = sorted((r["label"], r["text"]) for r in sample.collect())
    return fit([t for _, t in rows], [lang for lang, _ in rows])


def with_language(
    df: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``nearest_lang``, ``score`` (0 to 1) and ``accepted``.

    Texts without letters, null ones too, get "und", 0 and false. ``accepted``
    is false for a text that resembles no training text of the nearest language.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        identify = shared.value.identify
        return lambda texts: list(zip(*map(identify, texts))) or [[], [], []]

    outputs = "nearest_lang string, score double, accepted boolean"
    return append_columns(df, make, outputs, text_col=text_col, carry=carry)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, from a model that learned on three quarters of them.

    A quarter is held out by a checksum of the id. ``lang_pred`` is the nearest
    language also where the text resembles none (``accepted`` tells).
    """
    documents = table(spark, base_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    )
    model = train(documents.where("not held_out"))
    return with_language(documents, model, carry=["doc_id", "held_out"]).select(
        "doc_id", "held_out", F.col("nearest_lang").alias("lang_pred"), "score", "accepted"
    )
