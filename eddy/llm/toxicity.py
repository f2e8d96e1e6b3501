"""Toxic texts, found by a support vector machine over a subsequence string kernel.

Two phrases are alike if their words share many subsequences of three letters,
gaps allowed: each shared one counts less the longer it is stretched. The edges
of a word count as letters. So "id.iot" and "i d i o t" stay close to the plain
insult, and new endings stay close to a known stem. Phrases also share pairs of
words in the same order, again with gaps, so a threat made of ordinary words
differs from the same words elsewhere. A sentence is as toxic as its worst
phrase of up to four words, and a text as its worst sentence.

Training starts from sentences that carry the label of their document. As most
sentences of a toxic document are harmless, the machine then picks the worst
phrases of each document and learns again from those. The kernel is approximated
by its values against landmark phrases (Nyström's method). As the machine is
linear in them, it folds into one weight per subsequence, which makes scoring a
table lookup for each position of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.texts import append_columns, labelled_sample, table

DECAY = 0.7  # weight of a subsequence for each letter it skips
STEPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]  # second and third letter, from the first
TABLE_BITS = 20  # of the table of letters, and of the one of word pairs behind it
WEIGHTS = np.array([DECAY ** (c - 2) for _, c in STEPS])
PAIR_WEIGHTS = 2.5 * DECAY ** np.arange(3)  # of a word and the next one, the one after it, and so on
PHRASE = 4  # most words of a phrase
EDGE = 1  # code of a word's edge; 0 marks characters that are skipped
CHUNK = 1 << 18  # characters worked on at once
SENTENCE = re.compile(r"[.!?\n]+")

SAMPLE_PER_CLASS = 4000  # labelled documents to learn from
SAMPLE_CHARACTERS = 20_000  # longer documents are left out of the sample
LANDMARKS = 500
EXAMPLES = 5000  # of each label that a machine learns from
TURNS = 3  # times that the worst phrases are picked anew
WITNESSES = 2  # most phrases picked from each document
CLOSE = 0.7  # share of the worst phrase's score that another one needs to be picked
PENALTY = 500.0  # for errors, summed over all examples of a label


def _letter_codes() -> np.ndarray:
    codes = np.arange(0x3000, dtype=np.int64)
    for c in range(0x3000):
        if chr(c).isspace():
            codes[c] = EDGE
        elif not chr(c).isalpha():
            codes[c] = 0
    return codes


CODES = _letter_codes()


@dataclass
class Words:
    """The words of a text with their subsequences, as table positions (0 where there is none)."""

    letters: np.ndarray  # one row per entry of STEPS, one column per letter
    starts: np.ndarray  # where each word begins in ``letters``
    places: np.ndarray  # where each word begins in the text
    sentences: np.ndarray  # number of each word's sentence
    pairs: np.ndarray  # one row per entry of PAIR_WEIGHTS: a word and a later one of its sentence
    mass: np.ndarray  # squared length of each word's own subsequences


def subsequences(text: str) -> Words:
    """The three-letter subsequences within the words of ``text``, and its pairs of words."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(raw < len(CODES), CODES[np.minimum(raw, len(CODES) - 1)], raw.astype(np.int64))
    ends = raw == ord("\n")
    stops = (raw == ord(".")) | (raw == ord("!")) | (raw == ord("?"))
    ends[1:] |= stops[:-1] & (codes[1:] == EDGE)
    # Gaps are counted in letters: however many other characters stand between two, they are neighbours.
    places = np.flatnonzero(codes)
    codes = codes[places]
    edge = codes == EDGE
    single = np.append(~(edge[:-1] & edge[1:]), True)  # the last of several, next to its word
    places, codes, edge = places[single], codes[single], edge[single]
    # Spaces between single letters are no edges, but part of a word that is spelled out.
    spelled = np.zeros(len(codes), bool)
    spelled[2:-2] = edge[2:-2] & edge[:-4] & edge[4:] & ~edge[1:-3] & ~edge[3:-1]
    places, codes, edge = places[~spelled], codes[~spelled], edge[~spelled]
    n = len(codes)
    before = np.cumsum(edge)
    padded = np.append(codes, np.zeros(4, np.int64))
    edges = np.append(before, np.full(4, before[-1]))
    letters = np.zeros((len(STEPS), n), np.int64)
    mass = np.zeros(n)
    for row, (b, c) in enumerate(STEPS):
        second, third = padded[b : b + n], padded[c : c + n]
        inside = (codes != 0) & (second != 0) & (third != 0) & (edges[c - 1 : c - 1 + n] == before)
        letters[row] = np.where(inside, _slots(codes * 0x9E3779B1 + second * 0x85EBCA77 + third * 0xC2B2AE3D), 0)
        mass += inside * DECAY ** (2 * (c - 2))
    starts = np.flatnonzero(edge)[:-1]
    if not len(starts):
        starts = np.zeros(1, np.int64)
    sentences = np.cumsum(ends)[places[starts]]
    inner = np.arange(n) - starts[np.maximum(np.minimum(before, len(starts)) - 1, 0)]
    names = np.add.reduceat(np.where(edge, 0, (codes * 0x9E3779B1 ^ inner * 0x85EBCA77) * 0xC2B2AE3D), starts)
    pairs = np.zeros((len(PAIR_WEIGHTS), len(starts)), np.int64)
    for row in range(min(len(PAIR_WEIGHTS), len(starts) - 1)):
        first, later = slice(0, -row - 1), slice(row + 1, None)
        found = _slots(names[first] * 31 + (names[later] >> 7)) + (1 << TABLE_BITS)
        pairs[row, first] = np.where(sentences[first] == sentences[later], found, 0)
    return Words(letters, starts, places[starts], sentences, pairs, np.add.reduceat(mass, starts))


def _slots(mixed: np.ndarray) -> np.ndarray:
    mixed = mixed & 0xFFFFFFFFFF
    return (mixed ^ (mixed >> 17)) % ((1 << TABLE_BITS) - 1) + 1


def phrase_scores(text: str, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts, and the score and number of words of the worst phrase that starts with it."""
    words = subsequences(text)
    letters = np.zeros(words.letters.shape[1], np.float32)
    for row, weight in zip(words.letters, WEIGHTS):
        letters += np.float32(weight) * weights[row]
    own = np.add.reduceat(letters, words.starts).astype(np.float64)
    total, mass, n = own.copy(), words.mass.copy(), len(own)
    best = np.where(mass > 0, total / np.sqrt(np.maximum(mass, 1e-9)), -np.inf)
    length = np.ones(n, np.int64)
    pair_scores = weights[words.pairs] * PAIR_WEIGHTS[:, None]
    for more in range(1, min(PHRASE, n)):
        total, mass = total[:-1] + own[more:], mass[:-1] + words.mass[more:]
        for gap in range(more):
            at = slice(more - 1 - gap, more - 1 - gap + n - more)
            total = total + pair_scores[gap, at]
            mass = mass + PAIR_WEIGHTS[gap] ** 2
        score = total / np.sqrt(np.maximum(mass, 1e-9))
        better = (words.sentences[:-more] == words.sentences[more:]) & (score > best[:-more]) & (words.mass[more:] > 0)
        best[:-more][better] = score[better]
        length[:-more][better] = more + 1
    return words.places, best, length


def feature_rows(phrases: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each phrase's subsequences as sorted table positions and weights of norm about one."""
    rows = []
    for phrase in phrases:
        words = subsequences(phrase)
        at = np.concatenate([words.letters.ravel(), words.pairs.ravel()])
        value = np.concatenate(
            [np.repeat(WEIGHTS, words.letters.shape[1]), np.repeat(PAIR_WEIGHTS, words.pairs.shape[1])]
        )[at > 0]
        slots, where = np.unique(at[at > 0], return_inverse=True)
        norm = np.sqrt(max(float(np.sum(value**2)), 1e-9))
        rows.append((slots, np.bincount(where, value, len(slots)) / norm))
    return rows


@dataclass
class ToxicityModel:
    """One weight per subsequence, and the logistic curve from worst score to probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def worst(self, texts: Sequence[str | None]) -> np.ndarray:
        """The score of each text's worst phrase."""
        worst = np.full(len(texts) + 1, -np.inf)  # the last one is for what stands between texts
        for rows, starts, text in _chunks(texts):
            begin, scores, _ = phrase_scores(text, self.weights)
            np.maximum.at(worst, rows[np.searchsorted(starts, begin, "right") - 1], scores)
        return np.clip(np.where(np.isfinite(worst[:-1]), worst[:-1], -50), -50, 50)

    def probabilities(self, texts: Sequence[str | None]) -> list[float]:
        return (1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.offset, -500, 500)))).tolist()


# Stands between texts. A word of two letters is never taken for part of one that is spelled out.
WALL = "\n\uffff\uffff\n"
WORD_END = re.compile(r"[^\W\d_]{2}\s")


def _chunks(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
    """Texts joined up to about CHUNK characters, with the number and the start of each.

    Longer texts are cut after a word of several letters, which ends there in
    any case, and the next piece begins a phrase earlier. So a text scores the
    same alone and among others.
    """
    rows, starts, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        at, text = 0, text or ""
        while at < len(text):
            ends = (m.end() for m in WORD_END.finditer(text, at + CHUNK) if m[0][:2].isalpha())
            cut = list(islice(ends, PHRASE)) if at + CHUNK < len(text) else []
            again, end = (cut[0], cut[-1]) if len(cut) == PHRASE else (len(text), len(text))
            parts.append(text[at:end])
            length = len(parts[-1].lower())
            rows += [row, len(texts)]
            starts += [size, size + length + 1]
            size += length + len(WALL)
            at = again
            if size >= CHUNK:
                yield np.array(rows), np.array(starts), WALL.join(parts)
                rows, starts, parts, size = [], [], [], 0
    if parts:
        yield np.array(rows), np.array(starts), WALL.join(parts)


def fit(texts: Sequence[str], toxic: Sequence[int], seed: int = 0) -> ToxicityModel:
    """Train on the sentences of labelled documents.

    At first every sentence has the label of its document. Then the machine
    says which phrase of each document is the worst, and learns from those.
    """
    toxic = np.asarray(toxic)
    if not len(toxic) or toxic.min() == toxic.max():  # nothing to tell apart
        share = float(toxic.mean()) if len(toxic) else 0.0
        return ToxicityModel(np.zeros(2 << TABLE_BITS, np.float32), 0.0, 20 * share - 10)
    rng = np.random.default_rng(seed)
    bad, good = Counter(), Counter()
    for text, label in zip(texts, toxic):
        found = [s.strip() for s in SENTENCE.split(text.lower()) if s.strip()]
        for s in found:
            (bad if label else good)[s] += 1 / len(found)
    weights = _train(_some(bad, rng), _some(good, rng))
    clean = Counter()
    for _ in range(TURNS):
        bad, good = Counter(), Counter()
        for text, label in zip(texts, toxic):
            (bad if label else good).update(worst_phrases(text, weights, WITNESSES))
        clean |= good  # those of earlier turns stay, or they would come back
        weights = _train(_some(bad, rng), _some(clean, rng))
    model = ToxicityModel(weights, 1.0, 0.0)
    model.slope, model.offset = _logistic(model.worst(texts), toxic)
    return model


def worst_phrases(text: str, weights: np.ndarray, most: int) -> list[str]:
    """The worst phrase of ``text``, and others that share no word with it and score nearly as high."""
    lower = f" {text.lower()} "
    places, scores, lengths = phrase_scores(text, weights)
    edges, found, used = np.append(places, len(lower) - 1), [], np.zeros(len(places), bool)
    for k in np.argsort(-scores, kind="stable")[: 4 * most]:
        if found and scores[k] < CLOSE * scores.max():
            break
        if np.isfinite(scores[k]) and not used[k : k + lengths[k]].any():
            used[k : k + lengths[k]] = True
            found.append(lower[edges[k] : edges[k + lengths[k]]].strip())
            if len(found) == most:
                break
    return list(dict.fromkeys(found))


def _some(examples: Counter, rng: np.random.Generator) -> dict[str, float]:
    """At most EXAMPLES of them, the heaviest first and otherwise by chance."""
    names = sorted(examples)
    order = np.lexsort([rng.random(len(names)), [-examples[s] for s in names]])
    return {names[k]: examples[names[k]] for k in order[:EXAMPLES]} or {"-": 1.0}


def _train(positive: dict[str, float], negative: dict[str, float]) -> np.ndarray:
    """Weights per subsequence of a linear machine in Nyström coordinates.

    The examples come with their weights, the heaviest first; those are the landmarks.
    """
    half = LANDMARKS // 2
    marks = [*list(positive)[:half], *list(negative)[:half]]
    mark_rows = feature_rows(marks)
    slots = np.unique(np.concatenate([s for s, _ in mark_rows]))
    dense = np.zeros((len(marks), len(slots)), np.float32)
    for k, (at, value) in enumerate(mark_rows):
        dense[k, np.searchsorted(slots, at)] = value

    def against_marks(phrases: list[str]) -> np.ndarray:
        rows = np.zeros((len(phrases), len(slots)), np.float32)
        for k, (at, value) in enumerate(feature_rows(phrases)):
            where = np.minimum(np.searchsorted(slots, at), len(slots) - 1)
            known = slots[where] == at
            rows[k, where[known]] = value[known]
        return rows @ dense.T

    values, vectors = np.linalg.eigh(dense @ dense.T)
    keep = values > 1e-4 * values[-1]
    whiten = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)
    phrases = [*positive, *negative]
    x = np.vstack([against_marks(phrases[k : k + 500]) @ whiten for k in range(0, len(phrases), 500)])
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    weight = np.array([*positive.values(), *negative.values()], float)
    weight /= np.where(y > 0, weight[y > 0].sum(), weight[y < 0].sum())
    theta = _squared_hinge(x, y, PENALTY * weight)
    out = np.zeros(2 << TABLE_BITS, np.float32)
    out[slots] = dense.T @ (whiten @ theta[:-1])
    return out


def _squared_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """The linear support vector machine with squared hinge loss, by Newton steps."""
    theta = np.zeros(x.shape[1])
    for _ in range(20):
        inside = y * (x @ theta) < 1
        xi, wi = x[inside], weight[inside]
        step = np.linalg.solve((xi * wi[:, None]).T @ xi + ridge * np.eye(x.shape[1]), xi.T @ (wi * y[inside]))
        if np.abs(step - theta).max() < 1e-5:
            break
        theta = step
    return theta


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the labels, lightly held to zero slope."""
    design, theta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        gradient = design.T @ (p - y) + 1e-3 * theta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        theta = theta - np.linalg.solve(hessian, gradient)
    return float(theta[0]), float(theta[1])


def train(
    documents: DataFrame, label_col: str = "toxic", *, labels: DataFrame | None = None, text_col: str = "text"
) -> ToxicityModel:
    """A model from labelled rows (1: toxic; null: not used).

    The labels are a column of ``documents`` or of ``labels``, which has the
    same ``doc_id``. It learns from at most about SAMPLE_PER_CLASS documents of
    each label with up to SAMPLE_CHARACTERS characters. Without any, every text
    scores 0.
    """
    sample = labelled_sample(
        documents,
        label_col,
        per_class=SAMPLE_PER_CLASS,
        most_characters=SAMPLE_CHARACTERS,
        labels=labels,
        text_col=text_col,
    )
    rows = sorted((r["text"], int(r["label"])) for r in sample.collect())
    return fit([t for t, _ in rows], [y for _, y in rows])


def with_toxicity(
    df: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``score``, the probability that each whole text is toxic.

    Null and empty texts and texts without words score next to nothing.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda texts: [shared.value.probabilities(texts)]

    return append_columns(df, make, "score double", text_col=text_col, carry=carry)


THRESHOLD = 0.7  # score from which a text counts as toxic


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that learned on two thirds of the labels.

    A third of the documents is held out by a checksum of the id, so that the
    scores of those show how the model does on texts it has not seen.
    """
    documents = table(spark, base_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    )
    labels = table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = train(documents.where("not held_out"), labels=labels)
    return with_toxicity(documents, model, carry=["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
