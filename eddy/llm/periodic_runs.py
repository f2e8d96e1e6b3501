"""Stretches of text that repeat themselves: runs of words with a period.

A run in which words ``period`` apart are equal is a maximal pair: the same
words start at its first word and ``period`` words later, and neither the word
before nor the word after them agrees. Suffixes of a text that share words are
gathered in a tree of common-prefix intervals, from the longest shared prefix
down. Where two intervals meet, each start is paired with the nearest start on
either side that has another word to its left (its class). If the distance is
short enough against the shared words, the pair is a run as it stands, with
its smallest period: any start in between would itself have been nearer.

Texts without long repeats leave the search after a few vectorised rounds.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.texts import append_columns

CHUNK = 400_000  # words whose suffixes are sorted together; longer texts are sorted alone
Run = tuple[int, int, int]


def repeated_runs(texts: Sequence[Sequence], least_length: int = 24, least_periods: int = 3) -> list[list[Run]]:
    """The runs ``(start, length, period)`` of each list of words, by start, then period.

    Runs span at least ``least_length`` words and ``least_periods`` (3 or
    more) times their smallest period, and cannot be extended to either side.
    """
    if least_periods < 3:
        raise ValueError("runs of fewer than three periods are not found")
    number = defaultdict(count().__next__)
    ends = np.cumsum([len(words) + 1 for words in texts])
    codes = np.empty(ends[-1] if len(ends) else 0, np.int64)
    for text, (end, words) in enumerate(zip(ends, texts)):
        codes[end - len(words) - 1 : end - 1] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        codes[end - 1] = -text - 1  # closes the text and equals nothing else
    shared = -(-least_length * (least_periods - 1) // least_periods)  # by any two starts of a run
    starts, together = _sorted_repeats(codes, ends, shared)
    found = [[] for _ in texts]
    if len(starts):
        words = codes.tolist()
        common = _common_words(words, starts.tolist(), together.tolist())
        for start, length, period in _maximal_pairs(words, starts.tolist(), common, shared, least_length, least_periods):
            text = int(np.searchsorted(ends, start, "right"))
            found[text].append((start - (int(ends[text - 1]) if text else 0), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _sorted_repeats(codes: np.ndarray, ends: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts in suffix order that share about ``shared`` words or more with another start of their text.

    The second array tells whether a start shares them with the one before it.
    Sorts by twice as many words each round, and only starts still tied.
    """
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    key = text * (codes.max(initial=0) + len(ends) + 1) + codes + len(ends)
    rank = np.zeros(len(codes), np.int64)
    tied, group, width = np.arange(len(codes)), None, 0
    while len(tied):
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        first = np.diff(key, prepend=key[0] - 1) != 0
        old = rank[tied]
        block = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, np.arange(len(tied)), 0))
        head = np.maximum.accumulate(np.where(first, np.arange(len(tied)), 0))
        rank[tied] = old + head - block
        alone = first & np.append(first[1:], True)
        tied = tied[~alone]
        width = max(1, 2 * width)
        if group is None and 2 * width > shared:
            group, members = rank.copy() if len(tied) else rank, tied
        key = rank[tied] * len(codes) + rank[tied + width] if len(tied) else key[:0]
    if group is None or not len(members):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    members = members[np.argsort(rank[members])]
    return members, np.diff(group[members], prepend=-1) == 0


def _common_words(words: list[int], starts: list[int], together: list[bool]) -> list[int]:
    """How many words each start shares with the one after it in suffix order.

    Goes through the starts in text order: a suffix shares at most one word
    less with its neighbour than the suffix one word earlier.
    """
    before = {start: k for k, start in enumerate(starts)}
    common, length, last = [0] * len(starts), 0, -2
    for start in sorted(starts):
        k = before[start]
        length = length - 1 if start == last + 1 and length else 0
        if together[k]:
            other = starts[k - 1]
            while words[start + length] == words[other + length]:
                length += 1
            common[k - 1] = length
        else:
            length = 0
        last = start
    return common


def _maximal_pairs(
    words: list[int], starts: list[int], common: list[int], shared: int, least_length: int, least_periods: int
) -> Iterable[Run]:
    """Runs among starts in suffix order, each of which shares ``common`` words with the next."""
    waiting: list[tuple[list[int], int]] = []
    for start, following in zip(starts, common):
        large = [start]
        while waiting and waiting[-1][1] >= max(following, shared):
            small, length = waiting.pop()
            if len(small) > len(large):
                small, large = large, small
            reach, pairs = length // (least_periods - 1), []
            for k, place in enumerate(small):
                at = bisect_left(large, place)
                if at and place - large[at - 1] <= reach and not (k and small[k - 1] > large[at - 1]):
                    pairs.append((large[at - 1], place))
                if at < len(large) and large[at] - place <= reach and not (k + 1 < len(small) and small[k + 1] < large[at]):
                    pairs.append((place, large[at]))
            for place in small:
                large.insert(bisect_left(large, place), place)
            for one, other in pairs:
                if words[one - 1] != words[other - 1] and length + other - one >= least_length:
                    yield one, length + other - one, other - one
        if following < shared:
            waiting.clear()
        else:
            waiting.append((large, following))


def _chunks(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of some texts at a time, about ``CHUNK`` together."""
    waiting, size = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()
        if waiting and size + len(words) > CHUNK:
            yield waiting
            waiting, size = [], 0
        waiting.append(words)
        size += len(words)
    if waiting:
        yield waiting


def collapsed(words: Sequence[bytes], runs: Iterable[Run]) -> bytes:
    """The words joined by one space, without those that only repeat a run's first period."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return b" ".join([*kept, *words[done:]])


def with_runs(
    documents: DataFrame,
    *,
    least_length: int = 24,
    least_periods: int = 3,
    text_col: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """``documents`` with ``runs`` (start, length and period, counted in words) and ``collapsed``.

    ``collapsed`` is the text with every run cut to its first period, words
    joined by single spaces. Words are separated by ASCII white space. Null and
    empty texts have no runs and collapse to an empty text. Texts are taken
    whole, however long; equal texts have equal results. ``carry`` names the
    columns to keep (default: all); columns named like an output give way.
    """

    def rows(texts: list[str | None]) -> tuple[list, list]:
        shown, short = [], []
        for words in _chunks(texts):
            found = repeated_runs(words, least_length, least_periods)
            shown += [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found]
            short += [collapsed(own, runs).decode() for own, runs in zip(words, found)]
        return shown, short

    outputs = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return append_columns(documents, lambda: rows, outputs, text_col=text_col, carry=carry)


def run_summary(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with most repetitions, and digests of runs and collapsed text.

    The run shown has the greatest ``length / period``; ties go to the
    smallest start, then period. Without runs its columns are null.
    """
    found = with_runs(documents, carry=["doc_id"])
    # Ratios are compared as products, which are exact.
    better = "(best, run) -> CASE WHEN best IS NULL OR run.length * best.period > best.length * run.period THEN run ELSE best END"
    none = "CAST(NULL AS STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>)"
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("best", F.expr(f"aggregate(runs, {none}, {better})")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
