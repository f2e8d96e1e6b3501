"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints that differ in at most ``max_bits`` bits are found with the
general pigeonhole principle: the 64 bits are dealt into parts with a
threshold each, and if the thresholds sum up to ``max_bits - parts + 1``, two
such fingerprints agree in some part up to that part's threshold. Correlated
bits go into the same part, which keeps the others selective, and the
thresholds are those with the fewest expected candidates. Every fingerprint is
stored under its value of each part, looks up all values within the threshold,
and candidates are verified on all 64 bits.

Copies share a fingerprint and are compared once. Keys with many fingerprints
are cut into blocks that meet pairwise in tasks of bounded size, and a task
returns a spanning forest of what it linked, not the pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.components import connected_components, merge_links
from eddy.llm.texts import append_columns, col, table
from eddy.session import ship_library, stored

BITS = 64
SEED = 42
BLOCK = 4096  # fingerprints of one key that a task compares with each other
PROBE_COST = 40  # what storing or looking up one key costs, in comparisons


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    Words are separated by ASCII white space, A-Z count as a-z. Shorter texts
    are one shingle; null texts and those without words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        hashes = xxhash.xxh64_digest(joined, SEED)
    else:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts = (ends - sizes)[: 1 - words_per_shingle or None].tolist()
        ends = ends[words_per_shingle - 1 :].tolist()
        digest = xxhash.xxh64_digest
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends)])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = sum(
        np.unpackbits(rows[k : k + 4096], axis=1).sum(axis=0, dtype=np.int64)
        for k in range(0, len(rows), 4096)
    )
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big", signed=True)


def with_fingerprints(
    df: DataFrame,
    *,
    words_per_shingle: int = 3,
    text_col: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``simhash`` (long), the fingerprint of each whole text."""

    def rows(texts: list[str | None]) -> list[list[int]]:
        return [[fingerprint(t, words_per_shingle) for t in texts]]

    return append_columns(df, lambda: rows, "simhash long", text_col=text_col, carry=carry)


def near_duplicate_groups(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row per document: its id, ``simhash`` and ``component_id``.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over
    links, the document's own included. Documents without words share the
    fingerprint 0. An empty table gives an empty result. Other columns are
    not read. Ids are unique longs.
    """
    prints = with_fingerprints(
        documents, words_per_shingle=words_per_shingle, text_col=text_col, carry=[id_col]
    ).select(col(id_col).cast("long").alias("_id"), "simhash")
    prints = stored(prints)
    distinct = stored(prints.groupBy("simhash").agg(F.min("_id").alias("node")))
    links = linked_fingerprints(distinct, max_bits)
    found = connected_components(links)
    groups = distinct.join(found, "node", "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "simhash").select(
        F.col("_id").alias(id_col), "simhash", "component_id"
    )


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes that connect all ``simhash`` within ``max_bits`` bits.

    ``distinct`` has one row per fingerprint: ``simhash`` and ``node``.
    """
    parts = plan_parts(*bit_statistics(distinct), max_bits)
    keys = distinct.select("node", "simhash", F.explode(_keys(parts)).alias("k")).select(
        "node", "simhash", "k.part", "k.value", "k.stored"
    )
    # A key with many fingerprints is cut into blocks; each pair of blocks meets in one group.
    crowded = (
        keys.groupBy("part", "value")
        .count()
        .where(F.col("count") > BLOCK)
        .select("part", "value", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int")
    dealt = (
        keys.join(crowded, ["part", "value"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64(
                "part", "value", F.least("own", "other"), F.greatest("own", "other")
            ).alias("meeting"),
            "simhash",
            "node",
            "stored",
        )
    )
    ship_library(distinct.sparkSession)
    return (
        dealt.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(_Compare(max_bits), "a long, b long")
    )


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, how many have both set."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            ones = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += ones.T @ ones
            rows += len(ones)
        if rows:
            cells = np.append(total.ravel(), rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "n"]
            )

    counted = distinct.select("simhash").mapInArrow(count, "cell long, n long")
    cells = np.zeros(BITS * BITS + 1)
    for row in counted.groupBy("cell").agg(F.sum("n").alias("n")).collect():  # 4097 rows
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def _bits(simhash: np.ndarray) -> np.ndarray:
    return np.unpackbits(simhash.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)


def plan_parts(rows: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """The parts to search by: each a list of bits (0 is the highest) and its threshold."""
    rows = max(rows, 1)
    share = np.diag(both) / rows
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    related = np.abs(both / rows - np.outer(share, share)) / np.outer(spread, spread)
    same = np.clip(share**2 + (1 - share) ** 2, 0.5, 1)  # chance that two rows agree in a bit
    plans = []
    for count in range(1, max_bits + 2):
        parts = _related_parts(related, count)
        plans.append(_thresholds(rows, parts, same, max_bits))
    return min(plans, key=lambda plan: plan[0])[1]


def _related_parts(related: np.ndarray, count: int) -> list[list[int]]:
    """Deal the bits into ``count`` even parts, each grown by the bit most related to it."""
    free, parts = set(range(BITS)), []
    for k in range(count):
        size = len(free) // (count - k)
        order = sorted(free)
        part = [max(order, key=lambda b: related[b, order].sum())]
        free.discard(part[0])
        while len(part) < size:
            part.append(max(sorted(free), key=lambda b: related[b, part].sum()))
            free.discard(part[-1])
        parts.append(sorted(part))
    return parts


def _thresholds(
    rows: int, parts: list[list[int]], same: np.ndarray, max_bits: int
) -> tuple[float, list[tuple[list[int], int]]]:
    """The cheapest thresholds with the sum that the pigeonhole principle needs, by dynamic programming."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        agree = np.prod(same[part])
        ways = np.array([1.0])  # ways[k]: chance of k differing bits, relative to none
        for b in part:
            ways = np.convolve(ways, [1, (1 - same[b]) / same[b]])[: max_bits + 1]
        options = {-1: 0.0}
        for t in range(max_bits + 1):
            probes = sum(math.comb(len(part), k) for k in range(t + 1))
            pairs = rows * rows / 2 * agree * ways[: t + 1].sum()
            options[t] = PROBE_COST * rows * probes + pairs
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in options.items():
                if total + t not in step or cost + more < step[total + t][0]:
                    step[total + t] = (cost + more, [*chosen, t])
        best = step
    cost, chosen = best[max_bits - len(parts) + 1]
    return cost, [(part, t) for part, t in zip(parts, chosen) if t >= 0]


def _keys(parts: list[tuple[list[int], int]]):
    """For each part, the fingerprint's own value and all values within the threshold."""
    keys = []
    for number, (bits, threshold) in enumerate(parts):
        masks = [1 << (BITS - 1 - b) for b in bits]
        value = F.col("simhash").bitwiseAND(F.lit(_signed(sum(masks))))
        for k in range(threshold + 1):
            for flipped in itertools.combinations(masks, k):
                keys.append(
                    F.struct(
                        F.lit(number).alias("part"),
                        value.bitwiseXOR(F.lit(_signed(sum(flipped)))).alias("value"),
                        F.lit(k == 0).alias("stored"),
                    )
                )
    return F.array(*keys)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


class _Compare:
    """Verifies candidates: rows sorted by meeting in, a spanning forest of the links out."""

    SMALL = 64

    def __init__(self, max_bits: int):
        self.max_bits = max_bits

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # Rows of the last meeting wait for the next batch, which may continue it.
            held.append(batch)
            rows = pa.Table.from_batches(held)
            meeting = rows.column(0).to_numpy()
            cut = int(np.searchsorted(meeting, meeting[-1]))
            if cut:
                yield self.links(rows.slice(0, cut))
                held = rows.slice(cut).combine_chunks().to_batches()
        if held:
            yield self.links(pa.Table.from_batches(held))

    def links(self, rows: pa.Table) -> pa.RecordBatch:
        meeting, simhash, node, stored_here = (c.to_numpy() for c in rows.columns)
        simhash = simhash.view(np.uint64)
        smallest = np.arange(len(meeting))
        starts = np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1]))
        sizes = np.diff(np.append(starts, len(meeting)))
        end = np.repeat(starts + sizes, sizes)
        left = np.flatnonzero(np.repeat(sizes <= self.SMALL, sizes))
        self.join_shifted(simhash, stored_here, end, left, smallest)
        for start, size in zip(starts[sizes > self.SMALL], sizes[sizes > self.SMALL]):
            part = slice(start, start + size)
            own = np.arange(size)
            self.join_shifted(
                simhash[part], stored_here[part], np.full(size, size), np.arange(size), own
            )
            smallest[part] = start + own
        far = np.flatnonzero(smallest != np.arange(len(smallest)))
        return pa.RecordBatch.from_arrays(
            [pa.array(node[far]), pa.array(node[smallest[far]])], names=["a", "b"]
        )

    def join_shifted(self, simhash, stored_here, end, left, smallest) -> None:
        """Compare each row with the next, the one after it, and so on, up to its meeting's end."""
        shift = 1
        while len(left := left[left + shift < end[left]]):
            right = left + shift
            near = np.bitwise_count(simhash[left] ^ simhash[right]) <= self.max_bits
            near &= stored_here[left] | stored_here[right]
            merge_links(smallest, left[near], right[near])
            shift += 1


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Fingerprints of three-word shingles, linked at three or fewer differing bits.
    """
    return near_duplicate_groups(table(spark, base_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
