"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads tokens and accepts exactly the sequences that byte-pair
merging produces. It starts as one state per byte with an arc for every byte.
Each merge ``left + right -> joined`` then adds one gadget:

* state ``joined`` gets the arcs that ``right`` has at that moment,
* state ``left`` loses its arc ``right``, as the pair is now one token,
* every state with an arc ``left`` gets an arc ``joined``.

Written out, the arcs of 50,000 merges would fill billions of cells, so a row
(or column) is stored as a link to the one it was copied from and the merge at
which that happened; an arc is looked up along these links once and kept in a
table. Since a string has one accepted token path, encoding a word follows the
longest arc that fits and steps back where the path ends.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.texts import append_columns, col, table
from eddy.session import ship_library

NEVER = 1 << 60
#: White space of the Unicode property, which the word pattern means by \s.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The published word pattern of byte-level vocabularies, which splits texts before merging.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
CACHED_PIECES = 600_000  # pieces of text whose ids a task keeps at once
CACHED_LENGTH = 48  # longer pieces are rare and not kept
CACHED_ARCS = 2_000_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Automaton:
    """States are token ids; ``labels`` are the bytes that an arc into a state reads."""

    labels: list[bytes]
    #: For each state, the row it was copied from, and so on, each with the merge up to which it counts.
    row: list[tuple[tuple[int, int], ...]]
    #: The same for the arcs into a state; empty where no arc leads to it.
    column: list[tuple[tuple[int, int], ...]]
    merged_at: dict[tuple[int, int], int] = field(default_factory=dict)
    special: dict[str, int] = field(default_factory=dict)

    def add_merge(self, at: int, left: int, right: int, joined: int) -> None:
        """Add the gadget of merge number ``at``, unless earlier merges keep its pair apart."""
        if not self.column[left] or not self.has_arc(left, right):
            return
        self.row[joined] = ((joined, NEVER), (right, at), *self.row[right][1:])
        self.column[joined] = ((joined, NEVER), (left, at), *self.column[left][1:])
        self.merged_at[left, right] = at

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``."""
        merged_at = self.merged_at
        for left, row_until in self.row[state]:
            for right, column_until in self.column[token]:
                at = merged_at.get((left, right), NEVER)
                # A merge copies its row before it takes the arc away, its column after that.
                if at < row_until and at <= column_until:
                    return False
        return bool(self.column[token])


def compile_automaton(path: str) -> Automaton:
    """The automaton of a byte-level vocabulary file in the ``tokenizers`` JSON format."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or split.get("type") != "ByteLevel"
        or split.get("add_prefix_space")
        or spec["normalizer"]
        or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    symbols, vocab = byte_symbols(), model["vocab"]
    size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
    out = Automaton([b""] * size, [()] * size, [()] * size)
    for token, i in vocab.items():
        if all(c in symbols for c in token):
            out.labels[i] = bytes(symbols[c] for c in token)
            if len(token) == 1:
                out.row[i] = out.column[i] = ((i, NEVER),)
    for at, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        out.add_merge(at, vocab[left], vocab[right], vocab[left + right])
    for t in spec["added_tokens"]:
        out.special[t["content"]] = t["id"]
        out.labels[t["id"]] = t["content"].encode()
    return out


class Codec:
    """Encodes and decodes texts along an automaton; ids travel as little-endian 32-bit integers."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self.tokens = {label: i for i, label in enumerate(automaton.labels) if automaton.column[i]}
        self.sizes = [len(label) for label in automaton.labels]
        self.longest = max(self.sizes)
        #: Bytes lead from node to node; a node has the tokens spelled on the way, the longest first.
        self.child: dict[int, int] = {}
        self.spelled: list[tuple[int, ...]] = [()]
        for label, token in sorted(self.tokens.items()):
            node = 0
            for byte in label:
                if (node << 8 | byte) not in self.child:
                    self.child[node << 8 | byte] = len(self.spelled)
                    self.spelled.append(self.spelled[node])
                node = self.child[node << 8 | byte]
            self.spelled[node] = (token, *self.spelled[node])
        self.words = regex.compile(WORDS)
        self.gap = regex.compile(rf" (?=[^{SPACE}])")
        self.odd_gap = regex.compile(rf" (?:[{SPACE}]|$)")
        names = sorted(automaton.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.arcs: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if self.special is None or not self.special.search(text):
            return self._encode_plain(text)
        parts = self.special.split(text)
        return b"".join(
            self.automaton.special[part].to_bytes(4, "little") if k % 2 else self._encode_plain(part)
            for k, part in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """The text that the arcs of a packed id sequence read."""
        return b"".join(map(self.automaton.labels.__getitem__, array("I", ids))).decode("utf-8", "replace")

    def _encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        # A space before any other character always starts a new word, so pieces
        # between such spaces are encoded by themselves and most of them repeat.
        first, *rest = self.gap.split(text) if self.odd_gap.search(text) else text.split(" ")
        out = [self._encode_piece(first)] if first else []
        known = list(map(self.pieces.get, rest))
        if None in known:
            for k, ids in enumerate(known):
                if ids is None:
                    known[k] = ids = self._encode_piece(" " + rest[k])
                    if len(rest[k]) <= CACHED_LENGTH:
                        if len(self.pieces) >= CACHED_PIECES:
                            self.pieces.clear()
                        self.pieces[rest[k]] = ids
        return b"".join(out + known)

    def _encode_piece(self, piece: str) -> bytes:
        ids = array("I")
        for word in self.words.findall(piece):
            data = word.encode()
            whole = self.tokens.get(data)
            if whole is None:
                ids.extend(self.encode_word(data))
            else:
                ids.append(whole)
        return ids.tobytes()

    def encode_word(self, word: bytes) -> list[int]:
        """The accepted token path of one pre-split word."""
        size, arcs, sizes, has_arc = len(word), self.arcs, self.sizes, self.automaton.has_arc
        at, state, path, choices = 0, -1, [], [self._tokens_at(word, 0)]
        dead: set[tuple[int, int]] = set()
        while at < size:
            for token in choices[-1]:
                if state >= 0:
                    arc = state << 32 | token
                    fits = arcs.get(arc)
                    if fits is None:
                        if len(arcs) >= CACHED_ARCS:
                            arcs.clear()
                        fits = arcs[arc] = has_arc(state, token)
                    if not fits:
                        continue
                if dead and (at + sizes[token], token) in dead:
                    continue
                path.append(token)
                state, at = token, at + sizes[token]
                choices.append(self._tokens_at(word, at))
                break
            else:  # no arc leads on, so this state is not on the path
                if not path:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                choices.pop()
                dead.add((at, path.pop()))
                at, state = at - sizes[state], path[-1] if path else -1
        return path

    def _tokens_at(self, word: bytes, at: int) -> Iterator[int]:
        """The tokens that ``word`` has at a position, the longest first."""
        node, child = 0, self.child
        for byte in word[at : at + self.longest]:
            following = child.get(node << 8 | byte)
            if following is None:
                break
            node = following
        return iter(self.spelled[node])


DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def with_token_ids(
    df: DataFrame, vocabulary: str, *, text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Append ``ids`` (array of int), the encoding of each whole text.

    A null or empty text has no ids. ``vocabulary`` is a file that the Spark
    driver reads once. ``carry``: the columns to return besides, default all.
    """
    return _append(df, vocabulary, "ids array<int>", _ids_only, text_col, carry)


def with_decoded_text(
    df: DataFrame, vocabulary: str, *, ids_col: str = "ids", carry: list[str] | None = None
) -> DataFrame:
    """Append ``decoded``, the text that each row's ids spell; null ids spell the empty text."""
    ship_library(df.sparkSession)
    labels = df.sparkSession.sparkContext.broadcast(compile_automaton(vocabulary).labels)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        label = labels.value.__getitem__
        return ids.map(
            lambda x: "" if x is None else b"".join(map(label, x)).decode("utf-8", "replace")
        )

    kept = df.columns if carry is None else carry
    return df.select(*[col(c) for c in kept if c.lower() != "decoded"], decoded(col(ids_col)).alias("decoded"))


def with_token_digests(
    df: DataFrame, vocabulary: str, *, text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Append the token count and digests of the ids and of the text decoded from them.

    ``n_tokens`` long; ``ids_sha256`` over the ids as little-endian unsigned
    32-bit integers; ``decoded_sha256`` over the decoded text in UTF-8. Equal
    to hashing the results of encoding and decoding, without moving them.
    """
    return _append(df, vocabulary, DIGESTS, _digests, text_col, carry)


def with_checked_ids(
    df: DataFrame, vocabulary: str, *, text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Append ``ids`` and what ``with_token_digests`` gives of them, from one encoding."""
    return _append(df, vocabulary, f"{DIGESTS}, ids array<int>", _checked_ids, text_col, carry)


def _ids_only(codec: Codec, texts: list[str | None]) -> list[list]:
    return [[array("i", codec.encode(t or "")) for t in texts]]


def _digests(codec: Codec, texts: list[str | None]) -> list[list]:
    return _digests_of(codec, (codec.encode(text or "") for text in texts))


def _checked_ids(codec: Codec, texts: list[str | None]) -> list[list]:
    encoded = [codec.encode(text or "") for text in texts]
    return [*_digests_of(codec, encoded), [array("i", ids) for ids in encoded]]


def _digests_of(codec: Codec, encoded: Iterable[bytes]) -> list[list]:
    counts, ids_digests, text_digests = [], [], []
    for ids in encoded:
        counts.append(len(ids) // 4)
        ids_digests.append(hashlib.sha256(ids).hexdigest())
        text_digests.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
    return [counts, ids_digests, text_digests]


_CODECS: dict[int, Codec] = {}  # a worker keeps its codec, and so its cached pieces, between tasks


def _append(df: DataFrame, vocabulary: str, outputs: str, rows, text_col, carry) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(compile_automaton(vocabulary))

    def make():
        automaton = shared.value
        if id(automaton) not in _CODECS:
            _CODECS.clear()
            _CODECS[id(automaton)] = Codec(automaton)
            gc.freeze()  # its tables stay, so collections need not walk them
        codec = _CODECS[id(automaton)]
        return lambda texts: rows(codec, texts)

    return append_columns(df, make, outputs, text_col=text_col, carry=carry)


def document_token_digests(
    spark: SparkSession, base_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Token counts and digests of every document, after a full encode and decode.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or default_vocabulary()
    return with_token_digests(table(spark, base_dir, "documents"), path, carry=["doc_id"])


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
