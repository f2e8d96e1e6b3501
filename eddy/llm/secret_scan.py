"""Secrets in texts, found by one automaton for all rules in a single pass over the bytes.

Each rule is a regular expression. Subset construction turns it into a
deterministic search automaton that reports where its leftmost longest match
ends; the automata of all rules are combined into one and minimised. Its rows
are lists that hold the next row for each byte, so the scan is one list access
per byte, whatever the number of rules. Where a match has ended, walking its
rule backwards finds the start.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from re import _constants as tree
from re import _parser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.texts import append_columns, table

CLOSING = b"\0\0"  # follows each text, so that its last match ends


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` must end in a run that may go on (such as ``[0-9]+``) and not
    match NUL. A match counts if its group ``group`` has ``at_least`` characters;
    a length checked so costs no states, one in the pattern costs no checks.
    """

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0


#: Assignments of passwords and tokens, cloud access keys and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        at_least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", at_least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Prefixed tokens of code hosting and chat services.
RULES = (
    *BASE_RULES,
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]+", at_least=34),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", at_least=15),
)


class _Nfa:
    """Thompson's construction of one pattern over bytes."""

    def __init__(self, pattern: str):
        self.free: list[list[int]] = []
        self.arcs: list[tuple[frozenset[int], int] | None] = []
        self.start, self.end = self._add(_parser.parse(pattern.encode()), False)
        self.before: dict[int, list[int]] = {}
        self.arcs_into: dict[int, list[tuple[frozenset[int], int]]] = {}
        for state, (free, arc) in enumerate(zip(self.free, self.arcs)):
            for to in free:
                self.before.setdefault(to, []).append(state)
            if arc:
                self.arcs_into.setdefault(arc[1], []).append((arc[0], state))

    def _state(self) -> int:
        self.free.append([])
        self.arcs.append(None)
        return len(self.free) - 1

    def _add(self, items, ignore_case: bool) -> tuple[int, int]:
        first = last = self._state()
        for kind, value in items:
            start, end = self._item(kind, value, ignore_case)
            self.free[last].append(start)
            last = end
        return first, last

    def _item(self, kind, value, ignore_case: bool) -> tuple[int, int]:
        start, end = self._state(), self._state()
        if kind in (tree.LITERAL, tree.IN):
            chars = self._chars([(kind, value)] if kind is tree.LITERAL else value)
            if ignore_case:
                chars |= {ord(chr(c).swapcase()) for c in chars if c < 128}
            self.arcs[start] = (frozenset(chars), end)
        elif kind is tree.SUBPATTERN:
            _, added, _, inner = value
            first, last = self._add(inner, ignore_case or bool(added & re.IGNORECASE))
            self.free[start].append(first)
            self.free[last].append(end)
        elif kind is tree.BRANCH:
            for option in value[1]:
                first, last = self._add(option, ignore_case)
                self.free[start].append(first)
                self.free[last].append(end)
        elif kind is tree.MAX_REPEAT:
            least, most, inner = value
            last = start
            for k in range(least if most is tree.MAXREPEAT else most):
                if k >= least:
                    self.free[last].append(end)
                first, after = self._add(inner, ignore_case)
                self.free[last].append(first)
                last = after
            if most is tree.MAXREPEAT:
                first, after = self._add(inner, ignore_case)
                self.free[last].append(first)
                self.free[after].append(last)
            self.free[last].append(end)
        else:
            raise ValueError(f"rules cannot use {kind}")
        return start, end

    @staticmethod
    def _chars(items) -> set[int]:
        chars: set[int] = set()
        for kind, value in items:
            if kind is tree.LITERAL:
                chars.add(value)
            elif kind is tree.RANGE:
                chars.update(range(value[0], value[1] + 1))
            elif kind is not tree.NEGATE:
                raise ValueError(f"rules cannot use {kind} in a class")
        return {*range(256)} - chars if items[0][0] is tree.NEGATE else chars

    @staticmethod
    def _closure(states: Iterable[int], free) -> frozenset[int]:
        found, left = set(), list(states)
        while left:
            if (state := left.pop()) not in found:
                found.add(state)
                left += free(state)
        return frozenset(found)

    @cache
    def step(self, states: frozenset[int], byte: int) -> frozenset[int]:
        reached = [a[1] for s in states if (a := self.arcs[s]) and byte in a[0]]
        return self._closure(reached, self.free.__getitem__)

    @property
    def first(self) -> frozenset[int]:
        return self._closure([self.start], self.free.__getitem__)

    def _before(self, state: int) -> list[int]:
        return self.before.get(state, [])

    @cache
    def step_back(self, states: frozenset[int], byte: int) -> frozenset[int]:
        reached = [s for t in states for chars, s in self.arcs_into.get(t, ()) if byte in chars]
        return self._closure(reached, self._before)

    def match_start(self, data: bytes, lowest: int, end: int) -> int:
        """The smallest start, from ``lowest`` on, of a match that ends at ``end``."""
        states, best = self._closure([self.end], self._before), end
        for at in range(end - 1, lowest - 1, -1):
            states = self.step_back(states, data[at])
            if not states:
                break
            if self.start in states:
                best = at
        return best


Searching = tuple[frozenset[int], ...]  # possible matches under way, the earliest start first


def _search_step(nfa: _Nfa, now: Searching, byte: int) -> tuple[Searching, bool]:
    """The search after one more byte, and whether a match ended before it."""
    if now and nfa.end in now[0]:  # the leftmost match: later starts are out
        longer = nfa.step(now[0], byte)
        if longer:
            if nfa.end not in longer:
                raise ValueError("a rule must end in a run that may go on")
            return (longer,), False
        return _search_step(nfa, (), byte)[0], True
    seen: set[int] = set()
    after = []
    for states in (*now, nfa.first):
        states = frozenset(nfa.step(states, byte) - seen)
        if states:
            seen |= states
            after.append(states)
            if nfa.end in states:
                if len(after) > 1:
                    raise ValueError("a match of this rule can hide a longer one")
                break
    return tuple(after), False


class _Row(list):
    """Of the combined automaton: the next row for each byte."""

    __slots__ = ()


class _Ended(list):
    """Follows a byte that ended matches. It is empty, so the next access raises IndexError."""

    __slots__ = ("rules", "row")


class Scanner:
    """The compiled automaton of a set of rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = tuple(rules)
        self.nfas = [_Nfa(r.pattern) for r in rules]
        self.checks = [re.compile(r.pattern.encode()) for r in rules]
        self.start = self._compile()

    def _compile(self) -> _Row:
        # Bytes that every rule treats alike share a column.
        column_of: dict[tuple, int] = {}
        columns = []
        classes = [{a[0] for a in n.arcs if a} for n in self.nfas]
        for byte in range(256):
            alike = tuple(byte in chars for c in classes for chars in c)
            columns.append(column_of.setdefault(alike, len(column_of)))
        sample = [columns.index(c) for c in range(len(column_of))]

        # Subset construction of all rules at once.
        first = tuple(() for _ in self.nfas)
        number, todo, table = {first: 0}, [first], []
        memo: dict[tuple, tuple] = {}
        for state in todo:
            row = []
            for byte in sample:
                after, ended = [], []
                for k, (nfa, search) in enumerate(zip(self.nfas, state)):
                    key = (k, search, byte)
                    if key not in memo:
                        memo[key] = _search_step(nfa, search, byte)
                    after.append(memo[key][0])
                    if memo[key][1]:
                        ended.append(k)
                after = tuple(after)
                if after not in number:
                    number[after] = len(todo)
                    todo.append(after)
                row.append((number[after], tuple(ended)))
            table.append(row)
        closed = columns[CLOSING[0]]
        if any(row[closed][0] for row in table):
            raise ValueError("a rule matches NUL")

        # Minimisation: split classes of states until equal states agree on every column.
        group = [0] * len(table)
        while True:
            ids: dict[tuple, int] = {}
            finer = [
                ids.setdefault((g, tuple((group[to], e) for to, e in row)), len(ids))
                for g, row in zip(group, table)
            ]
            if len(ids) == len(set(group)):
                break
            group = finer
        rows = [_Row() for _ in ids]
        filled = set()
        for g, row in zip(finer, table):
            if g in filled:
                continue
            filled.add(g)
            cells = []
            for to, ended in row:
                cell = rows[finer[to]]
                if ended:
                    cell, row_after = _Ended(), cell
                    cell.rules, cell.row = ended, row_after
                cells.append(cell)
            rows[g].extend(cells[c] for c in columns)
        self.size = len(rows)
        return rows[finer[0]]

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) of every secret, by start and then in the order of the rules.

        Positions count code points. Matches of one kind do not overlap.
        """
        if not text:
            return []
        # One byte per code point; those beyond Latin-1 become "?".
        data = text.encode("latin-1", "replace") + CLOSING
        bytes_left, row = iter(data), self.start
        found, last_end = [], [0] * len(self.rules)
        while True:
            try:
                for byte in bytes_left:
                    row = row[byte]
                break
            except IndexError:
                end = len(data) - bytes_left.__length_hint__() - 2
                for k in row.rules:
                    start = self.nfas[k].match_start(data, last_end[k], end)
                    last_end[k] = end
                    rule = self.rules[k]
                    if rule.at_least:
                        match = self.checks[k].fullmatch(data, start, end)
                        if len(match[rule.group]) < rule.at_least:
                            continue
                    found.append((start, k, end))
                row = row.row[byte]
        return [(self.rules[k].kind, start, end) for start, k, end in sorted(found)]

    def redact(self, text: str | None, mark: str = "[secret]") -> str | None:
        """The text with ``mark`` in place of each secret; overlapping ones share one mark."""
        parts, at = [], 0
        for _, start, end in self.scan(text):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text


@cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def with_secrets(
    df: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text_col: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``secrets``, an array of (kind, start, end) per whole text; empty if it is null."""
    rules = tuple(rules)

    def make():
        scan = _scanner(rules).scan
        return lambda texts: [[[dict(zip(("kind", "start", "end"), s)) for s in scan(t)] for t in texts]]

    outputs = "secrets array<struct<kind: string, start: int, end: int>>"
    return append_columns(df, make, outputs, text_col=text_col, carry=carry)


def redact_secrets(
    df: DataFrame, rules: Sequence[Rule] = RULES, *, text_col: str = "text"
) -> DataFrame:
    """``df`` with every secret in its texts replaced by ``[secret]``; null texts stay null."""
    rules = tuple(rules)

    def make():
        redact = _scanner(rules).redact
        return lambda texts: [[redact(t) for t in texts]]

    return append_columns(df, make, f"`{text_col}` string", text_col=text_col).select(df.columns)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans as text."""
    found = with_secrets(table(spark, base_dir, "documents"), carry=["doc_id"])
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    return found.select(
        "doc_id",
        *[_count(r.kind).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_spelled(base), 256).alias("base_sha256"),
        _spelled(F.col("secrets")).alias("spans"),
    )


def _count(kind: str):
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind))


def _spelled(spans):
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
