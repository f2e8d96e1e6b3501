"""Known licences in texts, by the digest of a canonical form.

Two copies of a licence differ in case, punctuation, line breaks, who holds the
copyright and a few spellings. The canonical form has none of these, so a
licence is found by joining its digest. A document may be a licence or carry
one, so its whole text and each line are looked up, and also each passage that
opens like a known licence text or file header, at that one's full length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.texts import append_columns, col, table

#: Words that count as the same when licences are compared.
SPELLINGS = {
    b"licence": b"license",
    b"licences": b"licenses",
    b"licenced": b"licensed",
    b"sublicence": b"sublicense",
    b"organisation": b"organization",
    b"authorised": b"authorized",
    b"recognised": b"recognized",
    b"favour": b"favor",
    b"merchantibility": b"merchantability",
    b"https": b"http",
}
SPELLED = re.compile(rb"\b(?:" + b"|".join(SPELLINGS) + rb")\b")
#: A copyright statement at a line's start: marks, years and holder, up to the sentence's end or a notice.
COPYRIGHT = re.compile(
    r"""^(?P<margin>[\t\r\ \#*/;!%<>-]*+)
    (?:
        (?:
            copyright[^\S\n]*(?:\(c\)|©)
            | ©
            | (?:copyright|\(c\))[\s:,]*(?:by[^\S\n]+)?(?:\d{4}|[\[<{])
            | (?-i:Copyright)[^\S\n]+(?:by[^\S\n]+)?(?!(?:licen[cs]e|notice|holder|owner|law)s?\b)(?-i:[A-Z])
        )
        [^\n]*?
        (?:(?<!\b\w)\.(?=\s|$)(?![^\S\n]+(?:and|or|&)\b)
            | (?=\b(?:licen[cs]ed|released|distributed|permission|redistribution|spdx|all\ rights\ reserved)\b)
            | (?=\bthis\ (?:work|program|software|project|file|source|library)\b)
            | $)
        (?:[^\S\n]*all\ rights\ reserved\b[.,;]?)?
        | all\ rights\ reserved\b[.,;]?
    )""",
    re.M | re.I | re.X,
)
MARKS = ("copyright", "(c)", "©", "all rights reserved")
#: Where licences name their holder; the name does not count.
HOLDER = re.compile(
    rb"\b(provided by|in no event shall|neither the names? of) (?:[^ ]+ ){1,14}?(as is|be liable|nor the names? of)\b"
)
KEPT = b"abcdefghijklmnopqrstuvwxyz0123456789\n"
PLAIN = bytes(b if b in KEPT or b >= 128 else 32 for b in range(256))

#: Notices by which a text states its licence, with the licence's short identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

FSF = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
#: Standard headers of source files, as far as all copies of them agree.
HEADERS = (
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "Apache-2.0",
        "licenses this file to you under the Apache License, Version 2.0 (the "
        '"License"); you may not use this file except in compliance with the License.',
    ),
    ("GPL-2.0", FSF.format("General Public License") + "; either version 2 of the License"),
    ("GPL-2.0", FSF.format("General Public License version 2")),
    ("GPL-3.0", FSF.format("General Public License") + ", either version 3 of the License"),
    ("LGPL-2.1", FSF.format("Lesser General Public License") + "; either version 2.1 of the License"),
    ("LGPL-3.0", FSF.format("Lesser General Public License") + ", either version 3 of the License"),
    ("AGPL-3.0", FSF.format("Affero General Public License") + ", either version 3 of the License"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the"
        " MPL was not distributed with this file, You can obtain one at",
    ),
)

#: Between these words stands the part of a licence that all copies share, without title and appendix.
STARTS = ("Everyone is permitted to copy", "TERMS AND CONDITIONS FOR USE", "1. Definitions", "Statement of Purpose")
END = "END OF TERMS AND CONDITIONS"
NUMBERED = re.compile(r"^\s*\d\. ", re.M)
PASSAGE_WORDS = 20  # shorter notices count only as a whole line, as sentences may quote them
OPENING_WORDS = 6


def license_texts() -> list[tuple[str, str]]:
    """The full texts of common licences with their identifiers, also with their lists unnumbered."""
    found = []
    for file in sorted(resources.files("eddy.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text("utf-8").split(END)[0]
        text = text[max(0, *(text.find(start) for start in STARTS)) :]
        name = file.name.removesuffix(".txt")
        found += [(name, t) for t in dict.fromkeys([text, NUMBERED.sub("", text)])]
    return found


def canonical_lines(text: str | None) -> list[bytes]:
    """The lines of the canonical form that have words."""
    text = text or ""
    low = text.lower()
    if any(mark in low for mark in MARKS):
        text = COPYRIGHT.sub(r"\g<margin>", text)
    data = text.encode("utf-8", "replace").lower().translate(PLAIN)
    lines = [b" ".join(line.split()) for line in SPELLED.sub(_usual, data).split(b"\n")]
    return [line for line in lines if line]


def _joined(lines: Sequence[bytes]) -> bytes:
    return HOLDER.sub(rb"\1 \2", b" ".join(lines))


def openings(texts: Sequence[str | None]) -> dict[bytes, list[int]]:
    """The first words of each longer canonical text, with the lengths of the texts that open so."""
    found: dict[bytes, set[int]] = {}
    for whole in (_joined(canonical_lines(text)) for text in texts):
        words = whole.split(b" ")
        if len(words) >= PASSAGE_WORDS:
            found.setdefault(b" ".join(words[:OPENING_WORDS]), set()).add(len(whole))
    return {opening: sorted(lengths) for opening, lengths in found.items()}


def canonical_digests(text: str | None, passages: Mapping[bytes, Sequence[int]] | None = None) -> list[str]:
    """Digests of the canonical whole text, then of its lines and passages; none for texts without words.

    ``passages`` has the openings and lengths of those to look up.
    """
    lines = canonical_lines(text)
    if not lines:
        return []
    whole = _joined(lines)
    parts = dict.fromkeys([whole, *lines])
    framed = b" " + whole + b" "
    for opening, lengths in (passages or {}).items():
        at = framed.find(b" " + opening + b" ")
        while at >= 0:
            for length in lengths:
                if framed[at + 1 + length : at + 2 + length] == b" ":
                    parts[framed[at + 1 : at + 1 + length]] = None
            at = framed.find(b" " + opening + b" ", at + 1)
    return [hashlib.md5(part, usedforsecurity=False).hexdigest() for part in parts]


def _usual(match: re.Match) -> bytes:
    return SPELLINGS[match[0]]


def licensed_texts(
    df: DataFrame, known: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per text that is or carries a known licence: the id and ``licenses``, sorted.

    ``known`` has the columns ``license`` and ``text``, and is small enough for
    the Spark driver to read. Texts without words match nothing.
    """
    passages = openings([r["text"] for r in known.select("text").collect()])

    def make():
        return lambda texts: [[canonical_digests(t, passages) for t in texts]]

    def digests(of: DataFrame, text: str, carry: Sequence[str]) -> DataFrame:
        return append_columns(of, make, "digests array<string>", text_col=text, carry=carry)

    whole = F.element_at("digests", 1).alias("digest")
    wanted = digests(known, "text", ["license"]).where("size(digests) > 0").select("license", whole)
    rows = df.select(col(id_col).alias("id"), col(text_col).alias("text"))
    found = digests(rows, "text", ["id"]).select("id", F.explode("digests").alias("digest"))
    return (
        found.join(F.broadcast(wanted.distinct()), "digest")  # as small as ``known``
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("license")).alias("licenses"))
        .withColumnRenamed("id", id_col)
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document states; null ``licenses`` if it states none."""
    documents = table(spark, base_dir, "documents")
    known = spark.createDataFrame([*NOTICES, *HEADERS, *license_texts()], "license string, text string")
    return documents.select("doc_id").join(licensed_texts(documents, known), "doc_id", "left")
