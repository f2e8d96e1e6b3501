"""Tokenizing text lines the way a Java ``String.split(" ")`` does.

Rules: split on every single space U+0020; keep leading and inner empty
tokens; drop trailing empty tokens. An empty line gives one empty token and a
line of spaces only gives none. Tabs, carriage returns, no-break spaces and
punctuation stay inside tokens, and nothing is case-folded or normalized.
A plain ``split`` keeps trailing empty tokens, so the line is right-trimmed
of spaces first (``rtrim`` strips U+0020 only).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_tokens(line: Column) -> Column:
    """Array of the line's tokens; null for a null line."""
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def tokens(df: DataFrame, line_col: str, keep: list[str], *, token_col: str = "token", pos_col: str = "pos") -> DataFrame:
    """One row per token: the ``keep`` columns, 0-based position and token."""
    return df.select(
        *keep, F.posexplode(split_tokens(F.col(line_col))).alias(pos_col, token_col)
    )


def split_tokens_py(line: str) -> list[str]:
    """The same rule in plain Python, for caller-side functions and tests."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts
