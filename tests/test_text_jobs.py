"""Text-line jobs against SQL statements of the same results, and tokenizer edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eddy.functions.text import split_tokens, split_tokens_py
from eddy.plans import text
from tests.helpers import assert_matches_sql, duck

CASES = [
    ("batch_word_count", text.WORD_TOTALS_SQL),
    ("word_count_per_file", text.FILE_WORD_TOTALS_SQL),
    ("line_tokens", text.LINE_TOKENS_SQL),
    ("fan_out_sinks", text.FAN_OUT_RUNNING_WORD_COUNT_SQL),
    ("udtf_tokenize", text.SOCKET_LINE_TOKENS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_text_job_matches_sql(spark, data_root, name, sql):
    base = f"{data_root}/odd"
    df = getattr(text, name)(spark, base)
    assert_matches_sql(df, duck(base), sql, name)


EDGE_LINES = {
    "": [""],
    " ": [],
    "   ": [],
    " a": ["", "a"],
    "a  a": ["a", "", "a"],
    "a a ": ["a", "a"],
    "a\ta": ["a\ta"],
    "a \r": ["a", "\r"],
    "lo! x  ": ["lo! x"],
    "  b  c ": ["", "", "b", "", "c"],
    "红林 林月": ["红林", "林月"],
}


def test_split_matches_java_rule(spark):
    df = spark.createDataFrame([(k,) for k in EDGE_LINES], "line string")
    got = {r.line: list(r.toks) for r in df.select("line", split_tokens(F.col("line")).alias("toks")).collect()}
    assert got == EDGE_LINES
    assert {k: split_tokens_py(k) for k in EDGE_LINES} == EDGE_LINES


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(1, None), (2, "a b")], "id long, line string")
    rows = df.select("id", F.explode(split_tokens(F.col("line")))).collect()
    assert [r.id for r in rows] == [2, 2]


def test_text_folder_numbers_lines_across_splits(spark, scratch_dir):
    import os

    from eddy.sources.text_files import read_text_folder

    # Made-up files: one large enough to be read in several splits, one small, one empty line at the end.
    big = [f"line {i} " + ("x" * (i % 37)) + (" \r" if i % 5 == 0 else "") for i in range(20000)]
    small = ["", "  ", "\tt", "last"]
    os.makedirs(os.path.join(scratch_dir, "docs", "a"))
    with open(os.path.join(scratch_dir, "docs", "a", "big.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in big))
    with open(os.path.join(scratch_dir, "docs", "small.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in small))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        df = read_text_folder(spark, os.path.join(scratch_dir, "docs"))
        assert df.rdd.getNumPartitions() > 3
        got = {(r.file_path, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {("a/big.txt", i + 1): line.removesuffix("\r") for i, line in enumerate(big)}
    expected.update({("small.txt", i + 1): line for i, line in enumerate(small)})
    assert got == expected


def _java_split_reference(line: str) -> list[str]:
    # Brute force: cut at every single space, then drop empty tokens from the end.
    tokens, current = [], ""
    for ch in line:
        if ch == " ":
            tokens.append(current)
            current = ""
        else:
            current += ch
    tokens.append(current)
    if line == "":
        return [""]
    while tokens and tokens[-1] == "":
        tokens.pop()
    return tokens


def test_split_matches_brute_force_on_random_lines(spark):
    import random

    rnd = random.Random(11)
    alphabet = [" ", " ", "a", "b", "\t", "\r", "\xa0", "红", ","]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id long, line string")
    got = {r.id: list(r.toks) for r in df.select("id", split_tokens(F.col("line")).alias("toks")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == _java_split_reference(line), repr(line)
        assert split_tokens_py(line) == got[i]
