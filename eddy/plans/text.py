"""Jobs over text lines: word counts, running word counts, tokens, sinks.

Tokens follow ``eddy.functions.text``: a Java split on the single space.
Lines are ordered by line_id, or by file_path and line_no, and tokens by their
0-based position inside the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.render import print_prefix, tuple_text
from eddy.functions.text import split_tokens_py, tokens
from eddy.functions.udf import tokenize_with
from eddy.operators.approx import approx_distinct, heavy_hitters
from eddy.operators.ordering import in_blocks
from eddy.operators.wordcount import running_word_count, word_totals
from eddy.plans.common import deliver
from eddy.session import blocks_for, fresh_dir, stored
from eddy.sources.tables import read_socket_lines, read_text_lines, table_path
from eddy.sources.text_files import read_text_folder

# Tokens of every line as a Java split on one space would give them.
_TOKENS_CTE = """WITH a AS (SELECT *, CASE WHEN line = '' THEN ['']
    WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
    ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM {table}),
t AS (SELECT *, unnest(toks) AS word, unnest(range(len(toks))) AS pos FROM a)"""

# Final occurrences of each word.
WORD_TOTALS_SQL = _TOKENS_CTE.format(table="text_lines") + "\nSELECT word, count(*) AS n FROM t GROUP BY word"


def _line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_text_lines(spark, table_path(base_dir, "text_lines"))
    return tokens(lines, "line", ["line_id", "file_path"], token_col="word")


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final number of occurrences of each word over all lines (word, n)."""
    return word_totals(_line_tokens(spark, base_dir))


# Occurrences of each word in each file.
FILE_WORD_TOTALS_SQL = (
    _TOKENS_CTE.format(table="text_lines")
    + "\nSELECT file_path, word, count(*) AS n FROM t GROUP BY file_path, word"
)


def word_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each word in each file (file_path, word, n)."""
    return word_totals(_line_tokens(spark, base_dir), ["file_path", "word"])


# Every token with its position.
LINE_TOKENS_SQL = _TOKENS_CTE.format(table="text_lines") + "\nSELECT line_id, CAST(pos AS INTEGER) AS pos, word AS token FROM t"


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line split into tokens with their 0-based positions (line_id, pos, token)."""
    lines = read_text_lines(spark, table_path(base_dir, "text_lines"))
    return tokens(lines, "line", ["line_id"])


# Running count per word in (line_id, pos) order.
LINE_RUNNING_WORD_COUNT_SQL = (
    _TOKENS_CTE.format(table="text_lines")
    + "\nSELECT line_id, CAST(pos AS INTEGER) AS pos, word, "
    + "row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n FROM t"
)

# The same over text files that hold the lines of text_lines, in the order of path, line and position.
RUNNING_WORD_COUNT_SQL = (
    _TOKENS_CTE.format(table="(SELECT * REPLACE (regexp_replace(line, chr(13) || '$', '') AS line) FROM text_lines)")
    + "\nSELECT file_path, line_no, CAST(pos AS INTEGER) AS pos, word, "
    + "row_number() OVER (PARTITION BY word ORDER BY file_path, line_no, pos) AS n FROM t"
)


def running_words_of_lines(lines: DataFrame, order: list[str], *, num_blocks: int | None = None) -> DataFrame:
    """Running word counts of a table with ``line``: the ``order`` columns, pos, word, n, block.

    Lines are range-partitioned by ``order`` into ordered blocks first, then
    tokenized inside each block and stored, so a very frequent word never
    lands whole in one task and each line is tokenized once.
    """
    blocked = in_blocks(lines.select(*order, "line"), order, num_blocks=num_blocks)
    words = stored(tokens(blocked, "line", [*order, "block"], token_col="word"))
    return running_word_count(words, [*order, "pos"])


def file_running_word_count(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """For every token of the text files below ``folder``, its word's count so far.

    Columns file_path (relative to ``folder``), line_no, pos, word and n; the
    count runs in the order of the first three. Every update goes to two line
    sinks, ``print1`` and ``print2``, as ``<shard>> (word,n)``.
    """
    order = ["file_path", "line_no"]
    size = blocks_for(spark.read.option("recursiveFileLookup", "true").text(folder))
    counts = running_words_of_lines(read_text_folder(spark, folder), order, num_blocks=size)
    counts = counts.select(*order, "pos", "word", "n", "block")

    def as_print(d: DataFrame) -> DataFrame:
        return d.select(F.concat(print_prefix(None, F.col("block")), tuple_text(F.col("word"), F.col("n"))).alias("line"))

    kept = deliver(
        counts, {"print1": as_print, "print2": as_print}, spark=spark, name="file_running_word_count", out_dir=out_dir
    )
    return kept.drop("block")


# Both sinks hold every running-count update.
FAN_OUT_RUNNING_WORD_COUNT_SQL = (
    _TOKENS_CTE.format(table="text_lines")
    + """, r AS (SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
    row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n FROM t)
SELECT 1 AS sink, * FROM r UNION ALL SELECT 2 AS sink, * FROM r"""
)


def fan_out_sinks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running word count computed once and delivered to two sinks, read back.

    The counts are stored once as a checkpoint; both Parquet sinks are
    written from that copy, so the input is read and tokenized once.
    Returns the union of both sinks: sink, line_id, pos, word, n.
    """
    base = out_dir or fresh_dir(spark, "fan_out_sinks")
    lines = read_text_lines(spark, table_path(base_dir, "text_lines"))
    kept = stored(running_words_of_lines(lines, ["line_id"]).select("line_id", "pos", "word", "n"))
    parts = []
    for sink in (1, 2):
        path = f"{base}/sink{sink}"
        kept.write.mode("errorifexists").parquet(path)
        parts.append(spark.read.parquet(path).select(F.lit(sink).alias("sink"), "*"))
    return parts[0].unionByName(parts[1])


# Socket lines split with the same rule.
SOCKET_LINE_TOKENS_SQL = (
    _TOKENS_CTE.format(table="socket_lines") + "\nSELECT recv_id, CAST(pos AS INTEGER) AS pos, word AS token FROM t"
)


def udtf_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Socket lines tokenized by a caller-supplied Python table function.

    The function here is the Java split rule written in Python; the result
    equals the built-in tokenization row for row (recv_id, pos, token).
    """
    lines = read_socket_lines(spark, table_path(base_dir, "socket_lines"))
    return tokenize_with(lines, split_tokens_py, keep=["recv_id"], line_col="line")


def approx_heavy_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words with a share of at least 0.001 of all tokens, with estimated counts.

    One pass with Misra-Gries summaries: estimates are at most the true count
    and at least the true count less 0.0001 of all tokens.
    """
    return heavy_hitters(_line_tokens(spark, base_dir), "word", support=0.001, error=0.0001).select("word", "est_n")


def approx_distinct_words_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct words in each file (HyperLogLog, 1 % deviation)."""
    return _line_tokens(spark, base_dir).groupBy("file_path").agg(
        approx_distinct(F.col("word")).alias("est_distinct")
    )
