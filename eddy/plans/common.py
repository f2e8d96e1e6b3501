"""Shared steps of the jobs: arrival order, materialization, side outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from eddy.operators.ordering import with_sequence
from eddy.session import fresh_dir, stored
from eddy.sinks.lines import write_lines
from eddy.sources.tables import (
    CLICK_ARRIVAL_ORDER,
    CLICK_COLUMNS,
    ROW_TAG,
    SOCKET_ARRIVAL_ORDER,
    read_click_log,
    read_socket_lines,
    table_path,
)


def clicks_in_arrival_order(
    spark: SparkSession, base_dir: str, columns: Sequence[str] = CLICK_COLUMNS, num_blocks: int | None = None
) -> DataFrame:
    """The named columns of the click log with ``seq`` (1-based arrival position) and ``block``.

    Arrival order is arrived_at, then click_id; identical copies take
    consecutive positions. Copies are told apart by their file position only
    to spread them over blocks.
    """
    raw = read_click_log(spark, table_path(base_dir, "click_log"), tag_rows=True)
    return with_sequence(raw, CLICK_ARRIVAL_ORDER, tiebreak=ROW_TAG, num_blocks=num_blocks, keep=columns)


def socket_lines_in_order(spark: SparkSession, base_dir: str, num_blocks: int | None = None) -> DataFrame:
    """Socket lines with ``seq`` (1-based receiving position) and ``block``."""
    raw = read_socket_lines(spark, table_path(base_dir, "socket_lines"))
    return with_sequence(raw, SOCKET_ARRIVAL_ORDER, num_blocks=num_blocks)


def deliver(
    result: DataFrame,
    line_sinks: dict[str, Callable[[DataFrame], DataFrame]],
    *,
    spark: SparkSession,
    name: str,
    out_dir: str | None,
) -> DataFrame:
    """Materialize ``result`` once, write each line sink, return the stored result.

    The result is written as a reliable checkpoint, which cuts the lineage:
    the sinks and the caller read the stored rows instead of recomputing the
    job, and a lost executor does not send the job back to the raw input.
    Each sink maps the result to a ``line`` column and lands in
    ``out_dir/<sink name>``.
    """
    base = out_dir or fresh_dir(spark, name)
    kept = stored(result)
    for sink_name, to_lines in line_sinks.items():
        write_lines(to_lines(kept), f"{base.rstrip('/')}/{sink_name}")
    return kept
