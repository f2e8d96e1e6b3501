"""Streams of a few files: windows that wait for the clock, replay after failures, setup and teardown."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from eddy.sources.replay import append_lines, read_line_log
from eddy.sources.tables import CLICK_LOG_SCHEMA
from eddy.streaming import jobs, windows

START = datetime(2026, 3, 2, 10, 0, 0, tzinfo=timezone.utc)


def _land(spark, folder, number, clicks):
    """One file of clicks given as (click_id, user, url, seconds after the start)."""
    rows = [(key, user, url, key * 10, START + timedelta(seconds=at), 0) for key, user, url, at in clicks]
    spark.createDataFrame(rows, CLICK_LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/{number}")


def _windows(df, *columns):
    at = (F.unix_seconds("window_start") - int(START.timestamp())).alias("at")
    return sorted(map(tuple, df.select(F.coalesce("user_name", F.lit("?")), at, *columns).collect()))


def test_windows_wait_for_the_clock_over_a_restart(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    _land(spark, source, 0, [(2, "a", "/2", 1), (1, "a", None, 1), (3, None, "/3", 2), (4, "a", "/4", 11)])
    first = windows.stream_window_first_click(spark, f"{source}/*", out)
    assert _windows(first, "click_id", "url", "n") == [("?", 0, 3, "/3", 1), ("a", 0, 1, None, 2)]
    _land(spark, source, 1, [(5, "a", "/5", 12)])
    assert _windows(windows.stream_window_first_click(spark, f"{source}/*", out), "n") == [("?", 0, 1), ("a", 0, 2)]
    windows.write_tick(spark, f"{source}/2", START + timedelta(seconds=20))
    closed = windows.stream_window_first_click(spark, f"{source}/*", out)
    assert _windows(closed, "click_id", "n") == [("?", 0, 3, 1), ("a", 0, 1, 2), ("a", 10, 4, 2)]


def test_custom_aggregate_merges_panes(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    _land(spark, source, 0, [(1, "a", None, 1), (2, None, None, 6)])
    windows.stream_custom_window_aggregate(spark, f"{source}/*", out)
    _land(spark, source, 1, [(3, "a", None, 7)])
    windows.stream_custom_window_aggregate(spark, f"{source}/*", out)
    windows.write_tick(spark, f"{source}/2", START + timedelta(seconds=30))
    found = _windows(windows.stream_custom_window_aggregate(spark, f"{source}/*", out), "n")
    assert found == [("?", 0, 1), ("?", 5, 1), ("a", -5, 1), ("a", 0, 2), ("a", 5, 1)]


def test_lines_are_read_again_after_a_failure(spark, scratch_dir):
    log, out, failures = f"{scratch_dir}/log", f"{scratch_dir}/out", []
    rows = [(k, START + timedelta(seconds=k // 2), f" line {k % 3}\r") for k in range(1, 8)]  # made up for the test
    lines = spark.createDataFrame(rows, "recv_id long, received_at timestamp, line string")
    append_lines(lines.where("recv_id < 5"), log)
    jobs.stream_socket_replay(spark, log, out)
    append_lines(lines.where("recv_id >= 5"), log)

    def fail(batch, _):
        failures.append(sorted(r.seq for r in batch.collect()))
        raise RuntimeError("lost while writing")

    query = read_line_log(spark, log).writeStream.foreachBatch(fail).option("checkpointLocation", f"{out}/_checkpoint")
    with pytest.raises(Exception, match="lost while writing"):
        query.trigger(availableNow=True).start().awaitTermination()
    stored = jobs.stream_socket_replay(spark, log, out)
    assert failures == [[5, 6, 7]]
    assert sorted((r.seq, r.recv_id, r.line) for r in stored.collect()) == [(k, k, line) for k, _, line in rows]
