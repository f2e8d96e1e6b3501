"""Click streams keep every click: late files, repeated deliveries and retried batches."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from eddy import session
from eddy.operators import ordering
from eddy.sources.tables import CLICK_LOG_SCHEMA, TEXT_LINES_SCHEMA
from eddy.streaming import jobs
from eddy.streaming.batches import SequenceBatches, read_batches

NOON = datetime(2026, 3, 2, 12)


def _click(click_id: int, minutes: int, user: str | None = "mia") -> tuple:
    return (click_id, user, "/start", 1_772_452_800_000, NOON + timedelta(minutes=minutes), 0)


def test_clicks_of_a_late_file_are_kept(spark, scratch_dir):
    # Made-up clicks; the second file arrives after one that is hours younger.
    files = [[_click(1, 0), _click(4, 300), _click(4, 300)], [_click(2, 1), _click(3, 2, None), _click(4, 300)]]
    for number, rows in enumerate(files):
        data = spark.createDataFrame(rows, CLICK_LOG_SCHEMA).coalesce(1)
        data.write.parquet(f"{scratch_dir}/in/{number}")
        clean = jobs.stream_click_ingest(spark, f"{scratch_dir}/in/*/*.parquet", f"{scratch_dir}/out")
    assert sorted(r.click_id for r in clean.collect()) == [1, 2, 4]
    assert [r.click_id for r in read_batches(spark, f"{scratch_dir}/out/quarantine").collect()] == [3]


def test_a_retried_batch_changes_nothing(spark, scratch_dir):
    write = SequenceBatches(scratch_dir, ["t", "n"], lambda d, _: {"rows": d.select("seq", "t", "n")})
    batches = [[(t, n) for t in range(3) for n in range(20)], [(5, n) for n in range(30)]]
    for number, rows in enumerate(batches):
        for _ in range(2):
            write(spark.createDataFrame(rows, "t long, n long").repartition(4), number)
    found = [(r.t, r.n) for r in read_batches(spark, f"{scratch_dir}/rows").orderBy("seq").collect()]
    assert found == [row for rows in batches for row in rows]


def test_many_small_text_files_are_read_together(spark, scratch_dir):
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(listing)
    os.makedirs(f"{scratch_dir}/files")
    for k in range(1100):
        with open(f"{scratch_dir}/files/{k}.txt", "w") as file:
            file.write(f"first of {k}\nlast\n")
    lines = jobs.stream_text_file_scan(spark, f"{scratch_dir}/files", f"{scratch_dir}/out").collect()
    expected = [(f"{k}.txt", no, line) for k in range(1100) for no, line in ((1, f"first of {k}"), (2, "last"))]
    assert sorted(map(tuple, lines)) == sorted(expected)
    assert [name for name in os.listdir(f"{scratch_dir}/out/lines") if name.startswith("batch_id")] == ["batch_id=0"]
    assert spark.conf.get(listing) == before


def test_running_word_count_stores_lines_and_not_their_words(spark, scratch_dir, monkeypatch):
    kept = []

    def stored(df):
        kept.append(df.columns)
        return session.stored(df)

    monkeypatch.setattr(ordering, "stored", stored)
    monkeypatch.setattr(jobs, "stored", stored)
    texts = ["a b a", "", "b  a", "a"]
    for at in (0, 2):
        rows = [(k, "f", k + 1, texts[k]) for k in (at, at + 1)]
        spark.createDataFrame(rows, TEXT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        counts = jobs.stream_file_running_word_count(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    expected = [(0, 0, "a", 1), (0, 1, "b", 1), (0, 2, "a", 2), (1, 0, "", 1),
                (2, 0, "b", 2), (2, 1, "", 2), (2, 2, "a", 3), (3, 0, "a", 4)]
    assert sorted(map(tuple, counts.collect())) == expected
    printed = sorted(f"({word},{n})" for _, _, word, n in expected)
    for sink in ("print1", "print2"):
        assert sorted(r["value"] for r in spark.read.text(f"{scratch_dir}/out/{sink}").collect()) == printed
    assert kept and not any("word" in columns for columns in kept)
