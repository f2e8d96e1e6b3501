"""Received lines as a stream source that knows its position.

A socket hands out each line once. Lines kept in a line log can be read again:
each has a position that never changes, and the source hands out any range of
positions, so a stream goes on from its checkpoint after a failure.

A log is a folder with one subfolder for each stretch of lines,
``first=<position>/last=<position>``, so the source finds its end and the files
of a range by their names.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from eddy.operators.ordering import with_sequence
from eddy.session import stored
from eddy.sources.tables import SOCKET_ARRIVAL_ORDER

STRETCH = 1_000_000  # lines in one subfolder, at most
LINES = pa.schema(
    [("seq", pa.int64()), ("recv_id", pa.int64()), ("received_at", pa.timestamp("us", "UTC")), ("line", pa.string())]
)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/*", "/", folder))


def _stretches(folder: str) -> list[tuple[int, int, str]]:
    """First and last position and path of each stretch, in order."""
    store, root = _store(folder)
    found = []
    for entry in store.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=True)):
        place = re.search(r"/first=(\d+)/last=(\d+)/[^/]+\.parquet$", entry.path)
        if place:
            found.append((int(place[1]), int(place[2]), entry.path))
    return sorted(found)


def append_lines(lines: DataFrame, folder: str) -> None:
    """Add received lines (recv_id, received_at, line) to a log, after all that it holds.

    One writer at a time; its lines were received later than those in the log.
    """
    before = max((last for _, last, _ in _stretches(folder)), default=0)
    numbered = stored(with_sequence(lines, SOCKET_ARRIVAL_ORDER).withColumn("seq", F.col("seq") + before))
    total = before + numbered.count()
    first = (F.col("seq") - 1 - before) / STRETCH
    first = F.floor(first) * STRETCH + before + 1
    stretched = numbered.select(
        *LINES.names, first.cast("long").alias("first"), F.least(first + STRETCH - 1, F.lit(total)).cast("long").alias("last")
    )
    (
        stretched.repartition("first").sortWithinPartitions("first", "seq")
        .write.mode("append").partitionBy("first", "last").parquet(folder)
    )


def read_line_log(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a log as a stream: seq (the position, from 1), recv_id, received_at and line."""
    # The process that plans the reads does not see shipped packages.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LineLog)
    return spark.readStream.format("line_log").option("path", folder).load()


class LineLog(DataSource):
    """Streaming source ``line_log`` over the folder in the option ``path``."""

    @classmethod
    def name(cls) -> str:
        return "line_log"

    def schema(self) -> str:
        return "seq long, recv_id long, received_at timestamp, line string"

    def streamReader(self, schema) -> LineLogReader:
        return LineLogReader(self.options["path"])


class Stretch(InputPartition):
    """Positions after ``start`` up to ``end`` in one file."""

    def __init__(self, path: str, start: int, end: int):
        self.path, self.start, self.end = path, start, end


class LineLogReader(DataSourceStreamReader):
    """Reads ranges of positions; an offset is the last position before a range."""

    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"position": 0}

    def latestOffset(self) -> dict:
        return {"position": max((last for _, last, _ in _stretches(self.folder)), default=0)}

    def partitions(self, start: dict, end: dict) -> Sequence[Stretch]:
        low, high = start["position"], end["position"]
        return [Stretch(path, low, high) for first, last, path in _stretches(self.folder) if first <= high and last > low]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        store, _ = _store(self.folder)
        wanted = [("seq", ">", partition.start), ("seq", "<=", partition.end)]
        table = pq.read_table(partition.path, columns=LINES.names, filters=wanted, filesystem=store, partitioning=None)
        yield from table.cast(LINES).to_batches(max_chunksize=10_000)
