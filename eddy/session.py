"""Session helpers: where jobs may put intermediate tables and sink output."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write intermediate tables and reliable checkpoints below it, so that
    a lost executor never forces a recomputation from the raw input.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.conf.get("spark.master", "").startswith("local"):
        # A local session runs on one machine, so a local folder is shared by all tasks.
        local = tempfile.mkdtemp(prefix="eddy-checkpoints-")
        _log.warning("spark.checkpoint.dir is unset; using %s for this local session", local)
        spark.sparkContext.setCheckpointDir(local)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/eddy-{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """Number of blocks/partitions used when a job is not told otherwise."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """A session setting that holds inside the ``with`` block; a stream started there keeps it."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


TARGET_BLOCK_BYTES = 128 * 1024 * 1024  # rows per ordered block: about one file split
MIN_BLOCK_BYTES = 4 * 1024 * 1024  # below this a block costs more in task overhead than it saves
MAX_BLOCKS = 100_000  # bounds the per-block tables that are broadcast
UNKNOWN_SIZE = 1 << 62  # sources without statistics report a size near Long.MaxValue


def blocks_for(df) -> int:
    """Number of ordered blocks for ``df``: about 128 MB each.

    Small inputs still use up to the shuffle width, but never blocks under
    4 MB, and always at least two. Uses Catalyst's size estimate of the plan,
    so no data is read; an unknown size falls back to the shuffle width. The
    cap keeps tables with one row per block small enough to broadcast.
    """
    base = default_parallelism(df.sparkSession)
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return base
    if size >= UNKNOWN_SIZE:
        return base
    wide = min(base, max(2, -(-size // MIN_BLOCK_BYTES)))
    return int(min(MAX_BLOCKS, max(wide, -(-size // TARGET_BLOCK_BYTES))))


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``eddy`` importable in Python workers, once per application.

    Python operators (UDFs, table functions, pandas maps, stateful
    processors) refer to eddy's functions by module, so every executor needs
    the package. When it is not installed there, a zip of it is added with
    ``addPyFile``, which Spark ships to each executor like ``--py-files``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="eddy-lib-"), "eddy.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def stored(df):
    """``df`` written once as a reliable checkpoint and read back from it.

    An eager checkpoint runs the plan for its count and again to write the
    files; caching in between makes that one computation. The cache is
    released as soon as the checkpoint files exist, and later reads (also
    after a lost executor) come from the checkpoint, not the lineage.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
