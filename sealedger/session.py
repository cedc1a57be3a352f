"""Session-level helpers: table loading, shared storage and bounded broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Listings and verdicts up to this many rows are broadcast; beyond it joins shuffle
# and adaptive execution splits skewed partitions.  One row is a file id plus a short
# path, so the bound keeps a broadcast below about 300 MB.
BROADCAST_ROW_LIMIT = 2_000_000

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str,
    small_rows: int,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count,
    measured or bounded by the caller, is within ``limit``."""
    if small_rows <= limit:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside remove their shuffle files as soon as they end.

    Otherwise the files stay until the driver's JVM collects garbage, which a large heap can
    put off until the disks are full.  Only for results that are stored: a query that runs
    again has to shuffle again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch space or a staging area write below it, never to a
    machine-local folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return found.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
