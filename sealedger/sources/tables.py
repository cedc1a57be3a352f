"""Parquet storage of the fact table: staged writes published by one rename,
descriptions, typed reads, and a layout split by municipality.

Writes go to a hidden staging folder beside the target (readers skip names that
start with ``_``) and are renamed into place only after the write succeeded, so a
failed or retried job never leaves a partial table under the target name.

Every table has a description in its ``_versions`` folder: the columns and the
folders that hold its rows.  A table changes when a description with the next
number appears, in one rename; until then readers see the version before.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..releases import FACT_COLUMNS, FACT_SCHEMA
from ..session import fresh_path

log = logging.getLogger(__name__)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def path_status(spark: SparkSession, path: str) -> tuple | None:
    """(modification time, length) of a file or folder, None when missing."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    summary = fs.getContentSummary(p)
    return (int(fs.getFileStatus(p).getModificationTime()), int(summary.getLength()), int(summary.getFileCount()))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (none when it is missing)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
    )


def refuse_existing(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"target already exists: {path}")


def staging_path(target: str) -> str:
    """A hidden sibling of ``target`` for a write in progress."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_staging-{uuid.uuid4().hex}-{name}"


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Move a finished staging folder to its target in one rename."""
    fs, src = _hadoop_path(spark, staged)
    _, dst = _hadoop_path(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"target already exists: {target}")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staged} as {target}")


def discard(spark: SparkSession, staged: str) -> None:
    """Remove a staging folder this run created."""
    fs, p = _hadoop_path(spark, staged)
    if fs.exists(p):
        fs.delete(p, True)


@dataclass(frozen=True)
class Description:
    """One version of a stored table.

    ``columns`` maps names to types and ``parts`` the folders of its rows, relative to the
    table, to their number.  A fact table made by incremental runs also names the folders
    that record its workbooks, oldest first, and those of the facts withdrawn from it.
    """

    columns: dict[str, str]
    parts: dict[str, int]
    ledgers: list[str] = field(default_factory=list)
    withdrawn: list[str] = field(default_factory=list)
    number: int = 0


def column_types(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def described_schema(found: Description) -> T.StructType:
    return T.StructType([T.StructField(c, T.DataType.fromDDL(t)) for c, t in found.columns.items()])


def read_description(spark: SparkSession, path: str, version: int | None = None) -> Description | None:
    """The current or an earlier version of the table at ``path``; None when there is none."""
    fs, folder = _hadoop_path(spark, f"{path.rstrip('/')}/_versions")
    if not fs.exists(folder):
        return None
    found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().endswith(".json")]
    if version is not None:
        found = [p for p in found if p.getName() == f"{version:012d}.json"]
    if not found:
        return None
    stream = fs.open(max(found, key=lambda p: p.getName()))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Description(**json.loads(text))


def publish_description(spark: SparkSession, path: str, new: Description) -> Description:
    """Make ``new`` the version after the one that it was derived from (by ``replace``).
    Raises when another job has published that version meanwhile."""
    new = replace(new, number=new.number + 1)
    folder = f"{path.rstrip('/')}/_versions"
    fs, staged = _hadoop_path(spark, f"{folder}/_{uuid.uuid4().hex}")
    stream = fs.create(staged, False)
    try:
        stream.write(bytearray(json.dumps(asdict(new), ensure_ascii=False).encode()))
    finally:
        stream.close()
    publish(spark, staged.toString(), f"{folder}/{new.number:012d}.json")
    return new


@dataclass(frozen=True)
class WriteResult:
    """What a write produced: where, how many rows and how many columns."""

    path: str
    rows: int
    columns: int


def write_parquet(df: DataFrame, target: str, partition_by: list[str] | None = None) -> WriteResult:
    """Write ``df`` as a Parquet folder at ``target``, refusing an existing target
    and publishing only a complete write.  Rows are counted while writing."""
    spark = df.sparkSession
    refuse_existing(spark, target)
    staged = staging_path(target)
    observation = Observation(f"write-{uuid.uuid4().hex}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(staged)
        rows = int(observation.get["rows"])
        publish_description(spark, staged, Description(column_types(df.schema), {".": rows}))
        publish(spark, staged, target)
    except BaseException:
        discard(spark, staged)
        raise
    result = WriteResult(target, rows, len(df.columns))
    log.info("stored %d rows and %d columns at %s", result.rows, result.columns, target)
    return result


def stored(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Write a result once to a new folder below the shared one and read it back, for
    callers that use it more than once; with its number of rows."""
    result = write_parquet(df, fresh_path(df.sparkSession, label))
    return df.sparkSession.read.schema(df.schema).parquet(result.path), result.rows


def read_parts(spark: SparkSession, path: str, folders, schema: T.StructType) -> DataFrame:
    """The rows in some folders of the table at ``path``; columns that they lack are null."""
    paths = [path if folder == "." else f"{path.rstrip('/')}/{folder}" for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def plain_description(spark: SparkSession, path: str) -> Description | None:
    """The columns of a Parquet folder that another program wrote, without a description."""
    if not path_exists(spark, path):
        return None
    try:
        return Description(column_types(spark.read.parquet(path).schema), {".": 0})
    except PySparkException:
        # No Parquet files, or those of several tables.
        return None


def read_facts(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read a stored fact table with its declared types, whether one run wrote it or several,
    now or as of an earlier ``version``.  Raises ``FileNotFoundError`` when ``path`` holds no
    fact table, or no such version."""
    found = read_description(spark, path, version) or (plain_description(spark, path) if version is None else None)
    if found is None or not column_types(FACT_SCHEMA).items() <= found.columns.items():
        raise FileNotFoundError(f"no fact table at {path}")
    return read_parts(spark, path, found.parts, FACT_SCHEMA).select(*FACT_COLUMNS)


def write_facts_by_municipality(facts: DataFrame, target: str) -> WriteResult:
    """Store the facts with one sub-folder per municipality name (null names in
    their own folder), so one municipality's rows can be read alone.

    Rows are range-partitioned by name and then by a hash of the whole row, so
    each task writes few files and a municipality holding a large share of the
    rows is split over several tasks instead of landing in one.
    """
    clustered = facts.repartitionByRange(F.col("municipality_name"), F.xxhash64(*facts.columns))
    return write_parquet(clustered, target, partition_by=["municipality_name"])


def read_municipality(spark: SparkSession, path: str, name: str | None) -> DataFrame:
    """Rows of one municipality from a table written by
    :func:`write_facts_by_municipality`; only its folder is read."""
    facts = read_facts(spark, path)
    cond = F.col("municipality_name").isNull() if name is None else F.col("municipality_name") == F.lit(name)
    return facts.where(cond)
