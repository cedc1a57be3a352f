"""Report packs kept current while facts arrive.

The arriving facts are summed into the rows of the standard reports by one stateful
aggregation.  Spark checkpoints its state, so a restart neither loses nor double-counts a
fact, and late facts for old months simply update their groups.  Each micro-batch gives only
the report rows whose sums it changed.

The reports are stored by municipality.  A micro-batch merges its changed rows into the
municipalities that they belong to, numbers those packs anew and leaves all others alone.  The
table's next version then names the folders of both, so readers see all of an update or none.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.reports import ReportSpec
from ..operators.vocabulary import Vocabulary
from ..plans.reporting import PACK_COLUMNS, all_pack_rows, merged_packs
from ..sources.tables import (
    Description,
    column_types,
    described_schema,
    discard,
    path_exists,
    publish_description,
    read_description,
    read_parts,
    write_parquet,
)

PART = "part"


def _part(folder: str) -> str:
    return folder.rpartition(f"{PART}=")[2]


class ReportTable:
    """The stored reports of all municipalities, a folder for each, updated by one stream."""

    def __init__(self, spark: SparkSession, root: str, specs: Sequence[ReportSpec], vocab: Vocabulary):
        self.spark, self.root = spark, root.rstrip("/")
        self.specs, self.vocab = specs, vocab
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def update(self, changed: DataFrame, batch_id: int) -> None:
        """Merge the rows that a micro-batch changed.  Version n holds the batches before n, so
        a batch that comes again after a restart is known and adds nothing."""
        current = read_description(self.spark, self.root) or Description(column_types(changed.schema), {})
        if current.number > batch_id:
            return
        if current.number < batch_id:
            raise ValueError(f"{self.root} lacks the updates {current.number} to {batch_id - 1} of this stream")
        # The changed rows are used twice, but the stream's state should be updated once.
        changed = changed.withColumn(PART, F.md5("municipality_name")).persist()
        try:
            # One row for each municipality.
            touched = {r[0] for r in changed.select(PART).distinct().collect()}
            parts = {folder: n for folder, n in current.parts.items() if _part(folder) not in touched}
            if touched:
                parts |= self._write(changed.drop(PART), current.parts.keys() - parts.keys())
        finally:
            changed.unpersist()
        publish_description(self.spark, self.root, replace(current, parts=parts))
        self._clean(current.parts.keys() - parts.keys())

    def _write(self, changed: DataFrame, old_folders: set[str]) -> dict[str, int]:
        stored = read_parts(self.spark, self.root, sorted(old_folders), changed.schema)
        packs = merged_packs(stored, changed, self.specs, self.vocab).withColumn(PART, F.md5("municipality_name"))
        update = f"update-{uuid.uuid4().hex}"
        write_parquet(packs, f"{self.root}/{update}", partition_by=[PART])
        sizes = self.spark.read.parquet(f"{self.root}/{update}").groupBy(PART).count().collect()
        new = {f"{update}/{PART}={r[PART]}": r["count"] for r in sizes}
        self._written |= new.keys()
        return new

    def _clean(self, replaced: set[str]) -> None:
        """Remove folders that neither this version nor the one before uses, so that a reader
        has one update's time to finish.  Those written before a restart stay."""
        for folder in self._replaced & self._written:
            discard(self.spark, f"{self.root}/{folder}")
            self._written.remove(folder)
        self._replaced = set(replaced)


def start_report_stream(
    fact_stream: DataFrame,
    specs: Sequence[ReportSpec],
    vocab: Vocabulary,
    reports_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the standard reports of every municipality current in the table at
    ``reports_root``; each micro-batch publishes its next version.

    The table and the checkpoint belong together: a new checkpoint needs a new table.
    """
    spark = fact_stream.sparkSession
    if path_exists(spark, reports_root) and not path_exists(spark, checkpoint):
        raise FileExistsError(f"{reports_root} holds the reports of another stream")
    table = ReportTable(spark, reports_root, specs, vocab)
    writer = (
        all_pack_rows(fact_stream, specs, vocab)
        .writeStream.outputMode("update")
        .foreachBatch(table.update)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_latest_reports(spark: SparkSession, reports_root: str, version: int | None = None) -> DataFrame:
    """The streamed reports as of the last update, or of an earlier version whose folders are
    still there."""
    found = read_description(spark, reports_root, version)
    if found is None:
        raise FileNotFoundError(f"no published reports at {reports_root}")
    return read_parts(spark, reports_root, found.parts, described_schema(found)).select(*PACK_COLUMNS)
