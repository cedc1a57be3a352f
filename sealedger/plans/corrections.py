"""Corrections of a stored fact table after its ingest: workbooks delivered twice, figures
that a later model run replaced, and rejected workbooks that pass today.

The table is one made by incremental runs (see :mod:`sealedger.plans.ingest`), whose facts
know their workbook and sheet row.  A correction rewrites only the folders that hold facts to
withdraw and takes effect when the table's next description appears, so a failed run leaves
the old table as it was.  Withdrawn facts stay readable with :func:`read_withdrawn`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.audits import duplicate_workbooks
from ..operators.vocabulary import Vocabulary
from ..releases import FACT_COLUMNS, MEASURE_COLUMNS
from ..session import join_bounded
from ..sources.delivery import Delivery
from ..sources.tables import (
    Description,
    discard,
    publish,
    publish_description,
    read_description,
    read_parts,
    staging_path,
    stored,
    write_parquet,
)
from .ingest import LEDGER_SCHEMA, STORED_FACT_SCHEMA, ingest_increment, read_ledger, rejected_workbooks

# Facts that agree in these columns describe the same activity.
ACTIVITY = tuple(
    c for c in FACT_COLUMNS if c not in (*MEASURE_COLUMNS, "version", "timestamp_utc_generated", "municipality_number")
)


def activity_key(seed: int) -> Column:
    """A 64-bit key of a fact's activity.  Nulls count as values, which the hash alone skips."""
    return F.xxhash64(F.lit(seed), *[part for c in ACTIVITY for part in (F.col(c), F.col(c).isNull())])


def _table(spark: SparkSession, root: str) -> Description:
    table = read_description(spark, root)
    if table is None or not table.ledgers:
        raise FileNotFoundError(f"no fact table made by incremental runs at {root}")
    return table


def read_withdrawn(spark: SparkSession, root: str) -> DataFrame:
    """All facts withdrawn from the table, with their ``file_id`` and ``sheet_row``."""
    return read_parts(spark, root, _table(spark, root).withdrawn, STORED_FACT_SCHEMA)


def _withdraw(
    spark: SparkSession, root: str, mark: Callable[[DataFrame], DataFrame], ledger: DataFrame | None = None
) -> int:
    """Take the facts out of the table for which ``mark`` adds a true ``withdrawn``; returns
    their number.  ``ledger`` has new records of workbooks."""
    table = _table(spark, root)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/((?:batch|change)-[^/]+)/facts/", 1)
    facts = read_parts(spark, root, table.parts, STORED_FACT_SCHEMA)
    touched = {
        r[0] for r in mark(facts.withColumn("_folder", folder)).where("withdrawn").select("_folder").distinct().collect()
    }
    if not touched:
        return 0
    old = [part for part in table.parts if part.split("/")[0] in touched]
    name = f"change-{uuid.uuid4().hex}"
    target = f"{root.rstrip('/')}/{name}"
    staged = staging_path(target)
    counts = Observation(name)
    marked = mark(read_parts(spark, root, old, STORED_FACT_SCHEMA)).select(*STORED_FACT_SCHEMA.names, "withdrawn")
    try:
        # One pass writes what stays and what goes.
        marked.observe(
            counts, F.count_if(~F.col("withdrawn")).alias("kept"), F.count_if("withdrawn").alias("gone")
        ).write.partitionBy("withdrawn").parquet(f"{staged}/facts")
        if ledger is not None:
            write_parquet(ledger, f"{staged}/ledger")
        publish(spark, staged, target)
    except BaseException:
        discard(spark, staged)
        raise
    parts = {part: rows for part, rows in table.parts.items() if part not in old}
    if counts.get["kept"]:
        parts[f"{name}/facts/withdrawn=false"] = counts.get["kept"]
    publish_description(
        spark,
        root,
        replace(
            table,
            parts=parts,
            ledgers=table.ledgers + ([f"{name}/ledger"] if ledger is not None else []),
            withdrawn=[*table.withdrawn, f"{name}/facts/withdrawn=true"],
        ),
    )
    return counts.get["gone"]


def withdraw_copied_workbooks(delivery: Delivery, root: str) -> int:
    """Withdraw the facts of workbooks that hold the same rows as another accepted one.

    The workbook with the smallest file_id stays; the ledger then lists the others as
    'withdrawn' with the ``kept_file_id`` that stays for them.  Returns the number of facts
    withdrawn, 0 when there are no such workbooks (left).
    """
    spark = delivery.listing.sparkSession
    run = len(_table(spark, root).ledgers) + 1
    ledger = read_ledger(spark, root)
    ingested, n = stored(ledger.where("status = 'ingested'"), "ingested-workbooks")
    listing = join_bounded(delivery.listing, ingested.select("file_id"), "file_id", "left_semi", n)
    accepted = Delivery(listing, delivery.report_rows).arrived()
    if not accepted.file_count():
        return 0
    copies, n_copies = stored(
        duplicate_workbooks(accepted).select("file_id", F.col("original_file_id").alias("stays")), "copied-workbooks"
    )
    if not n_copies:
        return 0
    records = join_bounded(ingested.drop("kept_file_id"), copies, "file_id", "inner", n_copies).select(
        *[
            {
                "status": F.lit("withdrawn"),
                "reason": F.lit("copy"),
                "fact_rows": F.lit(0).cast("long"),
                "run": F.lit(run).cast("long"),
                "kept_file_id": F.col("stays"),
            }
            .get(c, F.col(c) if c != "kept_file_id" else F.lit(None))
            .alias(c)
            for c in LEDGER_SCHEMA.names
        ]
    )

    def mark(facts: DataFrame) -> DataFrame:
        return join_bounded(facts, copies, "file_id", "left", n_copies).withColumn("withdrawn", F.col("stays").isNotNull())

    return _withdraw(spark, root, mark, records)


def supersede_corrected_facts(spark: SparkSession, root: str) -> int:
    """Withdraw facts for which a later model run has given the same activity again.

    Facts describe the same activity when they agree in year, month and all text but the
    municipality number and the model version.  Those with the latest
    ``timestamp_utc_generated`` stay; a missing time is the earliest.  Returns the number
    of facts withdrawn.
    """
    made = F.col("timestamp_utc_generated")
    facts = read_parts(spark, root, _table(spark, root).parts, STORED_FACT_SCHEMA)
    activities = facts.groupBy(*ACTIVITY).agg(
        F.max(made).alias("latest"), F.min(made).alias("first"), F.count_if(made.isNull()).alias("undated")
    )
    corrected = F.expr("latest > first OR (latest IS NOT NULL AND undated > 0)")
    # Only activities given at more than one time matter.  Short keys stand for their texts, so
    # that many can be broadcast; should one share its key with another activity, other keys do.
    for seed in count():
        keyed = activities.groupBy(activity_key(seed).alias("_key")).agg(
            F.max(F.when(corrected, F.col("latest"))).alias("latest"), F.count(F.lit(1)).alias("activities")
        )
        latest, n = stored(keyed.where("latest IS NOT NULL"), "corrected-activities")
        if not n:
            return 0
        if latest.where("activities > 1").isEmpty():
            break
    latest = latest.select("_key", "latest")

    def mark(rows: DataFrame) -> DataFrame:
        older = F.col("latest").isNotNull() & (made.isNull() | (made < F.col("latest")))
        keyed = rows.withColumn("_key", activity_key(seed))
        return join_bounded(keyed, latest, "_key", "left", n).withColumn("withdrawn", older)

    return _withdraw(spark, root, mark)


def retry_rejected_workbooks(delivery: Delivery, vocab: Vocabulary, root: str) -> DataFrame:
    """Judge the workbooks that the table's ledger lists as rejected again, and add the facts
    of those that pass under today's vocabularies.

    Returns file_id, path, old_reason, new_reason (null when it passes) and fact_rows for
    each of them.  The table stays as it is when they are judged as before.
    """
    spark = delivery.listing.sparkSession
    _table(spark, root)
    before, n = stored(read_ledger(spark, root).where("status = 'rejected'"), "rejected-before")
    listing = join_bounded(delivery.listing, before.select("file_id"), "file_id", "left_semi", n)
    again = Delivery(listing, delivery.report_rows).arrived()
    if again.file_count():
        today = rejected_workbooks(again, vocab).select("file_id", "reason")
        if join_bounded(before, today, ["file_id", "reason"], "left_semi", n).count() < again.file_count():
            ingest_increment(again, vocab, root, again=True)
    after = read_ledger(spark, root).select("file_id", F.col("reason").alias("new_reason"), "fact_rows")
    return before.select("file_id", "path", F.col("reason").alias("old_reason")).join(after, "file_id")
