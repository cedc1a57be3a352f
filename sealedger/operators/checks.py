"""Row checks, typing and normalisation of decoded rows, and per-workbook verdicts.

A workbook is accepted under a release when its header matches the release's
column set, it has at least one row and every row passes the release's checks.
A workbook is the unit of acceptance: one bad row rejects all its rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.normalize import (
    DEFAULT_HOMONYMS,
    label_name,
    label_number,
    month_of,
    month_ok,
    resolve_homonym,
    year_of,
    year_ok,
)
from ..releases import (
    FACT_COLUMNS,
    MEASURE_COLUMNS,
    NEW_ONLY_COLUMNS,
    OLD_RELEASE,
    RELEASES,
    SHEET_COLUMNS,
    check_release,
    fact_type,
)
from ..session import join_bounded
from ..sources.delivery import Delivery, header_is, header_release
from .vocabulary import Vocabulary


def row_ok_under(vocab: Vocabulary, release: str) -> Column:
    """True when a decoded row passes the checks of ``release``."""
    return vocab.row_check(release)


def row_ok_by_release(vocab: Vocabulary, release: Column) -> Column:
    """Row check under the release held in ``release`` (false when it is null)."""
    expr = F.lit(False)
    for r in RELEASES:
        expr = F.when(release == F.lit(r), row_ok_under(vocab, r)).otherwise(expr)
    return expr


def _measure(name: str, release: Column | str) -> Column:
    col = F.col(name).cast("double")
    if name not in NEW_ONLY_COLUMNS:
        return col
    if isinstance(release, str):
        return F.lit(None).cast("double") if release == OLD_RELEASE else col
    return F.when(release != F.lit(OLD_RELEASE), col)


def normalised_name(homonyms: Iterable[str] = DEFAULT_HOMONYMS) -> Column:
    """The normalised municipality name of a decoded row."""
    label = F.col("municipality_name")
    return resolve_homonym(label_name(label), label_number(label), homonyms)


def label_prefilter(name: str) -> Column:
    """A test on the raw label implied by a normalised name: the label is the name
    itself or the name followed by a number.  Parquet statistics can use it."""
    label = F.col("municipality_name")
    return (label == F.lit(name)) | label.startswith(name + " (")


def normalised_columns(release: Column | str, homonyms: Iterable[str] = DEFAULT_HOMONYMS) -> list[Column]:
    """Fact-layout columns of a checked row: typed year, month in place of
    ``year_month``, municipality label split and resolved, number appended.
    Under release 20241128 the battery and shore-power columns are null."""
    label = F.col("municipality_name")
    number = label_number(label)
    out = []
    for c in FACT_COLUMNS:
        if c == "year":
            out.append(year_of(F.col("year")).alias("year"))
        elif c == "month":
            out.append(month_of(F.col("year_month")).alias("month"))
        elif c == "municipality_name":
            out.append(resolve_homonym(label_name(label), number, homonyms).alias(c))
        elif c == "municipality_number":
            out.append(number.alias(c))
        elif c in MEASURE_COLUMNS:
            out.append(_measure(c, release).alias(c))
        else:
            out.append(F.col(c).cast(fact_type(c)).alias(c))
    return out


def normalize_rows(scan: DataFrame, vocab: Vocabulary, release: str) -> DataFrame:
    """Rows of the scan that pass the checks of ``release``, normalised; rows that
    fail are left out.  Keeps ``file_id`` and ``sheet_row``."""
    check_release(release)
    return scan.where(row_ok_under(vocab, release)).select(
        "file_id", "sheet_row", *normalised_columns(release, vocab.homonyms)
    )


def conform_types(scan: DataFrame, release: str) -> DataFrame:
    """Give scan rows the column types of ``release``, values unchanged.

    A year that does not fit a SMALLINT makes the job fail; nothing is clipped.
    The check sits in a filter so it runs even when ``year`` is not selected later.
    """
    check_release(release)
    guard = F.when(year_ok(F.col("year")), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("year does not fit SMALLINT: "), F.col("year").cast("string")))
    )
    cols = []
    for c in SHEET_COLUMNS:
        if c == "year":
            cols.append(year_of(F.col("year")).alias("year"))
        elif c in MEASURE_COLUMNS:
            cols.append(_measure(c, release).alias(c))
        elif c == "timestamp_utc_generated":
            cols.append(F.col(c).cast("timestamp").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return scan.where(guard).select("file_id", "sheet_row", *cols)


def month_extract(scan: DataFrame) -> DataFrame:
    """file_id, sheet_row, year_month and its month, for rows whose month reads."""
    return scan.where(month_ok(F.col("year_month"))).select(
        "file_id", "sheet_row", "year_month", month_of(F.col("year_month")).alias("month")
    )


def file_releases(delivery: Delivery, release: str | None = None) -> DataFrame:
    """Scanned workbooks with the release their rows are read under.

    With ``release`` given, workbooks whose header matches it get it and the
    others null; without, each workbook gets the release its header matches.
    """
    if release is None:
        rel = header_release()
    else:
        rel = F.when(header_is(check_release(release)), F.lit(release))
    return delivery.files.select("file_id", "path", rel.alias("release"))


def raw_columns(columns: Iterable[str]) -> list[str]:
    """The decoded columns needed to produce the given fact columns."""
    needed: list[str] = []
    for c in columns:
        if c not in FACT_COLUMNS:
            raise ValueError(f"unknown fact column {c!r}")
        raw = {"month": "year_month", "municipality_number": "municipality_name"}.get(c, c)
        if raw not in needed:
            needed.append(raw)
    return needed


def accepted_facts(
    delivery: Delivery,
    vocab: Vocabulary,
    release: str | None = None,
    municipality: str | None = None,
    columns: Iterable[str] | None = None,
    verdicts: DataFrame | None = None,
    repeats: bool = False,
    with_source: bool = False,
) -> DataFrame:
    """The fact rows of every accepted workbook (of one municipality when given).

    ``columns`` limits the output to the fact columns a caller needs, so only the
    decoded columns behind them are read and shuffled.  ``verdicts`` (from
    :func:`workbook_verdicts`, typically checkpointed) saves the pass that
    decides which workbooks are accepted.  With ``repeats``, rows decoded twice stay, for
    callers to whom they make no difference.  ``with_source`` puts each fact's ``file_id`` and
    ``sheet_row`` first.

    Plan: the listing joins the rows on the map side (it is bounded by the file
    count); a partial aggregation per file finds workbooks with a failing row; the
    accepted file ids filter the rows on the map side; one hash aggregation over
    (file_id, sheet_row) and the needed columns removes rows decoded twice (copies
    are equal, so this keeps exactly one row per sheet row).  A skewed workbook is
    spread by its sheet rows, never sent to one task.
    """
    delivery.require_files()
    columns = list(FACT_COLUMNS if columns is None else columns)
    if verdicts is not None:
        files = accepted_files(verdicts, release)
        rows = delivery.rows_of(files)
        good = files.select("file_id")
    else:
        files = file_releases(delivery, release).where(F.col("release").isNotNull()).select("file_id", "release")
        rows = delivery.rows_of(files)
        checked = rows.withColumn("_ok", row_ok_by_release(vocab, F.col("release")))
        good = checked.groupBy("file_id").agg(F.min("_ok").alias("_all_ok")).where(F.col("_all_ok")).select("file_id")
    if municipality is not None:
        # Copies of a row are equal, so filtering before removing them is exact; the
        # implied test on the raw label reaches the Parquet reader.
        rows = rows.where(label_prefilter(municipality) & (normalised_name(vocab.homonyms) == F.lit(municipality)))
    accepted = join_bounded(rows, good, "file_id", "left_semi", delivery.file_count())
    deduped = accepted.select("file_id", "sheet_row", "release", *raw_columns(columns))
    if not repeats:
        deduped = deduped.repartition("file_id", "sheet_row").distinct()
    chosen = {c: col for c, col in zip(FACT_COLUMNS, normalised_columns(F.col("release"), vocab.homonyms))}
    source = ["file_id", "sheet_row"] if with_source else []
    return deduped.select(*source, *[chosen[c] for c in columns])


def workbook_verdicts(delivery: Delivery, vocab: Vocabulary, releases: Iterable[str] = RELEASES) -> DataFrame:
    """For each release and scanned workbook: whether ingest accepts it, and why not.

    ``reason`` is the first of 'header' (column set differs), 'empty' (no rows)
    and 'value' (a row fails a check); ``bad_rows`` counts distinct failing sheet
    rows under the release, whatever the reason.  Only failing rows are shuffled
    for the distinct count; row counts use partial aggregation.
    """
    releases = [check_release(r) for r in releases]
    delivery.require_files()
    files = delivery.files.select("file_id", "path", "header")
    ids = files.select("file_id")
    rows = delivery.rows_of(ids, how="left_semi")
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("_rows"))
    flags = [(~row_ok_under(vocab, r)).alias(f"_bad_{r}") for r in releases]
    bad = (
        rows.select("file_id", "sheet_row", *flags)
        .where(" OR ".join(f"_bad_{r}" for r in releases))
        .groupBy("file_id", "sheet_row")
        .agg(*[F.max(f"_bad_{r}").alias(f"_bad_{r}") for r in releases])
        .groupBy("file_id")
        .agg(*[F.sum(F.col(f"_bad_{r}").cast("long")).alias(f"_bad_{r}") for r in releases])
    )
    n = delivery.file_count()
    per_file = join_bounded(join_bounded(files, counts, "file_id", "left", n), bad, "file_id", "left", n)
    release = F.col("release")
    header_ok = F.lit(False)
    bad_rows = F.lit(0).cast("long")
    for r in releases:
        header_ok = F.when(release == F.lit(r), header_is(r)).otherwise(header_ok)
        bad_rows = F.when(release == F.lit(r), F.col(f"_bad_{r}")).otherwise(bad_rows)
    bad_rows = F.coalesce(bad_rows, F.lit(0)).cast("long")
    reason = (
        F.when(~header_ok, F.lit("header"))
        .when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, F.lit("empty"))
        .when(bad_rows > 0, F.lit("value"))
    )
    return per_file.withColumn("release", F.explode(F.array(*[F.lit(r) for r in releases]))).select(
        "release", "file_id", "path", reason.alias("reason"), bad_rows.alias("bad_rows")
    )


def accepted_files(verdicts: DataFrame, release: str | None = None) -> DataFrame:
    """file_id and release of the workbooks a verdict table accepts.

    A header matches at most one release, so without ``release`` each accepted
    workbook appears once, under the release its header matches.
    """
    ok = verdicts.where(F.col("reason").isNull())
    if release is not None:
        ok = ok.where(F.col("release") == F.lit(check_release(release)))
    return ok.select("file_id", "release")


def quarantine_report(delivery: Delivery, vocab: Vocabulary, releases: Iterable[str] = RELEASES) -> DataFrame:
    """Workbooks that ingest rejects under each release, with the first reason."""
    return workbook_verdicts(delivery, vocab, releases).where(F.col("reason").isNotNull())
