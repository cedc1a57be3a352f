"""The delivery tree: which listed files are workbooks, which release their header
belongs to, and their decoded sheet rows.

The listing (``workbook_files``) has one row per file with its path and header;
the decoded rows (``report_rows``) carry the ``file_id`` of their workbook.  The
listing is small next to the rows, so the scan joins it on the map side when its
size allows and otherwise shuffles, leaving skewed files to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..releases import NEW_RELEASE, OLD_RELEASE, RELEASES, SHEET_COLUMNS, check_release, sheet_columns
from ..session import join_bounded
from .tables import write_parquet

# A file is a workbook when its name ends in ".xlsx" (exact case) and neither the
# name nor any folder starts with "_" or "."; Excel lock files ("~$...") are skipped.
WORKBOOK_SUFFIX = r"\.xlsx\z"
HIDDEN_SEGMENT = r"(^|/)[_.]"
LOCK_FILE = r"(^|/)~\$[^/]*\z"


def is_workbook(path: Column) -> Column:
    return path.rlike(WORKBOOK_SUFFIX) & ~path.rlike(HIDDEN_SEGMENT) & ~path.rlike(LOCK_FILE)


def scanned_files(listing: DataFrame) -> DataFrame:
    """The listed files that are scanned as workbooks, at any depth."""
    return listing.where(is_workbook(F.col("path")))


def header_is(release: str, header: Column | None = None) -> Column:
    """True when the header, as a set of exact names, equals the release's column set."""
    header = F.col("header") if header is None else header
    expected = F.array(*[F.lit(c) for c in sorted(sheet_columns(release))])
    return F.coalesce(F.array_sort(F.array_distinct(header)) == expected, F.lit(False))


def header_release(header: Column | None = None) -> Column:
    """The release whose column set the header matches, else null."""
    return F.when(header_is(NEW_RELEASE, header), F.lit(NEW_RELEASE)).when(
        header_is(OLD_RELEASE, header), F.lit(OLD_RELEASE)
    )


def release_detection(listing: DataFrame) -> DataFrame:
    """For each scanned workbook: file_id, path and the release of its header."""
    return scanned_files(listing).select("file_id", "path", header_release().alias("release"))


def header_differences(listing: DataFrame, releases=RELEASES) -> DataFrame:
    """Scanned workbooks whose header differs from a release's column set, with the
    missing names and the extra names, each sorted in binary order."""
    parts = []
    for release in releases:
        expected = F.array(*[F.lit(c) for c in sorted(sheet_columns(release))])
        header = F.array_distinct(F.filter(F.col("header"), lambda x: x.isNotNull()))
        parts.append(
            scanned_files(listing)
            .where(~header_is(release))
            .select(
                F.lit(release).alias("release"),
                "file_id",
                "path",
                F.array_sort(F.array_except(expected, header)).alias("missing"),
                F.array_sort(F.array_except(header, expected)).alias("extra"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_stackable(listing: DataFrame, release: str) -> None:
    """Raise when any scanned workbook cannot be stacked under ``release``.

    Stacking keeps repeated rows and copied workbooks; it only refuses workbooks
    whose column set differs from the release's.
    """
    check_release(release)
    bad = header_differences(listing, [release]).select("path", "missing", "extra").limit(5).collect()
    if bad:
        detail = "; ".join(f"{r.path}: missing {list(r.missing)}, extra {list(r.extra)}" for r in bad)
        raise ValueError(f"workbooks do not match the columns of release {release}: {detail}")


# Partition column of decoded rows stored by the day on which their workbook came.
ARRIVAL = "arrival"


def arrival_day() -> Column:
    """The UTC day of a listed file's modification time."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("modified_at") / 86_400).cast("int")).alias(ARRIVAL)


def store_by_arrival(delivery: Delivery, target: str) -> Delivery:
    """Store the decoded rows of the delivery's workbooks split by arrival day, so that each
    ingest run reads the days of its own workbooks.

    A day's rows are spread over tasks by sheet row, as one workbook can be most of a day.
    """
    spark = delivery.listing.sparkSession
    days = delivery.files.select("file_id", arrival_day())
    rows = delivery.rows_of(days).repartitionByRange(F.col(ARRIVAL), F.xxhash64("file_id", "sheet_row"))
    write_parquet(rows, target, [ARRIVAL])
    return Delivery(delivery.listing, spark.read.schema(rows.schema).parquet(target))


class Delivery:
    """A delivery: the file listing and the decoded rows of its workbooks."""

    def __init__(self, listing: DataFrame, report_rows: DataFrame):
        self.listing = listing
        self.report_rows = report_rows
        self._file_count: int | None = None

    @property
    def files(self) -> DataFrame:
        return scanned_files(self.listing)

    def file_count(self) -> int:
        """Number of scanned workbooks; bounds every per-file table of this delivery."""
        if self._file_count is None:
            self._file_count = self.files.count()
        return self._file_count

    def require_files(self) -> None:
        if self.file_count() == 0:
            raise FileNotFoundError("no workbook found in the delivery tree")

    def arrived(self) -> Delivery:
        """This delivery with rows of its workbooks' arrival days only, where the rows are
        stored by day (see :func:`store_by_arrival`): other days' files are not read."""
        if ARRIVAL not in self.report_rows.columns:
            return self
        # One value for each day on which a workbook of this delivery came.
        days = [r[0] for r in self.files.select(arrival_day()).distinct().collect()]
        return Delivery(self.listing, self.report_rows.where(F.col(ARRIVAL).isin(days)))

    def rows_of(self, files: DataFrame, how: str = "inner") -> DataFrame:
        """The decoded rows of the given scanned files (a subset of the listing)."""
        return join_bounded(self.report_rows, files, "file_id", how, self.file_count())

    def scanned_rows(self, columns) -> DataFrame:
        """Decoded rows of scanned workbooks, repeats kept: for questions about
        distinct values, which repeats do not change."""
        self.require_files()
        return self.rows_of(self.files.select("file_id"), how="left_semi").select(*columns)

    def scan(self, with_path: bool = True, columns=None) -> DataFrame:
        """One row per distinct (file_id, sheet_row) of scanned workbooks.

        Rows decoded twice with the same file_id and sheet_row are copies and
        appear once; a workbook copied under another path keeps its rows.  Copies
        are equal, so a hash aggregation over the key and the wanted sheet
        ``columns`` (all by default) removes them; only those columns are read.  Rows
        are spread by sheet row, so a large workbook is shared by many tasks.
        """
        self.require_files()
        files = self.files.select("file_id", "path") if with_path else self.files.select("file_id")
        cols = ["file_id", "path", "sheet_row"] if with_path else ["file_id", "sheet_row"]
        wanted = list(SHEET_COLUMNS if columns is None else columns)
        return self.rows_of(files).select(*cols, *wanted).repartition("file_id", "sheet_row").distinct()
