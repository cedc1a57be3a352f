"""Data-quality audits of a delivery: impossible months, rows decoded twice,
workbooks delivered twice, and a column profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.normalize import month_of, year_of
from ..releases import SHEET_COLUMNS
from ..session import join_bounded
from ..sources.delivery import Delivery
from ..sources.tables import stored
from .checks import normalised_name


def month_range_audit(scan: DataFrame, passes: F.Column) -> DataFrame:
    """Rows passing the ingest checks (``passes``) whose month is outside 1..12
    ('month') or whose year_month does not start with the four digits of the
    year ('year').  One projection over the scan, no join."""
    rows = scan.where(passes).select(
        "file_id",
        "sheet_row",
        year_of(F.col("year")).alias("year"),
        "year_month",
        month_of(F.col("year_month")).alias("month"),
    )
    year4 = F.when(F.col("year").between(0, 9999), F.lpad(F.col("year").cast("string"), 4, "0"))
    bad_month = F.col("month").isNotNull() & ~F.col("month").between(1, 12)
    bad_year = (
        F.col("year").isNotNull()
        & F.col("year_month").isNotNull()
        & ~F.coalesce(F.substring("year_month", 1, 4) == year4, F.lit(False))
    )
    problem = F.when(bad_month, F.lit("month")).when(bad_year, F.lit("year"))
    return rows.select(
        "file_id", "sheet_row", "year", "year_month", "month", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def repeated_row_audit(delivery: Delivery) -> DataFrame:
    """Per file of the decoded rows having a sheet row more than once: the number
    of such sheet rows and the extra copies.  Every file counts, scanned or not."""
    per_row = delivery.report_rows.groupBy("file_id", "sheet_row").agg(F.count(F.lit(1)).alias("n"))
    per_file = (
        per_row.where(F.col("n") > 1)
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("repeated_rows"), F.sum(F.col("n") - 1).alias("extra_copies"))
    )
    paths = delivery.listing.select("file_id", "path")
    # The result has one row per affected file; the listing is joined to it.
    return per_file.join(paths, "file_id", "left").select(
        "file_id", "path", F.col("repeated_rows").cast("long"), F.col("extra_copies").cast("long")
    )


def _row_hash(seed: int) -> F.Column:
    # Each value is tagged with its position and null-ness so that moving a value
    # between columns or replacing it with null changes the hash.
    parts = [F.lit(seed), F.col("sheet_row")]
    for i, c in enumerate(SHEET_COLUMNS):
        parts += [F.lit(i), F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def duplicate_workbooks(delivery: Delivery) -> DataFrame:
    """Workbooks holding exactly the rows of another workbook with a smaller
    file_id: file_id, path, original_file_id, original_path.

    Rows are hashed where they are read, so only hashes are shuffled.  Each workbook gets an
    order-free fingerprint (row count and two sums of 64-bit row hashes); workbooks
    sharing one are candidates.  Only the rows of candidates are read whole: each is compared
    row by row with the smallest file_id of its group, so the result is exact and no
    group is paired with itself beyond one partner per workbook.
    """
    delivery.require_files()
    n = delivery.file_count()
    hashed = delivery.rows_of(delivery.files.select("file_id"), how="left_semi").select(
        "file_id", "sheet_row", _row_hash(1).alias("h1"), _row_hash(2).alias("h2")
    )
    fingerprints = (
        hashed.repartition("file_id", "sheet_row")
        .distinct()
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("h1").cast("decimal(38,0)")).alias("h1"),
            F.sum(F.col("h2").cast("decimal(38,0)")).alias("h2"),
        )
    )
    fingerprints, _ = stored(fingerprints, "workbook-fingerprints")
    originals = fingerprints.groupBy("rows", "h1", "h2").agg(
        F.min("file_id").alias("original_file_id"), F.count(F.lit(1)).alias("members")
    ).where(F.col("members") > 1)
    grouped, members = stored(
        fingerprints.join(originals, ["rows", "h1", "h2"]).select("file_id", "original_file_id", "rows"),
        "alike-workbooks",
    )
    # Row-by-row check: rows of a candidate matched to the original's rows on the
    # sheet row and every column (null equal to null).
    alike = Delivery(
        join_bounded(delivery.listing, grouped.select("file_id"), "file_id", "left_semi", members), delivery.report_rows
    )
    if not members:
        none = delivery.files.limit(0)
        return none.select("file_id", "path", F.col("file_id").alias("original_file_id"), F.col("path").alias("original_path"))
    scan = join_bounded(alike.scan(with_path=False), grouped, "file_id", "inner", members)
    cand_rows = scan.where("file_id <> original_file_id")
    orig_rows = scan.where("file_id = original_file_id").select(
        F.col("file_id").alias("o_file_id"), *[F.col(c).alias(f"o_{c}") for c in ["sheet_row", *SHEET_COLUMNS]]
    )
    cond = [F.col("original_file_id") == F.col("o_file_id")]
    cond += [F.col(c).eqNullSafe(F.col(f"o_{c}")) for c in ["sheet_row", *SHEET_COLUMNS]]
    matched = (
        cand_rows.join(orig_rows, cond, "inner")
        .groupBy("file_id", "original_file_id", "rows")
        .agg(F.count(F.lit(1)).alias("matched"))
        .where(F.col("matched") == F.col("rows"))
    )
    paths = delivery.files.select("file_id", "path")
    opaths = paths.select(F.col("file_id").alias("original_file_id"), F.col("path").alias("original_path"))
    out = join_bounded(matched.select("file_id", "original_file_id"), paths, "file_id", "inner", n)
    out = join_bounded(out, opaths, "original_file_id", "inner", n)
    return out.select("file_id", "path", "original_file_id", "original_path")


def column_profile(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact non-null count and approximate distinct count of every column.

    One ungrouped aggregation holds a count and a HyperLogLog sketch for each column, so a
    task sends one row, whatever it reads.  Adding 0.0 makes -0.0 equal 0.0.
    """
    measured = []
    for f in rows.schema.fields:
        col = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            col = col + F.lit(0.0)
        measured.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.count(col).cast("long").alias("non_null"),
                F.approx_count_distinct(col, relative_error).cast("double").alias("distinct_approx"),
            )
        )
    return rows.agg(F.array(*measured).alias("columns")).select(F.inline("columns"))


def left_out_by_rejection(rejected_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows, energy and CO2e of rejected workbooks by municipality and year, beside what the
    facts report for the same.

    ``rejected_rows`` has the decoded rows of rejected workbooks.  Both sides are summed before
    they meet, so a municipality with most of the rows is one row of the join.
    """
    measures = {"kwh": "sum_kwh", "co2e": "sum_co2e"}
    sums = [F.sum(column).alias(name) for name, column in measures.items()]
    left_out = (
        rejected_rows.select(normalised_name().alias("name"), "year", "file_id", *measures.values())
        .groupBy("name", "year", "file_id")
        .agg(F.count(F.lit(1)).alias("rows"), *sums)
        .groupBy("name", "year")
        .agg(
            F.count(F.lit(1)).alias("workbooks"),
            F.sum("rows").alias("left_out_rows"),
            *[F.coalesce(F.sum(m), F.lit(0.0)).alias(f"left_out_{m}") for m in measures],
        )
    )
    reported = facts.groupBy(F.col("municipality_name").alias("r_name"), F.col("year").cast("int").alias("r_year")).agg(*sums)
    same = F.col("name").eqNullSafe(F.col("r_name")) & F.col("year").eqNullSafe(F.col("r_year"))
    return left_out.join(reported, same, "left").select(
        F.col("name").alias("municipality_name"), "year", "workbooks", "left_out_rows",
        *[f"left_out_{m}" for m in measures], *[F.coalesce(m, F.lit(0.0)).alias(f"reported_{m}") for m in measures],
    )
