"""Report packs: the standard reports (and valid user-defined ones) for one
municipality, for every municipality, or for a batch of requested runs.

Every pack is one grouping-sets aggregation over the facts, so the fact table is
scanned and shuffled once however many reports it holds.  Positions are numbered
per report (and municipality) over the aggregated rows, never over fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.reports import (
    PACK_KEYS,
    FunctionReport,
    ReportSpec,
    builtin_specs,
    check_value_names,
    function_report_rows,
    pack_order,
    positioned,
    report_rows_long,
    valid_custom_specs,
)
from ..operators.vocabulary import Vocabulary
from ..releases import DEFAULT_RELEASE, RELEASES, check_release, fact_type
from ..session import join_bounded
from ..sources.tables import stored

PACK_COLUMNS = ("report_id", "sheet_name", "position", *PACK_KEYS, "value_name", "value")
KEYED_COLUMNS = ("report_id", "key_values", "value_name", "value", "position")


def _pack_select(long: DataFrame) -> DataFrame:
    cols = []
    for c in PACK_COLUMNS:
        if c in long.columns:
            cols.append(F.col(c).cast(fact_type(c)) if c in PACK_KEYS else F.col(c))
        else:
            cols.append(F.lit(None).cast(fact_type(c)).alias(c))
    return long.select(*cols)


def _stored_nonempty(df: DataFrame, message: str) -> DataFrame:
    """Store a result and refuse it when empty (the check and the caller's reads then
    share one computation)."""
    df, rows = stored(df, "report-pack")
    if rows == 0:
        raise ValueError(message)
    return df


def report_pack(
    facts: DataFrame,
    specs: Sequence[ReportSpec],
    vocab: Vocabulary,
    municipality: str,
    release: str = DEFAULT_RELEASE,
    override: str | None = None,
) -> DataFrame:
    """The standard reports for one municipality as one long table.

    ``facts`` may already be restricted to the municipality; rows of other
    municipalities are filtered out here.  Raises on an unknown release, a value
    name equal to a key, or a municipality without facts.
    """
    check_release(release)
    standard = builtin_specs(specs)
    check_value_names(standard, override)
    mine = facts.where(F.col("municipality_name") == F.lit(municipality))
    long = positioned(report_rows_long(mine, standard, vocab, override))
    return _stored_nonempty(_pack_select(long), f"no facts for municipality {municipality!r}")


def report_pack_all_municipalities(
    facts: DataFrame,
    specs: Sequence[ReportSpec],
    vocab: Vocabulary,
    release: str = DEFAULT_RELEASE,
    override: str | None = None,
) -> DataFrame:
    """The standard reports for every named municipality in one aggregation;
    positions count within each report and municipality."""
    check_release(release)
    standard = builtin_specs(specs)
    check_value_names(standard, override)
    if any("municipality_name" not in s.key_columns for s in standard):
        raise ValueError("every standard report must be keyed by municipality_name")
    named = facts.where(F.col("municipality_name").isNotNull())
    long = report_rows_long(named, standard, vocab, override, extra_keys=["municipality_name"])
    # Partitioning the aggregated rows by municipality serves both the numbering
    # (per report and municipality) and a per-municipality export that follows.
    by_municipality = long.repartition("municipality_name")
    return _pack_select(positioned(by_municipality, ["municipality_name"]))


def all_pack_rows(facts: DataFrame, specs: Sequence[ReportSpec], vocab: Vocabulary) -> DataFrame:
    """The standard report rows of every named municipality, not yet numbered (position 0).
    ``facts`` can be a stream."""
    named = facts.where(F.col("municipality_name").isNotNull())
    return _pack_select(report_rows_long(named, builtin_specs(specs), vocab, ordered=False).withColumn("position", F.lit(0)))


def merged_packs(
    stored: DataFrame, changed: DataFrame, specs: Sequence[ReportSpec], vocab: Vocabulary
) -> DataFrame:
    """Packs of municipalities after some of their rows changed: a changed row replaces the
    stored one with its report and keys (null equals null), and all are numbered anew."""
    keys = ["report_id", *PACK_KEYS]
    rest = F.struct(*[c for c in PACK_COLUMNS if c not in keys and c != "position"])
    both = stored.withColumn("_new", F.lit(False)).unionByName(changed.withColumn("_new", F.lit(True)))
    latest = both.groupBy(*keys).agg(F.max_by(rest, "_new").alias("_rest")).select(*keys, "_rest.*")
    # A municipality's rank is the longest to look up and makes no difference within its pack.
    order = pack_order(builtin_specs(specs), vocab, within=["municipality_name"])
    ordered = latest.withColumn("_sort", order).repartition("municipality_name")
    return _pack_select(positioned(ordered, ["municipality_name"]))


def pack_sizes(facts: DataFrame, specs: Sequence[ReportSpec], vocab: Vocabulary) -> DataFrame:
    """Rows of each municipality's standard pack (``municipality_name, pack_rows``)."""
    standard = builtin_specs(specs)
    long = report_rows_long(facts.where(F.col("municipality_name").isNotNull()), standard, vocab)
    return long.groupBy("municipality_name").agg(F.count(F.lit(1)).alias("pack_rows"))


def requests_status(
    facts: DataFrame,
    specs: Sequence[ReportSpec],
    vocab: Vocabulary,
    requests: DataFrame,
    pack: DataFrame | None = None,
) -> DataFrame:
    """For each requested run: 'unknown_release', 'no_rows', 'value_name_clash' or
    'ok', with the number of pack rows of an 'ok' run.

    All municipalities' pack sizes come from one aggregation (or from ``pack``,
    an already computed all-municipality pack), joined to the requests by exact
    name; a failed request never stops the others.
    """
    standard = builtin_specs(specs)
    if pack is None:
        sizes = pack_sizes(facts, specs, vocab)
    else:
        sizes = pack.groupBy("municipality_name").agg(F.count(F.lit(1)).alias("pack_rows"))
    value = F.col("value_name")
    clash = F.lit(False)
    for s in standard:
        effective = F.when(F.coalesce(value, F.lit("")) != "", value).otherwise(F.lit(s.value_column()))
        clash = clash | F.array_contains(F.array(*[F.lit(k) for k in s.key_columns]), effective)
    # Pack sizes have one row per municipality of the facts: a dimension-sized table.
    joined = requests.join(F.broadcast(sizes), requests.municipality == sizes.municipality_name, "left")
    status = (
        F.when(~F.col("release").isin(list(RELEASES)), F.lit("unknown_release"))
        .when(F.col("pack_rows").isNull(), F.lit("no_rows"))
        .when(clash, F.lit("value_name_clash"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "request_id",
        status.alias("status"),
        F.when(status == "ok", F.col("pack_rows")).otherwise(F.lit(0)).cast("long").alias("pack_rows"),
    )


def request_workbook_rows(pack: DataFrame, requests: DataFrame, status: DataFrame) -> DataFrame:
    """The rows of every successful request, taken from the all-municipality
    ``pack``, tagged with the request_id and carrying the run's value-column
    name; the input of per-request workbooks."""
    ok = status.where(F.col("status") == "ok").join(requests.select("request_id", "municipality", "value_name"), "request_id")
    pack = pack.withColumnRenamed("value_name", "spec_value")
    # Each successful run joins the pack of its municipality; the runs are
    # broadcast only while their counted number is small.
    joined = join_bounded(pack, ok, pack.municipality_name == ok.municipality, "inner", ok.count())
    value = F.col("value_name")
    effective = F.when(F.coalesce(value, F.lit("")) != "", value).otherwise(F.col("spec_value"))
    return joined.select(
        "request_id", "report_id", "position", *PACK_KEYS, effective.alias("value_name"), "value"
    )


def _positioned_across_tasks(long: DataFrame) -> DataFrame:
    """Number each report's rows 1.. in its vocabulary order, whatever its length.

    The rows are sorted across tasks and stored with row ids that grow in that order.  A
    position then only needs to know where each task's share of the report begins.
    """
    ids = long.orderBy("report_id", "_sort").withColumn("_row", F.monotonically_increasing_id())
    rows, _ = stored(ids.drop("_sort"), "ordered-reports")
    rows = rows.withColumn("_task", F.shiftright("_row", 33))
    earlier = Window.partitionBy("report_id").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        rows.groupBy("report_id", "_task")
        .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
        .select(
            F.col("report_id").alias("_report"),
            F.col("_task").alias("_share"),
            (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
        )
    )
    # Sorted rows give fewer shares than there are sort tasks and reports together.
    same = rows["report_id"].eqNullSafe(shares["_report"]) & (rows["_task"] == shares["_share"])
    return rows.join(F.broadcast(shares), same).withColumn("position", (F.col("_row") + F.col("_shift")).cast("int"))


def custom_reports(facts: DataFrame, specs: Sequence[ReportSpec], vocab: Vocabulary) -> DataFrame:
    """Every valid user-defined report over the facts, in one aggregation.  Its rows are
    stored, as their keys can be any columns and a report can be long."""
    custom = valid_custom_specs(specs)
    if not custom:
        raise ValueError("no valid user-defined report definition")
    return _positioned_across_tasks(report_rows_long(facts, custom, vocab)).select(*KEYED_COLUMNS)


def _keyed_pack(long: DataFrame, municipality: str) -> DataFrame:
    rows, n = stored(_positioned_across_tasks(long).select(*KEYED_COLUMNS), "report-pack")
    if n == 0:
        raise ValueError(f"no facts for municipality {municipality!r}")
    return rows


def report_pack_with_custom(
    facts: DataFrame, specs: Sequence[ReportSpec], vocab: Vocabulary, municipality: str
) -> DataFrame:
    """Standard and valid user-defined reports for one municipality, together.
    Invalid definitions are skipped; a municipality without facts raises."""
    chosen = builtin_specs(specs) + valid_custom_specs(specs)
    mine = facts.where(F.col("municipality_name") == F.lit(municipality))
    return _keyed_pack(report_rows_long(mine, chosen, vocab), municipality)


def report_pack_with_functions(
    facts: DataFrame,
    specs: Sequence[ReportSpec],
    vocab: Vocabulary,
    municipality: str,
    functions: Sequence[FunctionReport],
) -> tuple[DataFrame, list[ReportSpec]]:
    """Standard reports of one municipality together with reports that are functions of its
    facts, in the layout of :func:`report_pack_with_custom`; with the definitions of all their
    sheets, standard ones first.

    Raises when a sheet name is too long or taken, a value name equals a key, or the
    municipality has no facts.
    """
    standard = builtin_specs(specs)
    mine = facts.where(F.col("municipality_name") == F.lit(municipality))
    made = [function_report_rows(mine, report, vocab) for report in functions]
    sheets = standard + [spec for _, spec in made]
    for what, names in (("report", [s.report_id for s in sheets]), ("sheet", [s.sheet_name.lower() for s in sheets])):
        if len(set(names)) < len(names):
            raise ValueError(f"two reports have the same {what} name")
    # A function can give rows for no facts at all; the standard reports can't.
    if mine.isEmpty():
        raise ValueError(f"no facts for municipality {municipality!r}")
    long = report_rows_long(mine, standard, vocab)
    columns = ["report_id", "sheet_name", "value_name", "value", "key_values", "_sort"]
    long = long.select(columns)
    for rows, _ in made:
        long = long.unionByName(rows)
    return _keyed_pack(long, municipality), sheets


def report_pack_delta(
    old: DataFrame, new: DataFrame, specs: Sequence[ReportSpec], vocab: Vocabulary, tolerance: float = 1e-12
) -> DataFrame:
    """The standard report rows of all municipalities that differ between two versions of the
    facts: 'added', 'removed' or 'changed', with both values.

    A row is known by its report and keys, null equalling null, so both versions' rows are
    grouped rather than joined.  Values within ``tolerance`` of each other, relative, are equal.
    """
    keys = ["report_id", *PACK_KEYS]

    def side(facts: DataFrame, name: str) -> DataFrame:
        return all_pack_rows(facts, specs, vocab).select(*keys, F.struct("value").alias(name))

    both = side(old, "old").unionByName(side(new, "new"), allowMissingColumns=True)
    paired = both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    a, b = F.col("old.value"), F.col("new.value")
    size = F.greatest(F.abs(a), F.abs(b))
    # In Spark NaN equals NaN and exceeds infinity.
    equal = (a == b) | ((size < float("inf")) & (F.abs(a - b) <= tolerance * size))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~equal, "changed")
    return paired.select(*keys, change.alias("change"), a.alias("old_value"), b.alias("new_value")).where("change IS NOT NULL")


def request_sheets(rows: DataFrame, specs: Sequence[ReportSpec]) -> DataFrame:
    """One row for each sheet of the requested workbooks whose ``rows``
    :func:`request_workbook_rows` gives: header, number of data rows and sum of the values."""
    sheets = F.array(
        *[
            F.struct(
                F.lit(s.report_id).alias("report_id"),
                F.lit(s.sheet_name).alias("sheet_name"),
                F.array(*[F.lit(k) for k in s.key_columns]).alias("keys"),
            )
            for s in builtin_specs(specs)
        ]
    )
    sheet = F.get(F.filter(sheets, lambda s: s["report_id"] == F.col("report_id")), F.lit(0))
    sums = rows.groupBy("request_id", "report_id", "value_name").agg(
        F.count(F.lit(1)).alias("data_rows"), F.sum("value").alias("value_total")
    )
    return sums.withColumn("sheet", sheet).select(
        "request_id", F.concat(F.lit("request_"), "request_id", F.lit(".xlsx")).alias("file_name"), "report_id",
        F.col("sheet.sheet_name").alias("sheet_name"),
        F.concat(F.col("sheet.keys"), F.array("value_name")).alias("header"), "data_rows", "value_total",
    )
