"""Grouped-sum reports over the fact table.

A report groups the facts by its key columns (only combinations present; a null
key is a group of its own) and sums one measure (nulls skipped; an all-null group
gives 0.0).  Report definitions are data (the ``report_specs`` table), so the 19
standard reports and user-defined ones run through the same code.  Several
reports are computed in one pass with grouping sets: one scan, one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..releases import CATEGORICAL_COLUMNS, FACT_COLUMNS, fact_type
from .vocabulary import Vocabulary

SHEET_NAME_LIMIT = 31

# Key columns of the standard report pack, in output order.
PACK_KEYS = (
    "municipality_name",
    "vessel_type",
    "municipality_voyage_type",
    "year",
    "phase",
    "gt_group",
    "voyage_type",
)


def _set(value: str | None) -> bool:
    return value is not None and value != ""


@dataclass(frozen=True)
class ReportSpec:
    """A report definition: id, worksheet name, grouping keys and summed measure."""

    report_id: str
    sheet_name: str
    key_columns: tuple[str, ...]
    measure: str
    value_name: str | None = None
    builtin: bool = False

    def value_column(self, override: str | None = None) -> str:
        """The value column name: the run-wide override when set, else the
        report's own name when set, else the measure.  '' counts as unset."""
        if _set(override):
            return override
        if _set(self.value_name):
            return self.value_name
        return self.measure

    def problem(self, override: str | None = None) -> str | None:
        """The first reason this definition cannot run, or None."""
        if len(self.sheet_name) > SHEET_NAME_LIMIT:
            return "sheet_name_too_long"
        if any(c not in FACT_COLUMNS for c in (*self.key_columns, self.measure)):
            return "unknown_column"
        if self.value_column(override) in self.key_columns:
            return "value_name_clash"
        return None


@dataclass(frozen=True)
class FunctionReport:
    """A report computed by a caller-supplied function of the facts.

    ``function(facts, report_id=..., value_name=...)`` returns the report's key
    columns followed by one value column; ``value_name`` is the run-wide or the
    report's own value-column name, or None to let the function choose.
    """

    report_id: str
    sheet_name: str
    function: Callable[..., DataFrame]
    value_name: str | None = None


def run_function_report(facts: DataFrame, report: FunctionReport, override: str | None = None) -> DataFrame:
    """Run a :class:`FunctionReport` over the facts as a named report."""
    if len(report.sheet_name) > SHEET_NAME_LIMIT:
        raise ValueError(f"sheet name longer than {SHEET_NAME_LIMIT} characters: {report.sheet_name!r}")
    name = override if _set(override) else (report.value_name if _set(report.value_name) else None)
    out = facts.transform(report.function, report_id=report.report_id, value_name=name)
    if len(set(out.columns)) != len(out.columns):
        raise ValueError(f"report {report.report_id!r} has repeated column names: {out.columns}")
    return out


def function_report_rows(
    facts: DataFrame, report: FunctionReport, vocab: Vocabulary, override: str | None = None
) -> tuple[DataFrame, ReportSpec]:
    """The rows of a :class:`FunctionReport` in the layout that reports with different keys
    share (as :func:`report_rows_long` gives it, without the key columns), and its definition
    as a worksheet needs it.  The function's last column is the value, all others are keys."""
    out = run_function_report(facts, report, override)
    *keys, value = out.columns
    types = {f.name: f.dataType for f in out.schema.fields}
    spec = ReportSpec(report.report_id, report.sheet_name, tuple(keys), value)
    rows = out.select(
        F.lit(report.report_id).alias("report_id"),
        F.lit(report.sheet_name).alias("sheet_name"),
        F.lit(value).alias("value_name"),
        F.col(value).cast("double").alias("value"),
        key_text(keys).alias("key_values"),
        sort_key(keys, vocab, types).alias("_sort"),
    )
    return rows, spec


def validation_column(
    sheet_name: Column, key_columns: Column, measure: Column, value_name: Column
) -> Column:
    """The reason a report definition is invalid, as a Spark expression (null when valid)."""
    facts = F.array(*[F.lit(c) for c in FACT_COLUMNS])
    value_col = F.when(F.coalesce(value_name, F.lit("")) != "", value_name).otherwise(measure)
    unknown = (F.size(F.array_except(key_columns, facts)) > 0) | ~F.array_contains(facts, measure)
    return (
        F.when(F.length(sheet_name) > SHEET_NAME_LIMIT, F.lit("sheet_name_too_long"))
        .when(unknown, F.lit("unknown_column"))
        .when(F.array_contains(key_columns, value_col), F.lit("value_name_clash"))
    )


def validate_specs(specs: DataFrame) -> DataFrame:
    """report_id, valid, reason for every report definition."""
    reason = validation_column(F.col("sheet_name"), F.col("key_columns"), F.col("measure"), F.col("value_name"))
    return specs.select("report_id", reason.isNull().alias("valid"), reason.alias("reason"))


def load_specs(specs: DataFrame) -> list[ReportSpec]:
    """Read the report definitions (a short configuration table) in table order."""
    indexed = specs.withColumn("_order", F.monotonically_increasing_id())
    rows = indexed.collect()
    rows = sorted(rows, key=lambda r: r._order)
    return [
        ReportSpec(
            report_id=r.report_id,
            sheet_name=r.sheet_name,
            key_columns=tuple(r.key_columns),
            measure=r.measure,
            value_name=r.value_name,
            builtin=bool(r.builtin),
        )
        for r in rows
    ]


def builtin_specs(specs: Sequence[ReportSpec]) -> list[ReportSpec]:
    return [s for s in specs if s.builtin]


def valid_custom_specs(specs: Sequence[ReportSpec]) -> list[ReportSpec]:
    return [s for s in specs if not s.builtin and s.problem() is None]


def spec_by_id(specs: Sequence[ReportSpec], report_id: str) -> ReportSpec:
    for s in specs:
        if s.report_id == report_id:
            return s
    raise KeyError(f"no report definition {report_id!r}")


def needed_columns(specs: Iterable[ReportSpec]) -> list[str]:
    """The fact columns a set of reports reads: their keys and measures."""
    out: list[str] = []
    for s in specs:
        for c in (*s.key_columns, s.measure):
            if c not in out:
                out.append(c)
    return out


def check_value_names(specs: Iterable[ReportSpec], override: str | None) -> None:
    """Refuse a run whose value column would repeat a key column of some report."""
    for s in specs:
        name = s.value_column(override)
        if name in s.key_columns:
            raise ValueError(
                f"value column {name!r} of report {s.report_id!r} equals one of its key columns"
            )


# --- ordering ---------------------------------------------------------------

_SORT_ELEMENT = T.StructType(
    [
        T.StructField("present", T.IntegerType()),
        T.StructField("number", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]
)


def sort_column(column: str, vocab: Vocabulary) -> Column:
    """Ascending sort expression of one key: vocabulary order for categorical
    columns, numeric order for numbers, binary order for other text."""
    if column in CATEGORICAL_COLUMNS:
        return vocab.rank(column)
    return F.col(column)


def sort_columns(keys: Sequence[str], vocab: Vocabulary) -> list[Column]:
    return [sort_column(k, vocab).asc_nulls_first() for k in keys]


def with_ranks(df: DataFrame, keys: Sequence[str], vocab: Vocabulary) -> tuple[DataFrame, list[Column]]:
    """Add one rank column per key and return the ascending, nulls-first order
    over them.  A sort compares rows many times; ranking each row once in a
    projection keeps the vocabulary lookups out of the comparisons."""
    names = [f"_rank{i}" for i in range(len(keys))]
    ranked = df.select("*", *[sort_column(k, vocab).alias(n) for k, n in zip(keys, names)])
    return ranked, [F.col(n).asc_nulls_first() for n in names]


def sort_key(keys: Sequence[str], vocab: Vocabulary, types: Mapping[str, T.DataType] | None = None) -> Column:
    """One comparable value ordering a report's rows by its keys, in key order,
    nulls first: an array with one (present, number, text) struct per key.  ``types`` has the
    types of keys that are no fact columns."""
    parts = []
    for k in keys:
        col = F.col(k)
        if k in CATEGORICAL_COLUMNS:
            number, text = vocab.rank(k).cast("double"), F.lit(None).cast("string")
        elif isinstance((types or {}).get(k) or fact_type(k), T.StringType):
            number, text = F.lit(None).cast("double"), col.cast("string")
        else:
            number, text = col.cast("double"), F.lit(None).cast("string")
        parts.append(
            F.struct(
                F.when(col.isNull(), 0).otherwise(1).alias("present"),
                number.alias("number"),
                text.alias("text"),
            )
        )
    if not parts:
        return F.array().cast(T.ArrayType(_SORT_ELEMENT))
    return F.array(*parts)


def key_text(keys: Sequence[str]) -> Column:
    """The key values as text in key order (integers in plain decimal, null kept)."""
    if not keys:
        return F.array().cast(T.ArrayType(T.StringType()))
    return F.array(*[F.col(k).cast("string") for k in keys])


# --- single reports ---------------------------------------------------------


def total(measure: str, name: str | None = None) -> Column:
    """Sum of a measure, nulls skipped, 0.0 for an all-null group."""
    return F.coalesce(F.sum(F.col(measure).cast("double")), F.lit(0.0)).alias(name or measure)


def run_report(
    facts: DataFrame,
    spec: ReportSpec,
    vocab: Vocabulary,
    override: str | None = None,
    ordered: bool = True,
) -> DataFrame:
    """One report over the facts: its keys, then the value column.

    The aggregation is partial on the map side, so a hot key costs one row per
    task in the shuffle.  With ``ordered`` the rows follow vocabulary order.
    """
    check_value_names([spec], override)
    out = facts.groupBy(*spec.key_columns).agg(total(spec.measure, spec.value_column(override)))
    if ordered:
        columns = out.columns
        ranked, order = with_ranks(out, spec.key_columns, vocab)
        out = ranked.orderBy(*order).select(*columns)
    return out


def with_global_position(report: DataFrame, keys: Sequence[str], vocab: Vocabulary) -> DataFrame:
    """Add ``position``, the 1-based rank of each row over the whole report.

    Rows are numbered within each value of the leading key, and each leading
    value's offset comes from the row counts of the values before it.  The
    counts table has one row per leading value (a vocabulary-sized table), so no
    task ever holds the whole report.
    """
    lead, rest = keys[0], list(keys[1:])
    columns = report.columns
    ranked, order = with_ranks(report, rest, vocab)
    within = Window.partitionBy(lead).orderBy(*order) if rest else Window.partitionBy(lead).orderBy(F.lit(0))
    numbered = ranked.withColumn("_n", F.row_number().over(within))
    counts = report.groupBy(lead).agg(F.count(F.lit(1)).alias("_count"))
    counts, lead_order = with_ranks(counts, [lead], vocab)
    before = Window.orderBy(*lead_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(lead).alias("_lead"), F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset")
    )
    joined = numbered.join(F.broadcast(offsets), numbered[lead].eqNullSafe(offsets["_lead"]))
    return joined.select(*columns, (F.col("_offset") + F.col("_n")).cast("int").alias("position"))


# --- many reports in one pass -----------------------------------------------


def _grouping_plan(specs: Sequence[ReportSpec]):
    keys: list[str] = []
    for s in specs:
        for k in s.key_columns:
            if k not in keys:
                keys.append(k)
    sets: list[frozenset] = []
    for s in specs:
        ks = frozenset(s.key_columns)
        if ks not in sets:
            sets.append(ks)
    measures: list[str] = []
    for s in specs:
        if s.measure not in measures:
            measures.append(s.measure)
    n = len(keys)

    def gid(ks: frozenset) -> int:
        return sum(1 << (n - 1 - i) for i, k in enumerate(keys) if k not in ks)

    return keys, sets, measures, gid


def report_rows_long(
    facts: DataFrame,
    specs: Sequence[ReportSpec],
    vocab: Vocabulary,
    override: str | None = None,
    extra_keys: Sequence[str] = (),
    ordered: bool = True,
) -> DataFrame:
    """All given reports in one aggregation, as one long table.

    The facts are grouped once with one grouping set per distinct key set, every
    measure summed in the same pass; each output row is then routed to the reports
    of its grouping set by ``grouping_id``, which also tells a rolled-up key from a
    real null.  Columns: report_id, sheet_name, value_name, value, key_values,
    _sort (the report's order) and every key column (null where a report lacks it).
    key_values and _sort, which take most of the time, are left out unless ``ordered``.
    """
    if not specs:
        raise ValueError("no report to run")
    check_value_names(specs, override)
    keys, sets, measures, gid = _grouping_plan(specs)
    for k in extra_keys:
        if k not in keys:
            raise ValueError(f"{k!r} is not a key of every report")
    grouped = facts.groupingSets([sorted(ks, key=keys.index) for ks in sets], *keys).agg(
        F.grouping_id().alias("_gid"),
        *[F.sum(F.col(m).cast("double")).alias(f"_sum{i}") for i, m in enumerate(measures)],
    )
    # Reports sharing a key order share one sort key and one key-text column.
    by_keys: dict[tuple[str, ...], tuple[Column, Column]] = {}
    for s in specs:
        if s.key_columns not in by_keys:
            by_keys[s.key_columns] = (key_text(s.key_columns), sort_key(s.key_columns, vocab))
    entries = []
    for s in specs:
        text, order = by_keys[s.key_columns]
        in_order = [text.alias("key_values"), order.alias("_sort")] if ordered else []
        entries.append(
            F.when(
                F.col("_gid") == F.lit(gid(frozenset(s.key_columns))),
                F.struct(
                    F.lit(s.report_id).alias("report_id"),
                    F.lit(s.sheet_name).alias("sheet_name"),
                    F.lit(s.value_column(override)).alias("value_name"),
                    F.coalesce(F.col(f"_sum{measures.index(s.measure)}"), F.lit(0.0)).alias("value"),
                    *in_order,
                ),
            )
        )
    routed = grouped.select(*keys, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_r"))
    return routed.select("_r.*", *keys)


def pack_order(specs: Sequence[ReportSpec], vocab: Vocabulary, within: Sequence[str] = ()) -> Column:
    """A sort key that orders rows that name their report as :func:`report_rows_long` does,
    among rows that are equal in the columns ``within``."""
    reports: dict[tuple[str, ...], list[str]] = {}
    for s in specs:
        reports.setdefault(tuple(k for k in s.key_columns if k not in within), []).append(s.report_id)
    return F.coalesce(*[F.when(F.col("report_id").isin(ids), sort_key(keys, vocab)) for keys, ids in reports.items()])


def positioned(long: DataFrame, partition: Sequence[str] = ()) -> DataFrame:
    """Number each report's rows 1.. in its vocabulary order (per ``partition``)."""
    window = Window.partitionBy("report_id", *partition).orderBy("_sort")
    return long.withColumn("position", F.row_number().over(window).cast("int"))


def year_on_year(facts: DataFrame, measure: str = "sum_co2e") -> DataFrame:
    """Each municipality's and vessel type's total of a measure by year beside that of the year
    before, over the months for which both years have any fact.

    Facts are summed by month once; everything else works on those sums.
    """
    monthly = facts.where("year IS NOT NULL AND month IS NOT NULL").groupBy(
        F.col("year").cast("int").alias("year"), "month", "municipality_name", "vessel_type"
    ).agg(F.sum(measure).alias("total"))
    covered = monthly.select("year", "month").distinct()
    # Two years share at most as many months as a TINYINT can name.
    shared = covered.join(covered.select((F.col("year") + 1).alias("year"), "month"), ["year", "month"])
    months = shared.groupBy("year").agg(F.count(F.lit(1)).cast("int").alias("months"))

    def of(year: Column, name: str) -> DataFrame:
        totals = monthly.select(year.alias("year"), "month", "municipality_name", "vessel_type", F.col("total").alias(name))
        return totals.join(F.broadcast(shared), ["year", "month"])

    both = of(F.col("year"), "now").unionByName(of(F.col("year") + 1, "before"), allowMissingColumns=True)
    sums = both.groupBy("year", "municipality_name", "vessel_type").agg(total("now"), total("before"))
    return sums.join(F.broadcast(months), "year").select(
        F.col("year").cast("smallint").alias("year"), "municipality_name", "vessel_type", "months",
        F.col("now").alias("co2e"), F.col("before").alias("previous_co2e"),
        F.when(F.col("before") != 0, F.col("now") / F.col("before")).alias("ratio"),
    )
