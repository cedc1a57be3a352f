"""Ready-made jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet tables
(``workbook_files``, ``report_rows``, ``vocabulary``, ``report_specs``,
``report_requests``) and returns a DataFrame.  They are thin: the work is in the
operators and plans they call, which take DataFrames and can be reused directly.
Jobs that store data write below the session's shared checkpoint folder, each
run into a new folder, and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .functions.normalize import DEFAULT_HOMONYMS, label_name, label_number, resolve_homonym
from .operators import audits
from .operators.checks import accepted_facts
from .operators.checks import conform_types as conform
from .operators.checks import month_extract as month_of_rows
from .operators.checks import normalize_rows as normalise
from .operators.checks import quarantine_report as quarantine
from .operators.checks import row_ok_under
from .operators.reports import (
    FunctionReport,
    builtin_specs,
    check_value_names,
    needed_columns,
    run_report,
    spec_by_id,
    total,
    valid_custom_specs,
    validate_specs,
    with_global_position,
    year_on_year,
)
from .operators.vocabulary import Vocabulary, next_vocabulary
from .operators.vocabulary import municipality_dimension as dimension
from .operators.vocabulary import municipality_domain_check as domain_check
from .operators.vocabulary import vocabulary_check as vocab_check
from .operators.vocabulary import vocabulary_discovery as discovery
from .plans import corrections, ingest, reporting
from .plans.context import Inputs, open_inputs
from .releases import CATEGORICAL_COLUMNS, DEFAULT_RELEASE, NEW_RELEASE, OLD_RELEASE, check_release
from .session import fresh_path, join_bounded
from .sources.delivery import Delivery, header_differences, release_detection, store_by_arrival
from .sources.tables import read_facts, refuse_existing, stored, write_facts_by_municipality, write_parquet
from .sources.workbook import export_report_sheets, export_workbooks

# Jobs that split a delivery in two take what came from here on as the later part.
LATE_DELIVERY = "2025-09-01 00:00:00 UTC"
DEFAULT_MUNICIPALITY = "Skjærvik"


# --- delivery and checks ----------------------------------------------------------


def workbook_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded sheet rows of every workbook in the delivery tree, with their path."""
    return open_inputs(spark, tables_dir).delivery.scan()


def workbook_release_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release each scanned workbook's header belongs to (null for none)."""
    return release_detection(open_inputs(spark, tables_dir).table("workbook_files"))


def strict_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks that cannot be stacked under each release, with missing and extra columns."""
    return header_differences(open_inputs(spark, tables_dir).table("workbook_files"))


def conform_types(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Scanned rows with the column types of a release; fails on a year beyond SMALLINT."""
    check_release(release)
    return conform(open_inputs(spark, tables_dir).delivery.scan(with_path=False), release)


def normalize_rows(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Scanned rows that pass a release's checks, with month and municipality normalised."""
    inputs = open_inputs(spark, tables_dir)
    return normalise(inputs.delivery.scan(with_path=False), inputs.vocab, release)


def vocabulary_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical values each release's vocabulary does not allow, with row counts."""
    inputs = open_inputs(spark, tables_dir)
    return vocab_check(inputs.delivery.scan(False, CATEGORICAL_COLUMNS), inputs.vocab)


def municipality_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised municipality names and numbers outside the municipality dimension."""
    inputs = open_inputs(spark, tables_dir)
    return domain_check(inputs.delivery.scan(False, ["municipality_name"]), inputs.vocab)


def month_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month number of each scanned row whose year_month ends in an integer."""
    return month_of_rows(open_inputs(spark, tables_dir).delivery.scan(False, ["year_month"]))


def municipality_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct municipality label split into name and optional number."""
    scan = open_inputs(spark, tables_dir).delivery.scanned_rows(["municipality_name"])
    labels = scan.select(F.col("municipality_name").alias("label")).where(F.col("label").isNotNull()).distinct()
    return labels.select(
        "label",
        label_name(F.col("label")).alias("municipality_name"),
        label_number(F.col("label")).alias("municipality_number"),
    )


def homonym_disambiguate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (name, number) pair of the labels with its resolved name."""
    scan = open_inputs(spark, tables_dir).delivery.scanned_rows(["municipality_name"])
    label = F.col("municipality_name")
    pairs = (
        scan.where(label.isNotNull())
        .select(label_name(label).alias("municipality_name"), label_number(label).alias("municipality_number"))
        .distinct()
    )
    return pairs.select(
        "municipality_name",
        "municipality_number",
        resolve_homonym(F.col("municipality_name"), F.col("municipality_number"), DEFAULT_HOMONYMS).alias(
            "resolved_name"
        ),
    )


def municipality_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered normalised municipality names and numbers of each release."""
    return dimension(open_inputs(spark, tables_dir).table("vocabulary"))


def vocabulary_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct values of every text column of the decoded rows."""
    return discovery(open_inputs(spark, tables_dir).table("report_rows"))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks rejected under each release, with the first reason and bad rows."""
    inputs = open_inputs(spark, tables_dir)
    return quarantine(inputs.delivery, inputs.vocab)


def duplicate_workbook_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks delivered twice, each with the smallest file_id holding the same rows."""
    return audits.duplicate_workbooks(open_inputs(spark, tables_dir).delivery)


def month_range_audit(spark: SparkSession, tables_dir: str, release: str = NEW_RELEASE) -> DataFrame:
    """Accepted rows with an impossible month or a year_month disagreeing with year."""
    inputs = open_inputs(spark, tables_dir)
    scan = inputs.delivery.scan(False, ["year", "year_month", *CATEGORICAL_COLUMNS])
    return audits.month_range_audit(scan, row_ok_under(inputs.vocab, release))


def repeated_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, sheet rows decoded more than once and their extra copies."""
    return audits.repeated_row_audit(open_inputs(spark, tables_dir).delivery)


def column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null counts and approximate distinct counts of every decoded column."""
    return audits.column_profile(open_inputs(spark, tables_dir).table("report_rows"))


# --- ingest -----------------------------------------------------------------------


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated fact table, computed without storing it: every acceptable
    workbook of a mixed delivery, each read under the release its header matches."""
    return open_inputs(spark, tables_dir).facts()


def ingest_reports(
    spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE, facts_path: str | None = None
) -> DataFrame:
    """Strict ingest of one release into a new Parquet table (at ``facts_path`` when given);
    raises, writing nothing, when any scanned workbook is rejected or the path exists."""
    check_release(release)
    inputs = open_inputs(spark, tables_dir)
    result = ingest.ingest_strict(inputs.delivery, inputs.vocab, facts_path or fresh_path(spark, "facts"), release)
    return read_facts(spark, result.facts.path)


def ingest_with_quarantine(
    spark: SparkSession,
    tables_dir: str,
    release: str = DEFAULT_RELEASE,
    facts_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Ingest every acceptable workbook of one release and list the rest with the reason, each
    at a path that the caller may name and that must not exist yet."""
    check_release(release)
    inputs = open_inputs(spark, tables_dir)
    result = ingest.ingest_with_quarantine(
        inputs.delivery,
        inputs.vocab,
        facts_path or fresh_path(spark, "facts"),
        quarantine_path or fresh_path(spark, "quarantine"),
        release,
    )
    return read_facts(spark, result.facts.path)


def ingest_mixed_releases(spark: SparkSession, tables_dir: str, facts_path: str | None = None) -> DataFrame:
    """Ingest a delivery mixing both releases into one stored fact table (at ``facts_path``
    when given, which must not exist yet)."""
    inputs = open_inputs(spark, tables_dir)
    result = ingest.ingest_with_quarantine(
        inputs.delivery, inputs.vocab, facts_path or fresh_path(spark, "facts"), fresh_path(spark, "quarantine"), None
    )
    return read_facts(spark, result.facts.path)


def ingest_incremental(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Two batch runs split at ``cutoff`` (default: midway through the delivery's
    modification times), the first run repeated; returns the resulting table,
    which holds every accepted workbook exactly once."""
    inputs = open_inputs(spark, tables_dir)
    listing = inputs.table("workbook_files")
    if cutoff is None:
        bounds = listing.agg(
            F.min(F.col("modified_at").cast("double")).alias("lo"),
            F.max(F.col("modified_at").cast("double")).alias("hi"),
        ).first()
        cutoff = F.timestamp_seconds(F.lit((bounds.lo + bounds.hi) / 2))
    else:
        cutoff = F.lit(cutoff).cast("timestamp")
    root = fresh_path(spark, "increments")
    early = F.col("modified_at") < cutoff
    delivery = store_by_arrival(inputs.delivery, fresh_path(spark, "decoded-rows"))
    for chosen in (early, early, ~early, None):
        ingest.ingest_increment(delivery, inputs.vocab, root, chosen)
    return ingest.read_fact_batches(spark, root)


def ingest_lineage(spark: SparkSession, tables_dir: str, cutoff: str = LATE_DELIVERY) -> DataFrame:
    """Which workbooks each of two incremental runs, split at ``cutoff``, added to the
    fact table, under which release and with how many rows."""
    inputs = open_inputs(spark, tables_dir)
    root = fresh_path(spark, "increments")
    early = F.col("modified_at") < F.to_timestamp(F.lit(cutoff))
    delivery = store_by_arrival(inputs.delivery, fresh_path(spark, "decoded-rows"))
    for run, chosen in ((1, early), (1, early), (2, None)):
        ingest.ingest_increment(delivery, inputs.vocab, root, chosen, run=run)
    return ingest.read_lineage(spark, root)


def parquet_sink(spark: SparkSession, tables_dir: str, facts_path: str | None = None) -> DataFrame:
    """Store the fact table as Parquet in a new folder and read it back."""
    result = write_parquet(open_inputs(spark, tables_dir).facts(), facts_path or fresh_path(spark, "facts"))
    return read_facts(spark, result.path)


def parquet_scan(spark: SparkSession, tables_dir: str, facts_path: str | None = None) -> DataFrame:
    """Read the fact table at ``facts_path`` with its declared types; without a path, the
    delivery's facts are stored first."""
    return read_facts(spark, facts_path) if facts_path else parquet_sink(spark, tables_dir)


# --- corrections of a stored fact table -------------------------------------------


def _stored_by_runs(inputs: Inputs, vocab: Vocabulary | None = None) -> str:
    """A new fact table with the whole delivery, made by one incremental run."""
    root = fresh_path(inputs.spark, "increments")
    ingest.ingest_increment(inputs.delivery, vocab or inputs.vocab, root)
    return root


def withdraw_copied_workbooks(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take workbooks delivered twice out of the fact table at ``root`` (by default a new one)
    and return the table; its ledger records which workbook stays for each."""
    inputs = open_inputs(spark, tables_dir)
    root = root or _stored_by_runs(inputs)
    corrections.withdraw_copied_workbooks(inputs.delivery, root)
    return ingest.read_fact_batches(spark, root)


def supersede_corrected_facts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Let the latest model run's figures for an activity replace earlier ones in the fact
    table at ``root`` (by default a new one), and return the table."""
    root = root or _stored_by_runs(open_inputs(spark, tables_dir))
    corrections.supersede_corrected_facts(spark, root)
    return ingest.read_fact_batches(spark, root)


def retry_rejected_workbooks(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Judge the workbooks rejected in the fact table at ``root`` again and add those that pass
    now.  By default the table is a new one, made with the older release's vocabulary."""
    inputs = open_inputs(spark, tables_dir)
    if root is None:
        root = _stored_by_runs(inputs, Vocabulary(inputs.table("vocabulary").where(F.col("since_release") <= OLD_RELEASE)))
    return corrections.retry_rejected_workbooks(inputs.delivery, inputs.vocab, root)


def fact_table_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the facts split by municipality and read the whole folder back."""
    result = write_facts_by_municipality(open_inputs(spark, tables_dir).facts(), fresh_path(spark, "facts-split"))
    return read_facts(spark, result.path)


def municipality_filter(spark: SparkSession, tables_dir: str, name: str = DEFAULT_MUNICIPALITY) -> DataFrame:
    """The facts of one municipality by exact normalised name; raises when none."""
    inputs = open_inputs(spark, tables_dir)
    if not inputs.has_facts(name):
        raise ValueError(f"no facts for municipality {name!r}")
    return inputs.facts(name)


# --- reports ----------------------------------------------------------------------


def _pack_columns(inputs: Inputs) -> list[str]:
    return needed_columns(builtin_specs(inputs.specs))


def _report(report_id: str, name: str, what: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        inputs = open_inputs(spark, tables_dir)
        spec = spec_by_id(inputs.specs, report_id)
        return run_report(inputs.facts(columns=needed_columns([spec])), spec, inputs.vocab)

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = f"{what}, over all municipalities, in vocabulary order (report {report_id!r})."
    return job


energy_total = _report("energibehov_sum_kwh", "energy_total", "Energy demand by municipality, vessel type, municipal voyage type and year")
energy_by_phase = _report("energibehov_per_fase_kwh", "energy_by_phase", "Energy demand per operating phase")
energy_by_gt = _report("energibehov_per_gt_kwh", "energy_by_gt", "Energy demand per gross-tonnage band")
energy_by_voyage_type = _report("energibehov_per_voyage_type_kwh", "energy_by_voyage_type", "Energy demand per voyage type")
fuel_total = _report("fuel_sum_tonn", "fuel_total", "Fuel by municipality, vessel type, municipal voyage type and year")
fuel_by_phase = _report("fuel_per_fase_tonn", "fuel_by_phase", "Fuel per operating phase")
fuel_by_gt = _report("fuel_per_gt_tonn", "fuel_by_gt", "Fuel per gross-tonnage band")
co2_total = _report("co2_sum_tonn", "co2_total", "CO2 by municipality, vessel type, municipal voyage type and year")
co2_by_phase = _report("co2_per_fase_tonn", "co2_by_phase", "CO2 per operating phase")
co2_by_gt = _report("co2_per_gt_tonn", "co2_by_gt", "CO2 per gross-tonnage band")
ch4_total = _report("ch4_sum_tonn", "ch4_total", "Methane by municipality, vessel type, municipal voyage type and year")
ch4_by_phase = _report("ch4_per_fase_tonn", "ch4_by_phase", "Methane per operating phase")
ch4_by_gt = _report("ch4_per_gt_tonn", "ch4_by_gt", "Methane per gross-tonnage band")
n2o_total = _report("n2o_sum_tonn", "n2o_total", "Nitrous oxide by municipality, vessel type, municipal voyage type and year")
n2o_by_phase = _report("n2o_per_fase_tonn", "n2o_by_phase", "Nitrous oxide per operating phase")
n2o_by_gt = _report("n2o_per_gt_tonn", "n2o_by_gt", "Nitrous oxide per gross-tonnage band")
co2e_total = _report("co2e_sum_tonn", "co2e_total", "CO2 equivalents by municipality, vessel type, municipal voyage type and year")
co2e_by_phase = _report("co2e_per_fase_tonn", "co2e_by_phase", "CO2 equivalents per operating phase")
co2e_by_gt = _report("co2e_per_gt_tonn", "co2e_by_gt", "CO2 equivalents per gross-tonnage band")


def municipality_energy(spark: SparkSession, tables_dir: str, municipality: str = DEFAULT_MUNICIPALITY) -> DataFrame:
    """How much energy ships used in one municipality, by vessel type, municipal
    voyage type and year.  Raises when the municipality has no facts."""
    inputs = open_inputs(spark, tables_dir)
    spec = spec_by_id(inputs.specs, "energibehov_sum_kwh")
    if not inputs.has_facts(municipality):
        raise ValueError(f"no facts for municipality {municipality!r}")
    return run_report(inputs.facts(municipality, needed_columns([spec])), spec, inputs.vocab)


def vocabulary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy per operating phase with each row's position in vocabulary order."""
    inputs = open_inputs(spark, tables_dir)
    spec = spec_by_id(inputs.specs, "energibehov_per_fase_kwh")
    report = run_report(inputs.facts(columns=needed_columns([spec])), spec, inputs.vocab, ordered=False)
    ranked = with_global_position(report, spec.key_columns, inputs.vocab)
    return ranked.select("position", *spec.key_columns, spec.value_column())


def value_column_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value column of every report for every requested run, and whether it
    clashes with a key."""
    inputs = open_inputs(spark, tables_dir)
    specs = inputs.specs
    entries = F.array(
        *[
            F.struct(
                F.lit(s.report_id).alias("report_id"),
                F.lit(s.value_name).cast("string").alias("spec_value"),
                F.lit(s.measure).alias("measure"),
                F.array(*[F.lit(k) for k in s.key_columns]).cast("array<string>").alias("keys"),
            )
            for s in specs
        ]
    )
    runs = inputs.table("report_requests").select("request_id", "value_name", F.explode(entries).alias("s"))
    value = (
        F.when(F.coalesce(F.col("value_name"), F.lit("")) != "", F.col("value_name"))
        .when(F.coalesce(F.col("s.spec_value"), F.lit("")) != "", F.col("s.spec_value"))
        .otherwise(F.col("s.measure"))
    )
    return runs.select(
        "request_id",
        F.col("s.report_id").alias("report_id"),
        value.alias("value_column"),
        (~F.array_contains(F.col("s.keys"), value)).alias("valid"),
    )


def custom_report_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report definition checked: sheet name length, known columns, value name clash."""
    return validate_specs(open_inputs(spark, tables_dir).table("report_specs"))


def custom_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid user-defined report over the facts, also written as its own sheet of
    its own workbook; a report longer than a sheet continues in further workbooks."""
    inputs = open_inputs(spark, tables_dir)
    custom = valid_custom_specs(inputs.specs)
    reports = reporting.custom_reports(inputs.facts(columns=needed_columns(custom)), inputs.specs, inputs.vocab)
    export_report_sheets(spark, reports, custom, fresh_path(spark, "custom-workbooks"))
    return reports


def report_pack(
    spark: SparkSession,
    tables_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    release: str = DEFAULT_RELEASE,
    value_name: str | None = None,
    workbooks: bool = True,
) -> DataFrame:
    """The 19 standard reports of one municipality as one long table, also
    written as one workbook (below the shared folder) unless ``workbooks`` is off."""
    check_release(release)
    inputs = open_inputs(spark, tables_dir)
    pack = reporting.report_pack(
        inputs.facts(municipality, _pack_columns(inputs)), inputs.specs, inputs.vocab, municipality, release, value_name
    )
    if workbooks:
        export_workbooks(spark, pack, builtin_specs(inputs.specs), fresh_path(spark, "workbook"))
    return pack


def report_pack_all_municipalities(
    spark: SparkSession,
    tables_dir: str,
    release: str = DEFAULT_RELEASE,
    value_name: str | None = None,
    workbooks: bool = True,
) -> DataFrame:
    """The 19 standard reports of every municipality in one job, also written as
    one workbook per municipality unless ``workbooks`` is off."""
    inputs = open_inputs(spark, tables_dir)
    pack = reporting.report_pack_all_municipalities(
        inputs.facts(columns=_pack_columns(inputs)), inputs.specs, inputs.vocab, release, value_name
    )
    if workbooks:
        pack, _ = stored(pack, "report-pack")
        export_workbooks(spark, pack, builtin_specs(inputs.specs), fresh_path(spark, "workbooks"))
    return pack


def report_pack_for_requests(spark: SparkSession, tables_dir: str, workbooks: bool = True) -> DataFrame:
    """The outcome of each requested report run: status and pack size.  Each
    successful run also gets its workbook unless ``workbooks`` is off.  The
    all-municipality pack is computed once and serves both."""
    inputs = open_inputs(spark, tables_dir)
    facts = inputs.facts(columns=_pack_columns(inputs))
    requests = inputs.table("report_requests")
    if not workbooks:
        return reporting.requests_status(facts, inputs.specs, inputs.vocab, requests)
    pack, _ = stored(reporting.report_pack_all_municipalities(facts, inputs.specs, inputs.vocab), "report-pack")
    status, _ = stored(
        reporting.requests_status(facts, inputs.specs, inputs.vocab, requests, pack=pack), "request-status"
    )
    rows = reporting.request_workbook_rows(pack, requests, status)
    export_workbooks(spark, rows, builtin_specs(inputs.specs), fresh_path(spark, "request-workbooks"), "request_id")
    return status


def report_pack_with_custom(
    spark: SparkSession, tables_dir: str, municipality: str = DEFAULT_MUNICIPALITY, workbooks: bool = True
) -> DataFrame:
    """Standard and valid user-defined reports of one municipality together, also
    written as one workbook (standard reports first) unless ``workbooks`` is off."""
    inputs = open_inputs(spark, tables_dir)
    chosen = builtin_specs(inputs.specs) + valid_custom_specs(inputs.specs)
    pack = reporting.report_pack_with_custom(
        inputs.facts(municipality, needed_columns(chosen)), inputs.specs, inputs.vocab, municipality
    )
    if workbooks:
        rows = pack.withColumn("municipality_name", F.lit(municipality))
        export_workbooks(spark, rows, chosen, fresh_path(spark, "workbook"))
    return pack


def report_pack_from_stored_facts(
    spark: SparkSession, tables_dir: str, facts_path: str | None = None, workbooks_path: str | None = None
) -> DataFrame:
    """The standard reports of every municipality from a stored fact table, without
    reading the delivery; also written as workbooks to a new folder.

    Without ``facts_path``, the workbooks delivered before September 2025 are ingested
    and stored first.
    """
    inputs = open_inputs(spark, tables_dir)
    if facts_path is None:
        facts_path = fresh_path(spark, "facts")
        early = inputs.table("workbook_files").where(F.col("modified_at") < F.to_timestamp(F.lit(LATE_DELIVERY)))
        delivery = Delivery(early, inputs.table("report_rows"))
        ingest.ingest_with_quarantine(delivery, inputs.vocab, facts_path, fresh_path(spark, "quarantine"), None)
    workbooks_path = workbooks_path or fresh_path(spark, "workbooks")
    refuse_existing(spark, workbooks_path)
    facts = read_facts(spark, facts_path)
    pack, _ = stored(reporting.report_pack_all_municipalities(facts, inputs.specs, inputs.vocab), "report-pack")
    export_workbooks(spark, pack, builtin_specs(inputs.specs), workbooks_path)
    return pack


def municipality_report_from_stored_facts(
    spark: SparkSession,
    tables_dir: str,
    facts_path: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    workbook_path: str | None = None,
    value_name: str | None = None,
) -> DataFrame:
    """The standard reports of one municipality from a stored fact table alone, also written
    as a workbook into the new folder ``workbook_path``."""
    inputs = open_inputs(spark, tables_dir)
    workbook_path = workbook_path or fresh_path(spark, "workbook")
    refuse_existing(spark, workbook_path)
    facts = read_facts(spark, facts_path)
    pack = reporting.report_pack(facts, inputs.specs, inputs.vocab, municipality, DEFAULT_RELEASE, value_name)
    export_workbooks(spark, pack, builtin_specs(inputs.specs), workbook_path)
    return pack


def ingest_and_report(
    spark: SparkSession,
    tables_dir: str,
    release: str = DEFAULT_RELEASE,
    facts_path: str | None = None,
    municipality: str = DEFAULT_MUNICIPALITY,
    workbook_path: str | None = None,
    value_name: str | None = None,
) -> DataFrame:
    """Ingest one release into a fact table at ``facts_path``, then report one municipality
    from that table as a workbook below ``workbook_path``.  Neither path may exist yet; what
    the report would refuse is refused before anything is stored."""
    check_release(release)
    inputs = open_inputs(spark, tables_dir)
    check_value_names(builtin_specs(inputs.specs), value_name)
    facts_path = facts_path or fresh_path(spark, "facts")
    workbook_path = workbook_path or fresh_path(spark, "workbook")
    refuse_existing(spark, workbook_path)
    ingest_with_quarantine(spark, tables_dir, release, facts_path)
    return municipality_report_from_stored_facts(spark, tables_dir, facts_path, municipality, workbook_path, value_name)


def report_pack_delta(spark: SparkSession, tables_dir: str, changes_path: str | None = None) -> DataFrame:
    """The standard report rows that change when the workbooks delivered from September 2025
    on join the fact table.

    The rows are stored as a new folder below ``changes_path``, which a stream can read as it
    grows.
    """
    inputs = open_inputs(spark, tables_dir)
    root = fresh_path(spark, "increments")
    early = F.col("modified_at") < F.to_timestamp(F.lit(LATE_DELIVERY))
    ingest.ingest_increment(inputs.delivery, inputs.vocab, root, early)
    old = ingest.read_fact_batches(spark, root)
    ingest.ingest_increment(inputs.delivery, inputs.vocab, root)
    delta = reporting.report_pack_delta(old, ingest.read_fact_batches(spark, root), inputs.specs, inputs.vocab)
    changes_path = changes_path or fresh_path(spark, "report-changes")
    result = write_parquet(delta, f"{changes_path}/{fresh_path(spark, 'changes').rpartition('/')[2]}")
    return spark.read.schema(delta.schema).parquet(result.path)


def co2_intensity(facts: DataFrame, report_id: str, value_name: str | None = None) -> DataFrame:
    """Tonnes of CO2 per kWh by vessel type and year; null without energy."""
    energy, co2 = total("sum_kwh"), total("sum_co2")
    return facts.groupBy("vessel_type", "year").agg(F.when(energy != 0, co2 / energy).alias(value_name or "tonnes_per_kwh"))


def phase_energy_share(facts: DataFrame, report_id: str, value_name: str | None = None) -> DataFrame:
    """Each operating phase's share of a year's energy; null for a year without energy."""
    by_phase = facts.groupBy("year", "phase").agg(total("sum_kwh", "energy"))
    # One row for each phase and year: summing them again needs no second look at the facts.
    of_year = F.sum("energy").over(Window.partitionBy("year"))
    return by_phase.select("year", "phase", F.when(of_year != 0, F.col("energy") / of_year).alias(value_name or "share"))


FUNCTION_REPORTS = (
    FunctionReport("co2_intensity", "CO2 per kWh", co2_intensity),
    FunctionReport("phase_energy_share", "Energy share by phase", phase_energy_share),
)


def report_pack_with_functions(
    spark: SparkSession,
    tables_dir: str,
    municipality: str = DEFAULT_MUNICIPALITY,
    functions: Sequence[FunctionReport] = FUNCTION_REPORTS,
    workbook_path: str | None = None,
) -> DataFrame:
    """Standard reports of one municipality together with reports defined as functions of its
    facts, also written as one workbook with a sheet for each."""
    inputs = open_inputs(spark, tables_dir)
    workbook_path = workbook_path or fresh_path(spark, "workbook")
    refuse_existing(spark, workbook_path)
    # The functions may use any column, and several read the facts.
    facts, _ = stored(inputs.facts(municipality), "municipality-facts")
    pack, sheets = reporting.report_pack_with_functions(facts, inputs.specs, inputs.vocab, municipality, functions)
    export_workbooks(spark, pack.withColumn("municipality_name", F.lit(municipality)), sheets, workbook_path)
    return pack


def workbook_export_for_requests(spark: SparkSession, tables_dir: str, workbooks_path: str | None = None) -> DataFrame:
    """Write one workbook ``request_<id>.xlsx`` for each requested run that succeeds, and list
    the sheets of all of them."""
    inputs = open_inputs(spark, tables_dir)
    workbooks_path = workbooks_path or fresh_path(spark, "request-workbooks")
    refuse_existing(spark, workbooks_path)
    facts, requests = inputs.facts(columns=_pack_columns(inputs)), inputs.table("report_requests")
    pack, _ = stored(reporting.report_pack_all_municipalities(facts, inputs.specs, inputs.vocab), "report-pack")
    status = reporting.requests_status(facts, inputs.specs, inputs.vocab, requests, pack=pack)
    rows, _ = stored(reporting.request_workbook_rows(pack, requests, status), "request-rows")
    books = rows.withColumn("book", F.concat(F.lit("request_"), "request_id"))
    export_workbooks(spark, books, builtin_specs(inputs.specs), workbooks_path, "book")
    return reporting.request_sheets(rows, inputs.specs)


def emission_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality's yearly CO2e by vessel type beside the year before, over the months
    that both years cover; facts with an impossible or contradictory month are left out."""
    inputs = open_inputs(spark, tables_dir)
    facts = accepted_facts(
        inputs.delivery, inputs.vocab, columns=["year", "month", "municipality_name", "vessel_type", "sum_co2e"], with_source=True
    )
    doubtful = month_range_audit(spark, tables_dir).select("file_id", "sheet_row")
    return year_on_year(facts.join(doubtful, ["file_id", "sheet_row"], "left_anti"))


def emissions_left_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much energy and CO2e each municipality's reports lack in each year because
    workbooks were rejected."""
    inputs = open_inputs(spark, tables_dir)
    verdicts = ingest.checked_verdicts(inputs.delivery, inputs.vocab)
    rejected = ingest.rejected_workbooks(inputs.delivery, inputs.vocab, None, verdicts).select("file_id")
    listing = join_bounded(inputs.delivery.listing, rejected, "file_id", "left_semi", inputs.delivery.file_count())
    refused = Delivery(listing, inputs.table("report_rows"))
    columns = ["municipality_name", "year", "sum_kwh", "sum_co2e"]
    rows = refused.scan(False, columns) if refused.file_count() else inputs.delivery.scan(False, columns).limit(0)
    facts = accepted_facts(inputs.delivery, inputs.vocab, columns=columns, verdicts=verdicts)
    return audits.left_out_by_rejection(rows, facts)


def vocabulary_next_release(spark: SparkSession, tables_dir: str, release: str = "20270101", target: str | None = None) -> DataFrame:
    """Draft the vocabulary of a next release as a table of its own: all current values, then
    the new ones found in the delivery, each with the number of workbooks holding it."""
    inputs = open_inputs(spark, tables_dir)
    rows = inputs.delivery.scanned_rows(["file_id", *CATEGORICAL_COLUMNS])
    draft = next_vocabulary(rows, inputs.vocab, release)
    result = write_parquet(draft, target or fresh_path(spark, "vocabulary"))
    return spark.read.schema(draft.schema).parquet(result.path)


def workbook_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every municipality's report pack as a workbook into a new folder;
    returns the written files."""
    inputs = open_inputs(spark, tables_dir)
    pack = reporting.report_pack_all_municipalities(inputs.facts(columns=_pack_columns(inputs)), inputs.specs, inputs.vocab)
    return export_workbooks(spark, pack, builtin_specs(inputs.specs), fresh_path(spark, "workbooks"))
