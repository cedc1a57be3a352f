import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sealedger.operators.checks import accepted_facts
from sealedger.operators.reports import (
    ReportSpec,
    positioned,
    report_rows_long,
    run_report,
    validate_specs,
    with_global_position,
)
from sealedger.operators.vocabulary import Vocabulary
from sealedger.plans.reporting import (
    custom_reports,
    report_pack,
    report_pack_all_municipalities,
    requests_status,
)
from sealedger.releases import FACT_COLUMNS, FACT_SCHEMA
from sealedger.sources.delivery import Delivery
from tests.helpers import NEW_HEADER, listing, row, rows, vocabulary

TOTAL = ("municipality_name", "vessel_type", "municipality_voyage_type", "year")
SPECS = [
    ReportSpec("energi_sum", "energi_sum", TOTAL, "sum_kwh", None, True),
    ReportSpec("energi_fase", "energi_fase", (*TOTAL, "phase"), "sum_kwh", None, True),
    ReportSpec("energi_gt", "energi_gt", (*TOTAL, "gt_group"), "sum_kwh", None, True),
    ReportSpec("energi_reise", "energ_reise", ("municipality_name", "vessel_type", "year", "voyage_type"), "sum_kwh", None, True),
    ReportSpec("ch4_fase", "ch4_fase", (*TOTAL, "phase"), "sum_ch4", None, True),
    ReportSpec("nox_fylke", "nox_fylke", ("county_name", "year"), "sum_nox", "nox_tonn", False),
    ReportSpec("sox_maned", "sox_maned", ("year", "month"), "sum_sox", None, False),
]


def fact(**values):
    base = {c: None for c in FACT_COLUMNS}
    base.update(
        municipality_name="Vik",
        municipality_number="1001",
        vessel_type="Cruise",
        municipality_voyage_type="Berthed",
        year=2023,
        month=1,
        county_name="Fylke A",
    )
    base.update(values)
    return tuple(base[c] for c in FACT_COLUMNS)


# Made-up facts in the spirit of one municipality's month of traffic.
GOLDEN = [
    fact(month=1, phase="Node (berth)", gt_group="gt9, >=100 000", voyage_type="Berthed", sum_kwh=100.0, sum_ch4=0.5),
    fact(month=2, phase="Node (berth)", gt_group="gt1, 0-399", voyage_type="Berthed", sum_kwh=50.0),
    fact(month=2, phase="Fishing", gt_group="gt1, 0-399", voyage_type="NCS_Facility_Proximate", sum_kwh=8.0),
    fact(month=12, phase=None, gt_group="Unknown", voyage_type="Transitt", sum_kwh=2.0, sum_ch4=0.25),
    fact(month=3, municipality_voyage_type="Local", phase="Maneuver", gt_group="Unknown", voyage_type="Transitt", sum_kwh=1.0, sum_ch4=0.125),
    fact(municipality_name="Nesøy (1516)", municipality_number="1516", vessel_type="Offshore", municipality_voyage_type="Transit", year=2024, phase="Anchor", gt_group="Unknown", voyage_type="Domestic", sum_kwh=10.0, sum_ch4=1.0),
    fact(municipality_name="Nesøy (1819)", municipality_number="1819", vessel_type="Offshore", municipality_voyage_type="Transit", year=2024, phase="Anchor", gt_group="Unknown", voyage_type="Domestic", sum_kwh=20.0, sum_ch4=2.0),
    fact(municipality_name="Lindvik", municipality_number="3420", vessel_type="Offshore", municipality_voyage_type="Transit", year=2024, phase="Anchor", gt_group="Unknown", voyage_type="Domestic", sum_kwh=3.0),
    fact(municipality_name="Lindvik", municipality_number="3115", vessel_type="Offshore", municipality_voyage_type="Transit", year=2024, phase="Anchor", gt_group="Unknown", voyage_type="Domestic", sum_kwh=4.0),
    fact(municipality_name=None, municipality_number=None, vessel_type=None, sum_kwh=None),
]


@pytest.fixture(scope="module")
def vocab(spark):
    return Vocabulary(vocabulary(spark))


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(GOLDEN, FACT_SCHEMA)


def values(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_months_collapse_into_the_year_and_all_null_sums_give_zero(facts, vocab):
    out = run_report(facts, SPECS[0], vocab)
    assert out.columns == [*TOTAL, "sum_kwh"]
    assert values(out, "municipality_name", "municipality_voyage_type", "sum_kwh") == [
        (None, "Berthed", 0.0),
        ("Vik", "Berthed", 160.0),
        ("Vik", "Local", 1.0),
        ("Nesøy (1516)", "Transit", 10.0),
        ("Nesøy (1819)", "Transit", 20.0),
        ("Lindvik", "Transit", 7.0),
    ]


def test_phases_follow_declared_order_with_nulls_first(facts, vocab):
    out = run_report(facts.where("municipality_name = 'Vik'"), SPECS[4], vocab)
    assert values(out, "municipality_voyage_type", "phase", "sum_ch4") == [
        ("Berthed", None, 0.25),
        ("Berthed", "Node (berth)", 0.5),
        ("Berthed", "Fishing", 0.0),
        ("Local", "Maneuver", 0.125),
    ]


def test_voyage_report_drops_the_municipal_voyage_type(facts, vocab):
    out = run_report(facts.where("municipality_name = 'Vik'"), SPECS[3], vocab)
    assert out.columns == ["municipality_name", "vessel_type", "year", "voyage_type", "sum_kwh"]
    assert values(out, "voyage_type", "sum_kwh") == [("Berthed", 150.0), ("Transitt", 3.0), ("NCS_Facility_Proximate", 8.0)]


def test_bands_group_rather_than_divide(facts, vocab):
    out = run_report(facts.where("municipality_name = 'Vik'"), SPECS[2], vocab)
    assert values(out, "municipality_voyage_type", "gt_group", "sum_kwh") == [
        ("Berthed", "Unknown", 2.0),
        ("Berthed", "gt1, 0-399", 58.0),
        ("Berthed", "gt9, >=100 000", 100.0),
        ("Local", "Unknown", 1.0),
    ]


def test_positions_number_rows_in_vocabulary_order(facts, vocab):
    report = run_report(facts, SPECS[1], vocab, ordered=False)
    glob = with_global_position(report, SPECS[1].key_columns, vocab).orderBy("position")
    expected = values(run_report(facts, SPECS[1], vocab), *SPECS[1].key_columns)
    assert values(glob, *SPECS[1].key_columns) == expected
    assert [r.position for r in glob.collect()] == list(range(1, len(expected) + 1))


def test_facts_and_order_follow_the_same_homonyms(spark):
    vocab = Vocabulary(vocabulary(spark), homonyms=["Lindvik"])
    labels = ["Lindvik (3115)", "Nesøy (1819)", "Kvitøyane", "Lindvik (3420)", "Nesøy (1516)", "Vik (1001)"]
    decoded = rows(spark, [row(1, i + 2, municipality_name=label, sum_kwh=1.0) for i, label in enumerate(labels)])
    facts = accepted_facts(Delivery(listing(spark, [(1, "inn/1.xlsx", NEW_HEADER)]), decoded), vocab)
    got = values(run_report(facts, SPECS[0], vocab), "municipality_name", "sum_kwh")
    assert got == [("Vik", 1.0), ("Nesøy", 2.0), ("Lindvik (3420)", 1.0), ("Kvitøyane", 1.0), ("Lindvik (3115)", 1.0)]


def test_one_pass_pack_equals_the_single_reports(facts, vocab):
    long = positioned(report_rows_long(facts, SPECS, vocab))
    for spec in SPECS:
        single = run_report(facts, spec, vocab)
        mine = long.where(F.col("report_id") == spec.report_id).orderBy("position")
        assert values(mine, *spec.key_columns, "value") == values(single, *spec.key_columns, spec.value_column())
        assert {r.value_name for r in mine.collect()} == {spec.value_column()}


def test_pack_of_one_municipality_and_of_all(facts, vocab):
    builtin = [s for s in SPECS if s.builtin]
    one = report_pack(facts, builtin, vocab, "Vik")
    everyone = report_pack_all_municipalities(facts, builtin, vocab)
    mine = everyone.where("municipality_name = 'Vik'")
    assert sorted(values(one, "report_id", "position", "value")) == sorted(values(mine, "report_id", "position", "value"))
    assert everyone.where(F.col("municipality_name").isNull()).count() == 0
    assert everyone.select("municipality_name").distinct().count() == 4
    with pytest.raises(ValueError, match="no facts"):
        report_pack(facts, builtin, vocab, "Nesøy")
    with pytest.raises(ValueError, match="no facts"):
        report_pack(facts, builtin, vocab, "vik")
    with pytest.raises(ValueError, match="equals one of its key columns"):
        report_pack(facts, builtin, vocab, "Vik", override="year")
    with pytest.raises(ValueError, match="unknown release"):
        report_pack(facts, builtin, vocab, "Vik", release="20990101")


def test_custom_reports_format_keys_as_text_and_order_months_numerically(spark, vocab):
    rows = [fact(month=m, year=2024, sum_sox=1.0, sum_nox=2.0) for m in (10, 2, 1, 2)]
    out = custom_reports(spark.createDataFrame(rows, FACT_SCHEMA), SPECS, vocab).orderBy("report_id", "position")
    assert values(out, "report_id", "key_values", "value_name", "value", "position") == [
        ("nox_fylke", ["Fylke A", "2024"], "nox_tonn", 8.0, 1),
        ("sox_maned", ["2024", "1"], "sum_sox", 1.0, 1),
        ("sox_maned", ["2024", "2"], "sum_sox", 2.0, 2),
        ("sox_maned", ["2024", "10"], "sum_sox", 1.0, 3),
    ]


def test_long_custom_reports_are_numbered_across_tasks(spark, vocab):
    long = ReportSpec("lang", "lang", ("year", "month", "municipality_number"), "sum_sox", None, False)
    short = ReportSpec("kort", "kort", ("year",), "sum_sox", None, False)
    labels = [None, *[f"m{i:03}" for i in range(99)]]
    rows = [fact(year=y, month=m, municipality_number=c, sum_sox=1.0) for y in (2023, 2024) for m in range(1, 13) for c in labels]
    facts = spark.createDataFrame(rows, FACT_SCHEMA).repartition(5)
    # Without merged partitions, the sorted report spans several tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = custom_reports(facts, [long, short], vocab).orderBy("report_id", "position").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [[str(y), str(m), c] for y in (2023, 2024) for m in range(1, 13) for c in labels]
    assert [(r.position, r.key_values) for r in out if r.report_id == "lang"] == list(enumerate(expected, 1))
    assert [(r.position, r.key_values, r.value) for r in out if r.report_id == "kort"] == [
        (1, ["2023"], 1200.0),
        (2, ["2024"], 1200.0),
    ]


def test_definitions_are_validated_in_order_of_reasons(spark):
    specs = spark.createDataFrame(
        [
            ("ok", "x" * 31, ["year"], "sum_kwh", None),
            ("long", "x" * 32, ["nope"], "sum_kwh", "year"),
            ("unknown", "s", ["year", "nope"], "sum_kwh", None),
            ("measure", "s", ["year"], "sum_co_total", None),
            ("clash", "s", ["year"], "sum_kwh", "year"),
            ("empty_name", "s", ["year"], "sum_kwh", ""),
        ],
        "report_id string, sheet_name string, key_columns array<string>, measure string, value_name string",
    )
    got = {r.report_id: (r.valid, r.reason) for r in validate_specs(specs).collect()}
    assert got == {
        "ok": (True, None),
        "long": (False, "sheet_name_too_long"),
        "unknown": (False, "unknown_column"),
        "measure": (False, "unknown_column"),
        "clash": (False, "value_name_clash"),
        "empty_name": (True, None),
    }
    assert ReportSpec("c", "s", ("year",), "sum_kwh", "year").problem() == "value_name_clash"


def test_requests_are_answered_independently(spark, facts, vocab):
    builtin = [s for s in SPECS if s.builtin]
    requests = spark.createDataFrame(
        [
            (1, "Vik", "20250304", None),
            (2, "Vik", "20990101", None),
            (3, "Nesøy", "20250304", None),
            (4, "Vik", "20241128", "year"),
            (5, "Nesøy (1819)", "20241128", ""),
        ],
        "request_id long, municipality string, release string, value_name string",
    )
    got = {r.request_id: (r.status, r.pack_rows) for r in requests_status(facts, builtin, vocab, requests).collect()}
    vik_rows = report_pack(facts, builtin, vocab, "Vik").count()
    nesoy_rows = report_pack(facts, builtin, vocab, "Nesøy (1819)").count()
    assert got == {
        1: ("ok", vik_rows),
        2: ("unknown_release", 0),
        3: ("no_rows", 0),
        4: ("value_name_clash", 0),
        5: ("ok", nesoy_rows),
    }


PHASES = st.sampled_from([None, "Anchor", "Maneuver", "Node (berth)", "Fishing"])
NAMES = st.sampled_from([None, "Vik", "Nesøy (1516)", "Lindvik"])
KWH = st.one_of(st.none(), st.integers(0, 1 << 20).map(lambda v: v / 1024))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(NAMES, PHASES, st.sampled_from([2023, 2024]), KWH), min_size=1, max_size=30))
def test_breakdowns_add_up_and_copies_count_twice(spark, vocab, data):
    rows = [fact(municipality_name=n, phase=p, year=y, sum_kwh=k) for n, p, y, k in data]
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    total = {tuple(r[:4]): r[4] for r in run_report(df, SPECS[0], vocab, ordered=False).collect()}
    by_phase = run_report(df, SPECS[1], vocab, ordered=False).groupBy(*TOTAL).agg(F.sum("sum_kwh").alias("s"))
    assert {tuple(r[:4]): r[4] for r in by_phase.collect()} == total
    doubled = run_report(df.unionAll(df), SPECS[0], vocab, ordered=False).collect()
    assert {tuple(r[:4]): r[4] for r in doubled} == {k: 2 * v for k, v in total.items()}


def test_a_function_report_runs_as_a_named_report(facts, vocab):
    from sealedger.operators.reports import FunctionReport, run_function_report

    def nox_by_county(df, *, report_id, value_name):
        return df.groupBy("county_name", "year").agg(F.coalesce(F.sum("sum_nox"), F.lit(0.0)).alias(value_name or "sum_nox"))

    report = FunctionReport("nox_fylke", "nox_fylke", nox_by_county, "nox_tonn")
    got = run_function_report(facts, report)
    expected = run_report(facts, SPECS[5], vocab, ordered=False)
    assert got.columns == expected.columns == ["county_name", "year", "nox_tonn"]
    assert sorted(got.collect()) == sorted(expected.collect())
    assert run_function_report(facts, report, override="verdi").columns[-1] == "verdi"
    with pytest.raises(ValueError, match="31"):
        run_function_report(facts, FunctionReport("x", "s" * 32, nox_by_county))
    with pytest.raises(ValueError, match="repeated"):
        run_function_report(facts, report, override="year")


def test_each_successful_request_gets_its_own_workbook(spark, facts, vocab):
    from sealedger.plans.reporting import request_workbook_rows
    from sealedger.session import fresh_path
    from sealedger.sources.workbook import export_workbooks

    builtin = [s for s in SPECS if s.builtin]
    requests = spark.createDataFrame(
        [(1, "Vik", "20250304", "verdi"), (2, "Vik", "20990101", None), (3, "Lindvik", "20241128", "")],
        "request_id long, municipality string, release string, value_name string",
    )
    pack = report_pack_all_municipalities(facts, builtin, vocab)
    status = requests_status(facts, builtin, vocab, requests, pack=pack)
    rows = request_workbook_rows(pack, requests, status)
    names = {(r.request_id, r.report_id): r.value_name for r in rows.collect()}
    assert {k[0] for k in names} == {1, 3}
    assert names[(1, "energi_sum")] == "verdi" and names[(3, "ch4_fase")] == "sum_ch4"
    manifest = export_workbooks(spark, rows, builtin, fresh_path(spark, "requests"), "request_id")
    assert {(r.request_id, r.file, r.sheets) for r in manifest.collect()} == {("1", "1.xlsx", 5), ("3", "3.xlsx", 5)}
