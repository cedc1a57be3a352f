"""Reports that are compared between versions, defined as functions, or asked for in batches."""

import os

import pytest
from pyspark.sql import functions as F

from sealedger import jobs
from sealedger.operators.reports import FunctionReport
from sealedger.operators.vocabulary import Vocabulary
from sealedger.plans.reporting import report_pack_delta, report_pack_with_functions
from sealedger.releases import FACT_SCHEMA
from sealedger.session import fresh_path
from sealedger.sources.tables import path_exists, read_facts
from tests.helpers import multiset, vocabulary
from tests.test_reports import GOLDEN, SPECS, fact
from tests.test_workbook import read_workbook


def local(path: str) -> str:
    return path.removeprefix("file:")


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def vocab(spark):
    return Vocabulary(vocabulary(spark))


def test_changes_between_versions_mirror(spark, vocab):
    old = spark.createDataFrame(GOLDEN, FACT_SCHEMA)
    more = [fact(phase="Anchor", gt_group="Unknown", voyage_type="Berthed", sum_kwh=0.0), fact(month=4, phase=None, sum_kwh=1.0)]
    new = spark.createDataFrame(GOLDEN[1:] + more, FACT_SCHEMA)
    assert report_pack_delta(old, old.repartition(3), SPECS, vocab).isEmpty()
    forth = {(r.report_id, r.phase, r.gt_group, r.voyage_type, r.year): (r.change, r.old_value, r.new_value) for r in report_pack_delta(old, new, SPECS, vocab).collect()}
    assert forth[("energi_fase", "Anchor", None, None, 2023)] == ("added", None, 0.0)
    assert forth[("energi_fase", None, None, None, 2023)] == ("changed", 2.0, 3.0)
    assert forth[("energi_gt", None, "gt9, >=100 000", None, 2023)] == ("removed", 100.0, None)
    assert ("energi_fase", "Fishing", None, None, 2023) not in forth
    back = report_pack_delta(new, old, SPECS, vocab).collect()
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert forth == {(r.report_id, r.phase, r.gt_group, r.voyage_type, r.year): (swap[r.change], r.new_value, r.old_value) for r in back}


def test_values_beyond_numbers(spark, vocab):
    nan, inf = float("nan"), float("inf")
    make = lambda *values: spark.createDataFrame([fact(municipality_name=n, sum_kwh=v) for n, v in zip("abcde", values)], FACT_SCHEMA)
    delta = report_pack_delta(make(nan, nan, inf, 1.0, inf), make(nan, 1.0, 1.0, 1.0 + 1e-14, inf), SPECS, vocab)
    assert {r.municipality_name for r in delta.where("report_id = 'energi_sum'").collect()} == {"b", "c"}


def test_functions_join_the_standard_reports(spark, tables):
    path = fresh_path(spark, "workbook")
    pack = jobs.report_pack_with_functions(spark, tables, workbook_path=path).cache()
    custom = jobs.report_pack_with_custom(spark, tables, workbooks=False)
    hashable = lambda df: multiset(df.withColumn("key_values", F.to_json("key_values")))
    made = pack.where(F.col("report_id").isin("co2_intensity", "phase_energy_share"))
    standard = pack.join(made.select("report_id").distinct(), "report_id", "left_anti")
    assert hashable(standard) == hashable(custom.join(standard.select("report_id").distinct(), "report_id", "left_semi"))
    facts = jobs.municipality_filter(spark, tables).toPandas()
    intensity = {tuple(r.key_values): r.value for r in made.where("report_id = 'co2_intensity'").collect()}
    groups = facts.groupby(["vessel_type", "year"], dropna=False)[["sum_co2", "sum_kwh"]].sum()
    assert len(intensity) == len(groups)
    for (vessel, year), r in groups.iterrows():
        key = (None if vessel != vessel else vessel, None if year != year else str(int(year)))
        assert intensity[key] == (pytest.approx(r.sum_co2 / r.sum_kwh) if r.sum_kwh else None)
    shares = made.where("report_id = 'phase_energy_share'").groupBy(F.col("key_values")[0]).agg(F.sum("value")).collect()
    assert all(total is None or total == pytest.approx(1) for _, total in shares)
    (name,) = [f for f in os.listdir(local(path)) if f.endswith(".xlsx")]
    with open(f"{local(path)}/{name}", "rb") as f:
        book = read_workbook(f.read())
    assert list(book)[-2:] == ["CO2 per kWh", "Energy share by phase"] and len(book) == 21
    assert book["CO2 per kWh"][0] == ["vessel_type", "year", "tonnes_per_kwh"]
    assert len(book["CO2 per kWh"]) == len(intensity) + 1


def test_function_reports_that_are_refused(spark, vocab):
    facts = spark.createDataFrame(GOLDEN, FACT_SCHEMA)
    count = lambda df, report_id, value_name: df.groupBy("year").count().withColumnRenamed("count", value_name or "n")
    run = lambda name, *reports: report_pack_with_functions(facts, SPECS, vocab, name, reports)
    with pytest.raises(ValueError, match="31"):
        run("Vik", FunctionReport("n", "x" * 32, count))
    with pytest.raises(ValueError, match="repeated"):
        run("Vik", FunctionReport("n", "n", count, value_name="year"))
    with pytest.raises(ValueError, match="same sheet"):
        run("Vik", FunctionReport("n", "ENERGI_SUM", count))
    with pytest.raises(ValueError, match="no facts"):
        run("vik", FunctionReport("n", "n", count))


def test_one_workbook_for_each_successful_request(spark, tables):
    path = fresh_path(spark, "requests")
    sheets = jobs.workbook_export_for_requests(spark, tables, path).collect()
    status = {r.request_id: r for r in jobs.report_pack_for_requests(spark, tables, workbooks=False).collect()}
    good = {i for i, r in status.items() if r.status == "ok"}
    assert {f for f in os.listdir(local(path)) if f.endswith(".xlsx")} == {f"request_{i}.xlsx" for i in good}
    assert {r.request_id for r in sheets} == good and len(sheets) == 19 * len(good)
    for request in sorted(good)[:3]:
        mine = {r.sheet_name: r for r in sheets if r.request_id == request}
        assert sum(r.data_rows for r in mine.values()) == status[request].pack_rows
        with open(f"{local(path)}/request_{request}.xlsx", "rb") as f:
            book = read_workbook(f.read())
        assert set(book) == set(mine)
        for name, (header, *rows) in book.items():
            assert header == mine[name].header and len(rows) == mine[name].data_rows
            assert sum(r[-1] for r in rows) == pytest.approx(mine[name].value_total)
    with pytest.raises(FileExistsError):
        jobs.workbook_export_for_requests(spark, tables, path)


def test_ingest_and_report_refuses_before_it_stores(spark, tables):
    facts, book = fresh_path(spark, "facts"), fresh_path(spark, "workbook")
    for options, error in (
        ({"release": "20990101"}, ValueError),
        ({"value_name": "year"}, ValueError),
        ({"workbook_path": tables}, FileExistsError),
    ):
        with pytest.raises(error):
            jobs.ingest_and_report(spark, tables, **{"facts_path": facts, "workbook_path": book} | options)
        assert not path_exists(spark, facts)
    pack = jobs.ingest_and_report(spark, tables, facts_path=facts, workbook_path=book)
    assert multiset(jobs.municipality_report_from_stored_facts(spark, tables, facts)) == multiset(pack)
    with pytest.raises(FileExistsError):
        jobs.ingest_and_report(spark, tables, facts_path=facts)
    with pytest.raises(ValueError, match="no facts"):
        jobs.municipality_report_from_stored_facts(spark, tables, facts, municipality="skjærvik")
    assert read_facts(spark, facts).count() == jobs.ingest_with_quarantine(spark, tables).count()
