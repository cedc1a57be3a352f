import shutil

import pyarrow.parquet as pq

from sealedger import jobs
from sealedger.operators.reports import ReportSpec
from sealedger.sources.workbook import arrow_uri, export_report_sheets, workbook_file_name

from .test_context import TABLES


def total(df):
    value = "sum_kwh" if "sum_kwh" in df.columns else "pack_rows" if "pack_rows" in df.columns else "value"
    return sum(r[0] for r in df.select(value).collect())


def test_reports_follow_a_changed_table(spark, data_root, tmp_path):
    for t in TABLES:
        shutil.copyfile(f"{data_root}/sf0.001/{t}.parquet", tmp_path / f"{t}.parquet")
    runs = (
        jobs.municipality_energy,
        jobs.report_pack,
        jobs.report_pack_all_municipalities,
        jobs.report_pack_for_requests,
        jobs.report_pack_with_custom,
    )
    before = [total(job(spark, str(tmp_path))) for job in runs]
    rows = pq.read_table(tmp_path / "report_rows.parquet")
    pq.write_table(rows.slice(0, rows.num_rows // 2), tmp_path / "report_rows.parquet")
    after = [total(job(spark, str(tmp_path))) for job in runs]
    assert all(a < b for a, b in zip(after, before))
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_a_long_report_continues_in_another_workbook(spark, tmp_path):
    spec = ReportSpec("by_year", "Per year", ("year",), "sum_kwh", "kwh", False)
    rows = spark.createDataFrame(
        [("by_year", [str(2020 + i)], "kwh", float(i), i + 1) for i in range(5)],
        "report_id string, key_values array<string>, value_name string, value double, position int",
    )
    files = export_report_sheets(spark, rows, [spec], str(tmp_path / "books"), sheet_rows=2).collect()
    assert sorted((f.file, f.sheets, f.rows) for f in files) == [
        ("by_year-1.xlsx", 1, 2), ("by_year-2.xlsx", 1, 2), ("by_year-3.xlsx", 1, 1)
    ]


def test_workbook_names_and_storage_schemes():
    assert len({workbook_file_name(k) for k in ("a/b", "a\\b", "a_b", "a%2Fb")}) == 4
    assert arrow_uri("s3a://bucket/x") == "s3://bucket/x"
    assert arrow_uri("/data/x") == "/data/x"


def test_lineage_and_stored_facts(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lineage = jobs.ingest_lineage(spark, tables).collect()
    assert {r.batch for r in lineage} == {1, 2}
    assert len({r.file_id for r in lineage}) == len(lineage)
    assert sum(r.fact_rows for r in lineage) == jobs.ingest_mixed_releases(spark, tables).count()
    facts = str(jobs.fresh_path(spark, "facts"))
    jobs.facts(spark, tables).write.parquet(facts)
    stored = jobs.report_pack_from_stored_facts(spark, tables, facts)
    fresh = jobs.report_pack_all_municipalities(spark, tables, workbooks=False)
    assert stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty()
