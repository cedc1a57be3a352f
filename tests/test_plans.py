"""The physical plans have the shape the jobs are designed for."""

import contextlib
import io
import os

import pytest

from sealedger import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root, spark):
    # Results cached by earlier jobs would replace parts of the plans under test.
    spark.catalog.clearCache()
    return os.path.join(data_root, "sf0.001")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_a_municipality_filter_reaches_the_parquet_reader(spark, tables):
    text = plan(jobs.municipality_energy(spark, tables))
    assert "StringStartsWith(municipality_name,Skjærvik ()" in text
    assert "EqualTo(municipality_name,Skjærvik)" in text


def test_a_report_reads_only_the_columns_it_needs(spark, tables):
    text = plan(jobs.energy_total(spark, tables))
    rows_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "sheet_row" in line]
    assert rows_schemas, text
    assert all("sum_fuel" not in line and "sum_co2" not in line for line in rows_schemas)
    assert "SortAggregate" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_the_pack_groups_all_reports_in_one_aggregation(spark, tables):
    text = plan(jobs.report_pack_all_municipalities(spark, tables, workbooks=False))
    nodes = [line.split(") ", 1)[1].strip() for line in text.splitlines() if line.startswith("(")]
    locations = [line for line in text.splitlines() if line.startswith("Location:")]
    assert nodes.count("Expand") == 1
    # The rows are read twice: once for the workbook verdicts, once for the facts.
    assert sum("report_rows.parquet" in line for line in locations) == 2
    # Shuffles: verdicts, removal of repeated rows, the grouping sets, the positions.
    assert nodes.count("Exchange") == 4
    assert not any(node in text for node in PYTHON_NODES)


def test_the_listing_and_verdicts_are_broadcast_not_shuffled_with_the_rows(spark, tables):
    text = plan(jobs.facts(spark, tables))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
