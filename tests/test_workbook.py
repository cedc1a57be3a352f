import io
import zipfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from sealedger.operators.reports import ReportSpec
from sealedger.session import fresh_path
from sealedger.sources.workbook import column_letter, export_report_sheets, export_workbooks, write_workbook

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def read_workbook(data: bytes) -> dict[str, list[list]]:
    """A minimal independent reader: sheet name -> rows of cell values."""
    z = zipfile.ZipFile(io.BytesIO(data))
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    out = {}
    for sheet in book.find("m:sheets", NS):
        root = ET.fromstring(z.read("xl/" + targets[sheet.get(REL)]))
        table = []
        for r in root.find("m:sheetData", NS):
            cells = {}
            for c in r:
                col = "".join(ch for ch in c.get("r") if ch.isalpha())
                if c.get("t") == "inlineStr":
                    cells[col] = c.find("m:is/m:t", NS).text or ""
                else:
                    cells[col] = float(c.find("m:v", NS).text)
            width = max((sum((ord(ch) - 64) * 26**i for i, ch in enumerate(reversed(k))) for k in cells), default=0)
            table.append([cells.get(column_letter(i)) for i in range(width)])
        out[sheet.get("name")] = table
    return out


def test_column_letters():
    assert [column_letter(i) for i in (0, 25, 26, 27, 701, 702)] == ["A", "Z", "AA", "AB", "ZZ", "AAA"]


def test_rendered_workbook_reads_back_with_sheet_order_and_cells():
    out = io.BytesIO()
    sheets = [
        ("first", ["name", "value"], [["Skjærvik & <Co>", 1.5], [None, 2.0]]),
        ("x" * 31, ["year"], [[2024]]),
    ]
    assert write_workbook(out, iter(sheets)) == (2, 3)
    book = read_workbook(out.getvalue())
    assert list(book) == ["first", "x" * 31]
    assert book["first"] == [["name", "value"], ["Skjærvik & <Co>", 1.5], [None, 2.0]]
    assert book["x" * 31] == [["year"], [2024.0]]
    with pytest.raises(ValueError, match="31"):
        write_workbook(io.BytesIO(), [("y" * 32, ["a"], [])])


def test_export_writes_one_workbook_per_municipality_and_refuses_existing(spark):
    specs = [
        ReportSpec("a", "sheet_a", ("municipality_name", "year"), "sum_kwh", None, True),
        ReportSpec("b", "sheet_b", ("municipality_name",), "sum_fuel", None, True),
    ]
    rows = spark.createDataFrame(
        [
            ("a", 2, "Vik", 2024, "sum_kwh", 3.0),
            ("a", 1, "Vik", 2023, "sum_kwh", 1.0),
            ("b", 1, "Vik", None, "sum_fuel", 0.0),
            ("a", 1, "Nesøy (1516)", 2024, "sum_kwh", 7.0),
            ("b", 1, "Nesøy (1516)", None, "sum_fuel", 2.5),
        ],
        "report_id string, position int, municipality_name string, year smallint, value_name string, value double",
    )
    target = fresh_path(spark, "books")
    manifest = export_workbooks(spark, rows, specs, target)
    files = {r.municipality_name: r.file for r in manifest.collect()}
    assert files == {"Vik": "Vik.xlsx", "Nesøy (1516)": "Nesøy (1516).xlsx"}
    local = target.removeprefix("file:")
    with open(f"{local}/Vik.xlsx", "rb") as fh:
        book = read_workbook(fh.read())
    assert list(book) == ["sheet_a", "sheet_b"]
    assert book["sheet_a"] == [["municipality_name", "year", "sum_kwh"], ["Vik", 2023.0, 1.0], ["Vik", 2024.0, 3.0]]
    with pytest.raises(FileExistsError):
        export_workbooks(spark, rows, specs, target)
    with pytest.raises(ValueError, match="31"):
        export_workbooks(spark, rows, [ReportSpec("a", "z" * 32, ("year",), "sum_kwh")], fresh_path(spark, "b2"))


def test_sheets_without_rows_keep_their_place_and_null_keys_are_empty_cells(spark):
    specs = [ReportSpec(i, f"sheet_{i}", ("municipality_name", "year"), "sum_kwh") for i in "abcd"]
    rows = spark.createDataFrame(
        [("b", 1, "Vik", None, "kwh", 3.0), ("b", 2, "Vik", 2024, "kwh", None), ("z", 1, "Vik", 2024, "kwh", 5.0)],
        "report_id string, position int, municipality_name string, year smallint, value_name string, value double",
    )
    target = fresh_path(spark, "books")
    assert [tuple(r) for r in export_workbooks(spark, rows, specs, target).collect()] == [("Vik", "Vik.xlsx", 4, 2)]
    with open(f"{target.removeprefix('file:')}/Vik.xlsx", "rb") as fh:
        book = read_workbook(fh.read())
    blank = [["municipality_name", "year", "sum_kwh"]]
    filled = [["municipality_name", "year", "kwh"], ["Vik", None, 3.0], ["Vik", 2024.0]]
    assert list(book.items()) == [("sheet_a", blank), ("sheet_b", filled), ("sheet_c", blank), ("sheet_d", blank)]


def test_a_long_sheet_is_written_in_order_from_many_batches(spark):
    n = 60_000
    rows = spark.range(n).select(
        F.lit("a").alias("report_id"),
        (n - F.col("id")).cast("int").alias("position"),
        F.array((n - F.col("id")).cast("string")).alias("key_values"),
        F.lit("kwh").alias("value_name"),
        F.col("id").cast("double").alias("value"),
    )
    target = fresh_path(spark, "long")
    written = export_report_sheets(spark, rows, [ReportSpec("a", "sheet_a", ("year",), "sum_kwh")], target, 50_000)
    assert sorted((r.file, r.rows) for r in written.collect()) == [("a-1.xlsx", 50_000), ("a-2.xlsx", 10_000)]
    with open(f"{target.removeprefix('file:')}/a-1.xlsx", "rb") as fh:
        table = read_workbook(fh.read())["sheet_a"]
    assert table == [["year", "kwh"]] + [[float(i), float(n - i)] for i in range(1, 50_001)]
