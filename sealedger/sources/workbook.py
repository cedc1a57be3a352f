"""Workbook export: one XLSX file per group of report rows, rendered and written
by the executors.

Rendering uses only ``zipfile`` and XML text; cells are inline strings or
numbers.  Spark sorts the rows of each workbook, spilling to disk where it must, and
tasks write them as they arrive, so that a full sheet needs no more memory than a short
one.  Files are written through Arrow's filesystem layer to a staging folder and
published with one rename after the job.
"""

from __future__ import annotations

import sys
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reports import SHEET_NAME_LIMIT, ReportSpec
from .tables import discard, publish, refuse_existing, staging_path, stored

# A worksheet has 1,048,576 rows; the first holds the header.
SHEET_ROWS = 1_048_575

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
_CT = "http://schemas.openxmlformats.org/package/2006/content-types"
_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'


def column_letter(index: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and value != value):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    text = escape(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _row(number: int, values: Iterable) -> bytes:
    cells = "".join(_cell(f"{column_letter(c)}{number}", v) for c, v in enumerate(values))
    return f'<row r="{number}">{cells}</row>'.encode()


def write_workbook(out: BinaryIO, sheets: Iterable[tuple[str, Sequence[str], Iterable[Sequence]]]) -> tuple[int, int]:
    """Write an XLSX file with one worksheet per ``(name, header, rows)``, in order, and return
    its numbers of sheets and data rows.  Sheets and rows are taken one at a time, and ``out``
    need not be seekable."""
    names: list[str] = []
    total = 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, header, rows in sheets:
            if len(name) > SHEET_NAME_LIMIT:
                raise ValueError(f"sheet name longer than {SHEET_NAME_LIMIT} characters: {name!r}")
            names.append(name)
            with z.open(f"xl/worksheets/sheet{len(names)}.xml", "w") as part:
                part.write(f'{_XML}<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
                part.write(_row(1, header))
                for number, values in enumerate(rows, start=2):
                    part.write(_row(number, values))
                    total += 1
                part.write(b"</sheetData></worksheet>")
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(1, len(names) + 1)
        )
        z.writestr(
            "[Content_Types].xml",
            f'{_XML}<Types xmlns="{_CT}">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            f"{overrides}</Types>",
        )
        z.writestr(
            "_rels/.rels",
            f'{_XML}<Relationships xmlns="{_PKG}"><Relationship Id="rId1" '
            f'Type="{_REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        entries = "".join(
            f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
            for i, name in enumerate(names, start=1)
        )
        z.writestr(
            "xl/workbook.xml",
            f'{_XML}<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>{entries}</sheets></workbook>',
        )
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(names) + 1)
        )
        z.writestr("xl/_rels/workbook.xml.rels", f'{_XML}<Relationships xmlns="{_PKG}">{rels}</Relationships>')
    return len(names), total


# The rendering runs on executors; sending this module's code with the task lets
# it run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def arrow_uri(path: str) -> str:
    """The path under the scheme by which Arrow knows the storage."""
    scheme, mark, rest = path.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else path


@contextmanager
def _new_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """A file that appears under its name once it is complete."""
    from pyarrow import fs as pafs

    filesystem, base = pafs.FileSystem.from_uri(arrow_uri(folder))
    temp = f"{base}/.{uuid.uuid4().hex}.tmp"
    try:
        with filesystem.open_output_stream(temp, buffer_size=1 << 20) as out:
            yield out
    except BaseException:
        filesystem.delete_file(temp)
        raise
    filesystem.move(temp, f"{base}/{name}")


def workbook_file_name(key: str) -> str:
    """File name of a group's workbook: the key with path separators (and ``%``)
    percent-encoded, so that different keys have different names."""
    return key.replace("%", "%25").replace("/", "%2F").replace("\\", "%5C") + ".xlsx"


def export_workbooks(
    spark: SparkSession,
    rows: DataFrame,
    specs: Sequence[ReportSpec],
    target_dir: str,
    group_column: str = "municipality_name",
    empty_sheets: bool = True,
) -> DataFrame:
    """Write one workbook per value of ``group_column`` with one sheet per report,
    in ``specs`` order, each sorted by ``position``.

    ``rows`` is a long report table: report_id, position, value_name, value and
    either the key columns or ``key_values`` (the keys as text, in key order).
    Refuses an existing target folder; the folder appears only when every
    workbook was written.  Reports without rows in a group get an empty sheet, or none
    without ``empty_sheets``; rows of reports outside ``specs`` are left out.  Returns the
    written files as a DataFrame (group key, file, sheets, rows).
    """
    refuse_existing(spark, target_dir)
    staged = staging_path(target_dir)
    plan = [(s.report_id, s.sheet_name, list(s.key_columns), s.value_column()) for s in specs]
    for _, sheet, _, _ in plan:
        if len(sheet) > SHEET_NAME_LIMIT:
            raise ValueError(f"sheet name longer than {SHEET_NAME_LIMIT} characters: {sheet!r}")
    from pyarrow import fs as pafs

    filesystem, base = pafs.FileSystem.from_uri(arrow_uri(staged))
    filesystem.create_dir(base, recursive=True)

    def sheets_of(book: Iterator[tuple]) -> Iterator[tuple[str, list[str], Iterable[list]]]:
        done = 0
        for number, part in groupby(book, itemgetter(1)):
            if empty_sheets:
                yield from map(blank, plan[done : number - 1])
            _, sheet, keys, _ = plan[number - 1]
            first = next(part)
            yield sheet, [*keys, first[2]], (cells(keys, row) for row in chain([first], part))
            done = number
        if empty_sheets:
            yield from map(blank, plan[done:])

    def blank(report: tuple) -> tuple[str, list[str], list]:
        _, sheet, keys, value_name = report
        return sheet, [*keys, value_name], []

    def cells(keys: list[str], row: tuple) -> list:
        _, _, _, value, texts = row
        numbers = ("year", "month")
        return [int(v) if k in numbers and v is not None else v for k, v in zip(keys, texts)] + [value]

    def write_books(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arriving = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for key, book in groupby(arriving, itemgetter(0)):
            name = workbook_file_name(key)
            with _new_file(staged, name) as out:
                sheets, written = write_workbook(out, sheets_of(book))
            columns = [[key], [name], pa.array([sheets], pa.int32()), pa.array([written], pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [group_column, "file", "sheets", "rows"])

    number = F.array_position(F.array(*[F.lit(report_id) for report_id, _, _, _ in plan]), F.col("report_id"))
    if "key_values" in rows.columns:
        texts = F.col("key_values")
    else:
        by_report = [F.array(*[F.col(k).cast("string") for k in keys]) for _, _, keys, _ in plan]
        texts = F.coalesce(*[F.when(F.col("report_id") == p[0], keys) for p, keys in zip(plan, by_report)])
    manifest = (
        rows.select(
            F.coalesce(F.col(group_column).cast("string"), F.lit("")).alias("book"),
            number.cast("int").alias("sheet"),
            "value_name",
            F.col("value").cast("double").alias("value"),
            texts.alias("key_values"),
            "position",
        )
        .where("sheet > 0")
        .repartition("book")
        .sortWithinPartitions("book", "sheet", "position")
        .drop("position")
        .mapInArrow(write_books, f"`{group_column}` string, file string, sheets int, rows long")
    )
    try:
        manifest, _ = stored(manifest, "workbook-list")
        publish(spark, staged, target_dir)
    except BaseException:
        discard(spark, staged)
        raise
    return manifest


def export_report_sheets(
    spark: SparkSession, rows: DataFrame, specs: Sequence[ReportSpec], target_dir: str, sheet_rows: int = SHEET_ROWS
) -> DataFrame:
    """Write each report as the one sheet of its own workbook.  After every ``sheet_rows``
    rows, by position, the report continues in a further workbook."""
    part = F.floor((F.col("position") - 1) / sheet_rows) + 1
    books = rows.withColumn("book", F.concat_ws("-", "report_id", part.cast("string")))
    return export_workbooks(spark, books, specs, target_dir, "book", empty_sheets=False)
