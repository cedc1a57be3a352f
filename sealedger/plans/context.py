"""The input tables of a delivery, read from one folder of Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.checks import accepted_facts
from ..operators.reports import ReportSpec, load_specs
from ..operators.vocabulary import Vocabulary
from ..session import read_table
from ..sources.delivery import Delivery


class Inputs:
    """Lazily read input tables: ``workbook_files``, ``report_rows``,
    ``vocabulary``, ``report_specs`` and ``report_requests``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def delivery(self) -> Delivery:
        return Delivery(self.table("workbook_files"), self.table("report_rows"))

    @cached_property
    def vocab(self) -> Vocabulary:
        return Vocabulary(self.table("vocabulary"))

    @cached_property
    def specs(self) -> list[ReportSpec]:
        return load_specs(self.table("report_specs"))

    def facts(self, municipality: str | None = None, columns=None) -> DataFrame:
        """The fact table of the delivery: every accepted workbook, each read
        under the release its header matches (only ``columns`` when given)."""
        return accepted_facts(self.delivery, self.vocab, None, municipality=municipality, columns=columns)

    def has_facts(self, municipality: str) -> bool:
        """Whether the municipality has any fact; repeated rows are not removed first, so
        the search stops at the first row."""
        rows = accepted_facts(
            self.delivery, self.vocab, None, municipality=municipality, columns=["municipality_name"], repeats=True
        )
        return not rows.isEmpty()


_TABLES = ("workbook_files", "report_rows", "vocabulary", "report_specs", "report_requests")
_OPEN: dict[tuple, Inputs] = {}


def _stamp(spark: SparkSession, tables_dir: str) -> tuple:
    """Modification time and size of every input table, to notice a changed table."""
    from ..sources.tables import path_status

    return tuple(path_status(spark, f"{tables_dir.rstrip('/')}/{name}.parquet") for name in _TABLES)


def open_inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    """The inputs of a table folder, shared by the jobs of one application.

    The configuration read to the driver (vocabularies, report definitions, file
    count) and the expressions built from it are reused while no input table
    changes; a changed table gives a fresh read.
    """
    key = (spark.sparkContext.applicationId, id(spark), tables_dir, _stamp(spark, tables_dir))
    found = _OPEN.get(key)
    if found is None:
        for old in [k for k in _OPEN if k[:3] == key[:3]]:
            del _OPEN[old]
        found = _OPEN[key] = Inputs(spark, tables_dir)
    return found
