import os
import shutil

import pyarrow.parquet as pq

from sealedger.plans.context import open_inputs

TABLES = ("workbook_files", "report_rows", "vocabulary", "report_specs", "report_requests")


def test_inputs_are_reused_until_a_table_changes(spark, data_root, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for t in TABLES:
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{t}.parquet"), folder / f"{t}.parquet")
    first = open_inputs(spark, str(folder))
    assert open_inputs(spark, str(folder)) is first
    before = len(first.specs)
    specs = pq.read_table(folder / "report_specs.parquet")
    pq.write_table(specs.slice(0, specs.num_rows - 1), folder / "report_specs.parquet")
    second = open_inputs(spark, str(folder))
    assert second is not first
    assert len(second.specs) == before - 1
