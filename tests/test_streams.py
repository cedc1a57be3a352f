import datetime as dt

import pytest

from sealedger.operators.checks import accepted_facts
from sealedger.operators.vocabulary import Vocabulary
from sealedger.plans.reporting import all_pack_rows, report_pack_all_municipalities
from sealedger.releases import FACT_SCHEMA
from sealedger.session import fresh_path
from sealedger.sources.delivery import Delivery
from sealedger.sources.tables import path_exists, read_description
from sealedger.streaming.report_stream import ReportTable, read_latest_reports, start_report_stream
from tests.helpers import NEW_HEADER, OLD_HEADER, STAMP, listing, multiset, row, rows, vocabulary
from tests.test_reports import SPECS

FILES = [
    (1, "inn/1.xlsx", NEW_HEADER, STAMP),
    (2, "inn/2.xlsx", OLD_HEADER, STAMP + dt.timedelta(hours=1)),
    (3, "inn/3.xlsx", NEW_HEADER, STAMP + dt.timedelta(hours=2)),
    (4, "inn/4.xlsx", NEW_HEADER, STAMP + dt.timedelta(hours=3)),
]
# File 4 is a late correction for an early month; file 3 fails a check.
DATA = [
    row(1, 2, sum_kwh=1.0),
    row(1, 3, municipality_name="Nesøy (1516)", sum_kwh=2.0),
    row(2, 2, sum_kwh=4.0),
    row(3, 2, county_name="Fylke C"),
    row(4, 2, year=2022, year_month="2022-01", sum_kwh=8.0),
]


def test_an_update_rewrites_only_the_municipalities_it_changes(spark):
    vocab = Vocabulary(vocabulary(spark))
    builtin = [s for s in SPECS if s.builtin]
    landing, reports, checkpoint = (fresh_path(spark, name) for name in ("facts", "reports", "ckpt"))
    files = listing(spark, [(1, "inn/1.xlsx", NEW_HEADER)])
    nesoy = dict(municipality_name="Nesøy (1516)")
    arrivals = [
        [row(1, 2, sum_kwh=1.0), row(1, 3, sum_kwh=2.0, vessel_type=None, **nesoy)],
        [row(1, 2, sum_kwh=4.0, vessel_type=None, **nesoy), row(1, 3, sum_kwh=8.0, year=2022, year_month="2022-01", **nesoy)],
        [row(1, 2, sum_kwh=None, sum_fuel=None, vessel_type="Offshore", **nesoy)],
    ]
    for i, arrival in enumerate(arrivals):
        facts = accepted_facts(Delivery(files, rows(spark, arrival)), vocab)
        facts.coalesce(1).write.parquet(f"{landing}/arrival-{i}")

    def run():
        stream = spark.readStream.schema(FACT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/arrival-*")
        start_report_stream(stream, builtin, vocab, reports, checkpoint, trigger={"availableNow": True}).awaitTermination()

    run()
    run()  # a restart with nothing new changes nothing
    versions = [read_description(spark, reports, n) for n in (1, 2, 3)]
    assert read_description(spark, reports) == versions[-1]
    first, second, third = (set(v.parts) for v in versions)
    assert [len(v) for v in (first, second, third)] == [2, 2, 2]
    assert len(first & second) == len(second & third) == len(first & second & third) == 1
    # The version before the last can still be read; what only older ones used is gone.
    there = lambda folders: [path_exists(spark, f"{reports}/{f}") for f in folders]
    assert all(there(second | third)) and not any(there(first - second))
    facts = spark.read.schema(FACT_SCHEMA).parquet(f"{landing}/arrival-*")
    assert multiset(read_latest_reports(spark, reports)) == multiset(report_pack_all_municipalities(facts, builtin, vocab))


def test_a_replayed_batch_adds_nothing_and_a_missing_one_is_refused(spark):
    vocab = Vocabulary(vocabulary(spark))
    builtin = [s for s in SPECS if s.builtin]
    files = listing(spark, [(1, "inn/1.xlsx", NEW_HEADER)])
    changed = all_pack_rows(accepted_facts(Delivery(files, rows(spark, [row(1, 2)])), vocab), builtin, vocab)
    table = ReportTable(spark, fresh_path(spark, "reports"), builtin, vocab)
    table.update(changed, 0)
    table.update(changed, 0)
    assert read_description(spark, table.root).number == 1
    table.update(changed.limit(0), 1)
    assert read_latest_reports(spark, table.root).count() == changed.count()
    with pytest.raises(ValueError, match="lacks the updates 2 to 3"):
        table.update(changed, 4)
    with pytest.raises(FileExistsError):
        start_report_stream(changed, builtin, vocab, table.root, fresh_path(spark, "ckpt"))
