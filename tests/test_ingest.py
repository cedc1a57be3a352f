import datetime as dt

import pytest
from pyspark.sql import functions as F

from sealedger.operators.checks import accepted_facts, conform_types, normalize_rows, quarantine_report
from sealedger.operators.vocabulary import Vocabulary
from sealedger.releases import FACT_COLUMNS, FACT_SCHEMA
from sealedger.session import fresh_path
from sealedger.sources.delivery import Delivery
from sealedger.sources.tables import read_facts, write_parquet
from tests.helpers import NEW_HEADER, OLD_HEADER, listing, multiset, row, rows, vocabulary

FILES = [
    (1, "inn/a/one.xlsx", NEW_HEADER),
    (2, "inn/b/old.xlsx", OLD_HEADER),
    (3, "inn/c/bad.xlsx", NEW_HEADER),
    (4, "inn/d/empty.xlsx", NEW_HEADER),
    (5, "inn/e/note.xlsx", NEW_HEADER + ["merknad"]),
    (6, "inn/f/old_fishing.xlsx", OLD_HEADER),
    (7, "inn/kopi_1/a/one.xlsx", NEW_HEADER),
]
DATA = [
    row(1, 2, municipality_name="Nesøy (1516)", phase="Fishing", sum_kwh=8.0, sum_kwh_battery=2.0),
    row(1, 2, municipality_name="Nesøy (1516)", phase="Fishing", sum_kwh=8.0, sum_kwh_battery=2.0),
    row(1, 3, municipality_name="Oslovik (0301)", year_month="2024-13", sum_kwh=0.5),
    row(2, 2, municipality_name="Lindvik (3420)", sum_kwh=4.0, sum_kwh_battery=5.0),
    row(2, 3, municipality_name="Kvitøyane", year=None, year_month=None, sum_kwh=None),
    row(3, 2, county_name="fylke a"),
    row(3, 3),
    row(5, 2),
    row(6, 2, phase="Fishing"),
    row(7, 2, municipality_name="Nesøy (1516)", phase="Fishing", sum_kwh=8.0, sum_kwh_battery=2.0),
    row(7, 3, municipality_name="Oslovik (0301)", year_month="2024-13", sum_kwh=0.5),
]


@pytest.fixture(scope="module")
def delivery(spark):
    return Delivery(listing(spark, FILES), rows(spark, DATA))


@pytest.fixture(scope="module")
def vocab(spark):
    return Vocabulary(vocabulary(spark))


def test_mixed_facts_take_each_workbook_under_its_own_release(spark, delivery, vocab):
    facts = accepted_facts(delivery, vocab)
    assert facts.columns == list(FACT_COLUMNS)
    assert facts.schema == FACT_SCHEMA
    got = sorted(
        (r.municipality_name, r.municipality_number, r.month, r.sum_kwh, r.sum_kwh_battery)
        for r in facts.collect()
    )
    assert got == [
        ("Kvitøyane", None, None, None, None),
        ("Lindvik", "3420", 5, 4.0, None),
        ("Nesøy (1516)", "1516", 5, 8.0, 2.0),
        ("Nesøy (1516)", "1516", 5, 8.0, 2.0),
        ("Oslovik", "0301", 13, 0.5, 1.0),
        ("Oslovik", "0301", 13, 0.5, 1.0),
    ]


def test_verdicts_give_the_first_reason_and_bad_rows(spark, delivery, vocab):
    got = {(r.release, r.file_id): (r.reason, r.bad_rows) for r in quarantine_report(delivery, vocab).collect()}
    assert got == {
        ("20250304", 2): ("header", 0),
        ("20250304", 3): ("value", 1),
        ("20250304", 4): ("empty", 0),
        ("20250304", 5): ("header", 0),
        ("20250304", 6): ("header", 0),
        ("20241128", 1): ("header", 1),
        ("20241128", 3): ("header", 1),
        ("20241128", 4): ("header", 0),
        ("20241128", 5): ("header", 0),
        ("20241128", 6): ("value", 1),
        ("20241128", 7): ("header", 1),
    }


def test_normalize_rows_leaves_out_failing_rows_only(spark, delivery, vocab):
    kept = normalize_rows(delivery.scan(with_path=False), vocab, "20241128")
    ids = sorted((r.file_id, r.sheet_row) for r in kept.collect())
    # Fishing is unknown to the old release; the county is misspelt in (3, 2).
    assert ids == [(1, 3), (2, 2), (2, 3), (3, 3), (5, 2), (7, 3)]
    assert {r.sum_kwh_battery for r in kept.collect()} == {None}


def test_conform_types_fails_on_a_year_beyond_smallint(spark, vocab):
    d = Delivery(listing(spark, [(1, "a.xlsx", NEW_HEADER)]), rows(spark, [row(1, 2, year=40000)]))
    with pytest.raises(Exception, match="SMALLINT"):
        conform_types(d.scan(with_path=False), "20250304").collect()
    with pytest.raises(ValueError, match="unknown release"):
        conform_types(d.scan(with_path=False), "20990101")


def test_missing_table_raises(spark):
    with pytest.raises(FileNotFoundError):
        read_facts(spark, fresh_path(spark, "nothing"))


def test_parquet_round_trip_keeps_types_and_counts_rows(spark, delivery, vocab):
    facts = accepted_facts(delivery, vocab)
    target = fresh_path(spark, "sink")
    result = write_parquet(facts, target)
    back = read_facts(spark, target)
    assert back.schema == FACT_SCHEMA
    assert result.rows == 6 and result.columns == len(FACT_COLUMNS)
    assert multiset(back) == multiset(facts)


def test_split_storage_reads_one_municipality_alone(spark, delivery, vocab):
    import contextlib
    import io

    from sealedger.sources.tables import read_municipality, write_facts_by_municipality

    facts = accepted_facts(delivery, vocab)
    target = fresh_path(spark, "split")
    assert write_facts_by_municipality(facts, target).rows == 6
    assert multiset(read_facts(spark, target)) == multiset(facts)
    for name in ("Nesøy (1516)", "Oslovik", "Lindvik", "Kvitøyane"):
        one = read_municipality(spark, target, name)
        assert multiset(one) == multiset(facts.where(F.col("municipality_name") == name))
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            one.explain(mode="formatted")
        pruned = [line for line in text.getvalue().splitlines() if line.startswith("PartitionFilters")]
        assert pruned and "municipality_name" in pruned[0]


def test_conform_types_keeps_values_and_applies_release_types(spark, delivery):
    typed = conform_types(delivery.scan(with_path=False), "20241128")
    types = dict(typed.dtypes)
    assert (types["year"], types["year_month"], types["sum_kwh"], types["timestamp_utc_generated"]) == (
        "smallint",
        "string",
        "double",
        "timestamp",
    )
    got = {(r.file_id, r.sheet_row): (r.year, r.year_month, r.municipality_name, r.sum_kwh_battery) for r in typed.collect()}
    assert got[(1, 2)] == (2024, "2024-05", "Nesøy (1516)", None)
    assert got[(2, 3)] == (None, None, "Kvitøyane", None)
    assert len(got) == typed.count() == 10
