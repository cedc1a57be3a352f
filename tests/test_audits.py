import pytest
from pyspark.sql import functions as F

from sealedger.operators import audits
from sealedger.operators.checks import row_ok_under
from sealedger.operators.vocabulary import (
    Vocabulary,
    municipality_dimension,
    municipality_domain_check,
    vocabulary_check,
    vocabulary_discovery,
)
from sealedger.sources.delivery import Delivery
from tests.helpers import NEW_HEADER, listing, row, rows, vocabulary


@pytest.fixture(scope="module")
def vocab(spark):
    return Vocabulary(vocabulary(spark))


def test_dimension_lists_names_in_first_appearance_order(spark, vocab):
    dim = {(r.release, r.position): (r.municipality_name, r.municipality_number) for r in municipality_dimension(vocab.table).collect()}
    assert [dim[("20241128", i)] for i in range(6)] == [
        ("Vik", "1001"),
        ("Nesøy (1516)", "1516"),
        ("Nesøy (1819)", "1819"),
        ("Lindvik", "3420"),
        ("Kvitøyane", ""),
        ("Oslovik", "0301"),
    ]
    assert dim[("20250304", 6)] == ("Lindvik", "3115")
    assert ("20241128", 6) not in dim


def test_vocabulary_check_lists_values_per_release(spark, vocab):
    data = [
        row(1, 2, phase="Fishing"),
        row(1, 3, phase="Fishing", county_name="fylke a"),
        row(1, 4, municipality_name="Vik (1001) "),
        row(1, 5, phase=None),
    ]
    got = {(r.release, r.column_name, r.value): r.rows for r in vocabulary_check(rows(spark, data), vocab).collect()}
    assert got == {
        ("20241128", "phase", "Fishing"): 2,
        ("20241128", "county_name", "fylke a"): 1,
        ("20250304", "county_name", "fylke a"): 1,
        ("20241128", "municipality_name", "Vik (1001) "): 1,
        ("20250304", "municipality_name", "Vik (1001) "): 1,
    }


def test_domain_check_reports_normalised_values_outside_the_dimension(spark, vocab):
    data = [
        row(1, 2, municipality_name="Atlantis (9999)"),
        row(1, 3, municipality_name="Vik (1001)"),
        row(1, 4, municipality_name="Nesøy"),
        row(1, 5, municipality_name="Vik (1001) "),
        row(1, 6, municipality_name="Atlantis (9999)"),
    ]
    got = {(r.column_name, r.value): r.rows for r in municipality_domain_check(rows(spark, data), vocab).collect()}
    # "Nesøy" without a number resolves to null; a trailing blank does not match the label form.
    assert got == {("municipality_name", "Atlantis"): 2, ("municipality_number", "9999"): 2}


def test_discovery_ranks_values_in_binary_order(spark):
    df = spark.createDataFrame([("b",), ("Z",), ("a",), ("Å",), ("a",), (None,), ("a ",)], "name string")
    got = [(r.value, r.ordinal) for r in vocabulary_discovery(df).orderBy("ordinal").collect()]
    assert got == [("Z", 0), ("a", 1), ("a ", 2), ("b", 3), ("Å", 4)]


def test_profile_counts_exactly_and_estimates_within_five_percent(spark):
    df = spark.range(0, 20000).select(
        (F.col("id") % 1000).alias("a"),
        F.when(F.col("id") % 3 == 0, None).otherwise((F.col("id") % 7).cast("string")).alias("b"),
        F.when(F.col("id") % 2 == 0, F.lit(-0.0)).otherwise(F.lit(0.0)).alias("c"),
    )
    got = {r.column_name: (r.non_null, r.distinct_approx) for r in audits.column_profile(df).collect()}
    assert got["a"][0] == 20000 and abs(got["a"][1] - 1000) <= 50
    assert got["b"][0] == df.where("b is not null").count() and abs(got["b"][1] - 7) <= 0.35
    assert got["c"] == (20000, 1.0)


def test_duplicate_workbooks_match_a_brute_force_comparison(spark):
    files = [(i, f"inn/{i}.xlsx", NEW_HEADER) for i in range(1, 7)]
    base = [row(0, 2, sum_kwh=1.0), row(0, 3, phase=None)]
    data = []
    for fid in (1, 3, 5):  # the same two rows, one of them repeated in file 5
        data += [(fid, *r[1:]) for r in base]
    data.append((5, *base[0][1:]))
    data += [(2, *base[0][1:])]  # a subset of the rows
    data += [(4, *row(0, 2, sum_kwh=2.0)[1:]), (4, *base[1][1:])]  # one value differs
    data += [(6, *row(0, 2, sum_kwh=1.0, phase=None)[1:]), (6, *row(0, 3, sum_kwh=1.0)[1:])]  # values moved
    delivery = Delivery(listing(spark, files), rows(spark, data))
    got = {(r.file_id, r.original_file_id) for r in audits.duplicate_workbooks(delivery).collect()}
    contents = {}
    for r in set(data):
        contents.setdefault(r[0], set()).add(r[1:])
    expected = set()
    for fid, content in contents.items():
        first = min(f for f, c in contents.items() if c == content)
        if first != fid:
            expected.add((fid, first))
    assert got == expected == {(3, 1), (5, 1)}


def test_repeated_rows_are_counted_per_file(spark):
    data = [row(1, 2), row(1, 2), row(1, 2), row(1, 3), row(1, 3), row(1, 4), row(2, 2), row(9, 2), row(9, 2)]
    delivery = Delivery(listing(spark, [(1, "a.xlsx", NEW_HEADER), (2, "b.xlsx", NEW_HEADER)]), rows(spark, data))
    got = {r.file_id: (r.path, r.repeated_rows, r.extra_copies) for r in audits.repeated_row_audit(delivery).collect()}
    assert got == {1: ("a.xlsx", 2, 3), 9: (None, 1, 1)}


def test_month_audit_flags_impossible_months_and_year_mismatches(spark, vocab):
    data = [
        row(1, 2, year=2024, year_month="2024-13"),
        row(1, 3, year=2023, year_month="2024-05"),
        row(1, 4, year=2024, year_month="2024-05"),
        row(1, 5, year=2024, year_month="2023-xx"),
        row(1, 6, year=None, year_month="2024-00"),
        row(1, 7, year=2024, year_month=None),
    ]
    scan = Delivery(listing(spark, [(1, "a.xlsx", NEW_HEADER)]), rows(spark, data)).scan(with_path=False)
    got = {r.sheet_row: (r.month, r.problem) for r in audits.month_range_audit(scan, row_ok_under(vocab, "20250304")).collect()}
    assert got == {2: (13, "month"), 3: (5, "year"), 6: (0, "month")}


def test_profile_of_the_decoded_rows_is_within_five_percent(spark, data_root):
    import os

    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "report_rows.parquet"))
    got = {r.column_name: (r.non_null, r.distinct_approx) for r in audits.column_profile(rows).collect()}
    assert set(got) == set(rows.columns)
    for name in rows.columns:
        values = [r[0] for r in rows.select(name).collect() if r[0] is not None]
        exact = len({v + 0.0 if isinstance(v, float) else v for v in values})
        assert got[name][0] == len(values)
        assert abs(got[name][1] - exact) <= 0.05 * exact, name
