import pytest

from sealedger.sources.delivery import Delivery, check_stackable, header_differences, release_detection
from tests.helpers import NEW_HEADER, OLD_HEADER, listing, row, rows


def test_only_visible_xlsx_workbooks_are_scanned(spark):
    files = [
        (1, "a/b/c/ok.xlsx", NEW_HEADER),
        (2, "a/~$ok.xlsx", []),
        (3, "a/_draft.xlsx", NEW_HEADER),
        (4, ".hidden/ok.xlsx", NEW_HEADER),
        (5, "a/_old/ok.xlsx", NEW_HEADER),
        (6, "a/ok.XLSX", NEW_HEADER),
        (7, "a/ok.csv", []),
        (8, "a/ok.xlsx.bak", NEW_HEADER),
        (9, "top.xlsx", OLD_HEADER),
        (10, "kopi_1/a/b/c/ok.xlsx", NEW_HEADER),
    ]
    got = {r.file_id: r.release for r in release_detection(listing(spark, files)).collect()}
    assert got == {1: "20250304", 9: "20241128", 10: "20250304"}


def test_header_is_compared_as_a_set_of_exact_names(spark):
    swapped = [NEW_HEADER[1], NEW_HEADER[0], *NEW_HEADER[2:]]
    files = [
        (1, "x/1.xlsx", swapped),
        (2, "x/2.xlsx", NEW_HEADER + ["year"]),
        (3, "x/3.xlsx", NEW_HEADER + ["merknad"]),
        (4, "x/4.xlsx", [h.upper() if h == "year" else h for h in NEW_HEADER]),
        (5, "x/5.xlsx", NEW_HEADER[:-1]),
    ]
    df = listing(spark, files)
    assert {r.file_id: r.release for r in release_detection(df).collect()} == {
        1: "20250304",
        2: "20250304",
        3: None,
        4: None,
        5: None,
    }
    diffs = {(r.release, r.file_id): (r.missing, r.extra) for r in header_differences(df).collect()}
    assert diffs[("20250304", 3)] == ([], ["merknad"])
    assert diffs[("20250304", 4)] == (["year"], ["YEAR"])
    assert diffs[("20250304", 5)] == (["timestamp_utc_generated"], [])
    assert diffs[("20241128", 1)] == ([], ["sum_kwh_battery", "sum_kwh_shore_power"])
    with pytest.raises(ValueError, match="do not match"):
        check_stackable(df, "20250304")
    check_stackable(listing(spark, [(1, "x/1.xlsx", swapped)]), "20250304")


def test_scan_collapses_rows_decoded_twice_but_keeps_copied_workbooks(spark):
    files = [(1, "a/one.xlsx", NEW_HEADER), (2, "kopi_1/a/one.xlsx", NEW_HEADER), (3, "_skip/one.xlsx", NEW_HEADER)]
    data = [row(1, 2), row(1, 2), row(1, 3), row(2, 2), row(2, 3), row(3, 2)]
    scan = Delivery(listing(spark, files), rows(spark, data)).scan()
    got = sorted((r.file_id, r.path, r.sheet_row) for r in scan.collect())
    assert got == [(1, "a/one.xlsx", 2), (1, "a/one.xlsx", 3), (2, "kopi_1/a/one.xlsx", 2), (2, "kopi_1/a/one.xlsx", 3)]


def test_scan_refuses_a_tree_without_workbooks(spark):
    d = Delivery(listing(spark, [(1, "a/b.csv", [])]), rows(spark, [row(1, 2)]))
    with pytest.raises(FileNotFoundError):
        d.scan()


def test_bounded_join_gives_the_same_rows_with_and_without_broadcast(spark):
    from sealedger.session import join_bounded

    big = spark.range(0, 5000).selectExpr("id % 50 AS file_id", "id AS row")
    small = spark.range(0, 60, 3).selectExpr("id AS file_id", "id * 10 AS tag")
    broadcast = join_bounded(big, small, "file_id", "inner", small_rows=20)
    shuffled = join_bounded(big, small, "file_id", "inner", small_rows=20, limit=0)
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())
    assert broadcast.count() == 1700
