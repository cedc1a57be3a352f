from pyspark.sql import functions as F

from sealedger.functions.normalize import (
    label_name,
    label_number,
    month_of,
    month_ok,
    resolve_homonym,
    year_ok,
)


def test_month_is_the_integer_of_the_last_two_characters(spark):
    cases = [
        ("2024-05", 5, True),
        ("2024-13", 13, True),
        ("2023-1", -1, True),
        (" 2024-05", 5, True),
        ("2024/05", 5, True),
        ("202405", 5, True),
        ("2023-xx", None, False),
        (None, None, True),
        ("5", 5, True),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ym string")
    got = df.select("ym", month_of(F.col("ym")).alias("m"), month_ok(F.col("ym")).alias("ok")).collect()
    assert [(r.ym, r.m, r.ok) for r in got] == cases
    assert df.select(month_of(F.col("ym")).alias("m")).schema["m"].dataType.typeName() == "byte"


def test_label_split_keeps_names_exact_and_rejects_other_forms(spark):
    decomposed = "Skjärvik"
    cases = [
        ("Oslovik (0301)", "Oslovik", "0301"),
        ("Kvitøyane", "Kvitøyane", None),
        ("Evje og Hornvik (4219)", "Evje og Hornvik", "4219"),
        (f"{decomposed} (1109)", decomposed, "1109"),
        ("Skjærvik ", "Skjærvik ", None),
        ("Skjærvik (1109) ", None, None),
        ("Skjærvik (1109)\n", None, None),
        ("Skjærvik (109)", None, None),
        ("Skjærvik (1109) (merknad: made-up note)", None, None),
        ("Skjærvik (１１０９)", None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "label string")
    got = df.select("label", label_name(F.col("label")).alias("n"), label_number(F.col("label")).alias("k")).collect()
    assert [(r.label, r.n, r.k) for r in got] == cases


def test_only_listed_homonyms_get_their_number(spark):
    cases = [
        ("Nesøy", "1516", "Nesøy (1516)"),
        ("Nesøy", "1819", "Nesøy (1819)"),
        ("Nesøy", None, None),
        ("nesøy", "1516", "nesøy"),
        ("Lindvik", "3115", "Lindvik"),
        (None, None, None),
    ]
    df = spark.createDataFrame([c[:2] for c in cases], "n string, k string")
    got = df.select(resolve_homonym(F.col("n"), F.col("k")).alias("r")).collect()
    assert [r.r for r in got] == [c[2] for c in cases]
    lindvik = df.select(resolve_homonym(F.col("n"), F.col("k"), ["Lindvik"]).alias("r")).collect()
    assert lindvik[4].r == "Lindvik (3115)"


def test_year_must_fit_smallint(spark):
    df = spark.createDataFrame([(40000,), (32767,), (-32768,), (-32769,), (None,), (0,)], "y int")
    assert [r.ok for r in df.select(year_ok(F.col("y")).alias("ok")).collect()] == [False, True, True, False, True, True]
