"""Format-preserving pseudonyms for personal data in texts.

Each value found is permuted by a keyed Feistel network within its own format: a
card number becomes another valid card number, a date another date.  Equal values get
equal pseudonyms in every document, so links between documents survive, and without
the key nobody can tell the original.  Only built-in Spark expressions are used, and
texts without a digit or an ``@`` are passed through untouched.

The key stands in a one-row table and is read when the job runs, so it appears in no query
plan or event log.  Keep that table in storage that only the job may read.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from .text import let, own_name, with_outputs

# Session setting with the path of the key table.
KEY_TABLE = "sealedger.pseudonym.keys"

ROUNDS = 8

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}"
SECRET = r"(?<![A-Za-z0-9])(?=[a-fA-F]{0,39}[0-9])[0-9a-fA-F]{32,64}(?![A-Za-z0-9])"
ADDRESS = rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9]|[./-][0-9])"
PHONE = r"(?<![A-Za-z0-9+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])"
LOCAL = r"(?<![0-9-])[0-9]{3}-[0-9]{3}-[0-9]{4}(?![0-9]|-[0-9])"
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}|[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,7})(?![0-9])"
ANY = "|".join(f"(?:{p})" for p in (EMAIL, SECRET, ADDRESS, DATE, PHONE, SOCIAL, LOCAL, CARD))

# International dialling codes.
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}|[0-9]{1,2}(?![0-9]))"

# 400 years hold this many days; as 189 x 773 it splits into two halves.
FIRST_DAY, DAYS, LEFT, RIGHT = "1800-01-01", 146_097, 189, 773


def _noise(key: Column, kind: str, turn: Column, half: Column) -> Column:
    """128 hex digits that depend on the key and on one half of the value."""
    return F.sha2(F.concat(key, F.lit(f"|{kind}|"), turn.cast("string"), F.lit("|"), half.cast("string")), 512)


def _shifted(half: Column, noise: Column, letters: int) -> Column:
    """Each digit and letter moved within its own class by the noise; the rest stays."""

    def moved(i: Column) -> Column:
        c = F.substring(half, i, F.lit(1))
        step = F.conv(F.substring(noise, ((i - 1) % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        turned = lambda first, size: F.char(F.lit(first) + (F.ascii(c) - first + step) % size)
        return (
            F.when(c.between("0", "9"), turned(48, 10))
            .when(c.between("a", "z"), turned(97, letters))
            .when(c.between("A", "Z"), turned(65, letters))
            .otherwise(c)
        )

    return F.when(half == "", half).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), F.length(half)), moved), "")
    )


def _permuted(value: Column, key: Column, kind: str, letters: int = 26) -> Column:
    """Feistel network over the characters of ``value``, keeping each one's class."""
    cut = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(
        F.substring(value, F.lit(1), cut).alias("a"), F.substring(value, cut + 1, F.length(value)).alias("b")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda s, turn: F.struct(
            s["b"].alias("a"), _shifted(s["a"], _noise(key, kind, turn, s["b"]), letters).alias("b")
        ),
        lambda s: F.concat(s["a"], s["b"]),
    )


def _permuted_number(number: Column, key: Column, kind: str, left: int, right: int) -> Column:
    """Feistel network over the numbers below ``left * right``."""
    step = lambda turn, half: F.conv(F.substring(_noise(key, kind, turn, half), 1, 12), 16, 10).cast("long")
    start = F.struct(F.floor(number / right).cast("long").alias("a"), (number % right).cast("long").alias("b"))

    def turned(s: Column, turn: Column) -> Column:
        a = (s["a"] + step(turn * 2, s["b"])) % left
        return let(a, lambda x: F.struct(x.alias("a"), ((s["b"] + step(turn * 2 + 1, x)) % right).alias("b")))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turned, lambda s: s["a"] * right + s["b"]
    )


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; the last digit is doubled if ``doubled`` is 1."""

    def weight(i: Column) -> Column:
        d = F.substring(digits, -i - 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 1 - doubled, F.when(d > 4, d * 2 - 9).otherwise(d * 2)).otherwise(d)

    return F.aggregate(
        F.transform(F.sequence(F.lit(0), F.length(digits) - 1), weight), F.lit(0), lambda n, x: n + x
    )


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    groups = F.regexp_extract_all(shape, F.lit(r"[0-9]+|[^0-9]+"), F.lit(0))
    step = lambda s, g: F.when(
        g.rlike("^[0-9]"),
        F.struct(
            F.concat(s["out"], F.substring(digits, s["at"], F.length(g))).alias("out"),
            (s["at"] + F.length(g)).alias("at"),
        ),
    ).otherwise(F.struct(F.concat(s["out"], g).alias("out"), s["at"].alias("at")))
    return F.aggregate(groups, F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), step, lambda s: s["out"])


def _card(hit: Column, key: Column) -> Column:
    """A number with a right check digit becomes another one; others stay."""

    def renewed(digits: Column) -> Column:
        body = _permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return let(body, lambda b: F.concat(b, ((10 - _luhn_sum(b, 1) % 10) % 10).cast("string")))

    return let(
        F.regexp_replace(hit, "[ -]", ""),
        lambda d: F.when(_luhn_sum(d, 0) % 10 == 0, _refill(hit, renewed(d))).otherwise(hit),
    )


def _address(hit: Column, key: Column) -> Column:
    number = F.aggregate(
        F.split(hit, r"\."), F.lit(0).cast("long"), lambda n, x: n * 256 + x.cast("long")
    )
    return let(
        _permuted_number(number, key, "address", 65536, 65536),
        lambda n: F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)]),
    )


def _date(hit: Column, key: Column) -> Column:
    """A calendar date from 1800 to 2199 becomes another one in the same notation."""
    iso = hit.substr(5, 1) == "-"
    part = lambda a, b, n: F.when(iso, hit.substr(a, n)).otherwise(hit.substr(b, n)).cast("int")
    year, month, day = part(1, 7, 4), part(6, 4, 2), part(9, 1, 2)
    # The month is checked before a date is made of it, the day against its month.
    first = F.when(month.between(1, 12) & year.between(1800, 2199), F.make_date(year, month, F.lit(1)))
    valid = first.isNotNull() & day.between(1, F.dayofmonth(F.last_day(first)))
    number = F.datediff(first, F.to_date(F.lit(FIRST_DAY))) + day - 1
    moved = F.date_add(F.to_date(F.lit(FIRST_DAY)), _permuted_number(number, key, "date", LEFT, RIGHT).cast("int"))
    return F.when(
        valid, let(moved, lambda d: F.when(iso, F.date_format(d, "yyyy-MM-dd")).otherwise(F.date_format(d, "dd.MM.yyyy")))
    ).otherwise(hit)


def _phone(hit: Column, key: Column) -> Column:
    """The country code stays."""
    code = F.regexp_extract(hit, COUNTRY, 0)
    return F.concat(code, _permuted(F.substring(hit, F.length(code) + 1, F.length(hit)), key, "phone"))


def _email(hit: Column, key: Column) -> Column:
    """The top-level domain stays."""
    end = F.regexp_extract(hit, r"\.[A-Za-z]+$", 0)
    return F.concat(_permuted(F.substring(hit, F.lit(1), F.length(hit) - F.length(end)), key, "email"), end)


def pseudonym(hit: Column, key: Column) -> Column:
    """The pseudonym of one value; a value that fails its check is returned unchanged."""
    return (
        F.when(hit.contains("@"), _email(hit, key))
        .when(hit.rlike(f"^(?:{SECRET})$"), F.when(hit.rlike("[a-fA-F]"), _permuted(hit, key, "secret", 6)).otherwise(_permuted(hit, key, "secret")))
        .when(hit.rlike(f"^{ADDRESS}$"), _address(hit, key))
        .when(hit.rlike(f"^{DATE}$"), _date(hit, key))
        .when(hit.startswith("+"), _phone(hit, key))
        .when(hit.rlike(f"^{SOCIAL}$"), _permuted(hit, key, "social"))
        .when(hit.rlike(f"^{LOCAL}$"), _permuted(hit, key, "phone"))
        .otherwise(_card(hit, key))
    )


def store_key(spark: SparkSession, path: str, key: str | None = None) -> None:
    """Write a key table to the new folder ``path``: with the given key or a random one."""
    spark.createDataFrame([(key or secrets.token_hex(32),)], "key string").write.parquet(path)


def session_keys(spark: SparkSession) -> DataFrame:
    """The key table that the session names.  A session that names none gets a random key of
    its own: its pseudonyms are linked with each other, but with no other session's."""
    path = spark.conf.get(KEY_TABLE, None)
    if not path:
        path = fresh_path(spark, "pseudonym-keys")
        store_key(spark, path)
        spark.conf.set(KEY_TABLE, path)
    return spark.read.schema("key string").parquet(path)


def pseudonymize(docs: DataFrame, keys: DataFrame, text: str = "text") -> DataFrame:
    """Replace e-mail and network addresses, phone, social-security and card numbers,
    dates and hexadecimal secrets by pseudonyms; ``n_pseudonyms`` counts them.  ``keys`` is a
    stored table with one row and the column ``key``.

    Card numbers need a right check digit and dates must exist, else they stay as they
    are.  A null text stays null, a text without such values is returned unchanged.
    """
    value = F.col(text)
    key, hits, new = (own_name(docs, name) for name in ("_key", "_hits", "_new"))
    candidates = F.when(value.rlike("[@0-9]"), F.regexp_extract_all(value, F.lit(ANY), F.lit(0)))
    found = docs.withColumn(key, keys.select("key").scalar()).withColumn(hits, candidates)
    found = found.withColumn(new, F.when(F.size(hits) > 0, F.transform(hits, lambda h: pseudonym(h, F.col(key)))))
    rebuilt = F.array_join(
        F.flatten(
            F.zip_with(F.split(value, ANY, -1), new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))
        ),
        "",
    )
    changed = F.size(F.filter(F.zip_with(hits, new, lambda a, b: a != b), lambda x: x))
    out = {
        text: F.when(F.col(new).isNull(), value).otherwise(rebuilt),
        "n_pseudonyms": F.when(F.col(new).isNull(), 0).otherwise(changed),
    }
    return with_outputs(found, out).drop(key, hits, new)
