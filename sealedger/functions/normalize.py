"""Column expressions that check and normalise decoded worksheet rows.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and is pushed through the optimizer like any other projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A municipality label is ``NAME`` or ``NAME (NNNN)``: a name without '(' and an
# optional space, parenthesised four ASCII digits ending the label.  ``\z`` is the
# true end of the text (Java's ``$`` would also accept a final newline).
LABEL_PATTERN = r"^([^(]*)(?: \(([0-9]{4})\))?\z"

# The last two characters of ``year_month`` must read as an integer.
MONTH_PATTERN = r"^[+-]?[0-9]+\z"

SHORT_MIN, SHORT_MAX = -32768, 32767

# Names shared by two municipalities that are kept apart by their number.
DEFAULT_HOMONYMS = ("Nesøy",)


def month_text(year_month: Column) -> Column:
    """The last two characters of ``year_month``."""
    return F.substring(year_month, -2, 2)


def month_ok(year_month: Column) -> Column:
    """True when ``year_month`` is null or ends in an integer."""
    return year_month.isNull() | month_text(year_month).rlike(MONTH_PATTERN)


def month_of(year_month: Column) -> Column:
    """The month number: the integer of the last two characters, as TINYINT.

    No range check and no comparison with the year: ``2024-13`` gives 13 and
    ``2023-1`` gives -1.  Text that is not an integer gives null; callers leave
    such rows out with :func:`month_ok`.
    """
    text = month_text(year_month)
    return F.when(text.rlike(MONTH_PATTERN), text.cast("int")).cast("tinyint")


def year_ok(year: Column) -> Column:
    """True when ``year`` is null or fits a SMALLINT."""
    return year.isNull() | year.between(SHORT_MIN, SHORT_MAX)


def year_of(year: Column) -> Column:
    """``year`` as SMALLINT; callers make sure it fits."""
    return F.when(year.between(SHORT_MIN, SHORT_MAX), year).cast("smallint")


def label_matches(label: Column) -> Column:
    return label.rlike(LABEL_PATTERN)


def label_name(label: Column) -> Column:
    """The name part of a municipality label, null when the label does not match."""
    return F.when(label_matches(label), F.regexp_extract(label, LABEL_PATTERN, 1))


def label_number(label: Column) -> Column:
    """The four-digit number of a label as text, null when absent or unmatched."""
    return F.when(
        label_matches(label), F.nullif(F.regexp_extract(label, LABEL_PATTERN, 2), F.lit(""))
    )


def resolve_homonym(name: Column, number: Column, homonyms: Iterable[str] = DEFAULT_HOMONYMS) -> Column:
    """Append `` (NNNN)`` to names listed as homonyms; other names are unchanged.

    A listed name without a number resolves to null.  Matching is exact.
    """
    homonyms = list(homonyms)
    if not homonyms:
        return name
    return F.when(
        name.isin(homonyms), F.concat(name, F.lit(" ("), number, F.lit(")"))
    ).otherwise(name)


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def in_values(column: str, values: Iterable[str]) -> Column:
    """``column IN (values)`` built as one SQL expression (a hash-set test once
    the list is long), instead of one literal object per value."""
    values = sorted(set(values))
    if not values:
        return F.lit(False)
    return F.expr(f"{sql_name(column)} IN ({', '.join(sql_string(v) for v in values)})")


def allowed(column: str, values: Iterable[str]) -> Column:
    """True when ``column`` is null or one of ``values`` (exact code points)."""
    return F.col(column).isNull() | in_values(column, values)


def row_ok(allowed_values: Mapping[str, Iterable[str]]) -> Column:
    """True when a decoded row passes the checks of a release: the year fits a
    SMALLINT, the month reads as an integer and every categorical column is null
    or in its closed vocabulary (``allowed_values`` maps column to values)."""
    cond = year_ok(F.col("year")) & month_ok(F.col("year_month"))
    for column, values in allowed_values.items():
        cond = cond & allowed(column, values)
    return cond
