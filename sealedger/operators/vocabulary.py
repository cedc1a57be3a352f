"""Closed vocabularies: membership, declared order and the municipality dimension.

The vocabulary table lists, per categorical column, every allowed value with its
0-based declaration ``ordinal`` (which is also the sort order) and the release
that introduced it.  A release allows the values introduced by it or earlier.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.normalize import (
    DEFAULT_HOMONYMS,
    label_name,
    label_number,
    resolve_homonym,
    row_ok,
    sql_string,
)
from ..releases import CATEGORICAL_COLUMNS, NEW_RELEASE, RELEASES, check_release


def municipality_dimension(
    vocabulary: DataFrame,
    homonyms: Iterable[str] = DEFAULT_HOMONYMS,
    releases: Iterable[str] = RELEASES,
) -> DataFrame:
    """Ordered normalised municipality names and numbers for each release.

    Each allowed label is split into name and number and homonyms are resolved;
    a missing number becomes ``''``.  ``position`` is the 0-based order of first
    appearance among the distinct ``(name, number)`` pairs, in label ordinal order.
    """
    releases = [check_release(r) for r in releases]
    labels = (
        vocabulary.where(F.col("column_name") == "municipality_name")
        .select("value", "ordinal", "since_release")
        .distinct()
        .withColumn("release", F.explode(F.array(*[F.lit(r) for r in releases])))
        .where(F.col("since_release") <= F.col("release"))
    )
    number = label_number(F.col("value"))
    pairs = labels.select(
        "release",
        resolve_homonym(label_name(F.col("value")), number, homonyms).alias("municipality_name"),
        F.coalesce(number, F.lit("")).alias("municipality_number"),
        "ordinal",
    )
    first = pairs.groupBy("release", "municipality_name", "municipality_number").agg(
        F.min("ordinal").alias("first_ordinal")
    )
    # One window per release over a closed list of a few hundred labels.
    order = Window.partitionBy("release").orderBy("first_ordinal", "municipality_name", "municipality_number")
    return first.select(
        "release",
        "municipality_name",
        "municipality_number",
        (F.row_number().over(order) - 1).cast("int").alias("position"),
    )


class Vocabulary:
    """The closed vocabularies, read once to the driver.

    The table is a short configuration list (a few hundred values), so holding it
    on the driver lets every check compile to an in-set test that runs inside
    generated code, with no join against the fact rows.

    ``homonyms`` are the municipality names that several municipalities share.  Facts get
    their names, and reports their order, by the same list.
    """

    def __init__(self, table: DataFrame, homonyms: Iterable[str] = DEFAULT_HOMONYMS):
        self.homonyms = tuple(homonyms)
        self.table = table.select("column_name", "value", "ordinal", "since_release").distinct()
        rows = self.table.collect()
        self._rows = [(r.column_name, r.value, int(r.ordinal), r.since_release) for r in rows]
        self._municipality_order: dict[str, int] | None = None
        self._rank_maps: dict[str, Column] = {}
        self._ranks: dict[str, Column] = {}
        self._row_checks: dict[str, Column] = {}

    def allowed(self, release: str) -> dict[str, set[str]]:
        """Column -> values allowed under ``release``, for the ten categorical columns."""
        check_release(release)
        out: dict[str, set[str]] = {c: set() for c in CATEGORICAL_COLUMNS}
        for column, value, _, since in self._rows:
            if column in out and since <= release:
                out[column].add(value)
        return out

    def row_check(self, release: str) -> Column:
        """The row check of ``release`` (built once and reused)."""
        if release not in self._row_checks:
            self._row_checks[release] = row_ok(self.allowed(release))
        return self._row_checks[release]

    def ordinals(self, column: str) -> dict[str, int]:
        """Value -> declared ordinal of one column (smallest when listed twice)."""
        out: dict[str, int] = {}
        for c, value, ordinal, _ in self._rows:
            if c == column and (value not in out or ordinal < out[value]):
                out[value] = ordinal
        return out

    def municipality_order(self) -> dict[str, int]:
        """Normalised name -> first position in the dimension of the newest release."""
        if self._municipality_order is None:
            dim = municipality_dimension(self.table, self.homonyms, [NEW_RELEASE])
            rows = dim.groupBy("municipality_name").agg(F.min("position").alias("position")).collect()
            self._municipality_order = {
                r.municipality_name: int(r.position) for r in rows if r.municipality_name is not None
            }
        return self._municipality_order

    def rank(self, column: str, col: Column | None = None) -> Column:
        """Sort rank of a categorical column by declared order (null stays null).

        ``municipality_name`` ranks by the normalised dimension, other categorical
        columns by their ordinal; values outside the vocabulary rank first.
        """
        if col is None:
            if column not in self._ranks:
                self._ranks[column] = self.rank(column, F.col(column))
            return self._ranks[column]
        if column not in self._rank_maps:
            order = self.municipality_order() if column == "municipality_name" else self.ordinals(column)
            if not order:
                return col
            values = sorted(order, key=lambda v: (order[v], v))
            pairs = ", ".join(f"{sql_string(v)}, {order[v]}" for v in values)
            self._rank_maps[column] = F.expr(f"map({pairs})")
        ranks = self._rank_maps[column]
        return F.when(col.isNotNull(), F.coalesce(F.try_element_at(ranks, col), F.lit(-1)))


def vocabulary_check(rows: DataFrame, vocab: Vocabulary, releases: Iterable[str] = RELEASES) -> DataFrame:
    """Every non-null categorical value a release does not allow, with its row count.

    Values are counted first (partial aggregation keeps the shuffle to one row per
    distinct value and task), then matched against the broadcast vocabulary, whose
    size was checked when it was read.
    """
    vocabulary = vocab.table
    releases = [check_release(r) for r in releases]
    counts = (
        rows.select(*CATEGORICAL_COLUMNS)
        .unpivot([], list(CATEGORICAL_COLUMNS), "column_name", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("release", F.explode(F.array(*[F.lit(r) for r in releases])))
    )
    vocab = F.broadcast(
        vocabulary.select(
            F.col("column_name").alias("v_column"), F.col("value").alias("v_value"), "since_release"
        ).distinct()
    )
    cond = (
        (counts.column_name == vocab.v_column)
        & (counts.value == vocab.v_value)
        & (vocab.since_release <= counts.release)
    )
    return counts.join(vocab, cond, "left_anti").select("release", "column_name", "value", "rows")


def municipality_domain_check(rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Normalised municipality names and numbers outside the dimension of the
    newest release, with the number of rows giving each."""
    label = F.col("municipality_name")
    number = label_number(label)
    normalised = rows.where(label.isNotNull()).select(
        resolve_homonym(label_name(label), number, vocab.homonyms).alias("municipality_name"),
        number.alias("municipality_number"),
    )
    counts = (
        normalised.unpivot([], ["municipality_name", "municipality_number"], "column_name", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    dim = municipality_dimension(vocab.table, vocab.homonyms, [NEW_RELEASE])
    domain = (
        dim.select(F.lit("municipality_name").alias("column_name"), F.col("municipality_name").alias("value"))
        .unionByName(
            dim.where(F.col("municipality_number") != "").select(
                F.lit("municipality_number").alias("column_name"), F.col("municipality_number").alias("value")
            )
        )
        .where(F.col("value").isNotNull())
        .distinct()
    )
    # The domain is derived from the closed vocabulary: a few hundred rows.
    return counts.join(F.broadcast(domain), ["column_name", "value"], "left_anti").select(
        "column_name", "value", "rows"
    )


def numbered_values(values: DataFrame) -> DataFrame:
    """Add to distinct (column_name, value) pairs their 0-based rank ``ordinal`` in binary
    UTF-8 order within the column.

    Values are numbered within buckets of (column, first character) and each bucket is offset
    by the sizes of the buckets before it, so no column's values are ranked in a single task.
    UTF-8 byte order agrees with code-point order, so the first character decides the order
    between buckets.
    """
    values = values.withColumn("_bucket", F.substring("value", 1, 1))
    numbered = values.withColumn(
        "_n", F.row_number().over(Window.partitionBy("column_name", "_bucket").orderBy("value"))
    )
    sizes = values.groupBy("column_name", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("column_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "column_name", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    ordinal = (F.col("_offset") + F.col("_n") - 1).cast("int").alias("ordinal")
    return numbered.join(offsets, ["column_name", "_bucket"]).drop("_bucket").select("*", ordinal).drop("_n", "_offset")


def vocabulary_discovery(rows: DataFrame) -> DataFrame:
    """Sorted distinct values of every text column, to refresh the vocabularies, with their
    rank ``ordinal`` in binary UTF-8 order within the column."""
    text_columns = [f.name for f in rows.schema.fields if f.dataType.typeName() == "string"]
    values = (
        rows.select(*text_columns)
        .unpivot([], text_columns, "column_name", "value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return numbered_values(values)


def next_vocabulary(rows: DataFrame, vocab: Vocabulary, release: str) -> DataFrame:
    """The vocabulary of a next release: all current values as they are, then the values that
    the rows hold beyond them, with ordinals that continue their column's in binary order.

    ``workbooks`` counts the workbooks that hold a value.  Each workbook's distinct values are
    found first, so a value in every row of a delivery is one row per workbook in the shuffle.
    """
    current = vocab.table.groupBy("column_name", "value").agg(
        F.min("ordinal").cast("int").alias("ordinal"), F.min("since_release").alias("since_release")
    )
    columns = [c for c in CATEGORICAL_COLUMNS if vocab.ordinals(c)]
    held = (
        rows.select("file_id", *columns)
        .unpivot(["file_id"], columns, "column_name", "value")
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("workbooks"))
    )
    # The current vocabulary was read to the driver, so it is small enough to broadcast.
    known = F.broadcast(current)
    listed = current.join(held, ["column_name", "value"], "left").select(
        "column_name", "value", "ordinal", "since_release", F.coalesce("workbooks", F.lit(0)).alias("workbooks")
    )
    last = F.broadcast(current.groupBy("column_name").agg(F.max("ordinal").alias("last")))
    added = numbered_values(held.join(known, ["column_name", "value"], "left_anti")).join(last, "column_name")
    return listed.unionByName(
        added.select(
            "column_name", "value", (F.col("last") + 1 + F.col("ordinal")).alias("ordinal"),
            F.lit(release).alias("since_release"), "workbooks",
        )
    )
