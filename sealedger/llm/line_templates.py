"""Removal of boilerplate lines by log-template parsing.

A line goes down a tree of fixed depth: its number of tokens, then its leading
tokens, with tokens that hold a digit generalised to a placeholder.  In the leaf,
lines with at least one half of the remaining tokens in common belong to one
template, so that a name or a date may vary.  A template that recurs across
documents is boilerplate: it is kept where it occurs first and dropped elsewhere.

Copies of one document repeat all of its lines, which does not make these
boilerplate.  So a template counts once per different text that holds it, however
many documents have that text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import let, own_name, stored, words

LEADING = 3
SHORT = 9


def masked(line: Column) -> Column:
    """The line with every token that holds a digit replaced by a placeholder."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^ \t-\r]*[0-9][^ \t-\r]*", "<*>")).otherwise(line)


def template_keys(tokens: Column, min_tokens: int) -> Column:
    """Keys under which a line, given by its masked tokens, meets the others of its template.

    Lines under ``SHORT`` tokens have one key over all tokens; longer ones have two,
    over the first and the second half of what follows the leading tokens.
    """
    n = F.size(tokens)
    half = F.floor((n - LEADING) / 2).cast("int")
    path = F.xxhash64(n, F.slice(tokens, 1, LEADING))
    return (
        F.when(n < min_tokens, F.array().cast("array<bigint>"))
        .when(n < SHORT, F.array(F.xxhash64(path, tokens)))
        .otherwise(
            F.array(
                F.xxhash64(path, F.lit(1), F.slice(tokens, LEADING + 1, half)),
                F.xxhash64(path, F.lit(2), F.slice(tokens, LEADING + 1 + half, n)),
            )
        )
    )


def drop_recurring_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    min_documents: int = 3,
    min_tokens: int = 3,
) -> DataFrame:
    """Drop lines whose template recurs in ``min_documents`` or more different texts.

    Returns the input with the remaining text and ``n_dropped_lines``.  The first
    occurrence (smallest id) stays, so nothing vanishes from the corpus.  Lines of
    fewer than ``min_tokens`` tokens always stay.  A null text stays null, an empty
    one empty; repeated rows lose the same lines.
    """
    row, of, hit, gone = (own_name(docs, x) for x in ("_row", "_id", "_hit", "_dropped"))
    ids = F.col(id_col)
    # A row is known by its id and text: equal rows have equal lines.
    keyed = docs.withColumn(row, F.xxhash64(ids, F.col(text)))
    found = (
        keyed.where(F.col(text).isNotNull())
        .select(ids.alias("id"), F.col(row).alias("row"), F.xxhash64(F.col(text)).alias("content"), F.split(F.col(text), "\n").alias("lines"))
        .select("id", "row", "content", F.posexplode("lines").alias("pos", "line"))
        .select("id", "row", "content", "pos", let(words(masked(F.col("line"))), lambda t: template_keys(t, min_tokens)).alias("keys"))
        .select("id", "row", "content", "pos", F.explode("keys").alias("key"))
    )
    lines = stored(found, "lines")
    recurring = (
        lines.groupBy("key", "content")
        .agg(F.min(F.struct("id", "row", "pos")).alias("first"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("first").alias("first"))
        .where(F.col("documents") >= min_documents)
    )
    # Read back, it meets the lines in a plain join, whose hot keys Spark can split.
    recurring = stored(recurring, "recurring-lines")
    drops = (
        lines.join(recurring, "key")
        .groupBy("id", "row", "pos")
        .agg(F.min(F.struct("id", "row", "pos") != F.col("first")).alias("again"))
        .where("again")
        .groupBy("id", "row")
        .agg(F.collect_set("pos").alias("dropped"))
        .select(F.col("id").alias(of), F.col("row").alias(hit), F.col("dropped").alias(gone))
    )
    joined = keyed.join(drops, (F.col(row) == F.col(hit)) & ids.eqNullSafe(F.col(of)), "left")
    kept = F.array_join(
        F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains(gone, i)), "\n"
    )
    out = {
        text: F.when(F.col(gone).isNull(), F.col(text)).otherwise(kept),
        "n_dropped_lines": F.coalesce(F.size(gone), F.lit(0)),
    }
    same = [c for c in docs.columns if c.lower() != "n_dropped_lines"]
    return joined.select(*[out[c].alias(c) if c == text else F.col(f"`{c}`") for c in same], out["n_dropped_lines"].alias("n_dropped_lines"))
