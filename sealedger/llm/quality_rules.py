"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in Spark expression over the text, so the filter runs where
the documents are read, without a shuffle or Python.  A text passes when each ratio
lies between the bounds of its rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import let, own_name, with_outputs, words

# Frequent function words of these languages; texts in others are not judged by them.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in a is it was that for on with as be by are this or from an at not "
    "der die das und ein eine zu den von mit im ist nicht sich dem auf für als auch es "
    "le la les de des du et un une en est que qui dans pour pas sur par au avec ce "
    "el los las y del se con para su una por lo no al como más"
).split()
PUNCTUATION = ".,;:!?…\"'()[]{}«»‹›“”„‘’‚¿¡–—-/"

WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A measure and the range in which it passes; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("n_words", low=10),
    Rule("repeated_words_ratio", high=0.2),
    Rule("mean_word_length", low=1.5, high=25),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_words_ratio", low=0.03),
    Rule("duplicate_lines_ratio", high=0.5),
)


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of five that occurs twice or more in the text.

    Windows are compared by 64-bit hashes.  Texts in which all windows differ stop at
    the count of distinct hashes; in the others, sorting (hash, position) pairs brings
    equal windows together, and the covered stretches are measured between their
    sorted start positions.
    """
    windows = lambda hashed: F.when(
        F.size(hashed) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(hashed) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def starts(pairs: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(pairs, k)["h"] == x["h"], F.lit(False))
        return F.array_sort(
            F.transform(
                F.filter(pairs, lambda x, k: same(x, k + 1) | (F.when(k > 0, same(x, k - 1)).otherwise(False))),
                lambda x: x["i"],
            )
        )

    def covered(at: Column) -> Column:
        steps = F.zip_with(
            at, F.slice(at, 2, F.greatest(F.size(at), F.lit(1))),
            lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)),
        )
        return F.aggregate(steps, F.lit(0), lambda n, x: n + x)

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(let(pairs, starts), covered)
        )

    return let(let(F.transform(tokens, lambda w: F.xxhash64(w)), windows), count)


def _measures(text: Column) -> Column:
    """All counts and ratios of a text as one struct.

    Each part is computed once and passed on by ``let``: a filter on the verdict is moved
    down to the scan, where Spark would otherwise repeat shared parts for every use.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")

    def counts(w: Column) -> dict[str, Column]:
        return {
            "n_words": F.size(w),
            "word_chars": F.char_length(F.array_join(w, "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_repeat_words": _repeated_words(w),
            "n_stop_words": F.size(F.filter(w, lambda x: F.btrim(F.lower(x), F.lit(PUNCTUATION)).isin(STOP_WORDS))),
        }

    def line_counts(x: Column) -> dict[str, Column]:
        return {"n_lines": F.size(x), "n_dup_lines": F.size(x) - F.size(F.array_distinct(x))}

    def packed(columns: dict[str, Column]) -> Column:
        return F.struct(*[c.cast("long").alias(name) for name, c in columns.items()])

    def ratios(both: Column) -> Column:
        w, x = both["words"], both["lines"]
        per_word = lambda name: w[name] / F.greatest(w["n_words"], F.lit(1))
        return F.struct(
            *[w[name].alias(name) for name in ("n_words", "word_chars", "n_symbols")],
            *[x[name].alias(name) for name in ("n_lines", "n_dup_lines")],
            *[w[name].alias(name) for name in ("n_repeat_words", "n_stop_words")],
            per_word("n_repeat_words").alias("repeated_words_ratio"),
            per_word("word_chars").alias("mean_word_length"),
            per_word("n_symbols").alias("symbols_per_word"),
            per_word("n_stop_words").alias("stop_words_ratio"),
            (x["n_dup_lines"] / F.greatest(x["n_lines"], F.lit(1))).alias("duplicate_lines_ratio"),
        )

    return let(
        F.struct(
            let(words(text), lambda w: packed(counts(w))).alias("words"),
            let(lines, lambda x: packed(line_counts(x))).alias("lines"),
        ),
        ratios,
    )


MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words",
    "repeated_words_ratio", "mean_word_length", "symbols_per_word", "stop_words_ratio", "duplicate_lines_ratio",
)


def failed_rules(measured: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that the measures of a text break, as one expression."""

    def broken(found: Column, rule: Rule) -> Column:
        low = F.lit(False) if rule.low is None else found[rule.measure] < rule.low
        high = F.lit(False) if rule.high is None else found[rule.measure] > rule.high
        return F.when(low | high, F.lit(rule.measure))

    return let(measured, lambda found: F.array_compact(F.array(*[broken(found, r) for r in rules])))


def apply_rules(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", language: str = "lang"
) -> DataFrame:
    """Measure each text and name the rules that it breaks in ``failed_rules``.

    The stop-word rule only judges rows whose ``language`` is one that the stop words are
    from; without that column, or for a null in it, the other rules decide.

    A null or empty text has no words and fails the length rule.  Repeated rows are
    judged alike; input columns named like a result column are replaced.
    """
    own = own_name(docs, "_measured")
    measured = docs.withColumn(own, _measures(F.col(text)))
    outputs = {name: F.col(own)[name] for name in MEASURES}
    broken = failed_rules(F.col(own), rules)
    if language in docs.columns:
        known = F.coalesce(F.col(language).isin(*STOP_WORD_LANGUAGES), F.lit(False))
        broken = F.filter(broken, lambda rule: known | (rule != "stop_words_ratio"))
    else:
        broken = F.array_remove(broken, "stop_words_ratio")
    return with_outputs(measured, outputs | {"failed_rules": broken}).drop(own)
