"""Search for secrets by regular expressions behind an inverted index of trigrams.

Each expression is turned into a Boolean query: the sets of three-letter sequences of which
any matching text must hold one set whole.  The texts' postings for these trigrams are
intersected by set, and only texts that satisfy a rule's query are searched by its
expression.  A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import join_bounded
from .text import let, own_name, stored, with_outputs

# Stands for any text, also none, between known letters.
ANY = "\0"
# More variants than this of one expression are replaced by ANY.
MOST_VARIANTS = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: an expression that Java and Python read alike, the group that holds
    the secret and its least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of keys that name themselves.
TOKEN_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + TOKEN_RULES


def _variants(parsed) -> set[str]:
    """What texts a parsed expression matches, with ANY for the parts left open."""
    found = {""}
    for code, value in parsed:
        if code is op.LITERAL:
            part = {chr(value)}
        elif code is op.IN and all(c is op.LITERAL for c, _ in value):
            part = {chr(v) for _, v in value}
        elif code is op.SUBPATTERN:
            part = _variants(value[3])
        elif code is op.BRANCH:
            part = set().union(*[_variants(branch) for branch in value[1]])
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            low, high, repeated = value
            if low:
                part = {v + ("" if low == high == 1 else ANY) for v in _variants(repeated)}
            else:
                part = {""} | _variants(repeated) if high == 1 else {ANY}
        elif code in (op.AT, op.ASSERT, op.ASSERT_NOT):
            part = {""}
        else:
            part = {ANY}
        if len(found) * len(part) > MOST_VARIANTS:
            part = {ANY}
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams: a text can only match if it holds all of some set.  No
    set at all means that the expression has no mandatory trigrams."""
    sets = set()
    for variant in _variants(_parser.parse(pattern)):
        known = variant.lower().split(ANY)
        sets.add(frozenset(part[i : i + 3] for part in known for i in range(len(part) - 2)))
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def postings(texts: DataFrame, key: str, text: str, trigrams: Sequence[str]) -> DataFrame:
    """The index: trigram and text key for each of the ``trigrams`` that a text holds."""
    folded = F.lower(F.col(text))
    held = let(folded, lambda low: F.filter(F.lit(list(trigrams)), lambda g: F.contains(low, g)))
    return texts.select(F.explode(held).alias("trigram"), key).distinct()


def candidates(index: DataFrame, key: str, rules: Sequence[SecretRule]) -> DataFrame:
    """Per text key the kinds of secret whose trigram query its postings satisfy."""
    terms = [
        (rule.kind, number, trigram, len(trigrams))
        for rule in rules
        for number, trigrams in enumerate(trigram_query(rule.pattern))
        for trigram in sorted(trigrams)
    ]
    # One row for each trigram of the rules, whatever the texts hold.
    asked = index.sparkSession.createDataFrame(terms, "kind string, number int, trigram string, size int")
    return (
        index.join(F.broadcast(asked), "trigram")
        .groupBy(key, "kind", "number")
        .agg(F.count(F.lit(1)).alias("held"), F.first("size").alias("size"))
        .where("held = size")
        .groupBy(key)
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _found(text: Column, rule: SecretRule, order: int) -> Column:
    """(start, order, kind, end) of a rule's matches, leftmost first and without overlap.

    The text between the matches gives their places, counted in code points."""
    pattern = F.lit(rule.pattern)

    def spans(between: Column) -> Column:
        hits = F.arrays_zip(
            F.transform(between, lambda b: F.char_length(b)).alias("gap"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.char_length(m)).alias("size"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda m: F.char_length(m)).alias("secret"),
        )
        # What follows the last match has no size.
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>").alias("out"))

        def step(state: Column, hit: Column) -> Column:
            at = state["at"] + hit["gap"]
            end = at + F.coalesce(hit["size"], F.lit(0))
            span = F.struct(at.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
            kept = F.when(hit["secret"] >= rule.least, F.array(span)).otherwise(F.slice(F.array(span), 1, 0))
            return F.struct(end.alias("at"), F.concat(state["out"], kept).alias("out"))

        return F.aggregate(hits, start, step, lambda state: state["out"])

    return F.when(text.rlike(rule.pattern), let(F.split(text, rule.pattern, -1), spans))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text") -> DataFrame:
    """Add ``secrets``: the (kind, start, end) of all matches of the rules, in code points, end
    exclusive, by start and then in the order of the rules.

    A rule's matches don't overlap each other; those of different rules may.  A null or empty
    text has none.  Texts are indexed by a hash of their content, so rows need no id and copies
    share their postings; input columns named like a result column are replaced.
    """
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("two rules have the same kind")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    key, kinds = own_name(docs, "_text_key"), own_name(docs, "_kinds")
    keyed = docs.withColumn(key, F.xxhash64(F.col(text)))
    trigrams = sorted({g for query in queries.values() for trigram_set in query for g in trigram_set})
    if trigrams:
        found = candidates(postings(keyed, key, text, trigrams), key, rules).withColumnRenamed("kinds", kinds)
        found = stored(found, "secret-candidates")
        keyed = join_bounded(keyed, found, key, "left", found.count())
    else:
        keyed = keyed.withColumn(kinds, F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    parts = []
    for order, rule in enumerate(rules):
        spans = _found(F.col(text), rule, order)
        if queries[rule.kind]:
            spans = F.when(F.array_contains(kinds, rule.kind), spans)
        parts.append(F.coalesce(spans, none))
    ordered = F.transform(F.array_sort(F.concat(*parts)), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return with_outputs(keyed, {"secrets": ordered}).drop(key, kinds)


def as_text(secrets: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
