"""URL allow and block rules as a sort-merge range join.

A rule covers a host with its subdomains and all paths that begin with its own.  With
the host's labels reversed, everything a rule covers on one host has keys that start
with the rule's key: an interval in sort order, nested in those of shorter rules.  Each
URL appears under its host and the parent domains that have rules.  One sorted sweep
carries the stack of rules open at the last rule start; those that the URL's key has
left are popped, and the topmost remaining rule is the longest that covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import own_name, stored

# A domain with more URLs than this is swept in several slices, each with all its rules.
ROWS_PER_SLICE = 50_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _reversed_host(labels: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), ","), F.lit(","))


def rule_starts(rules: DataFrame) -> DataFrame:
    """Per rule: its domain, the key at which it starts and the stack of rules open
    there, shortest first and itself last.  Of equal rules, a block outweighs an allow."""
    host = F.regexp_extract("rule", r"^[^/]*", 0)
    keyed = (
        rules.where(F.col("rule").isNotNull())
        .select(
            "rule", "verdict",
            _reversed_host(F.split(F.translate(host, UPPER, LOWER), r"\.")).alias("domain"),
            F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1).alias("path"),
        )
        .groupBy("domain", "path")
        .agg(F.max(F.struct("verdict", "rule")).alias("best"))
        .select("domain", F.concat("domain", "path").alias("key"), F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    prefixes = keyed.select(
        "domain", F.col("key").alias("start"),
        F.explode(F.sequence(F.length("domain"), F.length("key"))).alias("n"),
    ).withColumn("key", F.expr("substring(start, 1, n)"))
    return (
        prefixes.join(keyed.drop("domain"), "key")
        .groupBy("domain", "start")
        .agg(F.sort_array(F.collect_list(F.struct("n", "key", "rule", "verdict"))).alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the longest ``rule`` that covers the URL (null if none) and
    its ``verdict``, or ``default`` without a rule.

    ``rules`` has the columns rule (``example.com/en/``) and verdict.  A null URL has an
    empty host and path.  Repeated rows are judged alike; input columns named like a
    result column are replaced.
    """
    host, path = host_and_path(F.col(url))
    results = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in results]
    located = pages.select(*[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path"))

    starts = rule_starts(rules)
    depth = starts.agg(F.max(F.size(F.split("domain", ",")) - 1)).first()[0] or 0
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(max(depth, 1))), lambda k: k <= F.size(labels)),
        lambda k: _reversed_host(F.slice(labels, F.size(labels) - k + 1, k)),
    )
    places = located.select("host", "path").distinct().withColumn("domain", F.explode(parents))
    domains = starts.select("domain").distinct()
    slices = (
        places.join(domains, "domain", "left_semi")
        .groupBy("domain")
        .agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_SLICE).cast("int").alias("slices"))
    )
    # One row for each domain with rules; read back, Spark knows its size and can broadcast it.
    slices = stored(slices, "url-slices")
    urls = places.join(slices, "domain").select(
        "domain", F.pmod(F.xxhash64("host", "path"), F.col("slices")).cast("int").alias("slice"),
        F.concat("domain", "path").alias("key"), F.lit(1).alias("kind"), "host", "path",
        F.lit(None).cast(starts.schema["stack"].dataType).alias("stack"),
    )
    events = starts.join(slices, "domain").select(
        "domain", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        F.col("start").alias("key"), F.lit(0).alias("kind"),
        F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "stack",
    )
    sweep = Window.partitionBy("domain", "slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    still_open = F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"]))
    covered = (
        urls.unionByName(events)
        # Without this the window would keep the partitioning by domain of the joins above.
        .repartition("domain", "slice")
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where("kind = 1")
        .select("host", "path", F.get(still_open, F.size(still_open) - 1).alias("top"))
        .where("top IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.max_by("top", F.struct(F.length("top.rule"), F.length("top.key"), F.col("top.rule"))).alias("top"))
    )
    top = own_name(located, "_top")
    return (
        located.join(covered.withColumnRenamed("top", top), ["host", "path"], "left")
        .select(
            *[F.col(f"`{c}`") for c in kept], "host", "path",
            F.col(f"{top}.rule").alias("rule"), F.coalesce(F.col(f"{top}.verdict"), F.lit(default)).alias("verdict"),
        )
    )
