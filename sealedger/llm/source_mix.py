"""Mixing a corpus to target weights by entropy balancing.

Each source gets a target number of words.  Document rates between 0 and
``max_copies`` are chosen as close as possible to an even draw (in relative entropy)
while each source meets its target: the convex dual has one unknown per source, and
its solution tilts the rates exponentially with the square root of a document's size.
Newton steps over a histogram of sizes solve all sources at once.  The rates are then
rounded to whole copies so that every source stays near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import stored

PARTS = 256
OFFSETS = 64
STEPS = 12


def n_words(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def target_words(sources: DataFrame, weights: tuple[float, ...], share: float, max_copies: int) -> DataFrame:
    """Targets by source: ``share`` of all words, split by weight.

    Sources take the weights in code-point order, repeating, null last.  A target stops
    at ``max_copies`` times the source's words; what is cut goes to the others by
    weight.  ``sources`` has one row per source: source, words.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    found = sources.select("of", "words", weight.alias("weight"), (F.col("words") * max_copies).alias("most"))
    found = found.checkpoint()
    total = share * (found.agg(F.sum("words")).first()[0] or 0)
    # Words per unit of weight; it only rises, and each rise puts more sources at their limit.
    level = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * level
        cut, rest = found.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        new = (total - cut) / rest if rest else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    return found.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * level))


def _balanced(groups: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Add ``tilt`` to the sources such that their expected words meet the targets."""
    sums = groups.groupBy("of").agg(F.sum("n").alias("docs"))
    state = targets.join(sums, "of").select(
        "of", "words", "target", (F.col("words") / F.col("docs")).alias("mean"), F.lit(0.0).alias("tilt")
    )
    state = state.checkpoint()
    # Sources without words, or at their limit, have no odds; they keep their tilt.
    odds = lambda x: F.log(F.try_divide(x, 1 - x))
    wanted = F.try_divide(F.col("target"), max_copies * F.col("words"))
    inner = (F.col("words") > 0) & wanted.between(1e-9, 1 - 1e-9)
    for _ in range(STEPS):
        rate, x = _rate(max_copies), F.sqrt(F.col("size") / F.col("mean"))
        got = (
            groups.join(state.where(inner), "of")
            .groupBy("of")
            .agg(
                (F.sum(F.col("n") * F.col("size") * rate) / F.first(max_copies * F.col("words"))).alias("part"),
                (
                    F.sum(F.col("n") * F.col("size") * x * rate * (1 - rate / max_copies))
                    / F.first(max_copies * F.col("words"))
                ).alias("slope"),
            )
        )
        # The share of the limit is nearly logistic in the tilt, so steps are taken on its log odds.
        step = (odds(wanted) - odds(F.col("part"))) * F.col("part") * (1 - F.col("part")) / F.col("slope")
        state = state.join(got, "of", "left").select(
            "of", "words", "target", "mean",
            (F.col("tilt") + F.coalesce(step, F.lit(0.0))).alias("tilt"),
            F.abs(F.coalesce(F.col("part") / wanted - 1, F.lit(0.0))).alias("gap"),
        ).checkpoint()
        if (state.agg(F.max("gap")).first()[0] or 0) < 1e-4:
            break
        state = state.drop("gap")
    return state.drop("gap")


def _rate(max_copies: int) -> Column:
    """Expected copies of a document of ``size`` words."""
    full = F.col("target") >= max_copies * F.col("words") * (1 - 1e-9)
    x = F.sqrt(F.col("size") / F.greatest("mean", F.lit(1e-9)))
    return F.when(full, F.lit(float(max_copies))).otherwise(max_copies / (1 + F.exp(-F.col("tilt") * x)))


def _quotas(groups: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Whole copies for each (source, size): the running sum of the rates, sorted by
    size, is cut at whole numbers.  Of several cuts, a source uses the one whose words
    come nearest to its target."""
    along = Window.partitionBy("of").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    rated = groups.join(state, "of").select("of", "size", "n", "target", (F.col("n") * _rate(max_copies)).alias("due"))
    running = rated.withColumn("upto", F.round(F.sum("due").over(along), 6)).withColumn(
        "before", F.coalesce(F.lag("upto").over(Window.partitionBy("of").orderBy("size")), F.lit(0.0))
    )
    shift = F.col("shift") / OFFSETS
    tried = running.withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(OFFSETS - 1))))
    copies = (F.floor(F.col("upto") + shift) - F.floor(F.col("before") + shift)).cast("long")
    best = (
        tried.groupBy("of", "shift")
        .agg(F.abs(F.sum(copies * F.col("size")) - F.first("target")).alias("off"))
        .groupBy("of")
        .agg(F.min_by("shift", F.struct("off", "shift")).alias("shift"))
    )
    return running.join(best, "of").select("of", "size", "n", copies.alias("copies"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float,
    max_copies: int = 2,
    id_col: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns one row per document: id, source, ``size`` in words, ``source_size``,
    ``target`` and ``taken`` (words of its source wanted, and of the document taken) and
    ``copies``.  Null texts have no words; a null source is a source of its own.  Rows
    that share an id and a size are interchangeable.  Reruns give the same result.
    """
    part = F.pmod(F.xxhash64(F.col(id_col)), F.lit(PARTS)).cast("int")
    sized = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), n_words(F.col(text)).alias("size"), part.alias("part"), F.xxhash64(F.col(source)).alias("of")),
        "sized",
    )
    parts = stored(sized.groupBy("of", "size", "part").agg(F.count(F.lit(1)).alias("n"), F.first("source").alias("source")), "sizes")
    groups = parts.groupBy("of", "size").agg(F.sum("n").alias("n"))
    sources = parts.groupBy("of").agg(F.first("source").alias("source"), F.sum(F.col("n") * F.col("size")).alias("words"))
    state = _balanced(groups, target_words(sources, weights, share, max_copies), max_copies)
    quotas = _quotas(groups, state, max_copies)

    # A group's copies are spread over its parts, so that ranks are taken in small groups.
    along = Window.partitionBy("of", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.floor(F.col("copies") * F.sum("m").over(along) / F.col("n")).cast("long")
    shares = (
        parts.select("of", "size", "part", F.col("n").alias("m"))
        .join(quotas, ["of", "size"])
        .withColumn("upto", upto)
        .withColumn("before", F.coalesce(F.lag("upto").over(Window.partitionBy("of", "size").orderBy("part")), F.lit(0)))
        .select("of", "size", "part", "m", (F.col("upto") - F.col("before")).alias("quota"))
    )
    rank = F.row_number().over(Window.partitionBy("of", "size", "part").orderBy(F.xxhash64("id", F.lit(1)), "id"))
    ranked = sized.withColumn("rank", rank)
    copies = F.floor(F.col("quota") / F.col("m")) + F.when(F.col("rank") <= F.col("quota") % F.col("m"), 1).otherwise(0)
    known = state.select("of", F.col("words").alias("source_size"), "target")
    return (
        ranked.join(shares, ["of", "size", "part"])
        .join(known, "of")
        .select(
            F.col("id").alias(id_col),
            F.col("source").alias(source),
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).cast("long").alias("taken"),
            copies.cast("int").alias("copies"),
        )
    )
