"""Connected components of a graph of 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shuffles_removed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node of its component:
    node, root.

    Each round first hangs a node's larger neighbours on its smallest one, then its
    smaller neighbours.  The number of edges never grows, so a hub costs no more than its
    edges, and the graph turns into stars after a number of rounds that grows with the
    logarithm of its size.
    """

    def hung(links: DataFrame, larger: bool) -> DataFrame:
        """``links`` has a > b; nodes see all neighbours or only the smaller ones."""
        sides = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            sides = sides.unionAll(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        joined = sides.join(least, "u")
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
        if not larger:
            moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionAll(
                least.select(F.col("u").alias("a"), F.col("m").alias("b"))
            )
        return moved.where("a <> b").distinct()

    with shuffles_removed(edges.sparkSession):
        links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
        state = None
        while True:
            new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if new == state:
                break
            state = new
            links = hung(hung(links, True), False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
