"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_path, shuffles_removed

SPACES = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space.  None for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often (or inside
    whatever loop over array elements) the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and read it back,
    so that later steps neither repeat its work nor depend on lost executors."""
    spark = df.sparkSession
    path = fresh_path(spark, label)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def own_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def with_outputs(df: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """``df`` with the given result columns; input columns of the same name give way."""
    new = {k.lower() for k in outputs}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new]
    return df.select(*kept, *[v.alias(k) for k, v in outputs.items()])
