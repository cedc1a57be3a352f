import time

from pyspark.sql import functions as F

from sealedger.llm.components import connected_components
from sealedger.llm.text import stored
from sealedger.session import SHUFFLE_CLEANUP


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


def left_over(spark, before: set[str]) -> set[str]:
    """Shuffle files that are still there after a while; they are removed in the background."""
    for _ in range(50):
        if not (found := shuffle_files(spark) - before):
            break
        time.sleep(0.2)
    return found


def test_stored_results_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    setting = spark.conf.get(SHUFFLE_CLEANUP)
    sums = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("s"))
    found = stored(sums, "sums")
    assert not left_over(spark, before)
    assert found.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_components_leave_no_shuffle_files_of_their_rounds(spark):
    before = shuffle_files(spark)
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = stored(connected_components(chain), "chain")
    assert not left_over(spark, before)
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)}
