"""Corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .decontamination import find_leaks
from .line_crf import quality_scorer
from .line_templates import drop_recurring_lines
from .main_text import extract_main_text
from .pseudonyms import pseudonymize, session_keys
from .quality_rules import apply_rules
from .secret_scan import BASE_RULES, as_text, find_secrets
from .shingle_join import shingle_classes
from .source_mix import mix
from .toxicity import toxicity_scorer
from .url_rules import judge_urls

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _scored(spark: SparkSession, tables_dir: str, scorer, folds: int, held_out: int, threshold: float) -> DataFrame:
    """Score all documents with a model that never saw the labels of the held-out fold."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds == held_out
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~fold)
    score = scorer(docs, labels)
    return docs.select("doc_id", fold.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= threshold, 1).otherwise(0)
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document; a quarter of the labels is held out."""
    return _scored(spark, tables_dir, quality_scorer, folds=4, held_out=2, threshold=0.7)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of every document; a fifth of the labels is held out."""
    return _scored(spark, tables_dir, toxicity_scorer, folds=5, held_out=0, threshold=0.5)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85 % or more of their four-word shingles."""
    return shingle_classes(read_table(spark, tables_dir, "documents"), width=4, least=85)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, without menus, adverts and other furniture."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents repeat passages of benchmark items, within a few edits."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page by the longest allow or block rule."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and decide by the threshold table whether to keep it."""
    judged = apply_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules",
    )


def boilerplate_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def personal_data_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by linkable pseudonyms."""
    return pseudonymize(read_table(spark, tables_dir, "documents").select("doc_id", "text"), session_keys(spark))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources 3 : 1 : 2, taking 150 % of all words and no document over twice."""
    return mix(read_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, max_copies=2)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, with the number of each general kind and a digest
    of their spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    general = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(r.kind) for r in BASE_RULES],
        F.sha2(as_text(general), 256).alias("base_sha256"), as_text(F.col("secrets")).alias("spans"),
    )
