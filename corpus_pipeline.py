"""Turn raw documents into packed training sequences, one stage after another.

Every stage takes (spark, docs, data_dir). All but the last return the columns of documents
for those that stay; each stage's result is written and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import decontamination, language, neardup, packing, repeats
from churnwise.llm.storage import saved
from churnwise.sources.tables import table_path


#: How close a text must be to its nearest language profile. Held-out texts of the profiles' languages,
#: also cut to a few words, score 0.35 and more; other languages and random letters mostly below 0.32.
LEAST_SCORE = 0.33


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in, and those without a letter.

    If no document has a language, there is nothing to compare with, and all with a letter stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    found = language.identify(docs.select(others, "text"), profiles)
    return found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select(
        *[F.col(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word sequences."""
    found = saved(neardup.near_duplicates(docs, shingle=5, percent=80), "groups")
    others = found.filter(F.col("id") != F.col("component_id")).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages of 50 or more words that an earlier document has; drop documents left without words."""
    found = repeats.remove_repeats(docs, size=50, part=8)
    left = found.filter((F.col("n_words") > F.col("n_removed")) | (F.col("n_words") == 0)).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item.

    Items of fewer than ten words drop nothing: clean documents hold words like "yes" too.
    """
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    spans = decontamination.shared_spans(docs, items, span=10).filter(F.col("length") >= 10)
    return docs.join(spans.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return packing.pack(docs, capacity=1024, end_id=2)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "stage")
    return docs
