"""Corpus jobs: each operator applied to its whole table with production parameters.

Each job takes (spark, data_dir), reads the Parquet tables that it needs from data_dir and
returns a DataFrame. Held-out rows are chosen by a checksum of their id, so that a row keeps
its role whatever the rest of the table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import captures, decontamination, language, mixing, nearest, neardup, packing, quality, repeats, sharding
from churnwise.llm.language import id_remainder
from churnwise.llm.storage import saved, shared_path
from churnwise.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the captures, look each page up and read its record back."""
    pages = _read(spark, data_dir, "pages")
    folder = shared_path(spark, "archive")
    index = captures.build_index(captures.write_archives(pages, folder), folder)
    return captures.read_records(folder, captures.find_captures(index, pages, id_column="page_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of benchmark items, and in which items."""
    found = decontamination.contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), span=10)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word sequences, and the one of each to keep."""
    found = neardup.near_duplicates(_read(spark, data_dir, "documents"), shingle=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that aren't held out."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    profiles = language.learn_profiles(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 1,024 tokens."""
    return packing.pack(_read(spark, data_dir, "documents"), capacity=1024, end_id=2)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    found = sharding.assign_shards(_read(spark, data_dir, "documents"), shards=24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    table = _read(spark, data_dir, "embeddings")
    found = nearest.search(table, table.filter("vec_id % 20 = 0"), nearest=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 13-word passages that an earlier one has."""
    found = repeats.remove_repeats(_read(spark, data_dir, "documents").select("doc_id", "text"), size=13, keep_layout=False)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that aren't held out."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    labels = _read(spark, data_dir, "labels")
    model = quality.fit(docs, labels.filter(id_remainder("doc_id", 5) != 0))
    found = quality.score(docs.withColumn("held_out", held_out), model)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from the six sevenths that aren't held out."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 7) == 2, F.lit(False))
    texts = docs.filter(~held_out).select("text")
    counts = saved(mixing.word_counts(texts), "words")
    found = mixing.score(docs, mixing.learn(texts, counts), counts).withColumnRenamed("id", "doc_id")
    held = F.coalesce(id_remainder("doc_id", 7) == 2, F.lit(False))
    return found.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
