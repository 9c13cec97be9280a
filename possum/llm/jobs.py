"""Ready-made jobs: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm import (concatenation, language_id, language_model, lexical_search, line_dedup, mixing, near_dedup, neighbours, packing,
                        quality_classifier, quality_rules, substring_dedup)
from possum.sources.tables import table_path

# A document passes as good from this probability on.
GOOD_QUALITY = 0.3


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def id_remainder(divisor: int) -> Column:
    """A stable split of documents: the CRC-32 of doc_id as text, modulo ``divisor``; a null counts as 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(1))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 35-word windows that occur twice, as a digest."""
    return substring_dedup.remove_repeated_passages(documents(spark, folder)).drop("text")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = documents(spark, folder).withColumn("held_out", id_remainder(5) == 0)
    profiles = language_id.prototypes(docs.where("NOT held_out"))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without lines that nearly repeat an earlier one, and how many went."""
    return line_dedup.remove_repeated_lines(documents(spark, folder)).select("doc_id", "text", "n_lines", "n_removed")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings to every hundredth one."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of exact and near copies that each document belongs to."""
    return near_dedup.near_duplicate_groups(documents(spark, folder))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether the learned rules keep it."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return quality_rules.judge_documents(documents(spark, folder), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document, learned from six sevenths of them."""
    scored = language_model.score_documents(documents(spark, folder), id_remainder(7) != 2)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_model(spark: SparkSession, folder: str, docs: DataFrame):
    """The classifier of ``labels.quality``, learned from four fifths of the labelled documents."""
    labels = spark.read.parquet(table_path(folder, "labels")).where(id_remainder(5) != 0)
    return quality_classifier.fit(docs, labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, and the verdict at the threshold."""
    docs = documents(spark, folder)
    scored = quality_classifier.score_quality(
        docs.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "text"), quality_model(spark, folder, docs))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    planned = mixing.plan_mix(documents(spark, folder))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack_documents(documents(spark, folder), tokenizer_path())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def cut_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies when all are joined and cut into sequences, with a checksum of the ids."""
    cut = concatenation.concatenate_and_cut(documents(spark, folder), tokenizer_path())
    return cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return lexical_search.rank_documents(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
