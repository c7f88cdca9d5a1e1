"""One entry point per training-data job: `(spark, data_dir)` to its result over the whole tables.

`data_dir` holds documents.parquet, pages.parquet, labels.parquet and conversations.parquet.
Tokenizer files are in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm import (
    backoff_lm,
    byte_bpe,
    chosen_path,
    curve_packing,
    host_paths,
    kernel_quality,
    line_frequency,
    source_divergence,
    token_counts,
    warc,
)
from shopmetrics.session import scratch_path, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(divisor: int):
    """A document's fixed random number from 0 to divisor - 1, which separates held-out documents."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line statistics of each document, and whether the quality rules keep it."""
    return line_frequency.quality_rules(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_left_words")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = curve_packing.pack(table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of each document; a fifth of the labels is held out."""
    scores = kernel_quality.score(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), remainder(5) != 0)
    return scores.select("doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, and list the records that they hold."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).drop("html", "url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model of nine tenths of them."""
    scores = backoff_lm.score(table(spark, data_dir, "documents"), remainder(10) != 0)
    return scores.withColumn("held_out", remainder(10) == 0)


def byte_level_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    encoded = byte_bpe.encode(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), decoded=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and which document of each group stays."""
    return chosen_path.near_duplicates(table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article in each web page."""
    return host_paths.main_texts(table(spark, data_dir, "pages"))


def source_term_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the vocabulary of each source differs from its language and from the other sources."""
    return source_divergence.audit(table(spark, data_dir, "documents"))
