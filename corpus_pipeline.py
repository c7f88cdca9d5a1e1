"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a table, which is written
and read again before the next. All but the last return the columns of
`documents`. Stages keep the documents that their rules accept and drop the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm import chosen_path, curve_packing, kernel_quality, line_frequency
from shopmetrics.llm.queries import remainder, table, vocabulary
from shopmetrics.session import scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, and the documents that the rules reject."""
    ruled = line_frequency.quality_rules(docs).where("kept").withColumn("text", F.col("clean_text"))
    return ruled.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that a classifier learned from the labels finds unlikely to be good."""
    scores = kernel_quality.score(docs, table(spark, data_dir, "labels"), remainder(5) != 0)
    rejected = scores.where("score < 0.3").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: one row of each key, and of each text among rows without a key."""
    dropped = chosen_path.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti").withColumn("_without_key", F.when(F.col("doc_id").isNull(), F.col("text")))
    rows = left.groupBy("doc_id", "_without_key").agg(F.max(F.struct(*COLUMNS[1:])).alias("_row"))
    return rows.select("doc_id", "_row.*").select(*COLUMNS)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut what is left into sequences of 2048 token ids."""
    return curve_packing.pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
