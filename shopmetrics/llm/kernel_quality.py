"""Quality scores of documents: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features stand for a Gaussian kernel, so that a fit needs only
sums over the labelled rows, which tasks add up where the rows are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.texts import map_texts
from shopmetrics.session import scratch_path

FOURIER_FEATURES, KERNEL_WIDTH, RIDGE = 256, 0.5, 1e-3
#: Scores are counted in so many steps for the calibration; partial sums meet in so many groups.
STEPS, GROUPS = 1000, 16

#: Bytes whose share in a text is a statistic.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"!", b"#*$%&<>", b"|", b"\n", b" \t", b"-_=/\\@"]
CLASS_OF = np.array([next((i for i, c in enumerate(CLASSES) if b in c), len(CLASSES)) for b in range(256)])


def statistics(text: bytes | None) -> np.ndarray:
    """Numbers between 0 and about 1 that describe a text's characters, words and repetition."""
    text = text or b""
    shares = np.bincount(CLASS_OF, np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(CLASSES) + 1)[:-1]
    words = text.split()
    n = max(len(words), 1)
    repeated = sum(a == b for a, b in zip(words, words[1:])) / n
    return np.array([*np.sqrt(shares / max(len(text), 1)), len(set(words)) / n, repeated ** 0.5, min(len(text) / n / 20, 1.5),
                     np.log1p(len(words)) / 12])


def fourier(statistics_: np.ndarray) -> np.ndarray:
    """Random cosines whose products approximate the Gaussian kernel of two rows, and a constant."""
    random = np.random.default_rng(11)
    waves = random.normal(scale=1 / KERNEL_WIDTH, size=(statistics_.shape[1], FOURIER_FEATURES))
    shifts = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)
    return np.column_stack([np.sqrt(2 / FOURIER_FEATURES) * np.cos(statistics_ @ waves + shifts), np.ones(len(statistics_))])


def matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def fit(labelled: DataFrame) -> np.ndarray:
    """Ridge weights from rows (statistics, label)."""
    size = FOURIER_FEATURES + 1

    def add_up(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            rows = fourier(matrix(batch.column(0)))
            total += rows.T @ np.column_stack([rows, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"sums": [sum(np.frombuffer(x) for x in table.column("sums").to_pylist()).tobytes()]})

    sums = labelled.mapInArrow(add_up, "sums binary").groupBy(F.spark_partition_id() % GROUPS).applyInArrow(merge, "sums binary")
    total = sum((np.frombuffer(r.sums).reshape(size, size + 1) for r in sums.collect()), np.zeros((size, size + 1)))
    return np.linalg.solve(total[:, :size] + RIDGE * max(total[-1, size - 1], 1) / size * np.eye(size), total[:, size])


def score(docs: DataFrame, labels: DataFrame, learn: Column, text: str = "text", key: str = "doc_id",
          label: str = "quality") -> DataFrame:
    """Per row of `docs`: the key and `score`, the estimated probability that its label is 1.

    `labels` has the key and a 0/1 label for some documents; those for which
    `learn` is true are learned from, all of them. Only the text is an input of
    the score. A calibration that never falls with the raw score turns it into a probability; a
    hundredth of the raw score orders documents within its steps. Null and
    empty texts are scored like any other; rows without a label or a key are
    not learned from; without any labelled row, every score is 0.5.
    """
    spark, stored = docs.sparkSession, scratch_path(docs.sparkSession, "text-statistics")
    map_texts(docs, text, [key], "statistics array<double>",
              lambda: lambda values: [pa.array([statistics(v) for v in values], pa.list_(pa.float64()))]).write.parquet(stored)
    known = spark.read.parquet(stored)
    labelled = known.join(labels.where(learn & F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("label")), key)
    labelled = labelled.select("statistics", "label")
    if labelled.isEmpty():
        return known.select(key, F.lit(0.5).alias("score"))
    weights = fit(labelled)

    def raw(batches):
        for batch in batches:
            values = np.clip(fourier(matrix(batch.column(1))) @ weights, 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["of", "raw"])

    steps = (labelled.select("label", "statistics").mapInArrow(raw, "of double, raw double")
             .groupBy(F.round(F.col("raw") * STEPS).alias("step")).agg(F.avg("of").alias("label"), F.count("*").cast("double").alias("weight")))
    curve = IsotonicRegression(featuresCol="step", weightCol="weight").fit(steps.coalesce(1))  # at most STEPS + 1 rows
    places, heights = curve.boundaries.toArray() / STEPS, curve.predictions.toArray()

    def calibrated(batches):
        for batch in raw(batches):
            values = batch.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(0.99 * np.interp(values, places, heights) + 0.01 * values)],
                                             names=[key, "score"])

    return known.mapInArrow(calibrated, f"`{key}` {known.schema[key].dataType.simpleString()}, score double")
