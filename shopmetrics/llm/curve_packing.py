"""Pack documents into fixed-length training sequences, neighbours in topic side by side."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmetrics.llm.pieces import piece_ids
from shopmetrics.llm.ranges import balanced_ranges, range_of
from shopmetrics.llm.texts import map_texts
from shopmetrics.session import scratch_path

#: Size of the hashed document vectors; the grid that the curve fills has DIMENSIONS axes of 2**BITS cells.
FEATURES, DIMENSIONS, BITS = 1024, 3, 10
#: Low bits of a sort key that spread documents with one place on the curve.
TIE_BITS = 32
#: Distinct pieces that a task remembers the ids of (about 50 MB), and the bytes of text that it tokenises at once,
#: which take some thirty times their size in arrays.
REMEMBERED, AT_ONCE = 150_000, 2_000_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of grid cells (one row each).

    The Gray-code form: undo each level's reflections and rotations from the
    top bit down, then read the axes' bits interleaved.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            set_here = (axis >> level & 1).astype(bool)
            swap = np.where(set_here, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(set_here, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    keys = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ flips) >> level & 1
    return keys


def curve_places(documents: list[np.ndarray]) -> np.ndarray:
    """Curve places of documents' token ids: hashed counts, damped and scaled to length 1, projected at random."""
    vectors = np.stack([np.sqrt(np.bincount(ids % FEATURES, minlength=FEATURES)) for ids in documents])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points = vectors @ np.random.default_rng(7).normal(size=(FEATURES, DIMENSIONS))
    cells = np.clip((points + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_keys(cells.astype(np.int64), BITS)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, text: str = "text", key: str = "doc_id",
         length: int = 2048, range_tokens: int = 4_000_000) -> DataFrame:
    """Cut the documents, in curve order, into sequences of `length` tokens with none between them.

    Returns a row per piece of a document: the key, `start` (the document's
    tokens before it), `length`, `ids` (packed little-endian unsigned 32-bit),
    `doc_tokens`, `sequence_id` and `offset` (its place in the sequence). Every
    sequence is full but the last of all. Each document ends with `end_id`; a
    null or empty text is that id alone. Repeated rows are documents of their
    own; other columns are ignored; an empty table gives no rows.

    Documents are tokenised once and stored. Sums over the curve then tell how
    many tokens lie before each key range, so that tasks can cut theirs
    independently after a single shuffle. Copies share a place on the curve; a
    hash spreads them over ranges.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:  # a vocabulary: a few MB
        definition = spark.sparkContext.broadcast(file.read())

    def start():
        memo = piece_ids(definition.value, False, True, REMEMBERED)

        def work(values):
            every, bounds = memo.of_all(values)
            ids = [np.append(every[a:b], np.uint32(end_id)) for a, b in zip(bounds, bounds[1:])]
            narrow = [i.astype("<u2" if i.max() < 1 << 16 else "<u4").tobytes() for i in ids]
            return narrow, [len(i) for i in ids], curve_places(ids) if ids else []

        return work

    stored = scratch_path(spark, "packing")
    coded = map_texts(docs, text, [key], "_ids binary, doc_tokens long, _curve long", start, AT_ONCE)
    spread = F.xxhash64(key, F.monotonically_increasing_id()).bitwiseAND((1 << TIE_BITS) - 1)
    (coded.withColumn("_curve", F.shiftleft("_curve", TIE_BITS) + spread)
     .write.option("compression", "zstd").parquet(stored))
    coded = spark.read.parquet(stored)
    bounds, before = balanced_ranges(coded, "_curve", "doc_tokens", range_tokens)
    schema = StructType([coded.schema[key], *StructType.fromDDL(
        "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long").fields])

    def cut(batches):
        place = None
        for batch in batches:
            row, starts, pieces = [], [], []
            ranges, counts, packed = batch.column(4), batch.column(2).to_pylist(), batch.column(1)
            for i, n in enumerate(counts):
                place = before[ranges[i].as_py()] if place is None else place
                ids = np.frombuffer(packed[i].as_buffer(), "<u2" if len(packed[i].as_buffer()) == 2 * n else "<u4")
                cuts = [0, *range(length - place % length, n, length), n]
                for a, b in zip(cuts, cuts[1:]):
                    row.append(i)
                    starts.append((a, b - a, n, *divmod(place + a, length)))
                    pieces.append(ids[a:b].astype("<u4").tobytes())
                place += n
            start_, length_, n_, sequence, offset = np.array(starts, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(start_), pa.array(length_),
                 pa.array(pieces, pa.binary()), pa.array(n_), pa.array(sequence), pa.array(offset)], names=schema.names)

    dealt = (coded.select(key, "_ids", "doc_tokens", "_curve", range_of(F.col("_curve"), bounds).alias("_range"))
             .repartitionById(len(bounds), F.col("_range")).sortWithinPartitions("_curve"))
    return dealt.mapInArrow(cut, schema)
