"""Short fingerprints of documents that estimate how alike two texts are."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopmetrics.llm.ranges import balanced_ranges, range_of
from shopmetrics.llm.texts import WordHashes, mix, shingles


@lru_cache(maxsize=256)
def donors(bins: int, turn: int, length: int = 16) -> np.ndarray:
    """For each bin (a column), the next `length` bins of the random sequence that an empty one is filled from."""
    tries = np.arange(turn * length + 1, (turn + 1) * length + 1, dtype=np.uint64)[:, None]
    return (mix(np.arange(bins, dtype=np.uint64) * np.uint64(bins) + (tries << np.uint64(32))) % np.uint64(bins)).astype(np.int64)


def one_permutation_minima(hashes: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash in each of `bins` equal parts of the hash space (`hashes`: sorted, not empty).

    An empty bin takes the value of the first filled one in a fixed random
    sequence of its own, so that two sets agree in any bin with a probability
    of their Jaccard similarity.
    """
    part = (hashes >> np.uint64(64 - bins.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    minima, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    minima[part[first]], filled[part[first]] = hashes[first], True
    empty, turn = np.flatnonzero(~filled), 0
    while len(empty):
        sources = donors(bins, turn)[:, empty]
        hits = filled[sources]
        which = hits.argmax(0)
        found = hits[which, np.arange(len(empty))]
        minima[empty[found]] = minima[sources[which, np.arange(len(empty))][found]]
        empty, turn = empty[~found], turn + 1
    return minima


def fingerprint(hashes: np.ndarray, bins: int, bits: int) -> str:
    """The low `bits` (4 or 8) of each bin's minimum, in hexadecimal; "" for a text without words."""
    if not len(hashes):
        return ""
    low = (mix(one_permutation_minima(hashes, bins)) & np.uint64((1 << bits) - 1)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2] if bits == 4 else low).tobytes().hex()


def likeness(a: str | None, b: str | None, bits: int) -> float:
    """Estimated Jaccard similarity behind two fingerprints, 0 to 1.

    Values of different minima agree by chance once in 2**bits; that share is
    taken out. Two texts without words are alike, one without words is like no other.
    """
    if not a or not b:
        return float((a or "") == (b or ""))
    x, y = (np.frombuffer(bytes.fromhex(s), np.uint8) for s in (a, b))
    same = ((x >> 4 == y >> 4).mean() + (x & 15 == y & 15).mean()) / 2 if bits == 4 else (x == y).mean()
    chance = 0.5 ** bits
    return float(max(0.0, (same - chance) / (1 - chance)))


def fingerprint_columns(df: DataFrame, texts: Sequence[str], keep: Sequence[str], bins: int = 512, bits: int = 4,
                        words: int = 5) -> DataFrame:
    """Columns `keep`, `<text>_fingerprint` for each of the text columns, and `<text>_likeness` to the first one's.

    Texts are compared by their distinct runs of `words` lower-cased words (a
    shorter text is one run). A text that a batch holds more than once is worked out once. Null counts as empty and
    has the fingerprint ""; equal texts have equal fingerprints; repeated rows stay.
    """
    added = [f"{t}_fingerprint string" for t in texts] + [f"{t}_likeness double" for t in texts[1:]]
    schema = StructType([df.schema[c] for c in keep] + StructType.fromDDL(", ".join(added)).fields)

    def run(batches):
        known = WordHashes()
        for batch in batches:
            values = [batch.column(len(keep) + i).cast(pa.binary()).to_pylist() for i in range(len(texts))]
            made = {v: fingerprint(shingles(known.of(v), words), bins, bits) for v in {v for column in values for v in column}}
            own = [[made[v] for v in column] for column in values]
            near = [[likeness(a, b, bits) for a, b in zip(own[0], other, strict=True)] for other in own[1:]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *(pa.array(x, pa.string()) for x in own), *(pa.array(x, pa.float64()) for x in near)],
                names=schema.names)

    return df.select(*keep, *(df[t].alias(f"_text{i}") for i, t in enumerate(texts))).mapInArrow(run, schema)


#: Rows that are Python objects at a time.
ROWS_AT_ONCE = 200


def compare_with_next(docs: DataFrame, edit: Callable[[str, str], str], text: str = "text", key: str = "doc_id", bins: int = 512,
                      bits: int = 4, words: int = 5, range_bytes: int = 4 << 20) -> DataFrame:
    """How the fingerprints of documents tell edited copies from other documents.

    The next document is that with the next lower key (a long); the last one
    is followed by the first. `edit(text, next text)` makes the copy. Per row of
    `docs`: the key, `n_chars`, `edited_sha256` and `edited_fingerprint` of the
    copy, `fingerprint`, and the estimated likeness to the copy and to the next
    document, `near_edited` and `near_next`. Rows of one key come in the order
    of their texts, those without a key last. Null texts are empty; repeated
    rows stay; a single row follows itself; an empty table gives no rows; other
    columns are ignored.

    Key ranges are read in order, one text at a time, so that each text is
    moved and fingerprinted once. A range ends with the first document of the
    next one, which a table of the ranges names.
    """
    rows = docs.select(docs[key].cast("long").alias("key"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    bounds, _ = balanced_ranges(rows.select("key", (F.octet_length("text") + 100).alias("size")), "key", "size", range_bytes)
    rows = rows.withColumn("range", range_of(F.col("key"), bounds))
    # At most one row per range; a single task puts them in order.
    heads = rows.groupBy("range").agg(F.max("key").alias("head"))
    down = Window.orderBy(F.desc("range"))
    top = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("head", F.coalesce(F.lag("range").over(down), F.last("range").over(top)).alias("to"))
    firsts = (rows.join(F.broadcast(heads), F.col("key").eqNullSafe(F.col("head"))).groupBy("to").agg(F.min(F.struct("key", "text")).alias("row"))
              .select("row.*", F.col("to").alias("range"), F.lit(False).alias("own")))
    dealt = (rows.withColumn("own", F.lit(True)).unionByName(firsts).repartitionById(len(bounds), F.col("range"))
             .sortWithinPartitions(F.desc("range"), F.desc("own"), F.desc_nulls_last("key"), "text"))
    schema = StructType([StructField(key, LongType()), *StructType.fromDDL("n_chars long, edited_sha256 string, fingerprint string, "
                                                               "edited_fingerprint string, near_edited double, near_next double").fields])
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches):
        known, before = WordHashes(), None
        print_of = lambda value: fingerprint(shingles(known.of(value.encode()), words), bins, bits)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                made = []
                for name, value, own in zip(*(batch.column(c).slice(at, ROWS_AT_ONCE).to_pylist() for c in ("key", "text", "own")), strict=True):
                    now = before[2] if before and before[1] == value else print_of(value)
                    if before:
                        copy = edit(before[1], value)
                        changed = before[2] if copy == before[1] else now if copy == value else print_of(copy)
                        made.append((before[0], len(before[1]), hashlib.sha256(copy.encode()).hexdigest(), before[2], changed,
                                     likeness(before[2], changed, bits), likeness(before[2], now, bits)))
                    before = (name, value, now) if own else None
                if made:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*made, strict=True), kinds, strict=True)], names=schema.names)

    return dealt.select("key", "text", "own").mapInArrow(run, schema)
