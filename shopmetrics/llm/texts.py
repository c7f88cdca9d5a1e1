"""Shared pieces for operators that read whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ODD = np.uint64(0x9E3779B97F4A7C15)


def parts_of(batch: pa.RecordBatch, column: int, most: int, row_bytes: int = 4096) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about `most` bytes of the column's texts, counting `row_bytes` more for each row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64) + row_bytes) // most
    edges = [0, *np.flatnonzero(np.diff(part)) + 1, len(part)]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def map_texts(df: DataFrame, text: str, keep: Sequence[str], added: str, start: Callable, at_once: int | None = None) -> DataFrame:
    """Columns `keep` of `df`, and those that `added` declares, computed from the text column.

    `start()` runs once in each task and gives a function from a list of texts
    (UTF-8 bytes, None for null) to one list or Arrow array per added column.
    One Arrow batch is in memory at a time. With `at_once`, the function gets
    a batch in parts of about so many bytes, for work that needs many times the
    size of its texts.
    """
    schema = StructType([df.schema[c] for c in keep] + StructType.fromDDL(added).fields)
    n = len(keep)

    def run(batches):
        work = start()
        for batch in batches if at_once is None else (part for whole in batches for part in parts_of(whole, n, at_once)):
            made = work(batch.column(n).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n], *(x if isinstance(x, pa.Array) else pa.array(x) for x in made)],
                names=schema.names)

    return df.select(*keep, df[text].alias("_text")).mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread an array of 64-bit keys evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words; the first `limit` distinct words of a task are remembered."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """Hashes of the words of a text, A-Z in lower case, split at ASCII white space."""
        words = (text or b"").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of `size` words; a shorter text is one run."""
    if not len(words):
        return words
    width = min(size, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for j in range(width):
        runs = runs * ODD + words[j : j + len(runs)]
    return np.unique(mix(runs))
