"""Log-probabilities of texts under a backoff automaton learned from the corpus.

The automaton has a state for each run of up to `order - 1` words seen in
training; the root is the run of none. An arc leads on for each word seen after
a state's run. For any other word a failure arc leads to the state without the
run's first word, at the price of that state's backoff weight; the root has an
arc for every word and one for unknown words. The automaton grows with the
corpus, so it is never gathered: blocks of documents ask for the counts of
their own n-grams, and get just the arcs that they can cross.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopmetrics.llm.texts import ODD, WordHashes, mix
from shopmetrics.session import scratch_path

#: Stands for the end of a text, and so also for what comes before the next one's first word.
END = np.uint64(0x5A17)
#: What answers tell: the tokens of training texts, and their distinct ones; those seen once, and twice.
TOTALS = ("tokens", "types", "once", "twice")


def to_planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, and so on: sorted ones compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def chains(words: list[np.ndarray], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Of a block's texts on end: per length 1 to `order` the n-gram that ends in each token, and each text's length.

    Every text has an end as its last token. Before a text, there are only ends.
    """
    tokens = np.concatenate([x for own in words for x in (own, np.array([END], np.uint64))])
    lengths = np.array([len(x) + 1 for x in words])
    starts = np.cumsum(lengths) - lengths
    grams = [tokens]
    for n in range(1, order):
        before = np.roll(tokens, n)
        for near in range(n):
            before[starts[lengths > near] + near] = END
        before += np.uint64(n)
        before = mix(before)
        before += grams[-1] * ODD
        grams.append(mix(before))
    return grams, lengths


def requests(block: int, words: list[np.ndarray], train: list[bool], order: int, buckets: int) -> dict[str, list]:
    """Rows (order, bucket, grams, counts): a block's distinct n-grams, and how often its training texts have them.

    Only buckets that hold one of the n-grams get a row, so rows never outnumber n-grams.
    """
    grams, lengths = chains(words, order)
    weight, shift, out = np.repeat(train, lengths), np.uint64(64 - buckets.bit_length() + 1), []
    for n, own in enumerate(grams, 1):
        order_of = np.argsort(own)
        own, seen = own[order_of], weight[order_of]
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        counts, own = np.add.reduceat(seen, first, dtype=np.uint32), own[first]
        part = (own >> shift).astype(np.int64) if buckets > 1 else np.zeros(len(own), np.int64)
        edges = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
        out += [(block, n, int(part[a]), to_planes(own[a:b]), to_planes(counts[a:b])) for a, b in zip(edges, edges[1:])]
    return dict(zip(("block", "order", "bucket", "grams", "counts"), map(list, zip(*out, strict=True)), strict=True))


def in_blocks(order: int, buckets: int, block_bytes: int, schema: pa.Schema):
    """Deal a task's documents into blocks; after each block's rows come its requests.

    Both come from the same pass, so that a block is the same whatever Spark reads together later.
    """
    def padded(rows: int, columns: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema)

    def run(batches):
        known, block, size, words, train = WordHashes(), TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            start, texts = 0, batch.column(2).to_pylist()
            for i, (learn, text) in enumerate(zip(batch.column(1).to_pylist(), texts, strict=True), 1):
                words.append(known.of(text))
                train.append(bool(learn))
                size += len(text or b"")
                if size >= block_bytes or i == len(texts):
                    yield padded(i - start, {"block": np.full(i - start, block), "order": np.zeros(i - start), "key": batch.column(0).slice(start, i - start),
                                             "text": texts[start:i]})
                    start = i
                if size >= block_bytes:
                    made = requests(block, words, train, order, buckets)
                    yield padded(len(made["block"]), made)
                    block, size, words, train = block + 1, 0, [], []
        if words:
            made = requests(block, words, train, order, buckets)
            yield padded(len(made["block"]), made)

    return run


def add_up(table: pa.Table) -> pa.Table:
    """For a bucket's n-grams: the counts of the whole corpus, in the order of each block's request.

    The first row also has the bucket's TOTALS.
    """
    grams = [from_planes(x, np.uint64) for x in table.column("grams").to_pylist()]
    every, place = np.unique(np.concatenate(grams), return_inverse=True)
    counts = np.concatenate([from_planes(x, np.uint32) for x in table.column("counts").to_pylist()])
    totals = np.bincount(place, counts, len(every)).astype(np.int64)
    replies = np.split(totals[place], np.cumsum([len(x) for x in grams])[:-1])
    first = np.zeros((4, len(grams)), np.int64)
    first[:, 0] = totals.sum(), (totals > 0).sum(), (totals == 1).sum(), (totals == 2).sum()
    return pa.table({**{c: table.column(c) for c in ("order", "bucket", "block")},
                     "counts": pa.array([to_planes(x) for x in replies], pa.binary()), **dict(zip(TOTALS, first, strict=True))})


class Automaton:
    """The arcs that a block's texts can cross, by the token that they read.

    `seen[n]`: whether training texts have the n + 1 tokens up to this one, so
    that there is an arc from the state of the n before it; `arcs[n]` its
    log10-probability; `failures[n]` the weight of that state's failure arc
    (the root has none). `n_known` and `base` are sums for each text.
    """

    def __init__(self, words: list[np.ndarray], counts: dict[int, np.ndarray], totals: dict[str, int], order: int, trust: float):
        grams, self.lengths = chains(words, order)
        words.clear()
        found = [counts.pop(n)[np.unique(grams.pop(0), return_inverse=True)[1]] for n in range(1, order + 1)]
        starts = np.cumsum(self.lengths) - self.lengths
        tokens, types = totals["tokens"], totals["types"]
        discount = totals["once"] / (totals["once"] + 2 * totals["twice"]) if totals["once"] and totals["twice"] else 0.5
        share = (np.maximum(found[0] - discount, 0) + discount * types / (types + 1)) / tokens if tokens else np.ones(len(found[0]))
        self.base = np.add.reduceat(np.log10((found[0] + 0.1) / (tokens + 0.1 * (types + 1))), starts)
        self.seen, self.arcs = [found[0] > 0], [np.log10(share)]
        self.failures = [self.arcs[0]]
        self.n_known = np.add.reduceat(self.seen[0], starts, dtype=np.int64)
        ends = found[0][-1]
        for n in range(1, order):
            state = np.roll(found[n - 1], 1) + trust  # how often training texts were in the state before this token
            state[starts] = ends + trust
            share = (found[n] + trust * share) / state
            self.seen.append(found[n] > 0)
            self.arcs.append(np.log10(share))
            self.failures.append(np.log10(trust / state))

    def scores(self) -> Iterator[float]:
        """Read each text from left to right; the state is carried on as the number of words that it remembers."""
        longest, at = len(self.arcs) - 1, 0
        for length in self.lengths:
            part = slice(at, at + length)
            at += length
            state, total = longest, 0.0
            for seen, arcs, failures in zip(*(zip(*(x[part].tolist() for x in kind), strict=True) for kind in (self.seen, self.arcs, self.failures)), strict=True):
                while state and not seen[state]:
                    total += failures[state]
                    state -= 1
                total += arcs[state]
                state = min(state + 1, longest) if seen[state] else 0
            yield total


def score(docs: DataFrame, train: Column, text: str = "text", key: str = "doc_id", order: int = 2, trust: float = 250.0,
          block_bytes: int = 12 << 20) -> DataFrame:
    """Per row of `docs`: the key, n_tokens, n_known, train_tokens, base_score and score (log10-probabilities).

    Tokens are the words, A-Z in lower case, and one end per text. Rows for
    which `train` is true are learned from (null: not). n_known counts tokens that they hold,
    train_tokens theirs. base_score takes each token by its smoothed frequency
    alone; score follows the automaton. `order` is the length of the longest
    n-grams. `trust` is how often a state must have been seen before what
    followed it counts as much as the next shorter state does. A task holds
    `block_bytes` of text at a time. Null and empty texts are a single end. Repeated rows stay, and count each time; other
    columns are ignored; an empty table gives no rows.
    """
    spark, stored, answers = docs.sparkSession, scratch_path(docs.sparkSession, "lm-blocks"), scratch_path(docs.sparkSession, "lm-counts")
    rows = docs.select(docs[key].alias("key"), F.coalesce(train, F.lit(False)).alias("train"), docs[text].cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 << (size // block_bytes).bit_length()
    shape = StructType([*StructType.fromDDL("block long, order int, bucket long, text binary, grams binary, counts binary").fields, rows.schema["key"]])
    rows.mapInArrow(in_blocks(order, buckets, block_bytes, to_arrow_schema(shape)), shape).write.option("compression", "zstd").parquet(stored)
    blocks = spark.read.schema(shape).parquet(stored)
    reply = "order int, bucket long, block long, counts binary, " + ", ".join(f"{c} long" for c in TOTALS)
    (blocks.where("order > 0").select("order", "bucket", "block", "grams", "counts").groupBy("order", "bucket").applyInArrow(add_up, reply)
     .write.option("compression", "zstd").parquet(answers))
    answers = spark.read.schema(reply).parquet(answers)
    totals = answers.where("order = 1").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS)).first().asDict()

    meet = blocks.where("order = 0").select("block", "order", F.lit(0).cast("long").alias("bucket"), "key", "text").unionByName(
        answers.select("block", "order", "bucket", F.col("counts").alias("text")), allowMissingColumns=True)
    schema = StructType([docs.schema[key], *StructType.fromDDL(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double").fields])

    def run(batches):
        known, block, keys, words, counts = WordHashes(200_000), None, [], [], {}

        def finish():
            automaton = Automaton(words, {n: np.concatenate(counts.pop(n)) for n in sorted(counts)}, totals, order, trust)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(keys), pa.array(automaton.lengths), pa.array(automaton.n_known), pa.array(np.full(len(keys), totals["tokens"])),
                 pa.array(automaton.base), pa.array(automaton.scores(), pa.float64())], names=schema.names)

        for batch in batches:
            for i, (own, n, value) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("block", "order", "text")), strict=True)):
                if own != block and words:
                    yield finish()
                    keys, words, counts = [], [], {}
                block = own
                if n:
                    counts.setdefault(n, []).append(from_planes(value, np.int64))
                else:
                    keys.append(batch.column("key").slice(i, 1))
                    words.append(known.of(value))
        if words:
            yield finish()

    return meet.repartition("block").sortWithinPartitions("block", "order", "bucket").mapInArrow(run, schema)
