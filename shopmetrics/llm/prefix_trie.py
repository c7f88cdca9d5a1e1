"""Conversations that begin alike, as a trie: what each shared beginning saves, by an Euler tour.

A node is a distinct sequence of first turns. Every node has an arc that enters
it and one that leaves it; followed from child to child they tour the whole
trie. Ranking this list gives sums along the tour, and the difference between a
node's two arcs is the sum over its subtree, however deep or wide it is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.ordered import pass_in_order
from shopmetrics.session import scratch_path

#: A beginning's key is a polynomial of its turns' digests, so that it can be put together from parts.
PRIME, BASE = (1 << 127) - 1, 0x2545F4914F6CDD1D9E3779B97F4A7C15
ROOT = (1).to_bytes(16, "big")
#: Arcs that one task ranks by following them; longer lists are shortened first.
SHORT_LIST = 1 << 16


def beginnings(turns: DataFrame) -> DataFrame:
    """Rows conv_id, depth, node, parent and n_bytes: the beginning that ends with each turn."""
    said = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    rows = turns.select("conv_id", "turn", F.unhex(F.sha2(said, 256)).alias("digest"), F.octet_length("text").cast("long").alias("n_bytes"))

    def summary(batches):
        """The last conversation in a range, its turns there, what they make of a key, and whether it fills the range."""
        last, n, factor, term, alone = None, 0, 1, 0, True
        for batch in batches:
            for conversation, digest in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if conversation != last:
                    alone &= last is None
                    last, n, factor, term = conversation, 0, 1, 0
                n, factor, term = n + 1, factor * BASE % PRIME, (term * BASE + int.from_bytes(digest[:16], "big")) % PRIME
        return last, n, factor, term, alone

    def combine(state, found):
        last, n, factor, term, alone = found
        if last is None:
            return state
        if not alone or last != state[0]:
            state = last, 0, int.from_bytes(ROOT, "big")
        return last, state[1] + n, (state[2] * factor + term) % PRIME

    def run(state, batches):
        last, depth, key = state
        for batch in batches:
            made = []
            for conversation, digest in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if conversation != last:
                    last, depth, key = conversation, 0, int.from_bytes(ROOT, "big")
                parent, depth = key, depth + 1
                key = (key * BASE + int.from_bytes(digest[:16], "big")) % PRIME
                made.append((depth, key.to_bytes(16, "big"), parent.to_bytes(16, "big")))
            depths, keys, parents = zip(*made, strict=True) if made else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(depths, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(parents, pa.binary()), batch.column(3)],
                                             names=["conv_id", "depth", "node", "parent", "n_bytes"])

    return pass_in_order(rows, ["conv_id", "turn", "digest"], summary, combine, (None, 0, 0), run,
                         "conv_id long, depth long, node binary, parent binary, n_bytes long")


def with_family(nodes: DataFrame) -> DataFrame:
    """`nodes` with parent_conv_id and `sibling`, the one after it among its parent's children.

    Each parent stands before its children in the order, so that no task has to hold a family.
    """
    rows = nodes.select(F.col("node").alias("family"), F.lit(0).alias("rank"), "conv_id", "node", *nodes.drop("conv_id", "node").columns)
    children = rows.withColumns({"family": F.col("parent"), "rank": F.lit(1)}).where("parent is not null")

    def summary(batches):
        family, parent, sibling = None, None, None
        for batch in batches:
            if batch.num_rows:
                heads = [i for i, rank in enumerate(batch.column(1).to_pylist()) if rank == 0]
                parent = batch.column(2)[heads[-1]].as_py() if heads else parent
                family, sibling = batch.column(0)[-1].as_py(), None if heads and heads[-1] == batch.num_rows - 1 else batch.column(3)[-1].as_py()
        return family, parent, sibling

    def combine(state, found):
        family, parent, sibling = found
        return state if family is None else (state[0] if parent is None else parent, sibling)

    def run(state, batches):
        parent, sibling = state
        for batch in batches:
            kept, parents, siblings = [], [], []
            for i, (rank, conversation, node) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)), strict=True)):
                if rank == 0:
                    parent, sibling = conversation, None
                else:
                    kept.append(i)
                    parents.append(parent)
                    siblings.append(sibling)
                    sibling = node
            columns = [c.take(pa.array(kept, pa.int64())) for c in batch.columns[2:]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(parents, pa.int64()), pa.array(siblings, pa.binary())],
                                             names=[*batch.schema.names[2:], "parent_conv_id", "sibling"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    found = pass_in_order(rows.union(children), ["family", "rank", F.desc("conv_id")], summary, combine, (None, None), run,
                          f"{schema}, parent_conv_id long, sibling binary")
    root = nodes.where("parent is null").select("conv_id", "node", *nodes.drop("conv_id", "node").columns)
    return found.union(root.select("*", F.lit(None).cast("long"), F.lit(None).cast("binary")))


def sums_before(arcs: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """Rows `arc`, `a`, `b`: the sums of two weights over all arcs before it in a linked list.

    `arcs` has arc, following (null at the end), a, b. While the list is long,
    random arcs are merged into the ones before them, a quarter at a time. One
    task then follows what is left, and the merged arcs take their places from
    the ones that took them in, in reverse order.
    """
    merged, left = [], arcs.select("arc", "following", "a", "b").checkpoint()
    while left.count() > short:
        heads = F.xxhash64("arc", F.lit(len(merged))).bitwiseAND(1) == 0
        taken = left.where(~heads).select(*(F.col(c).alias(f"_{c}") for c in left.columns))
        both = left.where(heads).join(taken, F.col("following") == F.col("_arc"), "full").checkpoint()
        merged.append(both.where("arc is not null and _arc is not null").select("_arc", "arc", F.col("a").alias("_a"), F.col("b").alias("_b")))
        alone, pair = F.col("arc").isNull(), F.col("_arc").isNotNull()
        left = both.select(F.coalesce("arc", "_arc").alias("arc"), F.when(alone | pair, F.col("_following")).otherwise(F.col("following")).alias("following"),
                           *((F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("a", "b")))

    def follow(batches):
        rows = {arc: rest for batch in batches for arc, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True)}
        at = next(iter(rows.keys() - {following for following, _, _ in rows.values()}), None)
        made, a, b = [], 0, 0
        while at is not None:
            made.append((at, a, b))
            at, own_a, own_b = rows[at]
            a, b = a + own_a, b + own_b
        if made:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*made, strict=True))), names=["arc", "a", "b"])

    places = left.repartition(1).mapInArrow(follow, "arc binary, a long, b long")
    for level in reversed(merged):
        found = level.join(places, "arc").select(F.col("_arc").alias("arc"), *((F.col(c) + F.col(f"_{c}")).alias(c) for c in ("a", "b")))
        places = places.union(found).checkpoint()
    return places


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT_LIST) -> tuple[DataFrame, DataFrame]:
    """The trie of all beginnings of conversations, and where each conversation ends in it.

    `turns` has conv_id (a long), turn, role and text; `conversations` may add
    conv_ids without turns. The first table has a row per node: `node`, its
    smallest member `conv_id`, `depth` (0: the beginning without turns, of which all are members),
    `parent_conv_id`, `n_convs`, `n_children`, `n_leaves` (in its subtree) and
    `saved_bytes`: what its subtree saves if each turn that conversations share
    is kept once, in bytes of text. The second has `conv_id` and `node`.

    Null roles and texts are empty; null turns come first, and turns with one
    number in an order that their content gives. Repeated rows are turns of
    their own. Rows without a conv_id belong to no conversation. An empty table
    gives an empty trie; other columns are ignored.
    """
    spark = turns.sparkSession
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    prefixes = beginnings(turns)
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ends = every.join(ends, "conv_id", "full").withColumn("node", F.coalesce("node", F.lit(ROOT)))
    stored = [scratch_path(spark, name) for name in ("trie-ends", "trie-nodes", "trie-families")]
    ends.write.parquet(stored[0])
    ends = spark.read.parquet(stored[0])

    nodes = prefixes.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
                                         F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    nodes.unionByName(root.select(F.lit(ROOT).alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"),
                                  "n_convs", F.lit(0).cast("long").alias("n_bytes"))).write.parquet(stored[1])
    nodes = spark.read.parquet(stored[1])
    first = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"), F.min(F.struct("conv_id", "node"))["node"].alias("child"))
    (with_family(nodes).join(first, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).write.parquet(stored[2]))
    nodes = spark.read.parquet(stored[2])

    leave = lambda node: F.concat(node, F.lit(b"\x01"))
    leaf = (F.col("n_children") == 0).cast("long")
    tour = nodes.select(F.inline(F.array(
        F.struct(F.col("node").alias("arc"), F.coalesce("child", leave("node")).alias("following"), leaf.alias("a"),
                 ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("b")),
        F.struct(leave("node").alias("arc"), F.coalesce("sibling", leave("parent")).alias("following"), F.lit(0).cast("long").alias("a"),
                 F.lit(0).cast("long").alias("b")))))
    places = sums_before(tour, short).withColumn("node", F.substring("arc", 1, 16))
    entered = F.when(F.octet_length("arc") == 16, -1).otherwise(1)
    sums = places.groupBy("node").agg(F.sum(entered * F.col("a")).alias("n_leaves"), F.sum(entered * F.col("b")).alias("saved_bytes"))
    nodes = nodes.join(sums, "node").select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    return nodes, ends


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """Per node in which conversations end: SHA-256 of their conv_ids, ascending and joined by commas.

    The ids stream through one digest per node, which holds a few bytes however many there are.
    """
    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for own, conversation in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own == node:
                    digest.update(b",%d" % conversation)
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256(b"%d" % conversation)
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done, strict=True))), names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    return ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")
