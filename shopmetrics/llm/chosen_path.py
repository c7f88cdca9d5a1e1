"""Near-duplicate groups by a chosen-path set-similarity join.

Documents are sets of word shingles. Trees branch them by minwise tokens, the
smallest shingle hashes in fixed parts of the hash space: documents go on
together where they chose the same token. Nodes that are still large branch
again by further tokens; small ones are compared exhaustively on sketches, and
what looks alike is confirmed on the full sets. A pair can part at every level,
so documents get more independent trees the deeper their nodes branch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.components import contract
from shopmetrics.llm.fingerprints import one_permutation_minima
from shopmetrics.llm.texts import WordHashes, map_texts, mix, shingles
from shopmetrics.session import ensure_checkpoint_dir, scratch_path

#: Minwise tokens of a document, and the trees that every document has at least.
TOKENS, TREES = 256, 10
#: The share of the pairs at the similarity limit that meet in a small node of some tree, at any depth.
RECALL = 0.999
#: A node with more members branches again.
SMALL_NODE = 2000
#: In a node's first pass, members are compared with so many leaders.
LEADERS = 64
#: Sketches estimate a similarity of 0.75 with a standard deviation of 0.027; candidates lie within four of them.
MARGIN = 0.108
#: A small node with more candidate pairs than this for each member compares full sets in one place instead of
#: sending out pairs, if its members' sets fit there: at most so many shingles together.
DENSE_PAIRS, DENSE_SHINGLES = 2, 4_000_000
#: What a row that comes out of a node is.
PAIR, DENSE, CHILD = range(3)


def chosen(node: int, tokens: np.ndarray) -> np.ndarray:
    """The child nodes that members of `node` go to: by one token each, and in a third of the nodes by a second."""
    seed = mix(np.array([node], np.uint64))
    children = []
    for turn in range(2 if int(seed[0] % np.uint64(3)) == 0 else 1):
        which = int((seed[0] >> np.uint64(8 + 16 * turn)) % np.uint64(TOKENS))
        children.append(mix(seed ^ mix(tokens[..., which].astype(np.uint64) + np.array([which << 40], np.uint64))))
    return np.stack(children, -1)


def trees_needed(level: int, similarity: float) -> int:
    """How many trees a pair of this similarity needs to meet at a level of branching with a probability of `RECALL`."""
    parted = 0.0
    for _ in range(level):
        one = 1 - similarity * (1 - parted)  # by one token, the pair parts here or further down
        parted = (2 * one + one**2) / 3
    return math.ceil(math.log(1 - RECALL) / math.log(parted)) if parted else 1


def roots_of(trees: range) -> list[int]:
    return mix(np.arange(trees.start + 1, trees.stop + 1, dtype=np.uint64)).tolist()


def first_nodes(trees: range):
    """An Arrow function from (id, sketch) to the documents' nodes at the first level of further trees."""
    roots = roots_of(trees)

    def run(batches):
        for batch in batches:
            ids, sketches = batch.column("id").to_numpy(), sketches_of(batch)
            for root in roots:
                nodes = chosen(root, sketches).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(nodes.ravel()), pa.array(np.repeat(ids, nodes.shape[1]))], names=["node", "id"])

    return run


def describe(docs: DataFrame, text: str, key: str, trees: int) -> DataFrame:
    """Per row: the key, n_shingles, the set's digest, its sketch, and its nodes at the first level of each tree."""
    roots = roots_of(range(trees))

    def start():
        known = WordHashes()

        def work(values):
            sizes, digests, sketches, nodes = [], [], [], []
            for value in values:
                own = shingles(known.of(value))
                sizes.append(len(own))
                if not len(own):
                    digests.append(None), sketches.append(None), nodes.append(None)
                    continue
                minima = one_permutation_minima(own, TOKENS)
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                sketches.append((mix(minima) & np.uint64(0xFFFF)).astype("<u2").tobytes())
                nodes.append(np.concatenate([chosen(root, minima).ravel() for root in roots]).astype(np.int64))
            return (sizes, pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()),
                    pa.array(nodes, pa.list_(pa.int64())))

        return work

    return map_texts(docs, text, [key], "n_shingles long, digest binary, sketch binary, nodes array<long>", start)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Slices of sorted batches in which column `key` has one value, and whether each begins a group."""
    last = object()
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield values[a] != last, batch.slice(a, b - a)
                last = values[a]


def gathered(find, names: tuple[str, ...]):
    """An Arrow function from `find`, which yields a list of integer tuples per group: many groups to a batch."""
    def pack(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in range(len(names))], names=names)

    def run(batches):
        held = []
        for found in find(batches):
            held += found
            if len(held) > 50_000:
                yield pack(held)
                held = []
        yield pack(held)

    return run


def sketches_of(part: pa.RecordBatch, column: str = "sketch") -> np.ndarray:
    return np.frombuffer(b"".join(part.column(column).to_pylist()), "<u2").reshape(-1, TOKENS)


def with_leaders(least: float):
    """Link each member of a node, in the order of their ids, with an earlier one that looks alike.

    The first members that are like none before lead. Work and output are in
    proportion to the members, whatever the node's size.
    """
    def run(batches):
        for begins, part in groups(batches, "node"):
            ids, sketches, found = part.column("id").to_pylist(), sketches_of(part), []
            if begins:
                names, leaders = [], np.zeros((0, TOKENS), np.uint16)
            at = 0
            while at < len(ids):
                # Up to the next leader, members are compared in blocks.
                block = sketches[at : at + (1024 if len(names) >= LEADERS else 16 if len(names) else 1)]
                alike = (block[:, None] == leaders[None]).mean(2) if len(names) else np.zeros((1, 0))
                best = alike.max(1, initial=0)
                new = np.flatnonzero(best < least) if len(names) < LEADERS else []
                stop = int(new[0]) if len(new) else len(block)
                for i in np.flatnonzero(best[:stop] >= least - MARGIN):
                    first = np.flatnonzero(alike[i] >= min(best[i], least + MARGIN / 2))[0]
                    found.append((names[first], ids[at + i]))
                if len(new):
                    if best[stop] >= least - MARGIN:
                        found.append((names[int(alike[stop].argmax())], ids[at + stop]))
                    names.append(ids[at + stop])
                    leaders = np.concatenate([leaders, block[stop : stop + 1]])
                at += stop + bool(len(new))
            yield found

    return gathered(run, ("a", "b"))


def exhaustively(least: float):
    """Compare all members of small nodes that belong to different components; send those of large nodes on.

    Yields (step, node, a, b): `PAIR` for a and b that look alike; `DENSE` for a
    member a of component b, in a node with more such pairs than `DENSE_PAIRS` for each
    member, whose full sets are to be compared in one place; `CHILD` for a
    member a of component b that goes on to `node`.
    """
    def small(parts: list[pa.RecordBatch]) -> list[tuple]:
        part = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        node, sketches = part.column("node")[0].as_py(), sketches_of(part)
        ids, own, sizes = (part.column(c).to_numpy() for c in ("id", "component", "n_shingles"))
        found, count, dense = [], 0, np.zeros(len(ids), bool)
        in_one_place = sizes.sum() <= DENSE_SHINGLES
        for at in range(0, len(ids), 32):
            alike = (sketches[at : at + 32, None] == sketches[None, at:]).mean(2) >= least - MARGIN
            x, y = np.nonzero(alike & (own[at : at + 32, None] != own[None, at:]))
            x, y = at + x[x < y], at + y[x < y]
            dense[x] = dense[y] = True
            count += len(x)
            if count <= DENSE_PAIRS * len(ids) or not in_one_place:
                found.append((ids[x], ids[y]))
        if count > DENSE_PAIRS * len(ids) and in_one_place:
            return [(DENSE, node, a, b) for a, b in zip(ids[dense].tolist(), own[dense].tolist())]
        return [(PAIR, node, a, b) for x, y in found for a, b in zip(x.tolist(), y.tolist())]

    def run(batches):
        held = []
        for begins, part in groups(batches, "node"):
            if begins and held:
                yield small(held)
                held = []
            if part.column("size")[0].as_py() <= SMALL_NODE:
                held.append(part)
                continue
            node, ids, own = (part.column(c).to_pylist() for c in ("node", "id", "component"))
            children = chosen(node[0] % (1 << 64), sketches_of(part)).astype(np.int64)
            yield [(CHILD, child, i, component) for i, component, to in zip(ids, own, children.tolist()) for child in to]
        if held:
            yield small(held)

    return gathered(run, ("step", "node", "a", "b"))


def linked_in_nodes(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of dense nodes, from all pairs of full shingle sets.

    `members` has node, id and component. A node gives fewer links than it has
    members: pairs that earlier links have already joined need none.
    """
    def links(ids: list[int], own: list[int], sets: list[np.ndarray]) -> list[tuple]:
        sizes, own, found = np.array([len(s) for s in sets]), np.array(own), []
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(values), bool)
        for i in range(len(ids) - 1):
            if (own[i + 1 :] == own[i]).all():
                continue
            mine = codes[starts[i] : starts[i] + sizes[i]]
            marked[mine] = True
            common = np.add.reduceat(marked[codes[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1], dtype=np.int64)
            marked[mine] = False
            for j in i + 1 + np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1 :] - common)):
                if own[j] != own[i]:
                    found.append((ids[i], ids[j]))
                    own[own == own[j]] = own[i]
        return found

    def run(batches):
        known, ids, own, sets = WordHashes(), [], [], []
        for begins, part in groups(batches, "node"):
            if begins and ids:
                yield links(ids, own, sets)
                ids, own, sets = [], [], []
            for i, component, text in zip(*(part.column(c).to_pylist() for c in ("id", "component", "text"))):
                if len(members_set := shingles(known.of(text.encode() if text else b""))):
                    ids.append(i), own.append(component), sets.append(members_set)
        if ids:
            yield links(ids, own, sets)

    sent = members.join(texts, "id").repartition("node").sortWithinPartitions("node", "id").select("node", "id", "component", "text")
    return sent.mapInArrow(gathered(run, ("a", "b")), "a long, b long").distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least `percent` of their union in common.

    Each document is sent once to every group of its partners: those of one
    `a`, dealt over up to 64 tasks.
    """
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(64)))
    sides = (pairs.select("a", "part", F.lit(0).alias("side"), F.col("a").alias("id")).distinct()
             .union(pairs.select("a", "part", F.lit(1), "b")))
    sent = (sides.join(texts, "id").repartition("a", "part").sortWithinPartitions("a", "part", "side")
            .select(F.xxhash64("a", "part").alias("group"), "a", "side", "id", "text"))

    def run(batches):
        known, first = WordHashes(), []
        for begins, part in groups(batches, "group"):
            first, linked = [] if begins else first, []
            for a, side, b, text in zip(*(part.column(c).to_pylist() for c in ("a", "side", "id", "text"))):
                own = shingles(known.of(text.encode() if text else b""))
                if side == 0:
                    first.append(own)
                    continue
                for other in first:
                    common = len(np.intersect1d(own, other, assume_unique=True))
                    if common and 100 * common >= percent * (len(own) + len(other) - common):
                        linked.append((a, b))
            yield linked

    return sent.mapInArrow(gathered(run, ("a", "b")), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 75) -> DataFrame:
    """Per row of `docs`: the key (a long), `n_shingles`, `component_id` and `kept`.

    Documents are linked when their sets of five-word shingles (A-Z in lower
    case; a shorter text is one shingle) have at least `percent` of their union
    in common. `component_id` is the smallest key that links lead to, and
    `kept` marks the row that has it. Null and empty texts have no shingles and
    are linked with nothing. Rows that share a key are one document; a row
    without a key stands alone, with a null component, and is kept. Equal sets are merged first, so
    that exact copies cost nothing further. Of the pairs right at the limit, a
    share of `RECALL` is compared at least. Other columns are ignored.
    """
    spark, least = docs.sparkSession, percent / 100
    ensure_checkpoint_dir(spark)
    stored = lambda df, name: (df.write.parquet(path := scratch_path(spark, name)), spark.read.parquet(path))[1]

    trees = max(TREES, trees_needed(1, least))
    sets = stored(describe(docs, text, key, trees).withColumnRenamed(key, "id"), "shingle-sets")
    classes = sets.where("id is not null and digest is not null").groupBy("digest").agg(F.min("id").alias("id"))
    first = sets.join(classes, ["digest", "id"], "left_semi").dropDuplicates(["digest"]).select("id", "nodes", "sketch")
    members = first.select(F.explode("nodes").alias("node"), "id").distinct()
    shared = lambda df: df.join(df.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "node")
    members = stored(shared(members), "nodes")
    sketches = sets.where("sketch is not null").select("id", "sketch", "n_shingles").dropDuplicates(["id"])
    texts = docs.select(docs[key].alias("id"), docs[text].alias("text"))

    def sorted_nodes(nodes: DataFrame) -> DataFrame:
        return nodes.join(sketches, "id").repartition("node").sortWithinPartitions("node", "id")

    tested = stored(sorted_nodes(members).mapInArrow(with_leaders(least), "a long, b long").distinct(), "pairs")
    links = stored(confirmed(tested, texts, percent), "links")
    labels = contract(links)
    own = members.join(labels, "id", "left").select("node", "id", F.coalesce("component", "id").alias("component"))
    levels, reached = [], []
    while True:
        level = 1
        while level == 1 or not own.isEmpty():
            reached.append((level, own.select("id")))
            mixed = own.groupBy("node").agg(F.count("*").alias("size"), F.min("component").alias("low"),
                                            F.max("component").alias("high")).where("low < high").select("node", "size")
            levels.append(stored(sorted_nodes(own.join(mixed, "node"))
                                 .mapInArrow(exhaustively(least), "step long, node long, a long, b long"), "candidates"))
            own = levels[-1].where(F.col("step") == CHILD).select("node", F.col("a").alias("id"), F.col("b").alias("component")).distinct()
            level += 1
        # Two documents share no node deeper than either of them reaches, so only those in deep nodes need further trees.
        needed = max(trees_needed(level, least) for level, _ in reached)
        if needed <= trees:
            break
        deep = reduce(DataFrame.union, [ids for level, ids in reached if trees_needed(level, least) > trees]).distinct()
        nodes = deep.join(sketches, "id").select("id", "sketch").mapInArrow(first_nodes(range(trees, needed)), "node long, id long")
        own = stored(nodes.distinct().join(labels, "id", "left").select("node", "id", F.coalesce("component", "id").alias("component")), "nodes")
        trees = needed
    found = reduce(DataFrame.union, levels)
    pairs = found.where(F.col("step") == PAIR).select("a", "b").distinct().join(tested, ["a", "b"], "left_anti")
    dense = found.where(F.col("step") == DENSE).select("node", F.col("a").alias("id"), F.col("b").alias("component"))
    more = stored(confirmed(pairs, texts, percent).union(linked_in_nodes(dense, texts, percent)), "links")
    for end in ("a", "b"):  # These links join whole components.
        more = more.join(labels.select(F.col("id").alias(end), "component"), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = contract(more).select(F.col("id").alias("component"), F.col("component").alias("_joined"))

    merged = classes.withColumnRenamed("id", "class").join(labels.withColumnRenamed("id", "class"), "class", "left")
    merged = merged.withColumn("component", F.coalesce("component", "class")).join(joined, "component", "left")
    merged = merged.select("digest", F.coalesce("_joined", "component").alias("_component"))
    out = sets.select("id", "n_shingles", "digest").join(merged, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("_component", "id"))
    return out.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
