"""How the vocabulary of each source differs from its language's and from that of the other sources.

Identical texts are gathered first, with how often each source holds them, so
that a text is split into terms once however many copies there are. Terms that
a source lacks all have the same share there; sums over the whole vocabulary
therefore need only the terms that two sources have in common, and how many
terms each one has by their number of occurrences.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.session import scratch_path

#: A-Z in lower case; ASCII signs that are no letters become spaces. Bytes of other characters stay.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Counts that a task holds before it passes them on: about 100 MB.
HELD_TERMS = 300_000
#: Shares are whole billionths.
SCALE_STEPS = 3


def terms(text: bytes) -> list[bytes]:
    """The runs of ASCII letters and other characters beyond ASCII, A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


def count_terms(batches):
    """Rows (lang, source, term, n, docs) from distinct texts (lang, text, held): occurrences, and documents with the term.

    A (lang, source, term) comes again whenever the counts were passed on.
    """
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def rows():
        for (lang, source), found in counts.items():
            if not found:
                continue
            within = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array([source] * len(found)), pa.array(found, pa.binary()).cast(pa.string()),
                 pa.array(found.values(), pa.int64()), pa.array([within[t] for t in found], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        counts.clear()
        docs.clear()

    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for lang, text, held in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist(), strict=True):
            words = terms(text.as_py())
            once = dict.fromkeys(words, 1)
            for group in held:
                own = lang, group["source"]
                if group["copies"] == 1:
                    counts[own].update(words)
                    docs[own].update(once.keys())
                else:
                    counts[own].update({t: n * group["copies"] for t, n in Counter(words).items()})
                    docs[own].update(dict.fromkeys(once, group["copies"]))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from rows()
    yield from rows()


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Per language and distinct text: `text`, and the sources that `held` it with their number of copies."""
    rows = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("copies"))
    held = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("held"))
    texts = rows.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(held, ["lang", "digest"]).select("lang", "text", "held")


def whole_part(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(count: Column, total: Column) -> Column:
    """1 + the whole billionths that count + 1 is of `total`; exact, by long division in steps of a thousand."""
    total = F.greatest(total, F.lit(1))
    value, rest = whole_part(count + 1, total), (count + 1) % total
    for _ in range(SCALE_STEPS):
        value, rest = value * 1000 + whole_part(rest * 1000, total), rest * 1000 % total
    return value + 1


def difference(p: Column, q: Column) -> Column:
    return whole_part((p - q) * (p - q), q)


def audit(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Rows lang, source, part, item, value, rank from `docs` (lang, source, text).

    A language keeps the terms in at least `least_docs` of its documents. A
    term's share of a source or language is in billionths, smoothed by one
    occurrence each; shares p and q differ by (p - q)**2 / q, rounded down.
    Part `pair`: `item` is another source of the language, `value` the
    difference from it, summed over all kept terms. Part `term`: `item` is a
    term more frequent in the source than in its language, `value` its
    difference, up to rank `most_terms`. Ranks start at 1 with the greatest
    value; equal values are in the order of their items.

    Null texts, languages and sources are empty ones. Copies and repeated rows
    count each time. Sources without any term are compared too; a source alone
    in its language has no pairs. An empty table gives no rows; other columns
    are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = distinct_texts(docs).mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    # One shuffle serves both groupings: all rows of a term in a language meet in one place.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held"))
    stored = scratch_path(spark, "kept-terms")
    (kept.where(F.col("docs") >= least_docs).select("lang", "term", "held").write.parquet(stored))
    kept = spark.read.parquet(stored)

    each = kept.select("lang", "term", F.inline("held"))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum(F.aggregate("held", F.lit(0).cast("long"), lambda a, x: a + x["n"])).alias("lang_n"))
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("own_n"))
    stored = scratch_path(spark, "source-totals")
    (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
     .select("lang", "source", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("kept", "own_n", "lang_n")))
     .withColumn("total", F.col("own_n") + F.col("kept")).withColumn("absent", share(F.lit(0).cast("long"), F.col("total"))).write.parquet(stored))
    groups = spark.read.parquet(stored)

    in_order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_differences(kept, groups).withColumn("rank", F.row_number().over(in_order))
    lang_n = F.aggregate("held", F.lit(0).cast("long"), lambda a, x: a + x["n"]).alias("term_n")
    shares = (kept.select("lang", "term", lang_n, F.inline("held")).join(groups, ["lang", "source"])
              .withColumn("p", share(F.col("n"), F.col("total"))).withColumn("q", share(F.col("term_n"), F.col("lang_n") + F.col("kept"))))
    frequent = (shares.where("p > q").select("lang", "source", F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
                .withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= most_terms))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(frequent.withColumn("part", F.lit("term")).select(*columns))


def source_differences(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows lang, source, item (another source) and value: their difference, summed over the kept terms.

    The sum starts as if both sources lacked every term. Then come the terms
    that either has, as if the other lacked them, by their number of
    occurrences; and last, what the terms in common change.
    """
    sides = {side: groups.select("lang", *(F.col(c).alias(f"{side}_{c}") for c in ("source", "total", "absent", "kept"))) for side in "ab"}
    a_absent, b_absent = F.col("a_absent"), F.col("b_absent")
    none = difference(a_absent, b_absent)
    both = sides["a"].join(sides["b"], "lang").where("a_source <> b_source")
    start = both.select("lang", "a_source", "b_source", (F.col("a_kept") * none).alias("value"))

    terms_by_count = kept.select("lang", F.inline("held")).groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("terms"))
    single = terms_by_count.withColumnsRenamed({"source": "a_source", "n": "a_n"}).join(both, ["lang", "a_source"])
    p = share(F.col("a_n"), F.col("a_total"))
    single = single.select("lang", "a_source", "b_source", "terms", F.array(
        F.struct("a_source", "b_source", (F.col("terms") * (difference(p, b_absent) - none)).alias("value")),
        F.struct(F.col("b_source").alias("a_source"), F.col("a_source").alias("b_source"),
                 (F.col("terms") * (difference(b_absent, p) - difference(b_absent, a_absent))).alias("value"))).alias("made"))

    x, y = F.col("x"), F.col("y")
    common = (kept.select("lang", F.explode("held").alias("x"), "held").select("lang", "x", F.explode("held").alias("y")).where(x["source"] < y["source"])
              .groupBy("lang", x["source"].alias("a_source"), y["source"].alias("b_source"), x["n"].alias("a_n"), y["n"].alias("b_n"))
              .agg(F.count(F.lit(1)).alias("terms")).join(sides["a"], ["lang", "a_source"]).join(sides["b"], ["lang", "b_source"]))
    q = share(F.col("b_n"), F.col("b_total"))
    change = lambda p, q, p_absent, q_absent: F.col("terms") * (
        difference(p, q) - difference(p, q_absent) - difference(p_absent, q) + difference(p_absent, q_absent))
    common = common.select("lang", F.array(
        F.struct("a_source", "b_source", change(p, q, a_absent, b_absent).alias("value")),
        F.struct(F.col("b_source").alias("a_source"), F.col("a_source").alias("b_source"), change(q, p, b_absent, a_absent).alias("value"))).alias("made"))
    every = start.union(single.select("lang", F.inline("made"))).union(common.select("lang", F.inline("made")))
    return every.groupBy("lang", F.col("a_source").alias("source"), F.col("b_source").alias("item")).agg(F.sum("value").alias("value"))
