"""Quality rules: base rules on a document's words and lines, and boilerplate lines found by their frequency.

Built from Spark SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.session import ensure_checkpoint_dir

#: ASCII white space, which separates words; and the signs that count as symbols.
SPACE, SYMBOLS = " \t\n\x0b\f\r", "#*$%&|<>"
#: What `word_statistics` adds.
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def word_statistics(docs: DataFrame, text: str) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text column (null: none).

    n_repeat_words counts the words that lie in a window of three words found
    twice or more in the text. Windows are sorted by hash, so that equal ones
    meet; the union of the repeated windows then follows from their distances.
    """
    length = lambda c: F.length(c).cast("long")
    return (
        docs.withColumn("_text", F.coalesce(text, F.lit("")))
        .withColumn("_words", words_of("_text"))
        .withColumn("_lines", F.filter(F.split("_text", "\n", -1), lambda x: F.trim(x, F.lit(SPACE)) != ""))
        .withColumn("_windows", F.expr(
            "transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2]))"))
        .withColumn("_sorted", F.expr(
            "if(size(array_distinct(_windows)) < size(_windows), sort_array(transform(_windows, (w, i) -> struct(w as hash, i as at))), null)"))
        .withColumn("_again", F.expr(
            "sort_array(transform(filter(_sorted, (w, i) -> w.hash = get(_sorted, i - 1).hash or w.hash = get(_sorted, i + 1).hash), w -> w.at))"))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", length(F.array_join("_words", "")))
        .withColumn("n_symbols", length("_text") - length(F.translate("_text", SYMBOLS, "")))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(F.expr(
            "aggregate(_again, struct(0L as n, -3 as last), (a, at) -> struct(a.n + least(3, at - a.last) as n, at as last), a -> a.n)"), F.lit(0)))
        .drop("_text", "_words", "_lines", "_windows", "_sorted", "_again")
    )


def words_of(text: Column | str) -> Column:
    return F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")


def normalised(line: Column) -> Column:
    """A line as it is compared: in lower case, without white space around it."""
    return F.lower(F.trim(line, F.lit(SPACE)))


def quality_rules(docs: DataFrame, text: str = "text", key: str = "doc_id", host: str = "source",
                  max_documents: int = 20, min_left_percent: int = 30) -> DataFrame:
    """`docs` with the statistics of `word_statistics`, `base_failed`, `clean_text` and `kept`.

    base_failed: fewer than 50 words, or over half of them in repeated windows
    of three. A line is boilerplate where more than `max_documents` distinct
    documents of its host hold it; documents with the same set of lines are
    copies and count once. `clean_text` is the text without boilerplate lines,
    `n_left_words` counts its words, and a document with less than
    `min_left_percent` of its words left is depleted. `kept` is true if neither
    rule rejects it.

    Near copies are distinct documents, so that a large group of them would lose
    all its text. Therefore a frequent line of which most documents are depleted
    stays in one of them, the same one for all lines that it holds: that document
    keeps the group's text, and the others are depleted.

    A null text counts as empty; null hosts are one host. Repeated rows stay
    and get the same results. Columns of these names are replaced. Texts are
    measured once (a checkpoint keeps the statistics and the hashes of lines), and the frequent lines meet those that
    documents hold in a join that Spark can split where a line is very common.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop(*(c for c in (*STATISTICS, "base_failed", "clean_text", "n_left_words", "kept") if c not in (text, key, host)))
    as_text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    document = F.xxhash64(as_text(key), as_text(host), as_text(text))
    lines_of = lambda c: F.split(F.coalesce(c, F.lit("")), "\n", -1)

    measured = (
        word_statistics(docs.select(document.alias("_document"), as_text(host).alias("_host"), F.col(text).alias("_body")), "_body")
        .select("_document", *STATISTICS, ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
                F.transform(lines_of("_body"), lambda x: F.xxhash64("_host", normalised(x))).alias("_hashes"),
                F.transform(lines_of("_body"), lambda x: F.size(words_of(x))).alias("_sizes"), F.xxhash64("_host", F.lit("")).alias("_blank"))
        .withColumn("_set", F.xxhash64(F.array_sort(F.array_remove(F.array_distinct("_hashes"), F.col("_blank"))))).drop("_blank").checkpoint())
    lines = (measured.select("_document", "_set", "n_words", "base_failed", F.posexplode(F.arrays_zip("_hashes", "_sizes")).alias("at", "_held"))
             .select("_document", "_set", "n_words", "base_failed", "at", F.col("_held._hashes").alias("line"), F.col("_held._sizes").alias("size"))
             .where("size > 0"))
    frequent = lines.groupBy("line").agg(F.count_distinct("_set").alias("n")).where(F.col("n") > max_documents)
    held = (lines.join(frequent, "line").groupBy("_document", "_set", "n_words", "base_failed")
            .agg(F.collect_set(F.struct("at", "line", "size", "n")).alias("_frequent")).checkpoint())

    words_in = lambda found: F.aggregate(found, F.lit(0).cast("long"), lambda n, x: n + x["size"])
    depleted = held.where(100 * (F.col("n_words") - words_in("_frequent")) < min_left_percent * F.col("n_words"))
    staying = (depleted.select("_document", "_set", "base_failed", F.explode("_frequent").alias("_held")).groupBy("_held.line", "_held.n")
               .agg(F.count_distinct("_set").alias("_depleted"), F.min(F.when(~F.col("base_failed"), F.col("_document"))).alias("_document"))
               .where("2 * _depleted > n and _document is not null").groupBy("_document").agg(F.collect_set("line").alias("_staying")))
    removed = F.filter("_frequent", lambda x: ~F.coalesce(F.array_contains("_staying", x["line"]), F.lit(False)))
    removals = (held.select("_document", "_frequent").join(staying, "_document", "left")
                .select("_document", F.transform(removed, lambda x: x["at"]).alias("_removed"), words_in(removed).alias("_removed_words")))

    results = measured.select("_document", *STATISTICS, "base_failed").distinct().join(removals, "_document", "left")
    cleaned = F.array_join(F.filter(lines_of(text), lambda x, i: ~F.array_contains("_removed", i)), "\n")
    return (
        docs.withColumn("_document", document).join(results, "_document")
        .withColumn("clean_text", F.when(F.col("_removed").isNull(), F.col(text)).otherwise(cleaned))
        .withColumn("n_left_words", F.col("n_words") - F.coalesce("_removed_words", F.lit(0)))
        .withColumn("kept", ~F.col("base_failed") & (100 * F.col("n_left_words") >= min_left_percent * F.col("n_words")))
        .drop("_document", "_removed", "_removed_words")
    )
