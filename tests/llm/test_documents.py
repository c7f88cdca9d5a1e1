"""Document operators against brute force or held-out labels; all texts are made up for the tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmetrics.llm import backoff_lm, chosen_path, fingerprints, kernel_quality, line_frequency
from shopmetrics.llm.ranges import balanced_ranges
from shopmetrics.llm.texts import WordHashes, shingles

PICK = random.Random(5)


def prose(n):
    return " ".join(PICK.choice("abcdefghij") + str(PICK.randrange(3000)) for _ in range(n))


def edited(text, n):
    words = text.split()
    for i in PICK.sample(range(len(words)), n):
        words[i] = "changed"
    return " ".join(words)


def sets(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(documents):
    first = prose(200)
    texts = [None, "", " ", "One two", "one TWO", *[prose(150) for _ in range(20)], first, *[edited(first, k % 9) for k in range(60)], first]
    own = [sets(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(own[i] & own[j])
            if common and 100 * common >= 75 * len(own[i] | own[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = chosen_path.near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(own[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_dense_nodes_equal_brute_force(documents, monkeypatch):
    """Many texts that are nearly, but not quite, alike enough: full sets are compared in one place."""
    monkeypatch.setattr(chosen_path, "DENSE_PAIRS", 0)
    first = prose(200)
    texts = [edited(first, 4 + k % 4) for k in range(60)]
    own, group = [sets(t) for t in texts], list(range(60))
    for i in range(60):
        for j in range(i):
            if 100 * len(own[i] & own[j]) >= 75 * len(own[i] | own[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 1
    assert {r.doc_id: r.component_id for r in chosen_path.near_duplicates(documents(texts)).collect()} == dict(enumerate(group))


def test_large_nodes_branch(documents, monkeypatch):
    monkeypatch.setattr(chosen_path, "LEADERS", 1)
    texts = [prose(60) + " " + " ".join(["shared"] * 30) for _ in range(20)]
    texts += [edited(t, 1) for t in texts]
    rows = chosen_path.near_duplicates(documents(texts)).collect()
    assert all(r.component_id == r.doc_id % 20 for r in rows)


def test_deep_nodes_get_more_trees(documents, monkeypatch):
    """Pairs just above the limit, in a family that shares half of its text, so that nodes branch many times."""
    for name, value in {"LEADERS": 1, "SMALL_NODE": 8, "TREES": 1}.items():
        monkeypatch.setattr(chosen_path, name, value)
    template = prose(200)
    texts = [template + " " + prose(90) for _ in range(15)]
    texts += [" ".join([*t.split()[:-36], prose(36)]) for t in texts]
    assert all(0.75 <= len(sets(a) & sets(b)) / len(sets(a) | sets(b)) < 0.8 for a, b in zip(texts, texts[15:]))
    rows = chosen_path.near_duplicates(documents(texts)).collect()
    assert all(r.component_id == r.doc_id % 15 for r in rows)


def test_near_duplicates_of_nothing_and_without_keys(documents):
    assert chosen_path.near_duplicates(documents(["x"]).where("false")).count() == 0
    row = chosen_path.near_duplicates(documents(["a b c", "a b c"]).withColumn("doc_id", F.lit(None).cast("long"))).first()
    assert row.component_id is None and row.kept


def test_line_rules_equal_brute_force(documents):
    footer = "All rights reserved by nobody"
    unique = [prose(60) + "\n" + footer for _ in range(30)]
    mostly_footer = "\n".join([prose(5), *[f"{footer}"] * 12])
    texts = [None, "", "\n \n", "a b a b a b", prose(80) + "\nx\nx", "$5 #1 " * 40, *unique, mostly_footer]
    rows = {r.doc_id: r for r in line_frequency.quality_rules(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert all(rows[i].kept and footer not in rows[i].clean_text and rows[i].n_left_words == 60 for i in range(6, 36))
    assert not rows[36].kept and rows[36].clean_text.split() == texts[36].split()[:5]


def test_copies_do_not_make_boilerplate(documents):
    text = prose(60) + "\n" + prose(60)
    assert line_frequency.quality_rules(documents([text] * 50)).where("kept and n_left_words = 120").count() == 50


def test_shared_lines_are_found_whatever_else_pages_share(documents):
    shared = [prose(8) for _ in range(10)]
    texts = ["\n".join([*shared, prose(60)]) for _ in range(25)]
    rows = line_frequency.quality_rules(documents(texts)).collect()
    assert [(r.clean_text, r.n_left_words, r.kept) for r in rows] == [(texts[r.doc_id].split("\n")[-1], 60, True) for r in rows]


def test_near_copies_keep_one_document(documents):
    shared, footer = [prose(8) for _ in range(20)], prose(8)
    copies = ["\n".join([*(prose(8) if i == k % 20 else line for i, line in enumerate(shared)), footer]) for k in range(60)]
    others = [prose(60) + "\n" + footer for _ in range(70)]
    rows = line_frequency.quality_rules(documents(copies + others)).collect()
    kept = [r for r in rows if r.kept and r.doc_id < 60]
    assert [r.clean_text for r in kept] == [copies[r.doc_id].removesuffix("\n" + footer) for r in kept] and len(kept) == 1
    assert all(r.kept and r.n_left_words == 60 for r in rows if r.doc_id >= 60)


def test_fingerprints_estimate_similarity(spark):
    a = prose(400)
    rows = [(a, a), (a, edited(a, 20)), (a, prose(400)), (None, ""), ("", a), ("a b", "A b")]
    made = fingerprints.fingerprint_columns(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "n int, x string, y string"), ["x", "y"], ["n"])
    for row in made.collect():
        x, y = map(sets, rows[row.n])
        assert row.y_likeness == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.1)
        assert (row.x_fingerprint == row.y_fingerprint) == (x == y)


def test_edited_copies_follow_the_order_of_keys(documents):
    edit = lambda text, following: text[: len(text) // 2] + following
    a = prose(300)
    texts = [a, edited(a, 10), prose(60), None, "", *[prose(n) for n in range(1, 60)], "word " * 30_000]
    ids = [5, 5, None, 9, *range(100, 100 + len(texts) - 4)]
    docs = documents(texts, ids)
    order = sorted(zip(ids, (t or "" for t in texts), strict=True), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    print_of = lambda text: fingerprints.fingerprint(shingles(WordHashes().of(text.encode())), 512, 4)
    expected = []
    for (key, own), (_, following) in zip(order, [*order[1:], order[0]], strict=True):
        copy = edit(own, following)
        expected.append((key, len(own), hashlib.sha256(copy.encode()).hexdigest(), print_of(own), print_of(copy),
                         fingerprints.likeness(print_of(own), print_of(copy), 4), fingerprints.likeness(print_of(own), print_of(following), 4)))
    by_key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    for size in (300, 1 << 22):
        made = fingerprints.compare_with_next(docs, edit, range_bytes=size).collect()
        assert sorted(map(tuple, made), key=by_key) == sorted(expected, key=by_key)
    assert fingerprints.compare_with_next(docs.where("false"), edit).count() == 0
    assert fingerprints.compare_with_next(docs.where("doc_id = 9"), edit).first().near_next == 1


def test_many_tiny_ranges_equal_brute_force(spark):
    rows = spark.range(6000).selectExpr("id * id as key", "id % 7 + 1 as size")
    bounds, before = balanced_ranges(rows, "key", "size", 8)
    sizes = [i % 7 + 1 for i in range(6000)]
    places = np.searchsorted(bounds, [i * i for i in range(6000)], "right") - 1
    assert len(bounds) > 2000 and np.bincount(places, sizes).max() <= 8
    assert before == [0, *np.cumsum(np.bincount(places, sizes, len(bounds)))[:-1]]
    assert len(balanced_ranges(rows, "key", "size", 8, most=50)[0]) <= 100


def test_automaton_learns_what_follows(documents):
    texts = [None, "", *["the cat sat on the mat"] * 30, *[prose(30) for _ in range(40)], "the cat sat on the mat", "mat the on sat cat the"]
    last = len(texts) - 1
    rows = {r.doc_id: r for r in backoff_lm.score(documents(texts), F.col("doc_id") < last - 1, trust=20.0).collect()}
    assert len(rows) == len(texts) and rows[0].score == rows[1].score and rows[0].n_tokens == 1
    assert rows[last - 1].score > rows[last - 1].base_score + 1
    assert rows[last - 1].score > rows[last].score and rows[last].base_score == pytest.approx(rows[last - 1].base_score)
    assert rows[0].train_tokens == sum(len((t or "").split()) + 1 for t in texts[: last - 1])
    assert backoff_lm.score(documents(["x"]).where("false"), F.lit(True)).count() == 0
    assert backoff_lm.score(documents(["x"]), F.lit(False)).first().n_known == 0


class PlainAutomaton:
    """States are tuples of words; arcs and failure arcs are kept in dictionaries."""

    def __init__(self, texts, order, trust):
        self.order, self.trust, self.counts = order, trust, Counter()
        for words in texts:
            read = ["END"] * (order - 1) + words
            for i in range(order - 1, len(read)):
                self.counts.update(tuple(read[i - n + 1 : i + 1]) for n in range(1, order + 1))
        single = {g: c for g, c in self.counts.items() if len(g) == 1}
        self.tokens, self.types = sum(single.values()), len(single)
        once, twice = (sum(c == n for c in single.values()) for n in (1, 2))
        self.discount = once / (once + 2 * twice) if once and twice else 0.5

    def visits(self, state):
        return self.counts["END",] if set(state) == {"END"} else self.counts[state]

    def arc(self, state, word):
        if not state:
            return (max(self.counts[word,] - self.discount, 0) + self.discount * self.types / (self.types + 1)) / self.tokens
        return (self.counts[(*state, word)] + self.trust * self.arc(state[1:], word)) / (self.visits(state) + self.trust)

    def score(self, words):
        state, total = ("END",) * (self.order - 1), 0.0
        for word in words:
            while state and not self.counts[(*state, word)]:
                total += math.log10(self.trust / (self.visits(state) + self.trust))
                state = state[1:]
            total += math.log10(self.arc(state, word))
            state = ((*state, word) if self.counts[(*state, word)] else ())[-(self.order - 1):] if self.order > 1 else ()
        return total


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_automaton_in_any_file_layout(spark, documents, order):
    small = lambda: " ".join(PICK.choice("abcdefg") for _ in range(PICK.randrange(30)))
    texts = [None, "", "A b A", "never seen", "word " * 30_000, *[small() for _ in range(300)], *["a b c d"] * 20]
    split = [[*(t or "").lower().split(), "END"] for t in texts]
    learned = lambda i: i % 10 != 3
    plain = PlainAutomaton([w for i, w in enumerate(split) if learned(i)], order, 5.0)
    for records in (0, 7):
        spark.conf.set("spark.sql.files.maxRecordsPerFile", records)
        try:
            rows = backoff_lm.score(documents(texts), F.col("doc_id") % 10 != 3, order=order, trust=5.0, block_bytes=700).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxRecordsPerFile")
        assert len(rows) == len(texts)
        for row in rows:
            words = split[row.doc_id]
            base = sum(math.log10((plain.counts[w,] + 0.1) / (plain.tokens + 0.1 * (plain.types + 1))) for w in words)
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(plain.counts[w,] > 0 for w in words), plain.tokens)
            assert row.base_score == pytest.approx(base) and row.score == pytest.approx(plain.score(words))


def test_classifier_on_held_out_labels(spark, documents):
    texts = [prose(80) if i % 2 else " ".join(w.upper() + "!!" for w in prose(80).split()) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    rows = kernel_quality.score(documents([*texts, None, ""]), labels, F.col("doc_id") < 120).collect()
    assert len(rows) == 202 and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in rows if 120 <= r.doc_id < 200)
    assert kernel_quality.score(documents(texts[:3]), labels, F.lit(False)).where("score = 0.5").count() == 3

