"""The audit of sources against a plain count over texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

from shopmetrics.llm import source_divergence


def expected(rows, most=200):
    words = lambda t: ["".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t)]
    groups, found = defaultdict(Counter), []
    docs = defaultdict(Counter)
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        groups[lang, source].update(words(text))
        docs[lang].update(set(words(text)))
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        share = lambda counts: {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept)) for t in kept}
        own = {s: share(c) for (g, s), c in groups.items() if g == lang}
        whole = share(sum((c for (g, _), c in groups.items() if g == lang), Counter()))
        differ = lambda p, q: (p - q) ** 2 // q
        for source, p in own.items():
            parts = {"pair": {o: sum(differ(p[t], q[t]) for t in kept) for o, q in own.items() if o != source},
                     "term": {t: differ(p[t], whole[t]) for t in kept if groups[lang, source][t] and p[t] > whole[t]}}
            for part, values in parts.items():
                order = sorted(values.items(), key=lambda i: (-i[1], i[0].encode()))
                found += [(lang, source, part, item, value, n) for n, (item, value) in enumerate(order, 1) if part == "pair" or n <= most]
    return sorted(found)


def test_audit_equals_a_plain_count(spark):
    pick = random.Random(8)
    words = ["the", "The", "été", "ÉTÉ", "x", "漢字", "a", "b", *(f"w{c}" for c in "abcdefghijklmnop")]
    rows = [(" 1.".join(pick.choices(words, k=pick.randrange(1, 40))), pick.choice(["en", "en", "fr", None]), pick.choice(["web", "news", "é", None])) for _ in range(200)]
    rows += [("copied text, the same", "en", "web")] * 50 + [("copied text, the same", "en", "news"), ("copied text, the same", "fr", "web")]
    rows += [(None, "en", "silent"), ("", "de", "alone"), ("once", "it", "p"), ("", "it", "q"), ("long " * 40_000, "en", "news")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(5)
    assert sorted(map(tuple, source_divergence.audit(docs).collect())) == expected(rows)
    assert sorted(map(tuple, source_divergence.audit(docs, most_terms=2).collect())) == expected(rows, 2)
    assert source_divergence.audit(docs.where("false")).count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    cases = [(5 * 10**14, 10**15 + 7), (0, 10**15), (10**15 - 1, 10**15), (3, 7)]
    rows = spark.createDataFrame(cases, "n long, total long")
    made = rows.select(source_divergence.share(rows.n, rows.total).alias("p")).collect()
    assert [r.p for r in made] == [1 + 10**9 * (n + 1) // total for n, total in cases]
