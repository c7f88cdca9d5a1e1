"""The trie of conversation beginnings against a plain one; the turns are made up for the test."""

import hashlib
import random

from shopmetrics.llm import prefix_trie


def expected(conversations):
    members, text = {}, {}
    for key, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(key)
    rows = set()
    for node, own in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        childless = lambda n: not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)
        ends = sorted(k for k in own if len(conversations[k]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(m) == len(node) + 1 for m in subtree),
                  sum(map(childless, subtree)), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None))
    return rows


def found(turns, conversations, **options):
    nodes, ends = prefix_trie.prefix_trie(turns, conversations, **options)
    return [tuple(r)[1:] for r in nodes.join(prefix_trie.digests_of_ends(ends), "node", "left").collect()]


def test_trie_equals_a_plain_one(spark):
    pick = random.Random(2)
    said = [("user", "é"), ("user", "hi"), ("assistant", "hi"), ("assistant", ""), ("", "x")]
    conversations = {i: [pick.choice(said[:3]) for _ in range(pick.randrange(7))] for i in range(60)}
    conversations |= {100 + i: [said[0]] * 3 for i in range(30)} | {200 + i: [("user", f"only {i}")] for i in range(40)}
    conversations[300] = [said[i % 5] for i in range(400)]
    conversations[301] = [*conversations[300], ("user", "word " * 10_000)]
    rows = [(k, n if n else None, r or None, t or None, "clash") for k, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "")], "conv_id long, turn int, role string, text string, node string").repartition(4)
    every = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    for short in (1 << 16, 50):
        made = found(turns, every, short=short)
        assert len(made) == len(set(made)) and set(made) == expected(conversations)
    assert found(turns.where("false"), None) == []
    assert found(turns.where("false"), every.limit(1))[0][1:7] == (0, None, 1, 0, 1, 0)
