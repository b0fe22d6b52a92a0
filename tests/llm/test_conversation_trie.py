"""The prefix tree of conversations against building it in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from gamelens.llm.conversation_trie import conversation_trie, node_digests

TURNS = "conv_id long, turn long, role string, text string, depth long, k1 string"


def tree(conversations):
    """All nodes of ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                 sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, 3, "x") for r in rows], TURNS)
    ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    out = [tuple(r) for r in node_digests(*conversation_trie(turns, ids)).collect()]
    assert len(out) == len(set(out))
    return set(out)


def test_random_conversations_equal_the_tree(spark):
    rng = random.Random(3)
    # Made-up turns: few distinct ones, so that many conversations begin alike.
    talks = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "hi there", "ok", " a  b\tc"])) for _ in range(rng.randint(1, 5))]
             for c in range(-5, 150)}
    talks |= {c: talks[0] for c in range(200, 320)}                      # a large group of copies
    talks |= {c: [("user", "first"), ("user", str(c))] for c in range(400, 500)}  # many replies to one turn
    talks |= {600: [("user", str(i % 7)) for i in range(2_500)]}           # more turns than one block
    rows = [(c, i, *t) for c, turns in talks.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    short = {c: t for c, t in talks.items() if c != 600}
    assert found(spark, [r for r in rows if r[0] != 600], [*short, 700, 701]) == tree({**short, 700: [], 701: []})
    deep = found(spark, rows, [])
    assert max(deep, key=lambda r: r[1])[:6] == (600, 2_500, 600, 1, 0, 1) and len(deep) == len(tree(short)) + 2_500


def test_nulls_ties_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, "user", "b"), (1, 0, None, "c"), (1, 0, None, "c"), (2, 5, "user", "b"), (2, 6, "", "c"), (2, 7, "", None),
            (None, 1, "user", "b")]
    talks = {1: [("user", "b"), ("", "c"), ("", "c")], 2: [("user", "b"), ("", "c"), ("", "")]}
    assert found(spark, rows) == tree(talks)
    assert found(spark, []) == set()
    assert found(spark, [], [8, 4, 4]) == tree({4: [], 8: []})
