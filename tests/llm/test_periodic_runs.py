"""Runs of repeated words against trying every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from gamelens.llm.periodic_runs import find_runs, periodic_runs, run_digests
from tests.llm.helpers import DOCS, documents, prose


def every_period(words, least, times):
    """All runs by comparing the words at every distance, as (start, length, period)."""
    out = []
    for period in range(1, len(words) // times + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                part = words[start:i + period]
                if length >= max(least, times * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                    out.append((start, length, period))
                start = i + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def codes(words):
    known = {w: i for i, w in enumerate(sorted(set(words)))}
    return np.array([known[w] for w in words] + [len(known)])


def test_random_sequences_equal_every_period():
    rng = random.Random(5)
    for _ in range(800):
        letters = rng.choice([1, 2, 3])
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 50))]
        for _ in range(rng.randint(0, 2)):
            at, part = rng.randint(0, len(words)), [rng.randrange(letters) for _ in range(rng.randint(1, 6))]
            words[at:at] = (part * 9)[:rng.randint(3, 25)]
        least, times = rng.choice([(2, 2), (6, 2), (12, 3), (24, 3), (7, 3)])
        assert [tuple(r) for r in find_runs(codes(words), least, times).tolist()] == every_period(words, least, times)


def test_long_periodic_texts():
    assert find_runs(codes([0] * 200_000)).tolist() == [[0, 200_000, 1]]
    assert find_runs(codes([i % 9_001 for i in range(100_000)])).tolist() == [[0, 100_000, 9_001]]


def test_documents_with_odd_rows(spark):
    line = "one two three, four"
    texts = [None, "", " \t\n", prose(1, 300), " ".join([line] * 9), f"{prose(2, 40)}\n" + f"{line}\n" * 6 + prose(3, 50),
             "x " * 23, "x " * 24, " no break " * 30, prose(4, 60_000), (prose(5, 10) + " ") * 3 + (prose(6, 2) + " ") * 20]
    texts += [texts[4]] * 40
    found = {r.doc_id: r for r in periodic_runs(documents(spark, texts)).collect()}
    digests = {r.doc_id: r for r in run_digests(periodic_runs(documents(spark, texts))).collect()}
    assert len(found) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
        runs = every_period(words, 24, 3) if len(words) < 10_000 else []
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        rest = " ".join(w for j, w in enumerate(words) if j not in dropped)
        assert (found[i].n_words, [tuple(r) for r in found[i].runs], found[i].collapsed) == (len(words), runs, rest)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        assert tuple(digests[i]) == (i, len(runs), *best, best[1] and best[1] * 1000 // best[2],
                                     sha("".join("%d,%d,%d\n" % r for r in runs)), sha(rest))


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a b " * 20)] * 3 + [(None, "c " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.collapsed) for r in periodic_runs(docs).collect()]
    assert found.count((1, "a b")) == 3 and found.count((None, "c")) == 1 and len(found) == 4
    assert not run_digests(periodic_runs(spark.createDataFrame([], DOCS))).collect()
