"""Near copies, linked embeddings and benchmark passages against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from gamelens.llm.decontamination import contaminated
from gamelens.llm.embedding_links import link_embeddings
from gamelens.llm.graphs import connected, leaders
from gamelens.llm.jaccard_join import near_copies, overlaps, without_near_copies
from tests.llm.helpers import DOCS, documents, prose, shingle_set


def groups(ids, links):
    """Smallest reachable id and number of links of each id."""
    lead, count = {i: i for i in ids}, dict.fromkeys(ids, 0)

    def top(i):
        while lead[i] != i:
            i = lead[i]
        return i
    for a, b in links:
        count[a] += 1
        count[b] += 1
        a, b = sorted((top(a), top(b)))
        lead[b] = a
    return {i: (top(i), count[i]) for i in ids}


def replaced(text, places):
    w = text.split(" ")
    for p in places:
        w[p] = "changed"
    return " ".join(w)


def test_near_copies_equal_brute_force(spark):
    base = prose(1, 300)
    texts = [replaced(base, random.Random(i).sample(range(300), i % 9)) for i in range(200)]
    texts += [base] * 5 + [prose(i, 60) for i in range(50, 70)] + [None, "", " \n", "two words", "Two, words!", "one", prose(9, 30_000)]
    sets = [shingle_set(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    found = near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == groups(range(len(texts)), near)
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)


def test_repeated_rows_and_shared_ids(spark):
    a, b, c = (prose(i, 100) for i in (1, 2, 3))
    rows = [(1, a), (1, a), (1, a), (2, replaced(a, [50])), (3, b), (3, c), (4, replaced(c, [9])), (5, b), (6, None), (6, None), (6, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, near_copies(docs).select("doc_id", "class_id", "n_links").collect()))
    assert found == [(1, 1, 4)] * 3 + [(2, 1, 4), (3, 3, 1), (3, 3, 1), (4, 3, 1), (5, 3, 1), (6, 1, 4), (6, 6, 1), (6, 6, 1)]
    kept = [tuple(r) for r in without_near_copies(docs).collect()]
    assert len(kept) == 4 and set(kept) == {(1, a), (3, b), (3, c), (6, None)}


def test_near_copies_of_an_empty_table(spark):
    assert near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_overlaps():
    a, b = np.array([1, 2, 3]), np.array([3, 4])
    assert overlaps([a, b, a]).tolist() == [[3, 1, 3], [1, 2, 1], [3, 1, 3]]


def test_connected_groups(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (7, 7)] + [(200, i) for i in range(201, 260)]
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 if i < 100 else 100 if i < 200 else 200 for pair in links for i in pair}
    assert leaders(np.array([3, 2]), np.array([2, 1]), 5).tolist() == [0, 1, 1, 1, 4]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    x = [(c * rng.uniform(0.5, 3) + rng.normal(size=16) * 0.25).tolist() for c in centres for _ in range(12)] + [centres[0].tolist()] * 4
    odd = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] * 16, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, 0) for i, v in enumerate(x + odd)]
    unit = np.array(x) / np.linalg.norm(x, axis=1)[:, None]
    near = [(int(i), int(j)) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.9)) if i < j] + [(len(rows) - 2, len(rows) - 1)]
    found = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.component_id, r.n_links) for r in found} == groups(range(len(rows)), near)


@pytest.mark.parametrize("directions", [16, 64])
def test_most_links_just_above_the_threshold_are_found(spark, directions):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, directions))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(1, keepdims=True) * x
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = 0.905
    pairs = np.concatenate([x, cosine * x + (1 - cosine ** 2) ** 0.5 * side])
    near = np.argwhere(np.triu(pairs @ pairs.T >= 0.9, 1))
    pairs = pairs @ np.linalg.qr(rng.normal(size=(64, directions)))[0].T
    found = link_embeddings(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(pairs)], "vec_id long, embedding array<double>"))
    links = {r.vec_id: (r.component_id, r.n_links) for r in found.collect()}
    true = groups(range(6000), near.tolist())
    assert sum(n for _, n in links.values()) >= 0.95 * 2 * len(near)
    assert all(links[i][1] <= true[i][1] and links[i][0] >= true[i][0] for i in links)
    alone = [i for i in range(3000) if true[i] == true[i + 3000] == (i, 1)]
    linked = [i for i in alone if links[i][1]]
    assert len(linked) >= 0.95 * len(alone) > 2000
    assert all(links[i] == links[i + 3000] == (i, 1) for i in linked)


def test_embedding_links_without_usable_vectors(spark):
    found = link_embeddings(spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 1, True), (2, 0, 2, True)]


@pytest.mark.parametrize("changed", [0, 1, 3])
def test_passages_with_replaced_words(spark, changed):
    items = [(i, prose(1000 + i, 15 + i)) for i in range(10)] + [(98, None), (99, "")]
    texts = [f"{prose(i, 40)}. {replaced(t, random.Random(i).sample(range(15), changed)).upper()}, {prose(i + 50, 30)}"
             for i, t in items[:10]]
    texts += [prose(i, 500) for i in range(200, 220)] + [None, "", items[0][1], items[0][1]]
    found = contaminated(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*((i, i) for i in range(10)), (32, 0), (33, 0)}
    assert all(r["at"] == 40 for r in found if r.doc_id < 10 and not changed)


def test_passages_with_too_many_replaced_words(spark):
    text = prose(3, 15)
    docs = documents(spark, [replaced(text, [2, 5, 8, 11, 13])])
    assert contaminated(docs, spark.createDataFrame([(1, text)], "item_id long, text string")).count() == 0
    assert contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
