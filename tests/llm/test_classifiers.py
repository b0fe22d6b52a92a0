"""Accuracy of the trained classifiers on texts they have not learned from, and odd rows."""

from __future__ import annotations

import numpy as np

from gamelens.llm import language_id, quality, toxicity
from tests.llm.helpers import DOCS, documents, prose

ODD = [None, "", "12 34 !!", "x" * 50_000]
LABELS = "doc_id long, quality int, toxic int"


def test_languages(spark):
    parts = {"aa": "ka ki ko ku ma".split(), "bb": "lör ün äst ich en".split(), "cc": "ção que mente los as".split()}
    texts = [prose(i, 60, parts["abc"[i % 3] * 2]) for i in range(240)] + ODD
    docs = documents(spark, texts, langs={i: "abc"[i % 3] * 2 for i in range(240)})
    found = {r.doc_id: r for r in language_id.languages(docs).collect()}
    held = [i for i in range(240) if found[i].held_out]
    assert len(held) > 40 and all(found[i].lang_pred == "abc"[i % 3] * 2 for i in held)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (240, 241, 242))
    assert language_id.languages(spark.createDataFrame([], DOCS)).count() == 0
    assert {r.lang_pred for r in language_id.languages(documents(spark, ["some text"])).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    parts = {"aa": "ka ki ko ku ma".split(), "bb": "lör ün äst ich en".split(), "cc": "ção que mente los as".split()}
    langs = {i: "cc" if i % 1000 == 7 else "ab"[i % 2] * 2 for i in range(3000)}
    docs = documents(spark, [prose(i, 40, parts[k]) for i, k in langs.items()], langs=langs)
    found = {r.doc_id: r.lang_pred for r in language_id.languages(docs).collect()}
    assert found == langs


def test_code_switched_text():
    a, b = "ka ki ko ku ma".split(), "lör ün äst ich en".split()
    model = language_id.fit([prose(i, 80, (a, b)[i % 2]) for i in range(60)], ["aa", "bb"] * 30)
    shares = model.shares(language_id.Words([prose(98, 30, a) + " " + prose(99, 10, b)]))
    assert np.allclose(shares, [[0.75, 0.25]], atol=0.06)


def test_spans_of_code_switched_text(spark):
    a, b = "ka ki ko ku ma".split(), "lör ün äst ich en".split()
    first, second = prose(98, 30, a), prose(99, 25, b)
    texts = [prose(i, 80, (a, b)[i % 2]) for i in range(60)] + [f"😀 {first}, {second}.", None, "12 34", ""]
    docs = documents(spark, texts, langs={i: ("aa", "bb")[i % 2] for i in range(60)})
    found = [r for r in language_id.language_spans(docs).orderBy("doc_id", "start").collect() if r.doc_id >= 60]
    assert [(r.doc_id, texts[60][r.start:r.start + r.length], r.language) for r in found] == [(60, first, "aa"), (60, second, "bb")]
    assert all(0.9 < r.probability <= 1 for r in found)


def test_quality(spark):
    texts = [prose(i, 120) if i % 3 else " ".join(w + "###" for w in prose(i, 120).upper().split()) for i in range(400)] + ODD
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(400)] + [(401, None, None), (999, 1, 1)], LABELS)
    found = {r.doc_id: r for r in quality.quality_scores(documents(spark, texts), labels).collect()}
    held = [i for i in range(400) if found[i].held_out]
    assert np.mean([found[i].predicted == (i % 3 > 0) for i in held]) > 0.95
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    assert quality.quality_scores(documents(spark, ODD), labels.limit(0)).count() == len(ODD)


def test_isotonic_pools_what_falls():
    x, y = quality.isotonic(np.array([0.1, 0.2, 0.3]), np.array([0, 5, 1]), np.array([5, 10, 5]))
    assert x.tolist() == [0.1, 0.1, 0.2, 0.3] and np.allclose(y, [0, 0, 0.4, 0.4])


def test_toxicity(spark):
    # Made up for the test: "grunk" stands for a swear word that only labels can teach.
    texts = [prose(i, 90) + (" you grunkel grunkeling idiot" if i % 5 == 0 else "") for i in range(500)] + ODD
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(500)] + [(501, None, None)], LABELS)
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all(found[i].predicted == (i % 5 == 0) for i in range(500) if found[i].held_out)
    assert all(found[500 + i].predicted == 0 for i in range(len(ODD)))
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted == 0 for r in found.values())
    assert {r.predicted for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0}
