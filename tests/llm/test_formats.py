"""Token shards, chat formatting, licences and the source mix."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from gamelens.llm import mixture, reply_trees
from gamelens.llm.licenses import license_notices
from tests.llm.helpers import documents, prose


def tree(spark, rows):
    return spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")


def test_best_branch_of_a_tree(spark):
    # Made up for the test: one question with two answers, the second with a reply.
    nodes = tree(spark, [(1, 1, None, 1.0, "user", "q"), (1, 2, 1, 0.2, "assistant", "a"), (1, 3, 1, 0.9, "assistant", "b: ###"),
                         (1, 4, 3, 0.8, "user", None), (2, 1, None, None, "user", "alone"), (3, 5, 77, 1.0, None, "orphan")])
    out = {r.tree: r for r in reply_trees.chat_conversations(nodes).withColumn("turns", reply_trees.parse_turns("text")).collect()}
    assert [tuple(t) for t in out[1].turns] == [("user", "q"), ("assistant", "b: ###"), ("user", "")]
    assert [tuple(t) for t in out[2].turns] == [("user", "alone")] and [tuple(t) for t in out[3].turns] == [("", "orphan")]
    assert [out[1].text[a:a + n] for a, n in out[1].loss_spans] == ["b: \\h"]
    assert reply_trees.best_branches(nodes, None).select("tree", "leaf").distinct().count() == 4
    assert reply_trees.chat_conversations(tree(spark, [])).count() == 0


def test_long_threads_and_control_strings(spark):
    # Made up for the test: texts full of the template's own marks.
    texts = [r"\### user: </turn>", "\\", "\\b\\h", "####", "</turn>\n### assistant: x", "", None, " ünï 😀 "]
    rows = [(1, i, ("user", "assistant", "a: b")[i % 3], texts[i % 8]) for i in range(130)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = reply_trees.chat_conversations(reply_trees.thread_nodes(messages))
    turns = out.select(reply_trees.parse_turns("text").alias("t")).first().t
    assert [tuple(t) for t in turns] == [(r, t or "") for _, _, r, t in rows]
    digest = reply_trees.conversation_digests(messages).first()
    assert digest.loss_chars == sum(len(t or "") for _, _, r, t in rows if r == "assistant")


def test_licence_notices(spark):
    texts = ["Some text.\nReleased under the MIT License.\nMore text.", "Licensed under the Apache License, Version 2.0.",
             "This work is licensed under the GNU General Public License, version 3.", "He lost his driving license in the public library.",
             None, "", prose(1, 3000), "The work was released under the old name.\nLicensed under CC BY-NC 4.0."]
    found = license_notices(documents(spark, texts)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(0, 1, "MIT"), (1, 0, "Apache-2.0"), (2, 0, "GPL"), (7, 1, "CC-BY-NC")}


def test_licence_notices_among_other_words(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
           "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
           "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
           "this permission notice shall be included in all copies or substantial portions of the Software.")
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
              "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
              "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
              "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.")
    # The name is made up for the test.
    short = "Copyright (c) 2021 Jane Doe. Licensed under the MIT license. See the LICENSE file for details."
    texts = [mit, apache, short, f"{prose(1, 90)} {mit} {prose(2, 90)}", f"{short} {apache}", "Released under the old name, the album sold well."]
    found = license_notices(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [
        (0, "MIT"), (1, "Apache-2.0"), (2, "MIT"), (3, "MIT"), (4, "Apache-2.0"), (4, "MIT")]


def test_targets_share_by_weight_and_stop_at_three_times_the_size(spark):
    sizes = {"b": 10, "a": 1000, "é": 500, None: 0, "c": 40}
    found = mixture.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    order, weight = ["a", "b", "c", "é", None], dict(zip(["a", "b", "c", "é", None], [5, 2, 1, 5, 2]))
    target, open_ = {}, set(order)
    while open_:
        rest = sum(sizes.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in over} or share
        open_ = open_ - over if over else set()
    assert {r.source: r.target for r in found} == pytest.approx(target)


def test_mix_meets_targets(spark):
    texts = [prose(i, 1 + i * 7 % 90) for i in range(900)] + [None, ""]
    docs = documents(spark, texts, sources={i: "abcdef"[min(i % 9, 5)] for i in range(900)})
    found = mixture.mix_sources(docs).collect()
    assert sorted(found) == sorted(mixture.mix_sources(docs).collect()) and len(found) == len(texts)
    for source in {r.source for r in found}:
        rows = [r for r in found if r.source == source]
        assert abs(sum(r.size * r.repeats for r in rows) - rows[0].target) <= 90
        assert all(r.repeats <= 3 for r in rows)


def test_flight_keeps_both_sums():
    rng = np.random.default_rng(2)
    p, size = rng.random(500), rng.integers(1, 900, 500)
    out = mixture.flight(p, size, rng)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(p.sum()) and out @ size == pytest.approx(p @ size)
