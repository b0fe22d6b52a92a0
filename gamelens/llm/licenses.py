"""Licence notices in documents: a trained classifier of paragraphs, checked against templates.

A multinomial logistic regression on word pairs, made sparse by an L1 penalty,
names the licence family of a stretch of text or calls it unknown.  Stretches
are sentences, or overlapping parts of long ones, so that a notice is found
whatever else its paragraph says.  A prediction counts if the stretch also
shares enough word pairs with that family's templates.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm.decontamination import word_array

# Wordings by which the common public licences are announced.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "Licensed under the Apache License, Version 2.0.",
                   "Released under the Apache 2.0 license."],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "Released under the MIT License.", "Licensed under the MIT license.",
            "This project is licensed under the terms of the MIT license."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license."],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
            "This work is licensed under the GNU General Public License, version 3.",
            "Licensed under the GNU GPL version 2 or later.", "Released under the GPL v3 license."],
    "LGPL": ["This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
             "Licensed under the GNU Lesser General Public License, version 2.1.", "Released under the LGPL license."],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3.",
             "This program is distributed under the terms of the GNU Affero General Public License.", "Released under the AGPL license."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, version 2.0."],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0.", "Content is available under CC BY 4.0."],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                 "Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License."],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                 "Licensed under CC BY-NC 4.0.", "Content is available under CC BY-NC 4.0."],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
            "Released under CC0 1.0 into the public domain."],
    "proprietary": ["All rights reserved. No part of this publication may be reproduced without prior written permission.",
                    "Copyright by the publisher. All rights reserved.", "All rights reserved."],
}
UNKNOWN = "unknown"
# Paragraphs that speak of licences, permission or rights but grant none.
OTHER = ["The driver had lost his license the year before and was fined for it.",
         "Under the terms of the agreement the work is to be finished in June.",
         "The library is free and open to the public under the new rules.",
         "He was licensed under state law to practise medicine in version one of the story.",
         "This work is the result of a long cooperation between the two teams.",
         "The program is distributed under the supervision of the ministry.",
         "A license fee was paid to the public broadcaster in the general budget.",
         "The album was released under the name of the band in 2004.",
         "The source of the river is subject to the terms of the treaty.",
         "Permission was granted to any person who asked for a copy of the map.",
         "The text is available in the library and the content is described below.",
         "The rights of the author were discussed in part in the publication.",
         "The film was released in May and the work is now in its second version.",
         "All of the people in the room were reserved and said little.",
         "You can use the terms of the equation to find the value of the variable."]
LEAST_SHARED = 0.6  # of a stretch's or a template's word pairs
SENTENCE = r"(?<=[.!?])\s+(?=[^\p{Ll}\p{N}\s])"  # the gap between two sentences
STEP = 16           # words from one stretch of a long sentence to the next; each has twice as many
BITS, SLOTS = 6, 10  # of the counters, one per template, that share a 64-bit number


def _pairs(words: Column) -> Column:
    """Hashes of neighbouring words, the first one after an opening mark."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.coalesce(F.get(words, i - 1), F.lit("^"))))


def _examples(spark: SparkSession) -> DataFrame:
    """The templates and other paragraphs, whole and with words left out at either end."""
    rows = [{"template": i, "family": k, "text": t}
            for i, (k, t) in enumerate((k, t) for k, v in (*TEMPLATES.items(), (UNKNOWN, OTHER)) for t in v)]
    read = F.from_json(F.lit(json.dumps(rows)), "array<struct<template:int,family:string,text:string>>")
    words = spark.range(1).select(F.inline(read)).withColumn("words", word_array("text"))
    cut = F.explode(F.expr("transform(sequence(0, 3), i -> named_struct('first', i div 2, 'last', i % 2))"))
    return (words.withColumn("cut", cut).withColumn("part", F.col("cut.first") * 2 + F.col("cut.last"))
            .withColumn("words", F.slice("words", F.col("cut.first") + 1, F.size("words") - F.col("cut.first") - F.col("cut.last")))
            .select("template", "family", "part", "words", _pairs(F.col("words")).alias("pairs")))


def train(spark: SparkSession) -> tuple[DataFrame, list[str], list[float], float, list[tuple[str, int]]]:
    """``(weights, families, intercepts, least, templates)``.

    ``weights`` has one row per word pair that any family weighs: ``pair``, its
    weight ``w`` for every family, ``known``, 1 where the family's templates
    hold it, and ``held``, numbers that count 1 for each single template with
    it.  ``templates`` has each one's family and number of pairs.  ``least`` is the lowest probability at which no other paragraph of
    the part held back for calibration passes for a licence.
    """
    examples = _examples(spark).withColumn("terms", F.transform("pairs", lambda p: p.cast("string"))).persist()
    families = sorted(TEMPLATES) + [UNKNOWN]
    labelled = examples.withColumn("label", (F.array_position(F.lit(families), F.col("family")) - 1).cast("double"))
    vectors = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(labelled)
    ready = vectors.transform(labelled)
    model = LogisticRegression(regParam=0.002, elasticNetParam=0.5, maxIter=60, family="multinomial",
                               standardization=False).fit(ready.filter("part < 3"))
    others = model.transform(ready.filter("part = 3")).select("family", "probability").collect()
    least = max([0.5, *(max(r.probability[:-1]) for r in others if r.family == UNKNOWN)])
    weights = model.coefficientMatrix.toArray().T
    known = {k: {p for r in examples.filter(F.col("family") == k).select("pairs").collect() for p in r.pairs} for k in TEMPLATES}
    whole = [(r.family, set(r.pairs)) for r in examples.filter((F.col("family") != UNKNOWN) & (F.col("part") == 0))
             .orderBy("template").select("family", "pairs").collect()]
    held = lambda pair: [sum(1 << BITS * i for i, (_, pairs) in enumerate(whole[at:at + SLOTS]) if pair in pairs)
                         for at in range(0, len(whole), SLOTS)]
    rows = [{"pair": int(t), "w": w.tolist(), "known": [int(int(t) in known.get(k, ())) for k in families], "held": held(int(t))}
            for t, w in zip(vectors.vocabulary, weights)]
    examples.unpersist()
    table = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(rows)), "array<struct<pair:bigint,w:array<double>,known:array<int>,held:array<bigint>>>")))
    return table, families, model.interceptVector.toArray().tolist(), float(least), [(k, len(pairs)) for k, pairs in whole]


def license_notices(docs: DataFrame) -> DataFrame:
    """Paragraphs of documents (doc_id, text) that announce a licence.

    One row per paragraph and licence family: ``doc_id``, ``paragraph`` (its
    number from 0; a paragraph ends at a line break), ``family``,
    ``probability`` and ``shared``, both of the paragraph's most probable
    stretch.  ``shared`` is the part of the stretch's word pairs that the
    family's templates hold, or the part of one template's pairs that the
    stretch holds, if that is more.  Paragraphs of the unknown class are left
    out, as are null and empty texts.

    A stretch without any weighed word pair is unknown by the intercepts
    alone, so only matching pairs leave the scan.
    """
    table, families, intercepts, least, templates = train(docs.sparkSession)
    n, m = range(len(families)), range(-(-len(templates) // SLOTS))
    table = table.select("pair", *(F.col("w")[i].alias(f"w{i}") for i in n), *(F.col("known")[i].alias(f"k{i}") for i in n),
                         *(F.col("held")[i].alias(f"h{i}") for i in m))
    words = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
             .select("doc_id", "paragraph", F.posexplode(F.split("line", SENTENCE)).alias("sentence", "line"))
             .select("doc_id", "paragraph", "sentence", word_array("line").alias("words")))
    pairs = words.select("doc_id", "paragraph", "sentence", F.size("words").alias("size"),
                         F.posexplode(_pairs(F.col("words"))).alias("at", "pair"))
    step = F.floor(F.col("at") / STEP)
    last = F.greatest(F.ceil(F.col("size") / STEP) - 2, F.lit(0))
    key = ["doc_id", "paragraph", "sentence", "stretch", "n"]
    sums = (pairs.join(F.broadcast(table), "pair")
            .withColumn("stretch", F.explode(F.sequence(F.greatest(step - 1, F.lit(0)), F.least(step, last))))
            .withColumn("n", F.least(F.col("size") - F.col("stretch") * STEP, F.lit(2 * STEP)))
            .dropDuplicates([*key, "pair"]).groupBy(*key)
            .agg(*(F.sum(f"{c}{i}").alias(f"{c}{i}") for c, r in (("w", n), ("k", n), ("h", m)) for i in r)))
    logits = [F.col(f"w{i}") + intercepts[i] for i in n]
    top = F.greatest(*logits)
    total = sum((F.exp(x - top) for x in logits[1:]), F.exp(logits[0] - top))

    def shared(i: int, family: str) -> Column:
        held = (F.shiftright(f"h{j // SLOTS}", j % SLOTS * BITS).bitwiseAND(F.lit((1 << BITS) - 1)) / size
                for j, (k, size) in enumerate(templates) if k == family)
        return F.greatest(F.col(f"k{i}") / F.col("n"), *held)

    best = F.greatest(*(F.struct(x.alias("logit"), F.lit(k).alias("family"), shared(i, k).alias("shared"))
                        for i, (k, x) in enumerate(zip(families, logits)) if k != UNKNOWN))
    found = (sums.select("doc_id", "paragraph", best.alias("best"), (F.exp(F.col("best.logit") - top) / total).alias("probability"))
             .filter((F.col("probability") > least) & (F.col("best.shared") >= LEAST_SHARED)))
    return (found.groupBy("doc_id", "paragraph", "best.family").agg(F.max(F.struct("probability", "best.shared")).alias("best"))
            .select("doc_id", "paragraph", "family", "best.*"))
