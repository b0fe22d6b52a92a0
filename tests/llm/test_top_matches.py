"""Exact vector search against scoring every pair."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from gamelens.llm.top_matches import top_matches

COLUMNS = "vec_id long, embedding array<float>, score double, v string, leaf long"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0.5, "x", 7) for i, v in rows], COLUMNS)


def brute_force(rows, k, step):
    """Each query's ``k`` best, as (query_id, rank, vec_id, score)."""
    fit = [(i, [math.floor(256 * c) for c in v]) for i, v in rows
           if i is not None and v is not None and all(c is not None and abs(c) < 2 ** 15 for c in v)]
    best = {}
    for q, a in fit:
        for i, b in fit:
            if q % step == 0 and q != i and len(a) == len(b):
                score = sum(x * y for x, y in zip(a, b))
                best.setdefault(q, {})[i] = max(score, best.get(q, {}).get(i, score))
    return {(q, r + 1, i, s) for q, found in best.items()
            for r, (i, s) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:k])}


def found(df):
    rows = [tuple(r) for r in df.select("query_id", "rank", "vec_id", "score").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("shards", [1, 7])
def test_equals_brute_force_with_groups_and_odd_rows(spark, shards):
    rng = random.Random(4)
    # Binary fractions, so that a stored float is the number given here.
    near = lambda c, spread: [x + rng.randint(-spread, spread) / 256 for x in c]
    centres = [[rng.randint(-256, 256) / 256 for _ in range(6)] for _ in range(9)]
    rows = [(i, near(rng.choice(centres), 20)) for i in range(600)]
    rows += [(i, centres[0]) for i in range(600, 900)]             # a third are copies of one vector
    rows += rows[:5] * 3 + [(10, centres[3]), (11, centres[0])]    # repeated rows, ids with two vectors
    rows += [(1000, None), (1010, [1.0, None]), (1020, [float("nan")] * 6), (1030, [float("inf")] * 6), (1040, [0.0] * 6),
             (None, centres[0]), (1050, [1.0, 2.0]), (1060, [3.0, 1.0]), (1070, [1e30] * 6), (1080, [1.0])]
    rng.shuffle(rows)
    assert found(top_matches(table(spark, rows), F.col("vec_id") % 10 == 0, shards=shards)) == brute_force(rows, 5, 10)


def test_few_rows_large_numbers_and_empty_tables(spark):
    rows = [(0, [30000.0, 0.00390625]), (10, [30000.0, 0.0]), (3, [-30000.0, 1.0])]
    assert found(top_matches(table(spark, rows), F.col("vec_id") % 10 == 0)) == brute_force(rows, 5, 10)
    assert found(top_matches(table(spark, rows), F.col("vec_id") == 77)) == set()
    empty = top_matches(table(spark, []), F.col("vec_id") % 10 == 0)
    assert empty.columns == ["query_id", "rank", "vec_id", "score"] and not empty.collect()
