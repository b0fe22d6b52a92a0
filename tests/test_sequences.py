"""Running values cut into blocks equal per-key windows, also with one hot key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gamelens.operators.sequences import ordered_scan


@pytest.mark.parametrize("width", [1000, 300, 130, 1])
def test_scan_matches_windows_with_hot_key(spark, width):
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 40)}"
        rows.append((key, rnd.randint(0, 900), f"e{i:05d}", rnd.randint(1, 99), rnd.random() < 0.05))
    # A few exact repeats and a key of one row.
    rows += rows[:5] + [("lonely", 1, "e_only", 3, True)]
    df = spark.createDataFrame(rows, "k string, ts int, eid string, v long, flag boolean")
    out = ordered_scan(df, ["k"], ["ts", "eid"], F.floor(F.col("ts") / width), sum_col="v", prev_col="v", reset_flag="flag")
    w = Window.partitionBy("k").orderBy("ts", "eid")
    ref = (df.withColumn("n", F.row_number().over(w))
             .withColumn("s", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("p", F.lag("v").over(w))
             .withColumn("g", F.coalesce(F.sum(F.col("flag").cast("int"))
                                          .over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("since", F.row_number().over(Window.partitionBy("k", "g").orderBy("ts", "eid"))))
    got = sorted((r.k, r.ts, r.eid, r.seq_n, r.seq_sum, r.seq_prev, r.seq_since) for r in out.collect())
    exp = sorted((r.k, r.ts, r.eid, r.n, r.s, r.p, r.since) for r in ref.collect())
    # Exact repeats tie on the order keys; compare them as multisets of values per key.
    assert len(got) == len(exp) == len(rows)
    assert sorted((g[0], g[3], g[4]) for g in got) == sorted((e[0], e[3], e[4]) for e in exp)
    assert sorted((g[0], g[3], g[5], g[6]) for g in got) == sorted((e[0], e[3], e[5], e[6]) for e in exp)
