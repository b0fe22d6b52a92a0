"""Mixing sources to target weights by cube-method balanced sampling.

Each source has a target number of words.  Its documents are all taken
``target / size`` times on average: the whole part of that number surely, the
rest with a probability.  The cube method turns these probabilities into 0 or
1 while it keeps the expected number of documents and of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.graphs import group_starts, whole_groups
from gamelens.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3.0
BLOCK = 4096  # documents balanced at once
EDGE = 1e-9   # probabilities this near to 0 or 1 are settled


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to sources (source, source_size); one row per source.

    Sources in the order of their names, null last, weigh ``weights`` in turn,
    and share the sum of all sizes.  No target exceeds ``most`` times its
    source's size: what is over goes to the others by weight.  With the sources
    in the order of ``most * size / weight``, the capped ones come first, so
    running sums give the level at which the rest share.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    by_room = Window.orderBy("room", F.col("source").isNull(), F.col("source").cast("binary"))
    every, before = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), \
        by_room.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(most)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    # The first source that the level leaves below its cap sets it for all that follow.
    return (sources.withColumn("weight", weight).withColumn("cap", cap).withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("share", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(every))
            .withColumn("target", F.least("cap", F.coalesce(F.col("share.level") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target"))


def flight(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Settle probabilities at 0 or 1, all but two at most, without moving their sum or that of ``p * size``.

    Three open documents at a time move along the one direction that changes
    neither sum, until one of them is settled; the side is drawn so that every
    probability stays right on average.
    """
    p = p.astype(float).copy()
    todo = [int(i) for i in np.flatnonzero((p > EDGE) & (p < 1 - EDGE))][::-1]
    draws = iter(rng.random(len(todo) + 1).tolist())
    q, s = p.tolist(), size.astype(float).tolist()
    held: list[int] = []
    while len(held) + len(todo) >= 3:
        while len(held) < 3:
            held.append(todo.pop())
        a, b, c = held
        u = (s[b] - s[c], s[c] - s[a], s[a] - s[b])
        if u == (0.0, 0.0, 0.0):
            u = (1.0, -1.0, 0.0)
        up = min(((1 - q[i]) / d if d > 0 else -q[i] / d) for i, d in zip(held, u) if d)
        down = min((q[i] / d if d > 0 else (q[i] - 1) / d) for i, d in zip(held, u) if d)
        move = up if next(draws) * (up + down) < down else -down
        for i, d in zip(held, u):
            q[i] += move * d
        open_ = [i for i in held if EDGE < q[i] < 1 - EDGE]
        if len(open_) == 3:  # rounding left the settled one just open
            near = min(open_, key=lambda i: min(q[i], 1 - q[i]))
            open_.remove(near)
            q[near] = float(round(q[near]))
        held = open_
    out = np.array(q)
    out[out <= EDGE], out[out >= 1 - EDGE] = 0, 1
    return out


def landing(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the last open documents: the choice whose words come nearest to those expected."""
    left = np.flatnonzero((p > 0) & (p < 1))
    choices = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
    out = p.copy()
    out[left] = choices[np.argmin(abs(choices @ size[left] - p[left] @ size[left]))]
    return out


def _balance(last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["group", "block"]):
            starts = np.append(group_starts(table, ["group", "block"]), table.num_rows)
            p, size = table.column("p").to_numpy().copy(), table.column("size").to_numpy()
            for i, j in zip(starts[:-1], starts[1:]):
                seed = [int(table.column(c)[i].as_py()) & 0xFFFFFFFF for c in ("group", "block")]
                p[i:j] = flight(p[i:j], size[i:j], np.random.default_rng(seed))
                if last:
                    p[i:j] = landing(p[i:j], size[i:j])
            at = table.schema.get_field_index("p")
            yield from table.set_column(at, "p", pa.array(p)).to_batches()
    return run


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, repeats).

    ``size`` counts words, runs of characters other than ASCII white space; a
    null text has none and is not taken.  ``repeats`` is 0, 1, ... up to
    ``most`` rounded up for the mean, never above it for a whole ``most``.
    Equal inputs give equal results: draws depend on ids only.  A source
    without words has the target 0.

    Large sources are balanced in blocks of a few thousand documents.  Each
    leaves two undecided at most, and these are balanced again until one block
    is left per source; only that one is rounded.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = targets.withColumnRenamed("source", "its_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(F.broadcast(targets) if targets.count() <= 100_000 else targets,
                      F.col("source").eqNullSafe(F.col("its_source"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor(rate + EDGE).alias("sure"),
        F.greatest(F.lit(0.0), rate - F.floor(rate + EDGE)).alias("p"),
        F.xxhash64(F.coalesce("source", F.lit("\0"))).alias("group"))
    settled = (F.col("size") == 0) | (F.col("p") <= EDGE)
    done = [rows.filter(settled).withColumn("p", F.lit(0.0))]
    open_ = stored(rows.filter(~settled), "open")
    while True:
        sizes = open_.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        last = (sizes.agg(F.max("blocks")).first()[0] or 1) == 1
        dealt = open_.join(F.broadcast(sizes) if sizes.count() <= 100_000 else sizes, "group").withColumn(
            "block", F.pmod(F.xxhash64("doc_id", F.lit(len(done))), "blocks")).drop("blocks")
        moved = stored(dealt.repartition("group", "block").sortWithinPartitions("group", "block", "doc_id", "size")
                       .mapInArrow(_balance(last), dealt.schema), "balanced").drop("block").select(*rows.columns)
        if last:
            done.append(moved)
            break
        done.append(moved.filter("p = 0 or p = 1"))
        open_ = moved.filter("p > 0 and p < 1")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    repeats = F.when(F.col("size") > 0, F.col("sure") + F.round("p")).otherwise(0).cast("long")
    return out.select("doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"))
