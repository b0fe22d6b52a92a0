"""Connected groups: within one batch (numpy) and over a whole table (Spark)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.storage import stored


def leaders(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 with links ``a``-``b``: the smallest node reachable from each."""
    lead = np.arange(n)
    while True:
        low = np.minimum(lead[a], lead[b])
        new = lead.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, lead[a], low)
        np.minimum.at(new, lead[b], low)
        new = new[new]
        if (new == lead).all():
            return lead
        lead = new


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup a partition sorted by ``keys`` into tables that never cut a group in two."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        edge = group_starts(batch, keys)[-1]
        first = {k: batch.column(k)[0] for k in keys}
        if rest and any(rest[-1].column(k)[-1] != v for k, v in first.items()):
            yield pa.Table.from_batches(rest)
            rest = []
        if edge:
            yield pa.Table.from_batches([*rest, batch.slice(0, edge)])
            rest = []
        rest.append(batch.slice(edge))
    if rest:
        yield pa.Table.from_batches(rest)


def group_starts(table: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new group of ``keys`` (without nulls) begins."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for k in keys:
        v = table.column(k).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) \
            else table.column(k).to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` of all nodes in ``links`` (a, b): the smallest node reachable.

    Every round links each node's larger neighbours to its smallest one, then
    its smaller neighbours likewise, until nothing changes.  The number of
    links never grows, and minima are taken before rows are shuffled, so a
    node with very many links costs no single task.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                              F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                            .alias("x")).select("x.*")
        links = stored(small.filter("a <> b").distinct(), "links")


def block_pairs(df: DataFrame, group: list[str], size: int, row_key: str) -> DataFrame:
    """Deal each group's rows into small groups that together hold every pair of its rows.

    A group of more than ``size`` rows is cut into blocks, and each pair of
    blocks becomes a group of its own, so that one large group is spread over
    many tasks.  Blocks grow with the group beyond 64 of them, which bounds the
    copies of a row.  Adds ``block``, ``first`` and ``second``: count only rows
    of different blocks where ``first`` and ``second`` differ.
    """
    sizes = df.groupBy(*group).agg(F.count("*").alias("_n")).filter("_n > 1")
    blocks = F.least(F.ceil(F.col("_n") / size), F.lit(64)).cast("int")
    return (df.join(sizes, group)
              .withColumn("_blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64(row_key), F.col("_blocks")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
              .withColumn("first", F.least("block", "_other")).withColumn("second", F.greatest("block", "_other"))
              .drop("_n", "_blocks", "_other"))
