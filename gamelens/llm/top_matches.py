"""Exact search for the vectors with the highest inner products, by ball trees.

A coarse tree deals the vectors to shards, each within a ball.  A query first
searches the shard that it falls into.  Its k-th best score there goes with it
to the others, and only to those whose ball may hold a higher one.  Within a
shard a tree of balls is searched branch by branch, the most promising first,
for all queries of a block at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.storage import stored

SAMPLE = 1 << 16     # vectors that the coarse tree is built from
SHARDS = 4096        # leaves of the coarse tree, at most
SHARD_SIZE = 1 << 20  # components of a shard's vectors, while the coarse tree can have more leaves
LARGEST = 1 << 24    # components of a shard's vectors, at most
QUERIES = 4096       # queries that search a shard together
LEAF = 512           # vectors in a leaf
LIMIT = 1 << 23      # scaled components must be smaller, so that inner products fit a long


class BallTree:
    """Nested balls over the rows of ``x``; every inner one is cut at the median between two far points."""

    def __init__(self, x: np.ndarray, leaf: int = LEAF):
        self.x, self.order = x, np.arange(len(x))
        self.nodes: list[tuple] = []  # centre, radius, first, end, (left, right, direction, cut) or None
        self._grow(0, len(x), leaf)
        self.x = x[self.order]

    def _grow(self, first: int, end: int, leaf: int) -> int:
        rows, at = self.order[first:end], len(self.nodes)
        part = self.x[rows]
        centre = part.mean(0)
        far = np.linalg.norm(part - centre, axis=1)
        self.nodes.append((centre, far.max(), first, end, None))
        if end - first > leaf and far.max() > 0:
            a = part[far.argmax()]
            direction = part[np.linalg.norm(part - a, axis=1).argmax()] - a
            along, half = part @ direction, (end - first) // 2
            order = np.argsort(along, kind="stable")
            self.order[first:end] = rows[order]
            kids = self._grow(first, first + half, leaf), self._grow(first + half, end, leaf)
            self.nodes[at] = (*self.nodes[at][:4], (*kids, direction, along[order[half]]))
        return at

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The node number of the leaf that each row of ``x`` falls into."""
        at = np.zeros(len(x), np.int64)
        for i, (*_, kids) in enumerate(self.nodes):  # a node comes before those below it
            if kids:
                here = np.flatnonzero(at == i)
                at[here] = np.where(x[here] @ kids[2] < kids[3], kids[0], kids[1])
        return at


def upper_bound(q: np.ndarray, centre: np.ndarray, radius: np.ndarray | float) -> np.ndarray:
    """No vector of the ball has a higher inner product with the rows of ``q``, rounding allowed for."""
    bound = q @ centre.T + np.multiply.outer(np.linalg.norm(q, axis=1), radius)
    return bound + 1e-9 * np.abs(bound) + 1e-6


class Search:
    """The ``k`` best of a tree's vectors for many queries: ``scores`` and ``found`` ids, best first.

    Ties go to the smaller id; an id that has several vectors counts with its
    best.  A query's own id is left out, and so are scores below its ``floor``.
    """

    def __init__(self, tree: BallTree, ids: np.ndarray, q: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
        self.tree, self.ids, self.q, self.own, self.floor, self.k = tree, ids[tree.order], q, own, floor, k
        self.scores = np.full((len(q), k), np.iinfo(np.int64).min)
        self.found = np.zeros((len(q), k), np.int64)
        # Doubles are exact for such products, and much faster than integers.
        top = np.abs(q).max(initial=0) * np.abs(tree.x).max(initial=0) * q.shape[1]
        self.kind = np.float64 if top < 1 << 53 else np.int64
        self.visit(0, np.arange(len(q)))

    def visit(self, node: int, active: np.ndarray) -> None:
        """Search below ``node`` for those of the ``active`` queries that may still find something there."""
        centre, radius, first, end, kids = self.tree.nodes[node]
        bound = upper_bound(self.q[active], centre, radius)
        active = active[bound >= np.maximum(self.floor[active], self.scores[active, -1])]
        if not len(active):
            return
        if kids:
            left, right = (self.tree.nodes[i] for i in kids[:2])
            gain = upper_bound(self.q[active], right[0], right[1]).sum() > upper_bound(self.q[active], left[0], left[1]).sum()
            for i in (kids[1], kids[0]) if gain else kids[:2]:
                self.visit(i, active)
            return
        score = (self.q[active].astype(self.kind) @ self.tree.x[first:end].T.astype(self.kind)).astype(np.int64)
        least = np.maximum(self.floor[active], self.scores[active, -1])
        row, col = np.nonzero((score >= least[:, None]) & (self.ids[first:end] != self.own[active][:, None]))
        if len(row):
            self.keep(active[row], self.ids[first + col], score[row, col])

    def keep(self, row: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Merge new scores into the best of their queries."""
        old = np.unique(row)
        i, j = np.nonzero(self.scores[old] > np.iinfo(np.int64).min)
        row = np.concatenate([row, old[i]])
        ids, score = np.concatenate([ids, self.found[old[i], j]]), np.concatenate([score, self.scores[old[i], j]])
        order = np.lexsort((-score, ids, row))
        row, ids, score = row[order], ids[order], score[order]
        once = np.append(True, (row[1:] != row[:-1]) | (ids[1:] != ids[:-1]))
        row, ids, score = row[once], ids[once], score[once]
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < self.k
        self.scores[row[best], rank[best]], self.found[row[best], rank[best]] = score[best], ids[best]


def _matrix(table: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    column = table.column("v")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(float).reshape(table.num_rows, length)


def _search(length: int, k: int) -> Callable:
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return schema.empty_table()
        own = queries.column("vec_id").to_numpy()
        hit = Search(BallTree(_matrix(vectors, length)), vectors.column("vec_id").to_numpy(), _matrix(queries, length), own,
                     queries.column("floor").to_numpy(), k)
        row, rank = np.nonzero(hit.scores > np.iinfo(np.int64).min)
        return pa.table([own[row], hit.found[row, rank], hit.scores[row, rank]], schema=schema)
    return run


def _deal(tree: BallTree, leaves: np.ndarray, length: int) -> Callable:
    """Add to vectors the leaf of the coarse tree they fall into, and their distance from its centre."""
    centres = np.stack([tree.nodes[i][0] for i in leaves])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, length)
            leaf = np.searchsorted(leaves, tree.leaf_of(x))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(np.linalg.norm(x - centres[leaf], axis=1))],
                                             names=[*batch.schema.names, "leaf", "far"])
    return run


def _others(centres: np.ndarray, radii: np.ndarray, parts: np.ndarray, length: int) -> Callable:
    """Replace a query's shard (leaf, part) by all others whose ball may hold a score of its floor or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 64) for i in range(0, whole.num_rows, 64)):
                may = upper_bound(_matrix(batch, length), centres, radii) >= batch.column("floor").to_numpy()[:, None]
                row, leaf = np.nonzero(may)
                n = parts[leaf]
                part = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                row, leaf = np.repeat(row, n), np.repeat(leaf, n)
                new = (leaf != batch.column("leaf").to_numpy()[row]) | (part != batch.column("part").to_numpy()[row])
                out = batch.take(pa.array(row[new]))
                yield pa.RecordBatch.from_arrays([out.column("vec_id"), out.column("v"), out.column("floor"), pa.array(leaf[new]),
                                                  pa.array(part[new])], names=["vec_id", "v", "floor", "leaf", "part"])
    return run


def _of_length(vectors: DataFrame, queries: DataFrame, length: int, n: int, k: int, shards: int | None) -> DataFrame:
    """The ``k`` best, or more, of each query among ``n`` vectors of one length."""
    size = max(length, 1)
    sample = np.stack(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, min(SAMPLE, LARGEST // size))).select("v")
                      .toPandas()["v"].to_list()).astype(float).reshape(-1, length)
    shards = shards or min(SHARDS, -(-n * size // SHARD_SIZE))
    tree = BallTree(sample, max(1, -(-len(sample) // shards)))
    leaves = np.array([i for i, node in enumerate(tree.nodes) if node[4] is None])
    columns = "vec_id long, v array<long>, leaf long, far double"
    dealt = stored(vectors.select("vec_id", "v").mapInArrow(_deal(tree, leaves, length), columns), "shards")
    radii, parts = np.zeros(len(leaves)), np.ones(len(leaves), np.int64)
    for leaf, far, count in dealt.groupBy("leaf").agg(F.max("far"), F.count("*")).collect():  # one row per leaf
        radii[leaf], parts[leaf] = far, -(-count * size // LARGEST)
    cut = lambda key: F.pmod(F.xxhash64(F.lit(1), key), F.element_at(F.lit(parts.tolist()), (F.col("leaf") + 1).cast("int")))
    dealt = dealt.withColumn("part", cut("vec_id"))
    home = stored(queries.select("vec_id", "v").mapInArrow(_deal(tree, leaves, length), columns)
                  .withColumn("part", cut("vec_id")).withColumn("floor", F.lit(-(1 << 62))), "queries")

    def search(asked: DataFrame) -> DataFrame:
        """Search each shard for the queries sent to it, at most ``QUERIES`` of them in one group."""
        blocks = asked.groupBy("leaf", "part").agg(F.ceil(F.count("*") / QUERIES).alias("blocks"))
        key = ["leaf", "part", "block"]
        asked = asked.join(blocks, ["leaf", "part"]).withColumn("block", F.pmod(F.xxhash64(F.lit(2), "vec_id"), "blocks"))
        held = dealt.join(blocks, ["leaf", "part"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        return stored(held.select(*key, "vec_id", "v").groupBy(*key).cogroup(asked.select(*key, "vec_id", "v", "floor").groupBy(*key))
                      .applyInArrow(_search(length, k), "query_id long, vec_id long, score long"), "scores")

    near = search(home)
    floors = near.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    rest = home.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("kth", "floor"))
    centres = np.stack([tree.nodes[i][0] for i in leaves])
    others = rest.select("vec_id", "v", "floor", "leaf", "part").mapInArrow(
        _others(centres, radii, parts, length), "vec_id long, v array<long>, floor long, leaf long, part long")
    return near.union(search(others)) if parts.sum() > 1 else near


def top_matches(vectors: DataFrame, queries: Column, k: int = 5, scale: float = 256, shards: int | None = None) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding; ``queries`` is a condition on its
    rows.  Every component ``x`` counts as the integer ``floor(scale * x)``, so
    scores are exact.  All rows but those with the query's own id are searched;
    fewer than ``k`` give fewer rows.  Ties go to the smaller vec_id.

    A row takes no part if its id or vector is null, or if a component is null,
    not finite or 2**23 or more after scaling.  Vectors of different lengths
    don't match.  Repeated rows count once, and an id with several vectors
    counts with the best of them.  An empty table gives no rows.
    """
    number = lambda x: F.floor(x.cast("double") * scale)
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LIMIT))
    rows = vectors.filter("vec_id is not null").filter(F.coalesce(fits, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(queries, F.lit(False)).alias("asks"),
        F.transform("embedding", number).alias("v")).withColumn("k1", F.xxhash64("v")).withColumn("k2", F.hash("v"))
    rows = stored(rows.groupBy("vec_id", "k1", "k2").agg(F.bool_or("asks").alias("asks"), F.first("v").alias("v")), "vectors")
    # Of equal vectors only the k+1 smallest ids can be among the best k of any query.
    held = stored(rows.selectExpr("*", "row_number() over (partition by k1, k2 order by vec_id) as place")
                  .filter(F.col("place") <= k + 1).select("vec_id", "v"), "candidates")
    asked, found = rows.filter("asks"), None
    for length, n in sorted(map(tuple, held.groupBy(F.size("v")).count().collect())):
        same = F.size("v") == length
        part = _of_length(held.filter(same), asked.filter(same), length, n, k, shards)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0L as score").limit(0)
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .selectExpr("query_id", "cast(row_number() over (partition by query_id order by score desc, vec_id) as int) as rank",
                        "vec_id", "score").filter(F.col("rank") <= k))
