"""Near-duplicate embeddings: product quantisation over inverted lists.

Vectors are scaled to length 1 and filed under their nearest coarse centre.
What is left of each is coded by one centre per subspace.  A query compares
itself with a list's codes through tables of its inner products with those
centres, and computes exact cosines for what the codes cannot rule out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.graphs import connected, group_starts, leaders, whole_groups
from gamelens.llm.storage import stored

THRESHOLD = 0.9
SAMPLE = 20_000  # vectors that the centres are fitted on
BLOCK = 1024     # vectors or queries of a list handled together
PAIRS = 1 << 16  # pairs compared at once
FOUND = 0.99     # of links at the threshold between two lists: the part that probing must reach
MOVED = 4096     # sample vectors that this is judged by, see Index.step


def kmeans(x: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """At most ``k`` centres of the rows of ``x``."""
    rng = np.random.default_rng(seed)
    centres = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        near = np.argmax(x @ centres.T - (centres ** 2).sum(1) / 2, 1)
        count = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
        centres[count == 0] = x[rng.integers(0, len(x), (count == 0).sum())]
    return centres


@dataclass
class Index:
    """Coarse centres, and per subspace the columns it covers with their code centres."""

    coarse: np.ndarray
    columns: list[np.ndarray]
    codes: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, subspaces: int = 8, codes: int = 64) -> Index:
        coarse = kmeans(x, lists)
        rest = x - coarse[np.argmax(x @ coarse.T - (coarse ** 2).sum(1) / 2, 1)]
        columns = np.array_split(np.arange(x.shape[1]), min(subspaces, x.shape[1]))
        return cls(coarse, columns, [kmeans(rest[:, c], codes) for c in columns])

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each row: its list, its codes, and the length of what the codes leave out."""
        near = np.argmax(x @ self.coarse.T - (self.coarse ** 2).sum(1) / 2, 1)
        rest = x - self.coarse[near]
        code = np.stack([np.argmax(rest[:, c] @ k.T - (k ** 2).sum(1) / 2, 1) for c, k in zip(self.columns, self.codes)], 1)
        for i, (c, k) in enumerate(zip(self.columns, self.codes)):
            rest[:, c] -= k[code[:, i]]
        return near, code.astype(np.uint8), np.linalg.norm(rest, axis=1)

    def ways(self, x: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Of each row and list: how far the row is from the plane halfway between its own centre and the list's."""
        square = (self.coarse ** 2).sum(1)
        far = square - 2 * x @ self.coarse.T
        apart = np.sqrt(np.maximum(square[near][:, None] + square - 2 * self.coarse[near] @ self.coarse.T, 0))
        return (far - far[np.arange(len(x)), near][:, None]) / np.maximum(2 * apart, 1e-12)

    def step(self, x: np.ndarray, threshold: float) -> float:
        """How far to probe for links of ``threshold``, judged by the rows of ``x``.

        A linked vector of another list lies beyond the plane between the two
        centres, so the length of the difference, the reach, is always enough.
        Most links cross the plane much nearer, depending on how many directions
        the vectors vary in.  The step is what ``FOUND`` of the links between two
        lists need: of those among the rows, and, as there may be few, of links
        made by moving a row towards its nearest neighbour until their cosine is
        ``threshold``, whichever need more.
        """
        lists = lambda v: np.argmax(v @ self.coarse.T - (self.coarse ** 2).sum(1) / 2, 1)
        near, true, made = lists(x), [], []
        for at in range(0, min(len(x), MOVED), 256):
            part, own = x[at:at + 256], near[at:at + 256]
            cosine, ways = part @ x.T, self.ways(part, own)
            row, other = np.nonzero((cosine >= threshold) & (near != own[:, None]))
            true.append(ways[row, near[other]])
            side = x[np.where(cosine > 1 - 1e-9, -2, cosine).argmax(1)]
            side = side - (side * part).sum(1, keepdims=True) * part
            side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-6)
            home = lists(threshold * part + (1 - threshold ** 2) ** 0.5 * side)
            made.append(ways[np.arange(len(part)), home][home != own])
        needs = [np.quantile(n, FOUND) for n in map(np.concatenate, (true, made)) if len(n)]
        return float(max(needs, default=(2 - 2 * threshold) ** 0.5))

    def probes(self, x: np.ndarray, near: np.ndarray, step: float) -> tuple[np.ndarray, np.ndarray]:
        """``(row, list)``: the lists, from the row's own upwards, whose side begins within ``step`` of it."""
        return np.nonzero((self.ways(x, near) <= step + 1e-6) & (np.arange(len(self.coarse)) >= near[:, None]))

    def similarity(self, x: np.ndarray, lists: int, code: np.ndarray) -> np.ndarray:
        """Inner products of the rows of ``x`` with coded vectors of one list, from lookup tables."""
        total = np.repeat(x @ self.coarse[lists][:, None], len(code), 1)
        for i, (c, k) in enumerate(zip(self.columns, self.codes)):
            total += (x[:, c] @ k.T)[:, code[:, i]]
        return total


def _unit(vectors: pa.Array, rows: int) -> np.ndarray:
    x = vectors.flatten().to_numpy().astype(float).reshape(rows, -1)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _file(index: Index, step: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                x = _unit(batch.column("vector"), batch.num_rows)
                near, code, error = index.encode(x)
                row, lists = index.probes(x, near, step)
                ends = np.searchsorted(row, np.arange(len(x) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(near.astype(np.int32)), pa.array([c.tobytes() for c in code]), pa.array(error),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(lists.astype(np.int32)))],
                    names=[*batch.schema.names, "home", "code", "error", "probes"])
    return run


def _search(index: Index, threshold: float) -> Callable:
    keys = ["list", "query_block", "vector_block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            starts = np.append(group_starts(table, keys), table.num_rows)
            for i, j in zip(starts[:-1], starts[1:]):
                t = table.slice(i, j - i).combine_chunks()
                asks = t.column("asks").to_numpy()
                if asks.all() or not asks.any():
                    continue
                ids, copies, error = (t.column(c).to_numpy() for c in ("vec_id", "copies", "error"))
                at = t.column("list")[0].as_py()
                visits = t.column("home").to_numpy() != at
                x = _unit(t.column("vector").combine_chunks(), len(ids))
                queries, v = np.flatnonzero(asks), np.flatnonzero(~asks)
                code = np.frombuffer(b"".join(t.column("code").take(pa.array(v)).to_pylist()), np.uint8).reshape(len(v), -1)
                links = np.zeros(len(ids), np.int64)
                names, node = np.unique(ids, return_inverse=True)
                lead = np.arange(len(names))
                step = max(1, PAIRS // len(v))
                for q in (queries[k:k + step] for k in range(0, len(queries), step)):
                    a, b = np.nonzero(index.similarity(x[q], at, code) + error[v] >= threshold - 1e-9)
                    a, b = q[a], v[b]
                    linked = (np.einsum("ij,ij->i", x[a], x[b]) >= threshold) & (ids[a] != ids[b])
                    a, b = a[linked], b[linked]
                    np.add.at(links, a, copies[b])
                    # Members of a list ask each other; a visitor is not asked back.
                    np.add.at(links, b[visits[a]], copies[a[visits[a]]])
                    if len(a):
                        lead = leaders(np.append(np.arange(len(names)), node[a]), np.append(lead, node[b]), len(names))
                rows = np.flatnonzero((links > 0) | (lead[node] != node))
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(names[lead[node[rows]]]), pa.array(links[rows])],
                                                 names=["a", "b", "links"])
    return run


def _blocks(filed: DataFrame) -> DataFrame:
    """Send vectors to their lists and to those they ask, and pair each block of a list's queries with each of its vectors."""
    places = F.explode(F.concat(F.array(F.struct(F.col("home").alias("list"), F.lit(False).alias("asks"))),
                                F.transform("probes", lambda p: F.struct(p.alias("list"), F.lit(True).alias("asks"))))).alias("at")
    sizes = filed.select(places).groupBy("at.list").agg(
        *(F.least(F.ceil(F.count_if(c) / BLOCK), F.lit(64)).cast("int").alias(n)
          for c, n in ((F.col("at.asks"), "q"), (~F.col("at.asks"), "v")))).filter("q > 0 and v > 0")
    rows = filed.select("*", places).select(*filed.columns, "at.*").drop("probes")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("v")).otherwise(F.col("q")) - 1))
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("asks"), F.col("q")).otherwise(F.col("v"))).cast("int")
    return (rows.join(F.broadcast(sizes), "list").withColumn("own", own).withColumn("other", other)
            .withColumn("query_block", F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")))
            .withColumn("vector_block", F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")))
            .drop("own", "other", "q", "v"))


def link_embeddings(vectors: DataFrame, threshold: float = THRESHOLD, lists: int | None = None) -> DataFrame:
    """Group vectors (vec_id, embedding) whose cosine is ``threshold`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest ``vec_id`` reachable over links) and
    ``kept``, true where both ids are equal.  A vector that is null, empty or
    zero, or holds a null or non-finite component, links with nothing; vectors
    of different lengths never link.

    The centres are fitted on a sample of at most 20,000 vectors, drawn by a
    hash of the ids; all vectors are indexed and searched.  Codes are rejected
    by a bound that holds for every vector.  Lists are probed as far as 99% of
    links at the threshold between two lists need, so a few of the links just
    above it may be missed.  Equal vectors are searched once.  ``lists`` defaults to the root of their number,
    4096 at most.
    """
    number = lambda x: x.cast("double")
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(number(x)) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"),
                          F.xxhash64("embedding").alias("k1"), F.hash("embedding").alias("k2"))
    same = stored(rows.filter("usable").groupBy("k1", "k2").agg(
        F.min_by(F.struct("vec_id", "embedding"), "vec_id").alias("r"), F.count("*").alias("copies")).select(
        "k1", "k2", F.col("r.vec_id").alias("rep"), F.col("r.embedding").alias("vector"), "copies"), "vectors")
    kind = same.schema["vector"].dataType.simpleString()
    found = []
    for length, n in sorted(map(tuple, same.groupBy(F.size("vector")).count().collect())):
        part = same.filter(F.size("vector") == length).dropDuplicates(["rep"]).select(F.col("rep").alias("vec_id"), "copies", "vector")
        sample = part.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
        x = np.stack(list(sample)).astype(float)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        index = Index.fit(x, lists or int(np.clip(n ** 0.5, 1, 4096)))
        filed = stored(part.mapInArrow(_file(index, index.step(x, threshold)), f"vec_id long, copies long, vector {kind}, home int, "
                                       "code binary, error double, probes array<int>"), "lists")
        keys = ["list", "query_block", "vector_block"]
        found.append(stored(_blocks(filed).repartition(*keys).sortWithinPartitions(*keys)
                            .mapInArrow(_search(index, threshold), "a long, b long, links long"), "near"))
    out = rows.select("vec_id", "k1", "k2", "usable")
    if not found:
        return out.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    classes = (same.select("k1", "k2", "rep", "copies")
               .join(links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links")), "rep", "left")
               .join(connected(links.select("a", "b")).withColumnRenamed("node", "rep"), "rep", "left")
               .select("k1", "k2", F.lit(True).alias("usable"), F.coalesce("component", "rep").alias("component_id"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return out.join(classes, ["k1", "k2", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
