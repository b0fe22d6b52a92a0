"""Near copies of documents: a chosen-path join on word shingles.

Every set of five-word shingles repeatedly follows one of its own members,
sampled by a hash: two sets take the same path at each step with the
probability of their Jaccard similarity.  Sets are split along these paths
until few enough share one, small groups are compared in full, and the whole
is repeated in independent runs, so that a pair at the threshold is missed
with a probability below one in ten thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.graphs import block_pairs, connected, group_starts, leaders, whole_groups
from gamelens.llm.storage import broadcast_if_small, stored
from gamelens.llm.words import Words, chunks, mix

SHINGLE = 5
THRESHOLD = 0.8
RUNS, DEPTH = 12, 3  # independent runs, and the steps a path may take
SKETCH = 64          # sampled members kept per set; runs and steps use the first RUNS * DEPTH
SMALL = 128          # sets on one path that are compared in full


def shingles(words: Words, k: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """``(doc, hash)`` of each text's distinct shingles, in order of both.

    A text of fewer than ``k`` words has one shingle of all of them.
    """
    h, = words.hashes()
    n = np.bincount(words.doc, minlength=words.n_docs)
    at = np.arange(len(h)) - np.repeat(np.cumsum(n) - n, n)
    left = np.repeat(n, n) - at  # words from here to the end of the text
    total = np.zeros(len(h), np.uint64)
    for i in range(min(k, len(h))):
        part = np.where(left > i, np.roll(h, -i), np.uint64(0))
        total = mix(total * np.uint64(31) + part)
    keep = (left >= k) | (at == 0)
    # The document's number takes the high bits, so one sort orders both.
    key = np.sort((words.doc[keep].astype(np.uint64) << np.uint64(44)) | (total[keep] >> np.uint64(20)))
    key = key[np.diff(key, prepend=np.uint64(0xFFFFFFFFFFFFFFFF)) != 0]
    return (key >> np.uint64(44)).astype(np.int64), key & np.uint64((1 << 44) - 1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(11)
    factors, shifts = (rng.integers(1, 1 << 32, SKETCH, dtype=np.uint32) for _ in range(2))
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for first, end, words in chunks(texts):
            doc, h = shingles(words)
            starts = np.flatnonzero(np.diff(doc, prepend=-1))
            sketch = np.zeros((SKETCH, len(starts)), np.uint32)
            if len(starts):
                low = (mix(h) >> np.uint64(32)).astype(np.uint32)
                for j in range(SKETCH):
                    x = low * (factors[j] | np.uint32(1)) + shifts[j]
                    sketch[j] = np.minimum.reduceat(x ^ (x >> np.uint32(15)), starts)
                sums = [np.add.reduceat(mix(h + np.uint64(s)), starts).view(np.int64) for s in (1, 2)]
            else:
                sums = [np.zeros(0, np.int64)] * 2
            flat = pa.array(np.ascontiguousarray(sketch.T).view(np.int32).ravel())
            own = [batch.column(c).slice(first, end - first) for c in ("doc_id", "t")]
            # A text without words has no sketch and equals only its own repeats.
            keys = [c.fill_null(0).to_numpy().copy() for c in own]
            for k, total in zip(keys, sums):
                k[doc[starts]] = total
            upto = np.searchsorted(doc[starts], np.arange(end - first + 1)).astype(np.int32) * SKETCH
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, keys), pa.ListArray.from_arrays(pa.array(upto, pa.int32()), flat)],
                                             names=["doc_id", "t", "k1", "k2", "sketch"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets of one path whose sketches agree enough, as few as connect them."""
    least = (THRESHOLD - 4 * (THRESHOLD * (1 - THRESHOLD) / SKETCH) ** 0.5) * SKETCH
    keys = ["path", "first", "second"]
    for table in whole_groups(batches, keys):
        starts = group_starts(table, keys)
        end = np.repeat(np.append(starts[1:], table.num_rows), np.diff(np.append(starts, table.num_rows)))
        ids = table.column("node").to_numpy()
        sketch = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)
        a, b, rows = [], [], np.arange(len(ids))
        for step in range(1, int((end - rows).max())):
            i = rows[rows + step < end]
            i = i[(sketch[i] == sketch[i + step]).sum(1) >= least]
            a.append(i)
            b.append(i + step)
        if a:
            lead = leaders(np.concatenate(a), np.concatenate(b), len(ids))
            linked = np.flatnonzero(lead != rows)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[lead[linked]])], names=["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, words in chunks(batch.column("text").to_pylist()):
            doc, h = shingles(words)
            upto = np.searchsorted(doc, np.arange(end - first + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(first, end - first) for c in ("node", "copies", "candidate")),
                 pa.ListArray.from_arrays(pa.array(upto), pa.array(h.view(np.int64)))],
                names=["node", "copies", "candidate", "shingles"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of members that each two of the sets share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), np.float64)
    width = max(1, (1 << 20) // n)
    for low in range(0, int(column[-1]) + 1, width):
        i, j = np.searchsorted(column, [low, low + width])
        member = np.zeros((n, width), np.float32)
        member[owner[i:j], column[i:j] - low] = 1
        shared += member @ member.T
    return shared


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each set: how many documents it links with in its group, and a link towards its component."""
    keys = ["candidate", "first", "second"]
    for table in whole_groups(batches, keys):
        starts = np.append(group_starts(table, keys), table.num_rows)
        for i, j in zip(starts[:-1], starts[1:]):
            t = table.slice(i, j - i)
            ids, copies, block = (t.column(c).to_numpy() for c in ("node", "copies", "block"))
            sets = [s.values.to_numpy() for s in t.column("shingles")]
            size = np.array([len(s) for s in sets])
            shared = overlaps(sets)
            near = shared / (size[:, None] + size[None, :] - shared) >= THRESHOLD
            np.fill_diagonal(near, False)
            if t.column("first")[0] != t.column("second")[0]:
                near &= block[:, None] != block[None, :]
            lead = leaders(*np.nonzero(near), len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ copies), pa.array(ids[lead])],
                                             names=["a", "links", "b"])


def _classes(docs: DataFrame) -> DataFrame:
    """``near_copies`` with ``t``, the hash of each row's text.

    A class of equal shingle sets is known by the number of its first row, its
    ``node``, since ids can be shared by different texts.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("t"))
    sketches = stored(texts.mapInArrow(_sketches, "doc_id long, t long, k1 long, k2 long, sketch array<int>")
                      .withColumn("row", F.monotonically_increasing_id()), "sketches")
    same = sketches.groupBy("k1", "k2").agg(F.min(F.struct("doc_id", "row", "t")).alias("r"), F.count("*").alias("copies"))
    same = stored(same.select("k1", "k2", "r.doc_id", F.col("r.row").alias("node"), "r.t", "copies"), "classes")

    sketch = sketches.select(F.col("row").alias("node"), "sketch")
    paths = sketch.join(same.select("node"), "node").select(
        "node", F.posexplode(F.slice("sketch", 1, RUNS)).alias("run", "value"), "sketch")
    steps = [F.col("sketch")[F.col("run") + RUNS * i] for i in range(DEPTH)]
    paths = paths.select("node", F.xxhash64("run", steps[0]).alias("path"), F.array(*steps[1:]).alias("next"))
    found = []
    for depth in range(DEPTH):
        sizes = paths.groupBy("path").agg(F.count("*").alias("n")).filter("n > 1")
        paths = stored(paths.join(sizes, "path"), "paths")
        last = depth == DEPTH - 1
        found.append(paths.select("node", "path") if last else paths.filter(F.col("n") <= SMALL).select("node", "path"))
        if not last:
            paths = paths.filter(F.col("n") > SMALL).select(
                "node", F.xxhash64("path", F.col("next")[depth]).alias("path"), "next")
    groups = found[0]
    for more in found[1:]:
        groups = groups.union(more)
    order = ["path", "first", "second", "node"]
    pairs = block_pairs(groups, ["path"], SMALL, "node").join(sketch, "node")
    candidates = connected(pairs.repartition(*order[:3]).sortWithinPartitions(*order)
                           .select("node", *order[:3], "sketch").mapInArrow(_alike, "a long, b long"))

    members = stored(candidates.join(same, "node").select(
        "doc_id", "t", "node", "copies", F.col("component").alias("candidate")), "members")
    sets = stored(texts.join(broadcast_if_small(members), ["doc_id", "t"]).dropDuplicates(["node"])
                  .mapInArrow(_sets, "node long, copies long, candidate long, shingles array<long>"), "sets")
    order = ["candidate", "first", "second", "node"]
    dealt = block_pairs(sets.select("node", "copies", "candidate"), ["candidate"], SMALL, "node").join(
        sets.select("node", "shingles"), "node")
    links = stored(dealt.repartition(*order[:3]).sortWithinPartitions(*order)
                   .mapInArrow(_links, "a long, links long, b long"), "near")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = connected(links.select("a", "b"))
    tops = (linked.join(same.select("node", "doc_id"), "node").groupBy("component")
            .agg(F.min(F.struct("doc_id", "node")).alias("top")))
    same = (same.join(counts, "node", "left").join(linked, "node", "left").join(broadcast_if_small(tops), "component", "left")
            .select("k1", "k2", F.coalesce("top.doc_id", "doc_id").alias("class_id"), F.coalesce("top.node", "node").alias("keeper"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return sketches.select("doc_id", "t", "row", "k1", "k2").join(same, ["k1", "k2"]).select(
        "doc_id", "t", "class_id", "n_links", (F.col("row") == F.col("keeper")).alias("kept"))


def near_copies(docs: DataFrame) -> DataFrame:
    """Add each document's group of near copies: ``class_id``, ``n_links`` and ``kept``.

    Two documents link when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; words are lower-case runs of letters, digits and
    underscores.  ``class_id`` is the smallest ``doc_id`` reachable over links,
    ``n_links`` counts the other rows linked directly (each copy counts), and
    ``kept`` marks the one row of each class that stays.  A null text or one
    without words links only with repeats of its row.  Different texts that
    share a ``doc_id`` are told apart.  Other columns are left out.

    Documents with equal shingle sets are reduced to one representative first,
    so copies cost one row each however many there are.
    """
    return _classes(docs).drop("t")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each class of near copies; all columns stay as they are."""
    rows = _classes(docs).groupBy("doc_id", "t").agg(F.count("*").alias("_rows"), F.count_if("kept").alias("_kept"))
    changed = broadcast_if_small(stored(rows.filter("_rows > 1 or _kept = 0").select("doc_id", "t", "_kept"), "copies"))
    keyed = docs.withColumn("t", F.xxhash64("text"))
    once = keyed.join(changed.filter("_kept > 0"), ["doc_id", "t"], "left_semi").dropDuplicates(["doc_id", "t"])
    return keyed.join(changed, ["doc_id", "t"], "left_anti").union(once).select(*docs.columns)
