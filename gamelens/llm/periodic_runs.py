"""Stretches of words that repeat with a period, and texts with the repeats taken out.

Two places of a text belong to one class of length L if the L words that follow
them are the same.  Classes are united from the longest common stretch to the
shortest, and each keeps its places in order.  When two places become
neighbours in a class at a distance that fits into their common stretch, the
words between them repeat: a run with that distance as its period.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST, TIMES = 24, 3   # words of a run, and how often its period must fit into it
CHUNK_WORDS = 500_000  # words handled at once; a longer text is handled alone

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def repeated(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose next ``length`` words (a power of two, or a little fewer) occur again: ``(places, class, rank)``.

    ``rank`` orders the places by all words that follow.  The last code must
    occur once.  Prefix doubling: each step orders what still is equal by the
    rank of what follows it.
    """
    n = np.bincount(codes)
    rank = (np.cumsum(n) - n)[codes]
    active, size, found = np.flatnonzero(n[codes] > 1), 1, None
    while len(active):
        if found is None and 2 * size > length:
            found = active, rank[active]
        key = rank[active] * len(codes) + rank[active + size]
        order = np.argsort(key)
        active, key = active[order], key[order]
        old = rank[active]
        new = np.append(True, key[1:] != key[:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(active)))
        rank[active] = old + np.repeat(first, sizes) - np.searchsorted(old, old)
        active, size = active[np.repeat(sizes, sizes) > 1], 2 * size
    places, group = found or (active, active)
    order = np.argsort(places)
    return places[order], group[order], rank[places[order]]


def common_lengths(codes: np.ndarray, places: np.ndarray, group: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbours in the order of ``rank`` within a class, with how many words they have in common: ``(a, b, lengths)``."""
    order = np.argsort(rank)
    same = group[order][1:] == group[order][:-1]
    before = np.full(len(places), -1)
    before[order[1:][same]] = places[order[:-1][same]]
    words, out, last, common = codes.data, [], -2, 0
    for place, other in zip(places.tolist(), before.tolist()):
        # One word further on, at least all but one of the common words are left.
        common = max(common - 1, 0) if place == last + 1 else 0
        last = place
        if other < 0:
            common = 0
            continue
        while words[place + common] == words[other + common]:
            common += 1
        out.append(common)
    linked = before >= 0
    return places[linked], before[linked], np.array(out, np.int64)


def find_runs(codes: np.ndarray, least: int = LEAST, times: int = TIMES) -> np.ndarray:
    """All runs in a sequence of word codes, as rows (start, length, period), ordered.

    A run is as long as its period allows, has ``least`` words or more, and
    holds its smallest period ``times`` times or more (at least twice).  Texts
    are kept apart by a code that occurs once, which must also be at the end.
    """
    a, b, common = common_lengths(codes, *repeated(codes, least - least // times))
    order = np.argsort(-common, kind="stable")
    members: dict[int, list[int]] = {}  # of each place: the places of its class in order
    runs: dict[tuple[int, int], int] = {}  # period and end: first start
    for x, y, n in zip(a[order].tolist(), b[order].tolist(), common[order].tolist()):
        small, large = members.setdefault(x, [x]), members.setdefault(y, [y])
        if len(small) > len(large):
            small, large = large, small
        for p in small:
            insort(large, p)
            members[p] = large
        fresh = set(small)
        for p in small:
            at = bisect_left(large, p)
            for i in (at - 1, at + 1):
                if 0 <= i < len(large) and large[i] not in fresh and abs(large[i] - p) * (times - 1) <= n:
                    start, period = min(p, large[i]), abs(large[i] - p)
                    key = period, start + period + n
                    runs[key] = min(start, runs.get(key, start))
    out = np.array([(s, end - s, q) for (q, end), s in runs.items() if end - s >= least], np.int64).reshape(-1, 3)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def collapse(words: list[str], runs: np.ndarray) -> str:
    """The words joined by spaces, without those that a run repeats."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period:start + length] = False
    return " ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)])


def _of_texts(texts: list[list[str]], least: int, times: int) -> Iterator[tuple[np.ndarray, str]]:
    """The runs and the collapsed text of each list of words."""
    parts, bounds, used = [], [0], 0
    for words in texts:
        code = defaultdict(count(used).__next__)
        parts.append(np.fromiter(map(code.__getitem__, words), np.int64, len(words)))
        used += len(code)
        parts.append(np.array([used]))
        used += 1
        bounds.append(bounds[-1] + len(words) + 1)
    runs = find_runs(np.concatenate(parts), least, times)
    cuts = np.searchsorted(runs[:, 0], bounds)
    for i, words in enumerate(texts):
        own = runs[cuts[i]:cuts[i + 1]] - [bounds[i], 0, 0]
        yield own, collapse(words, own)


def _scan(least: int, times: int) -> Callable:
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def rows(ids: pa.Array, texts: list[list[str]]) -> pa.RecordBatch:
        runs, collapsed = zip(*_of_texts(texts, least, times))
        flat = np.concatenate(runs)
        ends = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
        parts = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["start", "length", "period"])
        return pa.RecordBatch.from_arrays([ids, pa.array([len(t) for t in texts], pa.int64()),
                                           pa.ListArray.from_arrays(pa.array(ends), parts).cast(kind), pa.array(collapsed, pa.string())],
                                          names=["doc_id", "n_words", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size, first = [], 0, 0
            for i, text in enumerate(batch.column("text")):
                texts.append(WORD.findall(text.as_py() or ""))
                size += len(texts[-1]) + 1
                if size >= CHUNK_WORDS or i == batch.num_rows - 1:
                    yield rows(batch.column("doc_id").slice(first, len(texts)), texts)
                    texts, size, first = [], 0, i + 1
    return run


def periodic_runs(docs: DataFrame, least: int = LEAST, times: int = TIMES) -> DataFrame:
    """The runs of each document (doc_id, text): (doc_id, n_words, runs, collapsed).

    Words are what lies between ASCII white space, compared exactly.  ``runs``
    holds (start, length, period), in words, of every stretch of ``least`` words
    or more that repeats its smallest period ``times`` times or more and can't
    be extended; ordered by start, then period.  ``collapsed`` is the text, joined
    by single spaces, with only the first period of every run.

    A null or empty text has no words, no runs and an empty ``collapsed``.
    Repeated rows give repeated results.  Only the two columns named are used.
    A text is handled in one piece, with about 150 bytes of memory a word.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan(least, times), f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run with most repeats, and digests of all runs and of the collapsed text.

    Of runs with equally many repeats the first by start, then period, is taken.
    """
    stronger = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    best = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
                       lambda best, r: F.when(stronger(best, r), r).otherwise(best))
    line = lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string"))
    sha = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        sha(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")).alias("runs_sha256"),
        sha(F.col("collapsed")).alias("collapsed_sha256"))
