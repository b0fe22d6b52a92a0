"""Quality of documents: a kernel ridge classifier on statistics of the text.

Random Fourier features approximate a Gaussian kernel over the statistics.
Every partition sums its part of the normal equations; their solution scores
documents, and isotonic regression turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.jaccard_join import shingles
from gamelens.llm.storage import stored
from gamelens.llm.toxicity import held_out
from gamelens.llm.words import Words, chunks

FEATURES = 160  # random Fourier features
WIDTH = 3.0     # of the kernel, in standard deviations of the statistics
RIDGE = 1e-3
LEAST = 0.7     # score from which a document is called good
CALIBRATION = 4  # one labelled document in so many calibrates, the others fit


def statistics(words: Words, texts: list[str]) -> np.ndarray:
    """Size, kinds of characters, and repetition of each text."""
    raw, begin = words.raw, words.bounds[:-1]
    size = np.diff(words.bounds).astype(float)
    part = lambda mask: np.add.reduceat(mask.astype(np.int64), begin) / size
    n = np.bincount(words.doc, minlength=words.n_docs).astype(float)
    letters = np.maximum(np.bincount(words.doc, words.lengths, words.n_docs), 1)
    different = [np.bincount(shingles(words, k)[0], minlength=words.n_docs) / np.maximum(n - k + 1, 1) for k in (1, 3)]
    upper = (raw >= 65) & (raw <= 90) | (raw >= 0xC0) & (raw <= 0xDE)
    lines = [t.split("\n") for t in texts]
    marks = np.isin(raw, np.frombuffer("#$%&*+/<=>@\\^_`|~[]{}".encode("utf-32-le"), np.uint32))
    return np.column_stack([
        np.log1p(size), np.log1p(n), letters / size, letters / np.maximum(n, 1), part(upper), part((raw >= 48) & (raw <= 57)),
        part(marks), part((raw == 33) | (raw == 63)), part((raw == 46) | (raw == 44)), part(raw == 32), *different,
        [len(set(x)) / len(x) for x in lines], np.log1p([len(x) for x in lines])])


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for first, end, words in chunks(texts):
            x = statistics(words, texts[first:end])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, end - first),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))],
                names=["doc_id", "x"])


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Model:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None   # of the Fourier features
    levels: tuple[np.ndarray, np.ndarray] | None = None  # raw scores and their probabilities

    def fourier(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(5)
        turn = rng.normal(size=(x.shape[1], FEATURES)) / WIDTH
        z = np.cos(np.clip((x - self.mean) / self.spread, -8, 8) @ turn + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.column_stack([z * (2 / FEATURES) ** 0.5, np.ones(len(x))])

    def score(self, x: np.ndarray) -> np.ndarray:
        raw = self.fourier(x) @ self.weights
        return np.interp(raw, *self.levels) if self.levels else np.clip(raw, 0, 1)


def isotonic(x: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising function nearest to the shares ``good / n`` at ``x``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for a, g, c in sorted(zip(x.tolist(), good.tolist(), n.tolist())):
        pools.append([g, c, a, a])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g, c, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + g, pools[-1][1] + c, pools[-1][2], high]
    return (np.array([v for p in pools for v in (p[2], p[3])]),
            np.array([p[0] / p[1] for p in pools for _ in (0, 1)]))


def _normal_equations(model: Model) -> Callable:
    """Per partition: the rows of the features' products with each other and with the labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.fourier(matrix(batch.column("x")))
            total += z.T @ np.column_stack([z, batch.column("quality").to_numpy()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(total)), total.shape[1])), pa.array(np.tile(np.arange(total.shape[1]), len(total))),
             pa.array(total.ravel())], names=["i", "j", "v"])
    return run


def _score(model: Model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(matrix(batch.column("x"))))],
                                                 names=["doc_id", "score"])
    return run


def train(stats: DataFrame, labels: DataFrame) -> Model:
    """Fit on all labelled documents that aren't held out; without any, every score is 0.5."""
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = stored(stats.filter(~held_out(F.col("doc_id"), 4, 2)).join(known, "doc_id")
                  .select("x", "quality", (F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION)) == 0).alias("calibrates")), "labelled")
    one = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.avg("v"), F.stddev_pop("v")).orderBy("i").collect()
    if not one:
        return Model(np.zeros(1), np.ones(1), np.append(np.zeros(FEATURES), 0.5))
    model = Model(np.array([r[1] for r in one]), np.array([r[2] for r in one]) + 1e-6)
    sums = (rows.filter("not calibrates").select("x", "quality").mapInArrow(_normal_equations(model), "i long, j long, v double")
            .groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    total[sums["i"], sums["j"]] = sums["v"]
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * max(total[-1, -2], 1) * np.eye(len(total)) / FEATURES, total[:, -1])
    raw = rows.filter("calibrates").selectExpr("cast(quality as long) as doc_id", "x").mapInArrow(_score(model), "doc_id long, score double")
    bins = raw.groupBy(F.round("score", 2).alias("score")).agg(F.sum("doc_id").alias("good"), F.count("*").alias("n")).toPandas()
    if len(bins):
        model.levels = isotonic(*(bins[c].to_numpy() for c in ("score", "good", "n")))
    return model


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents (doc_id, text) between 0 and 1: (doc_id, held_out, score, predicted).

    ``labels`` (doc_id, quality) are read only where ``held_out`` is false, and
    only to train; a score depends on nothing but the text.  ``predicted`` is 1
    from a score of 0.7.  A null text is scored like an empty one.
    """
    stats = stored(docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, x array<double>"), "statistics")
    scored = stats.mapInArrow(_score(train(stats, labels)), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score",
                         (F.col("score") >= LEAST).cast("int").alias("predicted"))
