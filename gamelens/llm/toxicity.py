"""Toxic documents by weak supervision.

Many simple voters look at a document: lexicons of words and word beginnings,
mined where labelled toxic text uses them far more than other text, a short
list of insults, and patterns of writing.  A generative model estimates how
often each voter is right, and how far voters repeat each other, and turns
their votes into probabilities.  A linear classifier learns these and scores
every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.storage import broadcast_if_small, stored
from gamelens.llm.words import Words, chunks

SAMPLE = 8_000         # labelled documents the model is fitted on
PREFIXES = (4, 5, 6)
SLOTS = 1 << 17         # hash slots of words, and of beginnings of each length
LEXICON = 600           # slots that make up the mined lexicons
PARTS = 5               # voters that share the words or beginnings of one length
RATE = 0.003            # part of a text's words at which a voter calls it toxic
LEAST = 0.7             # score from which a document is called toxic

# Common English insults, the voter that needs no labels.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown")


def slots(words: Words) -> np.ndarray:
    """Of each word: the slots of the word itself and of its beginnings (one row each)."""
    return np.stack([(h >> np.uint64(64 - 17)).astype(np.int64) + i * SLOTS for i, h in enumerate(words.hashes(*PREFIXES))])


def rates(words: Words, table: np.ndarray) -> np.ndarray:
    """Mean over each text's words of the values that ``table`` has for their slots."""
    n = np.bincount(words.doc, minlength=words.n_docs)
    total = np.zeros((words.n_docs, table.shape[1]))
    for row in slots(words):
        hit = np.flatnonzero(table[row].any(1))
        np.add.at(total, words.doc[hit], table[row[hit]])
    return total / np.maximum(n, 1)[:, None]


def patterns(words: Words) -> np.ndarray:
    """Votes of the voters on writing: many exclamation marks; many capital letters."""
    raw, begin = words.raw, words.bounds[:-1]
    capital = np.zeros(len(raw), np.int64)
    capital[(raw >= 65) & (raw <= 90)] = 1
    size = np.diff(words.bounds)
    return np.stack([np.add.reduceat((raw == 33).astype(np.int64), begin) / size > 0.01,
                     np.add.reduceat(capital, begin) / size > 0.3], 1)


def mine(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Slots that toxic texts use far more than others, strongest first."""
    use = np.zeros((2, SLOTS * (1 + len(PREFIXES))))
    seen = np.zeros(use.shape[1], np.int64)
    for first, end, words in chunks(texts):
        share = 1 / np.maximum(np.bincount(words.doc, minlength=words.n_docs), 1)
        label = toxic[first:end][words.doc]
        for row in slots(words):
            for k in (0, 1):
                use[k] += np.bincount(row[label == k], share[words.doc[label == k]], use.shape[1])
            pair = np.unique(row[label == 1] * words.n_docs + words.doc[label == 1]) // words.n_docs
            seen += np.bincount(pair, minlength=use.shape[1])
    use /= np.maximum(np.bincount(toxic, minlength=2), 1)[:, None]
    ratio = (use[1] + 1e-7) / (use[0] + 2e-5)
    good = np.flatnonzero((ratio > 8) & (seen >= max(3, 0.01 * toxic.sum())))
    return good[np.argsort(-use[1][good] * np.log(ratio[good]), kind="stable")][:LEXICON]


def label_model(votes: np.ndarray, marked: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probabilities of being toxic from binary ``votes``, by expectation maximisation.

    A voter is described by how often it votes among toxic and among other
    documents; one that does not vote abstains, which says nothing.  Its
    evidence is divided by one plus its correlations with the other voters
    within the two classes, so voters that repeat each other do not count
    several times.  ``marked`` holds the marks 0 and 1 of the people who
    labelled the texts: a voter that never abstains, whose errors are
    estimated in the same way.
    """
    prior = np.clip(marked.mean(), 0.001, 0.999)
    p = marked * 0.9 + 0.05
    for _ in range(rounds):
        sums = np.array([(1 - p).sum(), p.sum()])[:, None]
        rate = (np.stack([1 - p, p]) @ np.column_stack([votes, marked]) + 0.5) / (sums + 1)
        voters, people = rate[:, :-1], rate[:, -1]
        rest = votes - np.outer(1 - p, voters[0]) - np.outer(p, voters[1])
        rest /= np.sqrt((rest ** 2).mean(0)) + 1e-6
        correlation = np.abs(rest.T @ rest) / len(votes)
        np.fill_diagonal(correlation, 0)
        logit = np.log(prior / (1 - prior)) + votes @ (np.log(voters[1] / voters[0]) / (1 + correlation.sum(0)))
        logit += np.where(marked == 1, np.log(people[1] / people[0]), np.log((1 - people[1]) / (1 - people[0])))
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return p


@dataclass
class Model:
    """``table``: the weight of each slot; a text scores by their mean over its words."""

    table: np.ndarray
    bias: float

    def score(self, words: Words) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rates(words, self.table[:, None])[:, 0] + self.bias, -30, 30)))


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Train on texts with labels 0 and 1; without any toxic text every score is near 0."""
    if not toxic.any():
        return Model(np.zeros(SLOTS * (1 + len(PREFIXES)), np.float32), -5.0)
    lexicon = mine(texts, toxic)
    own = slots(Words([" ".join(INSULTS)]))[0]
    kind, order = lexicon // SLOTS, np.arange(len(lexicon))
    voters = np.zeros((SLOTS * (1 + len(PREFIXES)), PARTS * (1 + len(PREFIXES)) + 1), np.float32)
    voters[lexicon, kind * PARTS + order % PARTS] = 1
    voters[own, -1] = 1
    place = np.zeros(len(voters), np.int64) - 1
    used = np.union1d(lexicon, own)
    place[used] = np.arange(len(used))
    votes, x = [], np.zeros((len(texts), len(used) + 1), np.float32)
    for first, end, words in chunks(texts):
        votes.append(np.concatenate([rates(words, voters) > RATE, patterns(words)], 1))
        n = np.maximum(np.bincount(words.doc, minlength=words.n_docs), 1)
        for row in slots(words):
            hit = np.flatnonzero(place[row] >= 0)
            np.add.at(x, (first + words.doc[hit], place[row[hit]]), 100 / n[words.doc[hit]])
    target = label_model(np.concatenate(votes).astype(float), toxic)
    # Frequencies of single words are too rare to weigh apart, so all start from one shared column.
    x[:, -1] = x[:, :-1].sum(1)
    w, bias, step = np.zeros(x.shape[1]), -2.0, np.full(x.shape[1] + 1, 1e-8)
    for _ in range(300):
        error = 1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - target
        slope = np.append(x.T @ error / len(x) + 1e-4 * w, error.mean())
        step += slope ** 2
        move = 0.3 * slope / np.sqrt(step)
        w, bias = w - move[:-1], bias - move[-1]
    table = np.zeros(len(voters), np.float32)
    table[used] = 100 * (w[:-1] + w[-1])
    return Model(table, float(bias))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training: by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(parts)) == part


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` labelled documents (doc_id, toxic), drawn by a hash of their ids."""
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"), 3, 1))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toPandas()
    return fit([t or "" for t in rows["text"]], rows["toxic"].to_numpy(np.int64))


def _scores(model: Model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(words) for _, _, words in chunks(batch.column("text").to_pylist())]
            if scores:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores))], names=["doc_id", "score"])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Score documents (doc_id, text) between 0 and 1: (doc_id, held_out, score, predicted).

    ``labels`` (doc_id, toxic) are read only where ``held_out`` is false, and
    only to train; a score depends on nothing but the text.  ``predicted`` is 1
    from a score of 0.7.  Null and empty texts are scored as texts without a
    toxic word.  Every row is scored, repeated ones too.
    """
    model = train(docs, labels, sample)
    scored = docs.select("doc_id", "text").mapInArrow(_scores(model), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
                         (F.col("score") >= LEAST).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` without the rows that score 0.7 or more; all columns stay as they are.

    Only digests of the rejected texts come back from the workers.  Rows of
    equal text have equal scores, so they go or stay together.
    """
    model = train(docs, labels, sample)

    def rejected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(words) for _, _, words in chunks(batch.column("text").to_pylist())]
            if scores:
                yield batch.select(["k1", "k2"]).filter(pa.array(np.concatenate(scores) >= LEAST))
    digest = lambda text: (F.xxhash64(text), F.xxhash64(F.lit(1), text))
    k1, k2 = digest(F.col("text"))
    toxic = stored(docs.select("text", k1.alias("k1"), k2.alias("k2")).mapInArrow(rejected, "k1 long, k2 long").distinct(), "toxic")
    k1, k2 = digest(docs["text"])
    return docs.join(broadcast_if_small(toxic), (k1 == toxic["k1"]) & (k2 == toxic["k2"]), "left_anti")
