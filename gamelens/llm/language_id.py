"""Language of documents by a linear-chain conditional random field over words.

Every word of a text has a hidden language.  Word beginnings and ends, letter
pairs and triples, and a lexicon of whole words speak for each language;
learned transitions say how likely the language changes from word to word.
Forward-backward gives each word's probabilities, so a code-switched text
shows how much of it is in which language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.toxicity import held_out
from gamelens.llm.words import Words, chunks, mix

SAMPLE = 100      # labelled documents of each language the model is fitted on
BITS = 15         # hash slots per kind of feature, as a power of 2
CHAIN = 64        # words of a chain; longer texts are cut into several
UNDETERMINED = "und"


def features(words: Words) -> tuple[list[np.ndarray], np.ndarray]:
    """Slots of the letter pairs and triples that begin at each character (0: none), and of each word.

    Those at the beginning and at the end of a word have slots of their own.
    """
    code = mix(words.chars.astype(np.uint64) + np.uint64(1))
    pos, length = words.positions, np.repeat(words.lengths, words.lengths)
    out, total = [], code
    for n in (2, 3):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.roll(code, 1 - n)
        where = (pos == 0).astype(np.uint64) + np.uint64(2) * (pos + n == length).astype(np.uint64)
        slot = (mix(total + where) >> np.uint64(64 - BITS)).astype(np.int64) + ((n - 2) << BITS)
        out.append(np.where(pos + n <= length, slot + 1, 0))
    return out, (words.hashes()[0] >> np.uint64(64 - BITS)).astype(np.int64) + (2 << BITS) + 1


def evidence(words: Words, table: np.ndarray) -> np.ndarray:
    """Of each word: the summed weights of its features for every language."""
    parts, whole = features(words)
    total = table[parts[0]]
    total += table[parts[1]]
    return np.add.reduceat(total, words.starts) + table[whole]


def chains(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into chains: word numbers (chain, step), and which of them exist."""
    first = np.searchsorted(doc, doc)
    begin = np.flatnonzero((np.arange(len(doc)) - first) % CHAIN == 0)
    size = np.diff(np.append(begin, len(doc)))
    there = np.arange(CHAIN) < size[:, None]
    return np.where(there, begin[:, None] + np.arange(CHAIN), 0), there


def forward_backward(e: np.ndarray, there: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(marginals, changes)``: each step's language probabilities, and the expected number of each change."""
    e = np.exp(e - e.max(2, keepdims=True))
    steps, move = e.shape[1], np.exp(change)
    ahead, back = np.empty_like(e), np.ones_like(e)
    ahead[:, 0] = e[:, 0] / e[:, 0].sum(1, keepdims=True)
    for t in range(1, steps):
        x = (ahead[:, t - 1] @ move) * e[:, t]
        ahead[:, t] = np.where(there[:, t, None], x / x.sum(1, keepdims=True), ahead[:, t - 1])
    changes = np.zeros_like(change)
    for t in range(steps - 1, 0, -1):
        onward = e[:, t] * back[:, t]
        pair = there[:, t] / np.einsum("bi,ij,bj->b", ahead[:, t - 1], move, onward)
        changes += move * ((ahead[:, t - 1] * pair[:, None]).T @ onward)
        x = onward @ move.T
        back[:, t - 1] = np.where(there[:, t, None], x / x.sum(1, keepdims=True), back[:, t])
    both = ahead * back
    return both / both.sum(2, keepdims=True) * there[:, :, None], changes


@dataclass
class Model:
    languages: list[str]
    table: np.ndarray   # weights: one row per feature slot, one column per language
    change: np.ndarray  # weights of going from one language to another

    def probabilities(self, words: Words) -> np.ndarray:
        """Of each word: the probability of every language."""
        out = np.zeros((len(words.doc), max(1, len(self.languages))))
        if len(words.doc) and self.languages:
            at, there = chains(words.doc)
            marginals, _ = forward_backward(evidence(words, self.table)[at], there, self.change)
            out[at[there]] = marginals[there]
        return out

    def shares(self, words: Words) -> np.ndarray:
        """Of each text: the part of its words in every language."""
        found = self.probabilities(words)
        out = np.zeros((words.n_docs, found.shape[1]))
        np.add.at(out, words.doc, found)
        return out / np.maximum(np.bincount(words.doc, minlength=words.n_docs), 1)[:, None]


def fit(texts: list[str], langs: list[str], rounds: int = 25) -> Model:
    """Train on texts whose words all count as being in the text's language.

    The texts are laid end to end, so that chains also show changes between
    languages.
    """
    languages = sorted(set(langs))
    n = len(languages)
    if not n:
        return Model([], np.zeros((1, 0)), np.zeros((0, 0)))
    words = Words(texts)
    truth = np.array([languages.index(x) for x in langs], np.int64)[words.doc]
    at, there = chains(np.zeros(len(words.doc), np.int64))
    parts, whole = features(words)
    own = np.repeat(np.arange(len(words.doc)), words.lengths)
    slots = np.concatenate([*parts, whole], dtype=np.int32)
    owner = np.concatenate([own, own, np.arange(len(whole))], dtype=np.int32)
    del parts, whole, own
    known = np.zeros((n, n))
    follows = np.flatnonzero((np.arange(1, len(truth)) % CHAIN) != 0)
    np.add.at(known, (truth[follows], truth[follows + 1]), 1)
    model = Model(languages, np.zeros(((3 << BITS) + 1, n), np.float32), np.zeros((n, n)))
    seen, seen_change = np.full(model.table.shape, 1e-6), np.full((n, n), 1e-6)
    for _ in range(rounds if n > 1 else 0):
        marginals, changes = forward_backward(evidence(words, model.table)[at], there, model.change)
        miss = np.zeros((len(truth), n))
        miss[np.arange(len(truth)), truth] = 1
        miss[at[there]] -= marginals[there]
        slope = np.stack([np.bincount(slots, miss[owner, k], len(model.table)) for k in range(n)], 1) / len(truth)
        slope -= 1e-7 * model.table
        slope[0] = 0
        seen += slope ** 2
        model.table += (0.2 * slope / np.sqrt(seen)).astype(np.float32)
        slope = (known - changes) / len(truth)
        seen_change += slope ** 2
        model.change += 0.2 * slope / np.sqrt(seen_change)
    return model


def _predict(model: Model) -> Callable:
    names = np.array([*model.languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, end, words in chunks(texts):
                shares = model.shares(words)
                best = shares.argmax(1)
                lettered = np.array([bool(model.languages) and any(map(str.isalpha, t or "")) for t in texts[first:end]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(names[np.where(lettered, best, -1)], pa.string()),
                     pa.array(np.where(lettered, np.clip(shares.max(1), 0, 1), 0.0))], names=["doc_id", "lang_pred", "score"])
    return run


def _spans(model: Model) -> Callable:
    names = np.array([*model.languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, end, words in chunks(texts):
                lettered = np.array([bool(model.languages) and any(map(str.isalpha, t or "")) for t in texts[first:end]])
                found = model.probabilities(words)
                best = found.argmax(1)
                begin = np.flatnonzero((np.diff(words.doc, prepend=-1) != 0) | (np.diff(best, prepend=-1) != 0))
                if not len(begin):
                    continue
                last = np.append(begin[1:], len(best)) - 1
                score = np.add.reduceat(found.max(1), begin) / (last - begin + 1)
                doc, start = words.doc[begin], words.places[begin]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first).take(pa.array(doc)), pa.array(start),
                     pa.array(words.places[last] + words.lengths[last] - start),
                     pa.array(names[best[begin]], pa.string()), pa.array(np.clip(score, 0, 1))],
                    names=["doc_id", "start", "length", "language", "probability"]).filter(pa.array(lettered[doc]))
    return run


def train(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` documents of each language, drawn by a hash of their ids."""
    rows = (docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull()
                                                          & ~held_out(F.col("doc_id"), 3, 1)))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = rows.select("doc_id", "lang").distinct().withColumn("turn", turn).filter(F.col("turn") <= sample).drop("turn")
    found = rows.join(F.broadcast(chosen), ["doc_id", "lang"]).select("text", "lang").toPandas()
    return fit(list(found["text"]), list(found["lang"]))


def languages(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Predict languages of documents (doc_id, text, lang): (doc_id, held_out, lang_pred, score).

    ``lang`` is read only to train, and only where ``held_out`` is false.
    ``score`` is the part of the words that are in the predicted language.  A
    null text, or one without letters, gives ``und`` and 0.  So does
    every text if none has a language to learn from.  An empty table gives no rows.
    """
    model = train(docs, sample)
    found = docs.select("doc_id", "text").mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")
    return found.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "lang_pred", "score")


def language_spans(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Label the words of documents (doc_id, text, lang): (doc_id, start, length, language, probability).

    One row per longest run of words that are most probably in one language.
    ``start`` (from 0) and ``length`` count characters of the text, and
    ``probability`` is the mean over the words.  These are the predictions that
    ``languages`` sums up per document.  Texts that are ``und`` there have no rows.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _spans(train(docs, sample)), "doc_id long, start long, length long, language string, probability double")
