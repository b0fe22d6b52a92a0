"""Words of many texts at once, as flat numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

# Characters handled at once; bounds the memory of one step (about 60 bytes each).
CHUNK_CHARS = 1 << 20


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per code point: its lower-case form, whether it is a word character, a random 64-bit value."""
    n = 0x110000
    lower = np.fromiter((ord(chr(i).lower()[0]) for i in range(n)), np.uint32, n)
    word = np.fromiter((chr(i).isalnum() or i == 95 for i in range(n)), bool, n)
    return lower, word, np.random.default_rng(7).integers(1, 1 << 63, n, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@cache
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))


class Words:
    """The lower-case words (runs of letters, digits and underscores) of a list of texts.

    ``chars``: code points of all words, end to end; ``starts`` and ``lengths``:
    where each word lies in them; ``doc``: the index of each word's text;
    ``places``: the position in that text at which each word begins;
    ``raw``: code points of the texts, each followed by a line break, with
    ``bounds`` giving where each text begins (and one last end).
    """

    def __init__(self, texts: list[str]):
        lower, is_word, self._values = _tables()
        self.n_docs = len(texts)
        self.raw = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        self.bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)])
        inside = is_word[self.raw]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        begin, end = edges[::2], edges[1::2]
        self.lengths = end - begin
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.doc = np.searchsorted(self.bounds, begin, "right") - 1
        self.places = begin - self.bounds[self.doc]
        self.chars = lower[self.raw[inside]]

    @property
    def positions(self) -> np.ndarray:
        """Of each code point in ``chars``: its position in its word."""
        return np.arange(len(self.chars)) - np.repeat(self.starts, self.lengths)

    def hashes(self, *prefixes: int) -> list[np.ndarray]:
        """64-bit hashes of the words, then of their first ``p`` characters for each of ``prefixes``."""
        if not len(self.starts):
            return [np.zeros(0, np.uint64)] * (1 + len(prefixes))
        pos = self.positions
        size = 1 << int(pos.max() + 1).bit_length()
        parts = self._values[self.chars] * _powers(size)[pos]
        out = [np.add.reduceat(parts, self.starts)]
        if prefixes:
            upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(parts)])
            out += [upto[self.starts + np.minimum(self.lengths, p)] - upto[self.starts] for p in prefixes]
        return [mix(h) for h in out]


def chunks(texts: list[str | None], size: int = CHUNK_CHARS) -> Iterator[tuple[int, int, Words]]:
    """``Words`` of consecutive texts (null: empty), about ``size`` characters at a time."""
    first, total = 0, 0
    for i, t in enumerate(texts):
        total += len(t or "") + 1
        if total >= size or i == len(texts) - 1:
            yield first, i + 1, Words([t or "" for t in texts[first:i + 1]])
            first, total = i + 1, 0
