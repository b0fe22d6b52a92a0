"""Small made-up corpora for the tests."""

from __future__ import annotations

import random
import re

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, score double, n string"
SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa xe yi zo".split()


def prose(seed: int, words: int, syllables: list[str] | None = None) -> str:
    """Invented words, the same for equal arguments."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables or SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, langs=None, sources=None):
    """A table of documents with further columns whose names the operators use themselves."""
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), len(t or ""), 1, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def shingle_set(text: str | None, k: int = 5) -> set:
    w = re.findall(r"\w+", (text or "").lower())
    return {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()
