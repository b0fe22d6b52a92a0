"""Benchmark passages in training documents, found with spaced seeds.

A seed is a fixed mask over neighbouring words that ignores some of them.
Hashes of the masked words are joined between documents and benchmark items,
so a replaced word spoils only the seeds that look at it.  The two masks below
hit every stretch of 15 words with three or fewer words replaced.  Around each
hit the texts are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.storage import broadcast_if_small

MASKS = ((0, 1, 3, 4, 5), (0, 1, 2, 3, 5))
WINDOW, LEAST_EQUAL = 15, 12


def word_array(text: Column) -> Column:
    """Lower-case runs of letters, digits and underscores."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}_]+"), "")


def _seeds(df: DataFrame, *keep: str) -> DataFrame:
    """One row per seed of each row's ``words``: ``at``, where it lies, and its ``seed`` hash."""
    hashed = df.withColumn("h", F.transform("words", lambda w: F.xxhash64(w)))
    placed = hashed.select(*keep, "words", "h", F.posexplode("h").alias("at", "one"))
    seeds = [F.when(F.col("at") + max(m) < F.size("h"),
                    F.xxhash64(F.lit(i), *(F.get("h", F.col("at") + o) for o in m))) for i, m in enumerate(MASKS)]
    return placed.select(*keep, "words", "at", F.explode(F.array(*seeds)).alias("seed"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that repeat a passage of a benchmark item (item_id, text).

    One row per document and item: ``equal``, the most words that agree within
    ``compared`` consecutive words of both, and ``at``, the passage's first word
    in the document.  A passage counts from 12 equal words of 15; an item of 6
    to 14 words must agree in four fifths of them, and shorter items are not
    recognised.  Null and empty texts match nothing; repeated rows give one row.

    Benchmark seeds are broadcast while they are few, else joined by a shuffle.
    """
    items = benchmark.select("item_id", word_array("text").alias("item")).dropDuplicates(["item_id", "item"])
    seeds = _seeds(items.withColumnRenamed("item", "words"), "item_id").select(
        "seed", "item_id", F.col("at").alias("item_at"), F.size("words").alias("length")).filter("seed is not null")
    begin = F.col("at") - F.col("item_at")
    hits = (_seeds(docs.select("doc_id", word_array("text").alias("words")), "doc_id")
            .join(broadcast_if_small(seeds), "seed")
            .select("doc_id", "item_id", begin.alias("begin"),
                    F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.col("length") + F.least(begin, F.lit(0))).alias("near"))
            .groupBy("doc_id", "item_id", "begin").agg(F.first("near").alias("near")))
    same = F.zip_with("near", F.slice("item", F.greatest(-F.col("begin"), F.lit(0)) + 1, F.size("item")),
                      lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    width = F.least(F.lit(WINDOW), F.size("item"))
    found = (hits.join(broadcast_if_small(items), "item_id")
             .select("doc_id", "item_id", "begin", same.alias("same"), width.alias("compared"))
             .filter(F.aggregate("same", F.lit(0), lambda a, x: a + x) >= F.col("compared") * LEAST_EQUAL / WINDOW)
             .withColumn("best", F.array_max(F.transform(
                 F.sequence(F.lit(1), F.greatest(F.size("same") - F.col("compared") + 1, F.lit(1))),
                 lambda i: F.struct(F.aggregate(F.slice("same", i, F.col("compared")), F.lit(0), lambda a, x: a + x).alias("equal"),
                                    (-i).alias("from")))))
             .filter(F.col("best.equal") >= F.col("compared") * LEAST_EQUAL / WINDOW))
    top = F.max(F.struct("best.equal", "compared", (F.greatest("begin", F.lit(0)) - F.col("best.from") - 1).alias("at")))
    return found.groupBy("doc_id", "item_id").agg(top.alias("top")).select("doc_id", "item_id", "top.*")
