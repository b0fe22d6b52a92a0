"""From raw documents to token shards for training, in five stages.

Each stage works on all rows that the one before it kept, and is written to
the shared folder before the next begins, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import decontamination, jaccard_join, mixture, token_shards, toxicity
from gamelens.llm.storage import broadcast_if_small, stored
from gamelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, one with the smallest id, of each group of near copies."""
    return jaccard_join.without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that repeat a passage of a benchmark item."""
    found = decontamination.contaminated(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(broadcast_if_small(stored(found, "leaks")), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources meet their target weights; a document taken twice has two rows."""
    taken = mixture.mix_sources(docs).filter("repeats > 0").groupBy("doc_id").agg(F.max("repeats").cast("int").alias("_times"))
    rows = docs.join(broadcast_if_small(stored(taken, "taken")), "doc_id")
    return rows.withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents into compressed shards of token ids."""
    return token_shards.write_shards(docs, token_shards.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix),
    ("token shards", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
