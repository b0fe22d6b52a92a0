"""Corpus jobs: each takes ``(spark, folder_of_tables)`` and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import (decontamination, embedding_links, jaccard_join, language_id, licenses, mixture, quality,
                          token_shards, top_matches, toxicity)
from gamelens.sources.tables import read_table


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a passage of a benchmark item."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that announce a licence, with its family."""
    return licenses.license_notices(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into compressed shards, and digest what is read back from them."""
    shards = token_shards.write_shards(read_table(spark, folder, "documents"), token_shards.default_tokenizer())
    return token_shards.read_shards(shards)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return embedding_links.link_embeddings(read_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document, repeats counted."""
    mixed = mixture.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of each document, and how many documents it links with."""
    return jaccard_join.near_copies(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document."""
    return language_id.languages(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every 50th vector among all others, by inner product."""
    return top_matches.top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
