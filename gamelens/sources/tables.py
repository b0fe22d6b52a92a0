"""Reading the log and its parameter tables from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.sources.schema import FLAT_SCHEMA

# Parameter tables are small by design (experiment definitions, price lists,
# cost tables).  Before one is broadcast its row count is checked against this.
PARAM_MAX_ROWS = 100_000


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_game_events(spark: SparkSession, folder: str, name: str = "game_events") -> DataFrame:
    """The stored flat event log, read with its declared schema."""
    return spark.read.schema(FLAT_SCHEMA).parquet(table_path(folder, name))


def small(df: DataFrame, max_rows: int = PARAM_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is within ``max_rows``.

    Larger inputs are returned as they are, so the planner falls back to a
    shuffle join instead of shipping an unbounded table to every executor.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread ``df`` over the cores when it has fewer partitions than cores.

    A small file with a single row group is scanned by one task; rows that
    need heavy per-row work (JSON parsing) are spread by ``keys`` first (a
    hash exchange, deterministic on retry).  Large inputs already have enough
    partitions and are returned unchanged.
    """
    sc = df.sparkSession.sparkContext
    if df.rdd.getNumPartitions() < sc.defaultParallelism:
        return df.repartition(sc.defaultParallelism, *keys)
    return df


def read_param(spark: SparkSession, folder: str, name: str,
               max_rows: int = PARAM_MAX_ROWS) -> DataFrame:
    """A parameter table, marked for broadcast after its size is checked."""
    return small(read_table(spark, folder, name), max_rows)
