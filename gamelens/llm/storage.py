"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.sources.store import session_conf, shared_dir

# Rows go to Python workers and back in batches of about this size, however long their texts are.
BATCH_BYTES = str(4 << 20)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared folder and read it back.

    The result has a short lineage that any executor can recompute from, so
    lost executors cost a re-read and no earlier step runs again.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    with session_conf(df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark ``df`` (a few narrow columns) for broadcast when it has at most ``max_rows`` rows.

    Larger tables are returned as they are and joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
