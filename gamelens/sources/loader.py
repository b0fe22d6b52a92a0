"""Load entry point: one delivered file (or glob) into the stored events table.

The reader is chosen by suffix: ``.jsonl`` / ``.jsonl.gz`` files are parsed
as nested JSON Lines (bad lines quarantined), ``.parquet`` as the flat log;
any other suffix is rejected before anything is written.  With ``truncate``
the run's earlier rows are replaced, otherwise the rows are appended (a
repeated load duplicates them).  The run's rollups are refreshed and its
defaulted rows counted.  Write errors propagate; no batch is
skipped.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.sources import store
from gamelens.sources.canonical import canonical_from_flat, parse_wire_lines, read_lines
from gamelens.sources.schema import FLAT_SCHEMA
from gamelens.sources.warehouse import Warehouse, finish_load, keep_quarantine

# A delivered flat file has no run label; the load assigns it.
FLAT_FILE_SCHEMA = T.StructType([f for f in FLAT_SCHEMA.fields if f.name != "run_id"])
JSONL_SUFFIXES = (".jsonl", ".jsonl.gz")
PARQUET_SUFFIXES = (".parquet",)


def reader_for(path: str) -> str:
    """'jsonl' or 'parquet' by the path's suffix; ValueError otherwise."""
    p = path.rstrip("/").lower()
    if p.endswith(JSONL_SUFFIXES):
        return "jsonl"
    if p.endswith(PARQUET_SUFFIXES):
        return "parquet"
    raise ValueError(f"unsupported file type: {path!r} (expected .jsonl, .jsonl.gz or .parquet)")


def read_delivery(spark: SparkSession, path: str,
                  run_id: str) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Canonical rows of a delivered file and, for JSON Lines, its quarantined and classified lines."""
    kind = reader_for(path)
    if kind == "jsonl":
        parsed = parse_wire_lines(read_lines(spark, path), run_id)
        return parsed.events, parsed.quarantine, parsed.classified
    flat = spark.read.schema(FLAT_FILE_SCHEMA).parquet(path)
    return canonical_from_flat(flat.withColumn("run_id", F.lit(run_id)), run_id), None, None


def load_file(wh: Warehouse, path: str, run_id: str, truncate: bool = False) -> DataFrame:
    """Load one delivery under ``run_id``; returns every run's statistics afterwards."""
    events, quarantine, classified = read_delivery(wh.spark, path, run_id)
    with contextlib.ExitStack() as stack:
        if classified is not None:
            stack.enter_context(store.materialized(classified))
        if quarantine is not None:
            keep_quarantine(wh, quarantine, run_id)
        if truncate:
            store.replace_run(events, wh.events, run_id)
        else:
            store.load_run(events, wh.events)
    finish_load(wh, run_id)
    return store.run_stats(wh.stored_events())


def read_events_jsonl(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """Canonical rows from nested JSON Lines files (plain or gzip); bad lines are dropped.

    Use :func:`read_delivery` or :func:`gamelens.sources.canonical.parse_wire_lines`
    to keep the quarantined lines as well.
    """
    return parse_wire_lines(read_lines(spark, path), run_id).events


def read_events_parquet(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame:
    """Canonical rows from flat Parquet logs; without ``run_id`` the files must carry one."""
    if run_id is None:
        return canonical_from_flat(spark.read.schema(FLAT_SCHEMA).parquet(path))
    return canonical_from_flat(spark.read.schema(FLAT_FILE_SCHEMA).parquet(path).withColumn("run_id", F.lit(run_id)),
                               run_id)
