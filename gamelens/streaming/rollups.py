"""Keeping the stored events table and its rollups current as event files arrive.

Exact distinct counts cannot be maintained incrementally by a streaming
aggregate, so each micro-batch (1) writes its canonical rows into the events
table under its own ``batch_id`` partition, (2) recomputes from the stored
rows only the (run, month) partitions of the daily and purchase rollups the
batch touched, and (3) unions the batch's HLL sketches into the touched
(run, cohort month) partitions of the retention sketches.  The last two steps
read the batch back from the events table, a few columns at a time, so that no
task holds whole rows in memory, however large the files are.  Late rows land on
their own dates, a replayed batch overwrites its own rows (and adds nothing
to a sketch union), and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamelens.sources.canonical import canonical_from_flat
from gamelens.sources.schema import FLAT_SCHEMA
from gamelens.sources.warehouse import Warehouse, append_batch, batch_key, build_rollups, refresh_touched_rollups


def flat_event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of flat-log rows from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(FLAT_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def prepare(wh: Warehouse) -> None:
    """Create the rollup tables (empty) if this warehouse has none yet."""
    existing = {t.name for t in wh.spark.catalog.listTables(wh.db)}
    if not {"daily_rollup", "iap_rollup", "retention_sketches"} <= existing:
        build_rollups(wh)


def start_rollup_stream(spark: SparkSession, source_dir: str, wh: Warehouse, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; ``wh`` must have been opened with ``streaming=True``."""
    prepare(wh)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(checkpoint, batch_id)
        append_batch(wh, canonical_from_flat(batch), key)
        events = wh.table(wh.events).filter(F.col("batch_id") == key)
        touched = events.select(
            "run_id", "event_month",
            (F.year("cohort_date") * 100 + F.month("cohort_date")).alias("cohort_month")).distinct().persist()
        try:
            refresh_touched_rollups(wh, touched, batch=events)
        finally:
            touched.unpersist()

    writer = (flat_event_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
