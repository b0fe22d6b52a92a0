"""Continuous ingest of delivered JSON Lines files into the stored events table.

Arriving files are read line by line, numbered per file, parsed with the same rules as a batch ingest and
written per micro-batch.  The events and quarantine tables carry ``batch_id``
as their last partition level and each batch overwrites exactly its own
partitions, so when Spark replays a batch after a failure the rows replace
themselves instead of doubling.  The file source's checkpointed log makes a
restarted query skip files it already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gamelens.sources import store
from gamelens.sources.canonical import SPLIT_COLUMNS, number_lines, parse_wire_lines
from gamelens.sources.warehouse import Warehouse, append_batch, batch_key, keep_quarantine


def wire_file_lines(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of lines from JSON Lines files arriving in ``source_dir``, to be numbered per batch."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir).selectExpr(*SPLIT_COLUMNS, "value as line")


def start_wire_ingest(spark: SparkSession, source_dir: str, wh: Warehouse, run_id: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream; ``wh`` must have been opened with ``streaming=True``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed, key = parse_wire_lines(number_lines(batch), run_id), batch_key(checkpoint, batch_id)
        with store.materialized(parsed.classified):
            append_batch(wh, parsed.events, key)
            keep_quarantine(wh, parsed.quarantine, run_id, key)

    writer = (wire_file_lines(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
