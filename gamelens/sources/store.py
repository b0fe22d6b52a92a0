"""The stored events table and its rollup tables.

The events table is a managed Parquet table partitioned by ``run_id`` and
``event_month`` and clustered inside each file by run, event name, user and
time, so run and month filters prune folders and name or user filters skip
row groups.  All changes go through Spark's own table commands:

* append (``load_run``): a repeated load duplicates rows, as the log itself
  would;
* replace (``replace_run``): ``INSERT OVERWRITE ... PARTITION (run_id = ...)``
  in static mode, which first drops every stored month of the run, including
  months the new data lacks, and never touches other runs;
* delete (``delete_run``): ``ALTER TABLE ... DROP PARTITION`` for each of the
  run's partitions, listed from the catalog (partial specs are not accepted
  by the file-source catalog).

Rollup tables follow the same partitioning and are refreshed per run or per
touched partition with dynamic partition overwrite.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.functions.expr import utc_date
from gamelens.sources.schema import CANONICAL_SCHEMA, COHORT_KNOWN, STORE_PARTITIONS, STORE_SORT


def sql_text(value: str) -> str:
    """A string literal for SQL text."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Temporarily set one session setting."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, taken from ``spark.checkpoint.dir``.

    Stored tables and stream checkpoints live below it, never on a
    machine-local folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                               "to a folder shared by the cluster")
        # In local mode the machine's own disk is the shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gamelens-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def new_database(spark: SparkSession, prefix: str = "gamelens") -> str:
    """Create a fresh database located in the shared folder and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = f"{shared_dir(spark)}/warehouse/{name}.db"
    spark.sql(f"CREATE DATABASE {name} LOCATION {sql_text(location)}")
    return name


def _columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Partition columns of a catalog table, in partition order."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def create_events_table(spark: SparkSession, table: str, batch_partition: bool = False) -> str:
    """Create the (empty) stored events table if it does not exist.

    With ``batch_partition`` a last partition level ``batch_id`` is added, so
    a stream can overwrite exactly the rows of one micro-batch when Spark
    replays it after a failure.
    """
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in CANONICAL_SCHEMA.fields] + [f"`{COHORT_KNOWN}` boolean"]
    parts = list(STORE_PARTITIONS)
    if batch_partition:
        fields.append("`batch_id` bigint")
        parts.append("batch_id")
    # A Parquet bloom filter on user_id lets single-player lookups skip row groups.
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(fields)}) USING parquet "
              f"OPTIONS ('parquet.bloom.filter.enabled#user_id' = 'true') "
              f"PARTITIONED BY ({', '.join(parts)})")
    return table


def _clustered(ev: DataFrame, cols: list[str]) -> DataFrame:
    """Range-partition and sort rows so files are clustered by the store order.

    Range partitioning (not hashing on run and month) splits a month that holds
    a large share of the rows over many tasks, and each task writes few
    partition folders.
    """
    order = list(STORE_PARTITIONS) + [c for c in STORE_SORT if c not in STORE_PARTITIONS]
    return ev.repartitionByRange(*order).sortWithinPartitions(*order).select(*cols)


@contextlib.contextmanager
def materialized(df: DataFrame):
    """Keep ``df`` cached while it is written.

    Range partitioning samples its input before the shuffle; caching the rows
    keeps expensive upstream work (JSON parsing) from running twice.  The
    cache is only a shortcut: lost blocks are recomputed from the plan.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


# Partition of rows that no stream wrote, in tables that streams write too.
NO_BATCH = -1


def _in_batch(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows for a table with a ``batch_id`` level, when they have none; cohorts count as known unless marked."""
    if COHORT_KNOWN in cols and COHORT_KNOWN not in df.columns:
        df = df.withColumn(COHORT_KNOWN, F.lit(True))
    if "batch_id" in cols and "batch_id" not in df.columns:
        return df.withColumn("batch_id", F.lit(NO_BATCH).cast("bigint"))
    return df


def load_run(ev: DataFrame, table: str, run_id: str | None = None) -> None:
    """Append canonical rows to the events table (optionally relabelled)."""
    spark = ev.sparkSession
    ev = _in_batch(ev, _columns(spark, table))
    if run_id is not None:
        ev = ev.withColumn("run_id", F.lit(run_id))
    with materialized(ev) as rows:
        _clustered(rows, _columns(spark, table)).write.insertInto(table)


def overwrite_run(df: DataFrame, table: str, run_id: str, cluster: bool = False) -> None:
    """Replace every partition of ``run_id`` in a table partitioned by run first.

    ``INSERT OVERWRITE ... PARTITION (run_id = ...)`` in static mode drops all
    of the run's stored partitions (also months the new rows lack) and leaves
    other runs untouched.
    """
    spark = df.sparkSession
    df = _in_batch(df, _columns(spark, table))
    cols = [c for c in _columns(spark, table) if c != "run_id"]
    rest = [p for p in partition_columns(spark, table) if p != "run_id"]
    spec = ", ".join([f"run_id = {sql_text(run_id)}", *rest])
    view = f"gamelens_replace_{uuid.uuid4().hex[:12]}"
    with materialized(df.withColumn("run_id", F.lit(run_id))) as staged:
        staged = _clustered(staged, cols + ["run_id"]) if cluster else staged.select(*cols, "run_id")
        staged.drop("run_id").createOrReplaceTempView(view)
        try:
            with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
                spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) "
                          f"SELECT {', '.join('`' + c + '`' for c in cols)} FROM {view}")
        finally:
            spark.catalog.dropTempView(view)


def replace_run(ev: DataFrame, table: str, run_id: str) -> None:
    """Replace every stored row of ``run_id`` by ``ev`` (relabelled to the run)."""
    overwrite_run(ev, table, run_id, cluster=True)


def run_partitions(spark: SparkSession, table: str, run_id: str) -> list[str]:
    """Partition specs (``k=v/k=v``) of one run, from the catalog."""
    rows = spark.sql(f"SHOW PARTITIONS {table} PARTITION (run_id = {sql_text(run_id)})").collect()
    return [r[0] for r in rows]


def drop_run_partitions(spark: SparkSession, table: str, run_id: str) -> int:
    """Drop all partitions of ``run_id`` from a table partitioned by run first."""
    specs = run_partitions(spark, table, run_id)
    if specs:
        clauses = []
        for spec in specs:
            kv = [p.split("=", 1) for p in spec.split("/")]
            inner = ", ".join(f"{k} = {sql_text(_unescape(v))}" for k, v in kv)
            clauses.append(f"PARTITION ({inner})")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(clauses)}")
    return len(specs)


def _unescape(v: str) -> str:
    """Undo the path escaping of partition values (``%xx``)."""
    return unquote(v)


def delete_run(spark: SparkSession, table: str, run_id: str, rollups: tuple[str, ...] = ()) -> None:
    """Remove one run from the events table and from each rollup table."""
    for t in (table, *rollups):
        drop_run_partitions(spark, t, run_id)


def save_partitioned(df: DataFrame, table: str, partitions: tuple[str, ...]) -> None:
    """Create (or replace) a managed table partitioned by ``partitions``."""
    df.write.mode("overwrite").partitionBy(*partitions).format("parquet").saveAsTable(table)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
    spark = df.sparkSession
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.select(*_columns(spark, table)).write.insertInto(table, overwrite=True)


def run_stats(ev: DataFrame) -> DataFrame:
    """Per run: rows, distinct users, first and last UTC date and day span."""
    d = utc_date("event_timestamp")
    return (ev.groupBy("run_id")
              .agg(F.count("*").alias("events"),
                   F.countDistinct("user_id").alias("users"),
                   F.min(d).alias("first_date"),
                   F.max(d).alias("last_date"))
              .withColumn("days", (F.datediff("last_date", "first_date") + 1).cast("int")))
