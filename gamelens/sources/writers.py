"""Writing canonical events back out in the game's two delivery formats.

* JSON Lines: one nested object per line (``device`` and ``user_properties``
  objects, the experiment map as an object, the payload embedded as a JSON
  object, time as ISO-8601 UTC text ending in ``Z``), UTF-8, plain or gzip.
* Flat Parquet: the 20-column log the game's writer produces, one folder per
  run.

Both writers let Spark raise on any write error; nothing is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.functions.expr import is_json_object
from gamelens.sources.schema import DEVICE_FIELDS, FLAT_COLUMNS, USER_FIELDS

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def utc_text(ts: Column, session_tz: str) -> Column:
    """ISO-8601 UTC text of a timestamp, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, session_tz), ISO_UTC)


def _json_object_text(c: Column, dtype: T.DataType) -> Column:
    """JSON object text of a map or of JSON text (NULL stays NULL)."""
    if isinstance(dtype, T.MapType):
        return F.to_json(c)
    return c


def to_wire_lines(ev: DataFrame) -> DataFrame:
    """(event_id, line) with one nested JSON object per canonical row."""
    tz = ev.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    types = dict((f.name, f.dataType) for f in ev.schema.fields)
    ab = F.col("ab_tests")
    if not isinstance(types["ab_tests"], T.MapType):
        ab = F.from_json(ab, T.MapType(T.StringType(), T.StringType()))
    cohort = F.col("cohort_date")
    if not isinstance(types["cohort_date"], T.DateType):
        cohort = F.col("cohort_date").cast("string")
    user_cols = [F.col(c) if c != "cohort_date" else cohort.alias("cohort_date") for c in USER_FIELDS]
    obj = F.struct(
        F.col("event_id"), F.col("event_name"),
        utc_text(F.col("event_timestamp"), tz).alias("event_timestamp"),
        F.col("user_id"), F.col("session_id"),
        F.struct(*[F.col(c) for c in DEVICE_FIELDS]).alias("device"),
        F.struct(*user_cols).alias("user_properties"),
        ab.alias("ab_tests"),
    )
    envelope = F.to_json(obj, {"ignoreNullFields": "false"})
    # The payload is spliced in as stored, so its keys, values and JSON nulls
    # survive exactly; only line breaks between its tokens become spaces, as an
    # event takes one line.  Text that is not a JSON object is written as a string.
    ep = F.col("event_properties")
    payload = (F.when(is_json_object(ep), F.regexp_replace(ep, r"[\r\n]+", " "))
                .otherwise(F.regexp_extract(F.to_json(F.array(ep)), r"^\[(.*)\]$", 1)))
    payload = F.coalesce(payload, F.lit("null"))
    line = F.concat(F.expr("substring(_envelope, 1, length(_envelope) - 1)"),
                    F.lit(',"event_properties":'), payload, F.lit("}"))
    return ev.select("event_id", envelope.alias("_envelope"), ep).select("event_id", line.alias("line"))


def write_events_jsonl(ev: DataFrame, path: str, compression: str | None = None,
                       mode: str = "errorifexists") -> None:
    """Write canonical rows as UTF-8 JSON Lines (``compression='gzip'`` for .gz parts)."""
    writer = to_wire_lines(ev).select("line").write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def _flat_columns(ev: DataFrame) -> list[Column]:
    types = dict((f.name, f.dataType) for f in ev.schema.fields)
    cols = []
    for c in FLAT_COLUMNS:
        if c == "ab_tests":
            cols.append(_json_object_text(F.col(c), types[c]).alias(c))
        elif c == "total_spent_usd":
            cols.append(F.col(c).cast("float").alias(c))
        elif c == "cohort_date":
            cols.append(F.col(c).cast("string").alias(c))
        elif c == "event_timestamp":
            cols.append(F.col(c).cast("timestamp").alias(c))
        else:
            cols.append(F.col(c))
    return cols


def to_flat(ev: DataFrame) -> DataFrame:
    """The 20-column flat log: JSON text for the map and payload, float spend, text cohort date."""
    return ev.select(*_flat_columns(ev))


def write_events_parquet(ev: DataFrame, path: str, by_run: bool = True, mode: str = "errorifexists") -> None:
    """Write the flat log; with ``by_run`` one ``run_id=<run>`` folder per run."""
    if by_run:
        ev.select(*_flat_columns(ev), "run_id").write.mode(mode).partitionBy("run_id").parquet(path)
    else:
        to_flat(ev).write.mode(mode).parquet(path)
