"""Base tables and projections: slicers, payload access, the player table.

``ev`` is the event log, either the flat stored log (``ab_tests`` as JSON
text, ``cohort_date`` as text) or canonical rows; helpers in
:mod:`gamelens.functions.expr` read both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.functions import sqltext as S
from gamelens.functions.expr import (PLAYER, ab_map, cohort_date, event_order, install_source,
                                     is_first_session, named, norm_country,
                                     norm_platform, price, props, utc_date, variant)
from gamelens.sources.schema import payload_schema

# ---------------------------------------------------------------- installs


def first_session_starts(ev: DataFrame) -> DataFrame:
    """``session_start`` rows flagged as the player's first session."""
    return ev.filter(named("session_start") & is_first_session())


def installed_players(ev: DataFrame, extra: dict | None = None) -> DataFrame:
    """One row per installed player with the install source of its install.

    An installed player has a first-session ``session_start``; when there are
    several, the earliest by time then event id gives the source ('' when the
    payload lacks it).  ``extra`` adds more ``name -> Column`` values taken
    from that same row.
    """
    starts = first_session_starts(ev)
    order = event_order()
    aggs = [F.min_by(install_source(), order).alias("source")]
    for name, c in (extra or {}).items():
        aggs.append(F.min_by(c, order).alias(name))
    return starts.groupBy(*PLAYER).agg(*aggs)


def test_units(ev: DataFrame, test: str, extra: dict | None = None) -> DataFrame:
    """Installed players with their variant of ``test`` from their install row.

    The unit's variant comes from its earliest first-session start (by time,
    then event id) that carries a non-empty variant of the test.
    """
    v = variant(ev, test)
    starts = first_session_starts(ev).filter(v.isNotNull())
    order = event_order()
    aggs = [F.min_by(v, order).alias("variant")]
    for name, c in (extra or {}).items():
        aggs.append(F.min_by(F.struct(c.alias("v")), order)["v"].alias(name))
    return starts.groupBy(*PLAYER).agg(*aggs)


_MERGE = {"sum": F.sum, "max": F.max, "min": F.min, "bool_or": F.bool_or}


def by_variant_player(ev: DataFrame, test: str, aggs: dict[str, tuple[Column, str]] | None = None) -> DataFrame:
    """Per (variant, player) aggregates over the rows carrying a variant of ``test``.

    ``aggs`` maps name -> (aggregate over rows, how partial results merge:
    sum, max, min or bool_or).  With the experiment map stored as JSON text,
    rows are first reduced to one row per (player, map text) -- a player's map
    changes rarely -- so the JSON is parsed once per distinct text instead of
    once per event.
    """
    aggs = aggs or {}
    if isinstance(ev.schema["ab_tests"].dataType, T.MapType):
        v = variant(ev, test)
        rows = ev.select("*", v.alias("variant")).filter(F.col("variant").isNotNull())
        return rows.groupBy("variant", *PLAYER).agg(*[c.alias(k) for k, (c, _) in aggs.items()]) \
            if aggs else rows.select("variant", *PLAYER).distinct()
    pre = ev.groupBy(*PLAYER, "ab_tests").agg(*[c.alias(k) for k, (c, _) in aggs.items()]) \
        if aggs else ev.select(*PLAYER, "ab_tests").distinct()
    tagged = pre.select(variant(pre, test).alias("variant"), *PLAYER, *aggs.keys()).filter(
        F.col("variant").isNotNull())
    if not aggs:
        return tagged.distinct()
    return tagged.groupBy("variant", *PLAYER).agg(*[_MERGE[m](k).alias(k) for k, (_, m) in aggs.items()])


def test_members(ev: DataFrame, test: str) -> DataFrame:
    """Distinct (run_id, user_id, variant) over rows carrying a variant of ``test``."""
    return by_variant_player(ev, test).select(*PLAYER, "variant")


def day7_return(ev: DataFrame, units: DataFrame, day: int = 7) -> DataFrame:
    """Add ``metric`` = 1 when the unit has a session start at age >= ``day``."""
    returned = (ev.filter(named("session_start") & (F.col("days_since_install") >= day))
                  .select(*PLAYER).distinct().withColumn("_r", F.lit(1)))
    return (units.join(returned, PLAYER, "left")
                 .withColumn("metric", F.coalesce(F.col("_r"), F.lit(0)).cast("double"))
                 .drop("_r"))


# ---------------------------------------------------------------- slicers


def filter_events(ev: DataFrame, runs: Iterable[str] | None = None,
                  dates: tuple[dt.date | str, dt.date | str] | None = None,
                  names: Iterable[str] | None = None, platform: str | None = None,
                  countries: Iterable[str] | None = None, source: str | None = None,
                  variant_of: tuple[str, str] | None = None) -> DataFrame:
    """The dashboard slicers; rows that pass every given condition, unchanged.

    ``dates`` is an inclusive UTC date range; ``platform`` and ``countries``
    compare the trimmed, case-folded stored values; ``source`` is the
    player's install source; ``variant_of`` is ``(test, variant)`` read from
    the row's own experiment map.  A NULL in a filtered column fails.
    """
    out = ev
    if runs is not None:
        out = out.filter(F.col("run_id").isin(list(runs)))
    if dates is not None:
        lo, hi = (d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates)
        if "event_month" in ev.columns:
            out = out.filter(F.col("event_month").between(lo.year * 100 + lo.month,
                                                          hi.year * 100 + hi.month))
        # A timestamp range (not a date expression) so the bound reaches the scan.
        start = dt.datetime(lo.year, lo.month, lo.day, tzinfo=dt.timezone.utc)
        end = dt.datetime(hi.year, hi.month, hi.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        out = out.filter((F.col("event_timestamp") >= F.lit(start)) & (F.col("event_timestamp") < F.lit(end)))
    if names is not None:
        out = out.filter(F.col("event_name").isin(list(names)))
    if platform is not None:
        out = out.filter(norm_platform() == platform.strip().lower())
    if countries is not None:
        out = out.filter(norm_country().isin([c.strip().upper() for c in countries]))
    if variant_of is not None:
        test, value = variant_of
        out = out.filter(variant(ev, test) == value)
    if source is not None:
        base = ev if runs is None else ev.filter(F.col("run_id").isin(list(runs)))
        players = installed_players(base).filter(F.col("source") == source).select(*PLAYER)
        out = out.join(players, PLAYER, "left_semi").select(*ev.columns)
    return out


# ---------------------------------------------------------------- payload


def extract_properties(ev: DataFrame, fields: dict[str, str],
                       keep: tuple[str, ...] = ("run_id", "event_id", "event_name")) -> DataFrame:
    """One row per event with chosen payload keys as typed columns.

    ``fields`` maps key -> kind (string, int, bigint, double, boolean, money).
    Missing keys, JSON nulls, bad payloads and unreadable values give the
    typed default ('' / false / 0).
    """
    cols = props(fields)
    return ev.select(*keep, *[cols[k].alias(k) for k in fields])


def _prefixed(name: str, envelope: set[str]) -> str:
    return f"p_{name}" if name in envelope else name


def typed_events(ev: DataFrame, event_name: str) -> DataFrame:
    """Rows of one event type with its whole payload as typed columns.

    Payload keys that collide with envelope columns (``event_id``,
    ``player_level``, ...) get a ``p_`` prefix.
    """
    schema = payload_schema(event_name)
    parsed = F.from_json(F.col("event_properties"), schema)
    envelope = set(ev.columns)
    payload = [parsed.getField(f.name).alias(_prefixed(f.name, envelope)) for f in schema.fields]
    return ev.filter(named(event_name)).select(*ev.columns, *payload)


def _as_text(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, T.StringType()) for f in t.fields])
    if isinstance(t, T.MapType):
        return T.MapType(T.StringType(), T.StringType())
    return T.StringType()


def explode_property(ev: DataFrame, event_name: str, field: str,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of a payload list (or map) of one event type.

    Elements keep their stored text.  An event whose list is empty, missing,
    NULL or not a list still gives one row with NULL position and values.
    ``keep`` copies payload keys of the event next to each element.
    """
    ftype = payload_schema(event_name)[field].dataType
    raw = F.get_json_object(F.col("event_properties"), f"$.{field}")
    base = ev.filter(named(event_name))
    head = [F.col(c) for c in ("run_id", "user_id", "event_id")]
    kept = [F.get_json_object("event_properties", f"$.{k}").alias(k) for k in keep]
    if isinstance(ftype, T.MapType):
        m = F.when(F.trim(raw).startswith("{"), F.from_json(raw, T.MapType(T.StringType(), T.StringType())))
        return base.select(*head, *kept, F.posexplode_outer(m).alias("pos", "key", "value"))
    elem = _as_text(ftype.elementType)
    arr = F.when(F.trim(raw).startswith("["), F.from_json(raw, T.ArrayType(elem)))
    exploded = base.select(*head, *kept, F.posexplode_outer(arr).alias("pos", "elem"))
    if isinstance(elem, T.StructType):
        return exploded.select("run_id", "user_id", "event_id", *keep,
                               F.col("pos").cast("int").alias("pos"),
                               *[F.col("elem").getField(f.name).alias(f.name) for f in elem.fields])
    return exploded.select("run_id", "user_id", "event_id", *keep,
                           F.col("pos").cast("int").alias("pos"), F.col("elem").alias("value"))


# ---------------------------------------------------------------- players


def user_dimension(ev: DataFrame) -> DataFrame:
    """One row per player (run_id, user_id) with its attributes and totals.

    Built from two grouped passes over the log (player totals, and the
    experiment map reduced first to distinct map texts per player), joined on
    the player key.  Both aggregate map-side, so a hot player costs one
    partial row per task, not one task holding all its rows.
    """
    return player_totals(ev).join(player_variants(ev), PLAYER, "left").withColumn(
        "variants", F.coalesce("variants", F.create_map().cast("map<string,string>")))


def player_totals(ev: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """The columns of :func:`user_dimension` but ``variants``; ``extra`` adds aggregates over a player's rows."""
    order = event_order()
    start = named("session_start")
    first = start & is_first_session()
    plat = norm_platform()
    ctry = norm_country()
    totals = ev.groupBy(*PLAYER).agg(
        F.min(cohort_date(ev)).alias("cohort_date"),
        F.bool_or(first).alias("installed"),
        F.min_by(install_source(), F.when(first, order)).alias("_first_source"),
        F.min_by(install_source(), F.when(start, order)).alias("_start_source"),
        F.min_by(plat, F.when(plat.isNotNull(), order)).alias("platform"),
        F.min_by(ctry, F.when(ctry.isNotNull(), order)).alias("country"),
        F.max("days_since_install").alias("max_age"),
        F.count_if(start).alias("sessions"),
        F.count_if(named("iap_purchase")).alias("purchases"),
        F.sum(F.when(named("iap_purchase"), price()).otherwise(F.lit(0).cast("decimal(18,2)")))
         .cast("decimal(18,2)").alias("revenue"),
        F.count_if(named("ad_completed")).alias("ad_views"),
        *[c.alias(name) for name, c in (extra or {}).items()],
    )
    return totals.select(
        *PLAYER, "cohort_date", F.coalesce("installed", F.lit(False)).alias("installed"),
        F.when(F.col("installed"), F.col("_first_source")).otherwise(F.col("_start_source")).alias("install_source"),
        "platform", "country", F.col("max_age").cast("int").alias("max_age"),
        "sessions", "purchases", "revenue", "ad_views", *(extra or {}))


def player_variants(ev: DataFrame) -> DataFrame:
    """Per player: test -> variant, taking the earliest row's variant per test."""
    texts = ev.groupBy(*PLAYER, "ab_tests").agg(F.min(event_order()).alias("_o"))
    pairs = texts.select(*PLAYER, "_o", F.explode(ab_map(texts)).alias("test", "variant")) \
                 .filter(F.col("variant").isNotNull() & (F.col("variant") != ""))
    per_test = pairs.groupBy(*PLAYER, "test").agg(F.min_by("variant", "_o").alias("variant"))
    return per_test.groupBy(*PLAYER).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("test", "variant")))).alias("variants"))


def dataset_overview(ev: DataFrame) -> DataFrame:
    """One row: rows, players, distinct user ids, runs, event names, time range.

    The log is first reduced to one row per player and event name (map-side),
    so the final single-row aggregate works on a small table.
    """
    g = ev.groupBy(*PLAYER, "event_name").agg(F.count("*").alias("n"),
                                             F.min("event_timestamp").alias("lo"),
                                             F.max("event_timestamp").alias("hi"))
    return g.agg(
        F.sum("n").cast("bigint").alias("events"),
        F.countDistinct(*PLAYER).alias("players"),
        F.countDistinct("user_id").alias("user_ids"),
        F.countDistinct("run_id").alias("runs"),
        F.array_sort(F.collect_set("event_name")).alias("event_names"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))


def with_event_date(ev: DataFrame) -> DataFrame:
    return ev.withColumn("event_date", utc_date())




# ---------------------------------------------------------------- reference SQL (DuckDB)

DATASET_OVERVIEW_SQL = f"""
SELECT COUNT(*) AS events, COUNT(DISTINCT {S.PLAYER_KEY}) AS players, COUNT(DISTINCT user_id) AS user_ids,
       COUNT(DISTINCT run_id) AS runs, list(DISTINCT event_name ORDER BY event_name) AS event_names,
       timezone('UTC', MIN(event_timestamp)) AS first_ts, timezone('UTC', MAX(event_timestamp)) AS last_ts
FROM game_events
"""

EXTRACT_PROPERTIES_SQL = f"""
SELECT run_id, event_id, event_name, {S.prop('install_source', 'VARCHAR', "''")} AS install_source,
       {S.prop('is_first_session', 'BOOLEAN', 'false')} AS is_first_session,
       {S.prop('session_duration_sec', 'BIGINT', '0')} AS session_duration_sec,
       {S.prop('price_usd', 'DOUBLE', '0.0')} AS price_usd, {S.prop('product_id', 'VARCHAR', "''")} AS product_id
FROM game_events
"""

EXPLODE_PROPERTY_SQL = """
WITH e AS (SELECT run_id, user_id, event_id, json_extract_string(event_properties, '$.stage_id') AS stage_id,
                  CASE WHEN json_type(event_properties, '$.loot_items') = 'ARRAY'
                       THEN json_extract(event_properties, '$.loot_items') END AS items
           FROM game_events WHERE event_name = 'stage_complete'),
n AS (SELECT *, CAST(CASE WHEN items IS NULL THEN 0 ELSE json_array_length(items) END AS BIGINT) AS k FROM e),
x AS (SELECT *, unnest(range(0, k)) AS i FROM n WHERE k > 0)
SELECT run_id, user_id, event_id, stage_id, CAST(i AS INTEGER) AS pos,
       json_extract_string(items, '$[' || i || '].item_id') AS item_id,
       json_extract_string(items, '$[' || i || '].item_type') AS item_type
FROM x
UNION ALL
SELECT run_id, user_id, event_id, stage_id, NULL, NULL, NULL FROM n WHERE k = 0
"""

FILTER_EVENTS_SQL = f"""
WITH src AS (SELECT run_id, user_id, arg_min({S.SOURCE}, (event_timestamp, event_id)) AS source FROM game_events
             WHERE event_name = 'session_start' AND {S.FIRST_SESSION} GROUP BY 1, 2)
SELECT g.* REPLACE (timezone('UTC', g.event_timestamp) AS event_timestamp)
FROM game_events g JOIN src USING (run_id, user_id)
WHERE g.run_id IN ('baseline', 'bad_traffic')
  AND {S.EVENT_DATE} BETWEEN DATE '2026-03-10' AND DATE '2026-04-09'
  AND g.event_name IN ('session_start', 'iap_purchase') AND lower(trim(g.platform)) = 'ios'
  AND upper(trim(g.country)) IN ('RU', 'US') AND src.source = 'organic'
  AND json_extract_string(g.ab_tests, '$.onboarding_length') = 'short'
"""

USER_DIMENSION_SQL = f"""
WITH o AS (SELECT *, (event_timestamp, event_id) AS ord, event_name = 'session_start' AS st,
                  event_name = 'session_start' AND {S.FIRST_SESSION} AS fs FROM game_events),
kv AS (SELECT run_id, user_id, ord, k, json_extract_string(ab_tests, '$."' || k || '"') AS v
       FROM (SELECT run_id, user_id, ab_tests, (event_timestamp, event_id) AS ord, unnest(json_keys(ab_tests)) AS k
             FROM game_events WHERE ab_tests IS NOT NULL AND json_type(ab_tests) = 'OBJECT')),
pv AS (SELECT run_id, user_id, k, arg_min(v, ord) AS v FROM kv WHERE v IS NOT NULL AND v <> '' GROUP BY 1, 2, 3),
vm AS (SELECT run_id, user_id, map_from_entries(list((k, v))) AS variants FROM pv GROUP BY 1, 2),
d AS (SELECT run_id, user_id, MIN({S.COHORT}) AS cohort_date, bool_or(fs) AS installed,
       CASE WHEN bool_or(fs) THEN arg_min({S.SOURCE}, ord) FILTER (WHERE fs)
            ELSE arg_min({S.SOURCE}, ord) FILTER (WHERE st) END AS install_source,
       arg_min({S.PLATFORM}, ord) FILTER (WHERE {S.PLATFORM} IS NOT NULL) AS platform,
       arg_min({S.COUNTRY}, ord) FILTER (WHERE {S.COUNTRY} IS NOT NULL) AS country,
       MAX(days_since_install) AS max_age, COUNT(*) FILTER (WHERE st) AS sessions,
       COUNT(*) FILTER (WHERE event_name = 'iap_purchase') AS purchases,
       CAST(SUM(CASE WHEN event_name = 'iap_purchase' THEN {S.PRICE} ELSE 0 END) AS DECIMAL(18,2)) AS revenue,
       COUNT(*) FILTER (WHERE event_name = 'ad_completed') AS ad_views
FROM o GROUP BY 1, 2)
SELECT d.*, COALESCE(vm.variants, MAP {{}}) AS variants FROM d LEFT JOIN vm USING (run_id, user_id)
"""
