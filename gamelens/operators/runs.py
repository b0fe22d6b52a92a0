"""Run comparison: one row per run (a labelled dataset sharing the table).

Within a run, ``user_id`` identifies the player, so distinct counts here use
``user_id`` alone, grouped by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.functions import sqltext as S
from gamelens.functions.expr import MONEY, PLAYER, named, pct, price, ratio, utc_date
from gamelens.operators.monetization import daily_revenue, segment_of
from gamelens.operators.traffic import installs, player_profile
from gamelens.sources.store import run_stats

AGE = "days_since_install"


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def list_runs(ev: DataFrame) -> DataFrame:
    """Per run: rows, players, first and last UTC date (outliers included) and day span."""
    return run_stats(ev)


def run_kpis(ev: DataFrame) -> DataFrame:
    """Per run: players, purchases, payers, conversion, revenue and ARPU."""
    buy = named("iap_purchase")
    per = ev.groupBy(*PLAYER).agg(F.count_if(buy).alias("n"),
                                  F.coalesce(F.sum(F.when(buy, price())), _zero()).alias("rev"))
    g = per.groupBy("run_id").agg(F.count("*").alias("users"), F.sum("n").cast("bigint").alias("purchases"),
                                  F.count_if(F.col("n") > 0).alias("payers"),
                                  F.coalesce(F.sum("rev"), _zero()).cast(MONEY).alias("revenue"))
    return g.select("run_id", "users", "purchases", "payers", pct("payers", "users").alias("conversion_pct"),
                    "revenue", ratio("revenue", "users", 2).alias("arpu"))


def run_retention(ev: DataFrame, days=(1, 7, 30)) -> DataFrame:
    """Per run: players with a start and rolling day-N retention."""
    per = (ev.filter(named("session_start") & F.col(AGE).isNotNull())
             .groupBy(*PLAYER).agg(F.max(AGE).alias("_max")))
    g = per.groupBy("run_id").agg(F.count("*").alias("users"),
                                  *[F.count_if(F.col("_max") >= n).alias(f"d{n}_users") for n in days])
    return g.select("run_id", "users", *[f"d{n}_users" for n in days],
                    *[pct(f"d{n}_users", "users").alias(f"d{n}_retention") for n in days])


def run_dau(ev: DataFrame) -> DataFrame:
    """Daily active players per run (distinct user ids with a session start)."""
    return (ev.filter(named("session_start"))
              .groupBy("run_id", utc_date().alias("event_date"))
              .agg(F.countDistinct("user_id").alias("dau")))


def run_revenue(ev: DataFrame) -> DataFrame:
    """Purchase revenue and paying players per run and date."""
    return daily_revenue(ev, by=("run_id",)).select(
        "run_id", "event_date", "revenue", F.col("paying_users").alias("payers"))


def run_manifest(ev: DataFrame) -> DataFrame:
    """Per run, long form (section, item, value): totals, event mix, install sources,
    payer segments of installed players and the date span (yyyymmdd)."""
    by_name = ev.groupBy("run_id", "event_name").agg(F.count("*").alias("value"),
                                                     F.min(utc_date()).alias("lo"), F.max(utc_date()).alias("hi"))
    prof = player_profile(ev)
    inst = installs(prof).withColumn("segment", segment_of(F.col("revenue")))
    players = prof.groupBy("run_id").agg(F.count("*").alias("users"), F.count_if("installed").alias("installs"))
    events = by_name.groupBy("run_id").agg(F.sum("value").alias("events"))
    span = by_name.groupBy("run_id").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))

    def section(df: DataFrame, name: str, item: Column, value: Column) -> DataFrame:
        return df.select("run_id", F.lit(name).alias("section"), item.cast("string").alias("item"),
                         value.cast("bigint").alias("value"))

    def ymd(c: Column) -> Column:
        return F.date_format(c, "yyyyMMdd").cast("bigint")

    parts = [
        section(events, "totals", F.lit("events"), F.col("events")),
        section(players, "totals", F.lit("installs"), F.col("installs")),
        section(players, "totals", F.lit("users"), F.col("users")),
        section(by_name, "event_name", F.col("event_name"), F.col("value")),
        section(inst.groupBy("run_id", "source").count(), "install_source", F.col("source"), F.col("count")),
        section(inst.groupBy("run_id", "segment").count(), "payer_segment", F.col("segment"), F.col("count")),
        section(span, "span", F.lit("first_date"), ymd(F.col("lo"))),
        section(span, "span", F.lit("last_date"), ymd(F.col("hi"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _comparable(ev: DataFrame) -> DataFrame:
    """Rows without run, event and session ids; maps serialised in key order."""
    cols = []
    for f in ev.schema.fields:
        if f.name in ("run_id", "event_id", "session_id", "event_date", "event_month"):
            continue
        if isinstance(f.dataType, T.MapType):
            cols.append(F.to_json(F.map_from_entries(F.array_sort(F.map_entries(F.col(f.name))))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return ev.select(*cols)


def diff_runs(ev: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Rows found in only one of two runs (multiset difference both ways).

    Equal rows count +1 in the first run and -1 in the second; what is left over
    comes back as that many rows.
    """
    in_a, in_b = (F.col("run_id") == run for run in (run_a, run_b))
    both = ev.filter(in_a | in_b).withColumn("_more", in_a.cast("int") - in_b.cast("int"))
    rows = _comparable(both)
    columns = [c for c in rows.columns if c != "_more"]
    left = rows.groupBy(*columns).agg(F.sum("_more").alias("_more")).filter("_more <> 0")
    return left.select(F.when(F.col("_more") > 0, "a_only").otherwise("b_only").alias("side"), *columns,
                       F.explode(F.sequence(F.lit(1), F.abs("_more"))).alias("_copy")).drop("_copy")


# ---------------------------------------------------------------- reference SQL (DuckDB)

LIST_RUNS_SQL = f"""
SELECT run_id, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users, MIN({S.EVENT_DATE}) AS first_date,
       MAX({S.EVENT_DATE}) AS last_date, CAST(MAX({S.EVENT_DATE}) - MIN({S.EVENT_DATE}) + 1 AS INTEGER) AS days
FROM game_events GROUP BY 1
"""

RUN_KPIS_SQL = f"""
SELECT run_id, COUNT(*) AS users, CAST(SUM(n) AS BIGINT) AS purchases, COUNT(*) FILTER (WHERE n > 0) AS payers,
       {S.half_up('COUNT(*) FILTER (WHERE n > 0)', 'COUNT(*)', 2, 100)} AS conversion_pct,
       CAST(SUM(rev) AS DECIMAL(18,2)) AS revenue, {S.half_up(S.cents('SUM(rev)'), 'COUNT(*) * 100', 2)} AS arpu
FROM (SELECT run_id, user_id, COUNT(*) FILTER (WHERE event_name = 'iap_purchase') AS n,
             SUM(CASE WHEN event_name = 'iap_purchase' THEN {S.PRICE} ELSE 0 END) AS rev
      FROM game_events GROUP BY 1, 2) GROUP BY 1
"""

RUN_RETENTION_SQL = f"""
SELECT run_id, COUNT(*) AS users, COUNT(*) FILTER (WHERE m >= 1) AS d1_users, COUNT(*) FILTER (WHERE m >= 7) AS d7_users,
       COUNT(*) FILTER (WHERE m >= 30) AS d30_users,
       {S.half_up('COUNT(*) FILTER (WHERE m >= 1)', 'COUNT(*)', 2, 100)} AS d1_retention,
       {S.half_up('COUNT(*) FILTER (WHERE m >= 7)', 'COUNT(*)', 2, 100)} AS d7_retention,
       {S.half_up('COUNT(*) FILTER (WHERE m >= 30)', 'COUNT(*)', 2, 100)} AS d30_retention
FROM (SELECT run_id, user_id, MAX(days_since_install) AS m FROM game_events
      WHERE event_name = 'session_start' AND days_since_install IS NOT NULL GROUP BY 1, 2) GROUP BY 1
"""

RUN_DAU_SQL = f"""
SELECT run_id, {S.EVENT_DATE} AS event_date, COUNT(DISTINCT user_id) AS dau
FROM game_events WHERE event_name = 'session_start' GROUP BY 1, 2
"""

RUN_REVENUE_SQL = f"""
SELECT run_id, {S.EVENT_DATE} AS event_date, CAST(SUM({S.PRICE}) AS DECIMAL(18,2)) AS revenue,
       COUNT(DISTINCT user_id) AS payers
FROM game_events WHERE event_name = 'iap_purchase' GROUP BY 1, 2
"""

RUN_MANIFEST_SQL = f"""
WITH p AS (SELECT run_id, user_id,
                  bool_or(event_name = 'session_start' AND {S.FIRST_SESSION}) AS installed,
                  arg_min({S.SOURCE}, (event_timestamp, event_id))
                    FILTER (WHERE event_name = 'session_start' AND {S.FIRST_SESSION}) AS source,
                  SUM(CASE WHEN event_name = 'iap_purchase' THEN {S.PRICE} ELSE 0 END) AS spend
           FROM game_events GROUP BY 1, 2)
SELECT run_id, 'totals' AS section, 'events' AS item, COUNT(*) AS value FROM game_events GROUP BY 1
UNION ALL SELECT run_id, 'totals', 'installs', COUNT(*) FILTER (WHERE installed) FROM p GROUP BY 1
UNION ALL SELECT run_id, 'totals', 'users', COUNT(*) FROM p GROUP BY 1
UNION ALL SELECT run_id, 'event_name', event_name, COUNT(*) FROM game_events GROUP BY 1, 3
UNION ALL SELECT run_id, 'install_source', COALESCE(source, ''), COUNT(*) FROM p WHERE installed GROUP BY 1, 3
UNION ALL SELECT run_id, 'payer_segment',
       CASE WHEN spend <= 0 THEN 'non_payer' WHEN spend < 10 THEN 'minnow' WHEN spend <= 100 THEN 'dolphin'
            ELSE 'whale' END, COUNT(*) FROM p WHERE installed GROUP BY 1, 3
UNION ALL SELECT run_id, 'span', 'first_date', CAST(strftime(MIN({S.EVENT_DATE}), '%Y%m%d') AS BIGINT)
          FROM game_events GROUP BY 1
UNION ALL SELECT run_id, 'span', 'last_date', CAST(strftime(MAX({S.EVENT_DATE}), '%Y%m%d') AS BIGINT)
          FROM game_events GROUP BY 1
"""

_DIFF_COLUMNS = ("event_name, timezone('UTC', event_timestamp) AS event_timestamp, user_id, device_id, platform, os_version, app_version, device_model, "
                 "country, language, player_level, vip_level, total_spent_usd, days_since_install, cohort_date, "
                 "current_chapter, ab_tests, event_properties")

DIFF_RUNS_SQL = f"""
SELECT 'a_only' AS side, * FROM (SELECT {_DIFF_COLUMNS} FROM game_events WHERE run_id = 'baseline'
                                 EXCEPT ALL SELECT {_DIFF_COLUMNS} FROM game_events WHERE run_id = 'whale_boost')
UNION ALL
SELECT 'b_only' AS side, * FROM (SELECT {_DIFF_COLUMNS} FROM game_events WHERE run_id = 'whale_boost'
                                 EXCEPT ALL SELECT {_DIFF_COLUMNS} FROM game_events WHERE run_id = 'baseline')
"""
