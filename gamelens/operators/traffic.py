"""Traffic quality: install sources, cohort D1, spikes, bots and channel ROI.

Most reports here start from :func:`install_profile`, which gives every
per-player fact they need (install source, session counts and lengths,
progress, spend).  It aggregates map-side, so even a single account sending a
large share of all rows is reduced to one partial row per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions import sqltext as S
from gamelens.functions.expr import (MONEY, PLAYER, cohort_date, install_source,
                                     is_first_session, named, named_in, pct, price, props, ratio,
                                     utc_date)
from gamelens.operators.base import installed_players
from gamelens.operators.engagement import SESSION_SUMMARY_SQL, session_summary
from gamelens.operators.sequences import running
from gamelens.sources.tables import small

AGE = "days_since_install"


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _money_sum(c) -> Column:
    return F.coalesce(F.sum(c), _zero()).cast(MONEY)


def _facts() -> list[Column]:
    """Activity, progress and spend of a player: counts, sums and maxima that combine before the shuffle."""
    start, end, buy = named("session_start"), named("session_end"), named("iap_purchase")
    dur = props({"session_duration_sec": "bigint"})["session_duration_sec"]
    return [
        F.count_if(start).alias("starts"),
        F.max(F.when(start, F.col(AGE))).alias("max_start_age"),
        F.count_if(end).alias("ends"),
        F.max(F.when(end, F.col(AGE))).alias("max_end_age"),
        F.sum(F.when(end, dur)).alias("end_seconds"),
        F.count_if(named_in(["tutorial_complete", "stage_complete"])).alias("progress"),
        F.count_if(buy).alias("purchases"),
        _money_sum(F.when(buy, price())).alias("revenue"),
    ]


def player_profile(ev: DataFrame) -> DataFrame:
    """One row per player with install, activity, progress and spend facts; ``source`` is null if not installed.

    As in :func:`install_profile`, only the few first-session starts are sorted.
    """
    installed = installed_players(ev).withColumn("installed", F.lit(True))
    return ev.groupBy(*PLAYER).agg(*_facts()).join(installed, PLAYER, "left").withColumn(
        "installed", F.coalesce("installed", F.lit(False)))


def install_profile(ev: DataFrame) -> DataFrame:
    """The same facts for installed players only, with their source.

    Only the events that matter leave the scan.  Sources need the earliest of
    several rows, so they come from the few first-session starts, and the rest
    is a plain hash aggregate.
    """
    needed = ["session_start", "session_end", "tutorial_complete", "stage_complete", "iap_purchase"]
    facts = ev.filter(named_in(needed)).groupBy(*PLAYER).agg(*_facts())
    return installed_players(ev).join(facts, PLAYER)


def installs(profile: DataFrame) -> DataFrame:
    """Installed players only, with their source ('' when the payload lacks it)."""
    return profile.filter("installed").withColumn("source", F.coalesce("source", F.lit("")))


def source_quality(ev: DataFrame) -> DataFrame:
    """Per install source: installs, D1, D7, conversion, revenue, ARPU and rank."""
    p = install_profile(ev)
    g = p.groupBy("source").agg(
        F.count("*").alias("installs"),
        F.count_if(F.col("max_start_age") >= 1).alias("_d1"),
        F.count_if(F.col("max_start_age") >= 7).alias("_d7"),
        F.count_if(F.col("purchases") > 0).alias("_payers"),
        _money_sum("revenue").alias("revenue"))
    w = Window.orderBy(F.desc("installs"), F.asc("source"))
    return g.select("source", "installs", pct("_d1", "installs").alias("d1_retention"),
                    pct("_d7", "installs").alias("d7_retention"),
                    pct("_payers", "installs").alias("conversion_pct"), "revenue",
                    ratio("revenue", "installs", 2).alias("arpu"),
                    F.row_number().over(w).cast("int").alias("rank"))


def daily_traffic_quality(ev: DataFrame, min_installs: int = 10) -> DataFrame:
    """Installs and cohort D1 per install date and source, for busy source-days.

    ``returning_per_install_pct`` keeps the simpler day-level figure (all
    returning players of the date and source over its installs), which can
    exceed 100.
    """
    starts = ev.filter(named("session_start")).select(
        *PLAYER, utc_date().alias("event_date"), install_source().alias("source"),
        is_first_session().alias("first"), F.col(AGE))
    came_back = (starts.groupBy(*PLAYER).agg(F.max(AGE).alias("_max"))
                       .select(*PLAYER, (F.col("_max") >= 1).alias("back")))
    inst = starts.filter("first").select("event_date", "source", *PLAYER).distinct()
    d1 = (inst.join(came_back, PLAYER, "left").groupBy("event_date", "source").agg(
        F.count("*").alias("installs"), F.count_if(F.coalesce("back", F.lit(False))).alias("_d1")))
    ret = (starts.filter(F.col(AGE) >= 1).groupBy("event_date", "source")
                 .agg(F.countDistinct(*PLAYER).alias("_ret")))
    out = d1.filter(F.col("installs") > min_installs).join(ret, ["event_date", "source"], "left")
    return out.select("event_date", "source", "installs", pct("_d1", "installs").alias("d1_retention"),
                      pct(F.coalesce("_ret", F.lit(0)), "installs").alias("returning_per_install_pct"))


def install_spikes(ev: DataFrame, window: int = 7, factor: float = 2.0) -> DataFrame:
    """Installs per cohort date and source on a zero-filled grid, flagged against the trailing mean."""
    inst = (ev.filter(named("session_start") & is_first_session())
              .select(*PLAYER, cohort_date(ev).alias("cohort_date"), install_source().alias("source"))
              .filter(F.col("cohort_date").isNotNull())
              .groupBy("cohort_date", "source").agg(F.countDistinct(*PLAYER).alias("installs")))
    # The per (date, source) table is small; its global bounds come from a window.
    whole = Window.partitionBy(F.lit(1))
    bounds = inst.select("source", F.min("cohort_date").over(whole).alias("lo"),
                         F.max("cohort_date").over(whole).alias("hi")).distinct()
    grid = bounds.select("source", F.explode(F.sequence("lo", "hi")).alias("cohort_date"))
    g = grid.join(inst, ["cohort_date", "source"], "left").withColumn(
        "installs", F.coalesce("installs", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("source").orderBy("cohort_date").rowsBetween(-window, -1)
    g = g.withColumn("trailing_mean", F.avg("installs").over(w))
    return g.select("cohort_date", "source", "installs", "trailing_mean",
                    F.coalesce(F.col("installs") > factor * F.col("trailing_mean"), F.lit(False)).alias("spike"))


def fraud_profile(ev: DataFrame) -> DataFrame:
    """Per install source, over session_end rows: players, D1, D7 and mean session seconds."""
    p = install_profile(ev).filter(F.col("ends") > 0)
    g = p.groupBy("source").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("max_end_age") >= 1).alias("_d1"),
        F.count_if(F.col("max_end_age") >= 7).alias("_d7"),
        F.sum("end_seconds").alias("_sec"), F.sum("ends").alias("_n"))
    return g.select("source", "users", pct("_d1", "users").alias("d1_ret"), pct("_d7", "users").alias("d7_ret"),
                    ratio("_sec", "_n", 0).alias("avg_session_sec"))


def suspected_flag(max_sessions: int = 2, max_seconds: int = 300) -> Column:
    """Few starts, little logged play, no tutorial/stage completion and no purchase."""
    return ((F.col("starts") <= max_sessions)
            & (F.coalesce(F.col("end_seconds"), F.lit(0)) <= max_seconds)
            & (F.col("progress") == 0) & (F.col("purchases") == 0))


def suspected_bots(ev: DataFrame, cac: DataFrame, max_sessions: int = 2, max_seconds: int = 300) -> DataFrame:
    """Suspected bots among installs per source and the acquisition money they cost."""
    p = install_profile(ev).withColumn("suspect", suspected_flag(max_sessions, max_seconds))
    g = p.groupBy("source").agg(F.count("*").alias("installs"), F.count_if("suspect").alias("suspected"))
    costs = cac.select(F.col("install_source").alias("source"), F.col("cac_usd").cast("double"))
    out = g.join(small(costs), "source", "left")
    wasted = (F.col("suspected").cast("decimal(20,0)") * F.col("cac_usd").cast("decimal(20,6)")).cast(MONEY)
    return out.select("source", "installs", "suspected", pct("suspected", "installs").alias("suspected_pct"),
                      "cac_usd", wasted.alias("wasted_spend"))


def clean_metrics(ev: DataFrame, max_sessions: int = 2, max_seconds: int = 300) -> DataFrame:
    """Per run, headline figures over all players and without suspected bots."""
    p = player_profile(ev).withColumn(
        "flagged", F.col("installed") & suspected_flag(max_sessions, max_seconds))
    keep = ~F.col("flagged")
    g = p.groupBy("run_id").agg(
        F.count("*").alias("u_all"), F.sum("purchases").alias("p_all"),
        F.count_if(F.col("purchases") > 0).alias("b_all"), _money_sum("revenue").alias("r_all"),
        F.count_if(keep).alias("u_clean"), F.sum(F.when(keep, F.col("purchases")).otherwise(0)).alias("p_clean"),
        F.count_if(keep & (F.col("purchases") > 0)).alias("b_clean"),
        _money_sum(F.when(keep, F.col("revenue"))).alias("r_clean"))
    rows = g.select("run_id", F.explode(F.array(*[
        F.struct(F.lit(s).alias("scope"), F.col(f"u_{s}").alias("users"), F.col(f"p_{s}").alias("purchases"),
                 F.col(f"b_{s}").alias("payers"), F.col(f"r_{s}").alias("revenue"))
        for s in ("all", "clean")])).alias("r")).select("run_id", "r.*")
    return rows.select("run_id", "scope", F.col("users").cast("bigint"), F.col("purchases").cast("bigint"),
                       F.col("payers").cast("bigint"), pct("payers", "users").alias("conversion_pct"),
                       F.col("revenue").cast(MONEY), ratio("revenue", "users", 2).alias("arpu"))


def channel_roi(ev: DataFrame, cac: DataFrame) -> DataFrame:
    """Per acquisition channel: installs, revenue, LTV, CAC, spend and ROI = LTV / CAC."""
    p = install_profile(ev)
    g = p.groupBy("source").agg(F.count("*").alias("installs"), _money_sum("revenue").alias("revenue"))
    costs = cac.select(F.col("install_source").alias("source"), F.col("cac_usd").cast("double"))
    out = g.join(small(costs), "source", "left").withColumn("ltv", ratio("revenue", "installs", 4))
    return out.select("source", "installs", "revenue", "ltv", "cac_usd",
                      (F.col("installs") * F.col("cac_usd")).alias("spend"),
                      F.when(F.col("cac_usd") != 0, ratio("ltv", "cac_usd", 4)).alias("roi"))


def session_gaps_by_source(ev: DataFrame, shares: tuple[int, ...] = (5, 25, 50, 75, 95)) -> DataFrame:
    """Time between the sessions of installed players per install source, in whole seconds.

    ``pNN_sec`` is the smallest gap such that at least NN percent of the source's
    gaps are no larger; null without gaps.  A gap is negative (``overlapping``)
    when a session begins before the last one ended.  Percentiles are exact:
    equal gaps are counted first, and the counts are added up hour by hour, so
    no task sorts all gaps of a source.
    """
    players = installed_players(ev)
    gaps = session_summary(ev).filter("gap_sec is not null").select(*PLAYER, "gap_sec").join(players, PLAYER)
    counts = gaps.groupBy("source", "gap_sec").agg(F.count("*").alias("n"))
    upto = running(counts, ["source"], F.floor(F.col("gap_sec") / 3600), ["gap_sec"], {"upto": ("sum", F.col("n"))})
    totals = counts.groupBy("source").agg(F.sum("n").alias("gaps"), F.sum(F.when(F.col("gap_sec") < 0, F.col("n")).otherwise(0)).alias("overlapping"))
    ranks = upto.join(totals, "source").groupBy("source").agg(*[
        F.min(F.when(F.col("upto") * 100 >= F.col("gaps") * p, F.col("gap_sec"))).alias(f"p{p:02d}_sec") for p in shares])
    sources = players.groupBy("source").agg(F.count("*").alias("players"))
    return sources.join(totals, "source", "left").join(ranks, "source", "left").select(
        "source", "players", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "overlapping")], *ranks.columns[1:])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PROFILE_SQL = f"""
SELECT run_id, user_id,
       bool_or(event_name = 'session_start' AND {S.FIRST_SESSION}) AS installed,
       COALESCE(arg_min({S.SOURCE}, (event_timestamp, event_id))
                FILTER (WHERE event_name = 'session_start' AND {S.FIRST_SESSION}), '') AS source,
       MAX(days_since_install) FILTER (WHERE event_name = 'session_start') AS max_start_age,
       COUNT(*) FILTER (WHERE event_name = 'session_end') AS ends,
       MAX(days_since_install) FILTER (WHERE event_name = 'session_end') AS max_end_age,
       SUM({S.prop('session_duration_sec', 'BIGINT', '0')}) FILTER (WHERE event_name = 'session_end') AS end_seconds,
       COUNT(*) FILTER (WHERE event_name = 'iap_purchase') AS purchases,
       SUM(CASE WHEN event_name = 'iap_purchase' THEN {S.PRICE} ELSE 0 END) AS revenue
FROM game_events GROUP BY 1, 2
"""

SOURCE_QUALITY_SQL = f"""
SELECT source, installs, {S.half_up('d1', 'installs', 2, 100)} AS d1_retention,
       {S.half_up('d7', 'installs', 2, 100)} AS d7_retention, {S.half_up('payers', 'installs', 2, 100)} AS conversion_pct,
       revenue, {S.half_up(S.cents('revenue'), 'installs * 100', 2)} AS arpu,
       CAST(row_number() OVER (ORDER BY installs DESC, source ASC) AS INTEGER) AS rank
FROM (SELECT source, COUNT(*) AS installs, COUNT(*) FILTER (WHERE max_start_age >= 1) AS d1,
             COUNT(*) FILTER (WHERE max_start_age >= 7) AS d7, COUNT(*) FILTER (WHERE purchases > 0) AS payers,
             CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
      FROM ({_PROFILE_SQL}) WHERE installed GROUP BY 1)
"""

FRAUD_PROFILE_SQL = f"""
SELECT source, COUNT(*) AS users,
       {S.half_up('COUNT(*) FILTER (WHERE max_end_age >= 1)', 'COUNT(*)', 2, 100)} AS d1_ret,
       {S.half_up('COUNT(*) FILTER (WHERE max_end_age >= 7)', 'COUNT(*)', 2, 100)} AS d7_ret,
       {S.half_up('SUM(end_seconds)', 'SUM(ends)', 0)} AS avg_session_sec
FROM ({_PROFILE_SQL}) WHERE installed AND ends > 0 GROUP BY 1
"""

SUSPECTED_BOTS_SQL = f"""
WITH prog AS (SELECT run_id, user_id, COUNT(*) FILTER (WHERE event_name IN ('tutorial_complete', 'stage_complete')) AS progress,
                COUNT(*) FILTER (WHERE event_name = 'session_start') AS starts
         FROM game_events GROUP BY 1, 2),
f AS (SELECT p.source, (prog.starts <= 2 AND COALESCE(p.end_seconds, 0) <= 300 AND prog.progress = 0
                        AND p.purchases = 0) AS suspect
      FROM ({_PROFILE_SQL}) p JOIN prog USING (run_id, user_id) WHERE p.installed),
g AS (SELECT source, COUNT(*) AS installs, COUNT(*) FILTER (WHERE suspect) AS suspected FROM f GROUP BY 1)
SELECT g.source, installs, suspected, {S.half_up('suspected', 'installs', 2, 100)} AS suspected_pct, c.cac_usd,
       CAST(suspected * CAST(c.cac_usd AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS wasted_spend
FROM g LEFT JOIN acquisition_costs c ON g.source = c.install_source
"""

DAILY_TRAFFIC_QUALITY_SQL = f"""
WITH s AS (SELECT run_id, user_id, {S.EVENT_DATE} AS event_date, {S.SOURCE} AS source, {S.FIRST_SESSION} AS first,
                  days_since_install AS age FROM game_events WHERE event_name = 'session_start'),
back AS (SELECT run_id, user_id, MAX(age) >= 1 AS back FROM s GROUP BY 1, 2),
inst AS (SELECT DISTINCT event_date, source, run_id, user_id FROM s WHERE first),
d1 AS (SELECT event_date, source, COUNT(*) AS installs, COUNT(*) FILTER (WHERE back) AS d1
       FROM inst LEFT JOIN back USING (run_id, user_id) GROUP BY 1, 2),
ret AS (SELECT event_date, source, COUNT(DISTINCT run_id || '|' || user_id) AS r FROM s WHERE age >= 1 GROUP BY 1, 2)
SELECT d1.event_date, d1.source, installs, {S.half_up('d1', 'installs', 2, 100)} AS d1_retention,
       {S.half_up('COALESCE(r, 0)', 'installs', 2, 100)} AS returning_per_install_pct
FROM d1 LEFT JOIN ret USING (event_date, source) WHERE installs > 10
"""

INSTALL_SPIKES_SQL = f"""
WITH i AS (SELECT {S.COHORT} AS cohort_date, {S.SOURCE} AS source, COUNT(DISTINCT {S.PLAYER_KEY}) AS installs
           FROM game_events WHERE event_name = 'session_start' AND {S.FIRST_SESSION} AND {S.COHORT} IS NOT NULL
           GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(MIN(cohort_date), MAX(cohort_date), INTERVAL 1 DAY)) AS DATE) AS cohort_date
         FROM i),
grid AS (SELECT d.cohort_date, s.source FROM days d, (SELECT DISTINCT source FROM i) s),
g AS (SELECT grid.cohort_date, grid.source, CAST(COALESCE(i.installs, 0) AS BIGINT) AS installs
      FROM grid LEFT JOIN i USING (cohort_date, source)),
w AS (SELECT *, AVG(installs) OVER (PARTITION BY source ORDER BY cohort_date
                                    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_mean FROM g)
SELECT cohort_date, source, installs, trailing_mean, COALESCE(installs > 2 * trailing_mean, false) AS spike FROM w
"""

CLEAN_METRICS_SQL = f"""
WITH p AS (SELECT run_id, user_id,
                  bool_or(event_name = 'session_start' AND {S.FIRST_SESSION}) AS installed,
                  COUNT(*) FILTER (WHERE event_name = 'session_start') AS starts,
                  COALESCE(SUM({S.prop('session_duration_sec', 'BIGINT', '0')}) FILTER (WHERE event_name = 'session_end'), 0)
                    AS secs,
                  COUNT(*) FILTER (WHERE event_name IN ('tutorial_complete', 'stage_complete')) AS progress,
                  COUNT(*) FILTER (WHERE event_name = 'iap_purchase') AS n,
                  SUM(CASE WHEN event_name = 'iap_purchase' THEN {S.PRICE} ELSE 0 END) AS rev
           FROM game_events GROUP BY 1, 2),
f AS (SELECT *, installed AND starts <= 2 AND secs <= 300 AND progress = 0 AND n = 0 AS flagged FROM p),
sc AS (SELECT run_id, 'all' AS scope, * EXCLUDE (run_id) FROM f
       UNION ALL SELECT run_id, 'clean', * EXCLUDE (run_id) FROM f WHERE NOT flagged)
SELECT run_id, scope, COUNT(*) AS users, CAST(SUM(n) AS BIGINT) AS purchases, COUNT(*) FILTER (WHERE n > 0) AS payers,
       {S.half_up('COUNT(*) FILTER (WHERE n > 0)', 'COUNT(*)', 2, 100)} AS conversion_pct,
       CAST(SUM(rev) AS DECIMAL(18,2)) AS revenue, {S.half_up(S.cents('SUM(rev)'), 'COUNT(*) * 100', 2)} AS arpu
FROM sc GROUP BY 1, 2
"""

CHANNEL_ROI_SQL = f"""
WITH g AS (SELECT source, COUNT(*) AS installs, CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
           FROM ({_PROFILE_SQL}) WHERE installed GROUP BY 1),
j AS (SELECT g.*, {S.half_up(S.cents('revenue'), 'installs * 100', 4)} AS ltv, c.cac_usd
      FROM g LEFT JOIN acquisition_costs c ON g.source = c.install_source)
SELECT source, installs, revenue, ltv, cac_usd, installs * cac_usd AS spend,
       CASE WHEN cac_usd <> 0 THEN CAST(round(CAST(ltv AS DECIMAL(20,4)) / CAST(cac_usd AS DECIMAL(20,4)), 4) AS DOUBLE)
       END AS roi
FROM j
"""

_GAP_RANKS = ", ".join(f"MIN(gap_sec) FILTER (WHERE upto * 100 >= total * {p}) AS p{p:02d}_sec" for p in (5, 25, 50, 75, 95))

SESSION_GAPS_BY_SOURCE_SQL = f"""
WITH src AS (SELECT run_id, user_id, arg_min({S.SOURCE}, (event_timestamp, event_id)) AS source FROM game_events
             WHERE event_name = 'session_start' AND {S.FIRST_SESSION} GROUP BY 1, 2),
gap AS (SELECT source, gap_sec, row_number() OVER (PARTITION BY source ORDER BY gap_sec) AS upto, COUNT(*) OVER (PARTITION BY source) AS total
        FROM ({SESSION_SUMMARY_SQL}) JOIN src USING (run_id, user_id) WHERE gap_sec IS NOT NULL),
g AS (SELECT source, COUNT(*) AS gaps, COUNT(*) FILTER (WHERE gap_sec < 0) AS overlapping, {_GAP_RANKS} FROM gap GROUP BY 1)
SELECT source, players, COALESCE(gaps, 0) AS gaps, COALESCE(overlapping, 0) AS overlapping, p05_sec, p25_sec, p50_sec, p75_sec, p95_sec
FROM (SELECT source, COUNT(*) AS players FROM src GROUP BY 1) LEFT JOIN g USING (source)
"""
