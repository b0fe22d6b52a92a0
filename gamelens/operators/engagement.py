"""Audience and engagement: active players, sessions, event mix, devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions import sqltext as S
from gamelens.operators.sequences import ordered_scan
from gamelens.functions.expr import (PLAYER, install_source, is_first_session, named, norm_country,
                                     norm_platform, price, props, ratio, utc_date)


def _starts(ev: DataFrame) -> DataFrame:
    return ev.filter(named("session_start"))


def dau(ev: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct players with a session start per UTC date (and ``by``)."""
    return (_starts(ev).select(*by, utc_date().alias("event_date"), *PLAYER)
            .groupBy(*by, "event_date").agg(F.countDistinct(*PLAYER).alias("dau")))


def active_users(ev: DataFrame, windows: dict[str, int] | None = None) -> DataFrame:
    """DAU and players active in trailing windows per date with starts, and stickiness.

    ``windows`` names each window and gives its days, by default 7-day WAU and
    30-day MAU.  Stickiness is DAU over the last window.

    Exact distinct counts without a 30-fold expansion: for each active
    player-day ``d`` with previous active day ``p``, the player enters the
    W-day window of dates ``t`` in ``[max(d, p + W), d + W)``.  These intervals
    are disjoint per player, so WAU/MAU are running sums of +1/-1 changes over
    the (small) per-date table.
    """
    windows = windows or {"wau": 7, "mau": 30}
    days = _starts(ev).select(*PLAYER, utc_date().alias("d")).distinct()
    w = Window.partitionBy(*PLAYER).orderBy("d")
    prev = F.lag("d").over(w)
    with_prev = days.withColumn("p", prev)
    changes = []
    for name, width in windows.items():
        lo = F.when(F.col("p").isNull(), F.col("d")).otherwise(
            F.greatest(F.col("d"), F.date_add("p", width)))
        hi = F.date_add("d", width)
        changes.append(F.struct(lo.alias("t"), F.lit(name).alias("k"), F.lit(1).alias("delta"), hi.alias("hi")))
    ex = with_prev.select(F.explode(F.array(*changes)).alias("c")).select("c.*") \
        .filter(F.col("t") < F.col("hi"))
    deltas = ex.select("t", "k", "delta").unionByName(
        ex.select(F.col("hi").alias("t"), "k", (-F.col("delta")).alias("delta")))
    per_date = deltas.groupBy("t").agg(
        *[F.sum(F.when(F.col("k") == name, F.col("delta")).otherwise(0)).alias(f"_{name}") for name in windows])
    daily = days.groupBy(F.col("d").alias("t")).agg(F.count("*").alias("dau"))
    merged = daily.join(per_date, "t", "full_outer")
    # The per-date table has one row per calendar date touched: small by nature.
    run = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = merged.select(
        "t", "dau", *[F.sum(F.coalesce(f"_{name}", F.lit(0))).over(run).alias(name) for name in windows])
    return (out.filter(F.col("dau").isNotNull())
               .select(F.col("t").alias("event_date"), F.col("dau").cast("bigint"),
                       *[F.col(name).cast("bigint") for name in windows],
                       ratio("dau", [*windows][-1], 4).alias("stickiness")))


def installs_by_source(ev: DataFrame) -> DataFrame:
    """Installs per date and install source; source-days without installs show 0."""
    starts = _starts(ev).select(utc_date().alias("event_date"), install_source().alias("install_source"),
                                is_first_session().alias("first"), *PLAYER)
    return starts.groupBy("event_date", "install_source").agg(
        F.countDistinct(F.when(F.col("first"), F.struct(*PLAYER))).alias("installs"))


def sessions_per_user(ev: DataFrame) -> DataFrame:
    """Session starts, distinct players and starts per player per date."""
    g = _starts(ev).groupBy(utc_date().alias("event_date")).agg(
        F.count("*").alias("sessions"), F.countDistinct(*PLAYER).alias("users"))
    return g.withColumn("sessions_per_user", ratio("sessions", "users", 2))


def avg_session_duration(ev: DataFrame) -> DataFrame:
    """Mean logged session length in minutes per date, over session_end rows."""
    dur = props({"session_duration_sec": "bigint"})["session_duration_sec"]
    g = ev.filter(named("session_end")).groupBy(utc_date().alias("event_date")).agg(
        F.count("*").alias("sessions"), F.sum(dur).alias("_s"))
    return g.select("event_date", "sessions",
                    ratio("_s", F.col("sessions") * 60, 2).alias("avg_session_min"))


def event_counts(ev: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent event names (exact text), ranked without ties."""
    g = ev.groupBy("event_name").agg(F.count("*").alias("event_count"))
    w = Window.orderBy(F.desc("event_count"), F.asc("event_name"))
    return (g.withColumn("rank", F.row_number().over(w).cast("int"))
             .filter(F.col("rank") <= top))


def chapter_progress(ev: DataFrame) -> DataFrame:
    """Per chapter: players and completions of its stages, and players whose furthest it is."""
    chapter = props({"chapter": "int"}, default=False)["chapter"]
    done = (ev.filter(named("stage_complete")).select(*PLAYER, chapter.alias("chapter"))
              .filter(F.col("chapter").isNotNull())
              .groupBy("chapter").agg(F.countDistinct(*PLAYER).alias("users"),
                                      F.count("*").alias("completions")))
    furthest = (ev.groupBy(*PLAYER).agg(F.max("current_chapter").alias("chapter"))
                  .filter(F.col("chapter").isNotNull())
                  .groupBy("chapter").agg(F.count("*").alias("players_reached")))
    out = done.join(furthest, "chapter", "full_outer")
    return out.select(F.col("chapter").cast("int"),
                      F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                      F.coalesce("completions", F.lit(0)).cast("bigint").alias("completions"),
                      F.coalesce("players_reached", F.lit(0)).cast("bigint").alias("players_reached"))


def platform_breakdown(ev: DataFrame) -> DataFrame:
    """Distinct players and rows per normalised platform (NULL is its own group)."""
    return ev.groupBy(norm_platform().alias("platform")).agg(
        F.countDistinct(*PLAYER).alias("users"), F.count("*").alias("events"))


def country_breakdown(ev: DataFrame, top: int = 20) -> DataFrame:
    """Players and purchase revenue for the ``top`` countries by players."""
    g = ev.groupBy(norm_country().alias("country")).agg(
        F.countDistinct(*PLAYER).alias("users"),
        F.sum(F.when(named("iap_purchase"), price()).otherwise(F.lit(0).cast("decimal(18,2)")))
         .cast("decimal(18,2)").alias("revenue"))
    w = Window.orderBy(F.desc("users"), F.asc_nulls_last("country"))
    return g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)


def session_summary(ev: DataFrame) -> DataFrame:
    """One row per session (run_id, user_id, session_id) with bounds and contents.

    Sessions are aggregated first (map-side); the ordinal and the gap to the
    previous session then run over each player's sessions, day by day.
    """
    p = props({"session_duration_sec": "bigint", "currency": "string", "amount": "bigint"}, default=False)
    sink = named("economy_sink")
    s = ev.filter(F.col("session_id").isNotNull() & (F.col("session_id") != "")).groupBy(
        *PLAYER, "session_id").agg(
        F.min("event_timestamp").alias("start_ts"),
        F.max("event_timestamp").alias("end_ts"),
        F.max(F.when(named("session_end"), p["session_duration_sec"])).alias("logged_duration_sec"),
        F.count_if(~named("session_end")).alias("events"),
        F.count_if(named("stage_start")).alias("stages"),
        F.sum(F.when(sink & (p["currency"] == "gems"), F.coalesce(p["amount"], F.lit(0))).otherwise(0))
         .alias("gems_spent"),
        F.sum(F.when(sink & (p["currency"] == "gold"), F.coalesce(p["amount"], F.lit(0))).otherwise(0))
         .alias("gold_spent"),
        F.bool_or(named("session_end")).alias("has_end"))
    micros = 1_000_000
    s = s.withColumn("_end_us", F.unix_micros("end_ts"))
    scanned = ordered_scan(s, PLAYER, ["start_ts", "session_id"], utc_date("start_ts"), prev_col="_end_us")
    return scanned.select(
        *PLAYER, "session_id", "start_ts", "end_ts",
        F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / micros).cast("bigint").alias("duration_sec"),
        F.col("logged_duration_sec").cast("bigint"),
        F.col("events").cast("bigint"), F.col("stages").cast("bigint"),
        F.col("gems_spent").cast("bigint"), F.col("gold_spent").cast("bigint"),
        "has_end",
        F.col("seq_n").cast("int").alias("ordinal"),
        F.floor((F.unix_micros("start_ts") - F.col("seq_prev")) / micros).cast("bigint").alias("gap_sec"))


def login_streaks(ev: DataFrame) -> DataFrame:
    """Consecutive active days per player (gaps and islands over active dates).

    A player's active dates are bounded by the calendar span, so the
    per-player window is small even for the busiest account.
    """
    days = _starts(ev).select(*PLAYER, utc_date().alias("active_date")).distinct()
    w = Window.partitionBy(*PLAYER).orderBy("active_date")
    island = days.withColumn("_g", F.date_sub("active_date", F.row_number().over(w)))
    wi = Window.partitionBy(*PLAYER, "_g").orderBy("active_date")
    streak = island.withColumn("streak", F.row_number().over(wi).cast("int"))
    best = Window.partitionBy(*PLAYER).orderBy("active_date").rowsBetween(Window.unboundedPreceding, 0)
    return streak.select(*PLAYER, "active_date", "streak",
                         F.max("streak").over(best).cast("int").alias("best_streak"))




# ---------------------------------------------------------------- reference SQL (DuckDB)

DAU_SQL = f"""
SELECT {S.EVENT_DATE} AS event_date, COUNT(DISTINCT {S.PLAYER_KEY}) AS dau
FROM game_events WHERE event_name = 'session_start' GROUP BY 1
"""

SESSIONS_PER_USER_SQL = f"""
SELECT event_date, sessions, users, {S.half_up('sessions', 'users', 2)} AS sessions_per_user
FROM (SELECT {S.EVENT_DATE} AS event_date, COUNT(*) AS sessions, COUNT(DISTINCT {S.PLAYER_KEY}) AS users
      FROM game_events WHERE event_name = 'session_start' GROUP BY 1)
"""

AVG_SESSION_DURATION_SQL = f"""
SELECT event_date, sessions, {S.half_up('total', 'sessions * 60', 2)} AS avg_session_min
FROM (SELECT {S.EVENT_DATE} AS event_date, COUNT(*) AS sessions,
             SUM({S.prop('session_duration_sec', 'BIGINT', '0')}) AS total
      FROM game_events WHERE event_name = 'session_end' GROUP BY 1)
"""

EVENT_COUNTS_SQL = """
SELECT event_name, event_count, rank FROM (
  SELECT event_name, COUNT(*) AS event_count,
         CAST(row_number() OVER (ORDER BY COUNT(*) DESC, event_name ASC) AS INTEGER) AS rank
  FROM game_events GROUP BY event_name) WHERE rank <= 20
"""

PLATFORM_BREAKDOWN_SQL = f"""
SELECT {S.PLATFORM} AS platform, COUNT(DISTINCT {S.PLAYER_KEY}) AS users, COUNT(*) AS events
FROM game_events GROUP BY 1
"""

COUNTRY_BREAKDOWN_SQL = f"""
SELECT country, users, revenue, rank FROM (
  SELECT country, users, revenue,
         CAST(row_number() OVER (ORDER BY users DESC, country ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT {S.COUNTRY} AS country, COUNT(DISTINCT {S.PLAYER_KEY}) AS users,
               CAST(SUM(CASE WHEN event_name = 'iap_purchase' THEN {S.PRICE} ELSE 0 END) AS DECIMAL(18,2)) AS revenue
        FROM game_events GROUP BY 1)) WHERE rank <= 20
"""

INSTALLS_BY_SOURCE_SQL = f"""
SELECT {S.EVENT_DATE} AS event_date, {S.SOURCE} AS install_source,
       COUNT(DISTINCT CASE WHEN {S.FIRST_SESSION} THEN {S.PLAYER_KEY} END) AS installs
FROM game_events WHERE event_name = 'session_start' GROUP BY 1, 2
"""

CHAPTER_PROGRESS_SQL = f"""
WITH done AS (
  SELECT {S.prop('chapter', 'INTEGER')} AS chapter, COUNT(DISTINCT {S.PLAYER_KEY}) AS users, COUNT(*) AS completions
  FROM game_events WHERE event_name = 'stage_complete' AND {S.prop('chapter', 'INTEGER')} IS NOT NULL GROUP BY 1),
far AS (
  SELECT chapter, COUNT(*) AS players_reached FROM (
    SELECT run_id, user_id, MAX(current_chapter) AS chapter FROM game_events GROUP BY 1, 2)
  WHERE chapter IS NOT NULL GROUP BY 1)
SELECT COALESCE(d.chapter, f.chapter) AS chapter, COALESCE(d.users, 0) AS users,
       COALESCE(d.completions, 0) AS completions, COALESCE(f.players_reached, 0) AS players_reached
FROM done d FULL OUTER JOIN far f ON d.chapter = f.chapter
"""

ACTIVE_USERS_SQL = f"""
WITH pd AS (SELECT DISTINCT {S.PLAYER_KEY} AS p, {S.EVENT_DATE} AS d FROM game_events WHERE event_name = 'session_start'),
dates AS (SELECT DISTINCT d FROM pd),
g AS (SELECT x.d AS event_date, COUNT(DISTINCT CASE WHEN pd.d = x.d THEN pd.p END) AS dau,
             COUNT(DISTINCT CASE WHEN pd.d > x.d - 7 THEN pd.p END) AS wau, COUNT(DISTINCT pd.p) AS mau
      FROM dates x JOIN pd ON pd.d BETWEEN x.d - 29 AND x.d GROUP BY x.d)
SELECT event_date, dau, wau, mau, {S.half_up('dau', 'mau', 4)} AS stickiness FROM g
"""

SESSION_SUMMARY_SQL = f"""
WITH s AS (
  SELECT run_id, user_id, session_id, MIN(event_timestamp) AS start_ts, MAX(event_timestamp) AS end_ts,
         MAX({S.prop('session_duration_sec', 'BIGINT')}) FILTER (WHERE event_name = 'session_end') AS logged_duration_sec,
         COUNT(*) FILTER (WHERE event_name <> 'session_end') AS events,
         COUNT(*) FILTER (WHERE event_name = 'stage_start') AS stages,
         COALESCE(SUM({S.prop('amount', 'BIGINT', '0')}) FILTER (WHERE event_name = 'economy_sink'
                  AND {S.prop('currency')} = 'gems'), 0) AS gems_spent,
         COALESCE(SUM({S.prop('amount', 'BIGINT', '0')}) FILTER (WHERE event_name = 'economy_sink'
                  AND {S.prop('currency')} = 'gold'), 0) AS gold_spent,
         bool_or(event_name = 'session_end') AS has_end
  FROM game_events WHERE session_id IS NOT NULL AND session_id <> '' GROUP BY 1, 2, 3)
SELECT run_id, user_id, session_id, timezone('UTC', start_ts) AS start_ts, timezone('UTC', end_ts) AS end_ts,
       CAST(floor(epoch_us(end_ts) / 1e6 - epoch_us(start_ts) / 1e6) AS BIGINT) AS duration_sec,
       CAST(logged_duration_sec AS BIGINT) AS logged_duration_sec, events, stages,
       CAST(gems_spent AS BIGINT) AS gems_spent, CAST(gold_spent AS BIGINT) AS gold_spent, has_end,
       CAST(row_number() OVER w AS INTEGER) AS ordinal,
       CAST(floor((epoch_us(start_ts) - lag(epoch_us(end_ts)) OVER w) / 1e6) AS BIGINT) AS gap_sec
FROM s WINDOW w AS (PARTITION BY run_id, user_id ORDER BY start_ts, session_id)
"""

LOGIN_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT run_id, user_id, {S.EVENT_DATE} AS active_date FROM game_events
           WHERE event_name = 'session_start'),
g AS (SELECT *, active_date - CAST(row_number() OVER (PARTITION BY run_id, user_id ORDER BY active_date) AS INTEGER) AS grp
      FROM d),
s AS (SELECT run_id, user_id, active_date,
             CAST(row_number() OVER (PARTITION BY run_id, user_id, grp ORDER BY active_date) AS INTEGER) AS streak FROM g)
SELECT run_id, user_id, active_date, streak,
       CAST(MAX(streak) OVER (PARTITION BY run_id, user_id ORDER BY active_date) AS INTEGER) AS best_streak
FROM s
"""
