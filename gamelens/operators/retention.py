"""Cohort retention: rolling and exact day-N retention, matrix, curve, anomalies.

"Day N retention" is rolling by default: a cohort player counts for day N
when it has any session start at ``days_since_install >= N``.  Players are
first reduced to one row per (cohort, player), then counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import sqltext as S
from gamelens.functions.expr import PLAYER, cohort_date, named, pct

AGE = "days_since_install"


def cohort_starts(ev: DataFrame) -> DataFrame:
    """Session starts with a readable cohort date and an age."""
    return (ev.filter(named("session_start"))
              .select(*PLAYER, cohort_date(ev).alias("cohort_date"), F.col(AGE))
              .filter(F.col("cohort_date").isNotNull() & F.col(AGE).isNotNull()))


def cohort_retention(ev: DataFrame, days=(1, 7, 14, 30), min_size: int = 100,
                     mode: str = "rolling", by: tuple[str, ...] = ()) -> DataFrame:
    """Per cohort: size, retained players per day N and percentages.

    Only cohorts with more than ``min_size`` players are kept.  ``mode`` is
    ``rolling`` (age >= N) or ``exact`` (age == N).
    """
    s = cohort_starts(ev) if not by else (
        ev.filter(named("session_start"))
          .select(*PLAYER, *by, cohort_date(ev).alias("cohort_date"), F.col(AGE))
          .filter(F.col("cohort_date").isNotNull() & F.col(AGE).isNotNull()))
    keys = [*by, "cohort_date"]
    if mode == "rolling":
        per_player = s.groupBy(*keys, *PLAYER).agg(F.max(AGE).alias("_max"))
        flags = {n: F.col("_max") >= n for n in days}
    elif mode == "exact":
        per_player = s.groupBy(*keys, *PLAYER).agg(
            *[F.bool_or(F.col(AGE) == n).alias(f"_e{n}") for n in days])
        flags = {n: F.col(f"_e{n}") for n in days}
    else:
        raise ValueError("mode must be 'rolling' or 'exact'")
    g = per_player.groupBy(*keys).agg(
        F.count("*").alias("d0_users"), *[F.count_if(flags[n]).alias(f"d{n}_users") for n in days])
    g = g.filter(F.col("d0_users") > min_size)
    return g.select(*keys, "d0_users", *[F.col(f"d{n}_users") for n in days],
                    *[pct(f"d{n}_users", "d0_users").alias(f"d{n}_retention") for n in days])


def retention_matrix(ev: DataFrame, max_day: int = 30, wide: bool = False) -> DataFrame:
    """Distinct players per cohort and exact age 0..``max_day``.

    One row per cohort and age with players; with ``wide`` one row per cohort,
    with columns ``d0`` onwards that are 0 where nobody was active.
    """
    s = cohort_starts(ev).filter(F.col(AGE).between(0, max_day))
    long = s.groupBy("cohort_date", F.col(AGE).cast("int").alias("day_n")).agg(
        F.countDistinct(*PLAYER).alias("users"))
    if not wide:
        return long
    return long.groupBy("cohort_date").agg(*[
        F.sum(F.when(F.col("day_n") == n, F.col("users")).otherwise(0)).alias(f"d{n}") for n in range(max_day + 1)])


def retention_curve(ev: DataFrame, max_day: int = 30, end: dt.date | str = "2026-05-30",
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Share of players active at each exact age, pooled over eligible cohorts.

    Cohort ``c`` is eligible for day N when ``c + N <= end``.  ``by`` gives one
    curve per segment (the columns must be present on the rows).
    """
    end_d = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    spark = ev.sparkSession
    base = ev.filter(named("session_start")).select(
        *PLAYER, *by, cohort_date(ev).alias("cohort_date"), F.col(AGE)).filter(
        F.col("cohort_date").isNotNull() & F.col(AGE).isNotNull())
    end_lit = F.lit(end_d)
    sizes = (base.groupBy(*by, "cohort_date").agg(F.countDistinct(*PLAYER).alias("size"))
                 .filter(F.col("cohort_date") <= end_lit))
    eligible = sizes.select(
        *by, "size", F.explode(F.sequence(F.lit(0), F.least(F.lit(max_day), F.datediff(end_lit, "cohort_date"))))
        .alias("day_n"))
    pooled = eligible.groupBy(*by, "day_n").agg(F.count("*").alias("cohorts"),
                                               F.sum("size").alias("cohort_players"))
    active = (base.filter(F.col(AGE).between(0, max_day) & (F.col("cohort_date") <= end_lit)
                          & (F.date_add("cohort_date", F.col(AGE)) <= end_lit))
                  .groupBy(*by, F.col(AGE).alias("day_n"))
                  .agg(F.countDistinct(*PLAYER).alias("active_players")))
    if by:
        # Every segment gets every day 0..max_day.
        grid = sizes.select(*by).distinct().select(
            *by, F.explode(F.sequence(F.lit(0), F.lit(max_day))).alias("day_n"))
    else:
        grid = spark.range(0, max_day + 1).select(F.col("id").cast("int").alias("day_n"))
    out = (grid.join(pooled, [*by, "day_n"], "left").join(active, [*by, "day_n"], "left"))
    return out.select(
        *by, F.col("day_n").cast("int"),
        F.coalesce("cohorts", F.lit(0)).cast("bigint").alias("cohorts"),
        F.coalesce("cohort_players", F.lit(0)).cast("bigint").alias("cohort_players"),
        F.coalesce("active_players", F.lit(0)).cast("bigint").alias("active_players"),
        F.when(F.col("cohort_players") > 0,
               F.coalesce("active_players", F.lit(0)) / F.col("cohort_players")).alias("retention"))


def retention_anomalies(ev: DataFrame, min_size: int = 500, max_d1: float = 0.15) -> DataFrame:
    """Flag cohorts larger than ``min_size`` whose unrounded D1 is below ``max_d1``."""
    per_player = cohort_starts(ev).groupBy("cohort_date", *PLAYER).agg(F.max(AGE).alias("_max"))
    g = per_player.groupBy("cohort_date").agg(F.count("*").alias("cohort_size"),
                                              F.count_if(F.col("_max") >= 1).alias("d1_users"))
    low = (F.col("d1_users") / F.col("cohort_size")) < max_d1
    return g.select("cohort_date", "cohort_size", "d1_users",
                    pct("d1_users", "cohort_size").alias("d1_retention"),
                    F.when((F.col("cohort_size") > min_size) & low, F.lit("ANOMALY"))
                     .otherwise(F.lit("OK")).alias("status"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STARTS_SQL = f"""
SELECT run_id, user_id, {S.COHORT} AS cohort_date, days_since_install AS age
FROM game_events
WHERE event_name = 'session_start' AND {S.COHORT} IS NOT NULL AND days_since_install IS NOT NULL
"""

COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT cohort_date, run_id, user_id, MAX(age) AS m FROM ({_STARTS_SQL}) GROUP BY 1, 2, 3),
g AS (SELECT cohort_date, COUNT(*) AS d0_users, COUNT(*) FILTER (WHERE m >= 1) AS d1_users,
             COUNT(*) FILTER (WHERE m >= 7) AS d7_users, COUNT(*) FILTER (WHERE m >= 14) AS d14_users,
             COUNT(*) FILTER (WHERE m >= 30) AS d30_users FROM p GROUP BY 1)
SELECT cohort_date, d0_users, d1_users, d7_users, d14_users, d30_users,
       {S.half_up('d1_users', 'd0_users', 2, 100)} AS d1_retention,
       {S.half_up('d7_users', 'd0_users', 2, 100)} AS d7_retention,
       {S.half_up('d14_users', 'd0_users', 2, 100)} AS d14_retention,
       {S.half_up('d30_users', 'd0_users', 2, 100)} AS d30_retention
FROM g WHERE d0_users > 100
"""

RETENTION_MATRIX_SQL = f"""
SELECT cohort_date, CAST(age AS INTEGER) AS day_n, COUNT(DISTINCT run_id || '|' || user_id) AS users
FROM ({_STARTS_SQL}) WHERE age BETWEEN 0 AND 30 GROUP BY 1, 2
"""

RETENTION_ANOMALIES_SQL = f"""
WITH p AS (SELECT cohort_date, run_id, user_id, MAX(age) AS m FROM ({_STARTS_SQL}) GROUP BY 1, 2, 3),
g AS (SELECT cohort_date, COUNT(*) AS cohort_size, COUNT(*) FILTER (WHERE m >= 1) AS d1_users FROM p GROUP BY 1)
SELECT cohort_date, cohort_size, d1_users, {S.half_up('d1_users', 'cohort_size', 2, 100)} AS d1_retention,
       CASE WHEN cohort_size > 500 AND d1_users * 100 < 15 * cohort_size THEN 'ANOMALY' ELSE 'OK' END AS status
FROM g
"""

RETENTION_CURVE_SQL = f"""
WITH s AS ({_STARTS_SQL}),
sizes AS (SELECT cohort_date, COUNT(DISTINCT run_id || '|' || user_id) AS size FROM s
          WHERE cohort_date <= DATE '2026-05-30' GROUP BY 1),
days AS (SELECT CAST(range AS INTEGER) AS day_n FROM range(0, 31)),
pooled AS (SELECT d.day_n, COUNT(z.cohort_date) AS cohorts, SUM(z.size) AS cohort_players
           FROM days d LEFT JOIN sizes z ON z.cohort_date + d.day_n <= DATE '2026-05-30' GROUP BY 1),
act AS (SELECT CAST(age AS INTEGER) AS day_n, COUNT(DISTINCT run_id || '|' || user_id) AS active_players
        FROM s WHERE age BETWEEN 0 AND 30 AND cohort_date <= DATE '2026-05-30'
          AND cohort_date + CAST(age AS INTEGER) <= DATE '2026-05-30' GROUP BY 1)
SELECT p.day_n, CAST(p.cohorts AS BIGINT) AS cohorts, CAST(COALESCE(p.cohort_players, 0) AS BIGINT) AS cohort_players,
       CAST(COALESCE(a.active_players, 0) AS BIGINT) AS active_players,
       CASE WHEN COALESCE(p.cohort_players, 0) > 0 THEN COALESCE(a.active_players, 0) / p.cohort_players END AS retention
FROM pooled p LEFT JOIN act a ON p.day_n = a.day_n
"""
