"""Hero balance: which heroes are picked and win more or less than their stages explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import sqltext as S
from gamelens.functions.expr import PLAYER, named, named_in, prop, props

STAGE = ["chapter", "stage"]
ATTEMPT = [*PLAYER, "session_id", *STAGE, "started"]


def stage_attempts(clean: DataFrame) -> DataFrame:
    """Attempts at a stage with ``heroes`` and ``won`` (null: undecided), from a log without copies.

    A result belongs to the attempt of the same session and stage that began
    ``duration_sec`` before it; of several, that with the smallest event id.
    """
    p = props({"chapter": "bigint", "stage": "bigint", "duration_sec": "bigint"}, default=False)
    stage = [p[c].alias(c) for c in STAGE]
    at = F.unix_micros("event_timestamp")
    heroes = F.from_json(prop("hero_ids"), "array<string>")
    starts = clean.filter(named("stage_start")).select(
        *PLAYER, "session_id", *stage, at.alias("started"), F.array_distinct(F.filter(heroes, lambda h: h.isNotNull())).alias("heroes"))
    results = clean.filter(named_in(["stage_complete", "stage_fail"])).select(
        *PLAYER, "session_id", *stage, (at - p["duration_sec"] * 1_000_000).alias("started"), "event_id",
        named("stage_complete").alias("won")).groupBy(*ATTEMPT).agg(F.min(F.struct("event_id", "won")).alias("result"))
    return starts.filter("size(heroes) > 0 and chapter is not null and stage is not null").join(results, ATTEMPT, "left").select(
        *STAGE, "heroes", "result.won")


def hero_balance(clean: DataFrame) -> DataFrame:
    """Per hero: attempts, pick rate, results, win rate, and the win rate that its stages would give anyone.

    ``clean`` is the log without copies.  The expected rate is the mean, over the
    hero's decided attempts, of the share that all decided attempts at that
    stage won.  Percentages are unrounded, and null without decided attempts.
    """
    attempts = stage_attempts(clean)
    won, lost = F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses")
    # Attempts with equal teams at a stage count together from here on.
    teams = attempts.groupBy(*STAGE, "heroes").agg(F.count("*").alias("attempts"), won, lost)
    stages = teams.groupBy(*STAGE).agg((F.sum("wins") / F.nullif(F.sum("wins") + F.sum("losses"), F.lit(0))).alias("share"))
    total = teams.agg(F.sum("attempts").alias("all_attempts"))
    decided = F.col("wins") + F.col("losses")
    heroes = teams.join(stages, STAGE).select(F.explode("heroes").alias("hero_id"), "attempts", "wins", "losses",
                                              (decided * F.coalesce("share", F.lit(0.0))).alias("expected"))
    heroes = heroes.groupBy("hero_id").agg(*[F.sum(c).alias(c) for c in ("attempts", "wins", "losses", "expected")])
    percent = lambda a, b: F.when(b > 0, 100 * a / b)
    return heroes.join(F.broadcast(total)).select(  # one row
        "hero_id", F.col("attempts").cast("bigint"), percent(F.col("attempts"), F.col("all_attempts")).alias("pick_rate_pct"),
        F.col("wins").cast("bigint"), F.col("losses").cast("bigint"), percent(F.col("wins"), decided).alias("win_rate_pct"),
        percent(F.col("expected"), decided).alias("expected_win_rate_pct"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

HERO_BALANCE_SQL = f"""
WITH e AS (SELECT DISTINCT * EXCLUDE (ab_tests, event_properties), epoch_us(event_timestamp) AS at,
                  {S.prop('chapter', 'BIGINT')} AS chapter, {S.prop('stage', 'BIGINT')} AS stage, {S.prop('duration_sec', 'BIGINT')} AS sec,
                  CAST(json_extract(event_properties, '$.hero_ids') AS VARCHAR[]) AS heroes
           FROM game_events WHERE event_name IN ('stage_start', 'stage_complete', 'stage_fail')),
a AS (SELECT *, row_number() OVER () AS attempt FROM e
      WHERE event_name = 'stage_start' AND len(list_filter(heroes, lambda h: h IS NOT NULL)) > 0 AND chapter IS NOT NULL AND stage IS NOT NULL),
r AS (SELECT a.attempt, arg_min(r.event_name = 'stage_complete', r.event_id) AS won FROM a JOIN e r
      ON r.event_name <> 'stage_start' AND a.run_id = r.run_id AND a.user_id = r.user_id AND a.session_id = r.session_id
         AND a.chapter = r.chapter AND a.stage = r.stage AND r.at - r.sec * 1000000 = a.at GROUP BY 1),
d AS (SELECT a.*, r.won, AVG(CAST(r.won AS INT)) OVER (PARTITION BY chapter, stage) AS share FROM a LEFT JOIN r USING (attempt)),
h AS (SELECT DISTINCT attempt, unnest(heroes) AS hero_id, won, share FROM d)
SELECT hero_id, COUNT(*) AS attempts, 100.0 * COUNT(*) / (SELECT COUNT(*) FROM a) AS pick_rate_pct,
       COUNT(*) FILTER (WHERE won) AS wins, COUNT(*) FILTER (WHERE NOT won) AS losses, 100 * AVG(CAST(won AS INT)) AS win_rate_pct,
       100 * AVG(share) FILTER (WHERE won IS NOT NULL) AS expected_win_rate_pct
FROM h WHERE hero_id IS NOT NULL GROUP BY 1
"""
