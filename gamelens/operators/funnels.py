"""Funnels.  Steps are independent per-player flags, not ordered in time, so a
later step can exceed an earlier one; one grouped pass gives all flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.functions import sqltext as S
from gamelens.functions.expr import (PLAYER, event_order, install_source, is_first_session, named,
                                     norm_country, norm_platform, pct, props)

# The standard install-to-purchase funnel: (step label, flag over a row).
DEFAULT_STEPS = (
    ("Install", "install"),
    ("Tutorial Complete", "tutorial_complete"),
    ("First Gacha", "gacha_summon"),
    ("First Purchase", "iap_purchase"),
)


def _step_flag(kind: str | Column) -> Column:
    if isinstance(kind, Column):
        return kind
    if kind == "install":
        return named("session_start") & is_first_session()
    return named(kind)


def player_flags(ev: DataFrame, steps=DEFAULT_STEPS, extra: dict | None = None) -> DataFrame:
    """One row per player with a boolean per step (and ``extra`` aggregates)."""
    aggs = [F.coalesce(F.bool_or(_step_flag(kind)), F.lit(False)).alias(f"s{i}")
            for i, (_, kind) in enumerate(steps)]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return ev.groupBy(*PLAYER).agg(*aggs)


def conversion_funnel(ev: DataFrame, steps=DEFAULT_STEPS) -> DataFrame:
    """Players reaching each step, one row per step.

    A step is ``(label, kind)``: an event name, ``install``, or a condition on a row.
    """
    flags = player_flags(ev.filter(reduce(Column.__or__, [_step_flag(kind) for _, kind in steps])), steps)
    g = flags.agg(*[F.count_if(f"s{i}").alias(f"s{i}") for i in range(len(steps))])
    return g.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("step"), F.lit(i + 1).alias("step_order"), F.col(f"s{i}").alias("users"))
        for i, (label, _) in enumerate(steps)])).alias("r")).select(
        "r.step", F.col("r.step_order").cast("int").alias("step_order"), F.col("r.users").cast("bigint").alias("users"))


def funnel_rates(ev: DataFrame, by: str = "platform") -> DataFrame:
    """The funnel in one row per platform, country or install source, with each step as a percentage of installs.

    A player counts for the value of their earliest event that has one; the
    install source is that of their earliest first-session start.
    """
    value, given = {"platform": (norm_platform(), F.col("platform").isNotNull()),
                    "country": (norm_country(), norm_country().isNotNull()),
                    "install_source": (install_source(), _step_flag("install"))}[by]
    extra = {by: F.min_by(value, F.when(given, event_order()))}
    flags = player_flags(ev, DEFAULT_STEPS, extra)
    g = flags.groupBy(by).agg(F.count_if("s0").alias("installs"), F.count_if("s1").alias("tutorial_complete"),
                              F.count_if("s2").alias("did_gacha"), F.count_if("s3").alias("did_purchase"))
    return g.select(by, "installs", "tutorial_complete", "did_gacha", "did_purchase",
                    pct("tutorial_complete", "installs").alias("tutorial_rate"),
                    pct("did_gacha", "installs").alias("gacha_rate"),
                    pct("did_purchase", "installs").alias("conversion_rate"))


def tutorial_funnel(ev: DataFrame) -> DataFrame:
    """Players and skips per tutorial step (name and number)."""
    p = props({"step_name": "string", "step_number": "int", "is_skipped": "boolean"})
    rows = ev.filter(named("tutorial_step"))
    return rows.groupBy(p["step_name"].alias("step_name"), p["step_number"].cast("int").alias("step_number")).agg(
        F.countDistinct(*PLAYER).alias("users"), F.count_if(p["is_skipped"]).alias("skipped"))


def payment_funnel(ev: DataFrame) -> DataFrame:
    """Players who viewed the shop, started, completed or failed a payment, and step rates."""
    names = ("shop_view", "iap_initiated", "iap_purchase", "iap_failed")
    flags = (ev.filter(F.col("event_name").isin(list(names)))
               .groupBy(*PLAYER).agg(*[F.bool_or(named(n)).alias(n) for n in names]))
    g = flags.agg(F.count_if("shop_view").alias("shop_viewers"), F.count_if("iap_initiated").alias("initiators"),
                  F.count_if("iap_purchase").alias("buyers"), F.count_if("iap_failed").alias("failers"))
    return g.select("shop_viewers", "initiators", "buyers", "failers",
                    pct("initiators", "shop_viewers").alias("shop_to_init_pct"),
                    pct("buyers", "initiators").alias("init_to_buy_pct"),
                    pct("buyers", "shop_viewers").alias("shop_to_buy_pct"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CONVERSION_FUNNEL_SQL = f"""
WITH f AS (SELECT run_id, user_id,
                  bool_or(event_name = 'session_start' AND {S.FIRST_SESSION}) AS s1,
                  bool_or(event_name = 'tutorial_complete') AS s2, bool_or(event_name = 'gacha_summon') AS s3,
                  bool_or(event_name = 'iap_purchase') AS s4
           FROM game_events GROUP BY 1, 2)
SELECT 'Install' AS step, 1 AS step_order, COUNT(*) FILTER (WHERE s1) AS users FROM f
UNION ALL SELECT 'Tutorial Complete', 2, COUNT(*) FILTER (WHERE s2) FROM f
UNION ALL SELECT 'First Gacha', 3, COUNT(*) FILTER (WHERE s3) FROM f
UNION ALL SELECT 'First Purchase', 4, COUNT(*) FILTER (WHERE s4) FROM f
"""

PAYMENT_FUNNEL_SQL = f"""
WITH f AS (SELECT run_id, user_id, bool_or(event_name = 'shop_view') AS v, bool_or(event_name = 'iap_initiated') AS i,
                  bool_or(event_name = 'iap_purchase') AS b, bool_or(event_name = 'iap_failed') AS x
           FROM game_events GROUP BY 1, 2),
g AS (SELECT COUNT(*) FILTER (WHERE v) AS shop_viewers, COUNT(*) FILTER (WHERE i) AS initiators,
             COUNT(*) FILTER (WHERE b) AS buyers, COUNT(*) FILTER (WHERE x) AS failers FROM f)
SELECT shop_viewers, initiators, buyers, failers,
       {S.half_up('initiators', 'shop_viewers', 2, 100)} AS shop_to_init_pct,
       {S.half_up('buyers', 'initiators', 2, 100)} AS init_to_buy_pct,
       {S.half_up('buyers', 'shop_viewers', 2, 100)} AS shop_to_buy_pct
FROM g
"""

TUTORIAL_FUNNEL_SQL = f"""
SELECT {S.prop('step_name', 'VARCHAR', "''")} AS step_name, {S.prop('step_number', 'INTEGER', '0')} AS step_number,
       COUNT(DISTINCT {S.PLAYER_KEY}) AS users,
       COUNT(*) FILTER (WHERE {S.prop('is_skipped', 'BOOLEAN', 'false')}) AS skipped
FROM game_events WHERE event_name = 'tutorial_step' GROUP BY 1, 2
"""

FUNNEL_RATES_SQL = f"""
WITH f AS (SELECT run_id, user_id,
                  arg_min({S.PLATFORM}, (event_timestamp, event_id)) FILTER (WHERE platform IS NOT NULL) AS platform,
                  bool_or(event_name = 'session_start' AND {S.FIRST_SESSION}) AS s0,
                  bool_or(event_name = 'tutorial_complete') AS s1, bool_or(event_name = 'gacha_summon') AS s2,
                  bool_or(event_name = 'iap_purchase') AS s3
           FROM game_events GROUP BY 1, 2),
g AS (SELECT platform, COUNT(*) FILTER (WHERE s0) AS installs, COUNT(*) FILTER (WHERE s1) AS tutorial_complete,
             COUNT(*) FILTER (WHERE s2) AS did_gacha, COUNT(*) FILTER (WHERE s3) AS did_purchase FROM f GROUP BY 1)
SELECT platform, installs, tutorial_complete, did_gacha, did_purchase,
       {S.half_up('tutorial_complete', 'installs', 2, 100)} AS tutorial_rate,
       {S.half_up('did_gacha', 'installs', 2, 100)} AS gacha_rate,
       {S.half_up('did_purchase', 'installs', 2, 100)} AS conversion_rate
FROM g
"""
