"""One table behind all dashboard slicers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions.expr import MONEY, named
from gamelens.operators.base import USER_DIMENSION_SQL, player_totals

SLICERS = ["run_id", "install_source", "platform", "country"]
STEPS = {"tutorial_complete": "tutorial_complete", "did_gacha": "gacha_summon", "did_purchase": "iap_purchase"}
DAYS = (1, 7, 30)


def dashboard_cube(ev: DataFrame) -> DataFrame:
    """Players, funnel, retention and revenue for every combination of slicers; ``*`` means all values.

    A player has one install source, platform and country, as in the player
    table ('' when unknown), so every measure at ``*`` is the sum of its parts.
    Players are counted once per combination of single values; all totals come
    from that small table.
    """
    last_start = F.max(F.when(named("session_start"), F.col("days_since_install")))
    players = player_totals(ev, {**{k: F.coalesce(F.bool_or(named(v)), F.lit(False)) for k, v in STEPS.items()}, "last_start": last_start})
    measures = {"players": F.lit(True), "installs": F.col("installed"), **{k: F.col(k) for k in STEPS},
                **{f"d{n}_players": F.col("installed") & (F.col("last_start") >= n) for n in DAYS}}
    single = players.groupBy(*[F.coalesce(c, F.lit("")).alias(c) for c in SLICERS]).agg(
        *[F.count_if(c).alias(k) for k, c in measures.items()], F.sum("revenue").alias("revenue"))
    cube = single.cube(*SLICERS).agg(*[F.sum(k).cast("bigint").alias(k) for k in measures], F.sum("revenue").cast(MONEY).alias("revenue"),
                                     *[F.grouping(c).alias(f"_{c}") for c in SLICERS])
    return cube.select(*[F.when(F.col(f"_{c}") == 1, "*").otherwise(F.col(c)).alias(c) for c in SLICERS], *measures, "revenue")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SLICE = ", ".join(f"CASE WHEN GROUPING({c}) = 1 THEN '*' ELSE {c} END AS {c}" for c in SLICERS)

DASHBOARD_CUBE_SQL = f"""
WITH u AS ({USER_DIMENSION_SQL}),
f AS (SELECT run_id, user_id, bool_or(event_name = 'tutorial_complete') AS t, bool_or(event_name = 'gacha_summon') AS g,
             bool_or(event_name = 'iap_purchase') AS b,
             MAX(days_since_install) FILTER (WHERE event_name = 'session_start') AS age FROM game_events GROUP BY 1, 2),
p AS (SELECT run_id, COALESCE(install_source, '') AS install_source, COALESCE(platform, '') AS platform,
             COALESCE(country, '') AS country, installed, revenue, t, g, b, age FROM u JOIN f USING (run_id, user_id))
SELECT {_SLICE}, COUNT(*) AS players, COUNT(*) FILTER (WHERE installed) AS installs, COUNT(*) FILTER (WHERE t) AS tutorial_complete,
       COUNT(*) FILTER (WHERE g) AS did_gacha, COUNT(*) FILTER (WHERE b) AS did_purchase,
       COUNT(*) FILTER (WHERE installed AND age >= 1) AS d1_players, COUNT(*) FILTER (WHERE installed AND age >= 7) AS d7_players,
       COUNT(*) FILTER (WHERE installed AND age >= 30) AS d30_players, CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
FROM p GROUP BY CUBE (run_id, install_source, platform, country) HAVING COUNT(*) > 0
"""
