"""Monetization: revenue, payers, LTV, spend concentration and segments.

Revenue is the payload ``price_usd`` of ``iap_purchase`` rows only (initiated
and failed attempts carry a price too), summed as exact cents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions import sqltext as S
from gamelens.operators.sequences import ordered_scan
from gamelens.functions.expr import (MONEY, PLAYER, cohort_date, is_first_session,
                                     named, named_in, pct, price, props, ratio, utc_date)
from gamelens.sources.tables import small



def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)
SEGMENTS = ("non_payer", "minnow", "dolphin", "whale")


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), _zero()).cast(MONEY)


def _purchases(ev: DataFrame) -> DataFrame:
    return ev.filter(named("iap_purchase"))


def daily_revenue(ev: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Revenue, distinct paying players and purchase rows per UTC date."""
    return _purchases(ev).groupBy(*by, utc_date().alias("event_date")).agg(
        _money_sum(price()).alias("revenue"),
        F.countDistinct(*PLAYER).alias("paying_users"),
        F.count("*").alias("transactions"))


def _player_days(ev: DataFrame) -> DataFrame:
    """One row per (date, player) with start / purchase flags and revenue."""
    rows = ev.filter(named_in(["session_start", "iap_purchase"]))
    buy = named("iap_purchase")
    return rows.groupBy(utc_date().alias("event_date"), *PLAYER).agg(
        F.bool_or(named("session_start")).alias("active"),
        F.bool_or(buy).alias("paid"),
        _money_sum(F.when(buy, price())).alias("revenue"))


def arpdau(ev: DataFrame) -> DataFrame:
    """Revenue per daily active player, for dates with session starts."""
    g = _player_days(ev).groupBy("event_date").agg(
        F.count_if("active").alias("dau"), _money_sum("revenue").alias("revenue"))
    g = g.filter(F.col("dau") > 0)
    return g.select("event_date", "dau", "revenue", ratio("revenue", "dau", 4).alias("arpdau"))


def daily_arpu_arppu(ev: DataFrame) -> DataFrame:
    """Per date with starts: DAU, payers, revenue, ARPU and ARPPU."""
    g = _player_days(ev).groupBy("event_date").agg(
        F.count_if("active").alias("dau"), F.count_if("paid").alias("payers"),
        _money_sum("revenue").alias("revenue"))
    g = g.filter(F.col("dau") > 0)
    return g.select("event_date", "dau", "payers", "revenue",
                    ratio("revenue", "dau", 4).alias("arpu"),
                    ratio("revenue", "payers", 4).alias("arppu"))


def cohort_conversion(ev: DataFrame) -> DataFrame:
    """Share of each cohort's players with any purchase."""
    c = cohort_date(ev)
    per = (ev.select(*PLAYER, c.alias("cohort_date"), named("iap_purchase").alias("buy"))
             .filter(F.col("cohort_date").isNotNull())
             .groupBy("cohort_date", *PLAYER).agg(F.bool_or("buy").alias("paid")))
    g = per.groupBy("cohort_date").agg(F.count("*").alias("total_users"),
                                       F.count_if("paid").alias("paying_users"))
    return g.withColumn("conversion_pct", pct("paying_users", "total_users"))


def product_revenue(ev: DataFrame) -> DataFrame:
    """Purchases, revenue, buyers and mean price per product, largest revenue first."""
    p = props({"product_id": "string", "product_name": "string", "price_usd": "money"})
    g = _purchases(ev).groupBy(p["product_id"].alias("product_id"), p["product_name"].alias("product_name")).agg(
        F.count("*").alias("purchases"), _money_sum(p["price_usd"]).alias("revenue"),
        F.countDistinct(*PLAYER).alias("unique_buyers"))
    w = Window.orderBy(F.desc("revenue"), "product_id", "product_name")
    return g.select("product_id", "product_name", "purchases", "revenue", "unique_buyers",
                    ratio("revenue", "purchases", 2).alias("avg_price"),
                    F.row_number().over(w).cast("int").alias("rank"))


def vip_distribution(ev: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Distinct players per run and VIP level among one day's state snapshots.

    Without ``as_of`` each run's own last snapshot day is used.
    """
    if as_of is None:
        return vip_distribution_latest(ev).drop("event_date")
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    snaps = ev.filter(named("player_state_snapshot")
                      & (F.col("event_timestamp") >= F.lit(start)) & (F.col("event_timestamp") < F.lit(end)))
    return snaps.groupBy("run_id", "vip_level").agg(F.countDistinct("user_id").alias("users"))


def vip_distribution_latest(ev: DataFrame) -> DataFrame:
    """VIP levels on each run's last snapshot date (no date given)."""
    snaps = ev.filter(named("player_state_snapshot")).withColumn("event_date", utc_date())
    last = snaps.groupBy("run_id").agg(F.max("event_date").alias("event_date"))
    return (snaps.join(last, ["run_id", "event_date"], "left_semi")
                 .groupBy("run_id", "event_date", "vip_level").agg(F.countDistinct("user_id").alias("users")))


def cohort_ltv(ev: DataFrame) -> DataFrame:
    """Cumulative revenue per installed player by cohort and age with purchases."""
    c = cohort_date(ev)
    base = ev.select(*PLAYER, "event_name", "event_timestamp", "event_id", "event_properties",
                     c.alias("cohort_date"), F.col("days_since_install").alias("age")) \
             .filter(F.col("cohort_date").isNotNull() & F.col("age").isNotNull())
    sizes = (base.filter(named("session_start") & is_first_session())
                 .groupBy("cohort_date").agg(F.countDistinct(*PLAYER).alias("cohort_size")))
    rev = (base.filter(named("iap_purchase"))
               .groupBy("cohort_date", "age").agg(_money_sum(price()).alias("_rev")))
    # One row per (cohort, age): the window is bounded by the ages in a cohort.
    w = Window.partitionBy("cohort_date").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    cum = rev.select("cohort_date", F.col("age").cast("int").alias("days_since_install"),
                     F.sum("_rev").over(w).cast(MONEY).alias("cumulative_revenue"))
    out = cum.join(sizes.filter(F.col("cohort_size") > 0), "cohort_date", "inner")
    return out.select("cohort_date", "days_since_install", "cumulative_revenue", "cohort_size",
                      ratio("cumulative_revenue", "cohort_size", 4).alias("ltv"))


def player_spend(ev: DataFrame) -> DataFrame:
    """Per player with any row: purchase rows and summed purchase price."""
    buy = named("iap_purchase")
    return ev.groupBy(*PLAYER).agg(F.count_if(buy).alias("purchases"),
                                   _money_sum(F.when(buy, price())).alias("spend"))


def whale_concentration(ev: DataFrame, top=(1, 5, 10)) -> DataFrame:
    """Revenue and share of the top ``top`` percent of paying players.

    Works on the histogram of distinct spend values (far smaller than the
    player table): the top k spends sum to the full buckets above the cut
    plus part of the bucket the cut falls in.  k = ceil(n * pct / 100) in
    integer arithmetic.
    """
    spend = (_purchases(ev).groupBy(*PLAYER).agg(_money_sum(price()).alias("spend"))
                           .filter(F.col("spend") > 0))
    hist = spend.groupBy("spend").agg(F.count("*").alias("k"))
    w = Window.orderBy(F.desc("spend")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(F.lit(1))
    h = hist.select("spend", "k",
                    F.sum("k").over(w).alias("cum_k"),
                    F.sum(F.col("spend") * F.col("k")).over(w).alias("cum_s"),
                    F.sum("k").over(whole).alias("n"),
                    F.sum(F.col("spend") * F.col("k")).over(whole).alias("total"))
    aggs = []
    for p in top:
        kk = ((F.col("n") * p + 99) / 100).cast("bigint")
        before_k = F.col("cum_k") - F.col("k")
        part = F.when(F.col("cum_k") <= kk, F.col("spend") * F.col("k")).when(
            before_k < kk, F.col("spend") * (kk - before_k))
        aggs.append(F.sum(part).alias(f"top{p}"))
    agg = h.agg(F.max("n").alias("n"), F.max("total").alias("total"), *aggs)
    stacked = agg.select("n", "total", F.explode(F.array(*[
        F.struct(F.lit(p).alias("top_pct"), F.col(f"top{p}").alias("top_revenue")) for p in top])).alias("r"))
    out = stacked.select(
        F.col("r.top_pct").cast("int").alias("top_pct"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("payers"),
        ((F.coalesce("n", F.lit(0)) * F.col("r.top_pct") + 99) / 100).cast("bigint").alias("payers_in_top"),
        F.coalesce(F.col("r.top_revenue"), _zero()).cast(MONEY).alias("top_revenue"),
        F.coalesce("total", _zero()).cast(MONEY).alias("total_revenue"))
    return out.withColumn("share_pct", F.when(F.col("payers") > 0, pct("top_revenue", "total_revenue", 1)))


def segment_of(spend) -> F.Column:
    """Payer segment by lifetime spend: non_payer 0, minnow <10, dolphin 10-100, whale >100."""
    return (F.when(spend <= 0, "non_payer").when(spend < 10, "minnow")
             .when(spend <= 100, "dolphin").otherwise("whale"))


def payer_segments(ev: DataFrame) -> DataFrame:
    """Players and revenue shares, purchase frequency and top product per segment."""
    players = player_spend(ev).withColumn("segment", segment_of(F.col("spend")))
    per_seg = players.groupBy("segment").agg(
        F.count("*").alias("players"), _money_sum("spend").alias("revenue"),
        F.sum("purchases").alias("_purch"))
    product = props({"product_id": "string"})["product_id"]
    pp = (_purchases(ev).groupBy(*PLAYER, product.alias("product_id"))
                        .agg(_money_sum(price()).alias("rev")))
    seg_prod = (pp.join(players.select(*PLAYER, "segment"), PLAYER, "inner")
                  .groupBy("segment", "product_id").agg(_money_sum("rev").alias("rev")))
    top = seg_prod.groupBy("segment").agg(
        F.min_by("product_id", F.struct((-F.col("rev")).alias("r"), F.col("product_id"))).alias("top_product"))
    spark = ev.sparkSession
    names = spark.createDataFrame([(s,) for s in SEGMENTS], "segment string")
    # Four rows: the shares use a window over the whole (tiny) segment table.
    whole = Window.partitionBy(F.lit(1))
    out = (names.join(per_seg, "segment", "left").join(top, "segment", "left")
                .withColumn("_all_p", F.sum(F.coalesce("players", F.lit(0))).over(whole))
                .withColumn("_all_r", F.sum(F.coalesce("revenue", _zero())).over(whole)))
    return out.select(
        "segment",
        F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
        pct(F.coalesce("players", F.lit(0)), "_all_p").alias("player_share_pct"),
        F.coalesce("revenue", _zero()).cast(MONEY).alias("revenue"),
        F.when(F.col("_all_r") > 0, pct(F.coalesce("revenue", _zero()), "_all_r")).alias("revenue_share_pct"),
        ratio(F.coalesce("_purch", F.lit(0)), "players", 2).alias("purchases_per_player"),
        F.when(F.col("segment") != "non_payer", F.col("top_product")).alias("top_product"))


def revenue_mix(ev: DataFrame, usd_per_ad: float = 0.02) -> DataFrame:
    """Purchase revenue against estimated rewarded-ad revenue of every run, also of one without either."""
    g = ev.groupBy("run_id").agg(
        _money_sum(F.when(named("iap_purchase"), price())).alias("iap_revenue"),
        F.count_if(named("ad_completed")).alias("ad_views"))
    ad_rev = (F.col("ad_views").cast("decimal(20,0)") * F.lit(str(usd_per_ad)).cast("decimal(10,4)")).cast(MONEY)
    g = g.withColumn("ad_revenue", ad_rev).withColumn(
        "total_revenue", (F.col("iap_revenue") + F.col("ad_revenue")).cast(MONEY))
    return g.select("run_id", "iap_revenue", "ad_views", "ad_revenue", "total_revenue",
                    F.when(F.col("total_revenue") > 0, pct("iap_revenue", "total_revenue")).alias("iap_share_pct"),
                    F.when(F.col("total_revenue") > 0, pct("ad_revenue", "total_revenue")).alias("ad_share_pct"))


def time_to_first_purchase(ev: DataFrame) -> DataFrame:
    """Histogram of the smallest purchase age of each paying player."""
    first = (_purchases(ev).filter(F.col("days_since_install").isNotNull())
                           .groupBy(*PLAYER).agg(F.min("days_since_install").alias("d")))
    g = first.groupBy(F.col("d").cast("int").alias("days_to_first_purchase")).agg(F.count("*").alias("users"))
    whole = Window.partitionBy(F.lit(1))
    return g.withColumn("pct_of_payers", pct("users", F.sum("users").over(whole)))


def repeat_purchase(ev: DataFrame) -> DataFrame:
    """Players reaching their n-th purchase for n = 1..max, with step conversion."""
    counts = _purchases(ev).groupBy(*PLAYER).agg(F.count("*").alias("c"))
    hist = counts.groupBy("c").agg(F.count("*").alias("k"))
    reach = (hist.select(F.explode(F.sequence(F.lit(1), F.col("c").cast("int"))).alias("purchase_number"), "k")
                 .groupBy("purchase_number").agg(F.sum("k").alias("players")))
    w = Window.orderBy("purchase_number")
    first = Window.partitionBy(F.lit(1))
    return reach.select(
        F.col("purchase_number").cast("int"), F.col("players").cast("bigint"),
        pct("players", F.lag("players").over(w)).alias("step_conversion_pct"),
        pct("players", F.max("players").over(first)).alias("pct_of_payers"))


def spend_tiers(ev: DataFrame, vip_levels: DataFrame) -> DataFrame:
    """Running spend, purchase number and earned VIP level for every purchase.

    Purchases are numbered and summed per player and day, with totals carried
    from earlier days, so one heavy spender does not become one task.
    ``vip_levels`` (vip_level, min_spend_usd) is a small parameter table; the
    tier is found with a range join on [min_spend, next min_spend), which
    matches exactly one level per purchase.
    """
    buys = _purchases(ev).select(*PLAYER, "event_id", "event_timestamp", price().alias("price_usd"),
                                 F.col("vip_level").alias("logged_vip_level"),
                                 (price() * 100).cast("bigint").alias("_cents"))
    scanned = ordered_scan(buys, PLAYER, ["event_timestamp", "event_id"], utc_date(), sum_col="_cents")
    tiers = scanned.select("*", F.col("seq_n").cast("int").alias("purchase_number"),
                           (F.col("seq_sum").cast("decimal(20,0)") / 100).cast(MONEY).alias("running_spend"))
    nxt = Window.orderBy("min_spend_usd")
    levels = vip_levels.select(F.col("vip_level").cast("int").alias("vip_tier"),
                               F.col("min_spend_usd").cast("decimal(20,2)").alias("lo"),
                               F.lead(F.col("min_spend_usd").cast("decimal(20,2)")).over(nxt).alias("hi"))
    cond = (F.col("running_spend") >= F.col("lo")) & (F.col("hi").isNull() | (F.col("running_spend") < F.col("hi")))
    out = tiers.join(small(levels), cond, "left")
    return out.select(*PLAYER, "event_id", "event_timestamp", "price_usd", "purchase_number",
                      "running_spend", "vip_tier", "logged_vip_level")




# ---------------------------------------------------------------- reference SQL (DuckDB)

_BUYS_SQL = f"""
SELECT *, {S.PRICE} AS price, {S.EVENT_DATE} AS event_date FROM game_events WHERE event_name = 'iap_purchase'
"""

DAILY_REVENUE_SQL = f"""
SELECT event_date, CAST(SUM(price) AS DECIMAL(18,2)) AS revenue, COUNT(DISTINCT {S.PLAYER_KEY}) AS paying_users,
       COUNT(*) AS transactions
FROM ({_BUYS_SQL}) GROUP BY 1
"""

_PLAYER_DAYS_SQL = f"""
SELECT {S.EVENT_DATE} AS event_date, run_id, user_id,
       bool_or(event_name = 'session_start') AS active, bool_or(event_name = 'iap_purchase') AS paid,
       SUM(CASE WHEN event_name = 'iap_purchase' THEN {S.PRICE} ELSE 0 END) AS revenue
FROM game_events WHERE event_name IN ('session_start', 'iap_purchase') GROUP BY 1, 2, 3
"""

ARPDAU_SQL = f"""
SELECT event_date, dau, revenue, {S.half_up(S.cents('revenue'), 'dau * 100', 4)} AS arpdau
FROM (SELECT event_date, COUNT(*) FILTER (WHERE active) AS dau, CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
      FROM ({_PLAYER_DAYS_SQL}) GROUP BY 1) WHERE dau > 0
"""

DAILY_ARPU_ARPPU_SQL = f"""
SELECT event_date, dau, payers, revenue, {S.half_up(S.cents('revenue'), 'dau * 100', 4)} AS arpu,
       {S.half_up(S.cents('revenue'), 'payers * 100', 4)} AS arppu
FROM (SELECT event_date, COUNT(*) FILTER (WHERE active) AS dau, COUNT(*) FILTER (WHERE paid) AS payers,
             CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
      FROM ({_PLAYER_DAYS_SQL}) GROUP BY 1) WHERE dau > 0
"""

COHORT_CONVERSION_SQL = f"""
SELECT cohort_date, COUNT(*) AS total_users, COUNT(*) FILTER (WHERE paid) AS paying_users,
       {S.half_up('COUNT(*) FILTER (WHERE paid)', 'COUNT(*)', 2, 100)} AS conversion_pct
FROM (SELECT {S.COHORT} AS cohort_date, run_id, user_id, bool_or(event_name = 'iap_purchase') AS paid
      FROM game_events WHERE {S.COHORT} IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1
"""

PRODUCT_REVENUE_SQL = f"""
SELECT product_id, product_name, purchases, revenue, unique_buyers,
       {S.half_up(S.cents('revenue'), 'purchases * 100', 2)} AS avg_price,
       CAST(row_number() OVER (ORDER BY revenue DESC, product_id, product_name) AS INTEGER) AS rank
FROM (SELECT {S.prop('product_id', 'VARCHAR', "''")} AS product_id,
             {S.prop('product_name', 'VARCHAR', "''")} AS product_name,
             COUNT(*) AS purchases, CAST(SUM(price) AS DECIMAL(18,2)) AS revenue,
             COUNT(DISTINCT {S.PLAYER_KEY}) AS unique_buyers
      FROM ({_BUYS_SQL}) GROUP BY 1, 2)
"""

VIP_DISTRIBUTION_SQL = f"""
SELECT run_id, vip_level, COUNT(DISTINCT user_id) AS users FROM game_events
WHERE event_name = 'player_state_snapshot' AND {S.EVENT_DATE} = DATE '2026-05-30' GROUP BY 1, 2
"""

REVENUE_MIX_SQL = f"""
SELECT run_id, iap_revenue, ad_views, ad_revenue, CAST(iap_revenue + ad_revenue AS DECIMAL(18,2)) AS total_revenue,
       {S.half_up(S.cents('iap_revenue'), S.cents('iap_revenue + ad_revenue'), 2, 100)} AS iap_share_pct,
       {S.half_up(S.cents('ad_revenue'), S.cents('iap_revenue + ad_revenue'), 2, 100)} AS ad_share_pct
FROM (SELECT run_id,
             CAST(SUM(CASE WHEN event_name = 'iap_purchase' THEN {S.PRICE} ELSE 0 END) AS DECIMAL(18,2)) AS iap_revenue,
             COUNT(*) FILTER (WHERE event_name = 'ad_completed') AS ad_views,
             CAST(COUNT(*) FILTER (WHERE event_name = 'ad_completed') * 0.02 AS DECIMAL(18,2)) AS ad_revenue
      FROM game_events GROUP BY 1)
"""

TIME_TO_FIRST_PURCHASE_SQL = """
SELECT CAST(d AS INTEGER) AS days_to_first_purchase, COUNT(*) AS users,
       CAST(((COUNT(*)::HUGEINT * 20000) + SUM(COUNT(*)) OVER ()::HUGEINT) // (2 * SUM(COUNT(*)) OVER ()::HUGEINT)
            AS DOUBLE) / 100 AS pct_of_payers
FROM (SELECT run_id, user_id, MIN(days_since_install) AS d FROM game_events
      WHERE event_name = 'iap_purchase' AND days_since_install IS NOT NULL GROUP BY 1, 2)
GROUP BY 1
"""

REPEAT_PURCHASE_SQL = f"""
WITH c AS (SELECT run_id, user_id, COUNT(*) AS n FROM game_events WHERE event_name = 'iap_purchase' GROUP BY 1, 2),
r AS (SELECT CAST(k.range AS INTEGER) AS purchase_number,
             (SELECT COUNT(*) FROM c WHERE c.n >= k.range) AS players
      FROM range(1, (SELECT COALESCE(MAX(n), 0) + 1 FROM c)) k)
SELECT purchase_number, players,
       {S.half_up('players', 'lag(players) OVER (ORDER BY purchase_number)', 2, 100)} AS step_conversion_pct,
       {S.half_up('players', 'first_value(players) OVER (ORDER BY purchase_number)', 2, 100)} AS pct_of_payers
FROM r
"""

COHORT_LTV_SQL = f"""
WITH b AS (SELECT run_id, user_id, event_name, event_properties, {S.COHORT} AS cohort_date, days_since_install AS age
           FROM game_events WHERE {S.COHORT} IS NOT NULL AND days_since_install IS NOT NULL),
sizes AS (SELECT cohort_date, COUNT(DISTINCT run_id || '|' || user_id) AS cohort_size FROM b
          WHERE event_name = 'session_start' AND {S.FIRST_SESSION} GROUP BY 1),
rev AS (SELECT cohort_date, age, SUM({S.PRICE}) AS r FROM b WHERE event_name = 'iap_purchase' GROUP BY 1, 2),
cum AS (SELECT cohort_date, CAST(age AS INTEGER) AS days_since_install,
               CAST(SUM(r) OVER (PARTITION BY cohort_date ORDER BY age) AS DECIMAL(18,2)) AS cumulative_revenue
        FROM rev)
SELECT c.cohort_date, c.days_since_install, c.cumulative_revenue, s.cohort_size,
       {S.half_up(S.cents('c.cumulative_revenue'), 's.cohort_size * 100', 4)} AS ltv
FROM cum c JOIN sizes s ON c.cohort_date = s.cohort_date WHERE s.cohort_size > 0
"""

WHALE_CONCENTRATION_SQL = f"""
WITH sp AS (SELECT run_id, user_id, SUM({S.PRICE}) AS spend FROM game_events WHERE event_name = 'iap_purchase'
            GROUP BY 1, 2 HAVING SUM({S.PRICE}) > 0),
ranked AS (SELECT spend, row_number() OVER (ORDER BY spend DESC) AS pos, COUNT(*) OVER () AS n FROM sp),
tops AS (SELECT * FROM (VALUES (1), (5), (10)) t(top_pct))
SELECT CAST(t.top_pct AS INTEGER) AS top_pct, CAST((SELECT COUNT(*) FROM sp) AS BIGINT) AS payers,
       CAST(((SELECT COUNT(*) FROM sp) * t.top_pct + 99) // 100 AS BIGINT) AS payers_in_top,
       CAST(COALESCE((SELECT SUM(spend) FROM ranked WHERE pos <= (n * t.top_pct + 99) // 100), 0) AS DECIMAL(18,2))
         AS top_revenue,
       CAST(COALESCE((SELECT SUM(spend) FROM sp), 0) AS DECIMAL(18,2)) AS total_revenue,
       {S.half_up(S.cents('COALESCE((SELECT SUM(spend) FROM ranked WHERE pos <= (n * t.top_pct + 99) // 100), 0)'),
                  S.cents('(SELECT SUM(spend) FROM sp)'), 1, 100)} AS share_pct
FROM tops t
"""

PAYER_SEGMENTS_SQL = f"""
WITH p AS (SELECT run_id, user_id, COUNT(*) FILTER (WHERE event_name = 'iap_purchase') AS n,
                  SUM(CASE WHEN event_name = 'iap_purchase' THEN {S.PRICE} ELSE 0 END) AS spend
           FROM game_events GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN spend <= 0 THEN 'non_payer' WHEN spend < 10 THEN 'minnow' WHEN spend <= 100 THEN 'dolphin'
                     ELSE 'whale' END AS segment FROM p),
seg AS (SELECT * FROM (VALUES ('non_payer'), ('minnow'), ('dolphin'), ('whale')) t(segment)),
agg AS (SELECT segment, COUNT(*) AS players, SUM(spend) AS revenue, SUM(n) AS purchases FROM s GROUP BY 1),
prod AS (SELECT s.segment, {S.prop('product_id', 'VARCHAR', "''")} AS product_id, SUM({S.PRICE}) AS r
         FROM game_events g JOIN s USING (run_id, user_id) WHERE g.event_name = 'iap_purchase' GROUP BY 1, 2),
top AS (SELECT segment, arg_min(product_id, (-r, product_id)) AS top_product FROM prod GROUP BY 1),
tot AS (SELECT SUM(players) AS ap, SUM(revenue) AS ar FROM agg)
SELECT seg.segment, CAST(COALESCE(agg.players, 0) AS BIGINT) AS players,
       {S.half_up('COALESCE(agg.players, 0)', 'tot.ap', 2, 100)} AS player_share_pct,
       CAST(COALESCE(agg.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       {S.half_up(S.cents('COALESCE(agg.revenue, 0)'), S.cents('tot.ar'), 2, 100)} AS revenue_share_pct,
       {S.half_up('COALESCE(agg.purchases, 0)', 'agg.players', 2)} AS purchases_per_player,
       CASE WHEN seg.segment <> 'non_payer' THEN top.top_product END AS top_product
FROM seg LEFT JOIN agg USING (segment) LEFT JOIN top USING (segment), tot
"""

SPEND_TIERS_SQL = f"""
WITH b AS (SELECT run_id, user_id, event_id, event_timestamp, {S.PRICE} AS price_usd, vip_level AS logged_vip_level
           FROM game_events WHERE event_name = 'iap_purchase'),
r AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS purchase_number,
             CAST(SUM(price_usd) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_spend
      FROM b WINDOW w AS (PARTITION BY run_id, user_id ORDER BY event_timestamp, event_id))
SELECT run_id, user_id, event_id, timezone('UTC', event_timestamp) AS event_timestamp,
       CAST(price_usd AS DECIMAL(18,2)) AS price_usd, purchase_number,
       running_spend,
       (SELECT CAST(MAX(vip_level) AS INTEGER) FROM vip_levels v WHERE v.min_spend_usd <= r.running_spend) AS vip_tier,
       logged_vip_level
FROM r
"""
