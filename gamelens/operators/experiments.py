"""A/B experiments: assignment, per-variant metrics and significance tests.

Three unit definitions appear:

* *installs* -- players with a first-session start carrying a variant
  (:func:`gamelens.operators.base.test_units`), used by the statistics;
* *members* -- distinct (player, variant) over any row carrying the variant
  (:func:`gamelens.operators.base.test_members`);
* *rows* -- metrics computed over the rows tagged with the variant.

Statistics are computed on per-variant summaries (a handful of rows), with
the tails from :mod:`gamelens.functions.stats`.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions import sqltext as S
from gamelens.functions.expr import (MONEY, PLAYER, ab_map, event_order, named, norm_platform, pct,
                                     price, props, ratio, variant)
from gamelens.functions.stats import chi2_sf, t_two_sided_p
from gamelens.operators.base import (by_variant_player, day7_return, first_session_starts, test_members,
                                     test_units)
from gamelens.sources.tables import small

AGE = "days_since_install"


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _money_sum(c) -> Column:
    return F.coalesce(F.sum(c), _zero()).cast(MONEY)


# ---------------------------------------------------------------- assignment

def hash_bucket(seed: int | str, test: Column | str, user: Column | str, buckets: int = 10000) -> Column:
    """MD5 of ``seed:test:user`` read as an unsigned 128-bit integer, mod ``buckets``.

    The 128-bit value is split into four 32-bit words; with ``buckets`` =
    10000 the word weights 2^96, 2^64, 2^32 reduce to 336, 1616 and 7296, so
    the whole computation stays in 64-bit integers.
    """
    t = F.col(test) if isinstance(test, str) else test
    u = F.col(user) if isinstance(user, str) else user
    h = F.md5(F.concat(F.lit(f"{seed}:"), t, F.lit(":"), u))
    words = [F.conv(F.substring(h, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    weights = [pow(2, 96, buckets), pow(2, 64, buckets), pow(2, 32, buckets), 1]
    total = sum((w % buckets) * weights[i] for i, w in enumerate(words))
    return F.pmod(total, F.lit(buckets)).cast("int")


def assign_variants(players: DataFrame, tests: DataFrame, seed: int = 42) -> DataFrame:
    """Deterministic weighted hash split of players into experiment variants.

    ``players`` has run_id, user_id and max_age; ``tests`` is the experiment
    table (test_name, enabled, min_days_since_install, variant_order, variant,
    weight), small and broadcast.  Disabled tests are skipped; a test with a
    minimum age applies to players whose max_age reaches it.  The variant is
    the first (by variant_order) whose cumulative normalised weight exceeds
    bucket / 10000, else the last.
    """
    on = tests.filter(F.col("enabled"))
    w_test = Window.partitionBy("test_name")
    w_cum = w_test.orderBy("variant_order").rowsBetween(Window.unboundedPreceding, 0)
    shares = on.withColumn("_share", F.col("weight") / F.sum("weight").over(w_test)) \
               .withColumn("_cum", F.sum("_share").over(w_cum))
    per_test = shares.groupBy("test_name").agg(
        F.min("min_days_since_install").alias("min_age"),
        F.array_sort(F.collect_list(F.struct("variant_order", "variant", "_cum"))).alias("arms"))
    applies = F.col("min_age").isNull() | (F.col("max_age") >= F.col("min_age"))
    pairs = players.join(small(per_test), applies, "inner")
    bucket = hash_bucket(seed, "test_name", "user_id")
    pairs = pairs.withColumn("bucket", bucket)
    hit = F.filter("arms", lambda a: a["_cum"] > F.col("bucket") / 10000.0)
    chosen = F.coalesce(F.element_at(hit, 1)["variant"], F.element_at("arms", -1)["variant"])
    return pairs.select("run_id", "user_id", "test_name", "bucket", chosen.alias("variant"))


# ---------------------------------------------------------------- per variant

def ab_group_sizes(ev: DataFrame, test: str) -> DataFrame:
    """Installed players per variant of ``test``."""
    v = variant(ev, test)
    starts = ev.filter(named("session_start") & props({"is_first_session": "boolean"})["is_first_session"])
    return (starts.select(*PLAYER, v.alias("variant")).filter(F.col("variant").isNotNull())
                  .groupBy("variant").agg(F.countDistinct(*PLAYER).alias("users")))


def ab_retention(ev: DataFrame, test: str, days=(1, 7)) -> DataFrame:
    """Rolling day-N retention per variant over session starts carrying it."""
    v = variant(ev, test)
    per = (ev.filter(named("session_start")).select(*PLAYER, v.alias("variant"), F.col(AGE))
             .filter(F.col("variant").isNotNull())
             .groupBy("variant", *PLAYER).agg(F.max(AGE).alias("_max")))
    g = per.groupBy("variant").agg(F.count("*").alias("users"),
                                   *[F.count_if(F.col("_max") >= n).alias(f"d{n}_users") for n in days])
    return g.select("variant", "users", *[f"d{n}_users" for n in days],
                    *[pct(f"d{n}_users", "users").alias(f"d{n}_retention") for n in days])


def ab_conversion(ev: DataFrame, test: str) -> DataFrame:
    """Players, payers, purchases, revenue, conversion and ARPU over rows of each variant."""
    buy = named("iap_purchase")
    per = by_variant_player(ev, test, {"n": (F.count_if(buy), "sum"),
                                       "rev": (_money_sum(F.when(buy, price())), "sum")})
    g = per.groupBy("variant").agg(F.count("*").alias("total_users"),
                                   F.count_if(F.col("n") > 0).alias("paying_users"),
                                   F.sum("n").cast("bigint").alias("purchases"),
                                   _money_sum("rev").alias("revenue"))
    return g.select("variant", "total_users", "paying_users", "purchases", "revenue",
                    pct("paying_users", "total_users").alias("conversion_pct"),
                    ratio("revenue", "total_users", 2).alias("arpu"))


def _member_spend(ev: DataFrame, product: str | None = None) -> DataFrame:
    rows = ev.filter(named("iap_purchase"))
    if product is not None:
        rows = rows.filter(props({"product_id": "string"})["product_id"] == product)
    return rows.groupBy(*PLAYER).agg(_money_sum(price()).alias("spend"))


def ab_monetization(ev: DataFrame, test: str, product: str | None = None) -> DataFrame:
    """Members' conversion, ARPU and ARPPU per variant; spend counts all of a player's purchases."""
    members = test_members(ev, test)
    spend = _member_spend(ev, product)
    m = members.join(spend, PLAYER, "left").withColumn("spend", F.coalesce("spend", _zero()))
    g = m.groupBy("variant").agg(F.count("*").alias("users"),
                                 F.count_if(F.col("spend") > 0).alias("payers"),
                                 _money_sum("spend").alias("revenue"))
    return g.select("variant", "users", "payers", "revenue",
                    pct("payers", "users").alias("conversion_pct"),
                    ratio("revenue", "users", 4).alias("arpu"),
                    ratio("revenue", "payers", 2).alias("arppu"))


def ab_activity(ev: DataFrame, test: str, event: str = "gacha_summon") -> DataFrame:
    """Players, ``event`` rows per player, sessions per player and revenue per variant."""
    buy = named("iap_purchase")
    per = by_variant_player(ev, test, {"e": (F.count_if(named(event)), "sum"),
                                       "s": (F.count_if(named("session_start")), "sum"),
                                       "rev": (_money_sum(F.when(buy, price())), "sum")})
    g = per.groupBy("variant").agg(F.count("*").alias("users"), F.sum("e").cast("bigint").alias("total_events"),
                                   F.sum("s").cast("bigint").alias("_s"), _money_sum("rev").alias("revenue"))
    return g.select("variant", "users", "total_events",
                    ratio("total_events", "users", 2).alias("events_per_user"),
                    ratio("_s", "users", 2).alias("sessions_per_user"), "revenue")


def ab_summary(ev: DataFrame, tests: tuple[str, ...] | None = None) -> DataFrame:
    """Players, rolling D7 and conversion for every test and variant in the log, or for the given ``tests``.

    Rows are first reduced to distinct (player, experiment map text) with the
    flags needed, so the map is parsed and exploded once per distinct text
    rather than once per event.
    """
    buy = named("iap_purchase")
    reduced = ev.groupBy(*PLAYER, "ab_tests").agg(F.max(AGE).alias("_age"), F.bool_or(buy).alias("_buy"))
    pairs = reduced.select(*PLAYER, "_age", "_buy", F.explode(ab_map(reduced)).alias("test_name", "variant")) \
                   .filter(F.col("variant").isNotNull() & (F.col("variant") != ""))
    if tests is not None:
        pairs = pairs.filter(F.col("test_name").isin(list(tests)))
    per = pairs.groupBy("test_name", "variant", *PLAYER).agg(
        F.max("_age").alias("_age"), F.bool_or("_buy").alias("_buy"))
    g = per.groupBy("test_name", "variant").agg(
        F.count("*").alias("users"), F.count_if(F.col("_age") >= 7).alias("_d7"),
        F.count_if("_buy").alias("_conv"))
    return g.select("test_name", "variant", "users", pct("_d7", "users").alias("d7_retention"),
                    pct("_conv", "users").alias("conversion"))


def ab_total_revenue(ev: DataFrame, test: str, usd_per_ad: float = 0.02) -> DataFrame:
    """Purchase ARPU, ad views per player, estimated ad ARPU and their sum per variant."""
    members = test_members(ev, test)
    buy = named("iap_purchase")
    per_player = (ev.filter(buy | named("ad_completed")).groupBy(*PLAYER).agg(
        _money_sum(F.when(buy, price())).alias("rev"), F.count_if(named("ad_completed")).alias("ads")))
    m = members.join(per_player, PLAYER, "left")
    g = m.groupBy("variant").agg(F.count("*").alias("total_users"), _money_sum("rev").alias("_rev"),
                                 F.coalesce(F.sum("ads"), F.lit(0)).alias("_ads"))
    ad_usd = F.col("_ads").cast("decimal(20,0)") * F.lit(str(usd_per_ad)).cast("decimal(10,4)")
    out = g.select("variant", "total_users",
                   ratio("_rev", "total_users", 4).alias("iap_arpu"),
                   ratio("_ads", "total_users", 2).alias("avg_ad_views"),
                   ratio(ad_usd, "total_users", 4).alias("est_ad_arpu"))
    total = F.round(F.col("iap_arpu").cast("decimal(20,4)") + F.col("est_ad_arpu").cast("decimal(20,4)"), 4)
    return out.withColumn("total_arpu", total.cast("double"))


def ab_late_conversion(ev: DataFrame, test: str = "late_game_offer", min_age: int = 30) -> DataFrame:
    """Among players seen at age >= ``min_age``, late purchase conversion per variant."""
    members = test_members(ev.filter(F.col(AGE) >= min_age), test)
    buy = named("iap_purchase") & (F.col(AGE) >= min_age)
    back = named("session_start") & F.col(AGE).between(min_age + 1, 2 * min_age)
    per_player = (ev.filter(buy | back).groupBy(*PLAYER).agg(
        F.bool_or(buy).alias("paid"), _money_sum(F.when(buy, price())).alias("rev"),
        F.bool_or(back).alias("back")))
    m = members.join(per_player, PLAYER, "left")
    g = m.groupBy("variant").agg(F.count("*").alias("users"),
                                 F.count_if(F.coalesce("paid", F.lit(False))).alias("d30_payers"),
                                 _money_sum("rev").alias("_rev"),
                                 F.count_if(F.coalesce("back", F.lit(False))).alias("returned_d30_d60"))
    return g.select("variant", "users", "d30_payers", pct("d30_payers", "users").alias("d30_conversion"),
                    ratio("_rev", "users", 4).alias("revenue_per_user"), "returned_d30_d60")


def ab_onboarding(ev: DataFrame, test: str = "onboarding_length") -> DataFrame:
    """Tutorial completion, tutorial time and day-1 sessions per installed variant."""
    units = test_units(ev, test)
    tut = named("tutorial_complete")
    d1 = named("session_start") & (F.col(AGE) == 1)
    dur = props({"total_duration_sec": "double"}, default=False)["total_duration_sec"]
    per_player = ev.filter(tut | d1).groupBy(*PLAYER).agg(
        F.count_if(tut).alias("_tut"), F.sum(F.when(tut, dur)).alias("_dur"),
        F.count(F.when(tut, dur)).alias("_ndur"), F.count_if(d1).alias("_d1"))
    m = units.join(per_player, PLAYER, "left")
    g = m.groupBy("variant").agg(F.count("*").alias("installs"),
                                 F.count_if(F.col("_tut") > 0).alias("completed"),
                                 F.sum("_dur").alias("_dur"), F.sum("_ndur").alias("_ndur"),
                                 F.coalesce(F.sum("_d1"), F.lit(0)).alias("_d1"))
    avg = F.round(F.try_divide(F.col("_dur").cast("decimal(30,6)"), F.col("_ndur").cast("decimal(20,0)")), 2)
    return g.select("variant", "installs", "completed",
                    pct("completed", "installs").alias("completion_pct"),
                    F.when(F.col("_ndur") > 0, avg.cast("double")).alias("avg_tutorial_sec"),
                    ratio("_d1", "installs", 2).alias("day1_sessions_per_install"))


# ---------------------------------------------------------------- statistics

def srm_check(ev: DataFrame, tests: DataFrame, test: str) -> DataFrame:
    """Chi-square goodness of fit of installed group sizes against configured weights."""
    observed = ab_group_sizes(ev, test)
    arms = tests.filter(F.col("test_name") == test).select("variant", "weight")
    m = small(arms).join(observed, "variant", "left").withColumn("users", F.coalesce("users", F.lit(0)))
    whole = Window.partitionBy(F.lit(1))
    m = m.withColumn("_total", F.sum("users").over(whole)).withColumn("_w", F.sum("weight").over(whole))
    m = m.withColumn("_exp", F.col("_total") * F.col("weight") / F.col("_w"))
    g = m.agg(F.count("*").cast("int").alias("variants"), F.max("_total").cast("bigint").alias("total"),
              F.sum(F.try_divide((F.col("users") - F.col("_exp")) ** 2, F.col("_exp"))).alias("chi_square"))
    g = g.withColumn("df", (F.col("variants") - 1).cast("int"))
    g = g.withColumn("p_value", chi2_sf(F.col("chi_square"), F.col("df")))
    return g.select(F.lit(test).alias("test_name"), "variants", "total", "chi_square", "df", "p_value",
                    (F.col("p_value") > 0.05).alias("passed"))


def _group_stats(units: DataFrame, keys: list[str]) -> DataFrame:
    return units.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("metric").alias("mean"),
                                    F.var_pop("metric").alias("var_pop"))


def _with_control(stats: DataFrame, part: list[str], key: str, control: str) -> DataFrame:
    """Attach the control group's statistics to every row of its partition."""
    w = Window.partitionBy(*part) if part else Window.partitionBy(F.lit(1))
    is_c = F.col(key) == control
    out = stats
    for c in ("n", "mean", "var_pop"):
        out = out.withColumn(f"{c}_c", F.max(F.when(is_c, F.col(c))).over(w))
    return out.filter(~is_c)


def compare_means(units: DataFrame, control: str = "control", keys: tuple[str, ...] = ()) -> DataFrame:
    """Each treatment against control on ``metric``, within each ``keys`` group.

    ``units`` has ``variant`` and ``metric`` (plus ``keys``).  Difference of
    means, 95% interval from unpooled population variances, pooled
    equal-variance t with n_c + n_t - 2 degrees of freedom and its two-sided p.
    """
    s = _with_control(_group_stats(units, [*keys, "variant"]), list(keys), "variant", control)
    return _ttest_columns(s, [*keys, "variant"])


def ab_ttest(ev: DataFrame, test: str = "onboarding_length", control: str = "control", day: int = 7) -> DataFrame:
    """Day-N return of each treatment against control: difference, 95% interval, t and p."""
    return compare_means(day7_return(ev, test_units(ev, test), day), control)


def _ttest_columns(s: DataFrame, keys: list[str]) -> DataFrame:
    diff = F.col("mean") - F.col("mean_c")
    se = F.sqrt(F.col("var_pop_c") / F.col("n_c") + F.col("var_pop") / F.col("n"))
    dof = F.col("n_c") + F.col("n") - 2
    # n times the population variance is the sum of squares, 0 for a group of one.
    sp2 = F.try_divide(F.col("n_c") * F.col("var_pop_c") + F.col("n") * F.col("var_pop"), dof)
    sp = F.sqrt(sp2 * (1.0 / F.col("n_c") + 1.0 / F.col("n")))
    t = F.when((dof > 0) & (sp > 0), diff / sp)
    return s.select(
        *keys, F.col("n_c").cast("bigint").alias("n_control"), F.col("n").cast("bigint").alias("n_treatment"),
        F.col("mean_c").alias("mean_control"), F.col("mean").alias("mean_treatment"),
        diff.alias("diff"), (diff - 1.96 * se).alias("ci_low"), (diff + 1.96 * se).alias("ci_high"),
        t.alias("t_stat"), F.when(dof > 0, dof).cast("bigint").alias("df"),
        t_two_sided_p(t, F.when(dof > 0, dof)).alias("p_value"))


def chi_square_independence(units: DataFrame, outcome: str) -> DataFrame:
    """Chi-square test of independence of ``variant`` and an ``outcome`` column.

    Counts are zero-filled over every variant and outcome found.  Cells never
    observed contribute their expected count, so the sum over observed cells
    plus (n - their expected total) is the full statistic without building
    the empty cells.
    """
    cells = units.groupBy("variant", F.col(outcome).alias("_o")).agg(F.count("*").alias("obs"))
    whole = Window.partitionBy(F.lit(1))
    cells = (cells.withColumn("_row", F.sum("obs").over(Window.partitionBy("variant")))
                  .withColumn("_col", F.sum("obs").over(Window.partitionBy("_o")))
                  .withColumn("_n", F.sum("obs").over(whole)))
    exp = F.col("_row") * F.col("_col") / F.col("_n")
    g = cells.agg(F.max("_n").cast("bigint").alias("n"),
                  F.countDistinct("variant").cast("int").alias("variants"),
                  F.countDistinct("_o").cast("int").alias("_outcomes"),
                  F.sum((F.col("obs") - exp) ** 2 / exp).alias("_observed_part"),
                  F.sum(exp).alias("_observed_expected"))
    g = g.withColumn("chi_square", F.col("_observed_part") + (F.col("n") - F.col("_observed_expected")))
    g = g.withColumn("df", ((F.col("variants") - 1) * (F.col("_outcomes") - 1)).cast("int"))
    g = g.withColumn("p_value", F.when(F.col("df") > 0, chi2_sf(F.col("chi_square"), F.col("df"))))
    return g.select("n", "variants", "chi_square", "df", "p_value", (F.col("p_value") > 0.05).alias("independent"))


def ab_chi_square(ev: DataFrame, test: str = "starter_pack_price") -> DataFrame:
    """Chi-square test of independence between variant and having paid."""
    units = test_units(ev, test)
    paid = ev.filter(named("iap_purchase")).select(*PLAYER).distinct().withColumn("_p", F.lit(True))
    u = units.join(paid, PLAYER, "left").withColumn("paid", F.coalesce("_p", F.lit(False)))
    return chi_square_independence(u, "paid").select(F.lit(test).alias("test_name"), "*")


def z_value(p: float) -> float:
    """Standard normal quantile, rounded to 6 places as in published tables."""
    return round(NormalDist().inv_cdf(p), 6)


def sample_size(units: DataFrame, mde: float = 0.02, alpha: float = 0.05, power: float = 0.8,
                control: str = "control") -> DataFrame:
    """Units needed per group to detect an absolute ``mde`` on ``metric``, against units present.

    n = 2 sigma^2 (z_{1-alpha/2} + z_power)^2 / mde^2, with sigma^2 the sample
    variance of the control group.
    """
    z = z_value(1 - alpha / 2) + z_value(power)
    per = units.groupBy("variant").agg(F.count("*").alias("n_actual"), F.var_samp("metric").alias("_v"))
    whole = Window.partitionBy(F.lit(1))
    per = per.withColumn("sigma2", F.max(F.when(F.col("variant") == control, F.col("_v"))).over(whole))
    need = F.ceil(2.0 * F.col("sigma2") * (z * z) / (mde * mde)).cast("bigint")
    return per.select("variant", "n_actual", "sigma2", need.alias("n_required"),
                      (F.col("n_actual") >= need).alias("powered"))


def ab_power(ev: DataFrame, test: str = "onboarding_length", mde: float = 0.02, alpha: float = 0.05,
             power: float = 0.8, control: str = "control", day: int = 7) -> DataFrame:
    """Units needed per variant to detect ``mde`` on day-N return, against units present."""
    return sample_size(day7_return(ev, test_units(ev, test), day), mde, alpha, power, control)


def ab_segment_effects(ev: DataFrame, test: str = "onboarding_length", control: str = "control",
                       day: int = 7) -> DataFrame:
    """Treatment effect with a 95% interval overall and per platform and install source."""
    extra = {"platform": norm_platform(),
             "install_source": props({"install_source": "string"})["install_source"]}
    units = day7_return(ev, test_units(ev, test, extra=extra), day)
    seg = units.select("variant", "metric", F.explode(F.array(
        F.struct(F.lit("all").alias("segment"), F.lit("all").alias("segment_value")),
        F.struct(F.lit("platform").alias("segment"), F.col("platform").alias("segment_value")),
        F.struct(F.lit("install_source").alias("segment"), F.col("install_source").alias("segment_value")),
    )).alias("s")).select("s.segment", "s.segment_value", "variant", "metric")
    stats = _with_control(_group_stats(seg, ["segment", "segment_value", "variant"]),
                          ["segment", "segment_value"], "variant", control)
    diff = F.col("mean") - F.col("mean_c")
    se = F.sqrt(F.col("var_pop_c") / F.col("n_c") + F.col("var_pop") / F.col("n"))
    return stats.select(
        "segment", "segment_value", "variant",
        F.coalesce(F.col("n_c"), F.lit(0)).cast("bigint").alias("n_control"),
        F.col("n").cast("bigint").alias("n_treatment"),
        F.col("mean_c").alias("mean_control"), F.col("mean").alias("mean_treatment"),
        diff.alias("diff"), (diff - 1.96 * se).alias("ci_low"), (diff + 1.96 * se).alias("ci_high"),
        F.when(F.col("mean_c") != 0, diff / F.col("mean_c")).alias("relative_lift"))


def ab_interaction(ev: DataFrame, test_a: str = "onboarding_length", test_b: str = "energy_regen_rate",
                   control: str = "control", day: int = 7) -> DataFrame:
    """Cell means of two concurrent tests and difference-in-differences with its standard error."""
    starts = first_session_starts(ev)
    units = starts.groupBy(*PLAYER).agg(
        F.min_by(F.struct(variant(ev, test_a).alias("a"), variant(ev, test_b).alias("b")), event_order()).alias("v"))
    units = units.select(*PLAYER, F.col("v.a").alias("variant_a"), F.col("v.b").alias("variant_b")) \
                 .filter(F.col("variant_a").isNotNull() & F.col("variant_b").isNotNull())
    units = day7_return(ev, units, day)
    cells = units.groupBy("variant_a", "variant_b").agg(
        F.count("*").alias("n"), F.avg("metric").alias("mean"), F.var_pop("metric").alias("vp"))
    cells = cells.withColumn("_se2", F.col("vp") / F.col("n"))
    by_a = Window.partitionBy("variant_a")
    by_b = Window.partitionBy("variant_b")
    whole = Window.partitionBy(F.lit(1))
    a_ctrl = F.col("variant_a") == control
    b_ctrl = F.col("variant_b") == control
    out = (cells
           .withColumn("_m_ac", F.max(F.when(b_ctrl, F.col("mean"))).over(by_a))
           .withColumn("_s_ac", F.max(F.when(b_ctrl, F.col("_se2"))).over(by_a))
           .withColumn("_m_cb", F.max(F.when(a_ctrl, F.col("mean"))).over(by_b))
           .withColumn("_s_cb", F.max(F.when(a_ctrl, F.col("_se2"))).over(by_b))
           .withColumn("_m_cc", F.max(F.when(a_ctrl & b_ctrl, F.col("mean"))).over(whole))
           .withColumn("_s_cc", F.max(F.when(a_ctrl & b_ctrl, F.col("_se2"))).over(whole)))
    ok = (~a_ctrl) & (~b_ctrl) & F.col("_m_ac").isNotNull() & F.col("_m_cb").isNotNull() & F.col("_m_cc").isNotNull()
    did = F.col("mean") - F.col("_m_ac") - F.col("_m_cb") + F.col("_m_cc")
    se = F.sqrt(F.col("_se2") + F.col("_s_ac") + F.col("_s_cb") + F.col("_s_cc"))
    return out.select("variant_a", "variant_b", "n", "mean", F.when(ok, did).alias("did"),
                      F.when(ok, se).alias("did_se"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

AB_GROUP_SIZES_SQL = f"""
SELECT {S.variant('onboarding_length')} AS variant, COUNT(DISTINCT {S.PLAYER_KEY}) AS users
FROM game_events WHERE event_name = 'session_start' AND {S.FIRST_SESSION}
  AND {S.variant('onboarding_length')} IS NOT NULL GROUP BY 1
"""

AB_RETENTION_SQL = f"""
SELECT variant, COUNT(*) AS users, COUNT(*) FILTER (WHERE m >= 1) AS d1_users, COUNT(*) FILTER (WHERE m >= 7) AS d7_users,
       {S.half_up('COUNT(*) FILTER (WHERE m >= 1)', 'COUNT(*)', 2, 100)} AS d1_retention,
       {S.half_up('COUNT(*) FILTER (WHERE m >= 7)', 'COUNT(*)', 2, 100)} AS d7_retention
FROM (SELECT {S.variant('onboarding_length')} AS variant, run_id, user_id, MAX(days_since_install) AS m
      FROM game_events WHERE event_name = 'session_start' AND {S.variant('onboarding_length')} IS NOT NULL
      GROUP BY 1, 2, 3) GROUP BY 1
"""

AB_CONVERSION_SQL = f"""
SELECT variant, COUNT(*) AS total_users, COUNT(*) FILTER (WHERE n > 0) AS paying_users, CAST(SUM(n) AS BIGINT) AS purchases,
       CAST(SUM(rev) AS DECIMAL(18,2)) AS revenue,
       {S.half_up('COUNT(*) FILTER (WHERE n > 0)', 'COUNT(*)', 2, 100)} AS conversion_pct,
       {S.half_up(S.cents('SUM(rev)'), 'COUNT(*) * 100', 2)} AS arpu
FROM (SELECT {S.variant('onboarding_length')} AS variant, run_id, user_id,
             COUNT(*) FILTER (WHERE event_name = 'iap_purchase') AS n,
             SUM(CASE WHEN event_name = 'iap_purchase' THEN {S.PRICE} ELSE 0 END) AS rev
      FROM game_events WHERE {S.variant('onboarding_length')} IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1
"""

AB_MONETIZATION_SQL = f"""
WITH m AS (SELECT DISTINCT run_id, user_id, {S.variant('starter_pack_price')} AS variant FROM game_events
           WHERE {S.variant('starter_pack_price')} IS NOT NULL),
sp AS (SELECT run_id, user_id, SUM({S.PRICE}) AS spend FROM game_events WHERE event_name = 'iap_purchase' GROUP BY 1, 2),
j AS (SELECT m.variant, COALESCE(sp.spend, 0) AS spend FROM m LEFT JOIN sp USING (run_id, user_id))
SELECT variant, COUNT(*) AS users, COUNT(*) FILTER (WHERE spend > 0) AS payers, CAST(SUM(spend) AS DECIMAL(18,2)) AS revenue,
       {S.half_up('COUNT(*) FILTER (WHERE spend > 0)', 'COUNT(*)', 2, 100)} AS conversion_pct,
       {S.half_up(S.cents('SUM(spend)'), 'COUNT(*) * 100', 4)} AS arpu,
       {S.half_up(S.cents('SUM(spend)'), 'COUNT(*) FILTER (WHERE spend > 0) * 100', 2)} AS arppu
FROM j GROUP BY 1
"""

AB_ACTIVITY_SQL = f"""
SELECT variant, COUNT(*) AS users, CAST(SUM(e) AS BIGINT) AS total_events,
       {S.half_up('SUM(e)', 'COUNT(*)', 2)} AS events_per_user, {S.half_up('SUM(s)', 'COUNT(*)', 2)} AS sessions_per_user,
       CAST(SUM(rev) AS DECIMAL(18,2)) AS revenue
FROM (SELECT {S.variant('gacha_pity_display')} AS variant, run_id, user_id,
             COUNT(*) FILTER (WHERE event_name = 'gacha_summon') AS e,
             COUNT(*) FILTER (WHERE event_name = 'session_start') AS s,
             SUM(CASE WHEN event_name = 'iap_purchase' THEN {S.PRICE} ELSE 0 END) AS rev
      FROM game_events WHERE {S.variant('gacha_pity_display')} IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1
"""

AB_SUMMARY_SQL = f"""
WITH e AS (SELECT run_id, user_id, days_since_install AS age, event_name = 'iap_purchase' AS buy,
                  unnest(json_keys(ab_tests)) AS test_name, ab_tests
           FROM game_events WHERE ab_tests IS NOT NULL AND json_type(ab_tests) = 'OBJECT'),
p AS (SELECT test_name, json_extract_string(ab_tests, '$."' || test_name || '"') AS variant, run_id, user_id,
             MAX(age) AS m, bool_or(buy) AS b
      FROM e GROUP BY 1, 2, 3, 4)
SELECT test_name, variant, COUNT(*) AS users,
       {S.half_up('COUNT(*) FILTER (WHERE m >= 7)', 'COUNT(*)', 2, 100)} AS d7_retention,
       {S.half_up('COUNT(*) FILTER (WHERE b)', 'COUNT(*)', 2, 100)} AS conversion
FROM p WHERE variant IS NOT NULL AND variant <> '' GROUP BY 1, 2
"""

SRM_CHECK_SQL = f"""
WITH o AS (SELECT {S.variant('onboarding_length')} AS variant, COUNT(DISTINCT {S.PLAYER_KEY}) AS users
           FROM game_events WHERE event_name = 'session_start' AND {S.FIRST_SESSION}
             AND {S.variant('onboarding_length')} IS NOT NULL GROUP BY 1),
a AS (SELECT v.variant, v.weight, COALESCE(o.users, 0) AS users FROM ab_test_variants v LEFT JOIN o USING (variant)
      WHERE v.test_name = 'onboarding_length'),
e AS (SELECT *, SUM(users) OVER () * weight / SUM(weight) OVER () AS expected, SUM(users) OVER () AS total FROM a)
SELECT 'onboarding_length' AS test_name, CAST(COUNT(*) AS INTEGER) AS variants, CAST(MAX(total) AS BIGINT) AS total,
       SUM((users - expected) * (users - expected) / expected) AS chi_square, CAST(COUNT(*) - 1 AS INTEGER) AS df
FROM e
"""

AB_TOTAL_REVENUE_SQL = f"""
WITH m AS (SELECT DISTINCT run_id, user_id, {S.variant('ad_reward_amount')} AS variant FROM game_events
           WHERE {S.variant('ad_reward_amount')} IS NOT NULL),
p AS (SELECT run_id, user_id, SUM(CASE WHEN event_name = 'iap_purchase' THEN {S.PRICE} ELSE 0 END) AS rev,
             COUNT(*) FILTER (WHERE event_name = 'ad_completed') AS ads FROM game_events GROUP BY 1, 2),
g AS (SELECT variant, COUNT(*) AS total_users, SUM(COALESCE(rev, 0)) AS rev, SUM(COALESCE(ads, 0)) AS ads
      FROM m LEFT JOIN p USING (run_id, user_id) GROUP BY 1),
r AS (SELECT variant, total_users, {S.half_up(S.cents('rev'), 'total_users * 100', 4)} AS iap_arpu,
             {S.half_up('ads', 'total_users', 2)} AS avg_ad_views,
             {S.half_up('ads * 2', 'total_users * 100', 4)} AS est_ad_arpu FROM g)
SELECT *, CAST(round(CAST(iap_arpu AS DECIMAL(20,4)) + CAST(est_ad_arpu AS DECIMAL(20,4)), 4) AS DOUBLE) AS total_arpu FROM r
"""

AB_LATE_CONVERSION_SQL = f"""
WITH m AS (SELECT DISTINCT run_id, user_id, {S.variant('late_game_offer')} AS variant FROM game_events
           WHERE days_since_install >= 30 AND {S.variant('late_game_offer')} IS NOT NULL),
p AS (SELECT run_id, user_id,
             bool_or(event_name = 'iap_purchase' AND days_since_install >= 30) AS paid,
             SUM(CASE WHEN event_name = 'iap_purchase' AND days_since_install >= 30 THEN {S.PRICE} ELSE 0 END) AS rev,
             bool_or(event_name = 'session_start' AND days_since_install BETWEEN 31 AND 60) AS back
      FROM game_events GROUP BY 1, 2)
SELECT variant, COUNT(*) AS users, COUNT(*) FILTER (WHERE paid) AS d30_payers,
       {S.half_up('COUNT(*) FILTER (WHERE paid)', 'COUNT(*)', 2, 100)} AS d30_conversion,
       {S.half_up(S.cents('SUM(COALESCE(rev, 0))'), 'COUNT(*) * 100', 4)} AS revenue_per_user,
       COUNT(*) FILTER (WHERE back) AS returned_d30_d60
FROM m LEFT JOIN p USING (run_id, user_id) GROUP BY 1
"""

_UNITS_SQL = """
SELECT run_id, user_id, arg_min(v, (event_timestamp, event_id)) AS variant{extra}
FROM (SELECT *, NULLIF(json_extract_string(ab_tests, '$.{test}'), '') AS v FROM game_events
      WHERE event_name = 'session_start'
        AND COALESCE(TRY_CAST(json_extract_string(event_properties, '$.is_first_session') AS BOOLEAN), false))
WHERE v IS NOT NULL GROUP BY 1, 2
"""

_D7_SQL = """
SELECT u.*, CASE WHEN EXISTS (SELECT 1 FROM game_events g WHERE g.event_name = 'session_start'
                              AND g.days_since_install >= 7 AND g.run_id = u.run_id AND g.user_id = u.user_id)
            THEN 1.0 ELSE 0.0 END AS metric
FROM ({units}) u
"""

AB_ONBOARDING_SQL = f"""
WITH u AS ({_UNITS_SQL.format(test='onboarding_length', extra='')}),
p AS (SELECT run_id, user_id, COUNT(*) FILTER (WHERE event_name = 'tutorial_complete') AS tut,
             SUM({S.prop('total_duration_sec', 'DOUBLE')}) FILTER (WHERE event_name = 'tutorial_complete') AS dur,
             COUNT({S.prop('total_duration_sec', 'DOUBLE')}) FILTER (WHERE event_name = 'tutorial_complete') AS ndur,
             COUNT(*) FILTER (WHERE event_name = 'session_start' AND days_since_install = 1) AS d1
      FROM game_events GROUP BY 1, 2),
g AS (SELECT variant, COUNT(*) AS installs, COUNT(*) FILTER (WHERE tut > 0) AS completed, SUM(dur) AS dur,
             SUM(ndur) AS ndur, SUM(COALESCE(d1, 0)) AS d1
      FROM u LEFT JOIN p USING (run_id, user_id) GROUP BY 1)
SELECT variant, installs, completed, {S.half_up('completed', 'installs', 2, 100)} AS completion_pct,
       CASE WHEN ndur > 0 THEN CAST(round(CAST(dur AS DECIMAL(30,6)) / ndur, 2) AS DOUBLE) END AS avg_tutorial_sec,
       {S.half_up('d1', 'installs', 2)} AS day1_sessions_per_install
FROM g
"""

AB_POWER_SQL = f"""
WITH u AS ({_D7_SQL.format(units=_UNITS_SQL.format(test='onboarding_length', extra=''))}),
s AS (SELECT variant, COUNT(*) AS n_actual, var_samp(metric) AS v FROM u GROUP BY 1),
c AS (SELECT MAX(v) FILTER (WHERE variant = 'control') AS sigma2 FROM s)
SELECT variant, n_actual, sigma2,
       CAST(ceil(2.0 * sigma2 * (1.959964 + 0.841621) * (1.959964 + 0.841621) / (0.02 * 0.02)) AS BIGINT) AS n_required,
       n_actual >= CAST(ceil(2.0 * sigma2 * (1.959964 + 0.841621) * (1.959964 + 0.841621) / (0.02 * 0.02)) AS BIGINT)
         AS powered
FROM s, c
"""

AB_SEGMENT_EFFECTS_SQL = f"""
WITH u AS ({_D7_SQL.format(units=_UNITS_SQL.format(
    test='onboarding_length',
    extra=", arg_min(NULLIF(lower(trim(platform)), ''), (event_timestamp, event_id)) AS platform, "
          "arg_min(COALESCE(json_extract_string(event_properties, '$.install_source'), ''), "
          "(event_timestamp, event_id)) AS install_source"))}),
seg AS (SELECT 'all' AS segment, 'all' AS segment_value, variant, metric FROM u
        UNION ALL SELECT 'platform', platform, variant, metric FROM u
        UNION ALL SELECT 'install_source', install_source, variant, metric FROM u),
st AS (SELECT segment, segment_value, variant, COUNT(*) AS n, AVG(metric) AS mean, var_pop(metric) AS vp
       FROM seg GROUP BY 1, 2, 3)
SELECT t.segment, t.segment_value, t.variant, COALESCE(c.n, 0) AS n_control, t.n AS n_treatment,
       c.mean AS mean_control, t.mean AS mean_treatment, t.mean - c.mean AS diff,
       t.mean - c.mean - 1.96 * sqrt(c.vp / c.n + t.vp / t.n) AS ci_low,
       t.mean - c.mean + 1.96 * sqrt(c.vp / c.n + t.vp / t.n) AS ci_high,
       CASE WHEN c.mean <> 0 THEN (t.mean - c.mean) / c.mean END AS relative_lift
FROM st t LEFT JOIN st c ON c.segment = t.segment AND c.segment_value IS NOT DISTINCT FROM t.segment_value
                          AND c.variant = 'control'
WHERE t.variant <> 'control'
"""

AB_INTERACTION_SQL = f"""
WITH f AS (SELECT run_id, user_id, arg_min({S.variant('onboarding_length')}, (event_timestamp, event_id)) AS variant_a,
                  arg_min({S.variant('energy_regen_rate')}, (event_timestamp, event_id)) AS variant_b
           FROM game_events WHERE event_name = 'session_start' AND {S.FIRST_SESSION} GROUP BY 1, 2),
u AS ({_D7_SQL.format(units="SELECT * FROM f WHERE variant_a IS NOT NULL AND variant_b IS NOT NULL")}),
c AS (SELECT variant_a, variant_b, COUNT(*) AS n, AVG(metric) AS mean, var_pop(metric) / COUNT(*) AS se2
      FROM u GROUP BY 1, 2)
SELECT x.variant_a, x.variant_b, x.n, x.mean,
       CASE WHEN x.variant_a <> 'control' AND x.variant_b <> 'control' AND ac.mean IS NOT NULL
                 AND cb.mean IS NOT NULL AND cc.mean IS NOT NULL
            THEN x.mean - ac.mean - cb.mean + cc.mean END AS did,
       CASE WHEN x.variant_a <> 'control' AND x.variant_b <> 'control' AND ac.mean IS NOT NULL
                 AND cb.mean IS NOT NULL AND cc.mean IS NOT NULL
            THEN sqrt(x.se2 + ac.se2 + cb.se2 + cc.se2) END AS did_se
FROM c x LEFT JOIN c ac ON ac.variant_a = x.variant_a AND ac.variant_b = 'control'
         LEFT JOIN c cb ON cb.variant_a = 'control' AND cb.variant_b = x.variant_b
         LEFT JOIN c cc ON cc.variant_a = 'control' AND cc.variant_b = 'control'
"""

ASSIGN_VARIANTS_SQL = """
WITH players AS (SELECT run_id, user_id, MAX(days_since_install) AS max_age FROM game_events GROUP BY 1, 2),
shares AS (SELECT *, weight / SUM(weight) OVER (PARTITION BY test_name) AS share FROM ab_test_variants WHERE enabled),
arms AS (SELECT test_name, variant, variant_order, min_days_since_install AS min_age,
                SUM(share) OVER (PARTITION BY test_name ORDER BY variant_order
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
         FROM shares),
tests AS (SELECT test_name, MIN(min_age) AS min_age FROM arms GROUP BY 1),
pairs AS (SELECT p.run_id, p.user_id, t.test_name,
                 CAST((('0x' || md5('42:' || t.test_name || ':' || p.user_id))::UHUGEINT % 10000) AS INTEGER) AS bucket
          FROM players p JOIN tests t ON t.min_age IS NULL OR p.max_age >= t.min_age)
SELECT run_id, user_id, test_name, bucket,
       COALESCE((SELECT arg_min(variant, variant_order) FROM arms a WHERE a.test_name = pairs.test_name
                 AND a.cum > pairs.bucket / 10000.0),
                (SELECT arg_max(variant, variant_order) FROM arms a WHERE a.test_name = pairs.test_name)) AS variant
FROM pairs
"""
