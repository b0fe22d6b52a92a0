"""Ready-made jobs: read a folder of tables, run one analysis with its standard parameters.

Every job takes ``(spark, folder)``; ``folder`` holds one Parquet table per
name (``game_events.parquet``, ``ab_test_variants.parquet``, ...).  Jobs that
store tables write below the session's shared folder
(``spark.checkpoint.dir``) in a fresh database, and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.functions.expr import PLAYER
from gamelens.operators import audits, base, engagement, experiments, forecast, monetization, retention
from gamelens.operators import churn, cleaning, cube, funnels, heroes, readouts, rollups, runs, traffic
from gamelens.sources import store, warehouse
from gamelens.sources.canonical import canonical_from_flat, parse_wire_lines
from gamelens.sources.tables import read_game_events, read_param, read_table
from gamelens.sources.writers import write_events_jsonl, write_events_parquet

# Standard parameters of the reports.
SPAN_START = "2026-03-02"
SPAN_END_EXCLUSIVE = "2026-06-01"
OBSERVATION_END = "2026-05-30"
CHURN_DAY = dt.date(2026, 5, 23)  # the last day whose following week is in the span
NEW_RUN = "launch_test"
DAILY_COLUMNS = ("run_id", "event_date", "event_name", "platform", "country", "events", "users", "sessions")
IAP_COLUMNS = ("run_id", "event_date", "platform", "country", "attempts", "purchases", "failures", "payers",
               "attempting_users", "revenue")


def _ev(spark: SparkSession, folder: str) -> DataFrame:
    return read_game_events(spark, folder)


# ---------------------------------------------------------------- base tables

def filter_events(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard slicers: two runs, a month of dates, starts and purchases, iOS, RU/US,
    organic installs, onboarding variant 'short'."""
    return base.filter_events(_ev(spark, folder), runs=["baseline", "bad_traffic"],
                              dates=("2026-03-10", "2026-04-09"), names=["session_start", "iap_purchase"],
                              platform="ios", countries=["RU", "US"], source="organic",
                              variant_of=("onboarding_length", "short"))


def extract_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Common payload fields as typed columns for every event."""
    return base.extract_properties(_ev(spark, folder), {
        "install_source": "string", "is_first_session": "boolean", "session_duration_sec": "bigint",
        "price_usd": "double", "product_id": "string"})


def typed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Gacha summons with their whole payload typed."""
    return base.typed_events(_ev(spark, folder), "gacha_summon")


def explode_property(spark: SparkSession, folder: str) -> DataFrame:
    """One row per loot item of completed stages."""
    return base.explode_property(_ev(spark, folder), "stage_complete", "loot_items", keep=("stage_id",))


def user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return base.user_dimension(_ev(spark, folder))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    return base.dataset_overview(_ev(spark, folder))


# ---------------------------------------------------------------- engagement

def dau(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.dau(_ev(spark, folder))


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.active_users(_ev(spark, folder))


def installs_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.installs_by_source(_ev(spark, folder))


def sessions_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.sessions_per_user(_ev(spark, folder))


def avg_session_duration(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.avg_session_duration(_ev(spark, folder))


def event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.event_counts(_ev(spark, folder), top=20)


def chapter_progress(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.chapter_progress(_ev(spark, folder))


def platform_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.platform_breakdown(_ev(spark, folder))


def country_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.country_breakdown(_ev(spark, folder), top=20)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.session_summary(_ev(spark, folder))


def login_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.login_streaks(_ev(spark, folder))


# ---------------------------------------------------------------- retention

def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling D1/D7/D14/D30 for cohorts of more than 100 players."""
    return retention.cohort_retention(_ev(spark, folder), days=(1, 7, 14, 30), min_size=100)


def cohort_retention_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling retention for every cohort (no minimum size), e.g. for small logs."""
    return retention.cohort_retention(_ev(spark, folder), days=(1, 7, 14, 30), min_size=0)


def cohort_retention_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-day D1/D7/D14/D30 (a start at exactly that age) for every cohort."""
    return retention.cohort_retention(_ev(spark, folder), days=(1, 7, 14, 30), min_size=0, mode="exact")


def retention_curve_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Retention curves (percent, ages 1-30) for all players and per install source."""
    return forecast.segment_curves(_ev(spark, folder), max_day=30, end=OBSERVATION_END)


def retention_sketch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Retained-player estimates per run and cohort month, merged from the per-day, per-platform sketches."""
    state = rollups.retention_sketch_state(_ev(spark, folder))
    monthly = rollups.with_month(state, "cohort_date", "cohort_month")
    return rollups.sketch_estimates(monthly, by=("run_id", "cohort_month"))


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return retention.retention_matrix(_ev(spark, folder), max_day=30)


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    return retention.retention_curve(_ev(spark, folder), max_day=30, end=OBSERVATION_END)


def retention_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return retention.retention_anomalies(_ev(spark, folder), min_size=500, max_d1=0.15)


# ---------------------------------------------------------------- monetization

def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.daily_revenue(_ev(spark, folder))


def arpdau(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.arpdau(_ev(spark, folder))


def daily_arpu_arppu(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.daily_arpu_arppu(_ev(spark, folder))


def cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.cohort_conversion(_ev(spark, folder))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.product_revenue(_ev(spark, folder))


def vip_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.vip_distribution(_ev(spark, folder), as_of=OBSERVATION_END)


def vip_distribution_latest(spark: SparkSession, folder: str) -> DataFrame:
    """VIP levels among each run's own last day of snapshots."""
    return monetization.vip_distribution_latest(_ev(spark, folder))


def cohort_ltv(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.cohort_ltv(_ev(spark, folder))


def whale_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.whale_concentration(_ev(spark, folder), top=(1, 5, 10))


def payer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.payer_segments(_ev(spark, folder))


def revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.revenue_mix(_ev(spark, folder), usd_per_ad=0.02)


def time_to_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.time_to_first_purchase(_ev(spark, folder))


def repeat_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.repeat_purchase(_ev(spark, folder))


def spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.spend_tiers(_ev(spark, folder), read_param(spark, folder, "vip_levels"))


# ---------------------------------------------------------------- funnels

def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.conversion_funnel(_ev(spark, folder))


def funnel_rates(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.funnel_rates(_ev(spark, folder))


def tutorial_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.tutorial_funnel(_ev(spark, folder))


def payment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.payment_funnel(_ev(spark, folder))


# ---------------------------------------------------------------- experiments

def assign_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Hash assignment of every player of the log to the configured experiments (seed 42)."""
    ev = _ev(spark, folder)
    players = ev.groupBy(*PLAYER).agg(F.max("days_since_install").alias("max_age"))
    return experiments.assign_variants(players, read_param(spark, folder, "ab_test_variants"), seed=42)


def ab_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_group_sizes(_ev(spark, folder), "onboarding_length")


def ab_retention(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_retention(_ev(spark, folder), "onboarding_length", days=(1, 7))


def ab_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_conversion(_ev(spark, folder), "onboarding_length")


def ab_monetization(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_monetization(_ev(spark, folder), "starter_pack_price")


def ab_activity(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_activity(_ev(spark, folder), "gacha_pity_display", event="gacha_summon")


def ab_summary(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_summary(_ev(spark, folder))


def ab_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_total_revenue(_ev(spark, folder), "ad_reward_amount", usd_per_ad=0.02)


def ab_late_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_late_conversion(_ev(spark, folder), "late_game_offer", min_age=30)


def ab_onboarding(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_onboarding(_ev(spark, folder), "onboarding_length")


def srm_check(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.srm_check(_ev(spark, folder), read_param(spark, folder, "ab_test_variants"),
                                 "onboarding_length")


def ab_ttest(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_ttest(_ev(spark, folder), "onboarding_length", control="control")


def ab_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_chi_square(_ev(spark, folder), "starter_pack_price")


def ab_power(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_power(_ev(spark, folder), "onboarding_length", mde=0.02, alpha=0.05, power=0.8)


def ab_segment_effects(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_segment_effects(_ev(spark, folder), "onboarding_length")


def ab_interaction(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_interaction(_ev(spark, folder), "onboarding_length", "energy_regen_rate")


# ---------------------------------------------------------------- traffic and forecasts

def source_quality(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.source_quality(_ev(spark, folder))


def daily_traffic_quality(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.daily_traffic_quality(_ev(spark, folder), min_installs=10)


def install_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.install_spikes(_ev(spark, folder), window=7, factor=2.0)


def fraud_profile(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.fraud_profile(_ev(spark, folder))


def suspected_bots(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.suspected_bots(_ev(spark, folder), read_param(spark, folder, "acquisition_costs"),
                                  max_sessions=2, max_seconds=300)


def clean_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.clean_metrics(_ev(spark, folder), max_sessions=2, max_seconds=300)


def channel_roi(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.channel_roi(_ev(spark, folder), read_param(spark, folder, "acquisition_costs"))


def retention_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.retention_forecast(_ev(spark, folder), horizons=(60, 90, 180), end=OBSERVATION_END)


def ltv_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.ltv_forecast(_ev(spark, folder), horizons=(30, 60), end=OBSERVATION_END)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.revenue_forecast(_ev(spark, folder), read_param(spark, folder, "install_plan"),
                                     days=30, end=OBSERVATION_END)


def ltv_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.ltv_sensitivity(_ev(spark, folder), deltas=(-0.01, 0.01), horizon=60, end=OBSERVATION_END)


def revenue_range(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.revenue_range(_ev(spark, folder), read_param(spark, folder, "install_plan"),
                                  replicates=200, seed=42)


# ---------------------------------------------------------------- runs

def list_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.list_runs(_ev(spark, folder))


def run_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_kpis(_ev(spark, folder))


def run_retention(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_retention(_ev(spark, folder))


def run_dau(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_dau(_ev(spark, folder))


def run_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_revenue(_ev(spark, folder))


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_manifest(_ev(spark, folder))


def diff_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.diff_runs(_ev(spark, folder), "baseline", "whale_boost")


# ---------------------------------------------------------------- audits

def economy_flows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.economy_flows(_ev(spark, folder))


def ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.ledger_audit(_ev(spark, folder), read_param(spark, folder, "opening_balances"))


def gacha_pity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.gacha_pity_audit(_ev(spark, folder), soft=75, hard=90)


def stage_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return audits.stage_difficulty(_ev(spark, folder))


def ad_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return audits.ad_funnel(_ev(spark, folder))


def ad_cap_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return audits.ad_cap_breaches(_ev(spark, folder), daily_cap=5)


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    return audits.validate_events(_ev(spark, folder), read_param(spark, folder, "shop_products"),
                                  span_start=SPAN_START, span_end=SPAN_END_EXCLUSIVE)


def share_drift_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Observed platform shares of installed players per run against the designed shares."""
    return audits.share_drift(_ev(spark, folder), read_param(spark, folder, "expected_shares"),
                              dimension="platform", tol=0.01)


def share_drift_country(spark: SparkSession, folder: str) -> DataFrame:
    """Observed country shares (small countries as 'other') per run against the designed shares."""
    return audits.share_drift(_ev(spark, folder), read_param(spark, folder, "expected_shares"),
                              dimension="country", tol=0.01)


def share_drift_rarity(spark: SparkSession, folder: str) -> DataFrame:
    """Observed hero rarity shares of gacha pulls per run against the designed drop rates."""
    return audits.share_drift(_ev(spark, folder), read_param(spark, folder, "expected_shares"),
                              dimension="hero_rarity", tol=0.01)


def share_drift(spark: SparkSession, folder: str) -> DataFrame:
    return audits.share_drift(_ev(spark, folder), read_param(spark, folder, "expected_shares"),
                              dimension="install_source", tol=0.01)


# ---------------------------------------------------------------- stored tables

def _stored(spark: SparkSession, folder: str) -> warehouse.Warehouse:
    """A fresh warehouse holding every game_events row as canonical rows, with rollups."""
    wh = warehouse.open_warehouse(spark)
    store.load_run(canonical_from_flat(_ev(spark, folder)), wh.events)
    warehouse.build_rollups(wh)
    return wh


def load_flat_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the flat log into a new stored events table and return the stored rows."""
    wh = warehouse.open_warehouse(spark)
    store.load_run(canonical_from_flat(_ev(spark, folder)), wh.events)
    return wh.stored_events()


def ingest_wire_run(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered JSON Lines run, quarantine bad lines, store it as run launch_test."""
    wh = warehouse.open_warehouse(spark)
    parsed = parse_wire_lines(read_table(spark, folder, "event_lines"), NEW_RUN)
    with store.materialized(parsed.classified):
        warehouse.keep_quarantine(wh, parsed.quarantine, NEW_RUN)
        store.replace_run(parsed.events, wh.events, NEW_RUN)
    warehouse.finish_load(wh, NEW_RUN)
    return wh.stored_events().filter(F.col("run_id") == NEW_RUN)


def replace_run(spark: SparkSession, folder: str) -> DataFrame:
    """Replace run whale_boost by the delivered lines; rows per run and month afterwards."""
    wh = _stored(spark, folder)
    parsed = parse_wire_lines(read_table(spark, folder, "event_lines"), "whale_boost")
    warehouse.replace_run(wh, parsed.events, "whale_boost")
    return (wh.stored_events().groupBy("run_id", "event_month")
              .agg(F.count("*").alias("events"), F.countDistinct("user_id").alias("users")))


def delete_run(spark: SparkSession, folder: str) -> DataFrame:
    """Delete run bad_traffic from the table and its rollups; report the runs left."""
    wh = _stored(spark, folder)
    warehouse.delete_run(wh, "bad_traffic")
    return store.run_stats(wh.stored_events())


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{store.shared_dir(spark)}/exports/{name}-{uuid.uuid4().hex[:12]}"


def export_flat_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write canonical rows as the flat log (one folder per run) and return what was written."""
    path = _scratch(spark, "flat")
    write_events_parquet(canonical_from_flat(_ev(spark, folder)), path, by_run=True)
    return spark.read.parquet(path).drop("run_id")


def export_wire_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write canonical rows as gzip JSON Lines and return (event_id, line) read back."""
    path = _scratch(spark, "wire")
    write_events_jsonl(canonical_from_flat(_ev(spark, folder)), path, compression="gzip")
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.event_id").alias("event_id"), F.col("value").alias("line"))


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily rollup, store it partitioned by run and month, return the stored rows."""
    wh = warehouse.open_warehouse(spark)
    store.save_partitioned(rollups.with_month(rollups.daily_rollup(_ev(spark, folder))), wh.daily,
                           rollups.ROLLUP_PARTITIONS)
    return wh.table(wh.daily).select(*DAILY_COLUMNS)


def iap_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the purchase rollup, store it partitioned by run and month, return the stored rows."""
    wh = warehouse.open_warehouse(spark)
    store.save_partitioned(rollups.with_month(rollups.iap_rollup(_ev(spark, folder))), wh.iap,
                           rollups.ROLLUP_PARTITIONS)
    return wh.table(wh.iap).select(*IAP_COLUMNS)


def retention_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Store one HLL sketch per group and age threshold; return their estimates."""
    wh = warehouse.open_warehouse(spark)
    state = rollups.with_month(rollups.retention_sketch_state(_ev(spark, folder)), "cohort_date", "cohort_month")
    store.save_partitioned(state, wh.sketches, rollups.SKETCH_PARTITIONS)
    return warehouse.rollup_estimates(wh)


# ---------------------------------------------------------------- clean logs, slicers and player behaviour

def clean_event_log(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_event_log(_ev(spark, folder))


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.delivery_report(read_table(spark, folder, "event_lines"))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    return cube.dashboard_cube(_ev(spark, folder))


def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_scores(_ev(spark, folder), CHURN_DAY)


def hero_balance(spark: SparkSession, folder: str) -> DataFrame:
    return heroes.hero_balance(clean_event_log(spark, folder))


def session_gaps_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.session_gaps_by_source(_ev(spark, folder))


def experiment_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return readouts.experiment_scorecard(_ev(spark, folder), read_param(spark, folder, "ab_test_variants"))


def scenario_report(spark: SparkSession, folder: str) -> DataFrame:
    return readouts.scenario_report(_ev(spark, folder), read_param(spark, folder, "acquisition_costs"))
