"""Small hand-built logs with known answers, including awkward rows.

All players, ids and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from gamelens.operators import base, engagement, experiments, funnels, monetization, retention, runs, traffic
from gamelens.operators.forecast import fit_power_law
from gamelens.sources.schema import FLAT_SCHEMA
from gamelens.sources.tables import read_game_events
from tests.helpers import rows_of

UTC = dt.timezone.utc
DEFAULT_AB = {"onboarding_length": "control"}


def ev_row(run, user, name, ts, props=None, age=0, cohort="2026-03-02", ab=DEFAULT_AB, session="s_1",
           event_id=None, platform="ios", country="US", level=1, vip=0, chapter=1):
    return (run, event_id or f"evt_{user}_{name}_{ts.isoformat()}", name, ts, user, session, f"d_{user}", platform,
            "iOS 17", "1.0.0", "iPhone", country, "en", level, vip, 0.0, age, cohort, chapter,
            None if ab is None else json.dumps(ab), None if props is None else json.dumps(props))


def frame(spark, rows):
    return spark.createDataFrame(rows, FLAT_SCHEMA)


def t(day, hour=10, minute=0):
    return dt.datetime(2026, 3, 2, hour, minute, tzinfo=UTC) + dt.timedelta(days=day)


def start(run, user, day, first=False, source="organic", ab=DEFAULT_AB, cohort="2026-03-02", **kw):
    return ev_row(run, user, "session_start", t(day), {"is_first_session": first, "install_source": source,
                                                       "session_number": 1}, age=day, ab=ab, cohort=cohort, **kw)


def buy(run, user, day, price, product="gems_tier1", ab=DEFAULT_AB, cohort="2026-03-02", **kw):
    return ev_row(run, user, "iap_purchase", t(day, 11), {"price_usd": price, "product_id": product},
                  age=day, ab=ab, cohort=cohort, **kw)


def test_player_is_run_scoped(spark):
    rows = [start("a", "u_000001", 0, True), start("b", "u_000001", 0, True)]
    out = base.user_dimension(frame(spark, rows))
    assert out.count() == 2


def test_rolling_and_exact_retention(spark):
    ages = {"u1": [0], "u2": [0, 1], "u3": [0, 8], "u4": [0, 7, 30]}
    rows = [start("r", u, a, first=(a == 0)) for u, aa in ages.items() for a in aa]
    ev = frame(spark, rows)
    rolling = retention.cohort_retention(ev, days=(1, 7, 30), min_size=0).collect()[0]
    assert (rolling["d1_retention"], rolling["d7_retention"], rolling["d30_retention"]) == (75.0, 50.0, 25.0)
    exact = retention.cohort_retention(ev, days=(1, 7, 30), min_size=0, mode="exact").collect()[0]
    assert (exact["d1_retention"], exact["d7_retention"], exact["d30_retention"]) == (25.0, 25.0, 25.0)
    # Repeated rows change nothing.
    again = retention.cohort_retention(frame(spark, rows + rows), days=(1, 7, 30), min_size=0).collect()[0]
    assert again == rolling


def test_unordered_funnel(spark):
    rows = [start("r", "u1", 0, True), start("r", "u2", 0, True), buy("r", "u1", 0, 0.99), buy("r", "u2", 0, 0.99),
            ev_row("r", "u1", "gacha_summon", t(0, 12), {"hero_rarity": "rare"})]
    out = {r["step"]: r["users"] for r in funnels.conversion_funnel(frame(spark, rows)).collect()}
    assert out == {"Install": 2, "Tutorial Complete": 0, "First Gacha": 1, "First Purchase": 2}


def test_variant_without_purchases(spark):
    rows = [start("r", "u1", 0, True, ab={"onboarding_length": "short"}),
            start("r", "u2", 0, True, ab={"onboarding_length": "control"}),
            buy("r", "u2", 0, 4.99, ab={"onboarding_length": "control"})]
    out = {r["variant"]: r for r in experiments.ab_monetization(frame(spark, rows), "onboarding_length").collect()}
    assert float(out["short"]["revenue"]) == 0.0 and out["short"]["arpu"] == 0.0 and out["short"]["arppu"] is None


def test_install_denominator_ltv(spark):
    rows = [start("r", f"u{i}", 0, True) for i in range(4)]
    rows += [buy("r", "u0", 0, 0.99), buy("r", "u1", 2, 4.99)]
    out = {r["days_since_install"]: r["ltv"] for r in monetization.cohort_ltv(frame(spark, rows)).collect()}
    assert out == {0: 0.2475, 2: 1.495}


def test_whale_top_share(spark):
    rows = [buy("r", "a", 0, 70.0), buy("r", "b", 0, 20.0), buy("r", "c", 0, 10.0)]
    top1 = [r for r in monetization.whale_concentration(frame(spark, rows)).collect() if r["top_pct"] == 1][0]
    assert top1["payers_in_top"] == 1 and top1["share_pct"] == 70.0


def test_hash_assignment_vectors(spark):
    players = spark.createDataFrame([("r", f"u_{i:06d}", 0) for i in range(1, 7)], "run_id string, user_id string, max_age int")
    tests = spark.createDataFrame(
        [("onboarding_length", True, None, 1, "control", 0.33), ("onboarding_length", True, None, 2, "short", 0.33),
         ("onboarding_length", True, None, 3, "extended", 0.34), ("late", True, 30, 1, "x", 1.0),
         ("off", False, None, 1, "y", 1.0)],
        "test_name string, enabled boolean, min_days_since_install int, variant_order int, variant string, weight double")
    out = experiments.assign_variants(players, tests, seed=42).orderBy("user_id").collect()
    assert [r["bucket"] for r in out] == [9916, 2146, 796, 2872, 5144, 8341]
    assert [r["variant"] for r in out] == ["extended", "control", "control", "control", "short", "extended"]


def test_last_snapshot_day(spark):
    def snap(user, day, vip):
        return ev_row("r", user, "player_state_snapshot", t(day, 1), {}, vip=vip, session="")
    rows = [snap("u1", 5, 2), snap("u2", 5, 3), start("r", "u1", 6)]
    out = monetization.vip_distribution_latest(frame(spark, rows)).collect()
    assert sorted((r["vip_level"], r["users"]) for r in out) == [(2, 1), (3, 1)]


def test_srm_example(spark):
    rows = []
    for variant, n in (("control", 16650), ("short", 16700), ("extended", 16650)):
        rows += [start("r", f"{variant}{i}", 0, True, ab={"onboarding_length": variant}) for i in range(n)]
    tests = spark.createDataFrame([("onboarding_length", v, 1.0) for v in ("control", "short", "extended")],
                                  "test_name string, variant string, weight double")
    out = experiments.srm_check(frame(spark, rows), tests, "onboarding_length").collect()[0]
    assert abs(out["chi_square"] - 0.1) < 1e-9 and abs(out["p_value"] - 0.9512) < 1e-4 and out["passed"]


def test_ttest_example(spark):
    rows = []
    for variant, metric in (("control", [0, 0, 1, 1]), ("short", [0, 1, 1, 1])):
        for i, m in enumerate(metric):
            user = f"{variant}{i}"
            rows.append(start("r", user, 0, True, ab={"onboarding_length": variant}))
            if m:
                rows.append(start("r", user, 7, ab={"onboarding_length": variant}))
    out = experiments.ab_ttest(frame(spark, rows), "onboarding_length").collect()[0]
    assert abs(out["diff"] - 0.25) < 1e-12
    assert abs((out["ci_high"] - out["diff"]) - 0.6482) < 1e-4
    assert abs(out["t_stat"] - 0.6547) < 1e-4 and out["df"] == 6


def test_source_attribution(spark):
    rows = [start("r", "u1", 0, True, source="organic"), buy("r", "u1", 1, 4.99)]
    out = traffic.source_quality(frame(spark, rows)).collect()
    assert [(r["source"], float(r["revenue"])) for r in out] == [("organic", 4.99)]


def test_cohort_d1_and_returning(spark):
    rows = [start("r", f"i{i}", 0, True, source="ads") for i in range(20)]
    rows += [start("r", f"i{i}", 1, source="ads") for i in range(5)]
    rows += [ev_row("r", f"o{i}", "session_start", t(0, 15), {"install_source": "ads", "is_first_session": False},
                    age=3) for i in range(30)]
    out = traffic.daily_traffic_quality(frame(spark, rows), min_installs=10).collect()[0]
    assert out["installs"] == 20 and out["d1_retention"] == 25.0 and out["returning_per_install_pct"] == 150.0


def test_power_law_fit_recovers_curve():
    import numpy as np
    days = np.arange(1, 31)
    a, b, sse = fit_power_law(days, 40.0 * days ** -0.5)
    assert abs(a - 40) < 1e-3 and abs(b - 0.5) < 1e-5 and sse < 1e-8


def test_anomaly_threshold(spark):
    rows = []
    for cohort, n in (("2026-03-02", 500), ("2026-03-03", 501)):
        rows += [start("r", f"{cohort}-{i}", 0, True, cohort=cohort) for i in range(n)]
    out = {str(r["cohort_date"]): r["status"] for r in retention.retention_anomalies(frame(spark, rows)).collect()}
    assert out == {"2026-03-02": "OK", "2026-03-03": "ANOMALY"}


@pytest.mark.parametrize("n", [1, 3])
def test_results_do_not_depend_on_partitioning(spark, sf01, n):
    from gamelens.sources.tables import read_game_events
    ev = read_game_events(spark, sf01)
    a = sorted(monetization.daily_revenue(ev).collect())
    b = sorted(monetization.daily_revenue(ev.repartition(n * 7, "event_id")).collect())
    assert a == b


def test_chi_square_with_an_empty_cell(spark):
    # Made-up units: variant 'a' has no unpaid players, so one cell is empty.
    counts = {("a", True): 12, ("b", True): 5, ("b", False): 9, ("c", True): 4, ("c", False): 14}
    rows = [(f"{v}{i}", v, o) for (v, o), n in counts.items() for i in range(n)]
    units = spark.createDataFrame(rows, "user_id string, variant string, paid boolean")
    got = experiments.chi_square_independence(units, "paid").collect()[0]
    n = sum(counts.values())
    row = {v: sum(c for (vv, _), c in counts.items() if vv == v) for v in "abc"}
    col = {o: sum(c for (_, oo), c in counts.items() if oo == o) for o in (True, False)}
    chi = sum((counts.get((v, o), 0) - row[v] * col[o] / n) ** 2 / (row[v] * col[o] / n) for v in "abc"
              for o in (True, False))
    assert abs(got["chi_square"] - chi) < 1e-9 and got["df"] == 2 and got["n"] == n


def test_active_users_with_other_windows(spark):
    rows = [start("a", "u1", d) for d in (0, 1, 5)] + [start("a", "u2", d) for d in (1, 2)]
    out = engagement.active_users(frame(spark, rows), {"two": 2, "four": 4}).orderBy("event_date").collect()
    assert [(r.dau, r.two, r.four, r.stickiness) for r in out] == [(1, 1, 1, 1.0), (2, 2, 2, 1.0), (1, 2, 2, 0.5), (1, 1, 2, 0.5)]


def test_wide_retention_matrix(spark):
    rows = [start("a", "u1", d, d == 0) for d in (0, 1, 3)] + [start("a", "u2", 0, True), start("a", "u2", 9)]
    out = retention.retention_matrix(frame(spark, rows), 3, wide=True)
    assert out.columns == ["cohort_date", "d0", "d1", "d2", "d3"] and tuple(out.first())[1:] == (2, 1, 0, 1)


def test_funnel_steps_as_conditions(spark):
    rows = [start("a", "u1", 0, True), start("a", "u2", 0, True), buy("a", "u1", 0, 3.0), buy("a", "u2", 1, 30.0)]
    large = (F.col("event_name") == "iap_purchase") & (F.get_json_object("event_properties", "$.price_usd").cast("double") > 10)
    steps = (("Install", "install"), ("Purchase", "iap_purchase"), ("Large purchase", large))
    assert [tuple(r) for r in funnels.conversion_funnel(frame(spark, rows), steps).orderBy("step_order").collect()] == [
        ("Install", 1, 2), ("Purchase", 2, 2), ("Large purchase", 3, 1)]


def test_summary_of_chosen_tests(spark, sf01):
    ev = read_game_events(spark, sf01)
    every = rows_of(experiments.ab_summary(ev))
    name = every[0][0]
    chosen = rows_of(experiments.ab_summary(ev, tests=(name,)))
    assert chosen == [r for r in every if r[0] == name] and len(chosen) < len(every)


def test_typed_payload_values(spark):
    out = base.typed_events(frame(spark, [buy("a", "u1", 2, 4.99, "gems_tier2"), start("a", "u1", 0, True)]), "iap_purchase").collect()
    assert [(r.price_usd, r.product_id, r.gems_received, r.items_received) for r in out] == [(4.99, "gems_tier2", None, None)]


def test_equal_rows_of_two_runs_cancel(spark):
    rows = [start("a", "u1", 0)] * 3 + [start("b", "u1", 0)] + [buy("b", "u2", 1, 2.0)] * 2
    out = runs.diff_runs(frame(spark, rows), "a", "b").collect()
    assert sorted((r.side, r.event_name) for r in out) == [("a_only", "session_start")] * 2 + [("b_only", "iap_purchase")] * 2
    assert not runs.diff_runs(frame(spark, rows), "a", "a").collect()
