"""Forecasts with known answers, and the readouts, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import statistics
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gamelens.operators.forecast import Outlook, forecast_totals
from gamelens.plans import jobs
from gamelens.sources.tables import read_game_events, read_table


def share(age):
    return 1.0 if age <= 0 else min(1.0, 0.4 * age ** -0.5)


@pytest.fixture
def outlook():
    """Two cohorts, 20 and 60 days old, whose players return by 40 * t ** -0.5 percent, and spend 0.5 a day."""
    rows = [(0, k, n, v) for k in ("players", "installs") for n, v in ((20, 1000.0), (60, 3000.0))]
    rows += [(0, "active", t, share(t) * (4000 if t <= 20 else 3000)) for t in range(1, 31)]
    rows += [(0, "revenue", 0, 500.0), (0, "days", 0, 1000.0), (0, "revenue_40", 20, 700.0), (0, "revenue_40", 60, 9000.0)]
    return Outlook(pd.DataFrame(rows, columns=["part", "kind", "n", "value"]), 30)


def test_outlook_finds_the_curve_and_values(outlook):
    assert outlook.a == pytest.approx(40, rel=1e-4) and outlook.b == pytest.approx(0.5, rel=1e-4) and outlook.arpdau == 0.5
    young = 0.7 + 0.5 * sum(share(t) for t in range(21, 41))
    assert outlook.value_per_player(np.array([20, 60]), 40).tolist() == pytest.approx([young, 3.0], rel=1e-4)


def test_outlook_projects_active_players(outlook):
    planned = [100, 0, 50]
    old, new = outlook.active_players(np.array(planned, float), 5)
    for k in range(1, 6):
        assert old[k - 1] == pytest.approx(1000 * share(20 + k) + 3000 * share(60 + k), rel=1e-4)
        assert new[k - 1] == pytest.approx(sum(n * share(k - day) for day, n in enumerate(planned, 1) if day <= k), rel=1e-4)


@pytest.mark.parametrize("groups", [1, 7])
def test_totals_equal_plain_sums(spark, odd, groups):
    ev, end = read_game_events(spark, odd), dt.date(2026, 5, 30)
    ages, expected = defaultdict(lambda: [False, False, 0.0]), defaultdict(float)
    for r in ev.filter("event_name in ('session_start', 'iap_purchase') and days_since_install is not null and cohort_date is not null").collect():
        payload = json.loads(r.event_properties or "{}")
        own = ages[r.run_id, r.user_id, dt.date.fromisoformat(r.cohort_date[:10]), r.days_since_install]
        own[0] |= r.event_name == "session_start"
        own[1] |= r.event_name == "session_start" and payload.get("is_first_session") is True
        own[2] += float(payload.get("price_usd") or 0) if r.event_name == "iap_purchase" else 0
    for kind, i in (("players", 0), ("installs", 1)):
        for _, _, cohort in {k[:3] for k, v in ages.items() if v[i]}:
            expected[kind, (end - cohort).days] += 1
    for (_, _, cohort, age), (active, _, revenue) in ages.items():
        seen = (end - cohort).days
        expected["active", age] += active and 1 <= age <= min(30, seen)
        expected["days", 0] += active
        expected["revenue", 0] += revenue
        expected["revenue_9", seen] += revenue if age <= 9 else 0
    got = forecast_totals(ev, end, 30, (9,), groups).groupBy("kind", "n").agg(F.sum("value")).collect()
    assert {(k, n): round(v, 2) for k, n, v in got} == {k: round(v, 2) for k, v in expected.items() if v}


def test_range_surrounds_the_forecast(spark, sf01):
    total = jobs.revenue_forecast(spark, sf01).agg(F.sum("total_revenue")).first()[0]
    r = jobs.revenue_range(spark, sf01).first()
    assert r.point_revenue == pytest.approx(total, abs=0.5) and r.low_revenue < r.median_revenue < r.high_revenue
    assert r.low_revenue < r.point_revenue < r.high_revenue and jobs.revenue_range(spark, sf01).first() == r


def test_scorecard_equals_plain_python(spark, sf01):
    rows = read_game_events(spark, sf01).filter("days_since_install is not null").collect()
    units, own = {}, defaultdict(list)
    for r in rows:
        own[r.run_id, r.user_id].append(r)
        for test, variant in (json.loads(r.ab_tests or "{}") if r.event_name == "session_start" else {}).items():
            key = test, r.run_id, r.user_id
            units[key] = min(units.get(key, (math.inf,)), (r.days_since_install, r.event_timestamp, r.event_id, variant))
    values = defaultdict(list)
    for (test, *player), (entry, _, _, variant) in units.items():
        mine = [r for r in own[tuple(player)] if r.days_since_install >= entry]
        last = max(r.days_since_install for r in mine if r.event_name == "session_start")
        prices = [float(json.loads(r.event_properties)["price_usd"]) for r in mine if r.event_name == "iap_purchase"]
        for metric, v in (("return_1", last >= entry + 1), ("return_7", last >= entry + 7), ("paid", bool(prices)), ("revenue", sum(prices)),
                          ("ad_views", sum(r.event_name == "ad_completed" for r in mine))):
            values[test, metric, variant].append(float(v))
    got = {(r.test_name, r.metric, r.variant): r for r in jobs.experiment_scorecard(spark, sf01).collect()}
    assert set(got) == {k for k in values if k[2] != "control"}
    weights = {(r.test_name, r.variant): r.weight for r in read_table(spark, sf01, "ab_test_variants").collect()}
    for (test, metric, variant), r in got.items():
        a, b = values[test, metric, "control"], values[test, metric, variant]
        se = (statistics.pvariance(a) / len(a) + statistics.pvariance(b) / len(b)) ** 0.5
        diff = statistics.fmean(b) - statistics.fmean(a)
        assert (r.n_control, r.n_treatment) == (len(a), len(b))
        assert (r.diff, r.ci_low, r.ci_high) == pytest.approx((diff, diff - 1.96 * se, diff + 1.96 * se), abs=1e-9)
        arms = {v: len(values.get((test, metric, v), ())) for t, v in weights if t == test}
        if len(arms) == 2:
            whole = sum(w for (t, _), w in weights.items() if t == test)
            expected = {v: sum(arms.values()) * weights[test, v] / whole for v in arms}
            chi = sum((arms[v] - expected[v]) ** 2 / expected[v] for v in arms)
            assert r.split_p == pytest.approx(math.erfc((chi / 2) ** 0.5), abs=1e-6)


def test_scenarios_equal_plain_python(spark, odd):
    kpis = {r.run_id: r for r in jobs.run_kpis(spark, odd).collect()}
    rows = {(r.run_id, r.metric): r for r in jobs.scenario_report(spark, odd).collect()}
    assert len(rows) == 9 * len(kpis)
    cost = {r.install_source: r.cac_usd for r in read_table(spark, odd, "acquisition_costs").collect()}
    sources = defaultdict(list)
    starts = read_game_events(spark, odd).filter("event_name = 'session_start'").orderBy("event_timestamp", "event_id").collect()
    seen, last = set(), defaultdict(int)
    for r in starts:
        payload = json.loads(r.event_properties or "{}")
        last[r.run_id, r.user_id] = max(last[r.run_id, r.user_id], r.days_since_install or 0)
        if payload.get("is_first_session") and (r.run_id, r.user_id) not in seen:
            seen.add((r.run_id, r.user_id))
            sources[r.run_id].append(payload.get("install_source"))
    for run in kpis:
        value = lambda m: rows[run, m].value
        known = [cost[s] for s in sources[run] if s in cost]
        assert value("installs") == len(sources[run]) and value("cac") == pytest.approx(statistics.fmean(known))
        assert value("d7_retention") == pytest.approx(100 * sum(last[p] >= 7 for p in seen if p[0] == run) / len(sources[run]))
        assert value("ltv") == pytest.approx(value("revenue") / value("installs")) and value("roi") == pytest.approx(value("ltv") / value("cac"))
        for metric in ("ltv", "installs", "d1_retention"):
            r, base = rows[run, metric], rows["baseline", metric].value
            assert r.baseline_value == base
            assert r.change_pct == (pytest.approx(100 * (r.value - base) / base) if base else None)
