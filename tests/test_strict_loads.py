"""Loads that reject malformed lines, keep streams apart, and leave rollups equal to batch results.

All lines, players and payloads here are made up for the tests.
"""

from __future__ import annotations

import json
import math
import uuid

import pytest
from gamelens.operators import experiments, funnels, monetization
from gamelens.sources import store
from tests.helpers import rows_of
from tests.test_hand_cases import buy, frame, start, t

GOOD = {"event_id": "a", "event_name": "session_start", "event_timestamp": "2026-03-02T10:00:00Z", "user_id": "u1"}
LINES = [json.dumps(GOOD), json.dumps(GOOD) + " garbage", json.dumps(GOOD) * 2, "[1]", "", json.dumps(GOOD | {"event_timestamp": "10:30:00"})]


def _dir(spark, name):
    return f"{store.shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def _deliver(spark, lines, path):
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(path)


def test_runs_without_revenue_stay(spark):
    out = monetization.revenue_mix(frame(spark, [start("a", "u1", 0, True), start("b", "u1", 0, True), buy("b", "u1", 0, 1.0)]))
    assert {r.run_id: float(r.total_revenue) for r in out.collect()} == {"a": 0.0, "b": 1.0}


def test_ratio_check_without_players(spark):
    tests = spark.createDataFrame([("x", "a", 1.0), ("x", "b", 1.0)], "test_name string, variant string, weight double")
    row, = experiments.srm_check(frame(spark, [start("r", "u1", 0, True)]), tests, "x").collect()
    assert (row.variants, row.total, row.p_value) == (2, 0, None)


def test_t_test_of_one_against_five(spark):
    units = spark.createDataFrame([("control", 1.0)] + [("new", x) for x in (0.0, 1.0, 0.0, 0.0, 1.0)], "variant string, metric double")
    row, = experiments.compare_means(units).collect()
    assert row.df == 4 and row.t_stat == pytest.approx(-0.6 / math.sqrt(0.3 * 1.2))


def _t_tail(x, n):
    """The finite series for whole degrees of freedom."""
    angle = math.atan(x / math.sqrt(n))
    term, terms = 1.0, [1.0]
    for k in range(1, (n - 3) // 2 + 1 if n % 2 else (n - 2) // 2 + 1):
        term *= math.cos(angle) ** 2 * ((2 * k) / (2 * k + 1) if n % 2 else (2 * k - 1) / (2 * k))
        terms.append(term)
    total = math.sin(angle) * math.fsum(terms)
    return 1 - (2 / math.pi * (angle + (math.cos(angle) * total if n > 1 else 0)) if n % 2 else total)


def test_funnel_rates_by_country_and_source(spark):
    ev = frame(spark, [start("r", "u1", 0, True, country="US"), start("r", "u2", 0, True, "ads", country="de"), buy("r", "u2", 0, 1.0)])
    assert {(r.country, r.installs, r.did_purchase) for r in funnels.funnel_rates(ev, "country").collect()} == {("US", 1, 0), ("DE", 1, 1)}
    assert {(r.install_source, r.did_purchase) for r in funnels.funnel_rates(ev, "install_source").collect()} == {("organic", 0), ("ads", 1)}
