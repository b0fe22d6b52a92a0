"""Laws the reports must keep on any log: monotone retention and LTV, revenue
totals that agree across reports, and results independent of partitioning."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gamelens.operators import funnels, monetization, retention, runs, traffic
from gamelens.sources.tables import read_game_events


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ev(spark, data_root, request):
    return read_game_events(spark, f"{data_root}/{request.param}")


def test_rolling_retention_never_rises(ev):
    for r in retention.cohort_retention(ev, days=(1, 7, 14, 30), min_size=0).collect():
        assert r["d0_users"] >= r["d1_users"] >= r["d7_users"] >= r["d14_users"] >= r["d30_users"]


def test_ltv_never_falls_with_age(ev):
    rows = sorted(monetization.cohort_ltv(ev).collect(), key=lambda r: (r["cohort_date"], r["days_since_install"]))
    for a, b in zip(rows, rows[1:]):
        if a["cohort_date"] == b["cohort_date"]:
            assert b["ltv"] >= a["ltv"] and b["cumulative_revenue"] >= a["cumulative_revenue"]


def test_revenue_totals_agree(ev):
    daily = sum((r["revenue"] for r in monetization.daily_revenue(ev).collect()), Decimal(0))
    products = sum((r["revenue"] for r in monetization.product_revenue(ev).collect()), Decimal(0))
    per_run = sum((r["revenue"] for r in runs.run_kpis(ev).collect()), Decimal(0))
    segments = sum((r["revenue"] for r in monetization.payer_segments(ev).collect()), Decimal(0))
    assert daily == products == per_run == segments


def test_installs_agree(ev):
    by_source = sum(r["installs"] for r in traffic.source_quality(ev).collect())
    funnel = [r for r in funnels.conversion_funnel(ev).collect() if r["step_order"] == 1][0]["users"]
    assert by_source == funnel


def test_repeat_purchase_never_rises(ev):
    rows = sorted(monetization.repeat_purchase(ev).collect(), key=lambda r: r["purchase_number"])
    assert all(a["players"] >= b["players"] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("n", [1, 5, 13])
def test_partitioning_does_not_change_results(ev, n):
    shuffled = ev.repartition(n, F.col("event_id"))
    for op in (monetization.whale_concentration, traffic.source_quality, runs.run_kpis):
        assert sorted(map(str, op(ev).collect())) == sorted(map(str, op(shuffled).collect()))
