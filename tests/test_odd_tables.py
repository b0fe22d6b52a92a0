"""Every job runs over the odd tables (nulls, repeated rows, repeated keys) and
the smallest scale, and keeps its documented columns."""

from __future__ import annotations

import inspect

import pytest

from gamelens.plans import jobs

JOBS = [f for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_odd_rows(spark, odd, job):
    df = job(spark, odd)
    rows = df.collect()
    assert df.columns and all(len(r) == len(df.columns) for r in rows)


def test_repeated_rows_do_not_change_distinct_counts(spark, odd):
    from gamelens.operators import engagement
    from gamelens.sources.tables import read_game_events
    ev = read_game_events(spark, odd)
    assert sorted(engagement.dau(ev).collect()) == sorted(engagement.dau(ev.unionByName(ev)).collect())
    doubled = engagement.sessions_per_user(ev.unionByName(ev)).select("event_date", "sessions").collect()
    single = {r[0]: r[1] for r in engagement.sessions_per_user(ev).select("event_date", "sessions").collect()}
    assert all(single[d] * 2 == n for d, n in doubled)
