"""Cleaning the log, delivery reports and churn scores, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from gamelens.operators.churn import churn_scores
from gamelens.sources.schema import FLAT_SCHEMA
from gamelens.sources.tables import read_game_events

JSON_COLUMNS = ("ab_tests", "event_properties")


def value_of(text):
    """A JSON text as a value that compares like it; other text as it is."""
    try:
        return "json", json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return "text", text


def contents(row):
    return tuple(value_of(v) if c in JSON_COLUMNS else v for c, v in row.asDict().items() if c in FLAT_SCHEMA.names)


def test_churn_scores_rank_players_and_ignore_later_rows(spark, data_root):
    ev, day = read_game_events(spark, f"{data_root}/sf0.1"), dt.date(2026, 5, 23)
    rows = churn_scores(ev, day).collect()
    active = defaultdict(set)
    starts = ev.filter("event_name = 'session_start'").select("run_id", "user_id", F.to_date("event_timestamp").alias("day")).distinct()
    for r in starts.collect():
        active[r.run_id, r.user_id].add((r.day - day).days)
    expected = {p: not any(0 < d <= 7 for d in days) for p, days in active.items() if any(-14 < d <= 0 for d in days)}
    assert {(r.run_id, r.user_id): r.churned for r in rows} == expected and len(rows) == len(expected) >= 500
    gone, back = ([r.churn_probability for r in rows if r.churned == c] for c in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in gone for b in back) >= 0.85 * len(gone) * len(back)
    rate = len(gone) / len(rows)
    assert sum((r.churn_probability - r.churned) ** 2 for r in rows) < rate * (1 - rate) * len(rows)
    earlier = churn_scores(ev.filter(F.to_date("event_timestamp") <= F.lit(day)), day)
    later = {(r.run_id, r.user_id): r.churn_probability for r in earlier.collect()}
    assert all(abs(later[r.run_id, r.user_id] - r.churn_probability) < 1e-9 for r in rows)


def test_churn_scores_without_history(spark):
    row = dict.fromkeys(FLAT_SCHEMA.names) | {"run_id": "r", "user_id": "u", "event_name": "session_start",
                                              "event_timestamp": dt.datetime(2026, 5, 23, 9)}
    ev = spark.createDataFrame([tuple(row.values())], FLAT_SCHEMA)
    assert [tuple(r) for r in churn_scores(ev, dt.date(2026, 5, 23)).collect()] == [("r", "u", 0.5, True)]
    assert churn_scores(ev, dt.date(2026, 5, 22)).count() == 0
