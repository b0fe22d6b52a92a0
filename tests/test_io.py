"""Round trips through both delivery formats and the stored-table operations."""

from __future__ import annotations

import json
import uuid

from gamelens.sources import store
from gamelens.sources.loader import reader_for
from gamelens.sources.schema import CANONICAL_COLUMNS
from gamelens.sources.tables import read_game_events
from tests.helpers import rows_of

import pytest


def _scratch(spark, name):
    return f"{store.shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def _semantic(df):
    """Rows with the payload compared as parsed JSON (spacing and key order are free)."""
    df = df.select(*CANONICAL_COLUMNS)
    i = df.columns.index("event_properties")
    out = []
    for r in rows_of(df):
        r = list(r)
        r[i] = json.dumps(json.loads(r[i]), sort_keys=True) if r[i] else r[i]
        out.append(tuple(r))
    return sorted(out, key=lambda x: tuple(str(v) for v in x))


def test_reader_by_suffix():
    assert reader_for("a/b.jsonl.gz") == "jsonl" and reader_for("x.parquet") == "parquet"
    with pytest.raises(ValueError):
        reader_for("x.csv")


def test_every_event_type_has_a_typed_view(spark, odd):
    from gamelens.operators.base import typed_events
    from gamelens.sources.schema import EVENT_NAMES, PAYLOADS, payload_schema
    ev = read_game_events(spark, odd)
    assert len(EVENT_NAMES) == 36 and set(PAYLOADS) == set(EVENT_NAMES)
    for name in EVENT_NAMES:
        df = typed_events(ev, name)
        df.collect()
        assert len(df.columns) == len(ev.columns) + len(payload_schema(name).fields)
