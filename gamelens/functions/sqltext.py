"""Fragments for the reference SQL kept beside the operators.

Each report that SQL can state also carries an independent DuckDB query over
the same tables (registered as views under their table names).  Tests run
both and compare.  These fragments keep those queries readable: UTC dates,
payload fields with defaults, experiment variants and exact half-up
rounding done in integers (DuckDB divides decimals in floating point).
"""

from __future__ import annotations

# UTC calendar date of the event time, whatever the DuckDB session time zone.
EVENT_DATE = "CAST(timezone('UTC', event_timestamp) AS DATE)"
PLAYER_KEY = "(run_id || '|' || user_id)"
PRICE = "COALESCE(TRY_CAST(json_extract_string(event_properties, '$.price_usd') AS DECIMAL(18,2)), 0)"
FIRST_SESSION = "COALESCE(TRY_CAST(json_extract_string(event_properties, '$.is_first_session') AS BOOLEAN), false)"
SOURCE = "COALESCE(json_extract_string(event_properties, '$.install_source'), '')"
PLATFORM = "NULLIF(lower(trim(platform)), '')"
COUNTRY = "NULLIF(upper(trim(country)), '')"
COHORT = "TRY_CAST(cohort_date AS DATE)"


def prop(key: str, sql_type: str = "VARCHAR", default: str | None = None) -> str:
    """A payload key cast to ``sql_type`` (NULL when unreadable unless ``default``)."""
    raw = f"json_extract_string(event_properties, '$.{key}')"
    v = raw if sql_type == "VARCHAR" else f"TRY_CAST({raw} AS {sql_type})"
    return v if default is None else f"COALESCE({v}, {default})"


def variant(test: str) -> str:
    return f"NULLIF(json_extract_string(ab_tests, '$.{test}'), '')"


def half_up(num: str, den: str, places: int, scale: int = 1) -> str:
    """``num * scale / den`` rounded half up, for non-negative integers; NULL when den is 0."""
    k = 2 * scale * 10 ** places
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
            f"ELSE CAST(((({num})::HUGEINT * {k}) + ({den})::HUGEINT) // (2 * ({den})::HUGEINT) AS DOUBLE)"
            f" / {10 ** places} END)")


def cents(money: str) -> str:
    """Exact money as integer cents."""
    return f"CAST(round(({money}) * 100) AS HUGEINT)"
