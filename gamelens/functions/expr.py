"""Column expressions shared by the operators.

Everything here returns a ``Column`` so it stays inside whole-stage codegen;
nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MICROS_PER_DAY = 86_400_000_000

# A player is a run-scoped user: user ids restart in every run.
PLAYER = ["run_id", "user_id"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- rounding

def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, as a double.

    Decimal inputs round exactly; doubles go through their shortest decimal
    text first, so 1.005 rounds to 1.01.
    """
    return F.round(value, places).cast("double")


def ratio(num: Column | str, den: Column | str, places: int | None = None,
          scale: int = 1) -> Column:
    """``num * scale / den`` computed in decimal, NULL when ``den`` is 0 or NULL.

    Counts and money divide exactly, so the half-up rounding that follows is
    not disturbed by binary floating point.
    """
    n = col(num)
    d = col(den)
    # decimal(26,6) / decimal(20,4) keeps 14 fractional digits in the quotient.
    n_dec = (n.cast("decimal(26,6)") * F.lit(scale)).cast("decimal(26,6)")
    q = F.try_divide(n_dec, d.cast("decimal(20,4)"))
    if places is None:
        return q.cast("double")
    return F.round(q, places).cast("double")


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """Percentage of ``num`` in ``den`` (x100), rounded half up."""
    return ratio(num, den, places, scale=100)


# ---------------------------------------------------------------- time

def utc_date(ts: Column | str = "event_timestamp") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_key(d: Column) -> Column:
    """yyyyMM of a date as an integer (partition key of stored tables)."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def parse_date(c: Column | str) -> Column:
    """A ``YYYY-MM-DD`` prefix as a date; anything else gives NULL."""
    c = col(c)
    text = c.cast("string")
    head = F.substring(text, 1, 10)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def cohort_date(df: DataFrame) -> Column:
    """The cohort (install) date column as a date, for flat or canonical rows."""
    if isinstance(df.schema["cohort_date"].dataType, T.DateType):
        return F.col("cohort_date")
    return parse_date("cohort_date")


# ---------------------------------------------------------------- device

def norm_platform(c: Column | str = "platform") -> Column:
    """Platform folded to trimmed lower case ('iOS ', 'IOS' -> 'ios'); '' becomes NULL."""
    v = F.lower(F.trim(col(c)))
    return F.when(v != "", v)


def norm_country(c: Column | str = "country") -> Column:
    """Country folded to trimmed upper case; '' becomes NULL."""
    v = F.upper(F.trim(col(c)))
    return F.when(v != "", v)


# ---------------------------------------------------------------- payload

def prop(key: str, c: Column | str = "event_properties") -> Column:
    """Raw text of a top-level payload key (NULL when absent or JSON null)."""
    return F.get_json_object(col(c), f"$.{key}")


_CASTS = {
    "string": None,
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "boolean": "boolean",
    "money": "decimal(18,2)",
}

_DEFAULTS = {
    "string": lambda: F.lit(""),
    "int": lambda: F.lit(0),
    "bigint": lambda: F.lit(0).cast("bigint"),
    "double": lambda: F.lit(0.0),
    "boolean": lambda: F.lit(False),
    "money": lambda: F.lit(0).cast(MONEY),
}


def typed(raw: Column, kind: str, default: bool = True) -> Column:
    """Cast payload text to ``kind``; unreadable values give the typed default."""
    target = _CASTS[kind]
    v = raw if target is None else raw.try_cast(target)
    return F.coalesce(v, _DEFAULTS[kind]()) if default else v


def props(fields: dict[str, str], c: Column | str = "event_properties",
          default: bool = True) -> dict[str, Column]:
    """Several payload keys parsed with one JSON pass.

    ``fields`` maps key -> kind (string, int, bigint, double, boolean, money).
    The JSON is parsed once with a schema of only these keys, all as text,
    then each value is cast; Catalyst prunes the struct to the keys used.
    """
    schema = T.StructType([T.StructField(k, T.StringType()) for k in fields])
    parsed = F.from_json(col(c), schema)
    return {k: typed(parsed.getField(k), kind, default) for k, kind in fields.items()}


def is_json_object(c: Column) -> Column:
    """Whether text is exactly one JSON object, with nothing but white space around it."""
    one = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(c).isNotNull() & one, F.lit(False))


def price(c: Column | str = "event_properties") -> Column:
    """Payload ``price_usd`` as exact money, 0 when missing."""
    return typed(prop("price_usd", c), "money")


def is_first_session(c: Column | str = "event_properties") -> Column:
    return typed(prop("is_first_session", c), "boolean")


def install_source(c: Column | str = "event_properties") -> Column:
    return typed(prop("install_source", c), "string")


# ---------------------------------------------------------------- experiments

def ab_map(df: DataFrame) -> Column:
    """The experiment map test -> variant, from JSON text or a stored map.

    NULL or invalid JSON (or a non-object) gives NULL.
    """
    if isinstance(df.schema["ab_tests"].dataType, T.MapType):
        return F.col("ab_tests")
    return F.from_json(F.col("ab_tests"), T.MapType(T.StringType(), T.StringType()))


def variant(df: DataFrame, test: str) -> Column:
    """The row's variant of ``test``; NULL when missing, null or ''."""
    if isinstance(df.schema["ab_tests"].dataType, T.MapType):
        v = F.try_element_at(F.col("ab_tests"), F.lit(test))
    else:
        v = F.get_json_object(F.col("ab_tests"), f"$.{test}")
    return F.when(v != "", v)


# ---------------------------------------------------------------- ordering

def event_order() -> Column:
    """Deterministic event order: time, then event id (time ties are common)."""
    return F.struct(F.col("event_timestamp"), F.col("event_id"))


def named(name: str) -> Column:
    """Exact event-name match (case and spaces matter)."""
    return F.col("event_name") == F.lit(name)


def named_in(names) -> Column:
    return F.col("event_name").isin(list(names))
