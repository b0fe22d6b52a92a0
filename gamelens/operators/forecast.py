"""Forecasting: power-law retention fits, LTV and revenue projections, bootstrap ranges.

Retention is modelled as ``r(t) = a * t^(-b)`` percent of a cohort active at
age ``t >= 1``.  Fits run per segment on the pooled retention curve, which
has at most ``max_day`` points per segment, so each fit is a small grouped
pandas task; everything else is Spark aggregation over the log.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions.expr import PLAYER, cohort_date, is_first_session, named, price
from gamelens.operators.base import installed_players
from gamelens.operators.retention import retention_curve

FIT_SCHEMA = "segment string, points int, a double, b double, sse double"

# The grouped fit runs in Python workers; ship this module's functions by
# value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def fit_power_law(t: np.ndarray, r: np.ndarray) -> tuple[float, float, float]:
    """Least squares fit of ``r = a * t^(-b)`` on the values (not on logs).

    For a fixed ``b`` the best ``a`` is closed-form, so the search is over
    ``b`` alone: a coarse scan, then golden-section refinement.
    """
    t = np.asarray(t, dtype=float)
    r = np.asarray(r, dtype=float)
    lt = np.log(t)

    def profile(b: float) -> tuple[float, float]:
        x = np.exp(-b * lt)
        den = float(np.dot(x, x))
        a = float(np.dot(r, x) / den) if den > 0 else 0.0
        return a, float(np.sum((r - a * x) ** 2))

    grid = np.linspace(-5.0, 15.0, 401)
    sse = [profile(b)[1] for b in grid]
    i = int(np.argmin(sse))
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    g = (math.sqrt(5.0) - 1.0) / 2.0
    c, d = hi - g * (hi - lo), lo + g * (hi - lo)
    for _ in range(200):
        if profile(c)[1] < profile(d)[1]:
            hi = d
        else:
            lo = c
        c, d = hi - g * (hi - lo), lo + g * (hi - lo)
        if hi - lo < 1e-12:
            break
    b = (lo + hi) / 2.0
    a, s = profile(b)
    return a, b, s


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    seg = pdf["segment"].iloc[0]
    if len(pdf) < 2:
        return pd.DataFrame(columns=["segment", "points", "a", "b", "sse"])
    a, b, s = fit_power_law(pdf["day_n"].to_numpy(), pdf["r"].to_numpy())
    return pd.DataFrame({"segment": [seg], "points": [len(pdf)], "a": [a], "b": [b], "sse": [s]})


def segment_curves(ev: DataFrame, max_day: int = 30, end: dt.date | str = "2026-05-30") -> DataFrame:
    """Retention curves (percent) for segment 'all' and each install source."""
    # Players' ages with a session start, before sources are joined to them.
    starts = ev.filter(named("session_start")).select(
        "event_name", *PLAYER, cohort_date(ev).alias("cohort_date"), "days_since_install").distinct()
    src = installed_players(ev).select(*PLAYER, F.coalesce("source", F.lit("")).alias("segment"))
    tagged = starts.join(src, PLAYER, "left").withColumn("segment", F.explode(F.array_compact(F.array(F.lit("all"), "segment"))))
    curve = retention_curve(tagged, max_day=max_day, end=end, by=("segment",))
    return (curve.filter((F.col("day_n") >= 1) & (F.col("cohort_players") > 0))
                 .select("segment", "day_n", (F.col("active_players") * 100.0 / F.col("cohort_players")).alias("r")))


def fit_curves(curves: DataFrame) -> DataFrame:
    """One power-law fit per segment with at least two points."""
    return curves.groupBy("segment").applyInPandas(_fit_group, FIT_SCHEMA)


def retention_forecast(ev: DataFrame, horizons=(60, 90, 180), max_day: int = 30,
                       end: dt.date | str = "2026-05-30") -> DataFrame:
    """Fitted curve per segment and its extrapolation to the ``horizons``."""
    fits = fit_curves(segment_curves(ev, max_day, end))
    return fits.select("segment", "points", "a", "b", "sse",
                       *[(F.col("a") * F.pow(F.lit(float(h)), -F.col("b"))).alias(f"r{h}") for h in horizons])


# ---------------------------------------------------------------- lifetime value and revenue
#
# These reports need few numbers: how many players each cohort has, how many
# are active at each age, and what they spent.  One pass over the log adds them
# up; the forecast itself is arithmetic on that small table.


def forecast_totals(ev: DataFrame, end: dt.date, max_day: int, horizons: tuple[int, ...] = (), groups: int = 1) -> DataFrame:
    """Sums (part, kind, n, value) over the log; ``part`` deals the players into ``groups`` by a hash.

    * ``active``: players active at age n, up to ``max_day`` and ``end``;
    * ``players``, ``installs``: players with a session, or a first session,
      whose cohort was n days old on ``end``; ``revenue_h``: what they spent up to age h;
    * ``revenue``, ``days`` (n = 0): all spending, and all ages at which players were active.

    Rows without cohort date or age are left out.
    """
    start, buy = named("session_start"), named("iap_purchase")
    rows = ev.filter(start | buy).select(
        *PLAYER, cohort_date(ev).alias("cohort"), F.col("days_since_install").alias("age"), start.alias("start"),
        (start & is_first_session()).alias("first"), F.when(buy, price()).alias("price")).filter(
        F.col("age").isNotNull() & (F.col("cohort") <= F.lit(end)))
    ages = rows.groupBy(*PLAYER, "cohort", "age").agg(
        F.bool_or("start").alias("active"), F.bool_or("first").alias("installed"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("revenue"))
    # A player has one row per age; it counts in its cohort at the first of them.
    own = Window.partitionBy(*PLAYER, "cohort")
    once = lambda flag: F.col(flag) & (F.col("age") == F.min(F.when(F.col(flag), F.col("age"))).over(own))
    ages = ages.withColumns({"player": once("active"), "install": once("installed"), "seen": F.datediff(F.lit(end), "cohort")})
    within = F.col("age").between(1, F.least(F.lit(max_day), F.col("seen")))
    zero = F.lit(0)
    items = {"active": ("age", F.col("active") & within), "players": ("seen", F.col("player")), "installs": ("seen", F.col("install")),
             "revenue": (zero, F.col("revenue")), "days": (zero, F.col("active")),
             **{f"revenue_{h}": ("seen", F.when(F.col("age") <= h, F.col("revenue"))) for h in horizons}}
    item = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), (F.col(n) if isinstance(n, str) else n).alias("n"), v.cast("double").alias("value"))
                               for k, (n, v) in items.items()])).alias("item")
    part = F.pmod(F.xxhash64(*PLAYER), F.lit(groups)).cast("int").alias("part")
    return ages.select(part, item).select("part", "item.*").filter("value <> 0").groupBy("part", "kind", "n").agg(F.sum("value").alias("value"))


class Outlook:
    """Fitted retention and revenue per active day, from the totals of players weighted by group."""

    def __init__(self, totals: pd.DataFrame, max_day: int, weights: np.ndarray | None = None):
        weights = np.ones(int(totals["part"].max()) + 1) if weights is None else weights
        value = totals["value"].to_numpy() * weights[totals["part"].to_numpy()]
        size = int(totals["n"].max()) + max_day + 2
        self.by_kind = {k: np.bincount(totals["n"].to_numpy()[i], value[i], size) for k, i in totals.groupby("kind").indices.items()}
        self.zero = np.zeros(size)
        # A cohort counts at the ages it has reached by the end.
        reached = np.cumsum(self["players"][::-1])[::-1]
        t = np.arange(1, max_day + 1)
        t = t[reached[t] > 0]
        self.a, self.b, _ = fit_power_law(t, 100 * self["active"][t] / reached[t]) if len(t) > 1 else (0.0, 0.0, 0.0)
        self.arpdau = self["revenue"][0] / self["days"][0] if self["days"][0] else 0.0

    def __getitem__(self, kind: str) -> np.ndarray:
        return self.by_kind.get(kind, self.zero)

    def share(self, age: np.ndarray, shift: float = 0.0) -> np.ndarray:
        """Expected part of a cohort that is active at an age; all are on the install day."""
        curve = self.a * np.maximum(age, 1).astype(float) ** -self.b / 100 + shift
        return np.where(age <= 0, 1.0, np.clip(curve, 0, 1))

    def value_per_player(self, seen: np.ndarray, horizon: int, shift: float = 0.0) -> np.ndarray:
        """Revenue of a player up to age ``horizon``: observed, then expected over the ages after ``seen``."""
        after = np.arange(1, horizon + 1)
        future = (self.share(after, shift) * (after > seen[:, None])).sum(1)
        return self[f"revenue_{horizon}"][seen] / self["installs"][seen] + self.arpdau * future

    def active_players(self, planned: np.ndarray, days: int) -> tuple[np.ndarray, np.ndarray]:
        """Expected active players on each of the next ``days``: of existing cohorts, and of planned ones.

        ``planned`` holds the installs planned for each day from the first on.
        """
        day, seen = np.arange(1, days + 1)[:, None], np.arange(len(self["installs"]))
        since = day - np.arange(1, len(planned) + 1)
        return self.share(seen + day) @ self["installs"], (self.share(since) * (since >= 0)) @ planned


def _report(totals: DataFrame, make: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``make`` over the totals, which are few rows however long the log is."""
    return totals.groupBy().applyInPandas(make, schema)


def ltv_forecast(ev: DataFrame, horizons=(30, 60), max_day: int = 30,
                 end: dt.date | str = "2026-05-30") -> DataFrame:
    """Per cohort: observed LTV plus ARPDAU x fitted retention over unobserved ages."""
    end = _as_date(end)

    def make(totals: pd.DataFrame) -> pd.DataFrame:
        m = Outlook(totals, max_day)
        seen = np.flatnonzero(m["installs"])
        out = pd.DataFrame({"cohort_date": [end - dt.timedelta(int(n)) for n in seen], "cohort_size": m["installs"][seen].astype(int),
                            "observed_days": seen + 1, "arpdau": round(m.arpdau, 4), "a": m.a, "b": m.b})
        return out.assign(**{f"ltv_{h}": m.value_per_player(seen, h).round(4) for h in horizons})
    return _report(forecast_totals(ev, end, max_day, tuple(horizons)), make,
                   "cohort_date date, cohort_size bigint, observed_days int, arpdau double, a double, b double, "
                   + ", ".join(f"ltv_{h} double" for h in horizons))


def ltv_sensitivity(ev: DataFrame, deltas=(-0.01, 0.01), horizon: int = 60, max_day: int = 30,
                    end: dt.date | str = "2026-05-30") -> DataFrame:
    """Pooled forecast LTV at ``horizon`` under retention shifted by each delta (fraction)."""
    def make(totals: pd.DataFrame) -> pd.DataFrame:
        m = Outlook(totals, max_day)
        seen = np.flatnonzero(m["installs"])
        if not len(seen):
            return pd.DataFrame(columns=["delta_pp", "horizon", "ltv_base", "ltv_shifted", "change", "change_per_pp"])
        pooled = lambda shift: np.average(m.value_per_player(seen, horizon, shift), weights=m["installs"][seen])
        out = pd.DataFrame({"delta_pp": [100 * d for d in deltas], "horizon": horizon, "ltv_base": pooled(0.0),
                            "ltv_shifted": [pooled(d) for d in deltas]})
        out["change"] = out["ltv_shifted"] - out["ltv_base"]
        out["change_per_pp"] = out["change"] / out["delta_pp"]
        return out.round({c: 4 for c in ("ltv_base", "ltv_shifted", "change", "change_per_pp")})
    return _report(forecast_totals(ev, _as_date(end), max_day, (horizon,)), make,
                   "delta_pp double, horizon int, ltv_base double, ltv_shifted double, change double, change_per_pp double")


def _with_plan(totals: DataFrame, plan: DataFrame, end: dt.date, days: int) -> DataFrame:
    """Add the installs planned for the ``days`` after ``end`` as kind ``planned``, n counting from 0."""
    n = F.datediff("plan_date", F.lit(end)) - 1
    planned = plan.select(F.lit(0).alias("part"), F.lit("planned").alias("kind"), n.alias("n"), F.col("planned_installs").cast("double").alias("value"))
    return totals.union(planned.filter(F.col("n").between(0, days - 1)))


def _split_plan(totals: pd.DataFrame, days: int) -> tuple[pd.DataFrame, np.ndarray]:
    own = totals["kind"] == "planned"
    return totals[~own], np.bincount(totals.loc[own, "n"], totals.loc[own, "value"], days)


def revenue_forecast(ev: DataFrame, plan: DataFrame, days: int = 30, max_day: int = 30,
                     end: dt.date | str = "2026-05-30") -> DataFrame:
    """Daily revenue for the ``days`` after ``end`` from existing cohorts and planned installs.

    Expected active players = cohort size x fitted retention at the age
    reached (planned installs are all active on their install day), times
    the observed revenue per active player-day.
    """
    end = _as_date(end)

    def make(totals: pd.DataFrame) -> pd.DataFrame:
        totals, planned = _split_plan(totals, days)
        if totals.empty:
            return pd.DataFrame(columns=["forecast_date", "existing_active", "planned_active", "existing_revenue", "planned_revenue", "total_revenue"])
        m = Outlook(totals, max_day)
        old, new = m.active_players(planned, days)
        return pd.DataFrame({"forecast_date": [end + dt.timedelta(k) for k in range(1, days + 1)], "existing_active": old, "planned_active": new,
                             "existing_revenue": old * m.arpdau, "planned_revenue": new * m.arpdau,
                             "total_revenue": (old + new) * m.arpdau}).round(2)
    return _report(_with_plan(forecast_totals(ev, end, max_day), plan, end, days), make,
                   "forecast_date date, existing_active double, planned_active double, existing_revenue double, "
                   "planned_revenue double, total_revenue double")


def revenue_range(ev: DataFrame, plan: DataFrame, replicates: int = 200, seed: int = 42, level: float = 0.95,
                  days: int = 30, max_day: int = 30, end: dt.date | str = "2026-05-30", groups: int = 1000) -> DataFrame:
    """Interval for the total of :func:`revenue_forecast`, by a bootstrap of the players.

    Players are dealt into ``groups`` by a hash.  Each replicate gives every group
    a Poisson(1) weight, fits retention and revenue per active day anew, and
    repeats the whole forecast.  Up to about ``groups`` players this is the usual
    bootstrap; beyond, its work no longer grows with their number.
    """
    end = _as_date(end)

    def make(totals: pd.DataFrame) -> pd.DataFrame:
        totals, planned = _split_plan(totals, days)
        if totals.empty:
            return pd.DataFrame(columns=["replicates", "planned_installs", "point_revenue", "low_revenue", "median_revenue", "high_revenue", "level"])

        def total(weights: np.ndarray | None = None) -> float:
            m = Outlook(totals, max_day, weights)
            return sum(map(np.sum, m.active_players(planned, days))) * m.arpdau
        drawn = [total(w) for w in np.random.default_rng(seed).poisson(1, (replicates, groups))]
        low, median, high = np.quantile(drawn, [(1 - level) / 2, 0.5, (1 + level) / 2])
        return pd.DataFrame({"replicates": [replicates], "planned_installs": int(planned.sum()), "point_revenue": total(),
                             "low_revenue": low, "median_revenue": median, "high_revenue": high, "level": level}).round(2)
    return _report(_with_plan(forecast_totals(ev, end, max_day, groups=groups), plan, end, days), make,
                   "replicates bigint, planned_installs bigint, point_revenue double, low_revenue double, median_revenue double, "
                   "high_revenue double, level double")
