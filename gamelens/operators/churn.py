"""Churn: the probability that a recently active player doesn't return within a week."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions.expr import PLAYER, named, utc_date

SPANS = (2, 3, 5, 7, 14, 28)  # days back from the observed one over which active days are counted


def active_days(ev: DataFrame) -> DataFrame:
    """Days (run_id, user_id, day) with a session start, and the sessions begun on each."""
    return (ev.filter(named("session_start")).groupBy(*PLAYER, utc_date().alias("day"))
            .agg(F.approx_count_distinct("session_id").alias("sessions")))


def histories(days: DataFrame, cutoffs: list[dt.date], window: int, outcome: int) -> DataFrame:
    """What is known of each player at the end of every day ``at`` in ``cutoffs``, and whether it churned after it.

    Only players active in the ``window`` days up to ``at`` have a row.
    ``churned`` is the only column that looks at later days.
    """
    ago = F.datediff("at", "day")
    near = days.withColumn("at", F.explode(F.lit(cutoffs))).withColumn("ago", ago).filter(F.col("ago") >= -outcome)
    known = lambda n: F.col("ago").between(0, n - 1)
    past = F.when(F.col("ago") >= 0, F.col("ago"))
    facts = near.groupBy(*PLAYER, "at").agg(
        F.min(past).alias("idle"), F.max(past).alias("age"), (F.count_if(F.col("ago") < 0) == 0).alias("churned"),
        *[F.count_if(known(n)).cast("double").alias(f"days_{n}") for n in SPANS],
        F.log1p(F.sum(F.when(known(7), F.col("sessions")).otherwise(0))).alias("sessions_7"))
    return facts.filter(F.col("idle") < window).withColumns({
        **{f"idle_{n}": (F.col("idle") >= n).cast("double") for n in (1, 2, 3, 4, 6, 8)},
        "log_age": F.log1p("age"),
        "new": (F.col("age") < 7).cast("double"),
        "share": F.col("days_14") / F.least(F.col("age") + 1, F.lit(14)),
    })


def churn_scores(ev: DataFrame, day: dt.date, window: int = 14, outcome: int = 7, weeks: int = 6) -> DataFrame:
    """Players active in the ``window`` days up to ``day``: (run_id, user_id, churn_probability, churned).

    ``churned``: no session start on any of the ``outcome`` days that follow.  The
    probability comes from a logistic regression over the same facts on up to
    ``weeks`` earlier days, each of which has its outcome known by ``day``.  Later
    rows change no probability.  Without earlier outcomes it is 0.5.
    """
    earlier = [day - dt.timedelta(outcome * k) for k in range(1, weeks + 1)]
    known = histories(active_days(ev), [day, *earlier], window, outcome)
    names = [c for c in known.columns if c not in (*PLAYER, "at", "churned", "idle", "age")]
    known = VectorAssembler(inputCols=names, outputCol="features").transform(known)
    now, train = known.filter(F.col("at") == F.lit(day)), known.filter(F.col("at") < F.lit(day))
    train = train.select("features", F.col("churned").cast("double").alias("label")).persist()
    try:
        if train.isEmpty():
            return now.select(*PLAYER, F.lit(0.5).alias("churn_probability"), "churned")
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(train)
    finally:
        train.unpersist()
    return model.transform(now).select(*PLAYER, vector_to_array("probability")[1].alias("churn_probability"), "churned")
