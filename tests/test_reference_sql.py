"""Each report against its independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from gamelens.operators import (cube, experiments, runs,
                                )
from gamelens.plans import jobs
from tests.helpers import duck_rows


def test_srm_statistic_matches_sql(spark, sf01):
    df = jobs.srm_check(spark, sf01)
    cols, expected = duck_rows(sf01, experiments.SRM_CHECK_SQL)
    got = df.select(*cols).collect()[0]
    assert got["variants"] == expected[0][1] and got["total"] == expected[0][2]
    assert abs(got["chi_square"] - expected[0][3]) < 1e-6
