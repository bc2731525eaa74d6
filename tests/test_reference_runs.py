"""Scheduled runs, backfills, restarts and withdrawals agree with their reference SQL."""

from __future__ import annotations

import pytest

from adtally.plans import loads, runs
from tests.compare import assert_same_rows

CASES = [
    (runs.incremental_load, runs.INCREMENTAL_LOAD_SQL),
    (runs.backfill_range, runs.BACKFILL_RANGE_SQL),
    (runs.restart_after_failure, runs.RESTART_AFTER_FAILURE_SQL),
    (loads.withdraw_deliveries, loads.WITHDRAW_DELIVERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(f"folder_{scale}")
    duck = request.getfixturevalue(f"duck_{scale}")
    assert_same_rows(job(spark, folder), duck, sql)
