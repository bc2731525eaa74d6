"""Sketch-based reports stay within their promised error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from adtally.operators import rollups as R
from adtally.plans.inputs import Landed


def test_approx_devices_close_to_exact(spark, folder_medium):
    impressions = Landed(spark, folder_medium).dedup_impressions()
    approx = {(r.appKey, r.date): r.devices for r in R.approx_daily_devices(impressions).collect()}
    exact = {(r.appKey, r.date): r.n for r in
             impressions.groupBy("appKey", "date").agg(F.count_distinct("advertising_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_device_quantiles_within_one_percent_of_rank(spark, folder_medium):
    user_rows = Landed(spark, folder_medium).dedup_user_level()
    totals = R.device_totals(user_rows)
    per_app = {}
    for row in totals.collect():
        per_app.setdefault(row.appKey, []).append(row.revenue)
    for row in R.device_revenue_quantiles(user_rows).collect():
        values = sorted(per_app[row.appKey])
        n = len(values)
        assert row.devices == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
