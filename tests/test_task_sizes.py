"""Reports over deduplicated impressions sort them in tasks whose size does not grow with the table."""

import re

import pytest

from adtally.operators import dedup
from adtally.plans import reports


@pytest.mark.parametrize("report", [
    reports.approx_daily_devices,
    reports.revenue_running_total,
    reports.reconcile_impression_user_level,
])
def test_reports_deal_more_rows_to_more_tasks(spark, folder_small, monkeypatch, report):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 100)
    plan = report(spark, folder_small)._jdf.queryExecution().executedPlan().toString()
    tasks = [int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)]
    assert tasks and min(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
