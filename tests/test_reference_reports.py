"""Revenue and quality reports agree with their reference SQL."""

from __future__ import annotations

import pytest

from adtally.plans import reports as R
from tests.compare import assert_same_rows

CASES = [
    (R.app_daily_revenue, R.APP_DAILY_REVENUE_SQL),
    (R.country_revenue_mix, R.COUNTRY_REVENUE_MIX_SQL),
    (R.network_revenue_share, R.NETWORK_REVENUE_SHARE_SQL),
    (R.placement_revenue, R.PLACEMENT_REVENUE_SQL),
    (R.revenue_running_total, R.REVENUE_RUNNING_TOTAL_SQL),
    (R.zero_device_share, R.ZERO_DEVICE_SHARE_SQL),
    (R.late_impressions, R.LATE_IMPRESSIONS_SQL),
    (R.top_apps_by_revenue, R.TOP_APPS_BY_REVENUE_SQL),
    (R.approx_daily_devices, R.APPROX_DAILY_DEVICES_SQL),
    (R.revenue_week_over_week, R.REVENUE_WEEK_OVER_WEEK_SQL),
    (R.hourly_impression_revenue, R.HOURLY_IMPRESSION_REVENUE_SQL),
    (R.user_level_rollup, R.USER_LEVEL_ROLLUP_SQL),
    (R.daily_network_revenue, R.DAILY_NETWORK_REVENUE_SQL),
    (R.segment_revenue, R.SEGMENT_REVENUE_SQL),
    (R.top_devices_per_app, R.TOP_DEVICES_PER_APP_SQL),
    (R.cohort_revenue, R.COHORT_REVENUE_SQL),
    (R.abtest_group_comparison, R.ABTEST_GROUP_COMPARISON_SQL),
    (R.aggregate_report, R.AGGREGATE_REPORT_SQL),
    (R.ratio_metrics, R.RATIO_METRICS_SQL),
    (R.fill_rate_by_source, R.FILL_RATE_BY_SOURCE_SQL),
    (R.app_country_daily_revenue, R.APP_COUNTRY_DAILY_REVENUE_SQL),
    (R.instance_ecpm_ranking, R.INSTANCE_ECPM_RANKING_SQL),
    (R.check_service_ratios, R.CHECK_SERVICE_RATIOS_SQL),
    (R.counter_anomalies, R.COUNTER_ANOMALIES_SQL),
    (R.unregistered_app_rows, R.UNREGISTERED_APP_ROWS_SQL),
    (R.reconcile_aggregate_user_level, R.RECONCILE_AGGREGATE_USER_LEVEL_SQL),
    (R.reconcile_impression_user_level, R.RECONCILE_IMPRESSION_USER_LEVEL_SQL),
    (R.null_key_profile, R.NULL_KEY_PROFILE_SQL),
    (R.restatement_revenue_delta, R.RESTATEMENT_REVENUE_DELTA_SQL),
    (R.impression_sessions, R.IMPRESSION_SESSIONS_SQL),
    (R.true_up_user_revenue, R.TRUE_UP_USER_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, folder_medium, duck_medium, job, sql):
    assert_same_rows(job(spark, folder_medium), duck_medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, folder_odd, duck_odd, job, sql):
    assert_same_rows(job(spark, folder_odd), duck_odd, sql)
