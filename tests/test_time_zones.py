"""Results do not depend on the session time zone: every timestamp here is zone-less."""

from __future__ import annotations

from adtally.plans import deliveries, reports, runs


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_same_output_under_another_session_zone(spark, folder_small):
    jobs = [runs.incremental_load, reports.hourly_impression_revenue, deliveries.delivery_lag,
            reports.late_impressions]
    baseline = [_rows(job(spark, folder_small)) for job in jobs]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = [_rows(job(spark, folder_small)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert shifted == baseline
