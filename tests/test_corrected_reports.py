"""Small hand-made deliveries with the rows that reports must return for them."""

from __future__ import annotations

import datetime as dt
import tempfile

from adtally.operators.dedup import dropped_keys
from adtally.operators.rollups import approx_daily_devices, impression_sessions, restatement_revenue_delta, true_up_user_revenue
from adtally.plans import reports
from adtally.plans.loads import ledger_rows, set_undated_aside
from adtally.plans.tables import table_schema
from adtally.specs import AGGREGATE_SPEC, IMPRESSION_SPEC, LANDED_SCHEMAS, USER_SPEC

DAY = dt.date(2026, 3, 1)
FIRST, SECOND = dt.datetime(2026, 3, 3, 6), dt.datetime(2026, 3, 4, 6)


def user_rows(spark, *rows):
    """User-level rows from (device, revenue, app, day, import time)."""
    full = [{**dict.fromkeys(USER_SPEC.columns), "advertising_id": d, "revenue": r, "impressions": 1, "appKey": a, "date": day,
             "import_time": t} for d, r, a, day, t in rows]
    return spark.createDataFrame([tuple(x[f.name] for f in USER_SPEC.schema.fields) for x in full], USER_SPEC.schema)


def test_dropped_keys_of_null_apps_and_days(spark):
    rows = user_rows(spark, ("a", 1.0, None, DAY, FIRST), ("b", 2.0, None, DAY, SECOND), ("c", 3.0, "x", None, FIRST), ("d", 4.0, "x", None, SECOND))
    assert {(r.advertising_id, r.appKey, r.date, r.kept_revenue) for r in dropped_keys(rows).collect()} == {("a", None, DAY, 1.0), ("c", "x", None, 3.0)}


def test_day_pulled_once_has_no_restatement(spark):
    from adtally.operators.dedup import dedup_user_level

    rows = user_rows(spark, ("a", 1.0, "x", DAY, FIRST), ("a", 1.0, "x", DAY, FIRST), ("a", 1.0, "y", DAY, FIRST), ("a", 3.0, "y", DAY, SECOND))
    found = {r.appKey: (r.pulls, r.first_revenue, r.revenue_change) for r in restatement_revenue_delta(rows, dedup_user_level(rows)).collect()}
    assert found == {"x": (1, 1.0, 0.0), "y": (2, 1.0, 2.0)}


def test_null_profile_of_empty_reports_lists_all_key_columns(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name, schema in LANDED_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    found = reports.null_key_profile(spark, folder).collect()
    assert {r.column_name for r in found if r.report_name == USER_SPEC.name} == set(USER_SPEC.key)
    assert {(r["rows"], r.null_rows, r.distinct_values) for r in found} == {(0, 0, 0)}


def test_few_devices_are_counted_exactly(spark):
    blank = dict.fromkeys(IMPRESSION_SPEC.columns)
    rows = [{**blank, "appKey": "x", "date": DAY, "advertising_id": None if i % 10 == 0 else f"d{i % 5000}"} for i in range(6000)]
    frame = spark.createDataFrame([tuple(x[f.name] for f in IMPRESSION_SPEC.schema.fields) for x in rows], IMPRESSION_SPEC.schema)
    assert [(r.devices, r.impressions) for r in approx_daily_devices(frame).collect()] == [(4500, 6000)]


def test_app_without_any_day_is_set_aside(spark):
    rows = user_rows(spark, ("a", 1.0, "x", DAY, FIRST), ("b", 1.0, "x", None, FIRST), ("a", 1.0, "y", None, FIRST))
    ledger, kept = set_undated_aside(ledger_rows(rows, USER_SPEC.name, SECOND), rows)
    assert [(r.appKey, r.data_date, r.rows_imported) for r in ledger.collect()] == [("x", DAY, 2)]
    assert sorted(r.advertising_id for r in kept.collect()) == ["a", "b"]
    assert table_schema(USER_SPEC).fieldNames()[:-1] == kept.columns


def test_sessions_end_after_more_than_half_an_hour(spark):
    def at(minute, second=0):
        return dt.datetime(2026, 3, 1, 23, 0) + dt.timedelta(minutes=minute, seconds=second)

    events = [(None, "d", at(0), 1.0), (None, "d", at(30), None), (None, "d", at(60, 1), 2.0), ("x", "d", at(61), None),
              (None, None, at(0), 1.0), (None, "00000000-0000-0000-0000-000000000000", at(0), 1.0), ("x", "d", None, 1.0)]
    blank = dict.fromkeys(IMPRESSION_SPEC.columns)
    rows = [{**blank, "appKey": a, "advertising_id": d, "event_timestamp": t, "revenue": r} for a, d, t, r in events]
    frame = spark.createDataFrame([tuple(x[f.name] for f in IMPRESSION_SPEC.schema.fields) for x in rows], IMPRESSION_SPEC.schema)
    found = {tuple(r) for r in impression_sessions(frame).collect()}
    assert found == {(None, "d", at(0), at(30), 2, 1.0), (None, "d", at(60, 1), at(60, 1), 1, 2.0), ("x", "d", at(61), at(61), 1, 0.0)}


def test_user_revenue_adds_up_to_the_aggregate_report(spark):
    users = user_rows(spark, ("a", 1.0, "x", DAY, FIRST), ("b", 3.0, "x", DAY, FIRST), ("c", None, "x", DAY, FIRST),
                      ("a", 0.0, "zero", DAY, FIRST), ("a", 5.0, "silent", DAY, FIRST), ("a", 2.0, None, None, FIRST))
    blank = dict.fromkeys(AGGREGATE_SPEC.columns)
    totals = [("x", DAY, 6.0), ("x", DAY, 2.0), ("x", DAY, None), ("zero", DAY, 9.0), ("silent", DAY, None), (None, None, 1.0)]
    rows = [{**blank, "appKey": a, "date": d, "revenue": r} for a, d, r in totals]
    frame = spark.createDataFrame([tuple(x[f.name] for f in AGGREGATE_SPEC.schema.fields) for x in rows], AGGREGATE_SPEC.schema)
    found = {(r.appKey, r.advertising_id): r.adjusted_revenue for r in true_up_user_revenue(users, frame).collect()}
    assert found == {("x", "a"): 2.0, ("x", "b"): 6.0, ("x", "c"): None, ("zero", "a"): 0.0, ("silent", "a"): 5.0, (None, "a"): 1.0}
