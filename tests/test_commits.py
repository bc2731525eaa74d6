"""Tables change in one step: stopped merges, earlier readers, emptied days, and writers that meet."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from adtally.plans.tables import Warehouse, table_schema
from adtally.plans.upsert import StopBeforePublish, left_partitions, upsert
from adtally.specs import IMPRESSION_SPEC
from tests.test_upsert import T1, T2, files_under, impression

D1, D2, D3 = (dt.date(2026, 3, d) for d in (1, 2, 3))
MIDNIGHT = dt.datetime(2026, 3, 1, 23, 59, 58)


def frame(spark, *rows):
    return spark.createDataFrame([*rows], table_schema(IMPRESSION_SPEC))


def rows_of(df):
    return sorted((r.advertising_id, r.date, r.revenue) for r in df.collect())


def test_a_stopped_merge_changes_nothing_and_its_rerun_everything_at_once(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="commits-"))
    upsert(warehouse, frame(spark, impression(MIDNIGHT, "moved", 0.1, D1, T1), impression(MIDNIGHT, "kept", 0.3, D3, T1)), IMPRESSION_SPEC)
    later = frame(spark, impression(MIDNIGHT, "moved", 0.2, D2, T2), impression(MIDNIGHT, "new", 0.4, D3, T2))
    earlier_reader = warehouse.read(IMPRESSION_SPEC)
    before = [("kept", D3, 0.3), ("moved", D1, 0.1)]
    for _ in range(2):
        with pytest.raises(StopBeforePublish):
            upsert(warehouse, later, IMPRESSION_SPEC, stop_before_publish=True)
        assert rows_of(warehouse.read(IMPRESSION_SPEC)) == before
    after = [("kept", D3, 0.3), ("moved", D2, 0.2), ("new", D3, 0.4)]
    for _ in range(2):
        upsert(warehouse, later, IMPRESSION_SPEC)
        assert rows_of(warehouse.read(IMPRESSION_SPEC)) == after and rows_of(earlier_reader) == before
    assert {d.date for d in warehouse.snapshot(IMPRESSION_SPEC).days} == {D2, D3}


def test_one_old_event_does_not_widen_the_search_for_moved_keys(spark, monkeypatch):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="commits-"))
    at = lambda day: dt.datetime.combine(day, dt.time(12))
    upsert(warehouse, frame(spark, *(impression(at(d), "a", 0.1, d, T1) for d in (D1, D2, D3))), IMPRESSION_SPEC)
    batch = frame(spark, impression(at(D1), "old", 0.1, D3, T2), impression(at(D3), "a", 0.1, D3, T2))
    read, seen = Warehouse.read, []
    monkeypatch.setattr(Warehouse, "read", lambda self, spec, days: seen.extend(d.date for d in days) or read(self, spec, days))
    assert left_partitions(warehouse, warehouse.snapshot(IMPRESSION_SPEC).days, batch, IMPRESSION_SPEC) == {("imp_app1", D3)}
    assert sorted(seen) == [D1, D3]


def test_folders_with_replaced_rows_are_read_without_a_shuffle(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="commits-"))
    upsert(warehouse, frame(spark, impression(MIDNIGHT, "a", 0.1, D1, T1), impression(MIDNIGHT, "b", 0.2, D1, T1, "imp_app2")), IMPRESSION_SPEC)
    upsert(warehouse, frame(spark, impression(MIDNIGHT, "a", 0.3, D1, T2)), IMPRESSION_SPEC)
    stored = warehouse.read(IMPRESSION_SPEC)
    assert rows_of(stored) == [("a", D1, 0.3), ("b", D1, 0.2)]
    assert "hashpartitioning" not in stored._jdf.queryExecution().executedPlan().toString()


def test_keys_with_nulls_in_other_places_are_not_taken_for_each_other(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="commits-"))
    rows = [impression(MIDNIGHT, *r, T1) for r in (("a", 0.1, D1), (None, 0.1, D2))]
    upsert(warehouse, frame(spark, rows[0], (*rows[1][:2], "a", *rows[1][3:])), IMPRESSION_SPEC)
    days = warehouse.snapshot(IMPRESSION_SPEC).days
    assert left_partitions(warehouse, days, frame(spark, impression(MIDNIGHT, "a", 0.2, D3, T2)), IMPRESSION_SPEC) == {("imp_app1", D1)}


def test_any_destination_name_reads_back(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="commits-"))
    names = ["a b", "50%", "x=1/y", "é[*]{1}", "000123", "a%3Ab", "null"]
    for turn in (T1, T2):
        upsert(warehouse, frame(spark, *(impression(MIDNIGHT, n, 0.1, D1, turn, n)[:13] + (n, D1, turn, n) for n in names)), IMPRESSION_SPEC)
        found = warehouse.read(IMPRESSION_SPEC).collect()
        assert sorted((r.destination, r.advertising_id) for r in found) == sorted(zip(names, names)) and {r.import_time for r in found} == {turn}


def test_destinations_share_day_folders_and_are_replaced_alone(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="commits-"))
    row = lambda app, revenue, turn: impression(MIDNIGHT, "a", revenue, D1, turn)[:13] + (app, D1, turn, app)
    upsert(warehouse, frame(spark, *(row(f"app{k}", 0.1, T1) for k in range(20))), IMPRESSION_SPEC)
    assert len([p for p in files_under(warehouse.root) if "/data/" in p]) < 20
    upsert(warehouse, frame(spark, row("app7", 0.2, T2)), IMPRESSION_SPEC)
    found = {r.destination: r.revenue for r in warehouse.read(IMPRESSION_SPEC).collect()}
    assert found == {f"app{k}": 0.2 if k == 7 else 0.1 for k in range(20)} and warehouse.read(IMPRESSION_SPEC).count() == 20
