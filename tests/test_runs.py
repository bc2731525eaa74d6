"""Scheduled runs: failures raise after the rest is written, reruns repair a crash, backfills never regress."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from adtally.operators.windows import WindowError
from adtally.plans import runs
from adtally.plans.inputs import Landed
from adtally.plans.tables import Warehouse
from adtally.specs import LANDED_SCHEMAS, spec_for

AS_OF = dt.date(2026, 3, 30)


def write_landed(spark, tables: dict) -> str:
    folder = tempfile.mkdtemp(prefix="landed-")
    for name, schema in LANDED_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def tiny_folder(spark) -> str:
    d27, d28 = dt.date(2026, 3, 27), dt.date(2026, 3, 28)
    at = dt.datetime(2026, 3, 30, 6, 0, 0)
    responses = [
        (1, "user_level", "app1", d27, None, None, at, 200, '{"urls": ["u1"]}'),
        (2, "user_level", "app1", d28, None, None, at, 500, '{"code": 500, "message": "Internal error"}'),
        (3, "user_level", "app2", d27, None, None, at, 200, '{"urls": ["u2"]}'),
        (4, "user_level", "app2", d28, None, None, at, 200, '{"urls": []}'),
    ]
    shards = [("u1", "banner", "dev-1", "gaid", None, None, "main", "net_a", "A", "2", "0.5"),
              ("u2", "banner", "dev-2", "gaid", None, None, "main", "net_a", "A", "1", "0.25"),
              ("u2", "banner", "dev-2", "gaid", None, None, "main", "net_a", "A", "1", "0.25")]
    ledger = [(dt.date(2026, 3, 27), dt.datetime(2026, 3, 29, 6, 0, 0), "user_level", 10, None, None)]
    registry = [("app1", "user_level", "usr_app1", "One"), ("app2", "user_level", "usr_app2", "Two")]
    return write_landed(spark, {"report_responses": responses, "user_shards": shards, "load_ledger": ledger,
                                "app_registry": registry})


def test_failed_pair_raises_after_other_pairs_are_written(spark):
    folder = tiny_folder(spark)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    warehouse.seed_ledger(Landed(spark, folder).ledger)
    with pytest.raises(runs.RunFailed, match="app1 2026-03-28") as failure:
        runs.run_load(spark, folder, AS_OF, reports=("user_level",), warehouse=warehouse)
    status = {r.appKey: (r.status, r.rows_imported) for r in failure.value.status.collect()}
    assert status == {"app1": ("failed", None), "app2": ("loaded", 2)}
    stored = warehouse.read(spec_for("user_level")).collect()
    assert {r.appKey for r in stored} == {"app2"}
    ledger = warehouse.read_ledger().where(F.col("batch_id").isNull() & F.col("appKey").isNotNull()).collect()
    assert [(r.appKey, r.data_date, r.rows_imported) for r in ledger] == [("app2", dt.date(2026, 3, 27), 2)]


def test_reversed_override_is_rejected_before_any_write(spark):
    folder = tiny_folder(spark)
    with pytest.raises(WindowError):
        runs.run_load(spark, folder, AS_OF, start_override=dt.date(2026, 3, 12), end_override=dt.date(2026, 3, 5))


def test_rerun_after_crash_equals_one_run(spark, folder_small):
    stamp = dt.datetime(2026, 3, 30, 6, 0, 0)
    spec = spec_for("user_level")
    crashed = Warehouse(spark, tempfile.mkdtemp(prefix="crash-"))
    crashed.seed_ledger(Landed(spark, folder_small).ledger)
    with pytest.raises(Exception, match="before the ledger write"):
        runs.run_load(spark, folder_small, AS_OF, reports=("user_level",), warehouse=crashed, import_date=stamp,
                      stop_before_ledger=True, raise_on_failure=False)
    assert crashed.read_ledger().count() == Landed(spark, folder_small).ledger.count()
    runs.run_load(spark, folder_small, AS_OF, reports=("user_level",), warehouse=crashed, import_date=stamp,
                  raise_on_failure=False)
    clean = Warehouse(spark, tempfile.mkdtemp(prefix="clean-"))
    clean.seed_ledger(Landed(spark, folder_small).ledger)
    runs.run_load(spark, folder_small, AS_OF, reports=("user_level",), warehouse=clean, import_date=stamp,
                  raise_on_failure=False)
    assert sorted(map(repr, crashed.read(spec).collect())) == sorted(map(repr, clean.read(spec).collect()))
    assert sorted(map(repr, crashed.read_ledger().collect())) == sorted(map(repr, clean.read_ledger().collect()))


def test_backfill_loads_aggregate_only_and_watermark_never_moves_back(spark, folder_small):
    result = runs.run_load(spark, folder_small, AS_OF, start_override=dt.date(2026, 3, 5),
                           end_override=dt.date(2026, 3, 12), raise_on_failure=False)
    rows = result.status.collect()
    assert {r.status for r in rows if r.report_name != "reporting_api"} == {"empty"}
    assert {r.start_date for r in rows if r.report_name != "reporting_api"} == {dt.date(2026, 3, 17)}
    stored = result.warehouse.read(spec_for("reporting_api"))
    assert stored.where(~F.col("date").between(dt.date(2026, 3, 5), dt.date(2026, 3, 12))).count() == 0
    assert result.warehouse.read(spec_for("user_level")).count() == 0
    before = {(r.report_name, r.appKey): r.last_date for r in
              runs.W.last_loaded_date(result.warehouse.read_ledger().where(F.col("import_date") < F.lit(
                  dt.datetime(2026, 3, 30, 6, 0, 0))), Landed(spark, folder_small).registry).collect()}
    after = {(r.report_name, r.appKey): r.last_date for r in
             runs.W.last_loaded_date(result.warehouse.read_ledger(), Landed(spark, folder_small).registry)
             .collect()}
    assert all(after[k] >= before[k] for k in before if before[k] is not None)


def test_empty_manifest_loads_nothing_and_records_no_ledger_row(spark):
    at = dt.datetime(2026, 3, 30, 6, 0, 0)
    folder = write_landed(spark, {
        "report_responses": [(1, "user_level", "app1", dt.date(2026, 3, 28), None, None, at, 200, '{"urls": []}')],
        "app_registry": [("app1", "user_level", "usr_app1", "One")],
    })
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="empty-"))
    result = runs.run_load(spark, folder, AS_OF, reports=("user_level",), warehouse=warehouse)
    assert [(r.status, r.rows_imported, r.data_date) for r in result.status.collect()] == [("empty", None, None)]
    assert warehouse.read_ledger().count() == 0


def test_unknown_report_is_rejected_before_any_write(spark, folder_small):
    from adtally.plans.loads import full_load
    from adtally.specs import spec_for

    with pytest.raises(ValueError, match="unknown report"):
        spec_for("daily_summary")
    root = tempfile.mkdtemp(prefix="unknown-")
    with pytest.raises(ValueError, match="unknown report"):
        full_load(spark, folder_small, "daily_summary", warehouse=Warehouse(spark, root))
    import os
    assert os.listdir(root) == []
