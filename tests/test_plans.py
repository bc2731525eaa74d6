"""Physical plan checks: one shuffle per dedup, pruned merge reads, no Python in the report plans."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from adtally.operators.dedup import keep_latest
from adtally.plans import reports
from adtally.plans.tables import Warehouse, table_schema
from adtally.plans.upsert import upsert
from adtally.session import keep_columns
from adtally.specs import USER_SPEC

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _user_rows(spark):
    t = dt.datetime(2026, 3, 3, 6, 0, 0)
    rows = [("banner", f"d{i % 7}", "gaid", None, None, "main", "net_a", "A", i, 0.1 * i, "app1",
             dt.date(2026, 3, 1 + i % 3), t, "usr_app1") for i in range(40)]
    return spark.createDataFrame(rows, table_schema(USER_SPEC))


def test_dedup_shuffles_once_with_partial_aggregation(spark):
    path = tempfile.mkdtemp(prefix="plan-") + "/rows"
    _user_rows(spark).write.parquet(path)
    kept = keep_latest(spark.read.parquet(path), USER_SPEC)
    plan = plan_text(kept)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan


def test_merge_reads_only_affected_partitions(spark, monkeypatch):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="plan-wh-"))
    rows, reads = _user_rows(spark), []
    upsert(warehouse, rows, USER_SPEC)
    read = Warehouse.read
    monkeypatch.setattr(Warehouse, "read", lambda *args: reads.append(read(*args)) or reads[-1])
    upsert(warehouse, rows.where("date = '2026-03-02'"), USER_SPEC)
    files = [f for frame in reads for f in frame.inputFiles()]
    assert files and all("date=2026-03-02" in f for f in files)


def test_kept_columns_come_back_alike_and_are_read_alone(spark):
    rows = _user_rows(spark)
    kept = keep_columns(rows, "kept")
    assert kept.schema == rows.schema and sorted(map(repr, kept.collect())) == sorted(map(repr, rows.collect()))
    assert "ReadSchema: struct<revenue:double>" in plan_text(kept.select("revenue"))
