"""Registry checks: problems are listed, and a load refuses to route an app that has no destination."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from adtally.operators.registry import RegistryError, validate_registry
from adtally.plans.loads import full_load
from adtally.plans.tables import Warehouse
from adtally.specs import REGISTRY_SCHEMA, spec_for
from tests.test_runs import write_landed


def test_registry_problems(spark):
    registry = spark.createDataFrame([
        ("a1", "reporting_api", "agg_all", "A"), ("a1", "impression_level", None, "A"),
        ("a1", "user_level", "usr_a1", "A"), ("a2", "reporting_api", "agg_all", "B"),
        ("a2", "daily_summary", "sum_a2", "B"),
    ], REGISTRY_SCHEMA)
    problems = {tuple(r) for r in validate_registry(registry).collect()}
    assert problems == {("a1", "impression_level", "null_destination"), ("a2", "impression_level", "missing_report"),
                        ("a2", "user_level", "missing_report"), ("a2", "daily_summary", "unknown_report")}


def test_load_rejects_app_without_destination_before_writing(spark):
    at = dt.datetime(2026, 3, 30, 6, 0, 0)
    folder = write_landed(spark, {
        "report_responses": [(1, "user_level", "a1", dt.date(2026, 3, 27), None, None, at, 200, '{"urls": ["u1"]}')],
        "user_shards": [("u1", "banner", "dev-1", "gaid", None, None, "main", "net_a", "A", "2", "0.5")],
        "app_registry": [("a1", "user_level", None, "A")],
    })
    root = tempfile.mkdtemp(prefix="refused-")
    with pytest.raises(RegistryError, match="a1"):
        full_load(spark, folder, "user_level", warehouse=Warehouse(spark, root))
    assert not os.path.exists(Warehouse(spark, root).table_path(spec_for("user_level")))


def test_ledger_rejects_rows_without_required_dates(spark):
    from adtally.plans.tables import LedgerError
    from adtally.specs import LEDGER_SCHEMA

    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="ledger-"))
    good = spark.createDataFrame([(dt.date(2026, 3, 1), dt.datetime(2026, 3, 3, 6, 0, 0), "user_level", 5, "a1", None)],
                                 LEDGER_SCHEMA)
    warehouse.append_ledger(good)
    bad = spark.createDataFrame([(None, dt.datetime(2026, 3, 3, 6, 0, 0), "user_level", 0, "a1", None)], LEDGER_SCHEMA)
    with pytest.raises(LedgerError):
        warehouse.append_ledger(bad)
    assert warehouse.read_ledger().count() == 1
