"""Daily runs in a chain, on hand-made responses with failures."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from adtally.plans.inputs import Landed
from adtally.plans.replay import follow_runs, replay
from adtally.plans.tables import Warehouse
from adtally.specs import LANDED_SCHEMAS, spec_for


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def at(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, n, 5)


def test_failed_days_are_caught_up_by_later_runs(spark):
    ok, bad = '{{"urls": ["{}"]}}', '{{"code": 500}}'
    pulls = [(1, day(2), at(4), ok), (2, day(3), at(5), bad), (3, day(2), at(5), ok), (4, day(4), at(6), ok), (5, day(3), at(6), ok),
             (6, day(3), at(7), bad), (7, day(5), at(7), ok)]
    responses = [(i, "user_level", "app1", d, None, None, t, 200, body.format(f"s{i}")) for i, d, t, body in pulls]
    responses += [(20, "reporting_api", None, None, day(1), day(3), at(5), 200, None), (21, "reporting_api", None, None, day(3), day(5), at(6), 500, None)]
    shards = [(f"s{i}", "banner", f"d{k}", "gaid", None, None, "main", "net", "A", "1", f"0.{i}") for i in (1, 3, 4, 5) for k in range(i)]
    record = [(20, str(day(d)), "app1", *[None] * 10, [("US", *[1.0] * 10)] * 2) for d in (1, 2, 3)]
    registry = [("app1", "user_level", "usr", "One"), ("app1", "reporting_api", "agg", "One"), ("app2", "user_level", "usr2", "Two")]
    folder = tempfile.mkdtemp(prefix="replay-")
    tables = {"report_responses": responses, "stat_records": record, "user_shards": shards, "impression_shards": [], "load_ledger": [], "app_registry": registry}
    for name, rows in tables.items():
        spark.createDataFrame(rows, LANDED_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="replay-"))
    found = replay(Landed(spark, folder), warehouse, day(3), day(7)).collect()
    users = {r.run_date: tuple(r)[3:] for r in found if r.report_name == "user_level" and r.appKey == "app1"}
    assert users == {
        day(3): (day(1), day(1), "failed", None, None),     # nothing had arrived
        day(4): (day(2), day(2), "loaded", day(2), 1),      # the failed day before stays unloaded
        day(5): (day(2), day(3), "failed", None, None),
        day(6): (day(2), day(4), "loaded", day(4), 12),     # newest pull of the 2nd, retried 3rd, and the 4th
        day(7): (day(4), day(5), "loaded", day(4), 4),      # a usable pull without rows
    }
    aggregate = {r.run_date: tuple(r)[3:] for r in found if r.report_name == "reporting_api"}
    assert aggregate == {
        day(3): (day(1), day(1), "empty", None, None), day(4): (day(2), day(2), "empty", None, None),
        day(5): (day(3), day(3), "loaded", day(3), 2), day(6): (day(3), day(4), "loaded", day(3), 2), day(7): (day(3), day(5), "loaded", day(3), 2),
    }
    assert {r.status for r in found if r.appKey == "app2"} == {"failed"} and len(found) == 15
    stored = warehouse.read(spec_for("user_level")).groupBy("date").agg(F.count("*").alias("n"), F.max("revenue").alias("most"))
    assert sorted(map(tuple, stored.collect())) == [(day(2), 3, 0.3), (day(3), 5, 0.5), (day(4), 4, 0.4)]
    assert warehouse.read(spec_for("reporting_api")).count() == 1
    ledger = warehouse.read_ledger().where("report_name = 'user_level'").orderBy("import_date").collect()
    assert [(r.data_date, r.rows_imported) for r in ledger] == [(day(2), 1), (day(4), 12), (day(4), 4)]


def test_pairs_are_followed_in_many_tasks(spark):
    pairs = spark.createDataFrame([("user_level", f"app{k}") for k in range(100)], "report_name string, appKey string")
    found = spark.createDataFrame([("user_level", "app7", day(2), day(4), 1, 5)],
                                  "report_name string, appKey string, day date, run_date date, response_id long, rows long")
    runs = follow_runs(pairs, found, day(3), day(4)).withColumn("task", F.spark_partition_id()).collect()
    assert len(runs) == 200 and len({r.task for r in runs}) > 1
    assert [(r.appKey, r.run_date, r.data_date, r.rows_imported) for r in runs if r.status == "loaded"] == [("app7", day(4), day(2), 5)]
