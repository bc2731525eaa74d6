"""Partition-scoped upsert: replays change nothing, moves empty old days, untouched days keep their files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from adtally.plans.tables import Warehouse, table_schema
from adtally.plans.upsert import upsert, withdraw
from adtally.specs import IMPRESSION_SPEC, USER_SPEC

T1 = dt.datetime(2026, 3, 3, 6, 0, 0)
T2 = dt.datetime(2026, 3, 4, 6, 0, 0)


def impression(ts, device, revenue, day, imported, dest="imp_app1"):
    return (ts, device, None, None, "banner", "net_a", "Bidding", "NA", "main", None, "A", revenue, None, "app1", day,
            imported, dest)


def files_under(path):
    found = {}
    for base, _dirs, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                full = os.path.join(base, name)
                found[full] = os.stat(full).st_mtime_ns
    return found


def test_impression_moving_to_next_day_empties_the_old_day(spark):
    schema = table_schema(IMPRESSION_SPEC)
    d1, d2, d3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    near_midnight = dt.datetime(2026, 3, 1, 23, 59, 58)
    first = spark.createDataFrame([impression(near_midnight, "dev-1", 0.1, d1, T1),
                                   impression(dt.datetime(2026, 3, 3, 10, 0, 0), "dev-2", 0.3, d3, T1)], schema)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="upsert-"))
    upsert(warehouse, first, IMPRESSION_SPEC)
    untouched = {p: m for p, m in files_under(warehouse.table_path(IMPRESSION_SPEC)).items() if "date=2026-03-03" in p}
    # The same impression, redelivered under the next day with a restated revenue.
    second = spark.createDataFrame([impression(near_midnight, "dev-1", 0.2, d2, T2)], schema)
    result = upsert(warehouse, second, IMPRESSION_SPEC)
    rows = warehouse.read(IMPRESSION_SPEC).collect()
    assert sorted((r.advertising_id, r.date, r.revenue) for r in rows) == [("dev-1", d2, 0.2), ("dev-2", d3, 0.3)]
    assert result.partitions_emptied == 1
    after = files_under(warehouse.table_path(IMPRESSION_SPEC))
    assert {p: m for p, m in after.items() if "date=2026-03-03" in p} == untouched
    upsert(warehouse, second, IMPRESSION_SPEC)
    assert sorted(map(tuple, warehouse.read(IMPRESSION_SPEC).collect())) == sorted(map(tuple, rows))


def test_withdrawn_delivery_gives_back_what_it_replaced(spark):
    schema = table_schema(IMPRESSION_SPEC)
    d1, d2, d3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    at = dt.datetime(2026, 3, 1, 23, 59, 58)
    good = [impression(at, "moved", 0.1, d1, T1), impression(at, None, 0.2, d1, T1), impression(at, "kept", 0.3, d3, T1)]
    faulty = [impression(at, "moved", 9.0, d2, T2), impression(at, None, 9.0, d1, T2), impression(at, "only", 9.0, d2, T2)]
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="withdraw-"))
    deliveries = spark.createDataFrame(good + faulty, schema)
    upsert(warehouse, deliveries, IMPRESSION_SPEC)
    untouched = {p: m for p, m in files_under(warehouse.table_path(IMPRESSION_SPEC)).items() if "date=2026-03-03" in p}
    for emptied in (1, 0):
        result = withdraw(warehouse, deliveries, F.col("import_time") == F.lit(T2), IMPRESSION_SPEC)
        assert result.partitions_emptied == emptied
        assert sorted(map(repr, warehouse.read(IMPRESSION_SPEC).collect())) == sorted(
            map(repr, spark.createDataFrame(good, schema).collect()))
    after = files_under(warehouse.table_path(IMPRESSION_SPEC))
    assert untouched and {p: m for p, m in after.items() if "date=2026-03-03" in p} == untouched


def user(device, revenue, day, imported):
    return ("banner", device, "gaid", None, None, "main", "net_a", "A", 1, revenue, "app1", day, imported, "usr_app1")


def test_batches_in_any_order_equal_one_load_and_missing_keys_stay(spark):
    schema = table_schema(USER_SPEC)
    d1 = dt.date(2026, 3, 1)
    early = spark.createDataFrame([user("a", 1.0, d1, T1), user("b", 2.0, d1, T1)], schema)
    late = spark.createDataFrame([user("a", 1.5, d1, T2)], schema)                 # omits "b"
    results = []
    for order in ((early, late), (late, early), (early, late, late)):
        warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="order-"))
        for batch in order:
            upsert(warehouse, batch, USER_SPEC)
        results.append(sorted((r.advertising_id, r.revenue) for r in warehouse.read(USER_SPEC).collect()))
    assert results[0] == results[1] == results[2] == [("a", 1.5), ("b", 2.0)]


def test_numeric_looking_destinations_and_app_keys_read_back_as_text(spark):
    schema = table_schema(USER_SPEC)
    rows = [("banner", "d", "gaid", None, None, "main", "net_a", "A", 1, 0.5, "000123", dt.date(2026, 3, 1), T1,
             "000123"),
            ("banner", "d", "gaid", None, None, "main", "net_a", "A", 1, 0.5, "12e3", dt.date(2026, 3, 1), T1, "12e3")]
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="names-"))
    upsert(warehouse, spark.createDataFrame(rows, schema), USER_SPEC)
    back = sorted((r.appKey, r.destination) for r in warehouse.read(USER_SPEC).collect())
    assert back == [("000123", "000123"), ("12e3", "12e3")]


def test_same_batch_twice_keeps_facts_and_records_two_ledger_rows(spark, folder_small):
    from adtally.plans.loads import full_load

    warehouse = full_load(spark, folder_small, "user_level", import_date=T1)
    first = sorted(map(repr, warehouse.read(USER_SPEC).collect()))
    full_load(spark, folder_small, "user_level", warehouse=warehouse, import_date=T2)
    assert sorted(map(repr, warehouse.read(USER_SPEC).collect())) == first
    ledger = warehouse.read_ledger().collect()
    per_app = {}
    for row in ledger:
        per_app.setdefault(row.appKey, []).append(row.rows_imported)
    assert all(len(counts) == 2 and counts[0] == counts[1] for counts in per_app.values())


def test_stored_tables_are_queryable_with_sql(spark, folder_small):
    from adtally.plans.loads import full_load

    warehouse = full_load(spark, folder_small, "user_level", import_date=T1)
    warehouse.register_views(prefix="t_")
    total = spark.sql("SELECT count(*) AS n FROM t_user_level WHERE destination IS NOT NULL").first().n
    assert total == warehouse.read(USER_SPEC).count() > 0
    assert spark.sql("SELECT count(*) AS n FROM t_load_ledger").first().n > 0
