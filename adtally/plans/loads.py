"""Load jobs: route delivered rows to their destination tables, upsert them, and record the load.

A load follows the same order every time: check payloads and the registry, compute the ledger rows
from the batch (greatest day delivered and rows appended per app, before dedup), upsert the
affected partitions, and append the ledger rows last.  A run that dies before the ledger write is
repaired by running it again: the upsert is idempotent and the ledger still resumes from the old
watermark.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from adtally.functions.dates import lit_ntz
from adtally.functions.payloads import OK
from adtally.operators.aggregate_records import flatten_files, judge_files
from adtally.operators.joins import null_safe_join
from adtally.operators.registry import route, validate_registry
from adtally.operators.responses import classify_responses
from adtally.operators.shards import read_user_shards
from adtally.plans.inputs import Landed
from adtally.plans.reference_sql import with_base
from adtally.plans.tables import Warehouse, table_schema
from adtally.plans.upsert import StopBeforePublish, upsert, withdraw
from adtally.session import cut_lineage, keep_columns, new_run_dir
from adtally.sources.by_path import scan_json_arrays, scan_shards
from adtally.specs import AGGREGATE, IMPRESSION, USER, USER_SHARD_SCHEMA, spec_for


log = logging.getLogger(__name__)


class PayloadError(RuntimeError):
    """A delivery to be loaded is an error payload or unreadable; names the responses."""


class StopBeforeLedger(RuntimeError):
    """Raised by a load asked to stop after its table writes and before its ledger write."""


def rejected_payloads(responses: DataFrame, report_name: str) -> list[str]:
    """Descriptions of all responses of ``report_name`` that are error or unreadable payloads."""
    bad = (classify_responses(responses).where((F.col("report_name") == report_name) & (F.col("verdict") != OK))
           .select("response_id", "appKey", "report_date", "verdict", "code").orderBy("response_id").collect())
    return [f"response {r.response_id} ({r.appKey} {r.report_date}): {r.verdict} {r.code}" for r in bad]


def check_payloads(responses: DataFrame, report_name: str) -> None:
    """Raise :class:`PayloadError` naming every error or unreadable payload among ``responses``."""
    bad = rejected_payloads(responses, report_name)
    if bad:
        raise PayloadError(f"{report_name}: cannot load error payloads: " + "; ".join(bad))


def ledger_rows(routed: DataFrame, report_name: str, import_date: dt.datetime, batch_id: int | None = None) -> DataFrame:
    """One ledger row per app of the batch: greatest day delivered and rows appended before dedup."""
    return routed.groupBy("appKey").agg(F.max("date").alias("data_date"), F.count("*").alias("rows_imported")).select(
        "data_date", lit_ntz(import_date).alias("import_date"),
        F.lit(report_name).alias("report_name"), "rows_imported", "appKey",
        F.lit(batch_id).cast("bigint").alias("batch_id"))


def set_undated_aside(ledger: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows with a greatest day, and the delivered rows without those of apps that have none."""
    undated = ledger.where(F.col("data_date").isNull()).select("report_name", "appKey")
    names = [f"{r.report_name} {r.appKey}" for r in undated.collect()]
    if not names:
        return ledger, rows
    log.warning("set aside deliveries without any report day: %s", ", ".join(names))
    return (ledger.where(F.col("data_date").isNotNull()),
            null_safe_join(rows, undated.select("appKey"), ["appKey"], "left_anti"))


def report_registry_problems(registry: DataFrame) -> None:
    """Name all problems of the app registry in the log, before anything is written."""
    problems = validate_registry(registry).orderBy("appKey", "report_name", "problem").collect()
    if problems:
        log.warning("app registry: %s", "; ".join(f"{r.appKey} {r.report_name}: {r.problem}" for r in problems))


@dataclass
class LoadResult:
    report_name: str
    ledger: DataFrame
    partitions_written: int
    partitions_emptied: int


def load_batch(warehouse: Warehouse, typed: DataFrame, registry: DataFrame, report_name: str,
               import_date: dt.datetime, batch_id: int | None = None, stop_before_ledger: bool = False,
               stream_id: str | None = None, stop_before_publish: bool = False) -> LoadResult:
    """Route, upsert and record one batch of typed rows of ``report_name``.

    An app whose rows all lack a report day has no place in the day tables or the ledger.  It is set aside
    and named in the log, and the other apps load.
    """
    spec = spec_for(report_name)
    report_registry_problems(registry)
    # The batch feeds the ledger rows, the partition plan and the merge; keep it between them.  A lost
    # cached block is recomputed from the landed files, which never change.
    routed = route(typed, registry, report_name).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ledger, dated = set_undated_aside(cut_lineage(ledger_rows(routed, report_name, import_date, batch_id)), routed)
        result = upsert(warehouse, dated, spec, stop_before_publish)
    finally:
        routed.unpersist()
    if stop_before_ledger:
        raise StopBeforeLedger(f"{report_name}: stopped after table writes, before the ledger write")
    warehouse.append_ledger(ledger, stream_id)
    return LoadResult(report_name, ledger, result.partitions_written, result.partitions_emptied)


def full_load(spark: SparkSession, folder: str, report_name: str, warehouse: Warehouse | None = None,
              import_date: dt.datetime | None = None, received_before: dt.datetime | None = None) -> Warehouse:
    """Load every usable landed delivery of one report into ``warehouse`` (a new one by default).

    Error payloads among the deliveries are skipped here: they deliver no rows, and a later usable
    pull of the same request carries the data.  Use :func:`check_payloads` to reject them instead.
    """
    spec_for(report_name)
    landed = Landed(spark, folder, received_before=received_before)
    warehouse = warehouse or Warehouse(spark, new_run_dir(spark, f"load-{report_name}"))
    import_date = import_date or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    rejected = rejected_payloads(landed.responses, report_name)
    if rejected:
        log.warning("%s: skipped error payloads: %s", report_name, "; ".join(rejected))
    load_batch(warehouse, landed.typed(report_name), landed.registry, report_name, import_date)
    return warehouse


def _stored(spark: SparkSession, folder: str, report_name: str) -> DataFrame:
    warehouse = full_load(spark, folder, report_name)
    spec = spec_for(report_name)
    return warehouse.read(spec).select(*table_schema(spec).fieldNames())


def load_aggregate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load all aggregate pulls into per-app day-partitioned tables and return the stored rows."""
    return _stored(spark, folder, AGGREGATE)


def load_impression_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load all impression-level deliveries (one row per key across days) and return the stored rows."""
    return _stored(spark, folder, IMPRESSION)


def load_user_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load all user-level deliveries into per-app day-partitioned tables and return the stored rows."""
    return _stored(spark, folder, USER)



def load_report_json(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Load the aggregate report from its responses' JSON files (``response_id``, ``path``) and return the stored rows.

    A response may come in several files.  The landed responses in ``folder`` give its status and arrival.  A failed or
    unreadable response is named in the log and the others load.
    """
    landed, spec = Landed(spark, folder), spec_for(AGGREGATE)
    warehouse = Warehouse(spark, new_run_dir(spark, "load-json"))
    read = cut_lineage(scan_json_arrays(files))
    judged = judge_files(landed.responses, read)
    rejected = judged.where(~F.col("accepted")).select("response_id", "http_status").distinct().orderBy("response_id")
    names = [f"response {r.response_id} (status {r.http_status})" for r in rejected.collect()]
    if names:
        log.warning("%s: rejected: %s", AGGREGATE, "; ".join(names))
    load_batch(warehouse, flatten_files(judged, read), landed.registry, AGGREGATE,
               dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
    return warehouse.read(spec).select(*table_schema(spec).fieldNames())


def load_shard_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Load user-level CSV shard files (``shard_uri``, ``path``) into day tables and return the stored rows.

    The landed responses in ``folder`` say which app and day each shard belongs to; unlisted shards are not loaded.
    """
    landed, spec = Landed(spark, folder), spec_for(USER)
    warehouse = Warehouse(spark, new_run_dir(spark, "load-shards"))
    fields = [c for c in USER_SHARD_SCHEMA.fieldNames() if c != "shard_uri"]
    typed = read_user_shards(landed.responses, scan_shards(files, fields))
    load_batch(warehouse, typed, landed.registry, USER, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
    return warehouse.read(spec).select(*table_schema(spec).fieldNames())


# Incremental merges of later deliveries.

UPSERT_SPLIT = dt.datetime(2026, 3, 25)
LATE_BATCH_DAY = dt.date(2026, 3, 30)


def upsert_latest(spark: SparkSession, folder: str, split: dt.datetime = UPSERT_SPLIT) -> DataFrame:
    """Impression table built from deliveries before ``split``, then merged with the later ones.

    The merge rewrites only the partitions the later batch touches or moves keys away from; the
    result equals a single load of every delivery.
    """
    warehouse = full_load(spark, folder, IMPRESSION, received_before=split,
                          import_date=dt.datetime.combine(split.date(), dt.time(0, 0)))
    later = Landed(spark, folder, received_from=split)
    load_batch(warehouse, later.typed_impressions(), later.registry, IMPRESSION,
               import_date=dt.datetime.combine(LATE_BATCH_DAY, dt.time(6, 0)))
    spec = spec_for(IMPRESSION)
    return warehouse.read(spec).select(*table_schema(spec).fieldNames())


def replace_tables_atomically(spark: SparkSession, folder: str, split: dt.datetime = UPSERT_SPLIT) -> DataFrame:
    """What readers see of the impression tables before a merge, after it stopped half-way, and after its rerun.

    Per stage, app and report day: rows, revenue and newest delivery.  The first reader opens the tables before the
    merge and reads them after it, and still gets the old rows.
    """
    spec, later = spec_for(IMPRESSION), Landed(spark, folder, received_from=split)
    warehouse = full_load(spark, folder, IMPRESSION, received_before=split, import_date=split)

    def merge_later(stop: bool) -> None:
        load_batch(warehouse, later.typed_impressions(), later.registry, IMPRESSION,
                   import_date=dt.datetime.combine(LATE_BATCH_DAY, dt.time(6, 0)), stop_before_publish=stop)

    seen = {"before": warehouse.read(spec)}
    try:
        merge_later(stop=True)
    except StopBeforePublish as stopped:
        log.info("%s", stopped)
    seen["stopped"] = warehouse.read(spec)
    merge_later(stop=False)
    seen["finished"] = warehouse.read(spec)
    rows = reduce(DataFrame.unionByName, [r.select(F.lit(stage).alias("stage"), "appKey", "date", "revenue", "import_time") for stage, r in seen.items()])
    return rows.groupBy("stage", "appKey", "date").agg(
        F.count("*").alias("impressions"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.max("import_time").alias("last_import"))


WITHDRAWN_DAYS = (dt.date(2026, 3, 20), dt.date(2026, 3, 30))


def withdraw_deliveries(spark: SparkSession, folder: str, days: tuple[dt.date, ...] = WITHDRAWN_DAYS) -> DataFrame:
    """Impression tables after all deliveries received on ``days`` are taken back out of a full load.

    A key kept from such a delivery returns to its newest other version, or disappears if it has none.
    """
    warehouse, landed, spec = full_load(spark, folder, IMPRESSION), Landed(spark, folder), spec_for(IMPRESSION)
    deliveries = route(landed.typed_impressions(), landed.registry, IMPRESSION)
    withdraw(warehouse, deliveries, F.to_date("import_time").isin(*days), spec)
    return warehouse.read(spec).select(*table_schema(spec).fieldNames())


def affected_partitions(spark: SparkSession, folder: str, day: dt.date = LATE_BATCH_DAY) -> DataFrame:
    """The (app, day) partitions a batch received on ``day`` must rewrite, with row counts before and after."""
    from adtally.plans.upsert import merge, partition_counts, plan_merge

    start = dt.datetime.combine(day, dt.time(0, 0))
    spec = spec_for(IMPRESSION)
    existing = keep_columns(Landed(spark, folder, received_before=start).loaded(IMPRESSION), "existing")
    late = Landed(spark, folder, received_before=start + dt.timedelta(days=1), received_from=start)
    batch = route(late.typed_impressions(), late.registry, IMPRESSION)
    grain = ["appKey", "date"]
    # The apps and the calendar bound them, so that no stored row is shuffled to find its partition.
    affected = F.broadcast(cut_lineage(plan_merge(existing, batch, spec, grain)))
    merged = merge(existing, batch, affected, spec, grain)
    return partition_counts(existing, merged, affected, grain)


def export_batch_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated user-level rows as a CSV snapshot and read the snapshot back."""
    from adtally.sources.files import export_csv, read_csv_snapshot

    spec = spec_for(USER)
    rows = Landed(spark, folder).loaded(USER).select(*spec.columns)
    path = new_run_dir(spark, "snapshot") + "/user_level.csv"
    export_csv(rows, path)
    return read_csv_snapshot(spark, path, spec.schema)


# Reference statements (see adtally.plans.reference_sql).

LOAD_AGGREGATE_REPORT_SQL = with_base("SELECT * FROM loaded_aggregate")

LOAD_IMPRESSION_REPORT_SQL = with_base("SELECT * FROM loaded_impressions")

WITHDRAW_DELIVERIES_SQL = LOAD_IMPRESSION_REPORT_SQL.replace(
    "report_responses", "(SELECT * FROM report_responses WHERE received_at::DATE NOT IN ('2026-03-20', '2026-03-30'))")

LOAD_USER_REPORT_SQL = with_base("SELECT * FROM loaded_user")

EXPORT_BATCH_CSV_SQL = with_base("SELECT * EXCLUDE (destination) FROM loaded_user")

_STAGE_SQL = """SELECT '{}' AS stage, appKey, date, count(*) AS impressions, coalesce(sum(revenue), 0) AS revenue,
  max(import_time) AS last_import FROM ({}) GROUP BY ALL"""
_BEFORE_SQL = LOAD_IMPRESSION_REPORT_SQL.replace(
    "report_responses", "(SELECT * FROM report_responses WHERE received_at < TIMESTAMP '2026-03-25')")

REPLACE_TABLES_ATOMICALLY_SQL = " UNION ALL ".join([
    _STAGE_SQL.format("before", _BEFORE_SQL), _STAGE_SQL.format("stopped", _BEFORE_SQL), _STAGE_SQL.format("finished", LOAD_IMPRESSION_REPORT_SQL)])
