"""Scheduled runs: resume every (report, app) from the ledger, fetch its window and load it.

A run resolves each registered pair's window from the ledger watermark (or from overrides for a
backfill), answers every detail request with its newest response received before the day after
the run, answers every aggregate day with the newest usable pull whose window covers it, and loads
what was delivered.  Pairs with an error answer load nothing and are reported; the run raises
after the others are written, so nothing that succeeded waits for a failed app.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from adtally.functions.dates import date_spine, lit_ntz
from adtally.functions.payloads import OK
from adtally.operators import windows as W
from adtally.operators.aggregate_records import flatten_aggregate_records
from adtally.operators.joins import null_safe_join
from adtally.operators.registry import route
from adtally.operators.responses import newest_detail_answer, usable_aggregate_responses
from adtally.operators.shards import read_shards
from adtally.plans.history import RUN_WINDOWS_SQL
from adtally.plans.inputs import Landed
from adtally.plans.loads import StopBeforeLedger, ledger_rows, set_undated_aside
from adtally.plans.reference_sql import with_base
from adtally.plans.tables import Warehouse
from adtally.plans.upsert import upsert
from adtally.session import cut_lineage, new_run_dir
from adtally.specs import AGGREGATE, DETAIL_REPORTS, REPORT_NAMES, spec_for

AS_OF = dt.date(2026, 3, 30)
DETAIL_BACKFILL_WINDOW = (dt.date(2026, 3, 12), dt.date(2026, 3, 20))
BACKFILL_WINDOW = (dt.date(2026, 3, 5), dt.date(2026, 3, 12))

STATUS_COLUMNS = ["report_name", "appKey", "start_date", "end_date", "status", "data_date", "rows_imported"]


class RunFailed(RuntimeError):
    """Some requests of a run were answered with error payloads; everything else was loaded."""

    def __init__(self, message: str, status: DataFrame):
        super().__init__(message)
        self.status = status


@dataclass
class RunResult:
    status: DataFrame
    failed_requests: list[str] = field(default_factory=list)
    warehouse: Warehouse | None = None


def _detail_batch(landed: Landed, windows: DataFrame, report_name: str, cutoff: dt.datetime):
    """Typed rows answering the requests of one detail report, and the pairs whose answers failed."""
    requests = (W.plan_requests(windows.where(F.col("report_name") == report_name))
                .where(F.col("report_name") == report_name)
                .select("report_name", "appKey", F.col("request_date").alias("report_date")))
    answers = newest_detail_answer(landed.responses, lit_ntz(cutoff)).where(
        F.col("report_name") == report_name)
    matched = cut_lineage(null_safe_join(requests, answers.select(
        "report_name", "appKey", "report_date", "response_id", "verdict", "code"),
        ["report_name", "appKey", "report_date"], "inner"))
    failed = matched.where(F.col("verdict") != OK)
    failed_pairs = failed.select("report_name", "appKey").distinct()
    chosen = null_safe_join(matched.where(F.col("verdict") == OK), failed_pairs, ["report_name", "appKey"],
                            "left_anti").select("response_id")
    responses = landed.responses.join(chosen, "response_id", "left_semi")
    rows = read_shards(responses, landed.table("impression_shards" if report_name == "impression_level"
                                               else "user_shards"), report_name)
    described = [f"{r.report_name} {r.appKey} {r.report_date}: response {r.response_id} {r.verdict} {r.code}"
                 for r in failed.orderBy("appKey", "report_date").collect()]
    return rows, failed_pairs, described


def _aggregate_batch(landed: Landed, windows: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Flattened rows answering each registered app's aggregate days from the newest covering pull."""
    usable = usable_aggregate_responses(landed.responses).where(
        F.col("received_at") < lit_ntz(cutoff))
    per_day = (usable.select("response_id", "received_at",
                             F.explode(date_spine(F.col("window_start"), F.col("window_end"))).alias("date"))
               .groupBy("date").agg(F.max_by("response_id", F.struct("received_at", "response_id"))
                                    .alias("response_id")))
    flat = flatten_aggregate_records(landed.responses, landed.stat_records, keep_response=True)
    chosen = flat.join(per_day, ["response_id", "date"], "left_semi")
    app_windows = windows.where((F.col("report_name") == AGGREGATE) & (F.col("status") == "ok")).select(
        "appKey", "start_date", "end_date")
    in_window = chosen.join(app_windows, "appKey", "inner").where(
        F.col("date").between(F.col("start_date"), F.col("end_date")))
    return in_window.select(*spec_for(AGGREGATE).columns)


def run_load(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, start_override: dt.date | None = None,
             end_override: dt.date | None = None, reports: tuple[str, ...] = REPORT_NAMES,
             warehouse: Warehouse | None = None, import_date: dt.datetime | None = None,
             stop_before_ledger: bool = False, raise_on_failure: bool = True) -> RunResult:
    """One scheduled (or backfill) run over the landed responses in ``folder``.

    A new warehouse starts with the landed ledger as its history.  ``import_date`` stamps the
    ledger rows (pass it explicitly to make a rerun reproduce them); ``stop_before_ledger`` stops
    after the table writes, as a crash would.
    """
    if start_override and end_override and start_override > end_override:
        raise W.WindowError(f"start {start_override} is after end {end_override}")
    landed = Landed(spark, folder)
    if warehouse is None:
        warehouse = Warehouse(spark, new_run_dir(spark, "run"))
        warehouse.seed_ledger(landed.ledger)
    import_date = import_date or dt.datetime.combine(as_of, dt.time(6, 0))
    cutoff = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(0, 0))
    registry = landed.registry
    windows = cut_lineage(W.resolve_window(W.last_loaded_date(warehouse.read_ledger(), registry), as_of,
                                           start_override, end_override)
                          .where(F.col("report_name").isin(*reports)))
    statuses, pending_ledger, failures = [], [], []
    for report_name in reports:
        spec = spec_for(report_name)
        if report_name in DETAIL_REPORTS:
            rows, failed_pairs, described = _detail_batch(landed, windows, report_name, cutoff)
            failures.extend(described)
        else:
            rows = _aggregate_batch(landed, windows, cutoff)
            failed_pairs = spark.createDataFrame([], "report_name string, appKey string")
        routed = route(rows, registry, report_name).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ledger, dated = set_undated_aside(cut_lineage(ledger_rows(routed, report_name, import_date)), routed)
            upsert(warehouse, dated, spec)
        finally:
            routed.unpersist()
        pending_ledger.append(ledger)
        pair_windows = windows.where(F.col("report_name") == report_name)
        status = (null_safe_join(pair_windows, ledger.select("appKey", "data_date", "rows_imported"), ["appKey"], "left")
                  .join(failed_pairs.withColumn("failed", F.lit(True)), ["report_name", "appKey"], "left"))
        statuses.append(status.select(
            "report_name", "appKey", "start_date", "end_date",
            F.when(F.col("failed"), F.lit("failed")).when(F.col("rows_imported") > 0, F.lit("loaded"))
            .otherwise(F.lit("empty")).alias("status"),
            F.when(~F.coalesce(F.col("failed"), F.lit(False)), F.col("data_date")).alias("data_date"),
            F.when(~F.coalesce(F.col("failed"), F.lit(False)), F.col("rows_imported")).alias("rows_imported")))
    if stop_before_ledger:
        raise StopBeforeLedger("stopped after the table writes, before the ledger write")
    for ledger in pending_ledger:
        warehouse.append_ledger(ledger)
    status = statuses[0]
    for more in statuses[1:]:
        status = status.unionByName(more)
    status = cut_lineage(status)
    if failures and raise_on_failure:
        raise RunFailed("requests answered with error payloads: " + "; ".join(failures), status)
    return RunResult(status=status, failed_requests=failures, warehouse=warehouse)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The run of 2026-03-30: per report and registered app, its window, status and what it loaded.

    Failed requests are listed in the run result; this report returns the status of every pair,
    failed ones included, instead of raising.
    """
    return run_load(spark, folder, AS_OF, raise_on_failure=False).status


def backfill_range(spark: SparkSession, folder: str) -> DataFrame:
    """A requested reload of 2026-03-05 to 2026-03-12; detail reports clamp to retention and load nothing."""
    start, end = BACKFILL_WINDOW
    return run_load(spark, folder, AS_OF, start_override=start, end_override=end, raise_on_failure=False).status


def backfill_detail_range(spark: SparkSession, folder: str) -> DataFrame:
    """A requested reload of 2026-03-12 to 2026-03-20 of both detail reports, whose start is clamped to retention.

    Per report and registered app: the window, what it loaded, the rows stored for it afterwards, and its watermark.
    """
    start, end = DETAIL_BACKFILL_WINDOW
    run = run_load(spark, folder, AS_OF, start_override=start, end_override=end, reports=DETAIL_REPORTS, raise_on_failure=False)
    stored = [run.warehouse.read(spec_for(name)).groupBy("appKey").agg(F.count("*").alias("stored"))
              .withColumn("report_name", F.lit(name)) for name in DETAIL_REPORTS]
    marks = W.last_loaded_date(run.warehouse.read_ledger(), Landed(spark, folder).registry)
    keys = ["report_name", "appKey"]
    out = null_safe_join(null_safe_join(run.status, reduce(DataFrame.unionByName, stored), keys, "left"),
                         marks.select(*keys, "last_date"), keys, "left")
    return out.select(*run.status.columns,
                      F.when(F.col("status") == "loaded", F.col("stored")).otherwise(F.lit(0)).cast("bigint").alias("rows_stored"), "last_date")


def restart_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """A user-level run stopped before its ledger write, then rerun unchanged; returns the tables after."""
    landed = Landed(spark, folder)
    warehouse = Warehouse(spark, new_run_dir(spark, "restart"))
    warehouse.seed_ledger(landed.ledger)
    stamp = dt.datetime.combine(AS_OF, dt.time(6, 0))
    try:
        run_load(spark, folder, AS_OF, reports=("user_level",), warehouse=warehouse, import_date=stamp,
                 stop_before_ledger=True, raise_on_failure=False)
    except StopBeforeLedger:
        pass
    run_load(spark, folder, AS_OF, reports=("user_level",), warehouse=warehouse, import_date=stamp,
             raise_on_failure=False)
    return warehouse.read(spec_for("user_level"))




# Reference statement: after the rerun the user-level tables hold the deduplicated rows of the
# newest answers to the run's requests, for every pair whose answers were all usable.
RESTART_AFTER_FAILURE_SQL = with_base(f"""WITH {RUN_WINDOWS_SQL},
answers AS (
  SELECT report_name, appKey, report_date, arg_max(response_id, (received_at, response_id)) AS response_id,
    arg_max(verdict, (received_at, response_id)) AS verdict
  FROM verdicts WHERE report_name = 'user_level' AND received_at < TIMESTAMP '2026-03-31 00:00:00' GROUP BY ALL),
answered AS (
  SELECT a.* FROM answers a JOIN windows w ON w.report_name = a.report_name AND w.appKey = a.appKey
  WHERE a.report_date BETWEEN w.start_date AND w.end_date),
usable AS (
  SELECT response_id FROM answered a
  WHERE a.verdict = 'ok' AND NOT EXISTS (SELECT 1 FROM answered f WHERE f.appKey = a.appKey AND f.verdict <> 'ok')),
run_rows AS (SELECT * FROM typed_user WHERE response_id IN (SELECT response_id FROM usable)),
kept AS (
  SELECT * EXCLUDE (rn, response_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_unit, advertising_id, advertising_id_type, user_id, segment,
      placement, ad_network, AB_Testing, appKey, date
      ORDER BY import_time DESC NULLS LAST, revenue DESC NULLS LAST, impressions DESC NULLS LAST) AS rn
    FROM run_rows) WHERE rn = 1)
SELECT k.*, g.destination FROM kept k
JOIN registry g ON g.appKey = k.appKey AND g.report_name = 'user_level' AND g.destination IS NOT NULL""")


def _run_status_sql(windows_cte: str, cutoff: str = "2026-03-31 00:00:00") -> str:
    """Status rows of a run whose windows are given by ``windows_cte`` (a CTE named ``windows``)."""
    return with_base(f"""WITH {windows_cte},
win AS (SELECT *, start_date <= end_date AS open FROM windows),
req AS (
  SELECT w.report_name, w.appKey, CAST(g.d AS DATE) AS day
  FROM win w, generate_series(w.start_date, w.end_date, INTERVAL 1 DAY) g(d)
  WHERE w.report_name IN ('impression_level', 'user_level') AND w.open),
ans AS (
  SELECT report_name, appKey, report_date, arg_max(response_id, (received_at, response_id)) AS rid,
    arg_max(verdict, (received_at, response_id)) AS verdict
  FROM verdicts WHERE report_name IN ('impression_level', 'user_level') AND received_at < TIMESTAMP '{cutoff}'
  GROUP BY ALL),
matched AS (
  SELECT r.report_name, r.appKey, a.rid, a.verdict FROM req r
  JOIN ans a ON a.report_name = r.report_name AND a.appKey = r.appKey AND a.report_date = r.day),
failed AS (SELECT DISTINCT report_name, appKey FROM matched WHERE verdict <> 'ok'),
detail_rows AS (
  SELECT 'impression_level' AS report_name, t.appKey, t.date FROM typed_impressions t
  JOIN matched m ON m.rid = t.response_id AND m.report_name = 'impression_level' AND m.verdict = 'ok'
  UNION ALL
  SELECT 'user_level', t.appKey, t.date FROM typed_user t
  JOIN matched m ON m.rid = t.response_id AND m.report_name = 'user_level' AND m.verdict = 'ok'),
agg_choice AS (
  SELECT CAST(g.d AS DATE) AS day, arg_max(v.response_id, (v.received_at, v.response_id)) AS rid
  FROM verdicts v, generate_series(v.window_start, v.window_end, INTERVAL 1 DAY) g(d)
  WHERE v.report_name = 'reporting_api' AND v.verdict = 'ok' AND v.received_at < TIMESTAMP '{cutoff}'
  GROUP BY 1),
agg_rows AS (
  SELECT 'reporting_api' AS report_name, f.appKey, f.date FROM flat_aggregate f
  JOIN agg_choice c ON c.rid = f.response_id AND c.day = f.date
  JOIN win w ON w.report_name = 'reporting_api' AND w.appKey = f.appKey AND w.open
    AND f.date BETWEEN w.start_date AND w.end_date),
delivered AS (
  SELECT report_name, appKey, max(date) AS data_date, count(*) AS n
  FROM (SELECT * FROM detail_rows UNION ALL SELECT * FROM agg_rows) GROUP BY ALL)
SELECT w.report_name, w.appKey, w.start_date, w.end_date,
  CASE WHEN f.appKey IS NOT NULL THEN 'failed' WHEN d.n > 0 THEN 'loaded' ELSE 'empty' END AS status,
  CASE WHEN f.appKey IS NULL THEN d.data_date END AS data_date,
  CASE WHEN f.appKey IS NULL THEN d.n END AS rows_imported
FROM win w
LEFT JOIN failed f ON f.report_name = w.report_name AND f.appKey = w.appKey
LEFT JOIN delivered d ON d.report_name = w.report_name AND d.appKey = w.appKey""")


INCREMENTAL_LOAD_SQL = _run_status_sql(RUN_WINDOWS_SQL)

BACKFILL_RANGE_SQL = _run_status_sql("""windows AS (
  SELECT report_name, appKey,
    CASE WHEN report_name IN ('impression_level', 'user_level') THEN DATE '2026-03-17' ELSE DATE '2026-03-05' END
      AS start_date,
    DATE '2026-03-12' AS end_date
  FROM registry WHERE destination IS NOT NULL)""")
