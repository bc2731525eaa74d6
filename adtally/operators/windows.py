"""Load windows from the ledger watermark: resume day, retention clamp, date spine and request URIs.

The ledger is append-only load history; its greatest ``data_date`` per report and app is the
watermark a run resumes on.  Old rows written per report (null ``appKey``) count for every app.
All of this is control-table work: one row per (report, app), never per delivered row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import date_spine, lit_date, ntz_micros
from adtally.operators.joins import null_safe_join
from adtally.operators.registry import registered_pairs
from adtally.specs import AGGREGATE, DETAIL_REPORTS, IMPRESSION, USER

# Default offsets of a scheduled run: reports are final two days after the report day, and the
# detail service keeps thirteen days back from the run day.
END_LAG_DAYS = 2
RETENTION_DAYS = 13

# Service endpoints and the aggregate report's fixed request parameters.
DETAIL_BASE_URIS = {
    IMPRESSION: "https://api.example.test/adRevenueMeasurements/v4?",
    USER: "https://api.example.test/userAdRevenue/v3?",
}
USER_REPORT_SUFFIX = "&reportType=1"
AGGREGATE_BASE_URI = "https://api.example.test/stats?"
AGGREGATE_METRICS_PARAM = ("revenue,eCPM,impressions,completions,clicks,clickThroughRate,adSourceChecks,"
                           "adSourceResponses,adSourceAvailabilityRate,impressionPerEngagedSessions")
AGGREGATE_BREAKDOWNS_PARAM = "date,app,platform,country,adSource,adUnits,instance,att,idfa,abTest"


class WindowError(ValueError):
    """A requested window is reversed (start after end)."""


def last_loaded_date(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Watermark per registered (report_name, appKey): greatest ledger day for the app or for the report."""
    per_pair = ledger.groupBy("report_name", "appKey").agg(F.max("data_date").alias("app_last"))
    per_report = (per_pair.where(F.col("appKey").isNull())
                  .select("report_name", F.col("app_last").alias("report_last")))
    pairs = registered_pairs(registry).select("report_name", "appKey")
    with_app = pairs.join(per_pair.where(F.col("appKey").isNotNull()), ["report_name", "appKey"], "left")
    with_report = with_app.join(per_report, "report_name", "left")
    return with_report.select("report_name", "appKey",
                              F.greatest("app_last", "report_last").alias("last_date"))


def last_loaded_before_runs(ledger: DataFrame, registry: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """The watermark that each daily run found: one row per run_date and registered (report_name, appKey)."""
    pairs = registered_pairs(registry).select("report_name", "appKey")
    runs = pairs.withColumn("run_date", F.explode(date_spine(lit_date(first_run), lit_date(last_run))))
    # A load shows from the first run after its day.
    shows = F.greatest(lit_date(first_run), F.date_add(F.to_date("import_date"), 1))
    loads = ledger.where(F.col("import_date").isNotNull()).groupBy("report_name", "appKey", shows.alias("run_date")).agg(
        F.max("data_date").alias("app_last"))
    of_reports = loads.where(F.col("appKey").isNull()).select("report_name", "run_date", F.col("app_last").alias("report_last"))
    known = runs.join(loads, ["report_name", "appKey", "run_date"], "left").join(of_reports, ["report_name", "run_date"], "left")
    so_far = Window.partitionBy("report_name", "appKey").orderBy("run_date")
    return known.select("run_date", "report_name", "appKey", F.max(F.greatest("app_last", "report_last")).over(so_far).alias("last_date"))


def resolve_window(watermarks: DataFrame, as_of: dt.date | Column, start_override: dt.date | None = None,
                   end_override: dt.date | None = None, retention_days: int = RETENTION_DAYS,
                   end_lag_days: int = END_LAG_DAYS) -> DataFrame:
    """Start, end, days cut by retention and status per (report_name, appKey).

    Overrides replace the watermark and the default end.  Detail reports start no earlier than
    ``as_of - retention_days``.  A reversed override is an error raised before anything runs; a
    window emptied by the clamp or by a watermark past the end has status ``empty``.  ``as_of`` may be
    a column of ``watermarks``; a ``run_date`` column is kept.
    """
    if start_override and end_override and start_override > end_override:
        raise WindowError(f"start {start_override} is after end {end_override}")
    as_of_col = as_of if isinstance(as_of, Column) else lit_date(as_of)
    default_end = F.date_sub(as_of_col, end_lag_days)
    raw_start = (lit_date(start_override) if start_override
                 else F.coalesce(F.col("last_date"), default_end))
    end = lit_date(end_override) if end_override else default_end
    floor = F.date_sub(as_of_col, retention_days)
    is_detail = F.col("report_name").isin(*DETAIL_REPORTS)
    start = F.when(is_detail, F.greatest(raw_start, floor)).otherwise(raw_start)
    days_cut = F.when(is_detail, F.greatest(F.datediff(floor, raw_start), F.lit(0))).otherwise(F.lit(0))
    kept = [c for c in watermarks.columns if c == "run_date"]
    out = watermarks.select(*kept, "report_name", "appKey", start.alias("start_date"), end.alias("end_date"),
                            days_cut.cast("int").alias("days_cut"))
    return out.withColumn("status", F.when(F.col("start_date") > F.col("end_date"), F.lit("empty"))
                          .otherwise(F.lit("ok")))


def detail_uri(report_name: Column, app: Column, day: Column) -> Column:
    base = F.when(report_name == IMPRESSION, F.lit(DETAIL_BASE_URIS[IMPRESSION])).otherwise(
        F.lit(DETAIL_BASE_URIS[USER]))
    uri = F.concat(base, F.lit("appKey="), app, F.lit("&date="), F.date_format(day, "yyyy-MM-dd"))
    return F.when(report_name == USER, F.concat(uri, F.lit(USER_REPORT_SUFFIX))).otherwise(uri)


def aggregate_uri(start: Column, end: Column) -> Column:
    return F.concat(F.lit(AGGREGATE_BASE_URI), F.lit("startDate="), F.date_format(start, "yyyy-MM-dd"),
                    F.lit("&endDate="), F.date_format(end, "yyyy-MM-dd"),
                    F.lit(f"&metrics={AGGREGATE_METRICS_PARAM}&breakdowns={AGGREGATE_BREAKDOWNS_PARAM}"))


def plan_requests(windows: DataFrame) -> DataFrame:
    """One request per detail (report, app, day) in an ok window, plus one aggregate request.

    The aggregate request spans from the earliest reporting_api start to the common end; a reversed
    aggregate window gives no request.
    """
    detail = (windows.where(F.col("report_name").isin(*DETAIL_REPORTS) & (F.col("status") == "ok"))
              .select("report_name", "appKey", F.explode(date_spine(F.col("start_date"), F.col("end_date")))
                      .alias("request_date"), "start_date", "end_date")
              .withColumn("uri", detail_uri(F.col("report_name"), F.col("appKey"), F.col("request_date"))))
    aggregate = (windows.where(F.col("report_name") == AGGREGATE)
                 .groupBy().agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
                 .where(F.col("start_date").isNotNull() & (F.col("start_date") <= F.col("end_date")))
                 .select(F.lit(AGGREGATE).alias("report_name"), F.lit(None).cast("string").alias("appKey"),
                         F.lit(None).cast("date").alias("request_date"), "start_date", "end_date",
                         aggregate_uri(F.col("start_date"), F.col("end_date")).alias("uri")))
    return detail.unionByName(aggregate)


def ledger_load_history(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("report_name", "appKey").agg(
        F.count("*").alias("loads"),
        F.sum("rows_imported").alias("rows_imported"),
        F.min("data_date").alias("first_day"),
        F.max("data_date").alias("last_day"),
        F.max("import_date").alias("last_import"),
        (F.count("*") - F.count_distinct("data_date")).alias("reruns"),
        F.count(F.when(F.col("data_date").isNull() | F.col("import_date").isNull(), 1)).alias("missing_dates"))


def watermark_regressions(ledger: DataFrame) -> DataFrame:
    """Ledger rows recording a day no later than the greatest day of strictly earlier loads of the pair."""
    earlier = (Window.partitionBy("report_name", "appKey").orderBy(ntz_micros(F.col("import_date")))
               .rangeBetween(Window.unboundedPreceding, -1))
    with_prev = ledger.withColumn("previous_max", F.max("data_date").over(earlier))
    return (with_prev.where(F.col("data_date") <= F.col("previous_max"))
            .select("report_name", "appKey", "import_date", "data_date", "previous_max", "rows_imported"))


def expected_days(registry: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every registered (report_name, appKey) times every day of the span."""
    pairs = registered_pairs(registry).select("report_name", "appKey")
    return pairs.select("report_name", "appKey",
                        F.explode(date_spine(lit_date(first_day), lit_date(last_day))).alias("date"))


def missing_days(expected: DataFrame, present: DataFrame, newest: DataFrame) -> DataFrame:
    """Expected (report, app, day) with no loaded row, with the newest detail verdict for that day."""
    absent = null_safe_join(expected, present, ["report_name", "appKey", "date"], "left_anti")
    verdicts = newest.select("report_name", "appKey", F.col("report_date").alias("date"), "newest_verdict")
    return null_safe_join(absent, verdicts, ["report_name", "appKey", "date"], "left")
