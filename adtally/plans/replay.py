"""A chain of daily runs from an empty start, each resuming where the last one left off.

What a run finds depends only on which responses had arrived by the end of its day, and where it starts only on the
runs before it.  So the whole chain is worked out first, from one row for each request and run, and the delivered rows
are then read and merged once, not once for each run.  Keeping the newest row of each key makes that the same.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import date_spine, lit_date
from adtally.operators.aggregate_records import flatten_aggregate_records
from adtally.operators.joins import null_safe_join
from adtally.operators.registry import registered_pairs, route
from adtally.operators.responses import usable_aggregate_responses, usable_detail_responses
from adtally.operators.shards import read_shards, rows_per_request
from adtally.operators.windows import END_LAG_DAYS, RETENTION_DAYS
from adtally.plans.history import RUN_SPAN
from adtally.plans.inputs import Landed
from adtally.plans.tables import Warehouse
from adtally.plans.upsert import upsert
from adtally.session import cut_lineage, new_run_dir
from adtally.specs import AGGREGATE, DETAIL_REPORTS, IMPRESSION, spec_for

PAIR = ["report_name", "appKey"]
OUTCOME = "run_date: date, start_date: date, end_date: date, status: string, data_date: date, rows_imported: bigint"


def _seen_by_runs(responses: DataFrame, day: str, first_run: dt.date, last_run: dt.date, within: int | None = None) -> DataFrame:
    """Each response once for every run that knows it and can ask for its ``day``, which ``within`` days may lie back."""
    first = F.greatest(lit_date(first_run), F.to_date("received_at"), F.date_add(day, END_LAG_DAYS))
    last = F.least(lit_date(last_run), F.date_add(day, within)) if within else lit_date(last_run)
    return responses.withColumn("run_date", F.explode(date_spine(first, last)))


def answers(landed: Landed, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """report_name, appKey, day, run_date, response_id and rows: what answers the request of each day at each run.

    A detail request is answered by its newest usable response; without one it has no row here.  A day of the aggregate
    report is answered by the newest usable response that covers it; apps without rows in it have no row here.
    """
    newest = F.max_by("response_id", F.struct("received_at", "response_id")).alias("response_id")
    detail = usable_detail_responses(landed.responses).select(*PAIR, F.col("report_date").alias("day"), "received_at", "response_id")
    detail = _seen_by_runs(detail, "day", first_run, last_run, RETENTION_DAYS).groupBy(*PAIR, "day", "run_date").agg(newest)
    rows = rows_per_request(landed.responses, landed.impression_shards, landed.user_shards).select("response_id", "rows")
    covering = usable_aggregate_responses(landed.responses).withColumn("day", F.explode(date_spine(F.col("window_start"), F.col("window_end"))))
    covering = _seen_by_runs(covering, "day", first_run, last_run).groupBy("day", "run_date").agg(newest)
    flat = flatten_aggregate_records(landed.responses, landed.stat_records, keep_response=True)
    counts = flat.groupBy("response_id", "appKey", F.col("date").alias("day")).agg(F.count("*").alias("rows"))
    columns = [*PAIR, "day", "run_date", "response_id", "rows"]
    aggregate = covering.join(counts, ["response_id", "day"]).withColumn("report_name", F.lit(AGGREGATE))
    return detail.join(rows, "response_id").select(*columns).unionByName(aggregate.select(*columns))


def _chain(first_run: dt.date, last_run: dt.date) -> Callable:
    """All runs of one report and app, in order; its answers are at most one row for each day and run."""

    @F.udf(f"array<struct<{OUTCOME}>>")
    def follow(report, found):
        rows = {(f.run_date, f.day): f.rows for f in found if f.rows is not None}
        detail, mark, out = report in DETAIL_REPORTS, None, []
        for k in range((last_run - first_run).days + 1):
            run = first_run + dt.timedelta(days=k)
            end = run - dt.timedelta(days=END_LAG_DAYS)
            start = max(mark or end, run - dt.timedelta(days=RETENTION_DAYS)) if detail else mark or end
            days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
            delivered = [d for d in days if rows.get((run, d))]
            if detail and any((run, d) not in rows for d in days):
                out.append((run, start, end, "failed", None, None))
            elif not delivered:
                out.append((run, start, end, "empty", None, None))
            else:
                out.append((run, start, end, "loaded", delivered[-1], sum(rows[run, d] for d in delivered)))
                mark = max(mark or delivered[-1], delivered[-1])
        return out

    return follow


def follow_runs(pairs: DataFrame, found: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Each run's outcome for every pair of report and app, from what answers its requests (see :func:`answers`).

    Pairs are dealt to all cores by number: their bytes are too few for Spark to spread them, and most of the time goes
    into following the runs.
    """
    dealt = pairs.join(found, PAIR, "left").repartition(pairs.sparkSession.sparkContext.defaultParallelism, *PAIR)
    per_pair = dealt.groupBy(*PAIR).agg(F.collect_list(F.struct("run_date", "day", "rows")).alias("found"))
    runs = per_pair.select(*PAIR, F.inline(_chain(first_run, last_run)("report_name", "found")))
    return runs.select("run_date", *PAIR, "start_date", "end_date", "status", "data_date", "rows_imported")


def replay(landed: Landed, warehouse: Warehouse, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Load into a new warehouse what daily runs would have loaded; returns each run's outcome per report and app.

    A run loads a report and app only if every request of its window has a usable response by the end of the run's day.
    A failed one keeps its watermark, so that the next run asks for its days again.
    """
    found = cut_lineage(answers(landed, first_run, last_run))
    pairs = registered_pairs(landed.registry).select(*PAIR)
    chain = cut_lineage(follow_runs(pairs, found, first_run, last_run))
    loaded = chain.where("status = 'loaded'")
    used = found.where("rows > 0").join(loaded.select(*PAIR, "run_date", "start_date", "end_date"), [*PAIR, "run_date"])
    used = cut_lineage(used.where("day between start_date and end_date").select(*PAIR, F.col("day").alias("date"), "response_id").distinct())
    for report in (AGGREGATE, *DETAIL_REPORTS):
        own, spec = used.where(F.col("report_name") == report), spec_for(report)
        if report == AGGREGATE:
            flat = flatten_aggregate_records(landed.responses, landed.stat_records, keep_response=True)
            rows = null_safe_join(flat, own.select("response_id", "appKey", "date"), ["response_id", "appKey", "date"], "left_semi").select(*spec.columns)
        else:
            shards = landed.impression_shards if report == IMPRESSION else landed.user_shards
            rows = read_shards(landed.responses.join(own, "response_id", "left_semi"), shards, report)
        upsert(warehouse, route(rows, landed.registry, report), spec)
    at_six = (F.col("run_date").cast("timestamp_ntz") + F.expr("INTERVAL 6 HOURS")).alias("import_date")
    warehouse.append_ledger(loaded.select("data_date", at_six, "report_name", "rows_imported", "appKey", F.lit(None).cast("long").alias("batch_id")))
    return chain


def replay_daily_runs(spark: SparkSession, folder: str, first_run: dt.date = RUN_SPAN[0], last_run: dt.date = RUN_SPAN[1]) -> DataFrame:
    """A month of scheduled runs from an empty start: per run, report and registered app, its window and what it loaded."""
    return replay(Landed(spark, folder), Warehouse(spark, new_run_dir(spark, "replay")), first_run, last_run)
