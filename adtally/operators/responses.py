"""Operators over landed service responses: verdicts, manifests and per-request history.

The responses table holds one row per service answer and is small next to the shard rows it
describes (one row per request attempt), so its derived frames are cheap join partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import ntz_hours_between
from adtally.functions.payloads import ERROR, INVALID, OK, error_code, manifest_urls, verdict
from adtally.specs import AGGREGATE, DETAIL_REPORTS

REQUEST = ["report_name", "appKey", "report_date"]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response with its ``verdict`` (ok, error, invalid) and error ``code`` text."""
    return responses.withColumns({
        "verdict": verdict(F.col("report_name"), F.col("http_status"), F.col("body")),
        "code": error_code(F.col("body")),
    })


def detect_error_payloads(responses: DataFrame) -> DataFrame:
    return classify_responses(responses).select("response_id", "report_name", "appKey", "report_date",
                                                "http_status", "verdict", "code")


def usable_detail_responses(responses: DataFrame) -> DataFrame:
    """Detail responses with verdict ``ok`` and their parsed ``urls`` array."""
    return (classify_responses(responses)
            .where(F.col("report_name").isin(*DETAIL_REPORTS) & (F.col("verdict") == OK))
            .withColumn("urls", manifest_urls(F.col("body"))))


def usable_aggregate_responses(responses: DataFrame) -> DataFrame:
    """reporting_api responses with verdict ``ok`` (status 200, null body or a body without ``code``)."""
    return (classify_responses(responses)
            .where((F.col("report_name") == AGGREGATE) & (F.col("verdict") == OK))
            .select("response_id", "window_start", "window_end", "received_at"))


def expand_manifest(responses: DataFrame) -> DataFrame:
    """One row per shard listed by a usable detail response, with its 0-based ``position``."""
    return (usable_detail_responses(responses)
            .select("response_id", "report_name", "appKey", "report_date", "received_at",
                    F.posexplode("urls").alias("position", "shard_uri"))
            .withColumn("position", F.col("position").cast("int")))


def latest_response_per_request(responses: DataFrame) -> DataFrame:
    """Per detail request: attempts, the newest response and its verdict, and the newest usable one."""
    classified = (classify_responses(responses).where(F.col("report_name").isin(*DETAIL_REPORTS))
                  .withColumn("shards", F.size(manifest_urls(F.col("body")))))
    newest = F.max_by(F.struct("response_id", "verdict"), F.struct("received_at", "response_id"))
    ok = F.col("verdict") == OK
    newest_ok = F.max_by(F.when(ok, F.struct("response_id", "received_at", "shards")),
                         F.when(ok, F.struct("received_at", "response_id")))
    return (classified.groupBy(*REQUEST)
            .agg(F.count("*").alias("attempts"), newest.alias("n"), newest_ok.alias("o"))
            .select(*REQUEST, "attempts",
                    F.col("n.response_id").alias("newest_response_id"), F.col("n.verdict").alias("newest_verdict"),
                    F.col("o.response_id").alias("ok_response_id"), F.col("o.received_at").alias("ok_received_at"),
                    F.col("o.shards").cast("int").alias("ok_shards")))


def failed_request_report(responses: DataFrame) -> DataFrame:
    """Per detail request with a failure: attempts, failures, distinct codes, and recovery after the last failure."""
    classified = classify_responses(responses).where(F.col("report_name").isin(*DETAIL_REPORTS))
    failed = F.col("verdict").isin(ERROR, INVALID)
    per_request = classified.groupBy(*REQUEST).agg(
        F.count("*").alias("attempts"),
        F.count(F.when(failed, 1)).alias("failures"),
        F.array_sort(F.collect_set(F.when(failed, F.col("code")))).alias("codes"),
        F.max(F.when(failed, F.col("received_at"))).alias("last_failure"),
        F.max(F.when(F.col("verdict") == OK, F.col("received_at"))).alias("last_ok"),
    )
    return (per_request.where(F.col("failures") > 0)
            .select(*REQUEST, "attempts", "failures", "codes",
                    F.coalesce(F.col("last_ok") > F.col("last_failure"), F.lit(False)).alias("recovered")))


def delivery_lag(responses: DataFrame) -> DataFrame:
    """First and last usable delivery per detail request, and hours from the end of the day to the first."""
    usable = usable_detail_responses(responses)
    day_end = F.date_add("report_date", 1).cast("timestamp_ntz")
    return (usable.groupBy(*REQUEST)
            .agg(F.min("received_at").alias("first_ok_at"), F.max("received_at").alias("last_ok_at"),
                 F.count("*").alias("pulls"))
            .withColumn("first_lag_hours", ntz_hours_between(day_end, F.col("first_ok_at"))))


def newest_detail_answer(responses: DataFrame, received_before) -> DataFrame:
    """For each detail request, its newest response received before a cut-off, with verdict and urls."""
    classified = (classify_responses(responses)
                  .where(F.col("report_name").isin(*DETAIL_REPORTS) & (F.col("received_at") < received_before)))
    ranked = classified.withColumn(
        "rn", F.row_number().over(Window.partitionBy(*REQUEST).orderBy(F.col("received_at").desc(),
                                                                     F.col("response_id").desc())))
    return ranked.where("rn = 1").drop("rn").withColumn("urls", manifest_urls(F.col("body")))
