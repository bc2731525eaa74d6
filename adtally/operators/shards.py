"""Type landed detail-report shard rows and stamp them with the request that delivered them.

Shard rows are the bulk of the data.  They are joined to the manifest of usable responses (one row
per listed shard, far smaller than the rows) on ``shard_uri``; adaptive execution turns that join
into a broadcast once the manifest's runtime size is known to be under the broadcast threshold and
keeps a shuffle join beyond it.  Parsing stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.parsing import decimal_ok, parse_money, parse_timestamp, parse_whole, timestamp_ok, whole_ok
from adtally.operators.responses import expand_manifest, usable_detail_responses
from adtally.specs import IMPRESSION, IMPRESSION_SPEC, USER, USER_SPEC, spec_for

STAMP = ["response_id", "appKey", "report_date", "received_at"]


def shard_manifest(responses: DataFrame, report_name: str) -> DataFrame:
    """Listed shards of usable responses of one detail report, one row per (response, shard)."""
    # The stamp columns are functions of response_id, so a plain distinct (a hash aggregate) keeps
    # one row per (response, shard) even when a manifest lists a shard twice.
    return (expand_manifest(responses).where(F.col("report_name") == report_name)
            .select(*STAMP, "shard_uri").distinct())


def _typed_columns(report_name: str) -> list:
    shard = F.col("shard_uri")
    spec = spec_for(report_name)
    typed = []
    for field in spec.schema.fields:
        name = field.name
        if name == "event_timestamp":
            typed.append(parse_timestamp(F.col(name), shard).alias(name))
        elif name == "revenue":
            typed.append(parse_money(F.col(name), shard).alias(name))
        elif name == "impressions":
            typed.append(parse_whole(F.col(name), shard).alias(name))
        elif name == "appKey":
            typed.append(F.col("stamp_appKey").alias(name))
        elif name == "date":
            typed.append(F.col("report_date").alias(name))
        elif name == "import_time":
            typed.append(F.col("received_at").alias(name))
        else:
            typed.append(F.col(name).alias(name))
    return typed


def read_shards(responses: DataFrame, shard_rows: DataFrame, report_name: str, keep_response: bool = False) -> DataFrame:
    """Typed rows of shards listed by usable responses of ``report_name``; unlisted shards are dropped.

    ``appKey`` and ``date`` come from the request, ``import_time`` from the response's arrival.
    Repeated rows stay.  With ``keep_response`` the delivering ``response_id`` is kept as a first
    column, for per-delivery reports.
    """
    manifest = shard_manifest(responses, report_name).withColumnRenamed("appKey", "stamp_appKey")
    joined = shard_rows.join(manifest, "shard_uri", "inner")
    cols = _typed_columns(report_name)
    if keep_response:
        cols = [F.col("response_id")] + cols
    return joined.select(*cols)


def read_impression_shards(responses: DataFrame, impression_shards: DataFrame, keep_response: bool = False) -> DataFrame:
    return read_shards(responses, impression_shards, IMPRESSION, keep_response)


def read_user_shards(responses: DataFrame, user_shards: DataFrame, keep_response: bool = False) -> DataFrame:
    return read_shards(responses, user_shards, USER, keep_response)


def _bad_value(report_name: str):
    checks = []
    if report_name == IMPRESSION:
        checks.append(F.col("event_timestamp").isNotNull() & ~timestamp_ok(F.col("event_timestamp")))
    if report_name == USER:
        checks.append(F.col("impressions").isNotNull() & ~whole_ok(F.col("impressions")))
    checks.append(F.col("revenue").isNotNull() & ~decimal_ok(F.col("revenue")))
    bad = checks[0]
    for check in checks[1:]:
        bad = bad | check
    return bad


def check_shard_types(responses: DataFrame, impression_shards: DataFrame, user_shards: DataFrame) -> DataFrame:
    """Per shard: rows, rows whose text does not fit the declared types, and whether a usable response lists it."""
    parts = []
    for report_name, rows in ((IMPRESSION, impression_shards), (USER, user_shards)):
        listed = shard_manifest(responses, report_name).select("shard_uri").distinct().withColumn("listed", F.lit(True))
        counts = (rows.groupBy("shard_uri")
                  .agg(F.count("*").alias("rows"), F.count(F.when(_bad_value(report_name), 1)).alias("bad_rows")))
        parts.append(counts.join(listed, "shard_uri", "left")
                     .select(F.lit(report_name).alias("report_name"), "shard_uri", "rows", "bad_rows",
                             F.coalesce(F.col("listed"), F.lit(False)).alias("listed")))
    return parts[0].unionByName(parts[1])


def duplicate_rows_report(responses: DataFrame, impression_shards: DataFrame, user_shards: DataFrame) -> DataFrame:
    """Per usable detail delivery: rows, distinct rows over all typed columns (nulls equal) and repeats."""
    parts = []
    for report_name, rows, spec in ((IMPRESSION, impression_shards, IMPRESSION_SPEC), (USER, user_shards, USER_SPEC)):
        typed = read_shards(responses, rows, report_name, keep_response=True)
        # Equal rows meet in one task and are counted there, so that no task has to hold an input split to find them.
        counted = typed.repartition("response_id", *spec.key).groupBy("response_id", *spec.columns).agg(F.count("*").alias("copies"))
        # A response has one app and one day.
        parts.append(counted.groupBy("response_id", "appKey", F.col("date").alias("report_date"))
                     .agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"))
                     .withColumn("report_name", F.lit(report_name)))
    return (parts[0].unionByName(parts[1])
            .select("response_id", "report_name", "appKey", "report_date", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated")))


def rows_per_request(responses: DataFrame, impression_shards: DataFrame, user_shards: DataFrame) -> DataFrame:
    """Rows delivered by each usable detail response, including responses that delivered none."""
    usable = usable_detail_responses(responses).select("response_id", "report_name", "appKey", "report_date",
                                                       F.size("urls").cast("int").alias("shards"))
    counted = []
    for report_name, rows in ((IMPRESSION, impression_shards), (USER, user_shards)):
        per_shard = rows.groupBy("shard_uri").agg(F.count("*").alias("n"))
        counted.append(shard_manifest(responses, report_name).join(per_shard, "shard_uri", "inner")
                       .groupBy("response_id").agg(F.sum("n").alias("rows")))
    delivered = counted[0].unionByName(counted[1])
    return (usable.join(delivered, "response_id", "left")
            .select("response_id", "report_name", "appKey", "report_date", "shards",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
