"""Jobs over landed deliveries: response verdicts, manifests, typed rows and dedup.

Each job takes a session and the folder of landed tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import dedup as dedup_ops
from adtally.operators import responses as resp_ops
from adtally.operators import shards as shard_ops
from adtally.operators.registry import lookup_destination as lookup_destination_op
from adtally.operators.registry import registered_pairs
from adtally.operators.registry import validate_registry as validate_registry_op
from adtally.plans.inputs import Landed
from adtally.plans.reference_sql import with_base
from adtally.specs import AGGREGATE, IMPRESSION, USER


def detect_error_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict (ok, error, invalid) and error code of every landed response."""
    return resp_ops.detect_error_payloads(Landed(spark, folder).responses)


def expand_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shards listed by every usable detail response, with their position in the manifest."""
    return resp_ops.expand_manifest(Landed(spark, folder).responses)


def latest_response_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Per detail request: attempts, newest response and verdict, newest usable response."""
    return resp_ops.latest_response_per_request(Landed(spark, folder).responses)


def failed_request_report(spark: SparkSession, folder: str) -> DataFrame:
    """Detail requests that failed at least once: failures, codes and whether they recovered."""
    return resp_ops.failed_request_report(Landed(spark, folder).responses)


def delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """First and last usable delivery of every detail request, and the lag after the report day."""
    return resp_ops.delivery_lag(Landed(spark, folder).responses)


def rows_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Rows pulled by each usable detail response, zero included."""
    landed = Landed(spark, folder)
    return shard_ops.rows_per_request(landed.responses, landed.impression_shards, landed.user_shards)


def check_shard_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: rows, rows that do not fit the declared types, and whether a usable response lists it."""
    landed = Landed(spark, folder)
    return shard_ops.check_shard_types(landed.responses, landed.impression_shards, landed.user_shards)


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows within each usable detail delivery."""
    landed = Landed(spark, folder)
    return shard_ops.duplicate_rows_report(landed.responses, landed.impression_shards, landed.user_shards)


def read_impression_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Typed impression-level rows, stamped with app, requested day and delivery time."""
    return Landed(spark, folder).typed_impressions()


def read_user_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Typed user-level rows, stamped with app, requested day and delivery time."""
    return Landed(spark, folder).typed_user()


def flatten_aggregate_records(spark: SparkSession, folder: str) -> DataFrame:
    """One flat 24-column row per country element of every usable aggregate record."""
    return Landed(spark, folder).flat_aggregate()


def dedup_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Newest aggregate row per 13-column breakdown key, all apps."""
    return Landed(spark, folder).dedup_aggregate()


def dedup_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Newest impression row per 12-column key across day partitions, all apps."""
    return Landed(spark, folder).dedup_impressions()


def dedup_user_level(spark: SparkSession, folder: str) -> DataFrame:
    """Newest user-level row per 10-column key, all apps."""
    return Landed(spark, folder).dedup_user_level()


def impression_day_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Impression keys delivered under several report days and the day they end up in."""
    landed = Landed(spark, folder)
    return dedup_ops.impression_day_moves(landed.typed_impressions(), landed.impression_shards.count())


def restated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """User-level keys whose counters changed between deliveries."""
    return dedup_ops.restated_rows(Landed(spark, folder).typed_user())


def dropped_keys(spark: SparkSession, folder: str) -> DataFrame:
    """User-level keys omitted by the newest pull of their day; the table keeps their older row."""
    landed = Landed(spark, folder)
    return dedup_ops.dropped_keys(landed.typed_user(), landed.user_shards.count())


def validate_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry problems: null destinations, missing report entries, unknown report names."""
    return validate_registry_op(Landed(spark, folder).registry)


def delivered_pairs(landed: Landed, keep_response: bool = False) -> DataFrame:
    """(report_name, appKey[, response_id, date]) of every delivered row of the three reports."""
    cols = ["report_name", "appKey"] + (["response_id", "date"] if keep_response else [])
    parts = [landed.typed(name, keep_response).withColumn("report_name", F.lit(name)).select(*cols)
             for name in (AGGREGATE, IMPRESSION, USER)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def lookup_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Destination, or discarded / error, for every delivered (report, app) pair, with row counts."""
    landed = Landed(spark, folder)
    return lookup_destination_op(delivered_pairs(landed), landed.registry)


def ledger_rows_per_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger row each delivery would record per routable app: greatest day delivered, rows appended."""
    landed = Landed(spark, folder)
    delivered = delivered_pairs(landed, keep_response=True)
    per_delivery = delivered.groupBy("response_id", "report_name", "appKey").agg(
        F.max("date").alias("data_date"), F.count("*").alias("rows_imported"))
    ok_pairs = registered_pairs(landed.registry).select("report_name", "appKey")
    return per_delivery.join(ok_pairs, ["report_name", "appKey"], "left_semi").select(
        "response_id", "report_name", "appKey", "data_date", "rows_imported")


# Reference statements of the jobs above, over the landed tables (see adtally.plans.reference_sql).

DETECT_ERROR_PAYLOADS_SQL = with_base("""
SELECT response_id, report_name, appKey, report_date, http_status, verdict, code FROM verdicts""")

EXPAND_MANIFEST_SQL = with_base("""
SELECT response_id, report_name, appKey, report_date, received_at, position, shard_uri FROM manifest""")

LATEST_RESPONSE_PER_REQUEST_SQL = with_base("""
SELECT report_name, appKey, report_date, count(*) AS attempts,
  arg_max(response_id, (received_at, response_id)) AS newest_response_id,
  arg_max(verdict, (received_at, response_id)) AS newest_verdict,
  arg_max(response_id, (received_at, response_id)) FILTER (WHERE verdict = 'ok') AS ok_response_id,
  max(received_at) FILTER (WHERE verdict = 'ok') AS ok_received_at,
  CAST(arg_max(len(urls), (received_at, response_id)) FILTER (WHERE verdict = 'ok') AS INTEGER) AS ok_shards
FROM verdicts WHERE report_name IN ('impression_level', 'user_level')
GROUP BY report_name, appKey, report_date""")

FAILED_REQUEST_REPORT_SQL = with_base("""
SELECT report_name, appKey, report_date, count(*) AS attempts,
  count(*) FILTER (WHERE verdict <> 'ok') AS failures,
  coalesce(list_sort(list_distinct(list(code) FILTER (WHERE verdict <> 'ok' AND code IS NOT NULL))), []) AS codes,
  coalesce(max(received_at) FILTER (WHERE verdict = 'ok') > max(received_at) FILTER (WHERE verdict <> 'ok'), false)
    AS recovered
FROM verdicts WHERE report_name IN ('impression_level', 'user_level')
GROUP BY report_name, appKey, report_date HAVING count(*) FILTER (WHERE verdict <> 'ok') > 0""")

DELIVERY_LAG_SQL = with_base("""
SELECT report_name, appKey, report_date, min(received_at) AS first_ok_at, max(received_at) AS last_ok_at,
  count(*) AS pulls,
  epoch_us(min(received_at) - CAST(report_date + 1 AS TIMESTAMP)) / 3600000000.0 AS first_lag_hours
FROM verdicts WHERE verdict = 'ok' AND report_name IN ('impression_level', 'user_level')
GROUP BY report_name, appKey, report_date""")

ROWS_PER_REQUEST_SQL = with_base("""
WITH delivered AS (
  SELECT m.response_id, count(*) AS n FROM shard_map m
  JOIN (SELECT shard_uri, 'impression_level' AS report_name FROM impression_shards
        UNION ALL SELECT shard_uri, 'user_level' FROM user_shards) s
    ON s.shard_uri = m.shard_uri AND s.report_name = m.report_name
  GROUP BY m.response_id)
SELECT v.response_id, v.report_name, v.appKey, v.report_date, CAST(len(v.urls) AS INTEGER) AS shards,
  coalesce(d.n, 0) AS rows
FROM verdicts v LEFT JOIN delivered d USING (response_id)
WHERE v.verdict = 'ok' AND v.report_name IN ('impression_level', 'user_level')""")

CHECK_SHARD_TYPES_SQL = with_base("""
WITH listed AS (SELECT DISTINCT report_name, shard_uri FROM shard_map),
shards AS (
  SELECT 'impression_level' AS report_name, shard_uri,
    (event_timestamp IS NOT NULL AND try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL)
    OR (revenue IS NOT NULL AND TRY_CAST(revenue AS DECIMAL(38,18)) IS NULL) AS bad
  FROM impression_shards
  UNION ALL
  SELECT 'user_level', shard_uri,
    (impressions IS NOT NULL AND TRY_CAST(impressions AS BIGINT) IS NULL)
    OR (revenue IS NOT NULL AND TRY_CAST(revenue AS DECIMAL(38,18)) IS NULL)
  FROM user_shards)
SELECT s.report_name, s.shard_uri, count(*) AS rows, count(*) FILTER (WHERE bad) AS bad_rows,
  bool_or(l.shard_uri IS NOT NULL) AS listed
FROM shards s LEFT JOIN listed l ON l.shard_uri = s.shard_uri AND l.report_name = s.report_name
GROUP BY s.report_name, s.shard_uri""")

DUPLICATE_ROWS_REPORT_SQL = with_base("""
WITH per_response AS (
  SELECT response_id, 'impression_level' AS report_name, any_value(appKey) AS appKey, any_value(date) AS report_date,
    count(*) AS rows, count(DISTINCT (event_timestamp, advertising_id, advertising_vendor_id, user_id, ad_unit,
      ad_network, instance_name, country, placement, segment, AB_Testing, revenue, facebook_encrypted_cpm, appKey,
      date, import_time)) AS distinct_rows
  FROM typed_impressions GROUP BY response_id
  UNION ALL
  SELECT response_id, 'user_level', any_value(appKey), any_value(date), count(*),
    count(DISTINCT (ad_unit, advertising_id, advertising_id_type, user_id, segment, placement, ad_network,
      AB_Testing, impressions, revenue, appKey, date, import_time))
  FROM typed_user GROUP BY response_id)
SELECT response_id, report_name, appKey, report_date, rows, distinct_rows, rows - distinct_rows AS repeated
FROM per_response""")

READ_IMPRESSION_SHARDS_SQL = with_base("SELECT * EXCLUDE (response_id) FROM typed_impressions")

READ_USER_SHARDS_SQL = with_base("SELECT * EXCLUDE (response_id) FROM typed_user")

FLATTEN_AGGREGATE_RECORDS_SQL = with_base("SELECT * EXCLUDE (response_id) FROM flat_aggregate")

DEDUP_AGGREGATE_SQL = with_base("SELECT * FROM dedup_aggregate")

DEDUP_IMPRESSIONS_SQL = with_base("SELECT * FROM dedup_impressions")

DEDUP_USER_LEVEL_SQL = with_base("SELECT * FROM dedup_user")

IMPRESSION_DAY_MOVES_SQL = with_base("""
SELECT t.event_timestamp, t.advertising_id, t.advertising_vendor_id, t.user_id, t.ad_unit, t.ad_network,
  t.instance_name, t.country, t.placement, t.segment, t.AB_Testing, t.appKey,
  min(t.date) AS first_date, any_value(d.date) AS final_date, count(DISTINCT t.date) AS dates, count(*) AS deliveries
FROM typed_impressions t JOIN dedup_impressions d
  ON t.event_timestamp IS NOT DISTINCT FROM d.event_timestamp AND t.advertising_id IS NOT DISTINCT FROM d.advertising_id
  AND t.advertising_vendor_id IS NOT DISTINCT FROM d.advertising_vendor_id AND t.user_id IS NOT DISTINCT FROM d.user_id
  AND t.ad_unit IS NOT DISTINCT FROM d.ad_unit AND t.ad_network IS NOT DISTINCT FROM d.ad_network
  AND t.instance_name IS NOT DISTINCT FROM d.instance_name AND t.country IS NOT DISTINCT FROM d.country
  AND t.placement IS NOT DISTINCT FROM d.placement AND t.segment IS NOT DISTINCT FROM d.segment
  AND t.AB_Testing IS NOT DISTINCT FROM d.AB_Testing AND t.appKey IS NOT DISTINCT FROM d.appKey
GROUP BY ALL HAVING count(DISTINCT t.date) >= 2""")

_USER_KEY_MATCH = """t.ad_unit IS NOT DISTINCT FROM d.ad_unit AND t.advertising_id IS NOT DISTINCT FROM d.advertising_id
  AND t.advertising_id_type IS NOT DISTINCT FROM d.advertising_id_type AND t.user_id IS NOT DISTINCT FROM d.user_id
  AND t.segment IS NOT DISTINCT FROM d.segment AND t.placement IS NOT DISTINCT FROM d.placement
  AND t.ad_network IS NOT DISTINCT FROM d.ad_network AND t.AB_Testing IS NOT DISTINCT FROM d.AB_Testing
  AND t.appKey IS NOT DISTINCT FROM d.appKey AND t.date IS NOT DISTINCT FROM d.date"""

RESTATED_ROWS_SQL = with_base(f"""
SELECT t.ad_unit, t.advertising_id, t.advertising_id_type, t.user_id, t.segment, t.placement, t.ad_network,
  t.AB_Testing, t.appKey, t.date, count(DISTINCT (t.impressions, t.revenue)) AS versions,
  count(DISTINCT t.import_time) AS deliveries, min(t.revenue) AS min_revenue, max(t.revenue) AS max_revenue,
  any_value(d.revenue) AS final_revenue, any_value(d.impressions) AS final_impressions
FROM typed_user t JOIN dedup_user d ON {_USER_KEY_MATCH}
GROUP BY ALL HAVING count(DISTINCT (t.impressions, t.revenue)) >= 2""")

DROPPED_KEYS_SQL = with_base(f"""
WITH newest AS (SELECT appKey, date, max(import_time) AS newest_import FROM typed_user GROUP BY ALL),
flags AS (
  SELECT t.ad_unit, t.advertising_id, t.advertising_id_type, t.user_id, t.segment, t.placement, t.ad_network,
    t.AB_Testing, t.appKey, t.date, bool_or(t.import_time = n.newest_import) AS in_newest,
    max(t.import_time) AS last_import_time
  FROM typed_user t JOIN newest n ON t.appKey IS NOT DISTINCT FROM n.appKey AND t.date IS NOT DISTINCT FROM n.date
  GROUP BY ALL)
SELECT t.ad_unit, t.advertising_id, t.advertising_id_type, t.user_id, t.segment, t.placement, t.ad_network,
  t.AB_Testing, t.appKey, t.date, t.last_import_time, d.revenue AS kept_revenue
FROM flags t JOIN dedup_user d ON {_USER_KEY_MATCH}
WHERE NOT t.in_newest""")

VALIDATE_REGISTRY_SQL = with_base("""
SELECT appKey, report_name, 'null_destination' AS problem FROM registry WHERE destination IS NULL
UNION
SELECT a.appKey, r.report_name, 'missing_report' FROM (SELECT DISTINCT appKey FROM registry) a
  CROSS JOIN (VALUES ('reporting_api'), ('impression_level'), ('user_level')) r(report_name)
  WHERE NOT EXISTS (SELECT 1 FROM registry g WHERE g.appKey = a.appKey AND g.report_name = r.report_name)
UNION
SELECT appKey, report_name, 'unknown_report' FROM registry
  WHERE report_name NOT IN ('reporting_api', 'impression_level', 'user_level')""")

_DELIVERED_SQL = """delivered AS (
  SELECT 'reporting_api' AS report_name, appKey, response_id, date FROM flat_aggregate
  UNION ALL SELECT 'impression_level', appKey, response_id, date FROM typed_impressions
  UNION ALL SELECT 'user_level', appKey, response_id, date FROM typed_user)"""

LOOKUP_DESTINATION_SQL = with_base(f"""
WITH {_DELIVERED_SQL},
counts AS (SELECT report_name, appKey, count(*) AS rows FROM delivered GROUP BY ALL)
SELECT c.report_name, c.appKey, c.rows,
  CASE WHEN g.destination IS NOT NULL THEN 'ok'
       WHEN NOT EXISTS (SELECT 1 FROM registry k WHERE k.appKey = c.appKey) THEN 'discarded'
       ELSE 'error' END AS status,
  g.destination
FROM counts c LEFT JOIN registry g ON g.appKey = c.appKey AND g.report_name = c.report_name
  AND g.destination IS NOT NULL""")

LEDGER_ROWS_PER_DELIVERY_SQL = with_base(f"""
WITH {_DELIVERED_SQL}
SELECT d.response_id, d.report_name, d.appKey, max(d.date) AS data_date, count(*) AS rows_imported
FROM delivered d JOIN registry g ON g.appKey = d.appKey AND g.report_name = d.report_name
  AND g.destination IS NOT NULL
GROUP BY d.response_id, d.report_name, d.appKey""")
