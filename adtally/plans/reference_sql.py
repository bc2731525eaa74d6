"""Plain SQL statements of what the jobs compute, for checking them on small data with another engine.

The statements read the landed tables under their own names (``report_responses``,
``stat_records``, ``impression_shards``, ``user_shards``, ``load_ledger``, ``app_registry``) and
restate each job's result directly from them: response verdicts, typed rows, newest row per key,
then the job's own grouping.  They are written for DuckDB and are used by the test suite only.
"""

from __future__ import annotations

# Shared derived inputs, as common table expressions.
BASE_CTES = r"""
registry AS (SELECT DISTINCT appKey, report_name, destination, app_name FROM app_registry),
parsed AS (
  SELECT r.*, CASE WHEN json_valid(r.body) THEN r.body END AS j FROM report_responses r),
objects AS (
  SELECT p.*, coalesce(json_type(p.j) = 'OBJECT', false) AS body_object FROM parsed p),
classified AS (
  SELECT o.*,
    coalesce(list_contains(json_keys(CASE WHEN o.body_object THEN o.j END), 'code'), false) AS has_code,
    json_extract_string(CASE WHEN o.body_object THEN o.j END, '$.code') AS code,
    json_extract_string(CASE WHEN o.body_object AND json_type(CASE WHEN o.body_object THEN o.j END, '$.urls') = 'ARRAY'
                             THEN o.j END, '$.urls[*]') AS urls
  FROM objects o),
verdicts AS (
  SELECT c.*,
    CASE WHEN c.http_status IS DISTINCT FROM 200 OR c.has_code THEN 'error'
         WHEN c.body IS NOT NULL AND NOT c.body_object THEN 'invalid'
         WHEN c.report_name IN ('impression_level', 'user_level') AND c.urls IS NULL THEN 'invalid'
         ELSE 'ok' END AS verdict
  FROM classified c),
manifest AS (
  SELECT response_id, report_name, appKey, report_date, received_at,
         CAST(generate_subscripts(urls, 1) - 1 AS INTEGER) AS position, unnest(urls) AS shard_uri
  FROM verdicts WHERE verdict = 'ok' AND report_name IN ('impression_level', 'user_level')),
shard_map AS (
  SELECT DISTINCT response_id, report_name, appKey, report_date, received_at, shard_uri FROM manifest),
typed_impressions AS (
  SELECT m.response_id,
    strptime(s.event_timestamp, '%Y-%m-%d %H:%M:%S') AS event_timestamp, s.advertising_id, s.advertising_vendor_id,
    s.user_id, s.ad_unit, s.ad_network, s.instance_name, s.country, s.placement, s.segment, s.AB_Testing,
    CAST(CAST(s.revenue AS DECIMAL(38,18)) AS DOUBLE) AS revenue, s.facebook_encrypted_cpm,
    m.appKey, m.report_date AS date, m.received_at AS import_time
  FROM impression_shards s JOIN shard_map m ON m.shard_uri = s.shard_uri AND m.report_name = 'impression_level'),
typed_user AS (
  SELECT m.response_id,
    s.ad_unit, s.advertising_id, s.advertising_id_type, s.user_id, s.segment, s.placement, s.ad_network,
    s.AB_Testing, CAST(s.impressions AS BIGINT) AS impressions,
    CAST(CAST(s.revenue AS DECIMAL(38,18)) AS DOUBLE) AS revenue,
    m.appKey, m.report_date AS date, m.received_at AS import_time
  FROM user_shards s JOIN shard_map m ON m.shard_uri = s.shard_uri AND m.report_name = 'user_level'),
flat_source AS (
  SELECT r.*, v.received_at,
    unnest(CASE WHEN len(r.data) > 0 THEN r.data ELSE [NULL] END) AS el
  FROM stat_records r
  JOIN verdicts v ON v.response_id = r.response_id AND v.report_name = 'reporting_api' AND v.verdict = 'ok'),
flat_aggregate AS (
  SELECT response_id, CAST(date AS DATE) AS date, appKey, platform, adUnits, att, idfa, abTest,
    instanceName, instanceId, bundleId, appName, providerName,
    el.revenue AS revenue, el.eCPM AS eCPM, el.impressions AS impressions, el.videoCompletions AS videoCompletions,
    el.clicks AS clicks, el.impressionPerEngagedSessions AS impressionPerEngagedSessions,
    el.adSourceChecks AS adSourceChecks, el.adSourceResponses AS adSourceResponses,
    el.adSourceAvailabilityRate AS adSourceAvailabilityRate, el.clickThroughRate AS clickThroughRate,
    el.countryCode AS countryCode, received_at AS import_time
  FROM flat_source),
dedup_impressions AS (
  SELECT * EXCLUDE (rn, response_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_timestamp, advertising_id, advertising_vendor_id, user_id,
      ad_unit, ad_network, instance_name, country, placement, segment, AB_Testing, appKey
      ORDER BY import_time DESC NULLS LAST, revenue DESC NULLS LAST, facebook_encrypted_cpm DESC NULLS LAST,
      date DESC NULLS LAST) AS rn FROM typed_impressions) WHERE rn = 1),
dedup_user AS (
  SELECT * EXCLUDE (rn, response_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_unit, advertising_id, advertising_id_type, user_id, segment,
      placement, ad_network, AB_Testing, appKey, date
      ORDER BY import_time DESC NULLS LAST, revenue DESC NULLS LAST, impressions DESC NULLS LAST) AS rn
    FROM typed_user) WHERE rn = 1),
dedup_aggregate AS (
  SELECT * EXCLUDE (rn, response_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, appKey, platform, adUnits, att, idfa, abTest, instanceName,
      instanceId, bundleId, appName, providerName, countryCode
      ORDER BY import_time DESC NULLS LAST, revenue DESC NULLS LAST, eCPM DESC NULLS LAST,
      impressions DESC NULLS LAST, videoCompletions DESC NULLS LAST, clicks DESC NULLS LAST,
      impressionPerEngagedSessions DESC NULLS LAST, adSourceChecks DESC NULLS LAST,
      adSourceResponses DESC NULLS LAST, adSourceAvailabilityRate DESC NULLS LAST,
      clickThroughRate DESC NULLS LAST) AS rn FROM flat_aggregate) WHERE rn = 1),
loaded_aggregate AS (
  SELECT d.*, g.destination FROM dedup_aggregate d
  JOIN registry g ON g.appKey = d.appKey AND g.report_name = 'reporting_api' AND g.destination IS NOT NULL),
loaded_impressions AS (
  SELECT d.*, g.destination FROM dedup_impressions d
  JOIN registry g ON g.appKey = d.appKey AND g.report_name = 'impression_level' AND g.destination IS NOT NULL),
loaded_user AS (
  SELECT d.*, g.destination FROM dedup_user d
  JOIN registry g ON g.appKey = d.appKey AND g.report_name = 'user_level' AND g.destination IS NOT NULL),
app_daily AS (
  SELECT appKey, date, count(*) AS impressions, coalesce(sum(revenue), 0) AS revenue,
    count(DISTINCT advertising_id) AS devices,
    CASE WHEN count(DISTINCT advertising_id) > 0 THEN coalesce(sum(revenue), 0) / count(DISTINCT advertising_id) END
      AS revenue_per_device
  FROM dedup_impressions GROUP BY appKey, date)
"""


def with_base(body: str) -> str:
    """A full statement: the shared inputs followed by ``body`` (a SELECT, optionally with more CTEs)."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + BASE_CTES.strip() + ",\n" + body[5:]
    return "WITH " + BASE_CTES.strip() + "\n" + body
