"""Revenue and quality reports over the deduplicated (and, where stated, routed) report rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import rollups as R
from adtally.plans.inputs import Landed
from adtally.plans.reference_sql import with_base
from adtally.specs import AGGREGATE, AGGREGATE_SPEC, IMPRESSION, IMPRESSION_SPEC, USER, USER_SPEC

# Impression level.

def app_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, revenue and distinct devices per app and report day."""
    return R.app_daily_revenue(Landed(spark, folder).dedup_impressions())


def country_revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's share of its app's impression-level revenue, with its rank."""
    return R.country_revenue_mix(Landed(spark, folder).dedup_impressions())


def network_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each ad network's share of the day's impression-level revenue across apps."""
    return R.network_revenue_share(Landed(spark, folder).dedup_impressions())


def placement_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, revenue and eCPM per app, ad unit and placement."""
    return R.placement_revenue(Landed(spark, folder).dedup_impressions())


def revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative impression-level revenue per app by report day."""
    return R.revenue_running_total(app_daily_revenue(spark, folder))


def zero_device_share(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and revenue from the all-zero or missing advertising id, per app and day."""
    return R.zero_device_share(Landed(spark, folder).dedup_impressions())


def late_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Kept impressions whose event time falls outside the requested day, per app and day."""
    return R.late_impressions(Landed(spark, folder).dedup_impressions())


def top_apps_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-earning apps of each report day."""
    return R.top_apps_by_revenue(app_daily_revenue(spark, folder), 5)


def approx_daily_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct devices per app and day, exact for small counts."""
    return R.approx_daily_devices(Landed(spark, folder).dedup_impressions())


def impression_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each device per app, split where it pauses for more than 30 minutes."""
    return R.impression_sessions(Landed(spark, folder).dedup_impressions())


def true_up_user_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """User-level revenue scaled so that each app's day adds up to its aggregate report."""
    landed = Landed(spark, folder)
    return R.true_up_user_revenue(landed.dedup_user_level(), landed.dedup_aggregate())


def revenue_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly (Monday-start) revenue per app and its change from the week before."""
    return R.revenue_week_over_week(app_daily_revenue(spark, folder))


def hourly_impression_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Impression-level revenue, impressions and devices per app and event hour."""
    return R.hourly_impression_revenue(Landed(spark, folder).dedup_impressions())


def user_level_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Impression rows rolled up to the user-level grain: impression count and revenue per key."""
    return R.user_level_rollup(Landed(spark, folder).dedup_impressions(deal_by=R.USER_LEVEL_KEYS))


# User level.

def daily_network_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """What each registered app earned per day and ad network once restatements are resolved."""
    return R.daily_network_revenue(Landed(spark, folder).loaded(USER))


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """User-level revenue, impressions and devices per app, segment and test group."""
    return R.segment_revenue(Landed(spark, folder).dedup_user_level())


def top_devices_per_app(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-earning real devices of each app."""
    return R.top_devices_per_app(Landed(spark, folder).dedup_user_level(), 10)


def device_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of per-device revenue per app."""
    return R.device_revenue_quantiles(Landed(spark, folder).dedup_user_level())


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by days since first earning, per first-day cohort of devices."""
    return R.cohort_revenue(Landed(spark, folder).dedup_user_level())


def abtest_group_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per device of test groups A and B per app, and B's lift over A."""
    return R.abtest_group_comparison(Landed(spark, folder).dedup_user_level())


def restatement_revenue_delta(spark: SparkSession, folder: str) -> DataFrame:
    """How far restated user-level pulls moved each app-day's revenue from its first delivery."""
    landed = Landed(spark, folder)
    return R.restatement_revenue_delta(landed.typed_user(), landed.dedup_user_level())


# Aggregate report.

AGGREGATE_REPORT_WINDOW = (dt.date(2026, 3, 10), dt.date(2026, 3, 16))


def aggregate_report(spark: SparkSession, folder: str, start: dt.date = AGGREGATE_REPORT_WINDOW[0],
                     end: dt.date = AGGREGATE_REPORT_WINDOW[1]) -> DataFrame:
    """Loaded aggregate counters summed per app, platform, ad unit, source and country in a window."""
    return R.aggregate_report(Landed(spark, folder).loaded(AGGREGATE), start, end)


def ratio_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """eCPM, click-through and availability rates recomputed from summed counters."""
    return R.ratio_metrics(Landed(spark, folder).loaded(AGGREGATE))


def fill_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Ad source checks, responses and availability per day and source across registered apps."""
    return R.fill_rate_by_source(Landed(spark, folder).loaded(AGGREGATE))


def app_country_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate-report revenue and impressions per app, day and country."""
    return R.app_country_daily_revenue(Landed(spark, folder).loaded(AGGREGATE))


def instance_ecpm_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Ad instances ranked by eCPM within each app and ad unit."""
    return R.instance_ecpm_ranking(Landed(spark, folder).loaded(AGGREGATE))


def check_service_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Reported ratios that disagree with the service's own counters, per app and day."""
    return R.check_service_ratios(Landed(spark, folder).dedup_aggregate())


def counter_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rows whose counters exceed their base, per app and source."""
    return R.counter_anomalies(Landed(spark, folder).dedup_aggregate())


def unregistered_app_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine view of aggregate rows from apps missing from the registry."""
    landed = Landed(spark, folder)
    return R.unregistered_app_rows(landed.dedup_aggregate(), landed.registry)


# Cross-report.

def reconcile_aggregate_user_level(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate-report against user-level revenue and impressions per app and day."""
    landed = Landed(spark, folder)
    agg = landed.loaded(AGGREGATE).groupBy("appKey", "date").agg(
        F.sum("revenue").alias("agg_revenue"), F.sum("impressions").alias("agg_impressions"))
    user = landed.dedup_user_level().groupBy("appKey", "date").agg(
        F.sum("revenue").alias("user_revenue"), F.sum("impressions").alias("user_impressions"))
    joined = R.reconcile(agg, user, ["appKey", "date"])
    return joined.withColumn("revenue_gap", F.col("user_revenue") - F.col("agg_revenue"))


def reconcile_impression_user_level(spark: SparkSession, folder: str) -> DataFrame:
    """Impression-level against user-level totals per app, day and ad network."""
    landed = Landed(spark, folder)
    keys = ["appKey", "date", "ad_network"]
    imp = landed.dedup_impressions().groupBy(*keys).agg(
        F.count("*").alias("imp_impressions"), F.sum("revenue").alias("imp_revenue"))
    user = landed.dedup_user_level().groupBy(*keys).agg(
        F.sum("impressions").alias("user_impressions"), F.sum("revenue").alias("user_revenue"))
    joined = R.reconcile(imp, user, keys)
    return joined.withColumn("revenue_gap", F.col("user_revenue") - F.col("imp_revenue"))


def null_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts and distinct non-null values of every dedup key column of the three reports.

    Key columns are unpivoted into (column, value) pairs, reduced to distinct pairs with map-side
    combining, and only then counted, so no per-column distinct set is ever held in one task.
    """
    landed = Landed(spark, folder)
    parts = []
    for name, spec, rows in ((AGGREGATE, AGGREGATE_SPEC, landed.dedup_aggregate()),
                             (IMPRESSION, IMPRESSION_SPEC, landed.dedup_impressions()),
                             (USER, USER_SPEC, landed.dedup_user_level())):
        pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in spec.key)
        long = rows.select(F.expr(f"stack({len(spec.key)}, {pairs}) as (column_name, value)"))
        distinct = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
        parts.append(distinct.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
            F.count("value").alias("distinct_values")))
        # a report without rows still has its key columns
        columns = spark.createDataFrame([(name, c) for c in spec.key], "report_name string, column_name string")
        parts[-1] = columns.join(parts[-1], "column_name", "left").na.fill(0)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("report_name", "column_name", F.col("rows").cast("bigint"),
                      F.col("null_rows").cast("bigint"), "distinct_values")


# Reference statements of the reports above, over the landed tables (see adtally.plans.reference_sql).

APP_DAILY_REVENUE_SQL = with_base("SELECT * FROM app_daily")

COUNTRY_REVENUE_MIX_SQL = with_base("""
WITH c AS (SELECT appKey, country, coalesce(sum(revenue), 0) AS revenue, count(*) AS impressions
           FROM dedup_impressions GROUP BY ALL)
SELECT appKey, country, revenue, impressions,
  CASE WHEN sum(revenue) OVER (PARTITION BY appKey) <> 0 THEN revenue / sum(revenue) OVER (PARTITION BY appKey) END
    AS share,
  CAST(rank() OVER (PARTITION BY appKey ORDER BY revenue DESC) AS INTEGER) AS rank
FROM c""")

NETWORK_REVENUE_SHARE_SQL = with_base("""
WITH n AS (SELECT date, ad_network, count(*) AS impressions, coalesce(sum(revenue), 0) AS revenue
           FROM dedup_impressions GROUP BY ALL)
SELECT date, ad_network, impressions, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY date) <> 0 THEN revenue / sum(revenue) OVER (PARTITION BY date) END
    AS share
FROM n""")

PLACEMENT_REVENUE_SQL = with_base("""
SELECT appKey, ad_unit, placement, count(*) AS impressions, coalesce(sum(revenue), 0) AS revenue,
  1000 * coalesce(sum(revenue), 0) / count(*) AS eCPM
FROM dedup_impressions GROUP BY ALL""")

REVENUE_RUNNING_TOTAL_SQL = with_base("""
SELECT appKey, date, revenue AS day_revenue,
  sum(revenue) OVER (PARTITION BY appKey ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS cumulative_revenue,
  CAST(row_number() OVER (PARTITION BY appKey ORDER BY date) AS INTEGER) AS day_number
FROM app_daily""")

ZERO_DEVICE_SHARE_SQL = with_base("""
SELECT appKey, date, count(*) AS rows,
  count(*) FILTER (WHERE advertising_id = '00000000-0000-0000-0000-000000000000') AS zero_rows,
  count(*) FILTER (WHERE advertising_id IS NULL) AS null_rows,
  coalesce(sum(revenue), 0) AS revenue,
  coalesce(sum(revenue) FILTER (WHERE advertising_id = '00000000-0000-0000-0000-000000000000'), 0) AS zero_revenue,
  count(*) FILTER (WHERE advertising_id = '00000000-0000-0000-0000-000000000000') / count(*) AS zero_share
FROM dedup_impressions GROUP BY ALL""")

LATE_IMPRESSIONS_SQL = with_base("""
SELECT appKey, date, count(*) AS rows,
  count(*) FILTER (WHERE CAST(event_timestamp AS DATE) < date) AS before_day,
  count(*) FILTER (WHERE CAST(event_timestamp AS DATE) > date) AS after_day,
  coalesce(sum(revenue) FILTER (WHERE CAST(event_timestamp AS DATE) < date), 0) AS late_revenue
FROM dedup_impressions GROUP BY ALL""")

TOP_APPS_BY_REVENUE_SQL = with_base("""
SELECT date, rank, appKey, revenue FROM (
  SELECT date, appKey, revenue,
    CAST(row_number() OVER (PARTITION BY date ORDER BY revenue DESC, appKey ASC) AS INTEGER) AS rank
  FROM app_daily) WHERE rank <= 5""")

APPROX_DAILY_DEVICES_SQL = with_base("""
SELECT appKey, date, count(DISTINCT advertising_id) AS devices, count(*) AS impressions
FROM dedup_impressions GROUP BY ALL""")

REVENUE_WEEK_OVER_WEEK_SQL = with_base("""
WITH w AS (SELECT appKey, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(count(*) AS INTEGER) AS days,
                  sum(revenue) AS revenue FROM app_daily GROUP BY ALL)
SELECT a.appKey, a.week_start, a.days, a.revenue, p.revenue AS previous_revenue,
  CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0 THEN (a.revenue - p.revenue) / p.revenue END AS change
FROM w a LEFT JOIN w p ON p.appKey IS NOT DISTINCT FROM a.appKey AND p.week_start = a.week_start - INTERVAL 7 DAY""")

HOURLY_IMPRESSION_REVENUE_SQL = with_base("""
SELECT appKey, date_trunc('hour', event_timestamp) AS hour, count(*) AS impressions,
  coalesce(sum(revenue), 0) AS revenue, count(DISTINCT advertising_id) AS devices
FROM dedup_impressions GROUP BY ALL""")

USER_LEVEL_ROLLUP_SQL = with_base("""
SELECT ad_unit, advertising_id, user_id, segment, placement, ad_network, AB_Testing, appKey, date,
  count(*) AS impressions, sum(revenue) AS revenue
FROM dedup_impressions GROUP BY ALL""")

DAILY_NETWORK_REVENUE_SQL = with_base("""
SELECT date, appKey, ad_network, sum(impressions) AS impressions, sum(revenue) AS revenue,
  CASE WHEN sum(impressions) IS NULL OR sum(impressions) = 0 OR sum(revenue) IS NULL THEN 0
       ELSE 1000 * sum(revenue) / sum(impressions) END AS eCPM
FROM loaded_user GROUP BY ALL""")

SEGMENT_REVENUE_SQL = with_base("""
SELECT appKey, segment, AB_Testing, count(DISTINCT advertising_id) AS devices,
  CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions, coalesce(sum(revenue), 0) AS revenue,
  CASE WHEN count(DISTINCT advertising_id) > 0 THEN coalesce(sum(revenue), 0) / count(DISTINCT advertising_id) END
    AS revenue_per_device
FROM dedup_user GROUP BY ALL""")

_DEVICE_TOTALS_SQL = """device_totals AS (
  SELECT appKey, advertising_id, coalesce(sum(revenue), 0) AS revenue, sum(impressions) AS impressions
  FROM dedup_user
  WHERE advertising_id IS NOT NULL AND advertising_id <> '00000000-0000-0000-0000-000000000000'
  GROUP BY ALL)"""

TOP_DEVICES_PER_APP_SQL = with_base(f"""
WITH {_DEVICE_TOTALS_SQL}
SELECT appKey, rank, advertising_id, revenue, impressions FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY appKey ORDER BY revenue DESC, advertising_id ASC) AS INTEGER) AS rank
  FROM device_totals) WHERE rank <= 10""")

DEVICE_REVENUE_QUANTILES_SQL = with_base(f"""
WITH {_DEVICE_TOTALS_SQL}
SELECT appKey, count(*) AS devices, quantile_disc(revenue, 0.5) AS p50, quantile_disc(revenue, 0.9) AS p90,
  quantile_disc(revenue, 0.99) AS p99
FROM device_totals GROUP BY appKey""")

COHORT_REVENUE_SQL = with_base("""
WITH d AS (SELECT appKey, advertising_id, date, coalesce(sum(revenue), 0) AS revenue FROM dedup_user
           WHERE advertising_id IS NOT NULL AND advertising_id <> '00000000-0000-0000-0000-000000000000'
           GROUP BY ALL),
c AS (SELECT *, min(date) OVER (PARTITION BY appKey, advertising_id) AS cohort_date FROM d),
g AS (SELECT appKey, cohort_date, CAST(date - cohort_date AS INTEGER) AS day_offset, count(*) AS devices,
             sum(revenue) AS revenue FROM c GROUP BY ALL)
SELECT *, max(CASE WHEN day_offset = 0 THEN devices END) OVER (PARTITION BY appKey, cohort_date) AS cohort_size
FROM g""")

ABTEST_GROUP_COMPARISON_SQL = with_base("""
WITH g AS (
  SELECT appKey,
    count(DISTINCT advertising_id) FILTER (WHERE AB_Testing = 'A') AS devices_a,
    count(DISTINCT advertising_id) FILTER (WHERE AB_Testing = 'B') AS devices_b,
    coalesce(sum(revenue) FILTER (WHERE AB_Testing = 'A'), 0) AS revenue_a,
    coalesce(sum(revenue) FILTER (WHERE AB_Testing = 'B'), 0) AS revenue_b
  FROM dedup_user
  WHERE advertising_id IS NOT NULL AND advertising_id <> '00000000-0000-0000-0000-000000000000'
    AND AB_Testing IN ('A', 'B')
  GROUP BY appKey),
a AS (SELECT *, CASE WHEN devices_a > 0 THEN revenue_a / devices_a END AS arpu_a,
                CASE WHEN devices_b > 0 THEN revenue_b / devices_b END AS arpu_b FROM g)
SELECT *, CASE WHEN arpu_a IS NOT NULL AND arpu_b IS NOT NULL AND arpu_a <> 0 THEN arpu_b / arpu_a - 1 END AS lift
FROM a""")

AGGREGATE_REPORT_SQL = with_base("""
SELECT appKey, platform, adUnits, providerName, countryCode, sum(revenue) AS revenue, sum(impressions) AS impressions,
  sum(videoCompletions) AS videoCompletions, sum(clicks) AS clicks, sum(adSourceChecks) AS adSourceChecks,
  sum(adSourceResponses) AS adSourceResponses
FROM loaded_aggregate WHERE date BETWEEN DATE '2026-03-10' AND DATE '2026-03-16' GROUP BY ALL""")

RATIO_METRICS_SQL = with_base("""
WITH s AS (
  SELECT date, appKey, providerName,
    coalesce(sum(CAST(round(CAST(revenue AS DECIMAL(20,6)), 2) * 100 AS BIGINT)), 0) AS cents,
    coalesce(sum(impressions), 0) AS impressions, coalesce(sum(clicks), 0) AS clicks,
    coalesce(sum(adSourceChecks), 0) AS adSourceChecks, coalesce(sum(adSourceResponses), 0) AS adSourceResponses
  FROM loaded_aggregate GROUP BY ALL)
SELECT date, appKey, providerName, CAST(cents AS DOUBLE) / 100 AS revenue, impressions, clicks, adSourceChecks,
  adSourceResponses,
  CASE WHEN impressions = 0 THEN 0 ELSE round(CAST(cents AS DECIMAL(38,12)) * 10 / CAST(impressions AS DECIMAL(38,12)), 2) END::DOUBLE AS eCPM,
  CASE WHEN impressions = 0 THEN 0 ELSE round(CAST(clicks AS DECIMAL(38,12)) * 100 / CAST(impressions AS DECIMAL(38,12)), 2) END::DOUBLE AS clickThroughRate,
  CASE WHEN adSourceChecks = 0 THEN 0 ELSE round(CAST(adSourceResponses AS DECIMAL(38,12)) * 100 / CAST(adSourceChecks AS DECIMAL(38,12)), 2) END::DOUBLE AS adSourceAvailabilityRate
FROM s""")

FILL_RATE_BY_SOURCE_SQL = with_base("""
SELECT date, providerName, coalesce(sum(adSourceChecks), 0) AS checks, coalesce(sum(adSourceResponses), 0) AS responses,
  CASE WHEN coalesce(sum(adSourceChecks), 0) = 0 THEN 0
       ELSE 100 * coalesce(sum(adSourceResponses), 0) / sum(adSourceChecks) END AS availability_rate,
  count(DISTINCT appKey) AS apps
FROM loaded_aggregate GROUP BY ALL""")

APP_COUNTRY_DAILY_REVENUE_SQL = with_base("""
SELECT appKey, date, countryCode, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(impressions), 0) AS impressions,
  count(DISTINCT providerName) AS sources,
  CASE WHEN coalesce(sum(impressions), 0) = 0 THEN 0 ELSE 1000 * coalesce(sum(revenue), 0) / sum(impressions) END
    AS eCPM
FROM loaded_aggregate GROUP BY ALL""")

INSTANCE_ECPM_RANKING_SQL = with_base("""
WITH g AS (
  SELECT appKey, adUnits, providerName, instanceName, instanceId, coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(impressions), 0) AS impressions FROM loaded_aggregate GROUP BY ALL),
e AS (SELECT *, CASE WHEN impressions = 0 THEN 0 ELSE 1000 * revenue / impressions END AS eCPM FROM g)
SELECT *, CAST(row_number() OVER (PARTITION BY appKey, adUnits ORDER BY eCPM DESC, revenue DESC,
  providerName ASC NULLS FIRST, instanceName ASC NULLS FIRST, instanceId ASC NULLS FIRST) AS INTEGER) AS rank
FROM e""")

CHECK_SERVICE_RATIOS_SQL = with_base("""
SELECT appKey, date, count(*) AS rows,
  count(*) FILTER (WHERE revenue IS NOT NULL AND impressions IS NOT NULL AND eCPM IS NOT NULL
    AND abs(CASE WHEN impressions = 0 THEN 0 ELSE 1000 * revenue / impressions END - eCPM) > 0.01) AS ecpm_mismatches,
  count(*) FILTER (WHERE clicks IS NOT NULL AND impressions IS NOT NULL AND clickThroughRate IS NOT NULL
    AND abs(CASE WHEN impressions = 0 THEN 0 ELSE 100 * clicks / impressions END - clickThroughRate) > 0.01)
    AS ctr_mismatches,
  count(*) FILTER (WHERE adSourceResponses IS NOT NULL AND adSourceChecks IS NOT NULL
    AND adSourceAvailabilityRate IS NOT NULL
    AND abs(CASE WHEN adSourceChecks = 0 THEN 0 ELSE 100 * adSourceResponses / adSourceChecks END
            - adSourceAvailabilityRate) > 0.01) AS availability_mismatches,
  count(*) FILTER (WHERE revenue IS NULL OR impressions IS NULL OR eCPM IS NULL) AS ecpm_unchecked,
  count(*) FILTER (WHERE clicks IS NULL OR impressions IS NULL OR clickThroughRate IS NULL) AS ctr_unchecked,
  count(*) FILTER (WHERE adSourceResponses IS NULL OR adSourceChecks IS NULL OR adSourceAvailabilityRate IS NULL)
    AS availability_unchecked
FROM dedup_aggregate GROUP BY ALL""")

COUNTER_ANOMALIES_SQL = with_base("""
SELECT appKey, providerName, count(*) AS rows,
  count(*) FILTER (WHERE videoCompletions > impressions) AS completions_over,
  count(*) FILTER (WHERE clicks > impressions) AS clicks_over,
  count(*) FILTER (WHERE adSourceResponses > adSourceChecks) AS responses_over,
  count(*) FILTER (WHERE countryCode IS NULL AND revenue IS NULL) AS empty_rows
FROM dedup_aggregate GROUP BY ALL""")

UNREGISTERED_APP_ROWS_SQL = with_base("""
SELECT appKey, date, min(appName) AS appName, count(*) AS rows, sum(revenue) AS revenue, sum(impressions) AS impressions
FROM dedup_aggregate d
WHERE NOT EXISTS (SELECT 1 FROM registry g WHERE g.appKey = d.appKey AND g.report_name = 'reporting_api')
GROUP BY ALL""")

RECONCILE_AGGREGATE_USER_LEVEL_SQL = with_base("""
WITH a AS (SELECT appKey, date, sum(revenue) AS agg_revenue, sum(impressions) AS agg_impressions
           FROM loaded_aggregate GROUP BY ALL),
u AS (SELECT appKey, date, sum(revenue) AS user_revenue, sum(impressions) AS user_impressions FROM dedup_user GROUP BY ALL)
SELECT coalesce(a.appKey, u.appKey) AS appKey, coalesce(a.date, u.date) AS date, agg_revenue, agg_impressions,
  user_revenue, user_impressions, user_revenue - agg_revenue AS revenue_gap
FROM a FULL OUTER JOIN u ON a.appKey IS NOT DISTINCT FROM u.appKey AND a.date IS NOT DISTINCT FROM u.date""")

RECONCILE_IMPRESSION_USER_LEVEL_SQL = with_base("""
WITH i AS (SELECT appKey, date, ad_network, count(*) AS imp_impressions, sum(revenue) AS imp_revenue
           FROM dedup_impressions GROUP BY ALL),
u AS (SELECT appKey, date, ad_network, sum(impressions) AS user_impressions, sum(revenue) AS user_revenue
      FROM dedup_user GROUP BY ALL)
SELECT coalesce(i.appKey, u.appKey) AS appKey, coalesce(i.date, u.date) AS date,
  coalesce(i.ad_network, u.ad_network) AS ad_network, imp_impressions, imp_revenue, user_impressions, user_revenue,
  user_revenue - imp_revenue AS revenue_gap
FROM i FULL OUTER JOIN u ON i.appKey IS NOT DISTINCT FROM u.appKey AND i.date IS NOT DISTINCT FROM u.date
  AND i.ad_network IS NOT DISTINCT FROM u.ad_network""")


def _null_profile_sql(report: str, table: str, keys: tuple[str, ...]) -> str:
    parts = [f"SELECT '{report}' AS report_name, '{k}' AS column_name, count(*) AS rows, "
             f"count(*) - count(\"{k}\") AS null_rows, count(DISTINCT \"{k}\") AS distinct_values FROM {table}"
             for k in keys]
    return "\nUNION ALL\n".join(parts)


NULL_KEY_PROFILE_SQL = with_base(
    _null_profile_sql(AGGREGATE, "dedup_aggregate", AGGREGATE_SPEC.key) + "\nUNION ALL\n"
    + _null_profile_sql(IMPRESSION, "dedup_impressions", IMPRESSION_SPEC.key) + "\nUNION ALL\n"
    + _null_profile_sql(USER, "dedup_user", USER_SPEC.key))

RESTATEMENT_REVENUE_DELTA_SQL = with_base("""
WITH firsts AS (SELECT appKey, date, min(import_time) AS first_import, count(DISTINCT import_time) AS pulls
                FROM typed_user GROUP BY ALL),
first_kept AS (
  SELECT * FROM typed_user QUALIFY row_number() OVER (PARTITION BY ad_unit, advertising_id, advertising_id_type, user_id,
    segment, placement, ad_network, AB_Testing, appKey, date, import_time
    ORDER BY revenue DESC NULLS LAST, impressions DESC NULLS LAST) = 1),
first_rev AS (SELECT f.appKey, f.date, coalesce(sum(t.revenue), 0) AS first_revenue FROM firsts f
              JOIN first_kept t ON t.appKey IS NOT DISTINCT FROM f.appKey AND t.date IS NOT DISTINCT FROM f.date
                AND t.import_time = f.first_import GROUP BY ALL),
final_rev AS (SELECT appKey, date, coalesce(sum(revenue), 0) AS final_revenue FROM dedup_user GROUP BY ALL)
SELECT f.appKey, f.date, f.pulls, r.first_revenue, k.final_revenue, k.final_revenue - r.first_revenue AS revenue_change
FROM firsts f
LEFT JOIN first_rev r ON r.appKey IS NOT DISTINCT FROM f.appKey AND r.date IS NOT DISTINCT FROM f.date
LEFT JOIN final_rev k ON k.appKey IS NOT DISTINCT FROM f.appKey AND k.date IS NOT DISTINCT FROM f.date""")

IMPRESSION_SESSIONS_SQL = with_base("""
WITH timed AS (
  SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY appKey, advertising_id ORDER BY event_timestamp)
    > INTERVAL 30 MINUTE AS pause
  FROM dedup_impressions
  WHERE event_timestamp IS NOT NULL AND advertising_id <> '00000000-0000-0000-0000-000000000000'),
numbered AS (
  SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY appKey, advertising_id ORDER BY event_timestamp) AS session
  FROM timed)
SELECT appKey, advertising_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
  count(*) AS impressions, coalesce(sum(revenue), 0) AS revenue
FROM numbered GROUP BY appKey, advertising_id, session""")

TRUE_UP_USER_REVENUE_SQL = with_base("""
WITH reported AS (SELECT appKey, date, sum(revenue) AS total FROM dedup_aggregate GROUP BY ALL),
measured AS (SELECT appKey, date, sum(revenue) AS total FROM dedup_user GROUP BY ALL)
SELECT u.ad_unit, u.advertising_id, u.advertising_id_type, u.user_id, u.segment, u.placement, u.ad_network, u.AB_Testing,
  u.appKey, u.date, u.revenue,
  CASE WHEN r.total IS NULL OR m.total = 0 THEN u.revenue ELSE u.revenue * r.total / m.total END AS adjusted_revenue
FROM dedup_user u
JOIN measured m ON m.appKey IS NOT DISTINCT FROM u.appKey AND m.date IS NOT DISTINCT FROM u.date
LEFT JOIN reported r ON r.appKey IS NOT DISTINCT FROM u.appKey AND r.date IS NOT DISTINCT FROM u.date""")
