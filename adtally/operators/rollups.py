"""Revenue rollups over deduplicated report rows.

All of these are declarative aggregations that Spark runs as partial (map-side) plus final hash
aggregates.  Window functions only appear over already-aggregated rows whose partitions are
bounded by days, countries, instances or a top-k limit, never over raw delivered rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import hour_start, week_start
from adtally.operators.dedup import keep_latest
from adtally.operators.joins import null_safe_join
from adtally.specs import USER_SPEC, ZERO_DEVICE_ID


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def ratio(num: Column, den: Column, scale: float = 1.0, default=0.0) -> Column:
    """``scale × num / den``; ``default`` when the denominator is 0 or null or the numerator is null."""
    value = F.try_divide(num * F.lit(scale), den)
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(default)).otherwise(value)


def known_device(col: str = "advertising_id") -> Column:
    """A real device id: neither null nor the all-zero id sent for limited ad tracking."""
    return F.col(col).isNotNull() & (F.col(col) != ZERO_DEVICE_ID)


# Impression-level rollups (input: deduplicated impressions).

def app_daily_revenue(impressions: DataFrame) -> DataFrame:
    daily = impressions.groupBy("appKey", "date").agg(
        F.count("*").alias("impressions"),
        zero_if_null(F.sum("revenue")).alias("revenue"),
        F.count_distinct("advertising_id").alias("devices"))
    return daily.withColumn("revenue_per_device",
                            F.when(F.col("devices") > 0, F.col("revenue") / F.col("devices")))


def country_revenue_mix(impressions: DataFrame) -> DataFrame:
    per_country = impressions.groupBy("appKey", "country").agg(
        zero_if_null(F.sum("revenue")).alias("revenue"), F.count("*").alias("impressions"))
    app = Window.partitionBy("appKey")
    total = F.sum("revenue").over(app)
    return per_country.select(
        "appKey", "country", "revenue", "impressions",
        F.when(total != 0, F.col("revenue") / total).alias("share"),
        F.rank().over(app.orderBy(F.col("revenue").desc())).cast("int").alias("rank"))


def network_revenue_share(impressions: DataFrame) -> DataFrame:
    per_network = impressions.groupBy("date", "ad_network").agg(
        F.count("*").alias("impressions"), zero_if_null(F.sum("revenue")).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("date"))
    return per_network.withColumn("share", F.when(total != 0, F.col("revenue") / total))


def placement_revenue(impressions: DataFrame) -> DataFrame:
    per_placement = impressions.groupBy("appKey", "ad_unit", "placement").agg(
        F.count("*").alias("impressions"), zero_if_null(F.sum("revenue")).alias("revenue"))
    return per_placement.withColumn("eCPM", ratio(F.col("revenue"), F.col("impressions"), 1000.0))


def revenue_running_total(daily: DataFrame) -> DataFrame:
    by_app = Window.partitionBy("appKey").orderBy(F.col("date").asc_nulls_last())
    running = by_app.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("appKey", "date", F.col("revenue").alias("day_revenue"),
                        F.sum("revenue").over(running).alias("cumulative_revenue"),
                        F.row_number().over(by_app).cast("int").alias("day_number"))


def zero_device_share(impressions: DataFrame) -> DataFrame:
    zero = F.col("advertising_id") == ZERO_DEVICE_ID
    return impressions.groupBy("appKey", "date").agg(
        F.count("*").alias("rows"),
        F.count(F.when(zero, 1)).alias("zero_rows"),
        F.count(F.when(F.col("advertising_id").isNull(), 1)).alias("null_rows"),
        zero_if_null(F.sum("revenue")).alias("revenue"),
        zero_if_null(F.sum(F.when(zero, F.col("revenue")))).alias("zero_revenue"),
    ).withColumn("zero_share", F.col("zero_rows") / F.col("rows"))


def late_impressions(impressions: DataFrame) -> DataFrame:
    event_day = F.to_date("event_timestamp")
    before = event_day < F.col("date")
    return impressions.groupBy("appKey", "date").agg(
        F.count("*").alias("rows"),
        F.count(F.when(before, 1)).alias("before_day"),
        F.count(F.when(event_day > F.col("date"), 1)).alias("after_day"),
        zero_if_null(F.sum(F.when(before, F.col("revenue")))).alias("late_revenue"))


def top_apps_by_revenue(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-earning apps of each day; ties by appKey ascending."""
    order = Window.partitionBy("date").orderBy(F.col("revenue").desc(), F.col("appKey").asc())
    return (daily.select("date", "appKey", "revenue", F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= k).select("date", F.col("rank").cast("int"), "appKey", "revenue"))


def approx_daily_devices(impressions: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct devices per app and day from one theta sketch each, built map-side and merged.

    A sketch keeps up to ``2 ** log_entries`` hashes: it is exact below that many devices and within about 1% above.
    """
    return impressions.groupBy("appKey", "date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("advertising_id", log_entries)).alias("devices"),
        F.count("*").alias("impressions"))


def revenue_week_over_week(daily: DataFrame) -> DataFrame:
    weekly = (daily.withColumn("week_start", week_start(F.col("date")))
              .groupBy("appKey", "week_start")
              .agg(F.count("*").cast("int").alias("days"), F.sum("revenue").alias("revenue")))
    previous = weekly.select("appKey", F.date_add("week_start", 7).alias("week_start"),
                             F.col("revenue").alias("previous_revenue"))
    # A null week has no previous week: the week is matched with plain equality, the app null-safely.
    joined = weekly.join(previous.withColumnsRenamed({"appKey": "_p_app", "week_start": "_p_week"}),
                         weekly["appKey"].eqNullSafe(F.col("_p_app")) & (weekly["week_start"] == F.col("_p_week")),
                         "left")
    change = F.when(F.col("previous_revenue").isNotNull() & (F.col("previous_revenue") != 0),
                    (F.col("revenue") - F.col("previous_revenue")) / F.col("previous_revenue"))
    return joined.select("appKey", "week_start", "days", "revenue", "previous_revenue", change.alias("change"))


def hourly_impression_revenue(impressions: DataFrame) -> DataFrame:
    return impressions.groupBy("appKey", hour_start(F.col("event_timestamp")).alias("hour")).agg(
        F.count("*").alias("impressions"), zero_if_null(F.sum("revenue")).alias("revenue"),
        F.count_distinct("advertising_id").alias("devices"))


# What an impression's key and the user-level grain have in common.
USER_LEVEL_KEYS = ("ad_unit", "advertising_id", "user_id", "segment", "placement", "ad_network", "AB_Testing", "appKey")


def user_level_rollup(impressions: DataFrame) -> DataFrame:
    return impressions.groupBy(*USER_LEVEL_KEYS, "date").agg(F.count("*").alias("impressions"), F.sum("revenue").alias("revenue"))


# User-level rollups (input: deduplicated user-level rows).

def daily_network_revenue(user_rows: DataFrame) -> DataFrame:
    grouped = user_rows.groupBy("date", "appKey", "ad_network").agg(
        F.sum("impressions").alias("impressions"), F.sum("revenue").alias("revenue"))
    return grouped.withColumn("eCPM", ratio(F.col("revenue"), F.col("impressions"), 1000.0))


def segment_revenue(user_rows: DataFrame) -> DataFrame:
    grouped = user_rows.groupBy("appKey", "segment", "AB_Testing").agg(
        F.count_distinct("advertising_id").alias("devices"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        zero_if_null(F.sum("revenue")).alias("revenue"))
    return grouped.withColumn("revenue_per_device",
                              F.when(F.col("devices") > 0, F.col("revenue") / F.col("devices")))


def device_totals(user_rows: DataFrame) -> DataFrame:
    """Revenue and impressions per (app, device) over real device ids."""
    return (user_rows.where(known_device())
            .groupBy("appKey", "advertising_id")
            .agg(zero_if_null(F.sum("revenue")).alias("revenue"), F.sum("impressions").alias("impressions")))


def top_devices_per_app(user_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-earning devices of each app.  The rank filter lets Spark keep a per-partition
    top-k before the shuffle, so an app with millions of devices never sends them all to one task."""
    order = Window.partitionBy("appKey").orderBy(F.col("revenue").desc(), F.col("advertising_id").asc())
    return (device_totals(user_rows).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("appKey", F.col("rank").cast("int"), "advertising_id", "revenue", "impressions"))


def device_revenue_quantiles(user_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of per-device revenue per app, from a mergeable quantile sketch.

    ``percentile_approx`` with accuracy ``a`` returns a value whose rank is within ``n / a`` of the
    exact rank; 10,000 keeps that well inside one percent of the device count.
    """
    quantiles = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (device_totals(user_rows).groupBy("appKey")
            .agg(F.count("*").alias("devices"), quantiles.alias("q"))
            .select("appKey", "devices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def cohort_revenue(user_rows: DataFrame) -> DataFrame:
    """Revenue by days since each device's first earning day in an app, per first-day cohort."""
    per_day = (user_rows.where(known_device())
               .groupBy("appKey", "advertising_id", "date").agg(zero_if_null(F.sum("revenue")).alias("revenue")))
    device = Window.partitionBy("appKey", "advertising_id")
    with_cohort = per_day.withColumn("cohort_date", F.min("date").over(device))
    cohorts = (with_cohort.withColumn("day_offset", F.datediff("date", "cohort_date"))
               .groupBy("appKey", "cohort_date", "day_offset")
               .agg(F.count("*").alias("devices"), F.sum("revenue").alias("revenue")))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("devices"))).over(Window.partitionBy("appKey", "cohort_date"))
    return cohorts.select("appKey", "cohort_date", F.col("day_offset").cast("int"), "devices", "revenue",
                          size.alias("cohort_size"))


def abtest_group_comparison(user_rows: DataFrame) -> DataFrame:
    rows = user_rows.where(known_device() & F.col("AB_Testing").isin("A", "B"))
    in_a, in_b = F.col("AB_Testing") == "A", F.col("AB_Testing") == "B"
    grouped = rows.groupBy("appKey").agg(
        F.count_distinct(F.when(in_a, F.col("advertising_id"))).alias("devices_a"),
        F.count_distinct(F.when(in_b, F.col("advertising_id"))).alias("devices_b"),
        zero_if_null(F.sum(F.when(in_a, F.col("revenue")))).alias("revenue_a"),
        zero_if_null(F.sum(F.when(in_b, F.col("revenue")))).alias("revenue_b"))
    arpu_a = F.when(F.col("devices_a") > 0, F.col("revenue_a") / F.col("devices_a"))
    arpu_b = F.when(F.col("devices_b") > 0, F.col("revenue_b") / F.col("devices_b"))
    out = grouped.withColumns({"arpu_a": arpu_a, "arpu_b": arpu_b})
    lift = F.when(F.col("arpu_a").isNotNull() & F.col("arpu_b").isNotNull() & (F.col("arpu_a") != 0),
                  F.col("arpu_b") / F.col("arpu_a") - 1)
    return out.withColumn("lift", lift)


# Aggregate-report rollups (input: loaded or deduplicated aggregate rows).

AGGREGATE_COUNTERS = ("revenue", "impressions", "videoCompletions", "clicks", "adSourceChecks", "adSourceResponses")


def aggregate_report(rows: DataFrame, start, end,
                     breakdowns: tuple[str, ...] = ("appKey", "platform", "adUnits", "providerName", "countryCode")
                     ) -> DataFrame:
    """Counter sums over chosen breakdowns within an inclusive date window, as the service reports them."""
    window_rows = rows.where(F.col("date").between(F.lit(start), F.lit(end)))
    return window_rows.groupBy(*breakdowns).agg(*[F.sum(c).alias(c) for c in AGGREGATE_COUNTERS])


def _half_up(num: Column, den: Column, scale: int) -> Column:
    """``scale × num / den`` computed in decimal arithmetic and rounded half up to two places; 0 when den is 0."""
    exact = F.try_divide(num.cast("decimal(20,6)") * F.lit(scale), den.cast("decimal(20,6)"))
    return F.when(den == 0, F.lit(0.0)).otherwise(F.round(exact, 2).cast("double"))


def ratio_metrics(rows: DataFrame) -> DataFrame:
    """eCPM, click-through and availability rates recomputed from summed counters per app, day and source."""
    cents = F.round(F.col("revenue").cast("decimal(20,6)"), 2) * 100
    sums = rows.groupBy("date", "appKey", "providerName").agg(
        F.coalesce(F.sum(cents.cast("bigint")), F.lit(0)).alias("cents"),
        *[zero_if_null(F.sum(c)).alias(c) for c in ("impressions", "clicks", "adSourceChecks", "adSourceResponses")])
    revenue = (F.col("cents").cast("decimal(20,0)") / 100)
    return sums.select(
        "date", "appKey", "providerName", revenue.cast("double").alias("revenue"), "impressions", "clicks",
        "adSourceChecks", "adSourceResponses",
        _half_up(F.col("cents").cast("decimal(20,0)") / F.lit(100), F.col("impressions"), 1000).alias("eCPM"),
        _half_up(F.col("clicks"), F.col("impressions"), 100).alias("clickThroughRate"),
        _half_up(F.col("adSourceResponses"), F.col("adSourceChecks"), 100).alias("adSourceAvailabilityRate"))


def fill_rate_by_source(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("date", "providerName").agg(
        zero_if_null(F.sum("adSourceChecks")).alias("checks"),
        zero_if_null(F.sum("adSourceResponses")).alias("responses"),
        F.count_distinct("appKey").alias("apps"))
    return grouped.select("date", "providerName", "checks", "responses",
                          ratio(F.col("responses"), F.col("checks"), 100.0).alias("availability_rate"), "apps")


def app_country_daily_revenue(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("appKey", "date", "countryCode").agg(
        zero_if_null(F.sum("revenue")).alias("revenue"), zero_if_null(F.sum("impressions")).alias("impressions"),
        F.count_distinct("providerName").alias("sources"))
    return grouped.withColumn("eCPM", ratio(F.col("revenue"), F.col("impressions"), 1000.0))


def instance_ecpm_ranking(rows: DataFrame) -> DataFrame:
    keys = ["appKey", "adUnits", "providerName", "instanceName", "instanceId"]
    grouped = rows.groupBy(*keys).agg(zero_if_null(F.sum("revenue")).alias("revenue"),
                                      zero_if_null(F.sum("impressions")).alias("impressions"))
    with_ecpm = grouped.withColumn("eCPM", ratio(F.col("revenue"), F.col("impressions"), 1000.0))
    order = Window.partitionBy("appKey", "adUnits").orderBy(
        F.col("eCPM").desc(), F.col("revenue").desc(), F.col("providerName").asc(), F.col("instanceName").asc(),
        F.col("instanceId").asc())
    return with_ecpm.withColumn("rank", F.row_number().over(order).cast("int"))


def check_service_ratios(rows: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per app and day: rows whose reported ratios differ from their own counters by more than ``tolerance``."""
    checks = {
        "ecpm": (F.col("revenue"), F.col("impressions"), 1000.0, F.col("eCPM")),
        "ctr": (F.col("clicks"), F.col("impressions"), 100.0, F.col("clickThroughRate")),
        "availability": (F.col("adSourceResponses"), F.col("adSourceChecks"), 100.0,
                         F.col("adSourceAvailabilityRate")),
    }
    aggs = [F.count("*").alias("rows")]
    unchecked_aggs = []
    for name, (num, den, scale, reported) in checks.items():
        unchecked = num.isNull() | den.isNull() | reported.isNull()
        expected = F.when(den == 0, F.lit(0.0)).otherwise(num * F.lit(scale) / den)
        mismatch = ~unchecked & (F.abs(expected - reported) > F.lit(tolerance))
        aggs.append(F.count(F.when(mismatch, 1)).alias(f"{name}_mismatches"))
        unchecked_aggs.append(F.count(F.when(unchecked, 1)).alias(f"{name}_unchecked"))
    return rows.groupBy("appKey", "date").agg(*aggs, *unchecked_aggs)


def counter_anomalies(rows: DataFrame) -> DataFrame:
    return rows.groupBy("appKey", "providerName").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("videoCompletions") > F.col("impressions"), 1)).alias("completions_over"),
        F.count(F.when(F.col("clicks") > F.col("impressions"), 1)).alias("clicks_over"),
        F.count(F.when(F.col("adSourceResponses") > F.col("adSourceChecks"), 1)).alias("responses_over"),
        F.count(F.when(F.col("countryCode").isNull() & F.col("revenue").isNull(), 1)).alias("empty_rows"))


def unregistered_app_rows(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate rows of apps with no reporting_api registry row, per app and day; they are never loaded."""
    listed = registry.where(F.col("report_name") == "reporting_api").select("appKey").distinct()
    quarantined = rows.join(listed, "appKey", "left_anti")
    return quarantined.groupBy("appKey", "date").agg(
        F.min("appName").alias("appName"), F.count("*").alias("rows"),
        F.sum("revenue").alias("revenue"), F.sum("impressions").alias("impressions"))


def reconcile(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer comparison of two per-key summaries; a side without the key gives nulls."""
    return null_safe_join(left, right, keys, "full")


def restatement_revenue_delta(typed_user: DataFrame, kept_user: DataFrame) -> DataFrame:
    """Per app and report day: revenue as first delivered, as finally kept, and the change restatements made.

    The first pull of a day is its earliest delivery (least ``import_time``).  Its repeated keys count once, as
    in the kept rows, so a day that was pulled once shows no change.
    """
    first_pull = typed_user.groupBy("appKey", "date").agg(F.min("import_time").alias("first_import"),
                                                          F.count_distinct("import_time").alias("pulls"))
    first_rows = null_safe_join(typed_user, first_pull, ["appKey", "date"], "inner").where(
        F.col("import_time") == F.col("first_import"))
    first = keep_latest(first_rows.select(*typed_user.columns), USER_SPEC).groupBy("appKey", "date").agg(zero_if_null(F.sum("revenue")).alias("first_revenue"))
    final = kept_user.groupBy("appKey", "date").agg(zero_if_null(F.sum("revenue")).alias("final_revenue"))
    joined = null_safe_join(null_safe_join(first_pull.drop("first_import"), first, ["appKey", "date"], "left"),
                            final, ["appKey", "date"], "left")
    return joined.select("appKey", "date", "pulls", "first_revenue", "final_revenue",
                         (F.col("final_revenue") - F.col("first_revenue")).alias("revenue_change"))


def impression_sessions(impressions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per app and known device: impressions no more than ``gap_minutes`` after the one before.

    Impressions without an event time are left out.
    """
    # A session window ends before its gap is over, so the gap is a microsecond longer than the pause allowed.
    session = F.session_window("event_timestamp", f"{gap_minutes} minutes 1 microsecond")
    timed = impressions.where(known_device() & F.col("event_timestamp").isNotNull())
    return timed.groupBy("appKey", "advertising_id", session).agg(
        F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
        F.count("*").alias("impressions"), zero_if_null(F.sum("revenue")).alias("revenue")).drop("session_window")


def true_up_user_revenue(user_rows: DataFrame, aggregate_rows: DataFrame) -> DataFrame:
    """User-level keys with their revenue, and that revenue scaled to the app's aggregate revenue of the day.

    Revenue stays as it is where the aggregate report has none for the day or the user-level rows sum to 0.
    """
    day = ["appKey", "date"]
    reported = aggregate_rows.groupBy(*day).agg(F.sum("revenue").alias("reported"))
    measured = user_rows.groupBy(*day).agg(F.sum("revenue").alias("measured"))
    scaled = F.try_divide(F.col("revenue") * F.col("reported"), F.col("measured"))
    joined = null_safe_join(user_rows, null_safe_join(measured, reported, day, "left"), day, "left")
    return joined.select(*USER_SPEC.key, "revenue", F.coalesce(scaled, "revenue").alias("adjusted_revenue"))
