"""Keep the newest row per business key, and the reports that explain what dedup resolved.

``keep_latest`` is a single aggregation (by sorting, as its value is a struct): per key it takes the maximum of a struct whose first
field is the version, followed by the tie-breakers and the rest of the payload.  Struct ordering is
lexicographic with null below any value, which is exactly "newest first, ties descending, nulls
last".  Rows are dealt out by key before they are sorted: a task then sorts its share of the keys,
where sorting before the shuffle would hold, or spill, all rows of an input split to combine the few
that meet there.  Callers that know how many rows there are say so, and more rows then mean more tasks, not
larger ones.  Grouping treats null key values as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.joins import null_safe_join
from adtally.specs import AGGREGATE_SPEC, IMPRESSION_SPEC, USER_SPEC, ReportSpec


# Rows that a task sorts at most, about: some 200 MB of impressions.
ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int | None) -> list[int]:
    """The number of tasks to deal ``rows`` to, or none where the session's own number gives no task too many."""
    tasks = -(-(rows or 0) // ROWS_PER_TASK)
    return [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def ordering_columns(spec: ReportSpec, columns: list[str] | None = None) -> list[str]:
    """Payload columns in winner order: version, tie-breakers, then any other non-key column."""
    present = columns if columns is not None else spec.columns
    ordered = [spec.version, *spec.tie_breakers]
    rest = [c for c in present if c not in spec.key and c not in ordered]
    return [c for c in ordered if c in present] + rest


def keep_latest(df: DataFrame, spec: ReportSpec, deal_by: Sequence[str] = (), by_time: bool = False, rows: int | None = None) -> DataFrame:
    """One row per ``spec.key`` (nulls equal): the greatest version, ties broken by the spec.

    ``deal_by`` are those key columns that rows are dealt out by (all, if not given).  A later grouping by these and
    others then needs no shuffle.  With ``by_time`` each task gets the keys of a span of time instead, so that it holds
    rows of few days and can write them to day folders as they are.  ``rows`` is the number of rows in ``df``, about.
    """
    payload = ordering_columns(spec, df.columns)
    winner = F.max(F.struct(*[F.col(c) for c in payload])).alias("_w")
    tasks = tasks_for(df.sparkSession, rows)
    if by_time:
        dealt = df.repartitionByRange(*tasks, *sorted(spec.key, key=lambda c: c not in ("event_timestamp", spec.partition)))
    else:
        dealt = df.repartition(*tasks, *(deal_by or spec.key))
    kept = dealt.groupBy(*spec.key).agg(winner)
    return kept.select(*[F.col(c) if c in spec.key else F.col(f"_w.{c}").alias(c) for c in df.columns])


def dedup_aggregate(flat_rows: DataFrame) -> DataFrame:
    return keep_latest(flat_rows, AGGREGATE_SPEC)


def dedup_impressions(typed_rows: DataFrame, deal_by: Sequence[str] = (), rows: int | None = None) -> DataFrame:
    return keep_latest(typed_rows, IMPRESSION_SPEC, deal_by, rows=rows)


def dedup_user_level(typed_rows: DataFrame, rows: int | None = None) -> DataFrame:
    return keep_latest(typed_rows, USER_SPEC, rows=rows)


def impression_day_moves(typed_rows: DataFrame, rows: int | None = None) -> DataFrame:
    """Impression keys delivered under two or more report days, and the day the kept row lands in."""
    spec = IMPRESSION_SPEC
    payload = ordering_columns(spec, typed_rows.columns)
    per_key = typed_rows.repartition(*tasks_for(typed_rows.sparkSession, rows), *spec.key).groupBy(*spec.key).agg(
        F.min("date").alias("first_date"),
        F.max(F.struct(*payload)).getField("date").alias("final_date"),
        F.count_distinct("date").alias("dates"),
        F.count("*").alias("deliveries"),
    )
    return per_key.where(F.col("dates") >= 2)


def restated_rows(typed_rows: DataFrame) -> DataFrame:
    """User-level keys with two or more distinct (impressions, revenue) versions."""
    spec = USER_SPEC
    payload = ordering_columns(spec, typed_rows.columns)
    per_key = typed_rows.groupBy(*spec.key).agg(
        F.count_distinct(F.struct("impressions", "revenue")).alias("versions"),
        F.count_distinct("import_time").alias("deliveries"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        F.max(F.struct(*payload)).alias("_w"),
    )
    return (per_key.where(F.col("versions") >= 2)
            .select(*spec.key, "versions", "deliveries", "min_revenue", "max_revenue",
                    F.col("_w.revenue").alias("final_revenue"), F.col("_w.impressions").alias("final_impressions")))


def dropped_keys(typed_rows: DataFrame, rows: int | None = None) -> DataFrame:
    """User-level keys an older pull of an (app, day) delivered but the newest pull of that day omitted.

    Rows are first reduced to one per key with its last delivery.  A key is dropped if that is older than the
    newest pull of its app and day, where null apps and days count as values.
    """
    spec = USER_SPEC
    payload = ordering_columns(spec, typed_rows.columns)
    per_key = typed_rows.repartition(*tasks_for(typed_rows.sparkSession, rows), *spec.key).groupBy(*spec.key).agg(
        F.max("import_time").alias("last_import_time"),
        F.max(F.struct(*payload)).getField("revenue").alias("kept_revenue"),
    )
    newest_pull = typed_rows.groupBy("appKey", "date").agg(F.max("import_time").alias("newest_import"))
    older = null_safe_join(per_key, newest_pull, ["appKey", "date"]).where("last_import_time < newest_import")
    return older.select(*spec.key, "last_import_time", "kept_revenue")
