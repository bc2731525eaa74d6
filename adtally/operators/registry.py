"""The app registry: validation, destination lookup and routing of delivered rows.

The registry is a control table with one row per (app, report); it grows with the number of apps,
never with delivered rows; Spark broadcasts it to joins while its bytes stay under the session's threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import null_safe_join
from adtally.specs import REPORT_NAMES


class RegistryError(ValueError):
    """The registry cannot route a delivery: an app is listed but has no destination for a report."""


def registered_pairs(registry: DataFrame, report_name: str | None = None) -> DataFrame:
    """(report_name, appKey, destination) rows with a non-null destination: the apps that are loaded."""
    pairs = registry.where(F.col("destination").isNotNull()).select("report_name", "appKey", "destination")
    return pairs.where(F.col("report_name") == report_name) if report_name else pairs


def validate_registry(registry: DataFrame) -> DataFrame:
    """One row per registry problem: null destinations, missing report entries, unknown report names."""
    null_destination = (registry.where(F.col("destination").isNull())
                        .select("appKey", "report_name", F.lit("null_destination").alias("problem")))
    reports = registry.sparkSession.createDataFrame([(r,) for r in REPORT_NAMES], "report_name string")
    apps = registry.select("appKey").distinct()
    missing = (apps.crossJoin(F.broadcast(reports))
               .join(registry.select("appKey", "report_name"), ["appKey", "report_name"], "left_anti")
               .select("appKey", "report_name", F.lit("missing_report").alias("problem")))
    unknown = (registry.where(~F.col("report_name").isin(*REPORT_NAMES))
               .select("appKey", "report_name", F.lit("unknown_report").alias("problem")))
    return null_destination.unionByName(missing).unionByName(unknown).distinct()


def lookup_destination(delivered: DataFrame, registry: DataFrame) -> DataFrame:
    """Per delivered (report_name, appKey): row count, and ok / discarded / error with the destination.

    ``delivered`` has columns report_name and appKey (one row per delivered row).  Counting happens
    before the registry join, so the join sees one row per pair.
    """
    counts = delivered.groupBy("report_name", "appKey").agg(F.count("*").alias("rows"))
    known_apps = registry.select("appKey").distinct().withColumn("known", F.lit(True))
    entries = registered_pairs(registry)
    with_dest = null_safe_join(counts, entries, ["report_name", "appKey"], "left")
    with_known = null_safe_join(with_dest, known_apps, ["appKey"], "left")
    status = (F.when(F.col("destination").isNotNull(), F.lit("ok"))
              .when(F.col("known").isNull(), F.lit("discarded"))
              .otherwise(F.lit("error")))
    return with_known.select("report_name", "appKey", "rows", status.alias("status"), "destination")


def route(rows: DataFrame, registry: DataFrame, report_name: str, strict: bool = True) -> DataFrame:
    """Rows of apps registered for ``report_name``, with their ``destination``; other apps are discarded.

    Apps absent from the registry are dropped silently (they are quarantined elsewhere).  An app that
    is listed but lacks a destination for the report is a :class:`RegistryError` when ``strict``
    (the load path, before anything is written); reports over loadable rows pass ``strict=False``
    and leave such rows out, since no load could have written them.
    """
    entries = registry.where(F.col("report_name") == report_name).select("appKey", "destination")
    missing = entries.where(F.col("destination").isNull()).select("appKey")
    if strict and missing.take(1):
        unroutable = [r.appKey for r in rows.select("appKey").join(missing, "appKey", "left_semi")
                      .distinct().collect()]
        if unroutable:
            raise RegistryError(f"{report_name}: registered apps without a destination delivered rows: "
                                + ", ".join(map(str, unroutable)))
    routable = entries.where(F.col("destination").isNotNull())
    return rows.join(routable, "appKey", "inner").select(*rows.columns, "destination")
