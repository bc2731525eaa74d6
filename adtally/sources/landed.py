"""Scan the landed tables and stored fact tables with their declared schemas.

Nothing here infers a type: every read names its schema, so a value like ``000123`` or ``NA`` stays
text and a renamed or missing column fails at analysis time rather than shifting data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.specs import LANDED_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table (``report_responses``, ``stat_records``, ...) from ``folder``.

    Columns are bound by name and cast to the declared type, so an extra column in the file is
    ignored and a missing one is an error.
    """
    schema = LANDED_SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def registry(spark: SparkSession, folder: str) -> DataFrame:
    """The app registry with exact copies collapsed: one row per (appKey, report_name)."""
    return scan_table(spark, folder, "app_registry").dropDuplicates(["appKey", "report_name"])
