"""Flatten nested aggregate-report records into one row per country element.

Each record repeats its twelve breakdown fields over a ``data`` array of per-country counters.
``inline_outer`` produces one row per element, and a single row of nulls for a null or empty array,
so no parent record is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions.parsing import DATE_FORMAT
from adtally.operators.responses import usable_aggregate_responses
from adtally.specs import AGGREGATE, AGGREGATE_BREAKDOWNS, AGGREGATE_SPEC, STAT_RECORDS_SCHEMA


def flatten_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten records carrying ``import_time``; ``keep`` names extra leading columns to carry through."""
    exploded = records.select(*keep, *AGGREGATE_BREAKDOWNS, "import_time", F.inline_outer(F.col("data")))
    typed = [F.to_date(F.col(c), DATE_FORMAT).alias(c) if c == "date" else F.col(c) for c in AGGREGATE_SPEC.columns]
    return exploded.select(*keep, *typed)


def flatten_aggregate_records(responses: DataFrame, stat_records: DataFrame, keep_response: bool = False) -> DataFrame:
    """The 24 report columns for every element of every record of a usable reporting_api response."""
    usable = usable_aggregate_responses(responses).select("response_id", F.col("received_at").alias("import_time"))
    joined = stat_records.join(usable, "response_id", "inner")
    return flatten_records(joined, ("response_id",) if keep_response else ())


def judge_files(responses: DataFrame, read: DataFrame) -> DataFrame:
    """Whether each aggregate response can be loaded: ``response_id``, ``import_time``, ``http_status``, ``accepted``.

    ``read`` has the responses' files as :func:`adtally.sources.by_path.scan_json_arrays` returns them.  A response is
    accepted when its status is 200 and each of its files is one array of records; without any file it is rejected.
    """
    whole = read.where("complete is not null").groupBy("response_id").agg(F.min("complete").alias("complete"))
    asked = (responses.where(F.col("report_name") == AGGREGATE)
             .select("response_id", F.col("received_at").alias("import_time"), "http_status"))
    accepted = F.coalesce((F.col("http_status") == 200) & F.col("complete"), F.lit(False))
    return asked.join(whole, "response_id", "left").withColumn("accepted", accepted).drop("complete")


def flatten_files(judged: DataFrame, read: DataFrame) -> DataFrame:
    """The 24 report columns for every element of every record in the files of accepted responses.

    There is one verdict a response, so the join can broadcast them and leave the records where they are.
    """
    record = T.StructType([f for f in STAT_RECORDS_SCHEMA.fields if f.name != "response_id"])
    records = read.where("record is not null").select("response_id", F.from_json("record", record).alias("record"))
    return flatten_records(records.join(judged.where("accepted"), "response_id").select("import_time", "record.*"))
