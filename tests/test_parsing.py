"""Typed parsing of shard text: what fits the format, and what ends the job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtally.functions.parsing import parse_timestamp, timestamp_ok


def test_timestamps_are_read_without_a_zone(spark):
    """The second time is skipped by clocks in Berlin, and the text is made up for the test."""
    texts = spark.createDataFrame([("2026-03-01 23:59:59",), ("2026-03-29 02:30:00",), (None,)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = [r[0] for r in texts.select(parse_timestamp(F.col("t"), F.lit("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [dt.datetime(2026, 3, 1, 23, 59, 59), dt.datetime(2026, 3, 29, 2, 30), None]


def test_other_text_is_no_timestamp(spark):
    bad = ["2026-02-30 10:00:00", "2026-03-01 24:00:00", "2026-03-01", "2026-03-01T10:00:00", "2026-03-01 10:00:00.5", " 2026-03-01 10:00:00", "2026-03-01 10:00:00\n", ""]
    texts = spark.createDataFrame([(t,) for t in bad], "t string")
    assert not any(r[0] for r in texts.select(timestamp_ok(F.col("t"))).collect())
    with pytest.raises(Exception, match="unparsable event_timestamp in shard s1: 2026-02-30"):
        texts.limit(1).select(parse_timestamp(F.col("t"), F.lit("s1"))).collect()
