"""Response verdicts and typed parsing on hand-made bodies and values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.operators.responses import classify_responses
from adtally.operators.shards import read_user_shards
from adtally.specs import REPORT_RESPONSES_SCHEMA, USER_SHARD_SCHEMA

AT = dt.datetime(2026, 3, 3, 6, 0, 0)
DAY = dt.date(2026, 3, 1)


def response(rid, report, status, body, app="app1"):
    return (rid, report, app, DAY if report != "reporting_api" else None, None, None, AT, status, body)


def test_verdicts(spark):
    rows = [
        response(1, "user_level", 200, '{"urls": ["s1"]}'),
        response(2, "user_level", 200, '{"code": null}'),                    # a code key of any value is an error
        response(3, "user_level", 200, '{"code": "E_NO_DATA", "urls": []}'),
        response(4, "user_level", 500, '{"code": 500, "message": "x"}'),
        response(5, "user_level", 200, '{"urls": ["s1"'),                    # truncated body
        response(6, "user_level", 200, '{"expires": 1}'),                    # no urls array
        response(7, "reporting_api", 200, None),                             # aggregate records land separately
        response(8, "user_level", 200, '{"urls": []}'),
        response(9, "impression_level", 429, None),
        # Made up for the test: text after the object.
        response(10, "reporting_api", 200, '{"urls": []} xyz'),
        response(11, "user_level", 200, '{"urls": []}] [{}'),
        response(12, "user_level", 200, '{"urls": []}, {}'),
        response(13, "user_level", 200, '{"code": 1}} {"a": {}'),
        response(14, "user_level", 200, ' {"urls": []}\n'),
    ]
    df = classify_responses(spark.createDataFrame(rows, REPORT_RESPONSES_SCHEMA))
    got = {r.response_id: (r.verdict, r.code) for r in df.collect()}
    assert got == {1: ("ok", None), 2: ("error", None), 3: ("error", "E_NO_DATA"), 4: ("error", "500"),
                   5: ("invalid", None), 6: ("invalid", None), 7: ("ok", None), 8: ("ok", None), 9: ("error", None),
                   10: ("invalid", None), 11: ("invalid", None), 12: ("invalid", None), 13: ("invalid", None), 14: ("ok", None)}


def shard_row(uri, impressions="3", revenue="0.120000", user_id="007", country_like="NA"):
    return (uri, "banner", "ID-1", "gaid", user_id, None, country_like, "net, \"quoted\"", "A", impressions, revenue)


def test_text_is_kept_and_values_are_typed(spark):
    responses = spark.createDataFrame([response(1, "user_level", 200, '{"urls": ["s1", "s2"]}')],
                                      REPORT_RESPONSES_SCHEMA)
    shards = spark.createDataFrame([shard_row("s1"), shard_row("s2", impressions=None, revenue=None),
                                    shard_row("unlisted")], USER_SHARD_SCHEMA)
    rows = read_user_shards(responses, shards).orderBy(F.col("impressions").asc_nulls_last()).collect()
    assert len(rows) == 2
    assert rows[0].user_id == "007" and rows[0].placement == "NA" and rows[0].ad_network == 'net, "quoted"'
    assert rows[0].impressions == 3 and rows[0].revenue == pytest.approx(0.12)
    assert rows[1].impressions is None and rows[1].revenue is None
    assert rows[0].appKey == "app1" and rows[0].date == DAY and rows[0].import_time == AT


def test_unparsable_value_fails_naming_the_shard(spark):
    responses = spark.createDataFrame([response(1, "user_level", 200, '{"urls": ["bad-shard"]}')],
                                      REPORT_RESPONSES_SCHEMA)
    # Made up for the test: a whole-number field holding text.
    shards = spark.createDataFrame([shard_row("bad-shard", impressions="three")], USER_SHARD_SCHEMA)
    with pytest.raises(PySparkException, match="bad-shard"):
        read_user_shards(responses, shards).collect()


def test_error_payloads_are_named_when_a_batch_is_checked(spark):
    from adtally.plans.loads import PayloadError, check_payloads

    rows = [response(11, "user_level", 200, '{"urls": ["s1"]}'),
            response(12, "user_level", 200, '{"code": null}'),
            response(13, "user_level", 429, '{"code": 429}')]
    responses = spark.createDataFrame(rows, REPORT_RESPONSES_SCHEMA)
    with pytest.raises(PayloadError, match=r"response 12 .*response 13"):
        check_payloads(responses, "user_level")
    check_payloads(responses.where("response_id = 11"), "user_level")
