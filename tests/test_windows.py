"""Load windows: resume day, retention clamp with days cut, overrides, spines and request URIs."""

from __future__ import annotations

import datetime as dt

import pytest

from adtally.operators import windows as W

AS_OF = dt.date(2026, 3, 30)


def watermarks(spark, rows):
    return spark.createDataFrame(rows, "report_name string, appKey string, last_date date")


def test_retention_clamp_counts_days_cut_and_override_replaces_watermark(spark):
    marks = watermarks(spark, [("user_level", "a1", dt.date(2026, 3, 5)), ("reporting_api", "a1", None),
                               ("impression_level", "a1", dt.date(2026, 3, 29))])
    got = {(r.report_name): (r.start_date, r.end_date, r.days_cut, r.status)
           for r in W.resolve_window(marks, AS_OF).collect()}
    assert got == {"user_level": (dt.date(2026, 3, 17), dt.date(2026, 3, 28), 12, "ok"),
                   "reporting_api": (dt.date(2026, 3, 28), dt.date(2026, 3, 28), 0, "ok"),
                   "impression_level": (dt.date(2026, 3, 29), dt.date(2026, 3, 28), 0, "empty")}
    override = {r.report_name: r.start_date for r in
                W.resolve_window(marks, AS_OF, start_override=dt.date(2026, 3, 20)).collect()}
    assert override == {"user_level": dt.date(2026, 3, 20), "reporting_api": dt.date(2026, 3, 20),
                        "impression_level": dt.date(2026, 3, 20)}
    with pytest.raises(W.WindowError):
        W.resolve_window(marks, AS_OF, start_override=dt.date(2026, 3, 21), end_override=dt.date(2026, 3, 20))


def test_requests_cover_each_day_once_and_skip_reversed_windows(spark):
    marks = watermarks(spark, [("user_level", "a1", dt.date(2026, 3, 26)), ("impression_level", "a1",
                                                                          dt.date(2026, 3, 29)),
                               ("reporting_api", "a1", dt.date(2026, 3, 27))])
    requests = W.plan_requests(W.resolve_window(marks, AS_OF)).collect()
    detail = sorted((r.report_name, r.request_date) for r in requests if r.report_name != "reporting_api")
    assert detail == [("user_level", dt.date(2026, 3, d)) for d in (26, 27, 28)]
    uris = {r.request_date: r.uri for r in requests if r.report_name == "user_level"}
    assert uris[dt.date(2026, 3, 26)].endswith("appKey=a1&date=2026-03-26&reportType=1")
    aggregate = [r for r in requests if r.report_name == "reporting_api"]
    assert len(aggregate) == 1 and "startDate=2026-03-27&endDate=2026-03-28" in aggregate[0].uri
