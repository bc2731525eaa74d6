"""CSV snapshots round-trip exactly, and gzip CSV shards bind columns by header name."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adtally.operators.aggregate_records import flatten_files, judge_files
from adtally.sources import by_path
from adtally.sources.by_path import json_objects, list_files, scan_json_arrays, scan_shards
from adtally.specs import REPORT_RESPONSES_SCHEMA


def _shards(spark, paths, columns):
    return scan_shards(list_files(spark, paths).withColumn("shard_uri", F.col("path")), columns)


def test_shards_with_reordered_missing_and_extra_columns(spark):
    folder = tempfile.mkdtemp(prefix="shards-")
    first = f"{folder}/a.csv.gz"
    second = f"{folder}/b.csv.gz"
    with gzip.open(first, "wt") as out:
        out.write("ad_unit,advertising_id,revenue\nbanner,dev-1,0.5\n")
    with gzip.open(second, "wt") as out:
        out.write('revenue,extra,ad_unit\n0.25,zzz,"video, rewarded"\n')
    rows = _shards(spark, [first, second], ["ad_unit", "advertising_id", "revenue"]).collect()
    got = sorted((r.shard_uri.endswith("a.csv.gz"), r.ad_unit, r.advertising_id, r.revenue) for r in rows)
    assert got == [(False, "video, rewarded", None, "0.25"), (True, "banner", "dev-1", "0.5")]


def test_a_shard_is_opened_once(monkeypatch):
    folder, opened, open_file = tempfile.mkdtemp(prefix="shards-"), [], by_path.open_file
    monkeypatch.setattr(by_path, "open_file", lambda path: opened.append(path) or open_file(path))
    for name, text in (("a", "n,t\n1,x\n"), ("b", "n,t\n"), ("c", "")):
        with gzip.open(f"{folder}/{name}.csv.gz", "wt") as out:
            out.write(text)
    read = [[r for rows in by_path.csv_rows(f"{folder}/{name}.csv.gz", ["n", "t"]) for r in rows.to_pylist()] for name in "abc"]
    assert read == [[{"n": "1", "t": "x"}], [], []] and len(opened) == 3


def test_shards_keep_line_breaks_and_empty_text(spark):
    path = tempfile.mkdtemp(prefix="shards-") + "/a.csv.gz"
    with gzip.open(path, "wt", newline="") as out:
        out.write('n,t\n1,"a\nb"\n2,""\n3,\n4,"say ""hi"", a\rb"\n5,NA\n6, 007 \n')
    found = {r.n: r.t for r in _shards(spark, [path], ["n", "t"]).collect()}
    assert found == {"1": "a\nb", "2": "", "3": None, "4": 'say "hi", a\rb', "5": "NA", "6": " 007 "}


def test_shard_rows_longer_than_a_block(spark):
    folder = tempfile.mkdtemp(prefix="shards-") + "/shard_uri=https%3A%2F%2Fa"
    os.mkdir(folder)
    long = ["x" * n for n in (10, 9_000_000, 20, 5_000_000, 17_000_000)]
    with gzip.open(f"{folder}/a.csv.gz", "wt", compresslevel=1) as out:
        out.write("n,t\n" + "".join(f'{n},"{t}"\n' for n, t in enumerate(long)))
    open(f"{folder}/empty.csv.gz", "wb").close()
    rows = scan_shards(list_files(spark, os.path.dirname(folder)), ["n", "t"]).selectExpr("shard_uri", "n", "length(t) as size").collect()
    assert sorted((r.shard_uri, int(r.n), r["size"]) for r in rows) == [("https://a", n, len(t)) for n, t in enumerate(long)]


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_objects_of_a_json_array_at_any_block_size(block):
    items = [{}, {"a": [1, {"b": -2.5e3}], "t": 'x "}, {" \\ é\n'}, {"n": None, "b": [True, False], "u": "\u2028"}]
    for text in (json.dumps(items), json.dumps(items, indent=2, ensure_ascii=False) + "\n "):
        assert [json.loads(t) for t in json_objects(io.StringIO(text), block)] == items
    assert list(json_objects(io.StringIO(" [ ] "), block)) == []
    # made-up faults
    for text in ("", "[", "{}", "[{}", "[{},]", "[{} {}]", "[{}] x", "[1]", "[[]]", '[{"a": }]', '[{"a": "b]', "null", "[{}][{}]"):
        with pytest.raises(ValueError):
            list(json_objects(io.StringIO(text), block))


def test_a_fault_ends_a_json_array_without_reading_on():
    text = io.StringIO('[{"a" 1},' + "{}," * 100_000)
    with pytest.raises(ValueError):
        list(json_objects(text, 100))
    assert text.tell() <= 200


def test_records_from_response_files(spark):
    at = dt.datetime(2026, 3, 3, 5, 10, 0)
    record = {"date": "2026-03-01", "appKey": "app1", "platform": "iOS", "appName": "Idle, \"Quest\"\n",
              "data": [{"countryCode": "NA", "revenue": 0.5, "impressions": 10.0}, {"countryCode": "US"}]}
    # Made-up answers: two good ones, then a cut-off array, an error, a lone record, a failed status, a list of numbers,
    # and one of two files whose second has more text behind its array.
    texts = [[json.dumps([record, {**record, "data": None}]), "[]"], [" []"], ["[{\"date\": "], ["{\"code\": null}"], [json.dumps(record)],
             [json.dumps([record])], ["[1, 2]"], [json.dumps([record]), "[] xyz"]]
    folder = tempfile.mkdtemp(prefix="responses-")
    for k, files in enumerate(texts):
        os.mkdir(f"{folder}/response_id={k}")
        for part, text in enumerate(files):
            with open(f"{folder}/response_id={k}/{part}.json", "w") as out:
                out.write(text)
    responses = spark.createDataFrame(
        [(k, "reporting_api", None, None, None, None, at, 500 if k == 5 else 200, None) for k in range(len(texts) + 1)],
        REPORT_RESPONSES_SCHEMA)
    read = scan_json_arrays(list_files(spark, folder))
    judged = judge_files(responses, read)
    assert {r.response_id: r.accepted for r in judged.collect()} == {k: k < 2 for k in range(9)}
    rows = flatten_files(judged, read).collect()
    assert sorted((r.countryCode or "", r.revenue) for r in rows) == [("", None), ("NA", 0.5), ("US", None)]
    assert {(r.appName, r.import_time, r.date) for r in rows} == {("Idle, \"Quest\"\n", at, dt.date(2026, 3, 1))}
