"""keep_latest: newest version wins, ties by the report's counters (nulls last), null keys group together."""

from __future__ import annotations

import datetime as dt
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.operators.dedup import ROWS_PER_TASK, dedup_impressions, dropped_keys, impression_day_moves, keep_latest
from adtally.operators.rollups import USER_LEVEL_KEYS, user_level_rollup
from adtally.operators.shards import duplicate_rows_report
from adtally.specs import IMPRESSION_SCHEMA, IMPRESSION_SHARD_SCHEMA, IMPRESSION_SPEC, REPORT_RESPONSES_SCHEMA, USER_SCHEMA, USER_SHARD_SCHEMA, USER_SPEC

T1 = dt.datetime(2026, 3, 3, 6, 0, 0)
T2 = dt.datetime(2026, 3, 4, 6, 0, 0)
D = dt.date(2026, 3, 1)


def user_row(device, revenue, impressions, import_time, user_id=None, segment=None, network="net_a"):
    return ("rewarded_video", device, "gaid", user_id, segment, "main", network, "A", impressions, revenue, "app1", D,
            import_time)


def test_newest_wins_and_null_keys_are_equal(spark):
    rows = [
        user_row("dev-1", 1.0, 3, T1),
        user_row("dev-1", 2.0, 4, T2),             # newer delivery of the same key (null user_id, segment)
        user_row("dev-2", 5.0, 1, T1),
        user_row("dev-2", 7.0, 1, T1),             # tie on import_time: greater revenue wins
        user_row("dev-3", None, 9, T1),
        user_row("dev-3", 0.5, 2, T1),             # tie: null revenue sorts last
        user_row("DEV-3", 0.1, 2, T1),             # case differs: another key
    ]
    df = spark.createDataFrame(rows, USER_SCHEMA)
    kept = {(r.advertising_id, r.revenue, r.impressions) for r in keep_latest(df, USER_SPEC).collect()}
    assert kept == {("dev-1", 2.0, 4), ("dev-2", 7.0, 1), ("dev-3", 0.5, 2), ("DEV-3", 0.1, 2)}


devices = st.sampled_from(["a", "b", "A", None])
revenues = st.one_of(st.none(), st.sampled_from([0.0, 0.25, 1.5]))
stamps = st.sampled_from([T1, T2])
rows_strategy = st.lists(st.tuples(devices, revenues, st.sampled_from([None, 1, 2]), stamps), min_size=1, max_size=25)


def brute_force(rows):
    """For each key, the row that sorts first by version, revenue and impressions descending, nulls last."""
    def rank(row):
        _dev, revenue, impressions, stamp = row
        return (stamp, revenue is not None, revenue or 0.0, impressions is not None, impressions or 0)

    best = {}
    for row in rows:
        key = row[0]
        if key not in best or rank(row) > rank(best[key]):
            best[key] = row
    return sorted(best.values(), key=repr)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_matches_brute_force_in_any_order_and_is_idempotent(spark, rows):
    shuffled = rows[:]
    random.Random(7).shuffle(shuffled)
    frame = spark.createDataFrame([user_row(d, r, i, t) for d, r, i, t in shuffled], USER_SCHEMA)
    once = keep_latest(frame, USER_SPEC)
    got = sorted(((r.advertising_id, r.revenue, r.impressions, r.import_time) for r in once.collect()), key=repr)
    assert got == brute_force(rows)
    twice = keep_latest(once, USER_SPEC)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def plan(df) -> str:
    """The physical plan, from the result down to the input."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_shuffled_before_they_are_sorted(spark):
    """Else a task sorts a whole input split, however large that is."""
    users, impressions = spark.createDataFrame([], USER_SCHEMA), spark.createDataFrame([], IMPRESSION_SCHEMA)
    for df in (keep_latest(users, USER_SPEC), dedup_impressions(impressions), impression_day_moves(impressions)):
        above, below = plan(df).split("Exchange ")
        assert "Sort " in above and "Sort" not in below


def test_more_rows_are_dealt_to_more_tasks(spark):
    """Else a task's share, and the memory it is sorted in, grows with the table."""
    users, impressions = spark.createDataFrame([], USER_SCHEMA), spark.createDataFrame([], IMPRESSION_SCHEMA)
    rows = 20 * ROWS_PER_TASK
    for df in (keep_latest(users, USER_SPEC, rows=rows), keep_latest(impressions, IMPRESSION_SPEC, by_time=True, rows=rows),
               dedup_impressions(impressions, USER_LEVEL_KEYS, rows), impression_day_moves(impressions, rows), dropped_keys(users, rows)):
        assert re.search(r"partitioning\(.*, 20\), REPARTITION_BY_NUM", plan(df))
    assert "REPARTITION_BY_NUM" not in plan(keep_latest(users, USER_SPEC, rows=5))


def test_user_level_rollup_shuffles_impressions_once(spark):
    impressions = spark.createDataFrame([], IMPRESSION_SCHEMA)
    assert plan(user_level_rollup(dedup_impressions(impressions, USER_LEVEL_KEYS))).count("Exchange ") == 1


def test_duplicate_rows_are_counted_without_sorting(spark):
    """The delivery is made up for the test: three equal rows with nulls, and one other."""
    response = (1, "user_level", "app1", D, None, None, T1, 200, '{"urls": ["u1"]}')
    row = ("u1", "banner", None, "gaid", None, None, "main", "net_a", "A", "1", "0.5")
    report = duplicate_rows_report(spark.createDataFrame([response], REPORT_RESPONSES_SCHEMA), spark.createDataFrame([], IMPRESSION_SHARD_SCHEMA),
                                   spark.createDataFrame([row, row, row, (*row[:-1], "0.6")], USER_SHARD_SCHEMA))
    assert [tuple(r) for r in report.collect()] == [(1, "user_level", "app1", D, 4, 2, 2)]
    assert "SortAggregate" not in plan(report)
