"""Property: any split of the deliveries into batches, merged in any order, equals one dedup of all of them."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.operators.dedup import keep_latest
from adtally.plans.tables import Warehouse, table_schema
from adtally.plans.upsert import upsert
from adtally.specs import IMPRESSION_SPEC

DAYS = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
STAMPS = [dt.datetime(2026, 3, 3, 6, 0, 0), dt.datetime(2026, 3, 4, 6, 0, 0), dt.datetime(2026, 3, 5, 6, 0, 0)]
EVENTS = [dt.datetime(2026, 3, 1, 23, 59, 59), dt.datetime(2026, 3, 2, 0, 0, 1), None]


def impression(event, device, revenue, day, stamp):
    return (event, device, None, None, "banner", "net_a", "Bidding", "NA", "main", None, "A", revenue, None, "app1",
            day, stamp, "imp_app1")


rows = st.lists(st.tuples(st.sampled_from(EVENTS), st.sampled_from(["d1", "d2", None]),
                          st.sampled_from([None, 0.1, 0.2]), st.sampled_from(DAYS), st.sampled_from(STAMPS)),
                min_size=1, max_size=12)


@settings(max_examples=12, deadline=None)
@given(rows, st.integers(min_value=1, max_value=3), st.randoms(use_true_random=False))
def test_batches_merge_to_one_dedup(spark, deliveries, batches, rng):
    schema = table_schema(IMPRESSION_SPEC)
    shuffled = deliveries[:]
    rng.shuffle(shuffled)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="prop-"))
    for index in range(batches):
        part = shuffled[index::batches]
        if part:
            upsert(warehouse, spark.createDataFrame([impression(*r) for r in part], schema), IMPRESSION_SPEC)
    expected = keep_latest(spark.createDataFrame([impression(*r) for r in deliveries], schema), IMPRESSION_SPEC)
    got = warehouse.read(IMPRESSION_SPEC).select(*expected.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
