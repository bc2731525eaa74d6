"""Delivery jobs (verdicts, manifests, typed rows, dedup) agree with their reference SQL."""

from __future__ import annotations

import pytest

from adtally.plans import deliveries as D
from tests.compare import assert_same_rows

CASES = [
    (D.detect_error_payloads, D.DETECT_ERROR_PAYLOADS_SQL),
    (D.expand_manifest, D.EXPAND_MANIFEST_SQL),
    (D.latest_response_per_request, D.LATEST_RESPONSE_PER_REQUEST_SQL),
    (D.failed_request_report, D.FAILED_REQUEST_REPORT_SQL),
    (D.delivery_lag, D.DELIVERY_LAG_SQL),
    (D.rows_per_request, D.ROWS_PER_REQUEST_SQL),
    (D.check_shard_types, D.CHECK_SHARD_TYPES_SQL),
    (D.duplicate_rows_report, D.DUPLICATE_ROWS_REPORT_SQL),
    (D.read_impression_shards, D.READ_IMPRESSION_SHARDS_SQL),
    (D.read_user_shards, D.READ_USER_SHARDS_SQL),
    (D.flatten_aggregate_records, D.FLATTEN_AGGREGATE_RECORDS_SQL),
    (D.dedup_aggregate, D.DEDUP_AGGREGATE_SQL),
    (D.dedup_impressions, D.DEDUP_IMPRESSIONS_SQL),
    (D.dedup_user_level, D.DEDUP_USER_LEVEL_SQL),
    (D.impression_day_moves, D.IMPRESSION_DAY_MOVES_SQL),
    (D.restated_rows, D.RESTATED_ROWS_SQL),
    (D.dropped_keys, D.DROPPED_KEYS_SQL),
    (D.validate_registry, D.VALIDATE_REGISTRY_SQL),
    (D.lookup_destination, D.LOOKUP_DESTINATION_SQL),
    (D.ledger_rows_per_delivery, D.LEDGER_ROWS_PER_DELIVERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, folder_medium, duck_medium, job, sql):
    assert_same_rows(job(spark, folder_medium), duck_medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, folder_odd, duck_odd, job, sql):
    assert_same_rows(job(spark, folder_odd), duck_odd, sql)
