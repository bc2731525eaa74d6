"""The landed tables of one folder and the frames derived from them that many jobs share.

Every accessor is lazy: it builds a plan, and no row is read until a job asks for rows; deduplicated detail rows
only have the landed rows counted first, which their files' footers tell.  The derived
frames (typed shard rows, flattened records, deduplicated and routed rows) are the inputs the named
jobs are specified over.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import lit_ntz
from adtally.operators import dedup, shards
from adtally.operators.dedup import keep_latest
from adtally.operators.aggregate_records import flatten_aggregate_records
from adtally.operators.registry import route
from adtally.sources.landed import registry, scan_table
from adtally.specs import AGGREGATE, IMPRESSION, USER, spec_for


class Landed:
    """Accessors over the landed tables found in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, received_before=None, received_from=None):
        self.spark = spark
        self.folder = folder
        self.received_before = received_before
        self.received_from = received_from

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.folder, name)

    @cached_property
    def responses(self) -> DataFrame:
        """Landed responses, optionally restricted to an arrival window (deliveries of earlier or later runs)."""
        responses = self.table("report_responses")
        if self.received_before is not None:
            responses = responses.where(F.col("received_at") < lit_ntz(self.received_before))
        if self.received_from is not None:
            responses = responses.where(F.col("received_at") >= lit_ntz(self.received_from))
        return responses

    @cached_property
    def stat_records(self) -> DataFrame:
        return self.table("stat_records")

    @cached_property
    def impression_shards(self) -> DataFrame:
        return self.table("impression_shards")

    @cached_property
    def user_shards(self) -> DataFrame:
        return self.table("user_shards")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("load_ledger")

    @cached_property
    def registry(self) -> DataFrame:
        return registry(self.spark, self.folder)

    # Typed deliveries.
    def flat_aggregate(self, keep_response: bool = False) -> DataFrame:
        return flatten_aggregate_records(self.responses, self.stat_records, keep_response)

    def typed_impressions(self, keep_response: bool = False) -> DataFrame:
        return shards.read_impression_shards(self.responses, self.impression_shards, keep_response)

    def typed_user(self, keep_response: bool = False) -> DataFrame:
        return shards.read_user_shards(self.responses, self.user_shards, keep_response)

    def typed(self, report_name: str, keep_response: bool = False) -> DataFrame:
        spec_for(report_name)
        return {AGGREGATE: self.flat_aggregate, IMPRESSION: self.typed_impressions,
                USER: self.typed_user}[report_name](keep_response)

    # Deduplicated deliveries, all apps.
    def dedup_aggregate(self) -> DataFrame:
        return dedup.dedup_aggregate(self.flat_aggregate())

    def dedup_impressions(self, deal_by: Sequence[str] = ()) -> DataFrame:
        return dedup.dedup_impressions(self.typed_impressions(), deal_by, self.impression_shards.count())

    def dedup_user_level(self) -> DataFrame:
        return dedup.dedup_user_level(self.typed_user(), self.user_shards.count())

    # What a full load keeps: rows of registered apps, deduplicated, with their destination.
    def loaded(self, report_name: str) -> DataFrame:
        routed = route(self.typed(report_name), self.registry, report_name, strict=False)
        source = {AGGREGATE: self.stat_records, IMPRESSION: self.impression_shards, USER: self.user_shards}[report_name]
        return keep_latest(routed, spec_for(report_name), rows=source.count())
