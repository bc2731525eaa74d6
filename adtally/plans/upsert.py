"""Last-write-wins upsert of a delivery batch into a day-partitioned fact table.

The merge reads only the partitions the batch affects: the batch's own (destination, day)
partitions and, for reports whose key does not include the day, the partitions that hold an
existing row of a key the batch redelivers.  Only stored days with events of the batch's event days can hold
one, and the table knows each stored day's.  Existing and new rows are unioned and reduced with
the report's keep-newest rule.  The result is written as new day folders, which then replace the affected partitions
in one step; a partition whose rows all moved to another day is gone.  A merge that stops earlier changes
nothing, and replaying the same batch leaves the rows unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from adtally.functions.dates import lit_ntz
from adtally.operators.dedup import keep_latest
from adtally.operators.joins import null_safe_join
from adtally.plans.commits import Snapshot, StoredDay
from adtally.plans.tables import PARTITIONS, Warehouse, table_schema
from adtally.session import keep_columns
from adtally.specs import ReportSpec


def event_time_range(batch: DataFrame):
    """A filter keeping rows whose event time lies within the batch's range (and nulls, if it has any).

    A key carries its event time, so a stored row can only share a key with the batch inside that
    range; on a Parquet scan the filter skips row groups by their min/max statistics.
    """
    bounds = batch.agg(F.min("event_timestamp").alias("lo"), F.max("event_timestamp").alias("hi"),
                       F.count(F.when(F.col("event_timestamp").isNull(), 1)).alias("nulls")).first()
    return _in_time_range(bounds.lo, bounds.hi, bool(bounds.nulls))


def _in_time_range(lo: dt.datetime | None, hi: dt.datetime | None, nulls: bool) -> Column:
    keep = F.col("event_timestamp").between(lit_ntz(lo), lit_ntz(hi)) if lo is not None else F.lit(False)
    return keep | F.col("event_timestamp").isNull() if nulls else keep


def plan_merge(existing: DataFrame, batch: DataFrame, spec: ReportSpec, grain: list[str]) -> DataFrame:
    """The partitions (at ``grain``) a merge of ``batch`` into ``existing`` must rewrite, with ``in_batch``.

    When the key omits the day, existing rows whose key the batch delivers mark their partitions
    too.  That lookup is a null-safe semi join on the key; it is narrowed to the batch's event-time
    range first, which Parquet statistics turn into skipped row groups.
    """
    touched = batch.select(*grain).distinct().withColumn("in_batch", F.lit(True))
    if not spec.key_moves_days:
        return touched
    keys = batch.select(*spec.key).distinct()
    candidates = existing.select(*spec.key, *grain)
    if "event_timestamp" in spec.key:
        candidates = candidates.where(event_time_range(batch))
    moved_from = null_safe_join(candidates, keys, list(spec.key), "left_semi").select(*grain).distinct()
    return (null_safe_join(touched, moved_from, grain, "full")
            .select(*grain, F.coalesce(F.col("in_batch"), F.lit(False)).alias("in_batch")))


def merge(existing: DataFrame, batch: DataFrame, affected: DataFrame, spec: ReportSpec, grain: list[str],
          old_rows: DataFrame | None = None) -> DataFrame:
    """Rows of the affected partitions after the batch is applied (keep-newest per key)."""
    if old_rows is None:
        old_rows = null_safe_join(existing, affected.select(*grain), grain, "left_semi")
    return keep_latest(old_rows.unionByName(batch.select(*existing.columns)), spec)


def partition_counts(existing: DataFrame, merged: DataFrame, affected: DataFrame, grain: list[str]) -> DataFrame:
    """Per affected partition: whether the batch has rows for it, and rows before and after the merge."""
    before = null_safe_join(existing, affected.select(*grain), grain, "left_semi").groupBy(*grain).agg(
        F.count("*").alias("rows_before"))
    after = merged.groupBy(*grain).agg(F.count("*").alias("rows_after"))
    out = null_safe_join(null_safe_join(affected, before, grain, "left"), after, grain, "left")
    return out.select(*grain, "in_batch", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                      F.coalesce("rows_after", F.lit(0)).alias("rows_after"))


@dataclass
class UpsertResult:
    """Partitions written and emptied by one upsert."""

    partitions_written: int
    partitions_emptied: int


class StopBeforePublish(RuntimeError):
    """Raised by a merge asked to stop once its new day folders are written and before they replace any."""


def partitions_of(rows: DataFrame) -> set[tuple]:
    """The (destination, day) partitions of rows; the apps and the calendar bound them."""
    return {tuple(r) for r in rows.select(*PARTITIONS).distinct().collect()}


def delivered_days(batch: DataFrame) -> list[Row]:
    """Each partition and event day of a batch with its rows and time range, in one pass over the batch."""
    time = F.col("event_timestamp") if "event_timestamp" in batch.columns else F.lit(None).cast("timestamp_ntz")
    return batch.groupBy(*PARTITIONS, F.to_date(time).alias("event_day")).agg(
        F.count("*").alias("rows"), F.min(time).alias("lo"), F.max(time).alias("hi")).collect()


def _key_hash(spec: ReportSpec) -> Column:
    """A hash of the key in which a null counts as a value in its place."""
    return F.xxhash64(*[c for name in spec.key for c in (F.col(name), F.col(name).isNull())]).alias("key_hash")


def left_partitions(warehouse: Warehouse, stored: Iterable[StoredDay], batch: DataFrame, spec: ReportSpec,
                    delivered: list[Row] | None = None) -> set[tuple]:
    """Those of the stored days that hold a row of a key in the batch.

    Only days with events of one of the batch's event days are read, and of those the row groups in its time range.
    Keys are compared by their hashes, a fraction of their size.  Should two keys ever share one, a day more is
    rewritten, with the rows that it had.  ``delivered`` are the batch's :func:`delivered_days`, if known.
    """
    delivered = delivered_days(batch) if delivered is None else delivered
    days, times = {r.event_day for r in delivered}, [t for r in delivered if r.lo is not None for t in (r.lo, r.hi)]
    near = [d for d in stored if d.event_days & days]
    if not near:
        return set()
    candidates = warehouse.read(spec, near).where(_in_time_range(min(times, default=None), max(times, default=None), None in days))
    return partitions_of(candidates.select(*PARTITIONS, _key_hash(spec)).join(batch.select(_key_hash(spec)), "key_hash", "left_semi"))


def upsert(warehouse: Warehouse, batch: DataFrame, spec: ReportSpec, stop_before_publish: bool = False) -> UpsertResult:
    """Merge ``batch`` (report columns plus ``destination``) into the stored table of ``spec``, without erased devices."""
    batch = warehouse.without_erased(batch)
    base, delivered = warehouse.snapshot(spec), delivered_days(batch)
    affected = {(r.destination, r.date) for r in delivered}
    if spec.key_moves_days and base.days:
        affected |= left_partitions(warehouse, [d for d in base.days if d.partition not in affected], batch, spec, delivered)
    old_rows = warehouse.read(spec, [d for d in base.days if d.partition in affected])
    rows = old_rows.count() + sum(r.rows for r in delivered)
    merged = keep_latest(old_rows.unionByName(batch.select(*old_rows.columns)), spec, by_time=True, rows=rows)
    return replace_partitions(warehouse, merged, base, affected, spec, stop_before_publish)


def replace_partitions(warehouse: Warehouse, merged: DataFrame, base: Snapshot, affected: set[tuple], spec: ReportSpec,
                       stop_before_publish: bool = False) -> UpsertResult:
    """Make ``merged`` all rows of the ``affected`` partitions of the table, which is still as in ``base``."""
    if not affected:
        return UpsertResult(partitions_written=0, partitions_emptied=0)
    staged = warehouse.stage(merged, spec)
    if stop_before_publish:
        raise StopBeforePublish(f"{spec.name}: stopped with {len(staged)} days written and none replaced")
    warehouse.publish(spec, base, staged, affected)
    emptied = {d.partition for d in base.days} & affected - {d.partition for d in staged}
    return UpsertResult(partitions_written=len(staged), partitions_emptied=len(emptied))


def withdraw(warehouse: Warehouse, deliveries: DataFrame, withdrawn: Column, spec: ReportSpec) -> UpsertResult:
    """Take the rows that meet ``withdrawn`` out of the stored table and restore what they had replaced.

    ``deliveries`` are all routed deliveries of the report.  Only keys whose stored row is withdrawn are looked up
    there, and only the partitions that lose or regain a row are rewritten.  A condition that is null keeps the row.
    """
    gone, base = F.coalesce(withdrawn, F.lit(False)), warehouse.snapshot(spec)
    lost = keep_columns(warehouse.read(spec, base.days).where(gone).select(*spec.key, *[c for c in PARTITIONS if c not in spec.key]), "withdrawn")
    # Other versions of a lost key have its app and time: few of all deliveries are on such a day, and only those are shuffled.
    day = ["appKey", "_day"]
    on_day = F.to_date("event_timestamp") if "event_timestamp" in spec.key else F.col(spec.partition)
    lost_days = F.broadcast(lost.select("appKey", on_day.alias("_day")).distinct())
    near = null_safe_join(deliveries.where(~gone).withColumn("_day", on_day), lost_days, day, "left_semi")
    older = null_safe_join(near, lost.select(*spec.key), list(spec.key), "left_semi")
    restored = keep_columns(keep_latest(older.select(*table_schema(spec).fieldNames()), spec, rows=lost.count()), "restored")
    affected = partitions_of(lost) | partitions_of(restored)
    kept = warehouse.read(spec, [d for d in base.days if d.partition in affected]).where(~gone)
    return replace_partitions(warehouse, kept.unionByName(restored).hint("rebalance", "date"), base, affected, spec)
