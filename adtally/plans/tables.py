"""Day-partitioned fact tables and the load ledger, stored as Parquet under one root folder.

Each report kind is one dataset ``<root>/<report_name>`` of one table for each destination, partitioned by day.  A write
adds the partitions that it changes under a new ``version``, and a commit file then replaces them in the tables all at
once (see :mod:`adtally.plans.commits`); every other partition keeps its files.  The destinations of a write share a
folder for each day, so that the number of files goes with the rows and not with the apps.  Rows that a later write
replaced stay there until no destination uses the folder, and reads leave them out.
"""

from __future__ import annotations

import string
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.operators.joins import null_safe_join
from adtally.plans.commits import CommitLog, Snapshot, StoredDay
from adtally.session import delete_folder, path_exists
from adtally.specs import LEDGER_SCHEMA, ReportSpec

PARTITIONS = ["destination", "date"]
# What Spark calls the folder of a null partition value.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


# The ledger also keeps which stream a micro-batch belongs to.
STORED_LEDGER_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("stream_id", T.StringType(), True)])


class LedgerError(ValueError):
    """A ledger row lacks a required date."""


def table_schema(spec: ReportSpec) -> T.StructType:
    """The stored schema: the report columns plus the destination table name."""
    return T.StructType(spec.schema.fields + [T.StructField("destination", T.StringType(), True)])


def _storage_order(spec: ReportSpec) -> list[str]:
    return [c for c in spec.columns if c not in PARTITIONS] + PARTITIONS


def _version_of(folder: str) -> str:
    return folder.split("/")[0].removeprefix("version=")


def lower_ascii(column: str) -> Column:
    """Text with A-Z as a-z, in which device ids are compared."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def marked_erased(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows with ``erased``: whether their advertising or vendor id is one of ``ids`` (``id``, in lower case)."""
    out = rows.withColumn("erased", F.lit(False))
    for column in ("advertising_id", "advertising_vendor_id"):
        if column in rows.columns:
            asked = ids.select(F.col("id").alias("_id")).distinct()
            out = (out.join(asked, lower_ascii(column) == F.col("_id"), "left")
                   .withColumn("erased", F.col("erased") | F.col("_id").isNotNull()).drop("_id"))
    return out


def is_erased() -> Column:
    return F.col("erased")


@dataclass
class Warehouse:
    """Fact tables and ledger of one deployment, under ``root``."""

    spark: SparkSession
    root: str
    # Data folders of all versions that this object has written.
    written: dict[str, set[str]] = field(default_factory=dict)

    def table_path(self, spec: ReportSpec) -> str:
        return f"{self.root}/{spec.name}"

    def _data_path(self, spec: ReportSpec) -> str:
        return f"{self.table_path(spec)}/data"

    def _commits(self, spec: ReportSpec) -> CommitLog:
        return CommitLog(self.spark, f"{self.table_path(spec)}/commits")

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/load_ledger"

    def snapshot(self, spec: ReportSpec) -> Snapshot:
        """The table as it is now; its folders never change."""
        return self._commits(spec).last()

    def _scan(self, spec: ReportSpec, folders: list[str]) -> DataFrame:
        """All rows in some folders, also replaced ones, with their ``version``."""
        schema = table_schema(spec)
        stored = T.StructType([*(schema[c] for c in _storage_order(spec)), T.StructField("version", T.StringType())])
        base = self._data_path(spec)
        return self.spark.read.schema(stored).option("basePath", base).parquet(*[f"{base}/{f}" for f in folders])

    def read(self, spec: ReportSpec, days: Iterable[StoredDay] | None = None) -> DataFrame:
        """The rows of some stored days (all, if not given) in table order plus ``destination``.

        The frame keeps reading the table as it was when this was called.  No days give an empty typed frame.
        """
        days, schema = list(self.snapshot(spec).days if days is None else days), table_schema(spec)
        wanted = Counter(d.folder for d in days)
        some = [d for d in days if wanted[d.folder] < d.shared_by]
        whole = sorted(wanted.keys() - {d.folder for d in some})
        parts = [self._scan(spec, whole)] if whole else []
        if some:
            live = self.spark.createDataFrame([(_version_of(d.folder), d.destination, d.date) for d in some], "version string, destination string, date date")
            # The apps and the calendar bound the list, so that no stored row is shuffled to look its day up.
            parts.append(null_safe_join(self._scan(spec, sorted({d.folder for d in some})), F.broadcast(live), ["version", *PARTITIONS], "left_semi"))
        return reduce(DataFrame.union, parts).select(*schema.fieldNames()) if parts else self.spark.createDataFrame([], schema)

    def days_in_folders_with(self, spec: ReportSpec, base: Snapshot, wanted: Callable[[DataFrame], DataFrame]) -> list[StoredDay]:
        """The days of ``base`` whose folders hold a row that ``wanted`` keeps, be it a replaced one."""
        folders = sorted({d.folder for d in base.days})
        found = wanted(self._scan(spec, folders)).select("version", "date").distinct().collect() if folders else []
        hit = {(r.version, r.date) for r in found}
        return [d for d in base.days if (_version_of(d.folder), d.date) in hit]

    def stage(self, rows: DataFrame, spec: ReportSpec) -> list[StoredDay]:
        """Write rows as new day folders, which no reader sees before they are published.

        Tasks should hold few days each, as every task writes a file for each of its days.
        """
        version = f"version={uuid.uuid4().hex}"
        (rows.select(*_storage_order(spec)).sortWithinPartitions("date", "destination")
         .write.partitionBy("date").parquet(f"{self._data_path(spec)}/{version}"))
        written = self._scan(spec, [version])
        event_day = F.to_date("event_timestamp") if "event_timestamp" in written.columns else F.lit(None).cast("date")
        found = written.select(*PARTITIONS, event_day.alias("event_day")).distinct()
        days = found.groupBy(*PARTITIONS).agg(F.collect_set(F.struct("event_day")).alias("events")).collect()
        shared_by = Counter(r.date for r in days)
        staged = [StoredDay(f"{version}/date={r.date or NO_DATE}", r.destination, r.date, frozenset(e.event_day for e in r.events), shared_by[r.date])
                  for r in days]
        self.written.setdefault(spec.name, set()).update(d.folder for d in staged)
        return staged

    def publish(self, spec: ReportSpec, base: Snapshot, staged: list[StoredDay], replaced: set[tuple]) -> None:
        """Replace the (destination, day) partitions ``replaced`` of ``base`` by the staged days, in one step."""
        kept = [d for d in base.days if d.partition not in replaced]
        self._commits(spec).publish(base, [*kept, *staged])

    def delete_replaced(self, spec: ReportSpec, base: Snapshot) -> list[str]:
        """Delete day folders that this object wrote and the table no longer lists; returns those of ``base`` by others.

        Whoever still reads an earlier state of the table then fails.
        """
        live, own = {d.folder for d in self.snapshot(spec).days}, self.written.get(spec.name, set())
        for folder in own - live:
            delete_folder(self.spark, f"{self._data_path(spec)}/{folder}")
        self.written[spec.name] = own & live
        return sorted({d.folder for d in base.days} - live - own)

    # Erasure requests, which every merge obeys.
    @property
    def erasures_path(self) -> str:
        return f"{self.root}/erasures"

    def add_erasures(self, ids: DataFrame) -> None:
        ids.select("id").write.mode("append").parquet(self.erasures_path)

    def erasures(self) -> DataFrame:
        """``id`` of every device that was ever erased, in lower case."""
        known = path_exists(self.spark, self.erasures_path)
        return self.spark.read.schema("id string").parquet(self.erasures_path) if known else self.spark.createDataFrame([], "id string")

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """Delivered rows without those of erased devices."""
        if "advertising_id" not in rows.columns or not path_exists(self.spark, self.erasures_path):
            return rows
        return marked_erased(rows, self.erasures()).where(~is_erased()).drop("erased")

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the stored tables and the ledger to ``spark.sql`` as temporary views.

        Views are named after the reports (``reporting_api``, ``impression_level``,
        ``user_level``) and ``load_ledger``, each with an optional prefix.
        """
        from adtally.specs import SPECS

        names = []
        for name, spec in SPECS.items():
            self.read(spec).createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        self.read_ledger().createOrReplaceTempView(prefix + "load_ledger")
        return names + [prefix + "load_ledger"]

    # Ledger.
    def read_ledger(self, with_stream: bool = False) -> DataFrame:
        """All load records, with the id of the stream that loaded each (null for batch loads) on request."""
        schema = STORED_LEDGER_SCHEMA if with_stream else LEDGER_SCHEMA
        if not path_exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.ledger_path)

    def append_ledger(self, rows: DataFrame, stream_id: str | None = None) -> None:
        """Append load records after checking the two required dates (Parquet itself does not enforce them)."""
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])
        missing = rows.where(F.col("data_date").isNull() | F.col("import_date").isNull()).take(1)
        if missing:
            raise LedgerError(f"ledger row without data_date or import_date: {missing[0].asDict()}")
        rows.withColumn("stream_id", F.lit(stream_id).cast("string")).write.mode("append").parquet(self.ledger_path)

    def seed_ledger(self, history: DataFrame) -> None:
        """Start a new deployment's ledger from earlier load history."""
        history.select(*LEDGER_SCHEMA.fieldNames()).write.mode("append").parquet(self.ledger_path)
