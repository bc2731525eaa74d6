"""Report specifications: declared schemas, business keys and the keep-newest rule of each report.

The three reports of the mediation service share one load path.  A :class:`ReportSpec` carries
everything that differs between them, so dedup, routing, partitioning and the ledger are written
once and driven by the spec.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

AGGREGATE = "reporting_api"
IMPRESSION = "impression_level"
USER = "user_level"
REPORT_NAMES = (AGGREGATE, IMPRESSION, USER)
DETAIL_REPORTS = (IMPRESSION, USER)

# The advertising id sent when the user limited ad tracking; it is an ordinary key value.
ZERO_DEVICE_ID = "00000000-0000-0000-0000-000000000000"

S, D, DT, TS, L, I = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampNTZType(), T.LongType(), T.IntegerType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The ten counters of one aggregate-report element, in the order the service returns them.
AGGREGATE_METRICS = ("revenue", "eCPM", "impressions", "videoCompletions", "clicks", "impressionPerEngagedSessions",
                     "adSourceChecks", "adSourceResponses", "adSourceAvailabilityRate", "clickThroughRate")

# The twelve breakdown fields of an aggregate record.
AGGREGATE_BREAKDOWNS = ("date", "appKey", "platform", "adUnits", "att", "idfa", "abTest", "instanceName",
                        "instanceId", "bundleId", "appName", "providerName")

AGGREGATE_SCHEMA = _struct([(c, DT if c == "date" else S) for c in AGGREGATE_BREAKDOWNS]
                           + [(m, D) for m in AGGREGATE_METRICS]
                           + [("countryCode", S), ("import_time", TS)])

IMPRESSION_SCHEMA = _struct([
    ("event_timestamp", TS), ("advertising_id", S), ("advertising_vendor_id", S), ("user_id", S),
    ("ad_unit", S), ("ad_network", S), ("instance_name", S), ("country", S), ("placement", S),
    ("segment", S), ("AB_Testing", S), ("revenue", D), ("facebook_encrypted_cpm", S), ("appKey", S),
    ("date", DT), ("import_time", TS)])

USER_SCHEMA = _struct([
    ("ad_unit", S), ("advertising_id", S), ("advertising_id_type", S), ("user_id", S), ("segment", S),
    ("placement", S), ("ad_network", S), ("AB_Testing", S), ("impressions", L), ("revenue", D),
    ("appKey", S), ("date", DT), ("import_time", TS)])


@dataclass(frozen=True)
class ReportSpec:
    """What the load path needs to know about one report.

    ``key`` identifies a business row (nulls compare equal); among the rows of one key the one with
    the greatest ``version`` wins, and ties are broken by ``tie_breakers``, each descending with
    nulls last.  ``key_moves_days`` is true when the day partition column is not part of the key, so
    a redelivery under another day moves the row between partitions.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    tie_breakers: tuple[str, ...]
    version: str = "import_time"
    partition: str = "date"
    text_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def payload(self) -> list[str]:
        """Non-key columns, in table order."""
        return [c for c in self.columns if c not in self.key]

    @property
    def key_moves_days(self) -> bool:
        return self.partition not in self.key


AGGREGATE_SPEC = ReportSpec(
    name=AGGREGATE,
    schema=AGGREGATE_SCHEMA,
    key=AGGREGATE_BREAKDOWNS + ("countryCode",),
    tie_breakers=AGGREGATE_METRICS,
)

IMPRESSION_SPEC = ReportSpec(
    name=IMPRESSION,
    schema=IMPRESSION_SCHEMA,
    key=("event_timestamp", "advertising_id", "advertising_vendor_id", "user_id", "ad_unit", "ad_network",
         "instance_name", "country", "placement", "segment", "AB_Testing", "appKey"),
    tie_breakers=("revenue", "facebook_encrypted_cpm", "date"),
    text_columns=("advertising_id", "advertising_vendor_id", "user_id", "ad_unit", "ad_network", "instance_name",
                  "country", "placement", "segment", "AB_Testing", "facebook_encrypted_cpm"),
)

USER_SPEC = ReportSpec(
    name=USER,
    schema=USER_SCHEMA,
    key=("ad_unit", "advertising_id", "advertising_id_type", "user_id", "segment", "placement", "ad_network",
         "AB_Testing", "appKey", "date"),
    tie_breakers=("revenue", "impressions"),
    text_columns=("ad_unit", "advertising_id", "advertising_id_type", "user_id", "segment", "placement",
                  "ad_network", "AB_Testing"),
)

SPECS = {spec.name: spec for spec in (AGGREGATE_SPEC, IMPRESSION_SPEC, USER_SPEC)}


def spec_for(report_name: str) -> ReportSpec:
    """The spec of a report; an unknown report name is an error, never a default."""
    try:
        return SPECS[report_name]
    except KeyError:
        raise ValueError(f"unknown report {report_name!r}; expected one of {', '.join(REPORT_NAMES)}") from None


# Landed input tables, exactly as they arrive.
REPORT_RESPONSES_SCHEMA = _struct([
    ("response_id", L), ("report_name", S), ("appKey", S), ("report_date", DT), ("window_start", DT),
    ("window_end", DT), ("received_at", TS), ("http_status", I), ("body", S)])

AGGREGATE_ELEMENT = _struct([("countryCode", S)] + [(m, D) for m in AGGREGATE_METRICS])

STAT_RECORDS_SCHEMA = _struct([("response_id", L)] + [(c, S) for c in AGGREGATE_BREAKDOWNS]
                              + [("data", T.ArrayType(AGGREGATE_ELEMENT, True))])

IMPRESSION_SHARD_SCHEMA = _struct([("shard_uri", S), ("event_timestamp", S)]
                                  + [(c, S) for c in ("advertising_id", "advertising_vendor_id", "user_id", "ad_unit",
                                                      "ad_network", "instance_name", "country", "placement",
                                                      "segment", "AB_Testing", "revenue", "facebook_encrypted_cpm")])

USER_SHARD_SCHEMA = _struct([("shard_uri", S)]
                            + [(c, S) for c in ("ad_unit", "advertising_id", "advertising_id_type", "user_id",
                                                "segment", "placement", "ad_network", "AB_Testing", "impressions",
                                                "revenue")])

LEDGER_SCHEMA = _struct([("data_date", DT), ("import_date", TS), ("report_name", S), ("rows_imported", L),
                         ("appKey", S), ("batch_id", L)])

REGISTRY_SCHEMA = _struct([("appKey", S), ("report_name", S), ("destination", S), ("app_name", S)])

LANDED_SCHEMAS = {
    "report_responses": REPORT_RESPONSES_SCHEMA,
    "stat_records": STAT_RECORDS_SCHEMA,
    "impression_shards": IMPRESSION_SHARD_SCHEMA,
    "user_shards": USER_SHARD_SCHEMA,
    "load_ledger": LEDGER_SCHEMA,
    "app_registry": REGISTRY_SCHEMA,
}

# Shard text columns that are typed on load, per detail report.
SHARD_SCHEMAS = {IMPRESSION: IMPRESSION_SHARD_SCHEMA, USER: USER_SHARD_SCHEMA}
