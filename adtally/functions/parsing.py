"""Typed parsing of delivered text that fails the job, naming the shard, on a bad value.

Shard fields arrive as text.  Each typed column is parsed with a ``try_`` form; a non-null input
that does not parse raises an error carrying the shard URI and the offending value, so a broken
delivery is never loaded as nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# Wide enough for any dollar amount the service reports, with room for every delivered decimal.
_MONEY = "decimal(38,18)"

# Almost every timestamp has these very signs and is cast, which takes a fraction of a formatter's time.
_PLAIN_TIMESTAMP = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _timestamp(text: Column) -> Column:
    """The zone-less timestamp of ``yyyy-MM-dd HH:mm:ss`` text, null for other text."""
    fits = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)).isNotNull()
    return F.when(text.rlike(_PLAIN_TIMESTAMP), text.try_cast("timestamp_ntz")).when(fits, F.to_timestamp_ntz(text, F.lit(TIMESTAMP_FORMAT)))


def timestamp_ok(text: Column) -> Column:
    return _timestamp(text).isNotNull()


def decimal_ok(text: Column) -> Column:
    return text.try_cast(_MONEY).isNotNull()


def whole_ok(text: Column) -> Column:
    return text.try_cast("bigint").isNotNull()


def _checked(text: Column, value: Column, what: str, shard: Column) -> Column:
    """``value``, which is worked out once for each row; text without one is an error."""
    failure = F.raise_error(F.concat(F.lit(f"unparsable {what} in shard "), F.coalesce(shard, F.lit("?")),
                                     F.lit(": "), text))
    return F.coalesce(value, F.when(text.isNotNull(), failure.cast(value_type(what))))


def value_type(what: str) -> str:
    return {"event_timestamp": "timestamp_ntz", "revenue": "double", "impressions": "bigint"}[what]


def parse_timestamp(text: Column, shard: Column, what: str = "event_timestamp") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp."""
    return _checked(text, _timestamp(text), what, shard)


def parse_money(text: Column, shard: Column, what: str = "revenue") -> Column:
    """Decimal dollar text to double, parsed exactly as a decimal first."""
    return _checked(text, text.try_cast(_MONEY).cast("double"), what, shard)


def parse_whole(text: Column, shard: Column, what: str = "impressions") -> Column:
    """Whole-number text to bigint."""
    return _checked(text, text.try_cast("bigint"), what, shard)
