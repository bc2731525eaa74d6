"""Classify service responses from their status and JSON body, without leaving the JVM.

A response is usable only when the service answered 200 and its body is a JSON object without a
``code`` key; the key alone marks an error, whatever its value (``null`` included).  Detail
responses must also carry a ``urls`` array listing their shards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.specs import DETAIL_REPORTS

OK, ERROR, INVALID = "ok", "error", "invalid"

MANIFEST_SCHEMA = "struct<urls:array<string>>"


def body_keys(body: Column) -> Column:
    """Top-level keys of a JSON object body; null when the body is null, not an object or unparsable.

    Spark's JSON functions read one value and ignore any text after it.  Such text is an error once the body stands
    inside an array, or, if it closes the array itself, inside an object.
    """
    alone = (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}")))) == 1)
    return F.when(alone, F.json_object_keys(body))


def has_code_key(body: Column) -> Column:
    return F.coalesce(F.array_contains(body_keys(body), F.lit("code")), F.lit(False))


def error_code(body: Column) -> Column:
    """The ``code`` value as text (a number as its digits); null when absent or JSON null."""
    return F.when(body_keys(body).isNotNull(), F.get_json_object(body, "$.code"))


def manifest_urls(body: Column) -> Column:
    """The ``urls`` array of a manifest body, null when it is missing or not an array."""
    return F.from_json(body, MANIFEST_SCHEMA).getField("urls")


def verdict(report_name: Column, http_status: Column, body: Column) -> Column:
    """``error``, ``invalid`` or ``ok`` for one response.

    ``error``: status other than 200, or an object body with a ``code`` key.  ``invalid``: a
    non-null body that is not a JSON object, or a detail body without a ``urls`` array.  A
    reporting_api response may have a null body: its records land in a separate table.
    """
    is_object = body_keys(body).isNotNull()
    is_detail = report_name.isin(*DETAIL_REPORTS)
    return (F.when((http_status != 200) | http_status.isNull() | has_code_key(body), F.lit(ERROR))
            .when(body.isNotNull() & ~is_object, F.lit(INVALID))
            .when(is_detail & manifest_urls(body).isNull(), F.lit(INVALID))
            .otherwise(F.lit(OK)))
