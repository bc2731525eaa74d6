"""Compare a Spark result with rows computed by DuckDB, as bags of rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(v) for v in row) for row in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    index = [names.index(c) for c in columns]
    return [tuple(_norm(rec[i]) for i in index) for rec in cursor.fetchall()]


def assert_same_rows(spark_df, con, sql, rel=1e-9, abs_=1e-9):
    columns = spark_df.columns
    left = sorted(rows_of_spark(spark_df, columns), key=_sort_key)
    right = sorted(rows_of_duck(con, sql, columns), key=_sort_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b, rel, abs_), f"row differs:\n spark {a}\n duck  {b}"
