"""Null-safe joins on key columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping one copy of each key column.

    Spark plans ``<=>`` conditions as an equi-join, so this shuffles or broadcasts like a plain join.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    condition = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys])
    joined = left.join(renamed, condition, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer"):
        fixed = [F.col(f"_r_{c}").alias(c) if c in keys else F.col(c) for c in left.columns]
    elif how in ("full", "full_outer", "outer"):
        fixed = [F.coalesce(left[c], F.col(f"_r_{c}")).alias(c) if c in keys else left[c] for c in left.columns]
    else:
        fixed = [left[c] for c in left.columns]
    extra = [F.col(c) for c in right.columns if c not in keys]
    return joined.select(*fixed, *extra)
