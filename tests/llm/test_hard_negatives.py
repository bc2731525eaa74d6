"""Hard negatives of small made-up vectors against plain Python."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.llm import hard_negatives

SCHEMA = "vec_id long, vector array<float>, label int, group string, score int"


def expected(rows, is_anchor, scale=256):
    whole = [(i, [math.floor(scale * x) for x in v], l) for i, v, l in rows if None not in (i, v, l) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, u, label in [r for r in whole if is_anchor(r[0])]:
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, l) for i, v, l in whole)
        for p, i, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out |= {(a, i, k, n, -p, -s) for k, (s, n, _) in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("values", [hard_negatives.BLOCK_VALUES, 60])
def test_negatives_match_plain_python(spark, monkeypatch, values):
    """With ties, repeated vectors and odd rows; also with anchors in several blocks."""
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", values)
    monkeypatch.setattr(hard_negatives, "ROWS_A_CHUNK", 50)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(4, 19))
    rows = [(i, (base[i % 4] + rng.normal(size=19)).astype("f4").tolist(), i % 3) for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 3) for i in range(40)]
    rows += [(400, None, 1), (420, [1.0, None], 1), (440, [math.inf], 1), (460, [math.nan] * 19, 2), (480, rows[0][1], None), (500, [], 1), (520, [1.0, 2.0], 1), (None, [1.0], 1)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()
    want = expected(rows, lambda i: i % 20 == 0)
    assert len(found) == len(want) > 500 and {tuple(r) for r in found} == want


def test_products_are_exact():
    rng = np.random.default_rng(4)
    rows, anchors = rng.integers(-(2**26), 2**26, (50, 21)), rng.integers(-300, 300, (7, 21))
    assert (hard_negatives.products(hard_negatives.to_planes(rows), hard_negatives.subset_sums(anchors, 3)) == rows @ anchors.T).all()


def test_no_anchors_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert not hard_negatives.hard_negatives(empty, F.lit(True)).count()
    one = spark.createDataFrame([(1, [1.0], 1, "x", 1)], SCHEMA)
    assert not hard_negatives.hard_negatives(one, F.lit(False)).count() and not hard_negatives.hard_negatives(one, F.lit(True)).count()
