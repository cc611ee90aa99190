"""Hard-negative mining against plain Python, on made-up vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlytics.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, positives string, a int"


def _brute(rows, n_positives, n_negatives, low, high):
    """Rows of the result, from Python's own integers."""
    rows = [(i, v, l) for i, v, l, *_ in rows if None not in (i, v, l) and all(x is not None and np.isfinite(x) for x in v)]
    rows = [(i, [int(np.floor(float(np.float32(x)) * 256)) for x in v], l) for i, v, l in rows]
    out = []
    for i, v, label in rows:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, w, m in rows if j != i)
        for p, j, m in [s for s in scored if s[2] == label][:n_positives]:
            fits = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p]
            out += [(i, j, r + 1, k, -p, -n) for r, (n, k, _) in enumerate(fits[:n_negatives])]
    return sorted(out)


@pytest.mark.parametrize("spread", [1.0, 1e3])  # narrow vectors share products, wide ones don't
def test_matches_plain_python(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "SLICE", 2)
    rng = random.Random(4)
    rows = [(i, [round(rng.uniform(-0.2, 1) * spread, 1) for _ in range(4)], rng.randrange(3), "x", 1) for i in range(90)]
    rows += [(90 + i, [0.5, 0.5, 0.5, 0.5], i % 2, None, None) for i in range(12)]  # ties
    rows += [(200, None, 1, "x", 1), (210, [0.1, None, 0.1, 0.1], 1, "x", 1), (220, [float("nan")] * 4, 1, "x", 1), (230, [0.3] * 4, None, "x", 1),
             (240, [float("inf")] * 4, 1, "x", 1), (None, [0.3] * 4, 1, "x", 1), (250, [0.7, 0.2], 1, "x", 1), (260, [], 1, "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == _brute(rows, 3, 4, 30, 90)


def test_empty_table_and_repeated_ids(spark):
    rows = [(10, [1.0, 0.0], 1, "x", 1), (10, [1.0, 0.0], 2, "x", 1), (11, [1.0, 0.0], 1, "x", 1), (12, [0.5, 0.5], 2, "x", 1), (12, [0.5, 0.5], 2, "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    half = 128 * 256
    assert sorted(map(tuple, found.collect())) == [(10, 11, 1, 12, 2 * half, half), (10, 11, 2, 12, 2 * half, half)]
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size", [1, 132, 1 << 19, 1 << 21, 1 << 40])
@pytest.mark.parametrize("width", [1, 64, 700])
def test_packed_products_are_exact(size, width):
    rng = np.random.default_rng(size + width)
    a, r = rng.integers(-size, size + 1, (5, width)), rng.integers(-size, size + 1, (9, width))
    a[0] = r[0] = 1
    exact = np.clip(a.astype(object) @ r.astype(object).T, -(2**63), 2**63 - 1)
    assert (hard_negatives.inner_products(a, r) == exact).all()
