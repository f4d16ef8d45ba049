"""Hard negatives against brute force."""

import math

import numpy as np
import pytest

from gridsentry.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 64, 50), (37, 65, 99), (130, 70, 33), (0, 64, 40)])
def test_product_is_exact(shape):
    m, k, n = shape
    draw = np.random.default_rng(3)
    a, b = draw.integers(-(2**20), 2**20, (m, k)), draw.integers(-(2**20), 2**20, (k, n))
    assert (hn.product(a, b) == a @ b).all()


def brute(rows, step, positives=5, negatives=10):
    odd = lambda v: v is None or any(x is None or not math.isfinite(x) for x in v)
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if label is not None and not odd(v)]
    out = []
    for anchor, vector, label in rows:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            near = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out += [(anchor, positive, k + 1, s[1], -p, -s[0]) for k, s in enumerate(near[:negatives])]
    return sorted(out)


def test_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(3, 40))
    rows = []
    for i in range(300):
        vector = (centres[i % 3] + draw.normal(size=40)).astype(np.float32) * np.float32(0.2)
        rows.append((i, vector.tolist(), int(draw.integers(0, 4)), "x"))
    for i in range(40, 60):  # equal vectors
        rows[i] = (i, rows[40][1], i % 2, "x")
    rows[70] = (70, None, 1, "x")
    rows[71] = (71, rows[71][1], None, "x")
    rows[80] = (80, [math.nan] + rows[80][1][1:], 1, "x")
    rows[81] = (81, [None] + rows[81][1][1:], 1, "x")
    rows[82] = (82, [math.inf] + rows[82][1][1:], 1, "x")
    rows[83] = (83, rows[83][1][:7], 1, "x")
    rows[84] = (84, [], 1, "x")
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hn.hard_negatives(table, "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == brute(rows, 10)


def test_blocks_of_several_tiles(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(0, 0.1, 3).astype(np.float32).tolist(), i % 3, "x") for i in range(9000)]
    assert len(rows) > hn.ROWS and len(rows) // 30 > hn.ANCHORS
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).coalesce(1), "vec_id % 30 = 0")
    assert sorted(map(tuple, found.collect())) == brute(rows, 30)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (2, [0.5, 9.0], 2, "x")], SCHEMA)
    assert [tuple(r) for r in hn.hard_negatives(table, "vec_id = 0").collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hn.hard_negatives(table.limit(0), "vec_id = 0").count() == 0
    assert hn.hard_negatives(table.limit(1), "vec_id = 0").count() == 0
