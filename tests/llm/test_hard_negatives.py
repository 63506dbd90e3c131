"""Hard negatives against a comparison of every anchor with every row, on vectors that the tests build."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsieve.llm import hard_negatives
from botsieve.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score string"


def brute_force(rows: list[tuple], is_anchor, k: int = 5) -> set[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for own, vector, label in usable:
        if is_anchor(own):
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in usable)
            for minus, positive, _ in [s for s in scored if s[2] == label and s[1] != own][:k]:
                inside = [s for s in scored if s[2] != label and 80 * -minus <= 100 * -s[0] <= 100 * -minus][:k]
                out |= {(own, positive, r, i, -minus, -s) for r, (s, i, _) in enumerate(inside, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(9)
    vectors = rng.normal(0, 0.4, (600, 6)) + rng.normal(0, 0.5, (5, 6))[np.arange(600) % 5]
    vectors[100:300] = vectors[100]     # a third are equal: ties go to smaller ids
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(700, None, 1), (710, [1.0] * 6, None), (720, [float("nan")] * 6, 1), (730, [None] * 6, 1), (740, [0.0] * 6, 1),
             (750, [float("-inf")] + [1.0] * 5, 1), (760, [1.0, 1.0], 2), (770, [], 2), (None, [1.0] * 6, 0), (780, [-0.3] * 6, 9)]
    return [(*r, "clash", "clash") for r in rows]


@pytest.mark.parametrize("block", [hard_negatives.BLOCK_NUMBERS, 700])
def test_matches_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", block)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    result = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(result) == len(expected) > 500 and set(result) == expected


def test_large_numbers_stay_exact(spark):
    rows = [(i, [2.0 ** 20 + i, 3.0 * i, 1.0], i % 2, "", "") for i in range(12)]
    result = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 4).collect()
    assert {tuple(r) for r in result} == brute_force(rows, lambda i: i == 4)
    assert hard_negatives.inner_products(np.array([[1e300]]), np.array([[1e300], [-1.0]])).tolist() == [[2 ** 63 - 1], [1 - 2 ** 63]]


def test_no_anchors_or_no_rows(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0
