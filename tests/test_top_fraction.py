"""The highest-scoring rows against a plain sort, with ties, nulls and very uneven scores."""

import random

import pytest

from churnkit.operators.metrics import top_fraction

SCORES = {
    "spread": lambda rng: rng.random(),
    "tied": lambda rng: rng.choice([0.1, 0.5, 0.9]),
    "same": lambda rng: 0.25,
    "packed": lambda rng: rng.choice([1e-12, 2.0]) * rng.random(),
    "missing": lambda rng: rng.choice([None, 0.5, rng.random()]),
}


@pytest.mark.parametrize("kind", SCORES)
def test_equal_to_a_sort(spark, kind):
    rng, ks = random.Random(9), [0.001, 0.05, 0.29, 1.0]
    rows = [(rng.choice("aab"), i, SCORES[kind](rng)) for i in range(3000)] + [("c", 5000, 0.5)]
    top = top_fraction(spark.createDataFrame(rows, "split string, id long, score double"), ["split"], ks, tie_break=["id"])
    got = {}
    for r in top.collect():
        got.setdefault((r.split, r.k), set()).add(r.id)
    for split in "abc":
        order = sorted((s is None, -(s or 0), i) for g, i, s in rows if g == split)
        for k in ks:
            assert got.pop((split, k)) == {i for _, _, i in order[: max(1, int(k * len(order)))]}
    assert not got


def test_ungrouped_rows_and_no_rows(spark):
    rows = spark.range(20_000).selectExpr("id", "id / 20000 score")
    top = top_fraction(rows, [], [0.05], tie_break=["id"])
    assert sorted(r.id for r in top.collect()) == list(range(19_000, 20_000))
    assert top_fraction(rows.limit(0), [], [0.05]) is None
