"""Feature shares of churn scores against their definition over all subsets of features."""

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.operators.boosting import BoostParams, train_boosted_trees
from churnkit.operators.explanations import explain_scores
from churnkit.plans import training_jobs

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def expected_margin(model, row, known):
    """The model's log-odds for ``row``, with unknown features following the training weight both ways."""

    def below(tree, node):
        if node in tree.leaves:
            return tree.leaves[node]
        split = tree.splits[node]
        left, right = below(tree, 2 * node + 1), below(tree, 2 * node + 2)
        if split["feature"] not in known:
            return split["left_share"] * left + (1 - split["left_share"]) * right
        name, value = model.features[split["feature"]], row[split["feature"]]
        if value is None or (name in model.categories and value not in model.categories[name]):
            return left if split["default_left"] else right
        if name in model.categories:
            return left if model.categories[name].index(value) in split["left_codes"] else right
        edges = [*model.edges[name], math.inf]
        return left if value <= edges[split["threshold_bin"]] else right

    return model.base_margin + sum(below(tree, 0) for tree in model.trees[: model.best_round + 1])


def test_contributions_equal_the_average_over_all_subsets(spark):
    random = np.random.default_rng(3)  # rows made up for the test: churn follows from two numbers and a plan
    rows = []
    for i in range(900):
        a, b, plan = float(random.integers(9)), float(random.normal()), int(random.integers(4))
        churn = int((a > 4) ^ (b > 0) or plan == 2)
        rows.append((i, None if i % 11 == 0 else a, b, None if i % 13 == 0 else plan, 1.0, churn, "val" if i % 4 == 0 else "train"))
    df = spark.createDataFrame(rows, "user_id long, a double, b double, plan long, unused double, is_churn long, split string")
    model = train_boosted_trees(df, BoostParams(num_boost_round=6, max_depth=4), 1.0, ["a", "b", "unused"], ["plan"])
    some = df.where("user_id < 40").withColumn("plan", F.when(F.col("user_id") == 5, 99).otherwise(F.col("plan")))
    for r in explain_scores(model, some).collect():
        row, n = [r.a, r.b, r.unused, r.plan], 4
        assert r.base == pytest.approx(expected_margin(model, row, ()), abs=1e-9)
        assert r.base + sum(r.contributions) == pytest.approx(math.log(r.score / (1 - r.score)), abs=1e-6)
        assert r.contributions[2] == 0
        for f in range(n):
            others = [g for g in range(n) if g != f]
            share = sum(
                (expected_margin(model, row, (*some, f)) - expected_margin(model, row, some)) / (n * math.comb(n - 1, size))
                for size in range(n)
                for some in itertools.combinations(others, size)
            )
            assert r.contributions[f] == pytest.approx(share, abs=1e-9)


def test_stored_examples_are_explained(spark):
    rows = training_jobs.explain_churn_scores(spark, FOLDER).collect()
    assert len({r.base for r in rows}) == 1
    assert all(abs(r.base + sum(r.contributions) - math.log(r.score / (1 - r.score))) < 1e-6 for r in rows)
    strength = np.abs([r.contributions for r in rows]).mean(0)
    assert {0, 6} <= set(np.argsort(-strength)[:4])  # f_0 and calendar_month
