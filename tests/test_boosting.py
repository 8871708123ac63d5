"""Boosted trees learn planted signal, score deterministically and reload exactly."""

import math
import random

import pytest
from pyspark.sql import functions as F

from churnkit.operators import metrics
from churnkit.operators.boosting import BoostedTreesModel, BoostParams, train_boosted_trees

NUMERIC = ["f_0", "f_1"]
CATEGORICAL = ["calendar_month"]


@pytest.fixture(scope="module")
def planted(spark):
    """Rows made up for the test: churn when f_0 is in its top fifth, is NULL, or month is 6."""
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        f0 = None if i % 23 == 0 else rng.random()
        f1 = rng.random()
        month = rng.randint(1, 12)
        label = 1 if (f0 is None or f0 > 0.8 or month == 6) else 0
        if rng.random() < 0.05:
            label = 1 - label
        split = "train" if i % 10 < 7 else ("val" if i % 10 < 8 else "test")
        rows.append((i, f0, f1, month, label, split))
    df = spark.createDataFrame(rows, "user_id long, f_0 double, f_1 double, calendar_month long, is_churn long, split string")
    return df.cache()


def _fit(df, **kw):
    params = BoostParams(**{"learning_rate": 0.3, "max_depth": 3, "num_boost_round": 12, "subsample": 0.9, "colsample_bytree": 1.0, **kw})
    return train_boosted_trees(df, params, 1.0, NUMERIC, CATEGORICAL)


@pytest.fixture(scope="module")
def model(planted):
    return _fit(planted)


def test_learns_planted_signal(planted, model):
    scored = model.transform(planted.where("split = 'test'"), n_trees=len(model.trees))
    m = metrics.ranking_metrics(scored, ["split"]).first()
    assert m["roc_auc"] > 0.85
    ranked = sorted(model.importance(), key=lambda x: -x[1])
    assert {ranked[0][0], ranked[1][0]} == {"f_0", "calendar_month"}


def test_scores_are_probabilities_and_nulls_are_scored(planted, model):
    scored = model.transform(planted)
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert scored.where("f_0 is null").count() == planted.where("f_0 is null").count()


def test_same_seed_same_scores_and_roundtrip(spark, planted, model, tmp_path):
    again = _fit(planted)
    a = model.transform(planted, "a").join(again.transform(planted, "b").select("user_id", "b"), "user_id")
    assert a.where("a <> b").count() == 0
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded = BoostedTreesModel.load(spark.newSession(), path)
    both = model.transform(planted, "before")
    both = loaded.transform(both, "after")
    assert both.where("before <> after").count() == 0
    assert loaded.best_round == model.best_round


def test_huge_gamma_grows_no_splits(planted):
    stump = _fit(planted, gamma=1e9, num_boost_round=2)
    assert all(not t.splits for t in stump.trees)


def test_partitioning_does_not_change_scores(planted, model):
    a = model.transform(planted.repartition(7), "a").select("user_id", "a")
    b = model.transform(planted.coalesce(1), "b").select("user_id", "b")
    assert a.join(b, "user_id").where("a <> b").count() == 0


def test_early_stopping_stops_after_patience(planted):
    m = _fit(planted, num_boost_round=200, early_stopping_rounds=3, learning_rate=0.5)
    last = m.history[-1]["round"]
    assert last == min(m.best_round + 3, 199)
    vals = [h["val_ap"] for h in m.history]
    assert m.best_round == vals.index(max(vals))
    assert all(0.0 <= v <= 1.0 and not math.isnan(v) for v in vals)


def test_histogram_split_matches_brute_force(spark):
    """One split on made-up rows: the chosen threshold maximises the gain."""
    rows = [(i, float(i % 10), float(i % 3), 1, (1 if i % 10 >= 7 else 0), "train") for i in range(200)]
    rows += [(1000 + i, float(i % 10), 0.0, 1, (1 if i % 10 >= 7 else 0), "val") for i in range(20)]
    df = spark.createDataFrame(rows, "user_id long, f_0 double, f_1 double, calendar_month long, is_churn long, split string")
    params = BoostParams(learning_rate=1.0, max_depth=1, num_boost_round=1, subsample=1.0, colsample_bytree=1.0, reg_lambda=1.0)
    m = train_boosted_trees(df, params, 1.0, NUMERIC, CATEGORICAL)
    split = m.trees[0].splits[0]
    assert m.features[split["feature"]] == "f_0"
    assert m.edges["f_0"][split["threshold_bin"]] == 6.0
    # Brute force over thresholds on f_0 at the starting margin.
    p = 1 / (1 + math.exp(-m.base_margin))
    data = [(r[1], r[4]) for r in rows if r[5] == "train"]

    def score(g, h):
        return g * g / (h + 1.0)

    G = sum(p - y for _, y in data)
    H = sum(p * (1 - p) for _ in data)
    best = max(
        score(sum(p - y for x, y in data if x <= t), sum(p * (1 - p) for x, _ in data if x <= t))
        + score(sum(p - y for x, y in data if x > t), sum(p * (1 - p) for x, _ in data if x > t))
        - score(G, H)
        for t in range(9)
    )
    assert split["gain"] == pytest.approx(best, rel=1e-9)


def test_many_categories_route_like_the_scorer(spark):
    """A categorical feature with 150 values, where churn depends on codes far above 64.

    Training walks rows through the trees in Spark; scoring walks them in
    NumPy.  Validation average precision of the last round must agree.
    """
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        # Rows made up for the test: churn for every third plan code, with noise.
        plan = rng.randint(0, 149)
        label = 1 if plan % 3 == 0 else 0
        if rng.random() < 0.03:
            label = 1 - label
        split = "train" if i % 10 < 7 else ("val" if i % 10 < 8 else "test")
        rows.append((i, rng.random(), plan, label, split))
    df = spark.createDataFrame(rows, "user_id long, f_0 double, plan long, is_churn long, split string").cache()
    params = BoostParams(learning_rate=0.3, max_depth=3, num_boost_round=8, subsample=1.0, colsample_bytree=1.0)
    model = train_boosted_trees(df, params, 1.0, ["f_0"], ["plan"])
    high = [c for t in model.trees for s in t.splits.values() if s["kind"] == "cat" for c in s["left_codes"] if c >= 64]
    assert high, "expected categorical splits that send codes above 64 left"
    scored = model.transform(df.where("split = 'val'"), n_trees=len(model.trees))
    ap = metrics.ranking_metrics(scored, ["split"]).first()["average_precision"]
    assert ap == pytest.approx(model.history[-1]["val_ap"], abs=1e-9)
    test_auc = metrics.ranking_metrics(model.transform(df.where("split = 'test'")), ["split"]).first()["roc_auc"]
    assert test_auc > 0.9
