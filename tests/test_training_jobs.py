"""Training jobs on the stored examples: laws of their results, settings, and repeatability."""

import os

import pytest
from pyspark.sql import functions as F

from churnkit.operators.boosting import BoostParams, train_boosted_trees
from churnkit.operators.metrics import ranking_metrics
from churnkit.plans import training_jobs as jobs

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def final_scores(spark):
    return jobs.train_final_model(spark, FOLDER).cache()


def test_fixed_settings_give_the_same_useful_scores_twice(spark):
    first, second = (jobs.train_boosted_trees_job(spark, FOLDER) for _ in range(2))
    assert first.where("score is null or score < 0 or score > 1").count() == 0
    assert first.exceptAll(second).count() == 0 and first.count() == second.count()
    auc = {r["split"]: r["roc_auc"] for r in ranking_metrics(first, ["split"]).collect()}
    assert auc["test"] >= 0.70


def test_early_stopping_ends_after_the_patience(spark):
    rows = sorted(jobs.early_stopping(spark, FOLDER).collect())
    best = max(rows, key=lambda r: (r["val_ap"], -r["round"]))
    assert [r["round"] for r in rows if r["is_best"]] == [best["round"]]
    assert rows[-1]["round"] == min(best["round"] + 50, 999)


def test_all_rows_are_scored_as_by_the_final_model(spark, final_scores):
    scored = jobs.score_churn(spark, FOLDER)
    assert scored.count() == spark.read.parquet(f"{FOLDER}/churn_examples.parquet").count()
    assert final_scores.select("user_id", "payment_date", "score").exceptAll(scored).count() == 0


def test_reloaded_model_scores_exactly_as_before(spark):
    both = jobs.model_roundtrip(spark, FOLDER)
    assert both.count() > 0
    assert both.where("score_before <> score_after or score_before is null").count() == 0


def test_reports_agree_and_leave_their_records(spark, tmp_path, final_scores):
    report = jobs.train_churn_model(spark, FOLDER).first()
    assert all(0 <= v <= 1 for v in report)
    assert report["roc_auc_test"] >= 0.70
    runs = f"file://{tmp_path}/runs"
    for _ in range(2):
        metrics = {r["metric"]: r["value"] for r in jobs.deploy_training_run(spark, FOLDER, runs).collect()}
    assert metrics == {"pr_auc_test": report["pr_auc_test"], "roc_auc_test": report["roc_auc_test"]}
    assert spark.read.parquet(f"{runs}/metrics").count() == 4


def test_importance_finds_the_strong_features(spark):
    rows = jobs.feature_importance(spark, FOLDER).collect()
    assert all(r["gain"] > 0 for r in rows)
    assert {"f_0", "calendar_month"} <= {r["feature"] for r in rows if r["rank"] <= 4}


def test_every_user_is_scored_from_a_table_uri(spark, tmp_path):
    scored = jobs.batch_score_users(spark, f"file://{FOLDER}", f"file://{tmp_path}/scores")
    assert scored.groupBy("user_id").agg(F.countDistinct("payment_date").alias("n")).where("n > 1").count() == 0


def test_a_model_trained_from_the_payment_log(spark):
    report = jobs.payments_to_churn_model(spark, FOLDER).first()
    assert report["roc_auc_test"] >= 0.55


def test_short_run_on_a_catalog_table(spark):
    for _ in range(2):  # the second run replaces the table of the first
        scored = jobs.train_with_settings(spark, FOLDER)
    assert spark.table("labelled_churn_features").count() == spark.read.parquet(f"{FOLDER}/churn_examples.parquet").count()
    assert ranking_metrics(scored.where("split = 'test'"), ["split"]).first()["roc_auc"] >= 0.6
    features = spark.table("labelled_churn_features").select("user_id", "payment_date", "f_0", "f_4", "months_since_signup", "calendar_month").distinct()
    same = scored.join(features, ["user_id", "payment_date"]).groupBy("f_0", "f_4", "months_since_signup", "calendar_month")
    assert same.agg(F.countDistinct("score").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("wrong", [{"test_frac": 0.6}, {"test_frac": 0.5, "val_frac": 0.5}, {"val_frac": 0.0}, {"numeric": []}, {"n_trials": 0}, {"patience": 0}])
def test_wrong_settings_are_refused(wrong):
    with pytest.raises(ValueError):
        jobs.Settings(**wrong)


def test_missing_categories_are_routed_alike_in_training_and_scoring(spark):
    # Rows made up for the test: churn follows from a missing plan or plan 3.
    rows = [(i, float(i % 7), None if i % 5 == 0 else i % 4, int(i % 5 == 0 or i % 4 == 3), "val" if i % 3 == 0 else "train") for i in range(600)]
    df = spark.createDataFrame(rows, "user_id long, f_0 double, plan long, is_churn long, split string")
    model = train_boosted_trees(df, BoostParams(num_boost_round=5, max_depth=2), 1.0, ["f_0"], ["plan"])
    scored = ranking_metrics(model.transform(df.where("split = 'val'"), n_trees=5), ["split"]).first()
    assert scored["average_precision"] == pytest.approx(model.history[-1]["val_ap"], abs=1e-12)
    assert scored["average_precision"] > 0.99
