"""The training job and the jobs around it: tuning, refit, scoring, importance.

The job loads a labelled table (checking its columns), splits users by signup
into train/val/test, weights positives by negatives/positives of train, tunes
boosted trees with a seeded search, refits on train with validation patience,
scores with the trees up to the best round, and reports metrics and feature
importance.  Every job trains anew; the same rows and settings give the same model.

Run as a batch job with ``python -m churnkit.plans.training_jobs <tables folder>``.
"""

from __future__ import annotations

import logging
import sys
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import backtest, churn, metrics, splitting, tuning
from churnkit.operators.boosting import MAX_FIT_ROWS, BoostedTreesModel, BoostParams, train_boosted_trees
from churnkit.operators.encoding import CATEGORICAL, NUMERIC
from churnkit.operators.explanations import explain_scores
from churnkit.session import scratch_path, shared_dir
from churnkit.sources.sinks import append_rows, replace_table
from churnkit.sources.tables import (
    FEATURE_COLUMNS,
    catalog_feature_table,
    load_feature_table,
    read_examples,
    read_payments,
    read_profiles,
    table_path,
)

log = logging.getLogger("churnkit.training")


@dataclass(frozen=True)
class Settings:
    """What a training run may change; the defaults are those of the standard job."""

    numeric: list[str] = field(default_factory=lambda: list(NUMERIC))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL))
    test_frac: float = 0.2
    val_frac: float = 0.1
    n_trials: int = 5
    max_rounds: int = 1000
    patience: int = 50
    seed: int = 42
    search_space: dict = field(default_factory=lambda: dict(tuning.SEARCH_SPACE))
    max_fit_rows: int = MAX_FIT_ROWS

    def __post_init__(self) -> None:
        splitting.check_fractions(self.test_frac, self.val_frac)
        if not self.numeric:
            raise ValueError("numeric features must not be empty")
        if min(self.n_trials, self.max_rounds, self.patience) < 1:
            raise ValueError("trials, rounds and patience must be positive")


#: A short run on few features, with wider steps and shallower trees than the standard search.
SHORT_RUN = Settings(
    numeric=["f_0", "f_4", "months_since_signup"],
    categorical=["calendar_month"],
    test_frac=0.25,
    val_frac=0.15,
    n_trials=3,
    max_rounds=300,
    patience=30,
    seed=7,
    search_space={**tuning.SEARCH_SPACE, "learning_rate": (0.05, 0.3, "log"), "max_depth": (2, 6, "int")},
)

FIXED = BoostParams(learning_rate=0.1, max_depth=4, subsample=0.8, colsample_bytree=0.8, num_boost_round=100, seed=42)
REGULARIZED = replace(FIXED, min_child_weight=5.0, reg_lambda=2.0, reg_alpha=0.5, gamma=0.5)


@dataclass
class Cohorts:
    rows: DataFrame  # every row with its split
    split: splitting.UserSplit
    scale_pos_weight: float


@dataclass
class TrainingRun:
    cohorts: Cohorts
    trials: list[tuning.TrialResult]
    best: tuning.TrialResult
    model: BoostedTreesModel


def cohorts(rows: DataFrame, settings: Settings = Settings()) -> Cohorts:
    split = splitting.time_ordered_split(rows, settings.test_frac, settings.val_frac)
    tagged = split.tag(rows).cache()
    spw = splitting.scale_pos_weight(rows, split).first()["scale_pos_weight"]
    sizes = splitting.split_sizes(rows, split).collect()
    periods = splitting.split_periods(split).collect()
    log.info("split sizes: %s", [(r["split"], r["users"], r["rows"]) for r in sizes])
    log.info("signup periods: %s", [(r["split"], str(r["first_signup"]), str(r["last_signup"])) for r in periods])
    log.info("scale_pos_weight: %.6f", spw)
    return Cohorts(tagged, split, float(spw))


def run_training(rows: DataFrame, settings: Settings = Settings()) -> TrainingRun:
    """Split, tune and refit on labelled feature rows."""
    co = cohorts(rows, settings)
    trials = tuning.tune(
        co.rows, co.scale_pos_weight, settings.numeric, settings.categorical, settings.n_trials, settings.seed,
        settings.max_rounds, settings.patience, settings.search_space, settings.max_fit_rows,
    )
    best = tuning.best_trial(trials)
    log.info("best trial %d: val AP %.6f at round %d", best.trial, best.val_ap, best.best_round)
    params = tuning.boost_params(best.params, settings.seed, settings.max_rounds, settings.patience)
    model = train_boosted_trees(co.rows, params, co.scale_pos_weight, settings.numeric, settings.categorical, settings.max_fit_rows)
    for feature, gain, n in sorted(model.importance(), key=lambda x: -x[1]):
        kind = "categorical" if feature in settings.categorical else "numeric"
        log.info("importance %s (%s): %.4f over %d splits", feature, kind, gain, n)
    return TrainingRun(co, trials, best, model)


def _examples_run(spark: SparkSession, base_dir: str) -> TrainingRun:
    return run_training(load_feature_table(spark, table_path(base_dir, "churn_examples")))


def _val_test(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split").isin("val", "test"))


def _scores(model: BoostedTreesModel, rows: DataFrame, n_trees: int | None = None) -> DataFrame:
    return model.transform(rows, n_trees=n_trees).select("user_id", "payment_date", "split", "is_churn", "score")


# ----- jobs ------------------------------------------------------------


def train_boosted_trees_job(spark: SparkSession, base_dir: str, params: BoostParams = FIXED) -> DataFrame:
    """Fixed-setting fit on train; scores for val and test rows with all trees."""
    co = cohorts(read_examples(spark, base_dir))
    model = train_boosted_trees(co.rows, params, co.scale_pos_weight)
    return _scores(model, _val_test(co.rows), n_trees=len(model.trees))


def train_regularized_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit with L1/L2 leaf penalties, minimum gain and child weight; score val and test."""
    return train_boosted_trees_job(spark, base_dir, REGULARIZED)


def early_stopping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per round: train and validation AP; stops 50 rounds after the best round."""
    co = cohorts(read_examples(spark, base_dir))
    params = replace(FIXED, num_boost_round=Settings().max_rounds, early_stopping_rounds=Settings().patience)
    model = train_boosted_trees(co.rows, params, co.scale_pos_weight)
    rows = [(h["round"], h["train_ap"], h["val_ap"], 1 if h["round"] == model.best_round else 0) for h in model.history]
    return spark.createDataFrame(rows, "round long, train_ap double, val_ap double, is_best long")


def tune_hyperparameters(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _examples_run(spark, base_dir)
    best = run.best.trial
    rows = [
        (t.trial, t.params["learning_rate"], t.params["max_depth"], t.params["subsample"], t.params["colsample_bytree"],
         t.params["min_child_weight"], t.params["lambda"], t.params["alpha"], t.params["gamma"], t.best_round,
         float(t.val_ap), 1 if t.trial == best else 0)
        for t in run.trials
    ]
    return spark.createDataFrame(
        rows,
        "trial long, learning_rate double, max_depth long, subsample double, colsample_bytree double, "
        "min_child_weight long, lambda double, alpha double, gamma double, best_round long, val_ap double, is_best long",
    )


def train_final_model(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _examples_run(spark, base_dir)
    return _scores(run.model, _val_test(run.cohorts.rows))


def train_with_settings(
    spark: SparkSession, base_dir: str, settings: Settings = SHORT_RUN, table: str = "labelled_churn_features"
) -> DataFrame:
    """Publish the stored table in the catalog, train on it by that name and score val and test rows."""
    rows = read_examples(spark, base_dir)
    rows.write.mode("overwrite").option("path", scratch_path(spark, table)).saveAsTable(table)
    needed = ["user_id", "payment_date", "is_churn", *settings.numeric, *settings.categorical]
    run = run_training(catalog_feature_table(spark, table, needed), settings)
    return _scores(run.model, _val_test(run.cohorts.rows))


def score_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _examples_run(spark, base_dir)
    return run.model.transform(read_examples(spark, base_dir)).select("user_id", "payment_date", "score")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _examples_run(spark, base_dir)
    imp = sorted(run.model.importance(), key=lambda x: (-x[1], x[0]))
    rows = [(f, "categorical" if f in CATEGORICAL else "numeric", g, i + 1) for i, (f, g, _) in enumerate(imp)]
    return spark.createDataFrame(rows, "feature string, feature_type string, gain double, rank long")


def explain_churn_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each val and test score with the share that every feature has in its log-odds."""
    run = _examples_run(spark, base_dir)
    explained = explain_scores(run.model, _val_test(run.cohorts.rows))
    return explained.select("user_id", "payment_date", "score", "base", "contributions")


def walk_forward_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How models trained at each half-year with fixed settings did over the next six months."""
    return backtest.walk_forward_backtest(read_examples(spark, base_dir), FIXED)


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the final model, reload it in a new session and score with both."""
    run = _examples_run(spark, base_dir)
    path = scratch_path(spark, "saved-model")
    run.model.save(spark, path)
    fresh = spark.newSession()
    reloaded = BoostedTreesModel.load(fresh, path)
    rows = _val_test(run.cohorts.rows)
    before = run.model.transform(rows, "score_before")
    both = reloaded.transform(before, "score_after")
    return both.select("user_id", "payment_date", "split", "score_before", "score_after")


def batch_score_users(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Score every user's latest observable payment rows and write the scores."""
    run = _examples_run(spark, base_dir)
    features = churn.churn_feature_table(read_payments(spark, base_dir), read_profiles(spark, base_dir)).drop(
        "is_churn", "status"
    )
    latest = features.groupBy("user_id").agg(F.max("payment_date").alias("payment_date"))
    current = features.join(latest, ["user_id", "payment_date"])
    scored = run.model.transform(current).select("user_id", "payment_date", "score")
    return replace_table(scored, out_path or f"{shared_dir(spark)}/tables/user_risk_scores")


def _report(run: TrainingRun) -> DataFrame:
    scored = run.model.transform(_val_test(run.cohorts.rows))
    return metrics.evaluation_report(scored)


def train_churn_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole training job on the stored table; one row of evaluation metrics."""
    return _report(_examples_run(spark, base_dir))


def deploy_training_run(spark: SparkSession, base_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Run the training job as one batch run: store the model, append test metrics."""
    run = _examples_run(spark, base_dir)
    runs_dir = runs_dir or f"{shared_dir(spark)}/runs"
    run_id = uuid.uuid4().hex[:12]
    run.model.save(spark, f"{runs_dir}/models/{run_id}")
    report = _report(run).first()
    rows = [("pr_auc_test", report["pr_auc_test"]), ("roc_auc_test", report["roc_auc_test"])]
    out = spark.createDataFrame(rows, "metric string, value double")
    append_rows(out.withColumn("run_id", F.lit(run_id)), f"{runs_dir}/metrics")
    return out


def payments_to_churn_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the feature table from the log, then train and evaluate on it."""
    table = scratch_path(spark, "churn-feature-table")
    built = churn.churn_feature_table(read_payments(spark, base_dir), read_profiles(spark, base_dir))
    replace_table(built.select(*FEATURE_COLUMNS), table, order_by=["user_id", "payment_date"])
    return _report(run_training(load_feature_table(spark, table)))


def main(argv: list[str]) -> None:
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("churn-training").getOrCreate()
    deploy_training_run(spark, argv[0]).show()


if __name__ == "__main__":
    main(sys.argv[1:])
