"""Monitoring of stored churn scores written by deployed model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.timefns import micros
from churnkit.operators.metrics import precision_at_k, ranking_metrics, top_fraction
from churnkit.operators.ordering import global_positions
from churnkit.session import checkpointed

SCORE_KEY = ["user_id", "payment_date", "model_version"]


def latest_model_scores(scores: DataFrame) -> DataFrame:
    """The latest score per scored payment and model version.

    The maximum of ``(scored_at, score)`` keeps the most recent re-score and,
    on equal times, the higher score with NULL lowest.  A NULL latest score
    stays NULL.
    """
    latest = scores.groupBy(*SCORE_KEY).agg(F.max(F.struct("scored_at", "score")).alias("_s"))
    return latest.select(*SCORE_KEY, F.col("_s.score").alias("score"), F.col("_s.scored_at").alias("scored_at"))


def labelled_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Latest non-NULL scores joined to realised labels on user and exact time.

    ``labels`` holds ``(user_id, t_us, is_churn)`` per observable payment time.
    """
    latest = latest_model_scores(scores).where(F.col("score").isNotNull())
    keyed = latest.withColumn("t_us", micros("payment_date"))
    return keyed.join(labels.select("user_id", "t_us", "is_churn"), ["user_id", "t_us"]).drop("t_us")


def evaluate_versions(scored: DataFrame) -> DataFrame:
    """Per model version: rows, positives, AP, ROC-AUC, precision at 5% and 10%."""
    rm = ranking_metrics(scored, ["model_version"])
    pk = precision_at_k(scored, ["model_version"], [0.05, 0.10], tie_break=["user_id", "payment_date"])
    wide = pk.groupBy("model_version").agg(
        F.max(F.when(F.col("k") == 0.05, F.col("precision"))).alias("precision_at_5"),
        F.max(F.when(F.col("k") == 0.10, F.col("precision"))).alias("precision_at_10"),
    )
    return rm.join(wide, "model_version", "left").select(
        "model_version", "rows", "positives", "average_precision", "roc_auc", "precision_at_5", "precision_at_10"
    )


def approx_roc_auc(scored: DataFrame, quantiles: int = 1000) -> DataFrame:
    """ROC-AUC per version from a histogram whose cells follow the scores.

    ``quantiles`` approximate quantiles of each version's scores split its score
    range.  A score equal to a quantile has a cell of its own, so heavy ties stay
    exact, and the scores between two quantiles share one.  Pairs in one cell count
    one half, which keeps the error near ``1 / quantiles`` however close together
    the scores lie.
    """
    rows = checkpointed(scored.select("model_version", "score", "is_churn"))
    ranks = F.array(*[F.lit(i / quantiles) for i in range(quantiles + 1)])
    edges = rows.groupBy("model_version").agg(
        F.array_distinct(F.percentile_approx("score", ranks, 20 * quantiles)).alias("_edges")
    )
    # Binary search for the number of edges at or below the score.
    strides = F.array(*[F.lit(1 << i) for i in reversed(range(quantiles.bit_length() + 1))])
    below = F.aggregate(
        strides,
        F.lit(0),
        lambda n, stride: F.when(F.get("_edges", n + stride - 1) <= F.col("score"), n + stride).otherwise(n),
    )
    # One row per model version: a small broadcast.
    placed = rows.join(F.broadcast(edges), "model_version").withColumn("_below", below)
    on_edge = F.coalesce(F.get("_edges", F.col("_below") - 1) == F.col("score"), F.lit(False))
    binned = placed.withColumn("_cell", 2 * F.col("_below") - on_edge.cast("int"))
    rm = ranking_metrics(binned, ["model_version"], score="_cell", hi=2.0 * quantiles + 3)
    return rm.select("model_version", "rows", "positives", "roc_auc")


def score_calibration(scored: DataFrame) -> DataFrame:
    """Mean score and realised churn rate in ten fixed score bands per version."""
    band = F.least(F.lit(9), F.floor(F.col("score") * 10)).cast("long")
    return scored.groupBy("model_version", band.alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg("score").alias("mean_score"),
        (F.count_if(F.col("is_churn") == 1) / F.count(F.lit(1))).alias("churn_rate"),
    )


def approx_score_quantiles(scores: DataFrame, quantiles: list[float] | None = None, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of each version's latest scores (mergeable sketches)."""
    qs = list(quantiles or [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])
    latest = latest_model_scores(scores).where(F.col("score").isNotNull())
    per = latest.groupBy("model_version").agg(
        F.percentile_approx("score", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v")
    )
    return per.select("model_version", F.posexplode("_v").alias("_i", "value")).select(
        "model_version", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), "value"
    )


def paired_scores(scores: DataFrame, old: str, new: str) -> DataFrame:
    """``user_id, payment_date, _old, _new``: the latest scores of payments that both versions have scored."""
    latest = latest_model_scores(scores).where(F.col("model_version").isin(old, new))
    return latest.groupBy("user_id", "payment_date").agg(
        F.max(F.when(F.col("model_version") == old, F.col("score"))).alias("_old"),
        F.max(F.when(F.col("model_version") == new, F.col("score"))).alias("_new"),
    ).where(F.col("_old").isNotNull() & F.col("_new").isNotNull())


def compare_versions(scores: DataFrame, old: str, new: str) -> DataFrame:
    """Both versions' latest scores on payments scored by both."""
    paired = paired_scores(scores, old, new)
    return paired.agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.avg("_old").alias("mean_old"),
        F.avg("_new").alias("mean_new"),
        F.avg(F.abs(F.col("_new") - F.col("_old"))).alias("mean_abs_diff"),
        F.avg(F.when(F.col("_new") > F.col("_old"), 1.0).otherwise(0.0)).alias("share_new_higher"),
    )


def top_risk_users(scores: DataFrame, version: str, fraction: float = 0.05) -> DataFrame:
    """The ``fraction`` of users with the highest score on their latest payment."""
    latest = latest_model_scores(scores.where(F.col("model_version") == version))
    current = latest.groupBy("user_id").agg(F.max(F.struct("payment_date", "score")).alias("_c")).select(
        "user_id", F.col("_c.payment_date").alias("payment_date"), F.col("_c.score").alias("score")
    ).where(F.col("score").isNotNull())
    top = top_fraction(current, [], [fraction], tie_break=["user_id"])
    ranked, _ = global_positions(current if top is None else top, [F.col("score").desc(), F.col("user_id").asc()])
    return ranked.select(
        "user_id", "payment_date", "score", (F.col("position") + 1).cast("long").alias("rank")
    )
