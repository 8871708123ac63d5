"""Whether a newer model version ranks churners better than the older one, beyond chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.timefns import micros
from churnkit.operators.ordering import descending_prefix_sums
from churnkit.operators.scores import paired_scores

BLOCKS = 20


def _metrics(groups: DataFrame) -> DataFrame:
    """Per version, its rows and positives, and both metrics on all rows and then without each block of users, as arrays.

    The scores are put in order once.  Running counts are kept for every block,
    and the counts without a block are differences, so no row is copied.
    """
    samples = ["all", *range(BLOCKS)]
    ordered = descending_prefix_sums(groups, ["version"], "score", [f"{side}_{s}" for s in samples for side in "pn"])

    def count(name: str, sample: object, suffix: str = ""):
        whole = F.col(f"{name}_all{suffix}")
        return (whole if sample == "all" else whole - F.col(f"{name}_{sample}{suffix}")).cast("double")

    precision, area = [], []
    for s in samples:
        p, n, above = count("p", s), count("n", s), count("p", s, "_cum")
        positives, negatives = F.sum(p), F.sum(n)
        ranked = F.sum(F.try_divide(p * above, above + count("n", s, "_cum")))
        precision.append(F.coalesce(F.try_divide(ranked, positives), F.lit(0.0)))
        area.append(F.try_divide(F.sum(n * (above - p / 2)), positives * negatives))
    sizes = [F.sum(F.col("p_all") + F.col("n_all")).alias("rows"), F.sum("p_all").alias("positives")]
    return ordered.groupBy("version").agg(*sizes, F.array(*precision).alias("average_precision"), F.array(*area).alias("roc_auc"))


def model_upgrade_test(scores: DataFrame, labels: DataFrame, old: str, new: str) -> DataFrame:
    """Per metric: both versions' values on payments that both scored, their difference and its standard error.

    The error is a jackknife over blocks of users, so that payments of one user,
    which resemble each other, do not count as independent.  It is null if a
    metric is undefined without some block.  Without any such payment the
    average precisions are 0 and the areas null.
    """
    pairs = paired_scores(scores, old, new).withColumn("t_us", micros("payment_date"))
    pairs = pairs.join(labels.select("user_id", "t_us", "is_churn"), ["user_id", "t_us"])
    versions = F.explode(F.array(*[F.struct(F.lit(v).alias("version"), F.col(v).alias("score")) for v in ("_old", "_new")]))
    rows = pairs.select(versions.alias("_v"), "is_churn", F.pmod("user_id", F.lit(BLOCKS)).alias("block")).select("_v.*", "is_churn", "block")
    counts = []
    for name, label in (("p", 1), ("n", 0)):
        counts.append(F.count_if(F.col("is_churn") == label).alias(f"{name}_all"))
        counts += [F.count_if((F.col("is_churn") == label) & (F.col("block") == b)).alias(f"{name}_{b}") for b in range(BLOCKS)]
    groups = rows.groupBy("version", "score").agg(*counts)

    names = ("average_precision", "roc_auc")
    both = _metrics(groups).agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("rows", "positives")],
        *[F.max(F.when(F.col("version") == v, F.col(m))).alias(f"{m}{v}") for m in names for v in ("_old", "_new")],
    )
    nothing = {"average_precision": F.array_repeat(F.lit(0.0), BLOCKS + 1), "roc_auc": F.array_repeat(F.lit(None).cast("double"), BLOCKS + 1)}
    metrics = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), *[F.coalesce(f"{m}{v}", nothing[m]).alias(v) for v in ("_old", "_new")])
            for m in names
        ]
    )
    table = both.select("rows", "positives", F.explode(metrics).alias("m")).select("rows", "positives", "m.*")
    table = table.withColumn("_d", F.zip_with("_new", "_old", lambda a, b: a - b))
    table = table.withColumn("_blocks", F.slice("_d", 2, BLOCKS))
    mean = F.aggregate("_blocks", F.lit(0.0), lambda total, d: total + d) / BLOCKS
    table = table.withColumn("_mean", mean)
    spread = F.aggregate("_blocks", F.lit(0.0), lambda total, d: total + (d - F.col("_mean")) * (d - F.col("_mean")))
    return table.select(
        "metric",
        "rows",
        "positives",
        F.round(F.get("_old", F.lit(0)), 6).alias("old"),
        F.round(F.get("_new", F.lit(0)), 6).alias("new"),
        F.round(F.get("_d", F.lit(0)), 6).alias("difference"),
        F.round(F.sqrt(spread * (BLOCKS - 1) / BLOCKS), 6).alias("std_error"),
    )
