"""Feature distributions: churn by profile band, and drift between training and current rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.timefns import utc_year_month
from churnkit.operators.churn import labelled_times
from churnkit.operators.ordering import descending_prefix_sums, global_positions
from churnkit.operators.quality import PROFILE_FEATURES, latest_user_profile
from churnkit.session import checkpointed

NUMERIC = [*PROFILE_FEATURES, "months_since_signup"]
CATEGORICAL = ["calendar_month", "signup_month", "is_first_month"]


def _by_feature(features: list[str]) -> Column:
    """One row per feature, as ``feature, value``."""
    return F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))


def _from_above(values: DataFrame, sums: list[str]) -> DataFrame:
    """Adds, per distinct ``feature, value``, the sums over this and all greater values as ``<sum>_cum``."""
    placed, size = global_positions(values, [F.col("feature"), F.col("value")])
    return descending_prefix_sums(placed, ["feature"], "position", sums, hi=max(size, 1))


def cohort_churn_by_profile_band(payments: DataFrame, profiles: DataFrame, bands: int = 10) -> DataFrame:
    """Churn rate per signup month, profile attribute and band of its value.

    Bands hold nearly equal numbers of users over all cohorts; equal values
    share a band, and users without a value are in band -1.
    """
    users = labelled_times(payments).groupBy("user_id").agg(
        F.min("first_us").alias("first_us"), F.count(F.lit(1)).alias("pairs"), F.sum("is_churn").alias("churned")
    )
    rows = users.join(latest_user_profile(profiles), "user_id", "left")
    rows = rows.select(utc_year_month("first_us").alias("cohort"), "pairs", "churned", _by_feature(PROFILE_FEATURES))
    sums = [F.sum("pairs").alias("pairs"), F.sum("churned").alias("churned")]
    groups = checkpointed(rows.groupBy("cohort", "feature", "value").agg(F.count(F.lit(1)).alias("users"), *sums))

    values = groups.where("value is not null").groupBy("feature", "value").agg(F.sum("users").alias("users"))
    ranked = _from_above(values, ["users"])
    sizes = values.groupBy("feature").agg(F.sum("users").alias("n"))
    band = F.expr(f"{int(bands)} * (n - users_cum) div n").alias("band")
    edges = ranked.join(sizes, "feature").select("feature", "value", band)
    placed = groups.join(edges, ["feature", "value"], "left").withColumn("band", F.coalesce("band", F.lit(-1)).cast("long"))
    out = placed.groupBy("cohort", "feature", "band").agg(F.sum("users").alias("users"), *sums)
    return out.withColumn("churn_rate", F.col("churned") / F.col("pairs"))


def feature_skew(train: DataFrame, current: DataFrame) -> DataFrame:
    """How far each model feature's distribution has moved from the training rows.

    ``distance`` is the Kolmogorov-Smirnov distance of numeric features and the
    total variation distance of categorical ones, over rows that have a value;
    null if a side has none.
    """
    features = NUMERIC + CATEGORICAL
    sides = [train.select(*features, F.lit(1).alias("t"), F.lit(0).alias("c")), current.select(*features, F.lit(0).alias("t"), F.lit(1).alias("c"))]
    # A row that counts on neither side keeps every feature in the report when both tables are empty.
    names = train.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(f) for f in features], F.lit(0).alias("t"), F.lit(0).alias("c"))
    rows = sides[0].unionByName(sides[1]).unionByName(names).select("t", "c", _by_feature(features))
    counts = checkpointed(rows.groupBy("feature", "value").agg(F.sum("t").alias("t"), F.sum("c").alias("c")))

    def missing(side: str) -> Column:
        return F.sum(F.when(F.col("value").isNull(), F.col(side)).otherwise(0))

    totals = counts.groupBy("feature").agg(
        F.sum("t").alias("train_rows"), F.sum("c").alias("current_rows"), missing("t").alias("train_nulls"), missing("c").alias("current_nulls")
    )

    def apart(suffix: str) -> Column:
        train_share = F.try_divide(F.col(f"t{suffix}"), F.col("train_rows") - F.col("train_nulls"))
        return F.abs(train_share - F.try_divide(F.col(f"c{suffix}"), F.col("current_rows") - F.col("current_nulls")))

    ranked = _from_above(counts.where("value is not null"), ["t", "c"])
    distance = F.when(F.col("feature").isin(CATEGORICAL), F.sum(apart("")) / 2).otherwise(F.max(apart("_cum")))
    distances = ranked.join(totals, "feature").groupBy("feature").agg(distance.alias("distance"))
    return totals.join(distances, "feature", "left")
