"""Feature encoding, the training matrix and feature summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.ordering import global_positions

NUMERIC = ["f_0", "f_1", "f_2", "f_3", "f_4", "months_since_signup"]
CATEGORICAL = ["calendar_month", "signup_month", "is_first_month"]
FEATURE_ORDER = NUMERIC + CATEGORICAL


def encode_categories(df: DataFrame, columns: list[str] | None = None, keys: list[str] | None = None) -> DataFrame:
    """Replace categorical values by dense codes in sorted value order, NULL as -1.

    The distinct values of each column are numbered by a distributed sort and
    joined back, so a column may have any number of them.
    """
    columns = list(columns or CATEGORICAL)
    keys = list(keys or ["user_id", "payment_date"])
    out = df.select(*keys, *columns)
    for c in columns:
        values = df.where(F.col(c).isNotNull()).select(F.col(c).alias("_value")).distinct()
        codes, _ = global_positions(values, [F.col("_value")], f"{c}_code")
        out = out.join(codes, F.col(c) == F.col("_value"), "left").drop("_value")
    return out.select(*keys, *[F.coalesce(F.col(f"{c}_code"), F.lit(-1)).cast("long").alias(f"{c}_code") for c in columns])


def feature_array(features: list[str] | None = None) -> Column:
    """The features as ``array<double>`` in fixed order; NULL stays a NULL element."""
    return F.array(*[F.col(c).cast("double") for c in (features or FEATURE_ORDER)])


def assemble_features(tagged: DataFrame, features: list[str] | None = None, label: str = "is_churn") -> DataFrame:
    """``(user_id, payment_date, split, label, features)`` for every row."""
    return tagged.select(
        "user_id", "payment_date", "split", F.col(label).cast("double").alias("label"), feature_array(features).alias("features")
    )


def feature_profile(df: DataFrame, features: list[str] | None = None, by: str = "status") -> DataFrame:
    """Per status and feature: rows, NULLs, mean, min and max of the non-NULL values."""
    features = list(features or FEATURE_ORDER)
    pairs = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in features)
    long = df.select(by, F.expr(f"stack({len(features)}, {pairs}) AS (feature, value)"))
    return long.groupBy(by, "feature").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("value").isNull()).cast("long").alias("nulls"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
