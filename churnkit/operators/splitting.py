"""Time-ordered split of users into train, validation and test cohorts.

Users are ordered by signup (their earliest payment time), ties by user id.
With ``n`` users, ``v = floor((1 - (test + val)) * n)`` and
``t = floor((1 - test) * n)`` in double arithmetic; positions ``[0, v)`` are
train, ``[v, t)`` validation and ``[t, n)`` test.  Whole users move together,
so no user is on both sides of a boundary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.ordering import global_positions

SPLITS = ["train", "val", "test"]


def check_fractions(test_frac: float, val_frac: float) -> None:
    for name, v in (("test_frac", test_frac), ("val_frac", val_frac)):
        if not 0.0 < v <= 0.5:
            raise ValueError(f"{name} must be in (0, 0.5], got {v}")
    if test_frac + val_frac >= 1.0:
        raise ValueError("test_frac + val_frac must be below 1")


def boundaries(n: int, test_frac: float = 0.2, val_frac: float = 0.1) -> tuple[int, int]:
    """Start positions of validation and test, computed in doubles."""
    return int(math.floor((1.0 - (test_frac + val_frac)) * n)), int(math.floor((1.0 - test_frac) * n))


def user_signups(rows: DataFrame, user: str = "user_id", time: str = "payment_date") -> DataFrame:
    """Signup (earliest time) per user; a partial aggregate, so heavy users collapse early."""
    return rows.groupBy(F.col(user).alias("user_id")).agg(F.min(time).alias("signup"))


def signup_rank(rows: DataFrame, time: str = "payment_date") -> tuple[DataFrame, int]:
    """``(user_id, signup, position)`` and the number of users."""
    users = user_signups(rows, time=time)
    return global_positions(users, [F.col("signup").asc_nulls_last(), F.col("user_id").asc()])


@dataclass
class UserSplit:
    """Cohort of every user, with the boundaries used."""

    users: DataFrame  # user_id, signup, position, split
    n_users: int
    val_start: int
    test_start: int

    def tag(self, rows: DataFrame) -> DataFrame:
        """Attach each row's cohort (a join on user id)."""
        return rows.join(self.users.select("user_id", "split"), "user_id")


def time_ordered_split(
    rows: DataFrame, test_frac: float = 0.2, val_frac: float = 0.1, time: str = "payment_date"
) -> UserSplit:
    check_fractions(test_frac, val_frac)
    ranked, n = signup_rank(rows, time=time)
    v, t = boundaries(n, test_frac, val_frac)
    split = F.when(F.col("position") < v, "train").when(F.col("position") < t, "val").otherwise("test")
    return UserSplit(ranked.withColumn("split", split), n, v, t)


def split_sizes(rows: DataFrame, split: UserSplit) -> DataFrame:
    """Users and rows per cohort, zeros for empty cohorts, and a total row."""
    spark = rows.sparkSession
    n, v, t = split.n_users, split.val_start, split.test_start
    users = {"train": v, "val": t - v, "test": n - t}
    counts = split.tag(rows).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    axis = spark.createDataFrame([(s, users[s]) for s in SPLITS], "split string, users long")
    per = axis.join(counts, "split", "left").select("split", "users", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    total = per.agg(F.lit("total").alias("split"), F.sum("users").cast("long").alias("users"), F.sum("rows").cast("long").alias("rows"))
    return per.unionByName(total)


def split_periods(split: UserSplit) -> DataFrame:
    """First and last signup per non-empty cohort."""
    return split.users.groupBy("split").agg(F.min("signup").alias("first_signup"), F.max("signup").alias("last_signup"))


def label_counts(rows: DataFrame, split: UserSplit, label: str = "is_churn") -> DataFrame:
    """Rows and positives per non-empty cohort."""
    return (
        split.tag(rows)
        .groupBy("split")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.count_if(F.col(label) == 1).cast("long").alias("positives"))
    )


def scale_pos_weight(rows: DataFrame, split: UserSplit, label: str = "is_churn") -> DataFrame:
    """Negatives / positives on the training cohort; 1.0 without positives."""
    train = rows.join(split.users.where(F.col("split") == "train").select("user_id"), "user_id", "left_semi")
    agg = train.agg(
        F.count_if(F.col(label) == 1).cast("long").alias("positives"),
        F.count_if(F.col(label) == 0).cast("long").alias("negatives"),
    )
    return agg.select(
        "positives",
        "negatives",
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).otherwise(F.lit(1.0)).alias("scale_pos_weight"),
    )
