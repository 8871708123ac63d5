"""Churn labels and the labelled churn feature table.

A payment at ``t`` is *churn* when the same user has no payment in
``(t, t + horizon]``: a payment at the same instant is not a follow-up and a
gap of exactly the horizon is not churn.  Only payments up to the
*observation cutoff* (the latest payment time of the whole log minus the
horizon) can be labelled; later payments still count as follow-ups.  Days
are 24 hours and calendar fields are UTC.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.timefns import days_us, from_micros, micros, month_diff, utc_month
from churnkit.operators.timeline import DEFAULT_TARGET_ROWS, TimeSlices, is_churn_expr, payment_times, repeat_rows, sliced_timeline, timeline

DEFAULT_HORIZON_DAYS = 32
FEATURES = ["f_0", "f_1", "f_2", "f_3", "f_4"]


def observation_window(payments: DataFrame, horizon_days: float = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """One row: ``data_end_date`` (latest time, NULL users included) and ``observation_cutoff``."""
    return payments.agg(F.max(micros("date")).alias("_end")).select(
        from_micros("_end").alias("data_end_date"),
        from_micros(F.col("_end") - F.lit(days_us(horizon_days))).alias("observation_cutoff"),
    )


def cutoff_us(payments: DataFrame, horizon_days: float = DEFAULT_HORIZON_DAYS) -> int | None:
    """The observation cutoff in micro-seconds (one small aggregate job)."""
    end = payments.agg(F.max(micros("date"))).first()[0]
    return None if end is None else end - days_us(horizon_days)


def _observable(df: DataFrame, cutoff: int | None, col: str = "t_us") -> DataFrame:
    return df.where(F.lit(False)) if cutoff is None else df.where(F.col(col) <= F.lit(cutoff))


def first_payment(payments: DataFrame) -> DataFrame:
    """Per user: earliest payment time and number of payment rows (NULL dates counted)."""
    return (
        payments.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("date").alias("first_payment_date"), F.count(F.lit(1)).alias("payment_rows"))
    )


def labelled_times(
    payments: DataFrame,
    horizon_days: float = DEFAULT_HORIZON_DAYS,
    target_rows: int = DEFAULT_TARGET_ROWS,
    cutoff: int | None = None,
    with_followups: bool = False,
) -> DataFrame:
    """Observable distinct payment times with their churn label.

    Columns: ``user_id, t_us, n, first_us, last_us, prev_us, next_us, is_churn``
    and, with ``with_followups``, ``followups`` (payments in ``(t, t + h]``).
    """
    horizon = days_us(horizon_days)
    if cutoff is None:
        cutoff = cutoff_us(payments, horizon_days)
    times = payment_times(payments)
    line = timeline(times, target_rows, [horizon] if with_followups else None)
    out = _observable(line, cutoff).withColumn("is_churn", is_churn_expr(horizon))
    if with_followups:
        out = out.withColumn("followups", (F.col("cum_n_0") - F.col("cum_n")).cast("long")).drop("cum_n_0")
    return out


def followup_count(
    payments: DataFrame, horizon_days: float = DEFAULT_HORIZON_DAYS, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Per observable distinct ``(user, time)``: payments in ``(t, t + h]`` and the label."""
    lt = labelled_times(payments, horizon_days, target_rows, with_followups=True)
    return lt.select(
        "user_id",
        from_micros("t_us").alias("payment_date"),
        "followups",
        F.when(F.col("followups") == 0, 1).otherwise(0).cast("long").alias("is_churn"),
    )


def churn_feature_table(
    payments: DataFrame,
    profiles: DataFrame,
    horizon_days: float = DEFAULT_HORIZON_DAYS,
    target_rows: int = DEFAULT_TARGET_ROWS,
    cutoff: int | None = None,
) -> DataFrame:
    """The 13-column labelled feature table: one row per observable payment row.

    Repeated payments each give a row (regenerated from the per-time count),
    and every profile row of the user multiplies the row; a user without a
    profile gets NULL attributes.  ``is_first_month`` is 1 on exactly one
    payment row per user, the first copy at the earliest time.
    """
    if cutoff is None:
        cutoff = cutoff_us(payments, horizon_days)
    return features_of_times(payment_times(payments), profiles, cutoff, horizon_days, target_rows)


@contextmanager
def stored_feature_table(payments: DataFrame, profiles: DataFrame, horizon_days: float = DEFAULT_HORIZON_DAYS, **kw) -> Iterator[DataFrame]:
    """:func:`churn_feature_table` for a job that writes it: the log is read once, and its distinct times are kept until the job is done.

    The table needs the times in several passes, and dates in text are slow to read.
    """
    counts = payments.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        times = counts.where(F.col("user_id").isNotNull() & F.col("date").isNotNull()).select("user_id", micros("date").alias("t_us"), "n")
        yield features_of_times(times, profiles, cutoff_us(counts, horizon_days), horizon_days, **kw)
    finally:
        counts.unpersist()


def features_of_times(
    times: DataFrame,
    profiles: DataFrame,
    cutoff: int | None,
    horizon_days: float = DEFAULT_HORIZON_DAYS,
    target_rows: int = DEFAULT_TARGET_ROWS,
    signups: DataFrame | None = None,
) -> DataFrame:
    """:func:`churn_feature_table` from distinct payment times ``(user_id, t_us, n)``.

    ``signups`` gives each user's first time ``first_us`` where ``times`` are only
    a part of the history.

    Profiles are copied to every time slice of their user, so the rows of a
    heavy user meet them in many tasks and are not shuffled again.
    """
    slices = TimeSlices.plan(times, target_rows)
    lt = _observable(sliced_timeline(times, slices), cutoff).withColumn("is_churn", is_churn_expr(days_us(horizon_days)))
    if signups is not None:
        lt = lt.drop("first_us").join(slices.spread(signups.select("user_id", "first_us")), ["user_id", "bucket"])
    with_profile = lt.join(slices.spread(profiles.select("user_id", *FEATURES)), ["user_id", "bucket"], "left")
    rows = repeat_rows(with_profile, "_copy")
    first_row = (F.col("t_us") == F.col("first_us")) & (F.col("_copy") == 1)
    return rows.select(
        "user_id",
        from_micros("t_us").alias("payment_date"),
        *FEATURES,
        month_diff("t_us", "first_us").alias("months_since_signup"),
        utc_month("t_us").alias("calendar_month"),
        utc_month("first_us").alias("signup_month"),
        F.when(first_row, 1).otherwise(0).cast("long").alias("is_first_month"),
        "is_churn",
        F.when(F.col("is_churn") == 1, "churned").otherwise("active").alias("status"),
    )


def churn_labels(
    payments: DataFrame,
    horizon_days: float = DEFAULT_HORIZON_DAYS,
    target_rows: int = DEFAULT_TARGET_ROWS,
    cutoff: int | None = None,
) -> DataFrame:
    """``(user_id, payment_date, is_churn, status)`` per observable distinct time."""
    if cutoff is None:
        cutoff = cutoff_us(payments, horizon_days)
    return labels_of_times(payment_times(payments), cutoff, horizon_days, target_rows)


def labels_of_times(
    times: DataFrame, cutoff: int | None, horizon_days: float = DEFAULT_HORIZON_DAYS, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """:func:`churn_labels` from distinct payment times ``(user_id, t_us, n)``."""
    lt = _observable(timeline(times, target_rows), cutoff).withColumn("is_churn", is_churn_expr(days_us(horizon_days)))
    return lt.select(
        "user_id",
        from_micros("t_us").alias("payment_date"),
        "is_churn",
        F.when(F.col("is_churn") == 1, "churned").otherwise("active").alias("status"),
    )
