"""Data-quality operators for the payment log and the profile table.

Re-delivered payment records are exact copies sharing a ``payment_id``;
double bookings are different records charging the same user at the same
instant.  All operators are shuffles on record or user keys with partial
aggregation; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.timefns import DAY_US, HOUR_US, micros

CURRENCY_PATTERN = r"^[A-Z]{3}\z"


def dedupe_payments(payments: DataFrame) -> DataFrame:
    """One row per ``payment_id``; copies are identical, so any one is kept."""
    return payments.dropDuplicates(["payment_id"])


def payment_quality_report(payments: DataFrame) -> DataFrame:
    """One-row health report: missing values, copies, double bookings, bad codes, late rows."""
    late = F.col("date").isNotNull() & ((micros("loaded_at") - micros("date")) > F.lit(DAY_US))
    bad_ccy = F.col("currency").isNotNull() & ~F.col("currency").rlike(CURRENCY_PATTERN)
    totals = payments.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("currency").isNull()).alias("null_currency"),
        F.count_if(bad_ccy).alias("bad_currency"),
        F.count_if(late).alias("late_rows"),
    )
    valid = F.col("user_id").isNotNull() & F.col("date").isNotNull()
    records = (
        payments.groupBy("payment_id")
        .agg(F.max(valid.cast("int")).alias("_valid"))
        .agg(F.count(F.lit(1)).alias("_ids"), F.sum("_valid").alias("_valid_ids"))
    )
    instants = payments.where(valid).select("user_id", "date").distinct().agg(F.count(F.lit(1)).alias("_instants"))
    return totals.crossJoin(records).crossJoin(instants).select(
        *[F.col(c).cast("long") for c in ["rows", "null_user_id", "null_date", "null_amount", "null_currency"]],
        (F.col("rows") - F.col("_ids")).cast("long").alias("redelivered_rows"),
        (F.coalesce(F.col("_valid_ids"), F.lit(0)) - F.col("_instants")).cast("long").alias("double_bookings"),
        F.col("bad_currency").cast("long"),
        F.col("late_rows").cast("long"),
    )


def quarantine_reason(user: str = "user_id", date: str = "date"):
    return F.when(F.col(user).isNull(), "missing_user").when(F.col(date).isNull(), "missing_date")


def split_bad_payments(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, clean) records of the de-duplicated log.

    Quarantined: one row per ``payment_id`` with a reason.  Clean: every other
    record with the currency code trimmed and upper-cased.
    """
    records = dedupe_payments(payments).withColumn("reason", quarantine_reason())
    bad = records.where(F.col("reason").isNotNull()).select("payment_id", "user_id", "date", "loaded_at", "reason")
    clean = records.where(F.col("reason").isNull()).drop("reason").withColumn("currency", F.upper(F.regexp_replace("currency", r"^\s+|\s+\z", "")))
    return bad, clean


def double_charges(payments: DataFrame) -> DataFrame:
    """Instants at which one user was charged under two or more records."""
    records = dedupe_payments(payments).where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    return (
        records.groupBy("user_id", "date")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_total"))
        .where(F.col("payments") >= 2)
        .select("user_id", F.col("date").alias("payment_date"), F.col("payments").cast("long"), "amount_total")
    )


def late_arrival_report(payments: DataFrame) -> DataFrame:
    """Rows and distinct records per lateness band of ``loaded_at - date``."""
    lag = micros("loaded_at") - micros("date")
    band = (
        F.when(F.col("date").isNull(), "no_date")
        .when(lag < 0, "before_date")
        .when(lag < F.lit(HOUR_US), "under_1h")
        .when(lag < F.lit(DAY_US), "1h_to_1d")
        .when(lag < F.lit(7 * DAY_US), "1d_to_7d")
        .when(lag < F.lit(30 * DAY_US), "7d_to_30d")
        .otherwise("over_30d")
    )
    return payments.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_distinct("payment_id").cast("long").alias("payments")
    )


PROFILE_FEATURES = ["f_0", "f_1", "f_2", "f_3", "f_4"]


def latest_user_profile(profiles: DataFrame) -> DataFrame:
    """Each user's most recent profile row, taken whole.

    The maximum of a struct ``(updated_at, f_0 .. f_4)`` picks the latest
    version, breaking ties on the features in order with NULL lowest; it is an
    ordinary partial aggregate, so many versions of one user never meet in
    one task before the final merge.
    """
    latest = profiles.groupBy("user_id").agg(F.max(F.struct("updated_at", *PROFILE_FEATURES)).alias("_p"))
    return latest.select("user_id", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_FEATURES], F.col("_p.updated_at").alias("updated_at"))


def profile_coverage(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row: paying users with and without profiles, profile-only and multi-version users."""
    payers = payments.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_pays", F.lit(1))
    versions = profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("_versions"))
    both = payers.join(versions, "user_id", "full")
    return both.agg(
        F.count_if(F.col("_pays").isNotNull()).cast("long").alias("paying_users"),
        F.count_if(F.col("_pays").isNotNull() & F.col("_versions").isNotNull()).cast("long").alias("with_profile"),
        F.count_if(F.col("_pays").isNotNull() & F.col("_versions").isNull()).cast("long").alias("without_profile"),
        F.count_if(F.col("_pays").isNull()).cast("long").alias("profile_only_users"),
        F.count_if(F.col("_versions") >= 2).cast("long").alias("multi_version_users"),
    )
