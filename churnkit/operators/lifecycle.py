"""What was known of a user at each payment, and how long subscriptions last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.timefns import DAY_US, days_us, from_micros, micros, month_diff
from churnkit.operators.churn import DEFAULT_HORIZON_DAYS, FEATURES, cutoff_us
from churnkit.operators.reports import subscription_spells
from churnkit.operators.revenue import last_time, periods_in_force, plan_name, plan_periods, with_terms
from churnkit.operators.timeline import DEFAULT_TARGET_ROWS, is_churn_expr, payment_times, timeline

#: Breaks and payment times share one running sum: each break counts this much, each time counts 1.
BREAK = 1 << 32


def point_in_time_features(
    payments: DataFrame, profiles: DataFrame, changes: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """One row per observable payment time, with what held at that moment, and the churn label.

    Profile, plan, price and history come from rows dated up to the payment, so
    a model trained on them sees nothing that serving would not.  Only
    ``is_churn`` looks ahead.  Without a profile or price the columns are null.
    """
    horizon, cutoff = days_us(DEFAULT_HORIZON_DAYS), cutoff_us(payments)
    times = timeline(payment_times(payments), target_rows)
    after_break = F.coalesce(F.col("t_us") - F.col("prev_us") > horizon, F.lit(False))
    weighed = times.select("user_id", "t_us", F.when(after_break, BREAK + 1).otherwise(1).cast("long").alias("n"))
    history = timeline(weighed, target_rows).where(F.col("t_us") <= F.lit(cutoff))

    versions = profiles.groupBy("user_id", micros("updated_at").alias("since")).agg(F.max(F.struct(*FEATURES)).alias("terms"))
    until = last_time(payments)
    rows = with_terms(history, "t_us", periods_in_force(versions, until, target_rows), "profile")
    rows = with_terms(rows, "t_us", plan_periods(changes, until, target_rows), "plan")
    return rows.select(
        "user_id",
        from_micros("t_us").alias("payment_date"),
        *[F.col(f"profile.{name}").alias(name) for name in FEATURES],
        plan_name("plan.plan").alias("plan"),
        F.col("plan.price").alias("monthly_price"),
        month_diff("t_us", "first_us").alias("months_since_signup"),
        (F.col("cum_n") % BREAK - 1).alias("earlier_payments"),
        F.shiftright("cum_n", 32).alias("earlier_breaks"),
        ((F.col("t_us") - F.col("prev_us")) / DAY_US).alias("days_since_previous"),
        is_churn_expr(horizon).alias("is_churn"),
    )


def subscription_survival(payments: DataFrame, changes: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per starting plan and month of age: subscriptions at risk, those that ended, and the share that survives.

    A subscription is a spell without a gap of more than 32 days.  One whose last
    payment is too recent to be called churned still runs: it counts as at risk
    up to its present age and never as ended.
    """
    cutoff = cutoff_us(payments)
    spells = subscription_spells(payments, target_rows=target_rows).select(
        "user_id", micros("spell_start").alias("start"), micros("spell_end").alias("end")
    )
    started = with_terms(spells, "start", plan_periods(changes, last_time(payments), target_rows), "terms")
    lengths = started.groupBy(plan_name("terms.plan").alias("plan"), month_diff("end", "start").alias("months")).agg(
        F.count(F.lit(1)).alias("spells"), F.count_if(F.col("end") <= F.lit(cutoff)).alias("ended")
    )
    # From here on a plan has one row per month of age.
    ages = lengths.groupBy("plan").agg(F.max("months").alias("oldest"))
    ages = ages.select("plan", F.explode(F.sequence(F.lit(0).cast("long"), "oldest")).alias("months"))
    by_age = Window.partitionBy("plan").orderBy("months")
    at_risk = F.sum("spells").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    table = ages.join(lengths, ["plan", "months"], "left").fillna(0, ["spells", "ended"]).withColumn("at_risk", at_risk)
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return table.select("plan", "months", "at_risk", "ended", survival.alias("survival"))
