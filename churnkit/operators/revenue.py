"""Revenue movements between months, and churn by the plan and price in force."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.timefns import days_us, micros, utc_date
from churnkit.operators.churn import labelled_times
from churnkit.operators.quality import dedupe_payments
from churnkit.operators.timeline import DEFAULT_TARGET_ROWS, payment_times, timeline

#: Plan periods are cut at multiples of this length, so that a long one meets its payments in many tasks.
SLOT_US = days_us(32)


def _trimmed(text: str) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def _month_number(us: Column) -> Column:
    return F.year(utc_date(us)) * 12 + F.month(utc_date(us)) - 1


def monthly_revenue_movements(payments: DataFrame) -> DataFrame:
    """Per currency and month: revenue, and how it came about from the month before.

    A customer is a user in one currency.  Its revenue counts as ``new_revenue``
    in its first month and as ``returned`` after a month without payments;
    changes between neighbouring months are ``expansion`` or ``contraction``.
    ``lost`` is last month's revenue of customers who pay nothing in this one.
    """
    valid = payments.where("user_id is not null and date is not null and amount is not null")
    last = valid.agg(F.max(micros("date")).alias("us")).select(_month_number(F.col("us"))).first()[0]
    active = (
        dedupe_payments(valid)
        .groupBy(
            "user_id",
            F.coalesce(F.upper(_trimmed("currency")), F.lit("UNKNOWN")).alias("currency"),
            _month_number(micros("date")).alias("m"),
        )
        .agg(F.sum("amount").alias("revenue"))
    )
    months = Window.partitionBy("user_id", "currency").orderBy("m")
    before, after = F.lag("m").over(months), F.lead("m").over(months)
    lines = active.withColumns({"before": before, "after": after, "change": F.col("revenue") - F.lag("revenue").over(months)})
    steady = F.col("before") == F.col("m") - 1
    nothing = F.lit(0.0)
    here = F.struct(
        "m",
        "revenue",
        F.when(F.col("before").isNull(), F.col("revenue")).otherwise(nothing).alias("new_revenue"),
        F.when(F.col("before") < F.col("m") - 1, F.col("revenue")).otherwise(nothing).alias("returned"),
        F.when(steady, F.greatest("change", nothing)).otherwise(nothing).alias("expansion"),
        F.when(steady, F.greatest(-F.col("change"), nothing)).otherwise(nothing).alias("contraction"),
        nothing.alias("lost"),
    )
    left = F.coalesce(F.col("after") > F.col("m") + 1, F.lit(True)) & (F.col("m") < F.lit(last))
    amounts = ["revenue", "new_revenue", "returned", "expansion", "contraction", "lost"]
    gone = F.struct((F.col("m") + 1).alias("m"), *[nothing.alias(c) for c in amounts[:-1]], F.col("revenue").alias("lost"))
    moves = lines.select("currency", F.inline(F.when(left, F.array(here, gone)).otherwise(F.array(here))))
    month = F.format_string("%04d-%02d", F.expr("m div 12"), F.col("m") % 12 + 1)
    totals = moves.groupBy("currency", "m").agg(*[F.round(F.sum(c), 2).alias(c) for c in amounts])
    return totals.select("currency", month.alias("month"), *amounts)


def _slot(us: Column) -> Column:
    return F.floor(us / F.lit(SLOT_US)).cast("long")


def periods_in_force(versions: DataFrame, until_us: int, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """``user_id, slot, since, next, terms``: from when to when each version was in force, cut by slot.

    ``versions`` holds one row per ``user_id`` and ``since`` with its ``terms``.
    """
    valid = versions.where("user_id is not null and since is not null")
    order = timeline(valid.select("user_id", F.col("since").alias("t_us"), F.lit(1).cast("long").alias("n")), target_rows)
    order = order.select("user_id", F.col("t_us").alias("since"), F.col("next_us").alias("next"))
    end = F.least(F.lit(until_us), F.col("next") - 1)
    slots = F.explode(F.sequence(_slot(F.col("since")), _slot(end))).alias("slot")
    return valid.join(order, ["user_id", "since"]).where(F.col("since") <= until_us).select("user_id", slots, "since", "next", "terms")


def plan_periods(changes: DataFrame, until_us: int, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """When each plan and price was in force; of several changes at one instant, that with the greatest ``change_id``."""
    terms = F.max_by(F.struct("plan", F.col("monthly_price").alias("price")), "change_id").alias("terms")
    return periods_in_force(changes.groupBy("user_id", micros("changed_at").alias("since")).agg(terms), until_us, target_rows)


def with_terms(rows: DataFrame, time: str, periods: DataFrame, name: str) -> DataFrame:
    """The rows with the terms in force at ``time`` as a struct ``name``, null where there are none."""
    held = periods.select([F.col(c).alias(f"_{c}") for c in periods.columns])
    t = F.col(time)
    in_force = (F.col("_since") <= t) & (F.col("_next").isNull() | (t < F.col("_next")))
    joined = rows.join(held, (F.col("user_id") == F.col("_user_id")) & (_slot(t) == F.col("_slot")) & in_force, "left")
    return joined.select(*rows.columns, F.col("_terms").alias(name))


def plan_name(plan: str) -> Column:
    """A plan's name without regard to case and surrounding white space, or ``unknown``."""
    return F.coalesce(F.nullif(F.lower(_trimmed(plan)), F.lit("")), F.lit("unknown"))


def last_time(payments: DataFrame) -> int:
    return payments.agg(F.coalesce(F.max(micros("date")), F.lit(0))).first()[0]


def churn_by_plan_and_price(payments: DataFrame, changes: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Churn rate of observable payment times by plan and by the price's move since the payment before.

    ``price_change`` is ``first`` without an earlier payment and ``unknown``
    where a price is missing; ``plan`` is ``unknown`` where none is in force.
    """
    pairs = labelled_times(payments, target_rows=target_rows)
    periods = plan_periods(changes, last_time(payments), target_rows)
    rows = with_terms(pairs.select("user_id", "t_us", "prev_us", "is_churn"), "t_us", periods, "now")
    rows = with_terms(rows, "prev_us", periods, "old")
    now, old = F.col("now.price"), F.col("old.price")
    move = (
        F.when(F.col("prev_us").isNull(), "first").when(now > old, "up").when(now < old, "down").when(now == old, "same").otherwise("unknown")
    )
    counts = rows.groupBy(plan_name("now.plan").alias("plan"), move.alias("price_change")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("is_churn").alias("churned")
    )
    return counts.withColumn("churn_rate", F.col("churned") / F.col("pairs"))
