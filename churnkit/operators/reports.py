"""Reports over the payment log built on per-user timelines.

Every report aggregates with partial (map-side) aggregation, so a heavy user
collapses to a few partial rows before any shuffle.  Per-user windows run on
tables whose size per user is bounded by the time span (months, spells), not
by the number of payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.timefns import DAY_US, days_us, from_micros, micros, month_diff, utc_date, utc_month, utc_year_month
from churnkit.operators.churn import DEFAULT_HORIZON_DAYS, cutoff_us, labelled_times
from churnkit.operators.timeline import DEFAULT_TARGET_ROWS, TimeSlices, payment_times, timeline

HORIZONS = [7, 14, 28, 30, 31, 32, 35, 45, 60, 90]


def _rate(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def churn_rate_by(
    payments: DataFrame,
    by: str,
    horizon_days: float = DEFAULT_HORIZON_DAYS,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Churn rate of observable payment rows (repeats counted) by a grouping.

    ``by`` is ``calendar_month`` (UTC month 1-12 of the payment) or
    ``months_since_signup`` (month boundaries since the user's first payment).
    """
    lt = labelled_times(payments, horizon_days, target_rows)
    keys = {
        "calendar_month": utc_month("t_us"),
        "months_since_signup": month_diff("t_us", "first_us"),
    }
    return (
        lt.groupBy(keys[by].alias(by))
        .agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("is_churn")).alias("churned"))
        .select(by, F.col("rows").cast("long"), F.col("churned").cast("long"), _rate("churned", "rows").alias("churn_rate"))
    )


def churn_trend_by_month(
    payments: DataFrame, horizon_days: float = DEFAULT_HORIZON_DAYS, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Per UTC 'YYYY-MM': observable distinct payment times and the churned share."""
    lt = labelled_times(payments, horizon_days, target_rows)
    return (
        lt.groupBy(utc_year_month("t_us").alias("month"))
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("is_churn").cast("long").alias("churned"))
        .select("month", "pairs", "churned", _rate("churned", "pairs").alias("churn_rate"))
    )


def _month_label(idx):
    return F.format_string("%04d-%02d", (idx / 12).cast("long"), (idx % 12 + 1).cast("long"))


def signup_cohort_retention(payments: DataFrame) -> DataFrame:
    """Share of each signup-month cohort paying in each later month of tenure.

    Payments first collapse to distinct ``(user, month)``, a table whose size
    per user is bounded by the number of months, so the per-user window that
    finds the signup month cannot be overloaded by a heavy payer.
    """
    months = (
        payments.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
        .select("user_id", _month_index_from_ts("date").alias("_m"))
        .distinct()
    )
    with_signup = months.withColumn("_signup", F.min("_m").over(Window.partitionBy("user_id")))
    cells = with_signup.groupBy("_signup", (F.col("_m") - F.col("_signup")).alias("months_since_signup")).agg(
        F.count(F.lit(1)).alias("users")
    )
    sizes = cells.where(F.col("months_since_signup") == 0).select("_signup", F.col("users").alias("cohort_users"))
    return cells.join(sizes, "_signup").select(
        _month_label(F.col("_signup")).alias("cohort"),
        F.col("months_since_signup").cast("long"),
        F.col("users").cast("long"),
        F.col("cohort_users").cast("long"),
        _rate("users", "cohort_users").alias("retention"),
    )


def _month_index_from_ts(ts: str):
    d = utc_date(micros(ts))
    return (F.year(d) * 12 + F.month(d) - 1).cast("long")


def _spell_starts(line: DataFrame, gap_us: int) -> DataFrame:
    start = F.col("prev_us").isNull() | ((F.col("t_us") - F.col("prev_us")) > F.lit(gap_us))
    return line.withColumn("_start", start)


def subscription_spells(
    payments: DataFrame, gap_days: float = DEFAULT_HORIZON_DAYS, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Continuous spells of each user's payments, split at gaps over ``gap_days``.

    Only spell starts are windowed per user; a user has at most one start per
    ``gap_days`` of history, so that window stays small for heavy payers.
    The payment count of a spell comes from running counts at its edges.
    """
    line = _spell_starts(timeline(payment_times(payments), target_rows), days_us(gap_days))
    starts = line.where("_start")
    w = Window.partitionBy("user_id").orderBy("t_us")
    return starts.select(
        "user_id",
        F.row_number().over(w).cast("long").alias("spell"),
        from_micros("t_us").alias("spell_start"),
        from_micros(F.coalesce(F.lead("prev_us").over(w), F.col("last_us"))).alias("spell_end"),
        (
            F.coalesce(F.lead(F.col("cum_n") - F.col("n")).over(w), F.col("total_n"))
            - (F.col("cum_n") - F.col("n"))
        ).cast("long").alias("payments"),
    )


def reactivations(
    payments: DataFrame, gap_days: float = DEFAULT_HORIZON_DAYS, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Distinct payment times that follow a gap of more than ``gap_days``."""
    line = timeline(payment_times(payments), target_rows)
    return line.where(F.col("prev_us").isNotNull() & ((F.col("t_us") - F.col("prev_us")) > F.lit(days_us(gap_days)))).select(
        "user_id",
        from_micros("t_us").alias("payment_date"),
        from_micros("prev_us").alias("previous_payment_date"),
        ((F.col("t_us") - F.col("prev_us")) / F.lit(float(DAY_US))).alias("gap_days"),
    )


def user_churn_summary(
    payments: DataFrame, horizon_days: float = DEFAULT_HORIZON_DAYS, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Per user: first/last payment, rows, spells, churn events and current status."""
    horizon = days_us(horizon_days)
    cutoff = cutoff_us(payments, horizon_days)
    line = _spell_starts(timeline(payment_times(payments), target_rows), horizon)
    cut = F.lit(cutoff if cutoff is not None else -(1 << 62))
    churn_event = (F.col("t_us") <= cut) & (F.col("next_us").isNull() | ((F.col("next_us") - F.col("t_us")) > F.lit(horizon)))
    return line.groupBy("user_id").agg(
        F.min("t_us").alias("_first"),
        F.max("t_us").alias("_last"),
        F.sum("n").cast("long").alias("payment_rows"),
        F.count_if("_start").cast("long").alias("spells"),
        F.count_if(churn_event).cast("long").alias("churn_events"),
    ).select(
        "user_id",
        from_micros("_first").alias("first_payment_date"),
        from_micros("_last").alias("last_payment_date"),
        "payment_rows",
        "spells",
        "churn_events",
        F.when(F.col("_last") <= cut, "churned").otherwise("open").alias("current_status"),
    )


def horizon_sensitivity(
    payments: DataFrame, horizons: list[int] | None = None, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Churn rate of observable payment rows for each horizon, in one pass.

    A label for horizon ``h`` only needs the next distinct time, so all
    horizons are evaluated as conditional sums of a single aggregation.
    """
    horizons = list(horizons or HORIZONS)
    end = payments.agg(F.max(micros("date"))).first()[0]
    line = timeline(payment_times(payments), target_rows)
    aggs = []
    for h in horizons:
        hu = days_us(h)
        obs = F.lit(end is not None) & (F.col("t_us") <= F.lit((end or 0) - hu))
        churn = F.col("next_us").isNull() | ((F.col("next_us") - F.col("t_us")) > F.lit(hu))
        aggs.append(F.sum(F.when(obs, F.col("n")).otherwise(0)).alias(f"r{h}"))
        aggs.append(F.sum(F.when(obs & churn, F.col("n")).otherwise(0)).alias(f"c{h}"))
    wide = line.agg(*aggs)
    stacked = ", ".join(f"{h}L, coalesce(r{h}, 0L), coalesce(c{h}, 0L)" for h in horizons)
    return wide.select(F.expr(f"stack({len(horizons)}, {stacked}) as (horizon_days, rows, churned)")).select(
        F.col("horizon_days").cast("long"),
        F.col("rows").cast("long"),
        F.col("churned").cast("long"),
        _rate("churned", "rows").alias("churn_rate"),
    )


def payment_gaps(payments: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Gaps in days between consecutive distinct payment times of each user."""
    line = timeline(payment_times(payments), target_rows)
    return line.where(F.col("prev_us").isNotNull()).select(
        "user_id", ((F.col("t_us") - F.col("prev_us")) / F.lit(float(DAY_US))).alias("gap_days")
    )


def approx_gap_quantiles(
    payments: DataFrame,
    quantiles: list[float] | None = None,
    accuracy: int = 100_000,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Approximate quantiles of payment gaps (a mergeable sketch, no global sort)."""
    qs = list(quantiles or [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99])
    gaps = payment_gaps(payments, target_rows)
    row = gaps.agg(F.percentile_approx("gap_days", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    return row.select(F.posexplode("v").alias("_i", "gap_days")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), "gap_days"
    )


def approx_active_users_by_month(payments: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct paying users per UTC month (HyperLogLog++ sketches)."""
    return (
        payments.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
        .groupBy(utc_year_month(micros("date")).alias("month"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("active_users"))
    )


def first_followup_load(pairs: DataFrame, horizon_us: int, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """``(user_id, t_us, _load, _followup)``: the least ``_load`` of the user's times in ``(t, t + horizon]``, if any.

    ``pairs`` holds distinct ``(user_id, t_us)`` with a number ``_load``.  Time
    is cut into blocks of one horizon, so that range is the rest of the time's
    own block and the next block up to ``t + horizon``.  Running minima, one
    backwards and one forwards, give both, so the work grows with the number
    of rows, however many payments a horizon holds.  Blocks of heavy users are
    cut further, and a small table carries the minima over these cuts.
    """
    slices = TimeSlices.plan(pairs, target_rows)
    t, block = F.col("t_us"), F.floor(F.col("t_us") / F.lit(horizon_us)).cast("long")
    own = F.struct(t.alias("t_us"), block.alias("_block"), F.col("_load"), F.lit(0).alias("_end"), t.alias("_origin"))
    end = F.struct((t + horizon_us).alias("t_us"), (block + 1).alias("_block"), F.lit(None).cast("long").alias("_load"), F.lit(1).alias("_end"), t.alias("_origin"))
    rows = slices.with_bucket(pairs.select("user_id", F.inline(F.array(own, end))))

    keys = ["user_id", "_block", "bucket"]
    cuts = Window.partitionBy("user_id", "_block")
    earlier, later = (cuts.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("bucket"), F.desc("bucket")))

    def edges(heavy: DataFrame) -> DataFrame:
        least = heavy.groupBy(*keys).agg(F.min("_load").alias("_least"))
        return least.select(*keys, F.min("_least").over(earlier).alias("_earlier"), F.min("_least").over(later).alias("_later"))

    inside = Window.partitionBy(*keys)
    up_to = inside.orderBy("t_us", "_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = inside.orderBy(F.desc("t_us"), F.desc("_end")).rowsBetween(Window.unboundedPreceding, -1)
    minima = rows.select("*", F.min("_load").over(up_to).alias("_up_to"), F.min("_load").over(after).alias("_after"))
    found = F.when(F.col("_end") == 1, F.least("_up_to", "_earlier")).otherwise(F.least("_after", "_later"))
    return (
        slices.join_edges(minima, rows, edges, keys)
        .groupBy("user_id", F.col("_origin").alias("t_us"))
        .agg(F.min("_load").alias("_load"), F.min(found).alias("_followup"))
    )


def late_label_revisions(
    payments: DataFrame, horizon_days: float = DEFAULT_HORIZON_DAYS, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """How often labels computed on monthly snapshots of the log are later revised.

    Snapshot ``M`` holds the rows loaded before month ``M + 1``.  For each
    distinct payment time the job finds when it first appears, from which
    snapshot it is observable, and the load month of its earliest follow-up
    (:func:`first_followup_load`).  A pair is then labelled in every
    snapshot from its start month on, and revised in the snapshots before its
    first follow-up arrives; counts per month follow from +1/-1 events summed
    over the (small) month axis.
    """
    h = days_us(horizon_days)
    valid = payments.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    loads = payments.select(_month_index_from_ts("loaded_at").alias("_lm"), micros("date").alias("_d"))
    per_month = loads.groupBy("_lm").agg(F.max("_d").alias("_maxd")).collect()
    if not per_month:
        return _empty_revisions(payments)
    by_month = {r["_lm"]: r["_maxd"] for r in per_month}
    m0, m1 = min(by_month), max(by_month)
    months, cutoffs, running = [], [], None
    for m in range(m0, m1 + 1):
        v = by_month.get(m)
        if v is not None:
            running = v if running is None else max(running, v)
        months.append(m)
        cutoffs.append(None if running is None else running - h)
    # A snapshot without any dated row labels nothing: treat its cutoff as -inf.
    cut_arr = F.array(*[F.lit(c if c is not None else -(1 << 62)).cast("long") for c in cutoffs])

    pairs = valid.groupBy("user_id", micros("date").alias("t_us")).agg(F.min(_month_index_from_ts("loaded_at")).alias("_load"))
    obs_month = F.lit(m0) + F.size(F.filter(cut_arr, lambda c: c < F.col("t_us")))
    events = (
        first_followup_load(pairs, h, target_rows)
        .groupBy(F.greatest("_load", obs_month).alias("_start"), "_followup")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_start") <= F.lit(m1))
    )
    revised = F.when(F.col("_followup") > F.col("_start"), F.col("_n")).otherwise(0)
    begins = F.struct(F.col("_start").alias("_m"), F.col("_n").alias("_dl"), revised.alias("_dr"))
    ends = F.struct(F.col("_followup").alias("_m"), F.lit(0).cast("long").alias("_dl"), (-revised).alias("_dr"))
    changes = events.select(F.inline(F.array(begins, ends))).groupBy("_m").agg(F.sum("_dl").alias("_dl"), F.sum("_dr").alias("_dr"))
    axis = payments.sparkSession.range(m0, m1 + 1).select(F.col("id").alias("_m"))
    deltas = axis.join(changes, "_m", "left").fillna(0, ["_dl", "_dr"])
    # The month axis is bounded by the log's time span, so one ordered window is cheap.
    w = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    out = deltas.select(
        "_m", F.sum("_dl").over(w).alias("labelled"), F.sum("_dr").over(w).alias("revised")
    ).where(F.col("labelled") > 0)
    return out.select(
        _month_label(F.col("_m")).alias("snapshot_month"),
        F.col("labelled").cast("long"),
        F.col("revised").cast("long"),
    )


def _empty_revisions(payments: DataFrame) -> DataFrame:
    return payments.sparkSession.createDataFrame([], "snapshot_month string, labelled bigint, revised bigint")
