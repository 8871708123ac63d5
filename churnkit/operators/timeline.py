"""Per-user payment timelines that stay balanced when one user is huge.

Churn labels, spells and reactivations all look at a user's payment times in
order: the previous and next distinct time, and how many payments fall in a
time range.  A window partitioned by user alone would send every payment of a
user to one task, and one enterprise account may hold a large share of the
whole log.  This module therefore orders times inside *(user, bucket)*
partitions:

* Users with at most ``target_rows`` distinct times keep one bucket.
* Heavier users are cut into ``ceil(times / target_rows)`` slices of nearly
  equal numbers of times, at quantiles of their own times, so that a burst of
  payments is cut as finely as a steady flow.  The slice table holds one row
  per heavy user (their number is at most ``distinct times / target_rows``),
  so it is broadcast, and no heavy user's rows meet in one task for the join.
* An edge table (one row per heavy user and bucket, broadcast as well) carries
  what crosses bucket boundaries: the last time of the previous bucket, the
  first time of the next, and the running number of payments before the bucket.

Rows of the log are therefore shuffled once by *(user, bucket)*, and tables
with a few rows per user can follow them there; see :meth:`TimeSlices.spread`.

All results are exact for every choice of ``target_rows``; the parameter only
changes how the work is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.timefns import micros

DEFAULT_TARGET_ROWS = 1 << 17
#: Slices that one user can have; their cuts are stored in groups, so that a row is compared with few of them.
MAX_SLICES = 1000
CUT_GROUP = 32


def payment_times(payments: DataFrame, user: str = "user_id", time: str = "date") -> DataFrame:
    """Distinct ``(user_id, t_us)`` of valid payments with their row count ``n``.

    Rows with a NULL user or time are dropped.  The aggregation is partial on
    the map side, so repeated payments collapse before the shuffle.
    """
    return (
        payments.where(F.col(user).isNotNull() & F.col(time).isNotNull())
        .select(F.col(user).alias("user_id"), micros(time).alias("t_us"))
        .groupBy("user_id", "t_us")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def repeat_rows(df: DataFrame, name: str, run: int = 10_000) -> DataFrame:
    """Each row ``n`` times, numbered from 1 in the column ``name``; ``n`` is a column of ``df``.

    Copies come in runs of ``run``, so that no array holds all copies of one row.
    """
    runs = df.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "n", F.lit(run).cast("long"))).alias("_run"))
    last = F.least(F.col("n"), F.col("_run") + (run - 1))
    return runs.select("*", F.explode(F.sequence("_run", last)).alias(name)).drop("_run")


@dataclass
class TimeSlices:
    """Where the timelines of users with more than ``target_rows`` times are cut."""

    heavy: DataFrame | None  # user_id, _cuts: ascending times in groups of CUT_GROUP; None without heavy users

    @classmethod
    def plan(cls, times: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> TimeSlices:
        """Find the cuts at once; they are at most one for every ``target_rows`` times, so they pass through the driver."""
        if target_rows < 1:
            raise ValueError("target_rows must be positive")
        spark = times.sparkSession
        slices = F.least(F.ceil(F.col("_k") / F.lit(target_rows)), F.lit(MAX_SLICES)).cast("int")
        counts = times.groupBy("user_id").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > F.lit(target_rows))
        sizes = counts.select("user_id", slices.alias("_nb")).collect()
        if not sizes:
            return cls(None)
        shares = F.array(*[F.lit(i / MAX_SLICES) for i in range(1, MAX_SLICES)])
        quantiles = (
            times.join(F.broadcast(spark.createDataFrame(sizes, "user_id long, _nb int")), "user_id")
            .groupBy("user_id", "_nb")
            .agg(F.percentile_approx("t_us", shares, 10 * MAX_SLICES).alias("_q"))
        )
        cuts = F.transform(F.sequence(F.lit(1), F.col("_nb") - 1), lambda i: F.get("_q", F.floor(i * MAX_SLICES / F.col("_nb")).cast("int") - 1))
        groups = F.transform(
            F.sequence(F.lit(1), F.size("_all"), F.lit(CUT_GROUP)), lambda start: F.slice("_all", start, F.lit(CUT_GROUP))
        )
        heavy = quantiles.select("user_id", cuts.alias("_all")).select("user_id", groups.alias("_cuts")).collect()
        return cls(spark.createDataFrame(heavy, "user_id long, _cuts array<array<long>>"))

    def with_bucket(self, df: DataFrame, time_col: str = "t_us") -> DataFrame:
        """Add ``bucket``: the number of cuts at or before the time, 0 for all other users."""
        if self.heavy is None:
            return df.withColumn("bucket", F.lit(0).cast("long"))
        time = F.col(time_col)
        group = F.size(F.filter("_cuts", lambda cuts: cuts[0] <= time))
        inside = F.size(F.filter(F.get("_cuts", F.col("_group") - 1), lambda cut: cut <= time))
        bucket = F.when(F.col("_group") > 0, (F.col("_group") - 1) * CUT_GROUP + inside).otherwise(0).cast("long")
        grouped = df.join(F.broadcast(self.heavy), "user_id", "left").withColumn("_group", F.when(F.col("_cuts").isNotNull(), group))
        return grouped.withColumn("bucket", bucket).drop("_cuts", "_group")

    def spread(self, df: DataFrame) -> DataFrame:
        """Each row of a table with few rows per user once for every bucket of its user, in the column ``bucket``."""
        if self.heavy is None:
            return df.withColumn("bucket", F.lit(0).cast("long"))
        last = F.coalesce(F.size(F.flatten("_cuts")), F.lit(0)).cast("long")
        cut = df.join(F.broadcast(self.heavy), "user_id", "left")
        return cut.withColumn("bucket", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("_cuts")

    def join_edges(self, df: DataFrame, rows: DataFrame, edges: Callable[[DataFrame], DataFrame], keys: list[str]) -> DataFrame:
        """Add to ``df`` what ``edges`` finds in the ``rows`` of heavy users: a few rows per slice.  Others get NULL."""
        if self.heavy is None:
            empty = edges(rows.limit(0))
            return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in empty.schema if f.name not in keys])
        found = edges(rows.join(F.broadcast(self.heavy.select("user_id")), "user_id", "left_semi"))
        return df.join(F.broadcast(found), keys, "left")


def _edges(rows: DataFrame) -> DataFrame:
    """Per (user, bucket): neighbours across bucket edges, running offsets and totals of the user."""
    by_user = Window.partitionBy("user_id").orderBy("bucket")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("user_id")
    return (
        rows.groupBy("user_id", "bucket")
        .agg(F.min("_rt").alias("_bmin"), F.max("_rt").alias("_bmax"), F.sum("n").alias("_btotal"))
        .select(
            "user_id",
            "bucket",
            F.expr("lag(_bmax) ignore nulls").over(by_user).alias("_prev_edge"),
            F.expr("lead(_bmin) ignore nulls").over(by_user).alias("_next_edge"),
            F.coalesce(F.sum("_btotal").over(before), F.lit(0)).alias("_offset"),
            F.min("_bmin").over(whole).alias("_first"),
            F.max("_bmax").over(whole).alias("_last"),
            F.sum("_btotal").over(whole).alias("_total"),
        )
    )


def _with_probes(times: DataFrame, offsets_us: list[int]) -> DataFrame:
    """The times, numbered -1 in ``_probe``, and for offset ``i`` a row without payments at each time plus that offset."""
    t, none = F.col("t_us"), F.lit(None).cast("long")

    def row(at, n, real_time, probe):
        return F.struct(at.alias("t_us"), n.alias("n"), real_time.alias("_rt"), F.lit(probe).alias("_probe"), t.alias("_origin"))

    probes = [row(t + F.lit(d), F.lit(0).cast("long"), none, i) for i, d in enumerate(offsets_us)]
    return times.select("user_id", F.inline(F.array(row(t, F.col("n"), t, -1), *probes)))


def sliced_timeline(times: DataFrame, slices: TimeSlices, probe_offsets_us: list[int] | None = None) -> DataFrame:
    """:func:`timeline` for given slices; without offsets, rows keep their ``bucket`` and are dealt by it."""
    offsets = list(probe_offsets_us or [])
    rows = _with_probes(times, offsets) if offsets else times.select("user_id", "t_us", "n", F.col("t_us").alias("_rt"), F.lit(-1).alias("_probe"))
    rows = slices.with_bucket(rows)
    # Real rows before probes at the same instant, so a probe at t + d counts
    # payments at exactly t + d.
    inside = Window.partitionBy("user_id", "bucket").orderBy("t_us", "_probe")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    line = rows.select(
        "*",
        F.expr("lag(_rt) ignore nulls").over(inside).alias("_prev"),
        F.expr("lead(_rt) ignore nulls").over(inside).alias("_next"),
        F.min("_rt").over(whole).alias("_own_first"),
        F.max("_rt").over(whole).alias("_own_last"),
        F.sum("n").over(whole).alias("_own_total"),
        F.sum("n").over(running).alias("_running"),
    )
    out = slices.join_edges(line, rows, _edges, ["user_id", "bucket"]).select(
        "user_id",
        "bucket",
        "t_us",
        "n",
        F.coalesce("_first", "_own_first").alias("first_us"),
        F.coalesce("_last", "_own_last").alias("last_us"),
        F.coalesce("_total", "_own_total").alias("total_n"),
        F.coalesce("_prev", "_prev_edge").alias("prev_us"),
        F.coalesce("_next", "_next_edge").alias("next_us"),
        (F.coalesce("_offset", F.lit(0)) + F.col("_running")).alias("cum_n"),
        *(["_probe", "_origin"] if offsets else []),
    )
    if not offsets:
        return out
    real = F.col("_probe") == -1
    kept = ["n", "first_us", "last_us", "total_n", "prev_us", "next_us", "cum_n"]
    return out.groupBy("user_id", F.col("_origin").alias("t_us")).agg(
        *[F.max(F.when(real, F.col(c))).alias(c) for c in kept],
        *[F.max(F.when(F.col("_probe") == i, F.col("cum_n"))).alias(f"cum_n_{i}") for i in range(len(offsets))],
    )


def timeline(
    times: DataFrame,
    target_rows: int = DEFAULT_TARGET_ROWS,
    probe_offsets_us: list[int] | None = None,
) -> DataFrame:
    """Neighbours and running counts of each distinct payment time.

    Input: ``payment_times`` output ``(user_id, t_us, n)``.  Output adds

    * ``prev_us`` / ``next_us``: the user's previous and next distinct time;
    * ``first_us`` / ``last_us``: the user's first and last time;
    * ``total_n``: the user's payments with a time;
    * ``cum_n``: payments of the user at or before ``t_us``;
    * for each offset ``d`` in ``probe_offsets_us``, ``cum_n_<i>``: payments of
      the user at or before ``t_us + d`` (so ``cum_n_0 - cum_n`` counts the
      payments in ``(t, t + d]``).
    """
    return sliced_timeline(times, TimeSlices.plan(times, target_rows), probe_offsets_us).drop("bucket")


def is_churn_expr(horizon_us: int, t: str = "t_us", nxt: str = "next_us") -> Column:
    """1 when the next distinct time is absent or more than the horizon later."""
    return F.when(F.col(nxt).isNull() | ((F.col(nxt) - F.col(t)) > F.lit(horizon_us)), 1).otherwise(0).cast("long")
