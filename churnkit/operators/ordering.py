"""Global order without funnelling rows into one task.

``global_positions`` sorts with Spark's range partitioning, which samples
the full sort key and so spreads heavy ties over several tasks, then turns
per-partition row numbers into global positions with offsets taken from a
table that has one row per partition.  The sorted, numbered rows are
checkpointed first, so the sampled range bounds are fixed before the offsets
are counted and the two passes see the same partitions.

``descending_prefix_sums`` gives running totals over groups ordered by a
score in a known range: rows fall into a fixed grid of score bins, per-bin
totals (at most ``bins`` rows per group) give each bin's starting offset,
and running sums inside a bin finish the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import checkpointed


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> tuple[DataFrame, int]:
    """Add a 0-based global position in ``order``; also return the row count.

    Ties in ``order`` are broken arbitrarily but consistently.
    """
    spark = df.sparkSession
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    tagged = checkpointed(tagged)
    parts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0")).collect()
    shifts, running = [], 0
    for r in sorted(parts, key=lambda r: r["_pid"]):
        shifts.append((int(r["_pid"]), running - int(r["_m0"])))
        running += int(r["_c"])
    if not shifts:
        return tagged.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("long")), 0
    # One row per partition: a proven-small broadcast.
    shift_df = spark.createDataFrame(shifts, "_pid int, _shift long")
    out = tagged.join(F.broadcast(shift_df), "_pid").select(
        *[F.col(c) for c in df.columns], (F.col("_mid") + F.col("_shift")).alias(name)
    )
    return out, running


def descending_prefix_sums(
    df: DataFrame,
    groups: list[str],
    score: str,
    sums: list[str],
    bins: int = 4096,
    lo: float = 0.0,
    hi: float = 1.0,
) -> DataFrame:
    """Running totals of ``sums`` in order of ``score`` descending, per group.

    ``df`` must hold one row per (group, score); each output row carries
    ``<col>_cum`` including its own row.  ``lo``/``hi`` bound the usual score
    range; scores outside fall into the edge bins, which keeps results exact.
    """
    width = (hi - lo) / bins
    b = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col(score) - F.lit(lo)) / F.lit(width)))).cast("int")
    with_bin = df.withColumn("_bin", b)
    totals = with_bin.groupBy(*groups, "_bin").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*groups).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bin", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums]
    )
    inside = Window.partitionBy(*groups, "_bin").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    joined = with_bin.join(offsets, [*groups, "_bin"])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"{c}_cum") for c in sums],
    )
