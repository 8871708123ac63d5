"""Streaming jobs over the payment log.

* ``dedupe_stream``: passes each payment record on once, however late a copy
  arrives.  The seen ids live in the streaming state store (RocksDB), which
  is checkpointed, so a restart neither loses nor repeats records.
* ``maintain_user_tables``: keeps tables that depend on whole user histories
  (churn labels, the labelled feature table) current as batches arrive.

Labels depend on later payments and on the global cutoff, so a late row can
change rows of its user and a moving cutoff can add rows of any user.  Stored
times and the output are partitioned by *period*, a stretch of time no shorter
than the horizon, so that a label depends on its own period and the next one
only.  Each micro-batch therefore

1. stores the batch's distinct ``(user, time, count)`` and its latest time
   under ``batch_id=<id>`` (overwriting that folder only, so a re-run of the
   same batch after a failure is harmless);
2. finds the affected periods: those of the batch's times, the ones before
   them, and those that the cutoff move made observable; for tables that depend
   on signup times, also all periods since the earliest signup that a late row
   moved;
3. rebuilds only those periods of the output from the stored times and
   replaces them with dynamic partition overwrite.

Payments arrive roughly in the order of their times, so the work of a batch
follows its own size and how late its rows are, not the length of the history.
Progress is Structured Streaming's own checkpoint (offsets and commits), so a
restart resumes after the last committed batch; step 1 makes the re-delivered
batch idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.timefns import days_us, micros
from churnkit.operators import churn
from churnkit.session import path_exists

#: Periods are at least this long, so that a short horizon does not make many small files.
MIN_PERIOD_DAYS = 32

TIMES = "user_id long, t_us long, n long, batch_id long, period int"
SIGNUPS = "user_id long, first_us long, batch_id long"


def dedupe_stream(stream: DataFrame, sink: str, checkpoint: str, trigger_once: bool = True) -> None:
    """Append each distinct ``payment_id`` of the stream to ``sink`` exactly once."""
    spark = stream.sparkSession
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    query = (
        stream.dropDuplicates(["payment_id"])
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    query = query.trigger(availableNow=True) if trigger_once else query
    query.start().awaitTermination()


class UserTableMaintainer:
    """Rebuilds the periods a micro-batch touches; see the module docstring.

    ``build`` gets the distinct times of some periods, the cutoff and, with
    ``follow_signups``, every user's first time in the whole history.
    """

    def __init__(
        self,
        state_dir: str,
        output: str,
        build: Callable[[DataFrame, int | None, DataFrame | None], DataFrame],
        horizon_days: float = churn.DEFAULT_HORIZON_DAYS,
        follow_signups: bool = False,
    ):
        self.times_path = os.path.join(state_dir, "times")
        self.maxima_path = os.path.join(state_dir, "maxima")
        self.signups_path = os.path.join(state_dir, "signups")
        self.output = output
        self.build = build
        self.horizon = days_us(horizon_days)
        self.period = max(self.horizon, days_us(MIN_PERIOD_DAYS))
        self.follow_signups = follow_signups

    def _period(self, time: Column) -> Column:
        """Number of the period that holds a time, exact for every time."""
        start = time - F.pmod(time, F.lit(self.period))
        return F.round(start / F.lit(self.period)).cast("int")

    def _max_us(self, spark: SparkSession, upto: int) -> int | None:
        if not path_exists(spark, self.maxima_path):
            return None
        row = spark.read.parquet(self.maxima_path).where(F.col("batch_id") <= upto).agg(F.max("max_us")).first()
        return row[0]

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, path: str, *parts: str) -> None:
            rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").partitionBy("batch_id", *parts).parquet(path)

        batch = batch.select("user_id", "date").persist()
        write(churn.payment_times(batch).withColumn("period", self._period(F.col("t_us"))), self.times_path, "period")
        write(batch.agg(F.max(micros("date")).alias("max_us")), self.maxima_path)
        if self.follow_signups:
            valid = batch.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
            write(valid.groupBy("user_id").agg(F.min(micros("date")).alias("first_us")), self.signups_path)
        batch.unpersist()

    def _signups(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Every user's first time, and in ``known_us`` the one before this batch."""
        stored = spark.read.schema(SIGNUPS).parquet(self.signups_path).where(F.col("batch_id") <= batch_id)
        known = F.when(F.col("batch_id") < batch_id, F.col("first_us"))
        return stored.groupBy("user_id").agg(F.min("first_us").alias("first_us"), F.min(known).alias("known_us"))

    def _affected(self, history: DataFrame, batch_id: int, before: int | None, after: int, signups: DataFrame | None) -> list[int]:
        """Periods with observable times whose rows this batch may add or change."""
        last = {r["period"]: r["last"] for r in history.groupBy("period").agg(F.max("batch_id").alias("last")).collect()}
        new = {p for p, batch in last.items() if batch == batch_id}
        since = None
        if signups is not None:
            since = signups.where(F.col("first_us") < F.col("known_us")).agg(F.min(self._period(F.col("first_us")))).first()[0]

        def touched(p: int) -> bool:
            appears = before is None or (after > before and (p + 1) * self.period > before - self.horizon)
            return appears or p in new or p + 1 in new or (since is not None and p >= since)

        return sorted(p for p in last if p * self.period <= after - self.horizon and touched(p))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        before = self._max_us(spark, batch_id - 1)
        self._store(batch, batch_id)
        after = self._max_us(spark, batch_id)
        if after is None:
            return
        history = spark.read.schema(TIMES).parquet(self.times_path).where(F.col("batch_id") <= batch_id)
        signups = self._signups(spark, batch_id) if self.follow_signups else None
        affected = self._affected(history, batch_id, before, after, signups)
        if not affected:
            return
        scope = history.where(F.col("period").isin(sorted({*affected, *(p + 1 for p in affected)})))
        merged = scope.groupBy("user_id", "t_us").agg(F.sum("n").alias("n")).persist()
        rows = self.build(merged, after - self.horizon, signups).withColumn("period", self._period(micros("payment_date")))
        rows.where(F.col("period").isin(affected)).write.mode("overwrite").partitionBy("period").parquet(self.output)
        merged.unpersist()


def label_builder(horizon_days: float = churn.DEFAULT_HORIZON_DAYS) -> Callable[..., DataFrame]:
    def build(times: DataFrame, cutoff: int | None, signups: DataFrame | None = None) -> DataFrame:
        return churn.labels_of_times(times, cutoff, horizon_days)

    return build


def feature_builder(profiles: DataFrame, horizon_days: float = churn.DEFAULT_HORIZON_DAYS) -> Callable[..., DataFrame]:
    """Features of stored times; a maintainer of them has to follow signups."""

    def build(times: DataFrame, cutoff: int | None, signups: DataFrame | None = None) -> DataFrame:
        return churn.features_of_times(times, profiles, cutoff, horizon_days, signups=signups)

    return build


def maintain_user_tables(
    stream: DataFrame,
    maintainer: UserTableMaintainer,
    checkpoint: str,
    trigger_once: bool = True,
) -> None:
    """Run the stream through ``maintainer`` batch by batch until input is drained."""
    query = stream.writeStream.foreachBatch(maintainer).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if trigger_once else query
    query.start().awaitTermination()


def read_output(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(output).select(*columns)
