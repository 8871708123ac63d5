"""Daily quantiles of arriving churn scores, kept up to date by a stream.

Spark's streaming aggregation keeps one KLL sketch and one count for each model
version and day in its state store.  Sketches merge, so a score counts on its
own day however late it comes, and neither restarts nor the cut into batches
change the counts.  After every batch, the days that it touched are replaced in
the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.timefns import micros, utc_date

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
#: Ranks are then off by about 0.02 % of the scores; smaller groups are kept whole.
SKETCH_SIZE = 32768
DRIFT = "model_version string, day date, q double, scores long, value double"


def daily_sketches(scores: DataFrame) -> DataFrame:
    """``model_version, day, scores, sketch`` of the rows that have a score, batch or stream."""
    day = utc_date(micros("scored_at")).alias("day")
    sketch = F.kll_sketch_agg_double("score", F.lit(SKETCH_SIZE)).alias("sketch")
    return scores.where("score is not null").groupBy("model_version", day).agg(F.count("*").alias("scores"), sketch)


def quantile_rows(sketches: DataFrame) -> DataFrame:
    """One row per model version, day and quantile; ``value`` is one of the day's scores."""
    q = F.array(*map(F.lit, QUANTILES))
    values = F.arrays_zip(q.alias("q"), F.kll_sketch_get_quantile_double("sketch", q).alias("value"))
    return sketches.select("model_version", "day", "scores", F.inline(values)).select("model_version", "day", "q", "scores", "value")


def maintain_score_drift(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Add all waiting scores of ``stream`` to the table at ``output``; a later call with the same checkpoint goes on from there."""

    def replace_days(changed: DataFrame, _: int) -> None:
        rows = quantile_rows(changed).withColumns({"version_key": F.md5("model_version"), "day_key": F.col("day").cast("string")})
        write = rows.repartition("version_key", "day_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        write.partitionBy("version_key", "day_key").parquet(output)

    query = daily_sketches(stream).writeStream.outputMode("update").foreachBatch(replace_days)
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_score_drift(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(DRIFT).parquet(output)
