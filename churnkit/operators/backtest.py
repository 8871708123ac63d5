"""Backtests of the churn model: trained on what was known at a date, tested on what came after it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.timefns import days_us, micros
from churnkit.operators.boosting import BoostParams, train_boosted_trees
from churnkit.operators.churn import DEFAULT_HORIZON_DAYS
from churnkit.operators.metrics import ranking_metrics

BACKTEST = (
    "as_of date, train_rows long, train_positives long, test_rows long, test_positives long, average_precision double, roc_auc double"
)


def half_years(first: dt.datetime, last: dt.datetime) -> list[dt.date]:
    """Every 1 January and 1 July from the half-year of ``first`` to the one after ``last``, both in UTC."""
    return [dt.date(year, month, 1) for year in range(first.year, last.year + 2) for month in (1, 7)]


def _micros_of(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * days_us(1)


def walk_forward_backtest(rows: DataFrame, params: BoostParams, horizon_days: float = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Retrain at every half-year and test on the six months that follow; one row for each date.

    At a date the label of a payment is known once the horizon has passed, so
    only such payments train its model and set its class weight.  Dates without
    test rows, or without training rows of both labels, have no row.
    """
    spark, time = rows.sparkSession, micros("payment_date")
    first, last = rows.agg(F.min(time), F.max(time)).first()
    if first is None:
        return spark.createDataFrame([], BACKTEST)
    epoch = dt.datetime(1970, 1, 1)
    dates = half_years(*(epoch + dt.timedelta(microseconds=us) for us in (first, last)))
    spans = [(day, _micros_of(day), _micros_of(after)) for day, after in zip(dates, dates[1:], strict=False)]
    known = [time + days_us(horizon_days) <= start for _, start, _ in spans]
    tested = [(time >= start) & (time < end) for _, start, end in spans]
    positive = F.col("is_churn") == 1
    counts = [F.struct(*(F.count_if(c) for c in (a, a & positive, b, b & positive))) for a, b in zip(known, tested, strict=True)]
    sizes, scored, kept = rows.agg(*counts).first(), [], []
    for (day, _, _), train, test, (n, positives, n_test, test_positives) in zip(spans, known, tested, sizes, strict=True):
        if not (n_test and 0 < positives < n):
            continue
        model = train_boosted_trees(rows.where(train).withColumn("split", F.lit("train")), params, (n - positives) / positives)
        scored.append(model.transform(rows.where(test)).select(F.lit(day).alias("as_of"), "is_churn", "score"))
        kept.append((day, n, positives, n_test, test_positives))
    if not kept:
        return spark.createDataFrame([], BACKTEST)
    quality = ranking_metrics(reduce(DataFrame.unionByName, scored), ["as_of"]).select("as_of", "average_precision", "roc_auc")
    table = spark.createDataFrame(kept, BACKTEST.partition(", average_precision")[0])
    return table.join(quality, "as_of")
