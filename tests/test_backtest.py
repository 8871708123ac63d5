"""Backtests use only what was known at each date."""

import datetime as dt
import os

from pyspark.sql import functions as F

from churnkit.operators.backtest import walk_forward_backtest
from churnkit.operators.boosting import BoostParams
from churnkit.plans import training_jobs
from churnkit.sources.tables import read_examples

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
QUICK = BoostParams(num_boost_round=10, max_depth=3)


def test_counts_and_metrics_of_every_half_year(spark):
    rows = [(r.payment_date, r.is_churn) for r in read_examples(spark, FOLDER).select("payment_date", "is_churn").collect()]
    got = {r.as_of: r for r in training_jobs.walk_forward_backtest(spark, FOLDER).collect()}
    for year in range(2020, 2026):
        for month in (1, 7):
            start, end = dt.datetime(year, month, 1), dt.datetime(year + month // 7, 8 - month, 1)
            train = [churn for time, churn in rows if time + dt.timedelta(days=32) <= start]
            test = [churn for time, churn in rows if start <= time < end]
            if not test or len(set(train)) < 2:
                assert start.date() not in got
                continue
            r = got.pop(start.date())
            assert (r.train_rows, r.train_positives, r.test_rows, r.test_positives) == (len(train), sum(train), len(test), sum(test))
            assert 0 <= r.average_precision <= 1 and (r.roc_auc >= 0.65 or len(train) < 2000 or len(test) < 200)
    assert not got


def test_later_rows_do_not_change_a_model(spark):
    rows = read_examples(spark, FOLDER).where("payment_date < timestamp '2022-07-01 00:00:00'")
    unknown = F.col("payment_date") > F.lit("2021-11-30 00:00:00").cast("timestamp")
    tested = F.col("payment_date") >= F.lit("2022-01-01 00:00:00").cast("timestamp")
    changed = rows.withColumn("is_churn", F.when(unknown & ~tested, 1 - F.col("is_churn")).otherwise(F.col("is_churn")))
    day = F.col("as_of") == F.lit("2022-01-01").cast("date")
    before, after = (walk_forward_backtest(r, QUICK).where(day).collect() for r in (rows, changed))
    assert before == after and len(before) == 1


def test_rows_without_a_test_period_give_no_result(spark):
    assert walk_forward_backtest(read_examples(spark, FOLDER).limit(0), QUICK).count() == 0
