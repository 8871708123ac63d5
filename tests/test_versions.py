"""Stored and published tables keep their old rows when a write fails, and their row order."""

import pytest
from pyspark.sql import functions as F

from churnkit.plans.payment_jobs import publish_feature_table
from churnkit.sources.sinks import publish_table, replace_table
from churnkit.sources.tables import MissingColumnsError, load_feature_table
from churnkit.sources.versions import current_path


def failing(spark, column):
    return spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias(column))


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    path = f"file://{tmp_path}/table"
    for n in (3, 7):
        assert replace_table(spark.range(n), path).count() == n
    with pytest.raises(Exception, match="made to fail"):
        replace_table(failing(spark, "id"), path)
    assert spark.read.parquet(current_path(spark, path)).count() == 7


def test_a_failed_run_leaves_the_named_table(spark, tmp_path):
    path = f"file://{tmp_path}/published"
    for n in (3, 7):
        publish_table(spark.range(n), "numbers_for_a_test", path)
    with pytest.raises(Exception, match="made to fail"):
        publish_table(failing(spark, "id"), "numbers_for_a_test", path)
    with pytest.raises(ValueError, match="other columns"):
        publish_table(spark.range(2).toDF("other"), "numbers_for_a_test", path)
    assert spark.table("numbers_for_a_test").count() == 7


def test_features_from_text_dates(spark, tmp_path):
    profiles = spark.createDataFrame([], "user_id long, f_0 double, f_1 double, f_2 double, f_3 double, f_4 double, updated_at timestamp")
    log = [(2, "2024-03-10 02:30:00"), (1, "2024-03-09T21:30:00-05:00"), (1, "2024-01-01 00:00:00.5"), (1, None), (3, "2024-06-01 00:00:00Z")]
    path, name = f"file://{tmp_path}/features", "features_for_a_test"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = publish_feature_table(spark.createDataFrame(log, "user_id long, date string"), profiles, name, path)
        got = table.select("user_id", F.unix_micros("payment_date").alias("us"), "is_churn", "calendar_month")
        stored = [tuple(r) for r in got.coalesce(1).collect()]
        with pytest.raises(Exception, match="not a time"):
            publish_feature_table(spark.createDataFrame([(1, "soon")], "user_id long, date string"), profiles, name, path)
        assert spark.table(name).count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert stored == [(1, 1704067200500000, 1, 1), (1, 1710037800000000, 1, 3), (2, 1710037800000000, 1, 3)]


def test_a_missing_column_is_named(spark, tmp_path):
    path = f"file://{tmp_path}/short"
    replace_table(spark.range(2).toDF("user_id"), path)
    with pytest.raises(MissingColumnsError, match="payment_date"):
        load_feature_table(spark, path)


def test_publishing_reads_each_text_date_once(spark, tmp_path):
    # Made-up log; the accumulator counts how often its dates are read.
    reads = spark.sparkContext.accumulator(0)

    def date(day):
        reads.add(1)
        return f"2024-01-{day:02d} 10:00:00"

    log = spark.range(1, 21).select((F.col("id") % 3).alias("user_id"), F.udf(date)("id").alias("date"))
    profiles = spark.createDataFrame([], "user_id long, f_0 double, f_1 double, f_2 double, f_3 double, f_4 double")
    publish_feature_table(log, profiles, f"read_once_{tmp_path.name}", str(tmp_path / "once"))
    assert reads.value == 20
