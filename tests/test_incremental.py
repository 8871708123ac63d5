"""Stored payment times are labelled as they are, without a row for every payment."""

from churnkit.operators import churn
from churnkit.streaming.incremental import UserTableMaintainer, feature_builder, label_builder


def test_labels_come_from_stored_times(spark):
    # Made-up times; one of them stands for a million payments.
    day = 86_400_000_000
    times = spark.createDataFrame([(1, 0, 1_000_000), (1, 10 * day, 1), (2, 0, 1)], "user_id long, t_us long, n long")
    labels = label_builder()(times, 5 * day)
    assert sorted((r.user_id, r.is_churn) for r in labels.collect()) == [(1, 0), (2, 1)]
    assert "Generate" not in labels._jdf.queryExecution().optimizedPlan().toString()


def _payments(spark, rows):
    return spark.createDataFrame(rows, "user_id long, day int").selectExpr("user_id", "timestamp_seconds(day * 86400L) AS date")


def test_a_batch_leaves_older_periods_alone(spark, tmp_path):
    # Made-up payments: every user pays each 30 days, and the second batch goes on where the first ends.
    first, second = ([(u, 30 * k + u) for u in range(20) for k in months] for months in (range(24), range(24, 28)))
    output = str(tmp_path / "labels")
    maintainer = UserTableMaintainer(str(tmp_path / "state"), output, label_builder())
    maintainer(_payments(spark, first), 0)
    files = set(spark.read.parquet(output).inputFiles())
    maintainer(_payments(spark, second), 1)
    labels = spark.read.parquet(output)
    assert len(files & set(labels.inputFiles())) > len(files) / 2
    expected = churn.churn_labels(_payments(spark, first + second))
    assert sorted(labels.select(expected.columns).collect()) == sorted(expected.collect())


def test_a_late_signup_changes_all_later_rows(spark, tmp_path):
    # Made-up payments: user 1's first payment and a repeated one of user 2 arrive last.
    first, second = [(u, 45 * k) for u in (1, 2) for k in range(4, 12)] + [(3, 600)], [(1, 100), (2, 225), (None, 620)]
    profiles = spark.createDataFrame([(1, *[0.5] * 5)], "user_id long, f_0 double, f_1 double, f_2 double, f_3 double, f_4 double")
    output = str(tmp_path / "features")
    maintainer = UserTableMaintainer(str(tmp_path / "state"), output, feature_builder(profiles), follow_signups=True)
    for batch_id, rows in enumerate((first, second, second[:1])):
        maintainer(_payments(spark, rows), batch_id)
    expected = churn.churn_feature_table(_payments(spark, first + second + second[:1]), profiles)
    found = spark.read.parquet(output).select(expected.columns)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
