"""Cutting heavy users into time slices never changes a result.

With a tiny ``target_rows`` almost every user is cut into many slices, so
every neighbour, running count and spell edge crosses slice boundaries.
"""

import pytest

from churnkit.operators import churn, reports
from churnkit.operators.timeline import TimeSlices, repeat_rows, timeline
from churnkit.plans import payment_jobs as pj
from churnkit.sources.tables import read_payments, read_profiles
from tests.oracle import assert_same, data_dir


@pytest.mark.parametrize("target", [1, 3])
def test_sliced_timelines_match_sql(spark, target):
    base = data_dir("odd")
    p = read_payments(spark, base)
    assert_same(churn.followup_count(p, target_rows=target), base, pj.FOLLOWUP_COUNT_SQL)
    assert_same(reports.subscription_spells(p, target_rows=target), base, pj.SUBSCRIPTION_SPELLS_SQL)
    assert_same(reports.reactivations(p, target_rows=target), base, pj.REACTIVATIONS_SQL)
    assert_same(reports.user_churn_summary(p, target_rows=target), base, pj.USER_CHURN_SUMMARY_SQL)
    table = churn.churn_feature_table(p, read_profiles(spark, base), target_rows=target)
    assert_same(table, base, pj.CHURN_FEATURE_TABLE_SQL)


def test_copies_of_a_row_come_in_runs(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 3), ("c", 7)], "k string, n long")
    got = sorted((r["k"], r["copy"]) for r in repeat_rows(counts, "copy", run=3).collect())
    assert got == [(k, i + 1) for k, n in (("a", 1), ("b", 3), ("c", 7)) for i in range(n)]


def test_a_burst_is_cut_by_counts(spark):
    # Made-up payments: one user pays 5,000 times within 5 milliseconds, and now and then over three years.
    rows = [(1, k) for k in range(5000)] + [(1, 10**12 * k) for k in range(1, 90)] + [(u, 10**12 * k) for u in (2, 3) for k in range(20)]
    times = spark.createDataFrame([(u, t, 1 + t % 3) for u, t in rows], "user_id long, t_us long, n long")
    cut = TimeSlices.plan(times, 100).with_bucket(times)
    sizes = {(r.user_id, r.bucket): r["count"] for r in cut.groupBy("user_id", "bucket").count().collect()}
    assert max(sizes.values()) <= 150 and len(sizes) >= 50
    assert {b for u, b in sizes if u > 1} == {0}
    ordered = [r.bucket for r in cut.where("user_id = 1").orderBy("t_us").collect()]
    assert ordered == sorted(ordered)
    whole, sliced = (timeline(times, rows, [10**6]) for rows in (10**6, 100))
    assert whole.exceptAll(sliced).count() == 0 and whole.count() == sliced.count() == len(rows)


def test_label_revisions_of_cut_users_match_sql(spark):
    base = data_dir("odd")
    assert_same(reports.late_label_revisions(read_payments(spark, base), target_rows=3), base, pj.LATE_LABEL_REVISIONS_SQL)


def test_first_followup_load_of_a_dense_user(spark):
    # Made-up payments: most lie within one horizon of each other, and loads come in no order.
    rows = [(u, 3 * k, (k * 7919) % 101) for u, n in ((1, 400), (2, 5)) for k in range(n)] + [(1, -50, 3), (1, 5000, 1)]
    pairs = spark.createDataFrame(rows, "user_id long, t_us long, _load long")
    expected = {(u, t): min((m for v, s, m in rows if v == u and t < s <= t + 100), default=None) for u, t, _ in rows}
    for target in (10**6, 7):
        found = reports.first_followup_load(pairs, 100, target)
        assert {(r.user_id, r.t_us): r._followup for r in found.collect()} == expected


def test_rows_of_heavy_users_are_not_shuffled_by_user(spark):
    # Made-up payments of one heavy user, with joins of small tables by broadcast only where the job asks for them.
    times = spark.createDataFrame([(1, k, 1) for k in range(100)] + [(2, 5, 1)], "user_id long, t_us long, n long")
    profiles = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "user_id long, name string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        slices = TimeSlices.plan(times, 10)
        cut = slices.with_bucket(times)
        assert "SortMergeJoin" not in cut._jdf.queryExecution().executedPlan().toString()
        copies = slices.spread(profiles)
        assert copies.where("user_id = 2").count() == 1
        assert copies.where("user_id = 1").count() == 2 * cut.where("user_id = 1").select("bucket").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
