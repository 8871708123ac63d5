"""Revenue, plan, band and drift reports agree with independent SQL in DuckDB."""

import pytest

from churnkit.operators import lifecycle, revenue
from churnkit.plans import insight_jobs as ij
from churnkit.sources.tables import read_payments, read_profiles, read_table
from tests.oracle import assert_same, data_dir

CASES = [
    ("monthly_revenue_movements", ij.MONTHLY_REVENUE_MOVEMENTS_SQL),
    ("churn_by_plan_and_price", ij.CHURN_BY_PLAN_AND_PRICE_SQL),
    ("point_in_time_features", ij.POINT_IN_TIME_FEATURES_SQL),
    ("subscription_survival", ij.SUBSCRIPTION_SURVIVAL_SQL),
    ("cohort_churn_by_profile_band", ij.COHORT_CHURN_BY_PROFILE_BAND_SQL),
    ("training_serving_skew", ij.TRAINING_SERVING_SKEW_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, sql):
    base = data_dir(scale)
    assert_same(getattr(ij, name)(spark, base), base, sql)


def test_heavy_users_in_slices_keep_their_plans(spark):
    base = data_dir("sf0.001")
    got = revenue.churn_by_plan_and_price(read_payments(spark, base), read_table(spark, base, "plan_changes"), target_rows=5)
    assert_same(got, base, ij.CHURN_BY_PLAN_AND_PRICE_SQL)


def test_features_of_heavy_users_and_without_hindsight(spark):
    base = data_dir("sf0.001")
    tables = [read_payments(spark, base), read_profiles(spark, base), read_table(spark, base, "plan_changes")]
    assert_same(lifecycle.point_in_time_features(*tables, target_rows=5), base, ij.POINT_IN_TIME_FEATURES_SQL)
    moment = tables[0].selectExpr("timestamp_micros(cast(percentile(unix_micros(date), 0.5) as bigint))").first()[0]
    earlier = [t.where(t[c] <= moment) for t, c in zip(tables, ("date", "updated_at", "changed_at"), strict=True)]
    before = lifecycle.point_in_time_features(*earlier).drop("is_churn")
    assert before.count() > 0
    assert before.exceptAll(lifecycle.point_in_time_features(*tables).drop("is_churn")).count() == 0
