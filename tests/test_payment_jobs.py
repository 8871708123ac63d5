"""Payment-log jobs agree with independent SQL in DuckDB, on clean and odd data."""

import pytest

from churnkit.plans import payment_jobs as pj
from tests.oracle import assert_same, data_dir

CASES = [
    ("observation_window", pj.OBSERVATION_WINDOW_SQL),
    ("first_payment", pj.FIRST_PAYMENT_SQL),
    ("followup_count", pj.FOLLOWUP_COUNT_SQL),
    ("normalize_timestamps", pj.NORMALIZE_TIMESTAMPS_SQL),
    ("churn_feature_table", pj.CHURN_FEATURE_TABLE_SQL),
    ("churn_rate_by_calendar_month", pj.CHURN_RATE_BY_CALENDAR_MONTH_SQL),
    ("churn_rate_by_tenure", pj.CHURN_RATE_BY_TENURE_SQL),
    ("churn_trend_by_month", pj.CHURN_TREND_BY_MONTH_SQL),
    ("signup_cohort_retention", pj.SIGNUP_COHORT_RETENTION_SQL),
    ("subscription_spells", pj.SUBSCRIPTION_SPELLS_SQL),
    ("reactivations", pj.REACTIVATIONS_SQL),
    ("user_churn_summary", pj.USER_CHURN_SUMMARY_SQL),
    ("horizon_sensitivity", pj.HORIZON_SENSITIVITY_SQL),
    ("late_label_revisions", pj.LATE_LABEL_REVISIONS_SQL),
    ("churn_labels", pj.CHURN_LABELS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, sql):
    base = data_dir(scale)
    assert_same(getattr(pj, name)(spark, base), base, sql)
