"""Cohort jobs over the stored feature table agree with SQL in DuckDB."""

import pytest

from churnkit.plans import cohort_jobs as cj
from tests.oracle import assert_same, data_dir

CASES = [
    ("load_feature_table", cj.LOAD_FEATURE_TABLE_SQL),
    ("signup_rank", cj.SIGNUP_RANK_SQL),
    ("time_ordered_split", cj.TIME_ORDERED_SPLIT_SQL),
    ("split_sizes", cj.SPLIT_SIZES_SQL),
    ("split_periods", cj.SPLIT_PERIODS_SQL),
    ("scale_pos_weight", cj.SCALE_POS_WEIGHT_SQL),
    ("split_label_balance", cj.SPLIT_LABEL_BALANCE_SQL),
    ("encode_categories", cj.ENCODE_CATEGORIES_SQL),
    ("assemble_features", cj.ASSEMBLE_FEATURES_SQL),
    ("feature_profile", cj.FEATURE_PROFILE_SQL),
    ("payments_split_summary", cj.PAYMENTS_SPLIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, sql):
    base = data_dir(scale)
    assert_same(getattr(cj, name)(spark, base), base, sql)
