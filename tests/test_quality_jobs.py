"""Data-quality jobs agree with independent SQL in DuckDB."""

import pytest

from churnkit.plans import quality_jobs as qj
from churnkit.sources.versions import current_path
from tests.oracle import assert_same, data_dir

CASES = [
    ("dedupe_payments", qj.DEDUPE_PAYMENTS_SQL),
    ("payment_quality_report", qj.PAYMENT_QUALITY_REPORT_SQL),
    ("quarantine_bad_payments", qj.QUARANTINE_BAD_PAYMENTS_SQL),
    ("double_charges", qj.DOUBLE_CHARGES_SQL),
    ("latest_user_profile", qj.LATEST_USER_PROFILE_SQL),
    ("profile_coverage", qj.PROFILE_COVERAGE_SQL),
    ("late_arrival_report", qj.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, sql):
    base = data_dir(scale)
    assert_same(getattr(qj, name)(spark, base), base, sql)


def test_clean_log_normalises_currency(spark, tmp_path):
    base = data_dir("odd")
    qj.quarantine_bad_payments(spark, base, out_dir=str(tmp_path))
    clean = spark.read.parquet(current_path(spark, str(tmp_path / "payments_clean")))
    bad = spark.read.parquet(current_path(spark, str(tmp_path / "payments_quarantine")))
    assert clean.where("currency is not null and currency not rlike '^[A-Z]+$'").count() == 0
    assert clean.join(bad, "payment_id").count() == 0
    total = spark.read.parquet(f"{base}/payments.parquet").select("payment_id").distinct().count()
    assert clean.count() + bad.count() == total
