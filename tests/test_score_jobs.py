"""Score monitoring jobs agree with SQL; approximate jobs stay within their bounds."""

import bisect
import math

import pytest

from churnkit.operators import churn, upgrades
from churnkit.operators.metrics import ranking_metrics
from churnkit.operators.scores import approx_roc_auc
from churnkit.plans import payment_jobs as pj
from churnkit.plans import score_jobs as sj
from churnkit.sources.tables import read_payments, read_risk_scores
from tests.oracle import assert_same, duck_rows, data_dir

CASES = [
    ("latest_model_scores", sj.LATEST_MODEL_SCORES_SQL),
    ("evaluate_stored_scores", sj.EVALUATE_STORED_SCORES_SQL),
    ("score_calibration", sj.SCORE_CALIBRATION_SQL),
    ("compare_model_versions", sj.COMPARE_MODEL_VERSIONS_SQL),
    ("model_upgrade_test", sj.MODEL_UPGRADE_TEST_SQL),
    ("top_risk_users", sj.TOP_RISK_USERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, sql):
    base = data_dir(scale)
    assert_same(getattr(sj, name)(spark, base), base, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_binned_auc_is_close_to_exact(spark, scale):
    base = data_dir(scale)
    approx = {r["model_version"]: r for r in sj.approx_roc_auc_binned(spark, base).collect()}
    _, exact = duck_rows(base, sj.EVALUATE_STORED_SCORES_SQL)
    assert set(approx) == {r[0] for r in exact}
    for version, rows, positives, _, auc, _, _ in exact:
        got = approx[version]
        assert (got["rows"], got["positives"]) == (rows, positives)
        assert (auc is None) == (got["roc_auc"] is None)
        if auc is not None:
            assert abs(got["roc_auc"] - auc) <= 0.005


def test_binned_auc_of_scores_close_together(spark):
    """Tiny scores, scores packed around one half, one score for all rows, and a version without churners."""
    rows = spark.range(20_000).selectExpr("id", "cast(pmod(xxhash64(id), 1000) < 30 + id / 100 as long) as is_churn")
    scored = rows.selectExpr(
        "is_churn",
        "explode(map('tiny', id * 1e-11D, 'packed', 0.5D + id * 1e-12D, 'ties', floor(id / 9000) / 3, 'same', 0.25D)) as (model_version, score)",
    ).unionByName(spark.sql("select 0L as is_churn, 'calm' as model_version, 0.1D as score"))
    exact = {r["model_version"]: r for r in ranking_metrics(scored, ["model_version"]).collect()}
    approx = {r["model_version"]: r for r in approx_roc_auc(scored).collect()}
    assert approx.keys() == exact.keys()
    assert exact["tiny"]["roc_auc"] > 0.6 and approx["calm"]["roc_auc"] is None
    for version in ("tiny", "packed", "ties", "same"):
        assert approx[version]["positives"] == exact[version]["positives"]
        assert abs(approx[version]["roc_auc"] - exact[version]["roc_auc"]) < 0.002


def _within_rank(values_sorted, value, q):
    n = len(values_sorted)
    lo = bisect.bisect_left(values_sorted, value) + 1
    hi = bisect.bisect_right(values_sorted, value)
    slack = max(1, 0.001 * n)
    return hi >= q * n - slack and lo <= q * n + slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_quantiles_within_rank_bounds(spark, scale):
    base = data_dir(scale)
    _, latest = duck_rows(base, sj.LATEST_MODEL_SCORES_SQL)
    by_version = {}
    for _, _, version, score, _ in latest:
        if score is not None:
            by_version.setdefault(version, []).append(score)
    rows = sj.approx_score_quantiles(spark, base).collect()
    assert len(rows) == 7 * len(by_version)
    for r in rows:
        assert _within_rank(sorted(by_version[r["model_version"]]), r["value"], r["q"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gap_quantiles_within_rank_bounds(spark, scale):
    base = data_dir(scale)
    _, gaps = duck_rows(base, """
      WITH t AS (SELECT DISTINCT user_id, date FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL)
      SELECT (epoch_us(date) - epoch_us(lag(date) OVER (PARTITION BY user_id ORDER BY date))) / 86400000000.0
      FROM t QUALIFY lag(date) OVER (PARTITION BY user_id ORDER BY date) IS NOT NULL""")
    values = sorted(g[0] for g in gaps)
    rows = pj.approx_payment_gap_quantiles(spark, base).collect()
    assert [r["q"] for r in rows] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    for r in rows:
        assert _within_rank(values, r["gap_days"], r["q"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_users_close_to_exact(spark, scale):
    base = data_dir(scale)
    _, exact = duck_rows(base, """
      SELECT strftime(make_timestamp(epoch_us(date)), '%Y-%m'), count(DISTINCT user_id) FROM payments
      WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY 1""")
    got = {r["month"]: r["active_users"] for r in pj.approx_active_users_by_month(spark, base).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, count in exact:
        bound = 1 if count < 50 else math.floor(0.02 * count)
        assert abs(got[month] - count) <= bound, (month, got[month], count)


def test_upgrade_turns_its_sign_when_versions_change_places(spark):
    base = data_dir("sf0.001")
    labels = churn.labelled_times(read_payments(spark, base)).cache()
    scores = read_risk_scores(spark, base)
    there = {r.metric: r for r in upgrades.model_upgrade_test(scores, labels, sj.OLD_VERSION, sj.NEW_VERSION).collect()}
    back = {r.metric: r for r in upgrades.model_upgrade_test(scores, labels, sj.NEW_VERSION, sj.OLD_VERSION).collect()}
    for metric, r in there.items():
        swapped = back[metric]
        assert (r.old, r.new, r.std_error) == (swapped.new, swapped.old, swapped.std_error)
        assert r.difference == -swapped.difference
    nothing = {r.metric: tuple(r)[1:] for r in upgrades.model_upgrade_test(scores.limit(0), labels, "a", "b").collect()}
    assert nothing == {"average_precision": (0, 0, 0.0, 0.0, 0.0, 0.0), "roc_auc": (0, 0, None, None, None, None)}
