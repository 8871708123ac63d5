"""Jobs over stored risk scores: latest scores, evaluation and drift monitoring.

``*_SQL`` constants state the same results as SQL over ``risk_scores`` and
``payments`` (approximate jobs have none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import churn, scores, upgrades
from churnkit.sources.tables import read_payments, read_risk_scores

OLD_VERSION = "2023.11.0"
NEW_VERSION = "2024.04.1"

LATEST_MODEL_SCORES_SQL = """
SELECT user_id, payment_date, model_version, score, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, payment_date, model_version
                               ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
  FROM risk_scores) WHERE rn = 1
"""

_SCORED_LABELS_SQL = """
WITH win AS (SELECT max(date) - INTERVAL 768 HOUR AS cutoff FROM payments),
valid AS (SELECT user_id, date FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
pairs AS (SELECT DISTINCT v.user_id, v.date FROM valid v, win WHERE v.date <= win.cutoff),
lab AS (
  SELECT p.user_id, p.date, CASE WHEN EXISTS (SELECT 1 FROM valid b WHERE b.user_id = p.user_id
      AND b.date > p.date AND b.date <= p.date + INTERVAL 768 HOUR) THEN 0 ELSE 1 END AS label
  FROM pairs p
),
latest AS (""" + LATEST_MODEL_SCORES_SQL + """),
scored AS (
  SELECT l.model_version, l.user_id, l.payment_date, l.score, b.label
  FROM latest l JOIN lab b ON b.user_id = l.user_id AND b.date = l.payment_date
  WHERE l.score IS NOT NULL
)
"""

EVALUATE_STORED_SCORES_SQL = _SCORED_LABELS_SQL + """,
tot AS (SELECT model_version, count(*) AS rows, sum(label) AS pos, count(*) - sum(label) AS neg
        FROM scored GROUP BY 1),
g AS (SELECT model_version, score, sum(label) AS p, count(*) - sum(label) AS q FROM scored GROUP BY 1, 2),
c AS (SELECT *, sum(p) OVER w AS tp, sum(q) OVER w AS fp FROM g
      WINDOW w AS (PARTITION BY model_version ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
mm AS (SELECT model_version, sum(p * tp / (tp + fp)) AS ap_sum, sum(q * (tp - p / 2.0)) AS auc_sum FROM c GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY score DESC, user_id, payment_date) AS rk,
                  count(*) OVER (PARTITION BY model_version) AS n FROM scored),
pk AS (SELECT model_version,
  (count(*) FILTER (WHERE rk <= greatest(1, floor(0.05::DOUBLE * n)) AND label = 1))::DOUBLE / greatest(1, floor(0.05::DOUBLE * n)) AS p5,
  (count(*) FILTER (WHERE rk <= greatest(1, floor(0.10::DOUBLE * n)) AND label = 1))::DOUBLE / greatest(1, floor(0.10::DOUBLE * n)) AS p10
  FROM ranked GROUP BY model_version, n)
SELECT t.model_version, t.rows, t.pos::BIGINT AS positives,
  CASE WHEN t.pos > 0 THEN mm.ap_sum / t.pos ELSE 0.0 END AS average_precision,
  CASE WHEN t.pos > 0 AND t.neg > 0 THEN mm.auc_sum / (t.pos * t.neg) END AS roc_auc,
  pk.p5 AS precision_at_5, pk.p10 AS precision_at_10
FROM tot t JOIN mm USING (model_version) JOIN pk USING (model_version)
"""

SCORE_CALIBRATION_SQL = _SCORED_LABELS_SQL + """
SELECT model_version, least(9, floor(score * 10))::BIGINT AS band, count(*) AS rows, avg(score) AS mean_score,
       sum(label)::DOUBLE / count(*) AS churn_rate
FROM scored GROUP BY 1, 2
"""

COMPARE_MODEL_VERSIONS_SQL = """
WITH latest AS (""" + LATEST_MODEL_SCORES_SQL + """),
o AS (SELECT user_id, payment_date, score FROM latest WHERE model_version = '2023.11.0' AND score IS NOT NULL),
n AS (SELECT user_id, payment_date, score FROM latest WHERE model_version = '2024.04.1' AND score IS NOT NULL),
j AS (SELECT o.score AS so, n.score AS sn FROM o JOIN n USING (user_id, payment_date))
SELECT count(*) AS pairs, avg(so) AS mean_old, avg(sn) AS mean_new, avg(abs(sn - so)) AS mean_abs_diff,
       avg(CASE WHEN sn > so THEN 1.0 ELSE 0.0 END) AS share_new_higher
FROM j
"""

MODEL_UPGRADE_TEST_SQL = _SCORED_LABELS_SQL + """,
pair AS (
  SELECT o.user_id, o.label, o.score AS so, n.score AS sn FROM scored o JOIN scored n USING (user_id, payment_date)
  WHERE o.model_version = '2023.11.0' AND n.model_version = '2024.04.1'
),
s AS (SELECT unnest(range(-1, 20)) AS without),
r AS (
  SELECT without, 'old' AS version, so AS score, label FROM pair, s WHERE user_id % 20 <> without
  UNION ALL SELECT without, 'new', sn, label FROM pair, s WHERE user_id % 20 <> without
),
g AS (SELECT without, version, score, sum(label) AS p, count(*) - sum(label) AS q FROM r GROUP BY ALL),
c AS (SELECT *, sum(p) OVER w AS tp, sum(q) OVER w AS fp FROM g WINDOW w AS (PARTITION BY without, version ORDER BY score DESC)),
m AS (
  SELECT without, version, coalesce(sum(p * tp / (tp + fp)) / nullif(sum(p), 0), 0) AS average_precision,
    sum(q * (tp - p / 2.0)) / nullif(sum(p) * sum(q), 0) AS roc_auc FROM c GROUP BY ALL
),
both_ AS (
  SELECT s.without, k.metric,
    CASE WHEN metric = 'roc_auc' THEN o.roc_auc ELSE coalesce(o.average_precision, 0) END AS old,
    CASE WHEN metric = 'roc_auc' THEN n.roc_auc ELSE coalesce(n.average_precision, 0) END AS new
  FROM s CROSS JOIN (SELECT unnest(['average_precision', 'roc_auc']) AS metric) k
  LEFT JOIN m o ON o.without = s.without AND o.version = 'old' LEFT JOIN m n ON n.without = s.without AND n.version = 'new'
)
SELECT metric, (SELECT count(*) FROM pair) AS rows, (SELECT coalesce(sum(label), 0)::BIGINT FROM pair) AS positives,
  round(any_value(old) FILTER (without = -1), 6) AS old, round(any_value(new) FILTER (without = -1), 6) AS new,
  round(any_value(new - old) FILTER (without = -1), 6) AS difference,
  round(CASE WHEN count(new - old) FILTER (without >= 0) = 20 THEN sqrt(19 * var_pop(new - old) FILTER (without >= 0)) END, 6) AS std_error
FROM both_ GROUP BY metric
"""

TOP_RISK_USERS_SQL = """
WITH latest AS (""" + LATEST_MODEL_SCORES_SQL + """),
v AS (SELECT * FROM latest WHERE model_version = '2024.04.1'),
cur AS (SELECT user_id, payment_date, score FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY payment_date DESC) AS rn FROM v) WHERE rn = 1),
ok AS (SELECT * FROM cur WHERE score IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, user_id) AS rank, count(*) OVER () AS n FROM ok)
SELECT user_id, payment_date, score, rank::BIGINT AS rank FROM r WHERE rank <= greatest(1, floor(0.05::DOUBLE * n))
"""


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = churn.labelled_times(read_payments(spark, base_dir))
    return scores.labelled_scores(read_risk_scores(spark, base_dir), labels)


def latest_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.latest_model_scores(read_risk_scores(spark, base_dir))


def evaluate_stored_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.evaluate_versions(_scored(spark, base_dir))


def approx_roc_auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.approx_roc_auc(_scored(spark, base_dir))


def score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.score_calibration(_scored(spark, base_dir))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.approx_score_quantiles(read_risk_scores(spark, base_dir))


def compare_model_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.compare_versions(read_risk_scores(spark, base_dir), OLD_VERSION, NEW_VERSION)


def model_upgrade_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the newer version ranks churners better than the older one, with the error of the difference."""
    labels = churn.labelled_times(read_payments(spark, base_dir))
    return upgrades.model_upgrade_test(read_risk_scores(spark, base_dir), labels, OLD_VERSION, NEW_VERSION)


def top_risk_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.top_risk_users(read_risk_scores(spark, base_dir), NEW_VERSION)
