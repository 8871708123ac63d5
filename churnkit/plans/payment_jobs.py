"""Jobs over the payment log: the feature table, labels and churn reports.

Each job takes the Spark session and the folder holding the tables, and
returns a DataFrame.  The ``*_SQL`` constants state the same results as plain
SQL over tables registered under their names (``payments``,
``user_profiles``); the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.timefns import to_utc_ntz
from churnkit.operators import churn, reports
from churnkit.session import shared_dir
from churnkit.sources.exports import parse_instant
from churnkit.sources.sinks import publish_table, replace_table
from churnkit.sources.tables import read_payments, read_profiles

# In the SQL below, make_timestamp(epoch_us(x)) is the UTC wall clock of an
# instant, and labels are written as NOT EXISTS over the log.

CHURN_FEATURE_TABLE_SQL = """
WITH win AS (SELECT max(date) - INTERVAL 768 HOUR AS cutoff FROM payments),
valid AS (SELECT user_id, date FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
signup AS (SELECT user_id, min(date) AS first_date FROM valid GROUP BY user_id),
numbered AS (
  SELECT v.user_id, v.date, s.first_date,
         row_number() OVER (PARTITION BY v.user_id ORDER BY v.date) AS rn
  FROM valid v JOIN signup s USING (user_id)
),
obs AS (SELECT n.* FROM numbered n, win WHERE n.date <= win.cutoff),
labelled AS (
  SELECT o.*, CASE WHEN EXISTS (
      SELECT 1 FROM valid b WHERE b.user_id = o.user_id
        AND b.date > o.date AND b.date <= o.date + INTERVAL 768 HOUR) THEN 0 ELSE 1 END AS is_churn
  FROM obs o
)
SELECT l.user_id, l.date AS payment_date, p.f_0, p.f_1, p.f_2, p.f_3, p.f_4,
  CAST((year(make_timestamp(epoch_us(l.date))) - year(make_timestamp(epoch_us(l.first_date)))) * 12
     + month(make_timestamp(epoch_us(l.date))) - month(make_timestamp(epoch_us(l.first_date))) AS BIGINT)
     AS months_since_signup,
  CAST(month(make_timestamp(epoch_us(l.date))) AS BIGINT) AS calendar_month,
  CAST(month(make_timestamp(epoch_us(l.first_date))) AS BIGINT) AS signup_month,
  CAST(CASE WHEN l.rn = 1 THEN 1 ELSE 0 END AS BIGINT) AS is_first_month,
  CAST(l.is_churn AS BIGINT) AS is_churn,
  CASE WHEN l.is_churn = 1 THEN 'churned' ELSE 'active' END AS status
FROM labelled l LEFT JOIN user_profiles p ON p.user_id = l.user_id
ORDER BY l.user_id, l.date
"""

OBSERVATION_WINDOW_SQL = """
SELECT max(date) AS data_end_date, max(date) - INTERVAL 768 HOUR AS observation_cutoff FROM payments
"""

FIRST_PAYMENT_SQL = """
SELECT user_id, min(date) AS first_payment_date, count(*) AS payment_rows
FROM payments WHERE user_id IS NOT NULL GROUP BY user_id
"""

FOLLOWUP_COUNT_SQL = """
WITH win AS (SELECT max(date) - INTERVAL 768 HOUR AS cutoff FROM payments),
pairs AS (
  SELECT DISTINCT user_id, date FROM payments, win
  WHERE user_id IS NOT NULL AND date IS NOT NULL AND date <= win.cutoff
)
SELECT a.user_id, a.date AS payment_date,
  (SELECT count(*) FROM payments b WHERE b.user_id = a.user_id
     AND b.date > a.date AND b.date <= a.date + INTERVAL 768 HOUR) AS followups,
  CAST(CASE WHEN (SELECT count(*) FROM payments b WHERE b.user_id = a.user_id
     AND b.date > a.date AND b.date <= a.date + INTERVAL 768 HOUR) = 0 THEN 1 ELSE 0 END AS BIGINT) AS is_churn
FROM pairs a
"""

CHURN_LABELS_SQL = """
WITH win AS (SELECT max(date) - INTERVAL 768 HOUR AS cutoff FROM payments),
valid AS (SELECT user_id, date FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
pairs AS (SELECT DISTINCT v.user_id, v.date FROM valid v, win WHERE v.date <= win.cutoff),
lab AS (
  SELECT p.user_id, p.date, CASE WHEN EXISTS (SELECT 1 FROM valid b WHERE b.user_id = p.user_id
      AND b.date > p.date AND b.date <= p.date + INTERVAL 768 HOUR) THEN 0 ELSE 1 END AS is_churn
  FROM pairs p
)
SELECT user_id, date AS payment_date, CAST(is_churn AS BIGINT) AS is_churn,
       CASE WHEN is_churn = 1 THEN 'churned' ELSE 'active' END AS status
FROM lab
"""

NORMALIZE_TIMESTAMPS_SQL = """
SELECT payment_id, make_timestamp(epoch_us(date)) AS payment_date,
       make_timestamp(epoch_us(loaded_at)) AS loaded_at_utc
FROM payments
"""

# Observable payment rows with their label, used by the rate reports.
_LABELLED_ROWS = """
WITH win AS (SELECT max(date) - INTERVAL 768 HOUR AS cutoff FROM payments),
valid AS (SELECT user_id, date FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
signup AS (SELECT user_id, min(date) AS first_date FROM valid GROUP BY user_id),
rows_ AS (
  SELECT v.user_id, v.date, s.first_date,
    CASE WHEN EXISTS (SELECT 1 FROM valid b WHERE b.user_id = v.user_id
        AND b.date > v.date AND b.date <= v.date + INTERVAL 768 HOUR) THEN 0 ELSE 1 END AS churned
  FROM valid v JOIN signup s USING (user_id), win WHERE v.date <= win.cutoff
)
"""

CHURN_RATE_BY_CALENDAR_MONTH_SQL = _LABELLED_ROWS + """
SELECT CAST(month(make_timestamp(epoch_us(date))) AS BIGINT) AS calendar_month,
       count(*) AS rows, CAST(sum(churned) AS BIGINT) AS churned,
       sum(churned) / count(*) AS churn_rate
FROM rows_ GROUP BY 1
"""

CHURN_RATE_BY_TENURE_SQL = _LABELLED_ROWS + """
SELECT CAST((year(make_timestamp(epoch_us(date))) - year(make_timestamp(epoch_us(first_date)))) * 12
        + month(make_timestamp(epoch_us(date))) - month(make_timestamp(epoch_us(first_date))) AS BIGINT)
         AS months_since_signup,
       count(*) AS rows, CAST(sum(churned) AS BIGINT) AS churned,
       sum(churned) / count(*) AS churn_rate
FROM rows_ GROUP BY 1
"""

CHURN_TREND_BY_MONTH_SQL = """
WITH win AS (SELECT max(date) - INTERVAL 768 HOUR AS cutoff FROM payments),
valid AS (SELECT user_id, date FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
pairs AS (SELECT DISTINCT v.user_id, v.date FROM valid v, win WHERE v.date <= win.cutoff),
lab AS (
  SELECT p.*, CASE WHEN EXISTS (SELECT 1 FROM valid b WHERE b.user_id = p.user_id
      AND b.date > p.date AND b.date <= p.date + INTERVAL 768 HOUR) THEN 0 ELSE 1 END AS churned
  FROM pairs p
)
SELECT strftime(make_timestamp(epoch_us(date)), '%Y-%m') AS month, count(*) AS pairs,
       CAST(sum(churned) AS BIGINT) AS churned, sum(churned) / count(*) AS churn_rate
FROM lab GROUP BY 1
"""

SIGNUP_COHORT_RETENTION_SQL = """
WITH valid AS (SELECT user_id, make_timestamp(epoch_us(date)) AS d FROM payments
               WHERE user_id IS NOT NULL AND date IS NOT NULL),
signup AS (SELECT user_id, min(d) AS s FROM valid GROUP BY user_id),
t AS (
  SELECT v.user_id, strftime(s.s, '%Y-%m') AS cohort,
         (year(v.d) - year(s.s)) * 12 + month(v.d) - month(s.s) AS m
  FROM valid v JOIN signup s USING (user_id)
),
cells AS (SELECT cohort, m, count(DISTINCT user_id) AS users FROM t GROUP BY 1, 2),
sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM t GROUP BY 1)
SELECT c.cohort, CAST(c.m AS BIGINT) AS months_since_signup, c.users, s.cohort_users,
       c.users / s.cohort_users AS retention
FROM cells c JOIN sizes s USING (cohort)
"""

SUBSCRIPTION_SPELLS_SQL = """
WITH valid AS (SELECT user_id, date FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
times AS (SELECT user_id, date, count(*) AS n FROM valid GROUP BY 1, 2),
flagged AS (
  SELECT *, CASE WHEN lag(date) OVER w IS NULL
                   OR date - lag(date) OVER w > INTERVAL 768 HOUR THEN 1 ELSE 0 END AS s
  FROM times WINDOW w AS (PARTITION BY user_id ORDER BY date)
),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY date) AS spell FROM flagged)
SELECT user_id, CAST(spell AS BIGINT) AS spell, min(date) AS spell_start, max(date) AS spell_end,
       CAST(sum(n) AS BIGINT) AS payments
FROM numbered GROUP BY user_id, spell
"""

REACTIVATIONS_SQL = """
WITH times AS (SELECT DISTINCT user_id, date FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
p AS (SELECT user_id, date, lag(date) OVER (PARTITION BY user_id ORDER BY date) AS prev FROM times)
SELECT user_id, date AS payment_date, prev AS previous_payment_date,
       (epoch_us(date) - epoch_us(prev)) / 86400000000.0 AS gap_days
FROM p WHERE prev IS NOT NULL AND date - prev > INTERVAL 768 HOUR
"""

USER_CHURN_SUMMARY_SQL = """
WITH win AS (SELECT max(date) - INTERVAL 768 HOUR AS cutoff FROM payments),
valid AS (SELECT user_id, date FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
times AS (SELECT user_id, date, count(*) AS n FROM valid GROUP BY 1, 2),
flagged AS (
  SELECT t.*, CASE WHEN lag(date) OVER w IS NULL
                     OR date - lag(date) OVER w > INTERVAL 768 HOUR THEN 1 ELSE 0 END AS s,
         CASE WHEN t.date <= (SELECT cutoff FROM win) AND NOT EXISTS (
             SELECT 1 FROM valid b WHERE b.user_id = t.user_id AND b.date > t.date
               AND b.date <= t.date + INTERVAL 768 HOUR) THEN 1 ELSE 0 END AS ce
  FROM times t WINDOW w AS (PARTITION BY user_id ORDER BY date)
)
SELECT user_id, min(date) AS first_payment_date, max(date) AS last_payment_date,
       CAST(sum(n) AS BIGINT) AS payment_rows, CAST(sum(s) AS BIGINT) AS spells,
       CAST(sum(ce) AS BIGINT) AS churn_events,
       CASE WHEN max(date) <= (SELECT cutoff FROM win) THEN 'churned' ELSE 'open' END AS current_status
FROM flagged GROUP BY user_id
"""

HORIZON_SENSITIVITY_SQL = """
WITH h AS (SELECT unnest([7, 14, 28, 30, 31, 32, 35, 45, 60, 90]) AS horizon_days),
valid AS (SELECT user_id, date FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
ends AS (SELECT max(date) AS e FROM payments),
r AS (
  SELECT h.horizon_days, v.user_id, v.date,
    CASE WHEN EXISTS (SELECT 1 FROM valid b WHERE b.user_id = v.user_id AND b.date > v.date
         AND b.date <= v.date + h.horizon_days * INTERVAL 24 HOUR) THEN 0 ELSE 1 END AS churned
  FROM h, valid v, ends WHERE v.date <= ends.e - h.horizon_days * INTERVAL 24 HOUR
)
SELECT CAST(h.horizon_days AS BIGINT) AS horizon_days, CAST(count(r.date) AS BIGINT) AS rows,
       CAST(coalesce(sum(r.churned), 0) AS BIGINT) AS churned,
       CASE WHEN count(r.date) = 0 THEN NULL ELSE sum(r.churned) / count(r.date) END AS churn_rate
FROM h LEFT JOIN r USING (horizon_days) GROUP BY h.horizon_days
"""

LATE_LABEL_REVISIONS_SQL = """
WITH bounds AS (
  SELECT date_trunc('month', min(make_timestamp(epoch_us(loaded_at)))) AS m0,
         date_trunc('month', max(make_timestamp(epoch_us(loaded_at)))) AS m1 FROM payments
),
months AS (SELECT unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS m FROM bounds),
snap AS (
  SELECT m.m, p.user_id, p.date FROM months m JOIN payments p
    ON make_timestamp(epoch_us(p.loaded_at)) < m.m + INTERVAL 1 MONTH
),
cut AS (SELECT m, max(date) - INTERVAL 768 HOUR AS c FROM snap GROUP BY m),
pairs AS (
  SELECT DISTINCT s.m, s.user_id, s.date FROM snap s JOIN cut c USING (m)
  WHERE s.user_id IS NOT NULL AND s.date IS NOT NULL AND s.date <= c.c
),
lab AS (
  SELECT p.m,
    CASE WHEN EXISTS (SELECT 1 FROM snap b WHERE b.m = p.m AND b.user_id = p.user_id
        AND b.date > p.date AND b.date <= p.date + INTERVAL 768 HOUR) THEN 0 ELSE 1 END AS l_snap,
    CASE WHEN EXISTS (SELECT 1 FROM payments b WHERE b.user_id = p.user_id
        AND b.date > p.date AND b.date <= p.date + INTERVAL 768 HOUR) THEN 0 ELSE 1 END AS l_all
  FROM pairs p
)
SELECT strftime(m, '%Y-%m') AS snapshot_month, count(*) AS labelled,
       CAST(sum(CASE WHEN l_snap <> l_all THEN 1 ELSE 0 END) AS BIGINT) AS revised
FROM lab GROUP BY m
"""


def feature_table_path(spark: SparkSession) -> str:
    """Where the stored churn feature table lives in the shared folder."""
    return os.path.join(shared_dir(spark), "tables", "churn_feature_table")


def publish_feature_table(log: DataFrame, profiles: DataFrame, name: str, path: str) -> DataFrame:
    """Build the labelled feature table from a log whose ``date`` is text, and replace the catalog table ``name`` with it.

    Text without a zone is UTC, and text that is no time fails the job before
    the table changes.  Rows are stored ordered by user, then payment time.
    """
    payments = log.select("user_id", parse_instant(F.col("date")).alias("date"))
    with churn.stored_feature_table(payments, profiles) as table:
        return publish_table(table, name, path, ["user_id", "payment_date"])


def build_feature_table(spark: SparkSession, base_dir: str, out_path: str | None = None, **kw) -> DataFrame:
    """Build the labelled feature table, replace the stored copy, and read it back.

    Rows are stored ordered by user, then payment time.
    """
    payments = read_payments(spark, base_dir)
    profiles = read_profiles(spark, base_dir)
    table = churn.churn_feature_table(payments, profiles, **kw)
    return replace_table(table, out_path or feature_table_path(spark), order_by=["user_id", "payment_date"])


def churn_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_feature_table(spark, base_dir)


def observation_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.observation_window(read_payments(spark, base_dir))


def first_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.first_payment(read_payments(spark, base_dir))


def followup_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.followup_count(read_payments(spark, base_dir))


def normalize_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC wall-clock ``timestamp_ntz`` of payment and load times."""
    p = read_payments(spark, base_dir)
    return p.select("payment_id", to_utc_ntz("date").alias("payment_date"), to_utc_ntz("loaded_at").alias("loaded_at_utc"))


def churn_rate_by_calendar_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.churn_rate_by(read_payments(spark, base_dir), "calendar_month")


def churn_rate_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.churn_rate_by(read_payments(spark, base_dir), "months_since_signup")


def churn_trend_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.churn_trend_by_month(read_payments(spark, base_dir))


def signup_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.signup_cohort_retention(read_payments(spark, base_dir))


def subscription_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.subscription_spells(read_payments(spark, base_dir))


def reactivations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.reactivations(read_payments(spark, base_dir))


def user_churn_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_churn_summary(read_payments(spark, base_dir))


def horizon_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.horizon_sensitivity(read_payments(spark, base_dir))


def late_label_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_label_revisions(read_payments(spark, base_dir))


def approx_payment_gap_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_gap_quantiles(read_payments(spark, base_dir))


def approx_active_users_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_active_users_by_month(read_payments(spark, base_dir))


def churn_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.churn_labels(read_payments(spark, base_dir))

