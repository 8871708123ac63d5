"""Jobs over the stored labelled feature table: load, split and describe cohorts.

``*_SQL`` constants state the same results as SQL over tables named
``churn_examples``, ``payments`` and ``user_profiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import churn, encoding, splitting
from churnkit.session import checkpointed
from churnkit.sources.tables import read_examples, read_payments, read_profiles

# Users ranked by signup, ties by id, and their cohort; boundaries in doubles.
SPLIT_USERS_SQL = """
WITH u AS (SELECT user_id, min(payment_date) AS signup FROM churn_examples GROUP BY user_id),
r AS (SELECT *, row_number() OVER (ORDER BY signup, user_id) - 1 AS pos, count(*) OVER () AS n FROM u),
split_users AS (
  SELECT user_id, signup, pos,
    CASE WHEN pos < floor((1.0::DOUBLE - (0.2::DOUBLE + 0.1::DOUBLE)) * n) THEN 'train'
         WHEN pos < floor((1.0::DOUBLE - 0.2::DOUBLE) * n) THEN 'val' ELSE 'test' END AS split
  FROM r
)
"""

LOAD_FEATURE_TABLE_SQL = "SELECT * FROM churn_examples"

SIGNUP_RANK_SQL = SPLIT_USERS_SQL + "SELECT user_id, signup, CAST(pos AS BIGINT) AS position FROM split_users"

TIME_ORDERED_SPLIT_SQL = SPLIT_USERS_SQL + """
SELECT e.user_id, e.payment_date, e.is_churn, s.split FROM churn_examples e JOIN split_users s USING (user_id)
"""

SPLIT_SIZES_SQL = SPLIT_USERS_SQL + """,
names AS (SELECT unnest(['train', 'val', 'test']) AS split),
per AS (
  SELECT n.split,
    (SELECT count(*) FROM split_users s WHERE s.split = n.split) AS users,
    (SELECT count(*) FROM churn_examples e JOIN split_users s USING (user_id) WHERE s.split = n.split) AS rows
  FROM names n
)
SELECT split, users, rows FROM per
UNION ALL SELECT 'total', sum(users)::BIGINT, sum(rows)::BIGINT FROM per
"""

SPLIT_PERIODS_SQL = SPLIT_USERS_SQL + """
SELECT split, min(signup) AS first_signup, max(signup) AS last_signup FROM split_users GROUP BY split
"""

SCALE_POS_WEIGHT_SQL = SPLIT_USERS_SQL + """,
t AS (SELECT e.is_churn FROM churn_examples e JOIN split_users s USING (user_id) WHERE s.split = 'train')
SELECT count(*) FILTER (WHERE is_churn = 1) AS positives, count(*) FILTER (WHERE is_churn = 0) AS negatives,
  CASE WHEN count(*) FILTER (WHERE is_churn = 1) > 0
       THEN (count(*) FILTER (WHERE is_churn = 0))::DOUBLE / count(*) FILTER (WHERE is_churn = 1)
       ELSE 1.0 END AS scale_pos_weight
FROM t
"""

SPLIT_LABEL_BALANCE_SQL = SPLIT_USERS_SQL + """
SELECT s.split, count(*) AS rows, count(*) FILTER (WHERE e.is_churn = 1) AS positives,
  (count(*) FILTER (WHERE e.is_churn = 1))::DOUBLE / count(*) AS positive_rate
FROM churn_examples e JOIN split_users s USING (user_id) GROUP BY s.split
"""

ENCODE_CATEGORIES_SQL = """
WITH c AS (SELECT DISTINCT calendar_month AS v FROM churn_examples WHERE calendar_month IS NOT NULL),
s AS (SELECT DISTINCT signup_month AS v FROM churn_examples WHERE signup_month IS NOT NULL),
f AS (SELECT DISTINCT is_first_month AS v FROM churn_examples WHERE is_first_month IS NOT NULL),
cc AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM c),
sc AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM s),
fc AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM f)
SELECT e.user_id, e.payment_date,
  coalesce(cc.code, -1)::BIGINT AS calendar_month_code,
  coalesce(sc.code, -1)::BIGINT AS signup_month_code,
  coalesce(fc.code, -1)::BIGINT AS is_first_month_code
FROM churn_examples e
LEFT JOIN cc ON cc.v = e.calendar_month LEFT JOIN sc ON sc.v = e.signup_month
LEFT JOIN fc ON fc.v = e.is_first_month
"""

ASSEMBLE_FEATURES_SQL = SPLIT_USERS_SQL + """
SELECT e.user_id, e.payment_date, s.split, e.is_churn::DOUBLE AS label,
  [e.f_0, e.f_1, e.f_2, e.f_3, e.f_4, e.months_since_signup::DOUBLE, e.calendar_month::DOUBLE,
   e.signup_month::DOUBLE, e.is_first_month::DOUBLE] AS features
FROM churn_examples e JOIN split_users s USING (user_id)
"""

FEATURE_PROFILE_SQL = """
WITH long AS (
  SELECT status, 'f_0' AS feature, f_0::DOUBLE AS value FROM churn_examples
  UNION ALL SELECT status, 'f_1', f_1::DOUBLE FROM churn_examples
  UNION ALL SELECT status, 'f_2', f_2::DOUBLE FROM churn_examples
  UNION ALL SELECT status, 'f_3', f_3::DOUBLE FROM churn_examples
  UNION ALL SELECT status, 'f_4', f_4::DOUBLE FROM churn_examples
  UNION ALL SELECT status, 'months_since_signup', months_since_signup::DOUBLE FROM churn_examples
  UNION ALL SELECT status, 'calendar_month', calendar_month::DOUBLE FROM churn_examples
  UNION ALL SELECT status, 'signup_month', signup_month::DOUBLE FROM churn_examples
  UNION ALL SELECT status, 'is_first_month', is_first_month::DOUBLE FROM churn_examples
)
SELECT status, feature, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
  avg(value) AS mean, min(value) AS min, max(value) AS max
FROM long GROUP BY status, feature
"""


def load_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored labelled table, after checking its required columns."""
    return read_examples(spark, base_dir)


def _split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, splitting.UserSplit]:
    rows = read_examples(spark, base_dir)
    return rows, splitting.time_ordered_split(rows)


def signup_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    ranked, _ = splitting.signup_rank(read_examples(spark, base_dir))
    return ranked


def time_ordered_split(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, split = _split(spark, base_dir)
    return split.tag(rows).select("user_id", "payment_date", "is_churn", "split")


def split_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, split = _split(spark, base_dir)
    return splitting.split_sizes(rows, split)


def split_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    _, split = _split(spark, base_dir)
    return splitting.split_periods(split)


def scale_pos_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, split = _split(spark, base_dir)
    return splitting.scale_pos_weight(rows, split)


def split_label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, split = _split(spark, base_dir)
    counts = splitting.label_counts(rows, split)
    return counts.select("split", "rows", "positives", (F.col("positives") / F.col("rows")).alias("positive_rate"))


def encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return encoding.encode_categories(read_examples(spark, base_dir))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, split = _split(spark, base_dir)
    return encoding.assemble_features(split.tag(rows))


def feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return encoding.feature_profile(read_examples(spark, base_dir))


def payments_split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the feature table built from the log and describe each cohort.

    Rows are counted per user first, so the table is built once and no user's
    rows are brought together to learn their cohort.
    """
    table = churn.churn_feature_table(read_payments(spark, base_dir), read_profiles(spark, base_dir))
    per_user = checkpointed(
        table.groupBy("user_id").agg(
            F.min("payment_date").alias("payment_date"), F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_churn") == 1).alias("positives")
        )
    )
    split = splitting.time_ordered_split(per_user)
    per_rows = split.tag(per_user).groupBy("split").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("positives").cast("long").alias("positives")
    )
    per_users = split.users.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("users"), F.min("signup").alias("first_signup"), F.max("signup").alias("last_signup")
    )
    return per_users.join(per_rows, "split").select("split", "users", "rows", "positives", "first_signup", "last_signup")


def _payments_split_summary_sql() -> str:
    from churnkit.plans.payment_jobs import CHURN_FEATURE_TABLE_SQL

    body = CHURN_FEATURE_TABLE_SQL.strip().rsplit("ORDER BY", 1)[0]
    return f"""
WITH ft AS ({body}),
u AS (SELECT user_id, min(payment_date) AS signup FROM ft GROUP BY user_id),
r AS (SELECT *, row_number() OVER (ORDER BY signup, user_id) - 1 AS pos, count(*) OVER () AS n FROM u),
su AS (
  SELECT user_id, signup,
    CASE WHEN pos < floor((1.0::DOUBLE - (0.2::DOUBLE + 0.1::DOUBLE)) * n) THEN 'train'
         WHEN pos < floor((1.0::DOUBLE - 0.2::DOUBLE) * n) THEN 'val' ELSE 'test' END AS split
  FROM r
),
pu AS (SELECT split, count(*) AS users, min(signup) AS first_signup, max(signup) AS last_signup FROM su GROUP BY split),
pr AS (SELECT su.split, count(*) AS rows, count(*) FILTER (WHERE ft.is_churn = 1) AS positives
       FROM ft JOIN su USING (user_id) GROUP BY su.split)
SELECT pu.split, pu.users, pr.rows, pr.positives, pu.first_signup, pu.last_signup FROM pu JOIN pr USING (split)
"""


PAYMENTS_SPLIT_SUMMARY_SQL = _payments_split_summary_sql()
