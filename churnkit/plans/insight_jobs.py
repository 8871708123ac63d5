"""Jobs that explain revenue and churn: movements, plans and prices, profile bands, feature drift.

``*_SQL`` constants state the same results as SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import churn, distributions, lifecycle, revenue
from churnkit.plans.payment_jobs import CHURN_FEATURE_TABLE_SQL, CHURN_LABELS_SQL, SUBSCRIPTION_SPELLS_SQL
from churnkit.sources.tables import read_examples, read_payments, read_profiles, read_table

MONTHLY_REVENUE_MOVEMENTS_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (payment_id) user_id, amount, make_timestamp(epoch_us(date)) AS d,
    coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'UNKNOWN') AS currency
  FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL
),
a AS (SELECT user_id, currency, year(d) * 12 + month(d) - 1 AS m, sum(amount) AS rev FROM r GROUP BY ALL),
f AS (SELECT user_id, currency, min(m) AS first_m FROM a GROUP BY ALL),
parts AS (
  SELECT a.currency, a.m, a.rev, CASE WHEN a.m = first_m THEN a.rev END AS fresh,
    CASE WHEN a.m > first_m AND p.m IS NULL THEN a.rev END AS back,
    CASE WHEN a.rev > p.rev THEN a.rev - p.rev END AS more, CASE WHEN a.rev < p.rev THEN p.rev - a.rev END AS less,
    NULL AS lost
  FROM a JOIN f USING (user_id, currency)
  LEFT JOIN a p ON p.user_id = a.user_id AND p.currency = a.currency AND p.m = a.m - 1
  UNION ALL
  SELECT a.currency, a.m + 1, NULL, NULL, NULL, NULL, NULL, a.rev
  FROM a LEFT JOIN a n ON n.user_id = a.user_id AND n.currency = a.currency AND n.m = a.m + 1
  WHERE n.m IS NULL AND a.m < (SELECT max(m) FROM a)
)
SELECT currency, printf('%04d-%02d', m // 12, m % 12 + 1) AS month, round(coalesce(sum(rev), 0), 2) AS revenue,
  round(coalesce(sum(fresh), 0), 2) AS new_revenue, round(coalesce(sum(back), 0), 2) AS returned,
  round(coalesce(sum(more), 0), 2) AS expansion, round(coalesce(sum(less), 0), 2) AS contraction,
  round(coalesce(sum(lost), 0), 2) AS lost
FROM parts GROUP BY currency, m
"""

CHURN_BY_PLAN_AND_PRICE_SQL = rf"""
WITH labels_ AS ({CHURN_LABELS_SQL}),
times AS (SELECT DISTINCT user_id, date FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
steps AS (SELECT user_id, date, lag(date) OVER (PARTITION BY user_id ORDER BY date) AS before FROM times),
terms AS (
  SELECT user_id, changed_at, plan, monthly_price FROM plan_changes
  QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
),
priced AS (
  SELECT s.*, t.plan, t.monthly_price AS price FROM steps s
  ASOF LEFT JOIN terms t ON s.user_id = t.user_id AND s.date >= t.changed_at
),
x AS (
  SELECT coalesce(nullif(lower(regexp_replace(p.plan, '^\s+|\s+$', '', 'g')), ''), 'unknown') AS plan, l.is_churn,
    CASE WHEN p.before IS NULL THEN 'first' WHEN p.price > o.price THEN 'up' WHEN p.price < o.price THEN 'down'
         WHEN p.price = o.price THEN 'same' ELSE 'unknown' END AS price_change
  FROM labels_ l JOIN priced p ON p.user_id = l.user_id AND p.date = l.payment_date
  LEFT JOIN priced o ON o.user_id = p.user_id AND o.date = p.before
)
SELECT plan, price_change, count(*) AS pairs, sum(is_churn)::BIGINT AS churned, sum(is_churn) / count(*) AS churn_rate
FROM x GROUP BY ALL
"""

COHORT_CHURN_BY_PROFILE_BAND_SQL = f"""
WITH labels_ AS ({CHURN_LABELS_SQL}),
signup AS (SELECT user_id, strftime(make_timestamp(epoch_us(min(date))), '%Y-%m') AS cohort FROM payments GROUP BY user_id),
u AS (SELECT user_id, count(*) AS pairs, sum(is_churn)::BIGINT AS churned FROM labels_ GROUP BY user_id),
latest AS (
  SELECT * FROM user_profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC,
    f_0 DESC NULLS LAST, f_1 DESC NULLS LAST, f_2 DESC NULLS LAST, f_3 DESC NULLS LAST, f_4 DESC NULLS LAST) = 1
),
long AS (
  SELECT u.*, cohort, unnest(['f_0', 'f_1', 'f_2', 'f_3', 'f_4']) AS feature, unnest([f_0, f_1, f_2, f_3, f_4]) AS v
  FROM u JOIN signup USING (user_id) LEFT JOIN latest USING (user_id)
),
banded AS (
  SELECT *, CASE WHEN v IS NULL THEN -1 ELSE 10 * (rank() OVER (PARTITION BY feature, v IS NULL ORDER BY v) - 1)
    // count(*) OVER (PARTITION BY feature, v IS NULL) END AS band
  FROM long
)
SELECT cohort, feature, band, count(*) AS users, sum(pairs)::BIGINT AS pairs, sum(churned)::BIGINT AS churned,
  sum(churned) / sum(pairs) AS churn_rate
FROM banded GROUP BY ALL
"""

_TERMS_SQL = """SELECT user_id, changed_at, monthly_price,
    coalesce(nullif(lower(regexp_replace(plan, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS plan
  FROM plan_changes QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1"""

POINT_IN_TIME_FEATURES_SQL = f"""
WITH labels_ AS ({CHURN_LABELS_SQL}),
terms AS ({_TERMS_SQL}),
versions AS (
  SELECT * FROM user_profiles QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY
    f_0 DESC NULLS LAST, f_1 DESC NULLS LAST, f_2 DESC NULLS LAST, f_3 DESC NULLS LAST, f_4 DESC NULLS LAST) = 1
),
times AS (SELECT DISTINCT user_id, date FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
steps AS (
  SELECT *, lag(date) OVER w AS before, min(date) OVER w AS signup, row_number() OVER w - 1 AS earlier
  FROM times WINDOW w AS (PARTITION BY user_id ORDER BY date)
),
known AS (
  SELECT *, sum(CASE WHEN date - before > INTERVAL 768 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY date) AS breaks FROM steps
)
SELECT l.user_id, l.payment_date, f_0, f_1, f_2, f_3, f_4, coalesce(t.plan, 'unknown') AS plan, t.monthly_price,
  date_diff('month', make_timestamp(epoch_us(signup)), make_timestamp(epoch_us(date))) AS months_since_signup,
  earlier AS earlier_payments, breaks::BIGINT AS earlier_breaks,
  (epoch_us(date) - epoch_us(before)) / 86400000000.0 AS days_since_previous, is_churn
FROM labels_ l JOIN known k ON k.user_id = l.user_id AND k.date = l.payment_date
ASOF LEFT JOIN versions v ON v.user_id = l.user_id AND l.payment_date >= v.updated_at
ASOF LEFT JOIN terms t ON t.user_id = l.user_id AND l.payment_date >= t.changed_at
"""

SUBSCRIPTION_SURVIVAL_SQL = f"""
WITH spells AS ({SUBSCRIPTION_SPELLS_SQL}),
terms AS ({_TERMS_SQL}),
x AS (
  SELECT coalesce(t.plan, 'unknown') AS plan, spell_end <= (SELECT max(date) - INTERVAL 768 HOUR FROM payments) AS done,
    date_diff('month', make_timestamp(epoch_us(spell_start)), make_timestamp(epoch_us(spell_end))) AS months
  FROM spells s ASOF LEFT JOIN terms t ON t.user_id = s.user_id AND s.spell_start >= t.changed_at
),
k AS (SELECT plan, unnest(range(0, max(months) + 1)) AS months FROM x GROUP BY plan),
r AS (
  SELECT k.plan, k.months, count(*) AS at_risk, count(*) FILTER (done AND x.months = k.months) AS ended
  FROM k JOIN x ON x.plan = k.plan AND x.months >= k.months GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan ORDER BY months) AS survival FROM r
"""

_LONG = """SELECT {side} AS side, unnest(['f_0', 'f_1', 'f_2', 'f_3', 'f_4', 'months_since_signup', 'calendar_month',
    'signup_month', 'is_first_month']) AS feature, unnest([f_0, f_1, f_2, f_3, f_4, months_since_signup, calendar_month,
    signup_month, is_first_month]::DOUBLE[]) AS v FROM {table}"""

TRAINING_SERVING_SKEW_SQL = f"""
WITH now_ AS ({CHURN_FEATURE_TABLE_SQL}),
long AS ({_LONG.format(side=0, table="churn_examples")} UNION ALL {_LONG.format(side=1, table="now_")}),
n AS (
  SELECT feature, count(*) FILTER (side = 0) AS train_rows, count(*) FILTER (side = 1) AS current_rows,
    count(*) FILTER (side = 0 AND v IS NULL) AS train_nulls, count(*) FILTER (side = 1 AND v IS NULL) AS current_nulls
  FROM long GROUP BY feature
),
c AS (
  SELECT feature, v, count(*) FILTER (side = 0) / nullif(any_value(train_rows - train_nulls), 0) AS a,
    count(*) FILTER (side = 1) / nullif(any_value(current_rows - current_nulls), 0) AS b
  FROM long JOIN n USING (feature) WHERE v IS NOT NULL GROUP BY feature, v
),
s AS (SELECT *, sum(a - b) OVER (PARTITION BY feature ORDER BY v) AS gap FROM c),
d AS (
  SELECT feature, CASE WHEN feature IN ('calendar_month', 'signup_month', 'is_first_month')
    THEN sum(abs(a - b)) / 2 ELSE max(abs(gap)) END AS distance FROM s GROUP BY feature
)
SELECT feature, train_rows, current_rows, train_nulls, current_nulls, distance FROM n LEFT JOIN d USING (feature)
"""


def monthly_revenue_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.monthly_revenue_movements(read_payments(spark, base_dir))


def churn_by_plan_and_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.churn_by_plan_and_price(read_payments(spark, base_dir), read_table(spark, base_dir, "plan_changes"))


def point_in_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """A training table without hindsight: what was known at each payment, and its churn label."""
    return lifecycle.point_in_time_features(
        read_payments(spark, base_dir), read_profiles(spark, base_dir), read_table(spark, base_dir, "plan_changes")
    )


def subscription_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long subscriptions last, by the plan they started on."""
    return lifecycle.subscription_survival(read_payments(spark, base_dir), read_table(spark, base_dir, "plan_changes"))


def cohort_churn_by_profile_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.cohort_churn_by_profile_band(read_payments(spark, base_dir), read_profiles(spark, base_dir))


def training_serving_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored training table against features built now from payments and profiles."""
    now = churn.churn_feature_table(read_payments(spark, base_dir), read_profiles(spark, base_dir))
    return distributions.feature_skew(read_examples(spark, base_dir), now)
