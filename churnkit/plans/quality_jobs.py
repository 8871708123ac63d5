"""Data-quality jobs over the payment log and the versioned profiles.

``*_SQL`` constants state the same results as SQL over tables named
``payments`` and ``user_profiles``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import quality
from churnkit.session import shared_dir
from churnkit.sources.sinks import replace_table
from churnkit.sources.tables import read_payments, read_profiles

DEDUPE_PAYMENTS_SQL = "SELECT DISTINCT * FROM payments"

PAYMENT_QUALITY_REPORT_SQL = """
SELECT count(*) AS rows,
  count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
  count(*) FILTER (WHERE date IS NULL) AS null_date,
  count(*) FILTER (WHERE amount IS NULL) AS null_amount,
  count(*) FILTER (WHERE currency IS NULL) AS null_currency,
  count(*) - count(DISTINCT payment_id) AS redelivered_rows,
  count(DISTINCT payment_id) FILTER (WHERE user_id IS NOT NULL AND date IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT user_id, date FROM payments
                             WHERE user_id IS NOT NULL AND date IS NOT NULL)) AS double_bookings,
  count(*) FILTER (WHERE currency IS NOT NULL AND NOT regexp_full_match(currency, '[A-Z]{3}')) AS bad_currency,
  count(*) FILTER (WHERE date IS NOT NULL AND epoch_us(loaded_at) - epoch_us(date) > 86400000000) AS late_rows
FROM payments
"""

QUARANTINE_BAD_PAYMENTS_SQL = """
SELECT DISTINCT payment_id, user_id, date, loaded_at,
  CASE WHEN user_id IS NULL THEN 'missing_user' ELSE 'missing_date' END AS reason
FROM payments WHERE user_id IS NULL OR date IS NULL
"""

DOUBLE_CHARGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL)
SELECT user_id, date AS payment_date, count(*) AS payments, sum(amount) AS amount_total
FROM r GROUP BY user_id, date HAVING count(*) >= 2
"""

LATEST_USER_PROFILE_SQL = """
SELECT user_id, f_0, f_1, f_2, f_3, f_4, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC,
    f_0 DESC NULLS LAST, f_1 DESC NULLS LAST, f_2 DESC NULLS LAST, f_3 DESC NULLS LAST,
    f_4 DESC NULLS LAST) AS rn
  FROM user_profiles) WHERE rn = 1
"""

PROFILE_COVERAGE_SQL = """
WITH payers AS (SELECT DISTINCT user_id FROM payments WHERE user_id IS NOT NULL),
profiled AS (SELECT user_id, count(*) AS k FROM user_profiles GROUP BY user_id)
SELECT (SELECT count(*) FROM payers) AS paying_users,
  (SELECT count(*) FROM payers WHERE user_id IN (SELECT user_id FROM profiled)) AS with_profile,
  (SELECT count(*) FROM payers WHERE user_id NOT IN (SELECT user_id FROM profiled)) AS without_profile,
  (SELECT count(*) FROM profiled WHERE user_id NOT IN (SELECT user_id FROM payers)) AS profile_only_users,
  (SELECT count(*) FROM profiled WHERE k >= 2) AS multi_version_users
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH b AS (
  SELECT payment_id, CASE
    WHEN date IS NULL THEN 'no_date'
    WHEN epoch_us(loaded_at) - epoch_us(date) < 0 THEN 'before_date'
    WHEN epoch_us(loaded_at) - epoch_us(date) < 3600000000 THEN 'under_1h'
    WHEN epoch_us(loaded_at) - epoch_us(date) < 86400000000 THEN '1h_to_1d'
    WHEN epoch_us(loaded_at) - epoch_us(date) < 7 * 86400000000 THEN '1d_to_7d'
    WHEN epoch_us(loaded_at) - epoch_us(date) < 30 * 86400000000 THEN '7d_to_30d'
    ELSE 'over_30d' END AS band
  FROM payments)
SELECT band, count(*) AS rows, count(DISTINCT payment_id) AS payments FROM b GROUP BY band
"""


def dedupe_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dedupe_payments(read_payments(spark, base_dir))


def payment_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.payment_quality_report(read_payments(spark, base_dir))


def quarantine_bad_payments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write quarantined records and the clean log; return the quarantined rows."""
    out_dir = out_dir or os.path.join(shared_dir(spark), "tables")
    bad, clean = quality.split_bad_payments(read_payments(spark, base_dir))
    replace_table(clean, os.path.join(out_dir, "payments_clean"))
    return replace_table(bad, os.path.join(out_dir, "payments_quarantine"))


def double_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.double_charges(read_payments(spark, base_dir))


def latest_user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.latest_user_profile(read_profiles(spark, base_dir))


def profile_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.profile_coverage(read_payments(spark, base_dir), read_profiles(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_arrival_report(read_payments(spark, base_dir))
