"""Declared schemas of the project's tables and their readers.

Every reader passes a declared schema to ``spark.read``, so no file is
sampled for inference and a column of the wrong type fails the job instead
of silently changing meaning.  Readers select only what the schema names;
Catalyst then prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnkit.sources.versions import current_path

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("memo", T.StringType()),
    ]
)

USER_PROFILES = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(f"f_{i}", T.DoubleType()) for i in range(5)]
    + [T.StructField("updated_at", T.TimestampType())]
)

# The labelled churn feature table: the output of the feature job and the
# input of training.
FEATURE_TABLE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("payment_date", T.TimestampType()),
    ]
    + [T.StructField(f"f_{i}", T.DoubleType()) for i in range(5)]
    + [
        T.StructField("months_since_signup", T.LongType()),
        T.StructField("calendar_month", T.LongType()),
        T.StructField("signup_month", T.LongType()),
        T.StructField("is_first_month", T.LongType()),
        T.StructField("is_churn", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
FEATURE_COLUMNS = [f.name for f in FEATURE_TABLE.fields]

RISK_SCORES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("payment_date", T.TimestampType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

PLAN_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("plan", T.StringType()),
        T.StructField("monthly_price", T.DoubleType()),
    ]
)

SCHEMAS = {
    "payments": PAYMENTS,
    "user_profiles": USER_PROFILES,
    "churn_examples": FEATURE_TABLE,
    "risk_scores": RISK_SCORES,
    "plan_changes": PLAN_CHANGES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payments")


def read_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_profiles")


def read_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "risk_scores")


class MissingColumnsError(ValueError):
    """A stored table lacks columns a job requires."""


def _require(found: DataFrame, required: list[str], where: str) -> None:
    missing = [c for c in required if c not in found.columns]
    if missing:
        raise MissingColumnsError(f"feature table at {where} lacks columns: {', '.join(missing)}")


def catalog_feature_table(spark: SparkSession, name: str, required: list[str] | None = None) -> DataFrame:
    """A labelled feature table named in the catalog, after checking its required columns."""
    required = list(required or FEATURE_COLUMNS)
    found = spark.table(name)
    _require(found, required, name)
    return found.select(*required)


def load_feature_table(spark: SparkSession, path: str, required: list[str] | None = None) -> DataFrame:
    """Load a stored labelled feature table, checking required columns first.

    The file's own schema is read (footer only) and compared with the
    required columns before any data is touched; extra columns are dropped.
    """
    required = list(required or FEATURE_COLUMNS)
    path = current_path(spark, path)
    found = spark.read.parquet(path)
    _require(found, required, path)
    wanted = T.StructType([f for f in FEATURE_TABLE.fields if f.name in required])
    return spark.read.schema(wanted).parquet(path).select(*required)


def read_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored labelled feature table ``churn_examples`` under ``base_dir``."""
    return load_feature_table(spark, table_path(base_dir, "churn_examples"))
