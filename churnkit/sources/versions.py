"""Stored tables that are replaced as a whole and stay readable at every moment.

Each write goes to a new folder under ``_versions``.  When it is complete, an
empty file of the same name under ``_commits`` makes it current; until then,
and if the write fails, readers see the version before.  Older versions stay
until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _folder(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _last_commit(spark: SparkSession, path: str) -> str | None:
    fs, commits = _folder(spark, f"{path}/_commits")
    return max((entry.getPath().getName() for entry in fs.listStatus(commits)), default=None) if fs.exists(commits) else None


def current_path(spark: SparkSession, path: str) -> str:
    """The folder with the current version of the table at ``path``; ``path`` itself if it has no versions."""
    version = _last_commit(spark, path)
    return path if version is None else f"{path}/_versions/{version}"


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the new current version of the table at ``path``; returns its folder."""
    spark, last = df.sparkSession, _last_commit(df.sparkSession, path)
    version = f"{int(last.partition('-')[0]) + 1 if last else 1:08d}-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/_versions/{version}")
    fs, commit = _folder(spark, f"{path}/_commits/{version}")
    fs.create(commit, False).close()
    return f"{path}/_versions/{version}"
