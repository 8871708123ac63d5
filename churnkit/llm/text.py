"""Column expressions shared by the text operators, and storage of intermediate tables.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return; lower-casing touches A to Z only, so the
expressions here and the byte-level code of :mod:`churnkit.llm.words` agree.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.session import scratch_path

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[ \\t-\\r]+"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The words of a text; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def lines_of(text: Column) -> Column:
    """The lines of a text; one empty line for a null or empty text."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps neither recompute nor lose it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside hand at most ``rows`` rows at a time to Python, which bounds the memory that long texts take."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
