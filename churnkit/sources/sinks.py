"""Writers: full replacement of stored tables and append-only run records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnkit.sources.versions import write_version


def replace_table(df: DataFrame, path: str, order_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` in full and return a reader of it.

    With ``order_by`` the rows are stored in that order: a global sort, whose
    range partitioning splits heavy keys across tasks.  Returning a fresh
    read of the written files cuts the lineage of the job that produced it.
    If the write fails, the table keeps its old rows; see
    :mod:`churnkit.sources.versions`.
    """
    written = write_version(df.orderBy(*order_by) if order_by else df, path)
    return df.sparkSession.read.schema(df.schema).parquet(written)


def publish_table(df: DataFrame, name: str, path: str, order_by: list[str] | None = None) -> DataFrame:
    """Replace the rows of the catalog table ``name`` in full; its versions are stored under ``path``.

    The name is switched to the new rows once they are all written, so a
    failed run leaves the old ones.  The columns of a table may not change.
    """
    spark = df.sparkSession
    known = spark.catalog.tableExists(name)
    if known and [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in df.schema]:
        raise ValueError(f"table {name} has other columns")
    written = write_version(df.orderBy(*order_by) if order_by else df, path)
    if known:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{written}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, written, "parquet", df.schema)
    return spark.table(name)


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a table or folder, keeping everything written before."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
