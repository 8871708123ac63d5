"""Payment logs delivered as delimited text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.sources.tables import PAYMENTS

#: An unquoted empty field is NULL and a quoted one is empty text.
_NULL = "\x00"
_ZONE = r"(Z|[+-]\d\d:?\d\d)\z"


def parse_instant(text: Column) -> Column:
    """The instant that a text names; without a zone it is UTC.  Text that is no time fails the job."""
    instant = F.when(text.rlike(_ZONE), text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")
    unreadable = F.raise_error(F.concat(F.lit("not a time: "), text))
    return F.when(text.isNull() | instant.isNotNull(), instant).otherwise(unreadable)


def read_payment_export(spark: SparkSession, path: str) -> DataFrame:
    """The typed payment log from comma-separated text with a header line.

    Quotes inside quoted fields are doubled, and quoted fields may hold line
    breaks; each file is therefore read by one task, so a large log should come
    in many files.  Malformed numbers and times fail the job.
    """
    times = [f.name for f in PAYMENTS if isinstance(f.dataType, T.TimestampType)]
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in times else f.dataType) for f in PAYMENTS])
    rows = spark.read.schema(as_text).csv(
        path, header=True, mode="FAILFAST", quote='"', escape='"', multiLine=True, lineSep="\n", nullValue=_NULL, emptyValue=""
    )
    return rows.withColumns({c: parse_instant(F.col(c)) for c in times})
