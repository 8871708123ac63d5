"""Category codes for more distinct values than a dictionary on one machine should hold."""

from pyspark.sql import functions as F

from churnkit.operators.encoding import encode_categories


def test_many_distinct_values(spark):
    df = spark.range(100_000).select(F.col("id").alias("key"), (F.col("id") * 3).alias("plan"))
    df = df.unionByName(spark.createDataFrame([(-1, None), (-2, 6)], "key long, plan long"))
    coded = encode_categories(df, ["plan"], ["key"])
    assert coded.count() == 100_002
    assert coded.where("key >= 0 and plan_code <> key").count() == 0
    assert {r["key"]: r["plan_code"] for r in coded.where("key < 0").collect()} == {-1: -1, -2: 2}
