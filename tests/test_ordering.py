"""Global positions and running sums agree with a plain sort, also under heavy ties."""

import random

from pyspark.sql import functions as F

from churnkit.operators.metrics import precision_at_k, ranking_metrics
from churnkit.operators.ordering import descending_prefix_sums, global_positions


def test_positions_are_a_dense_sorted_numbering(spark):
    rng = random.Random(3)
    # Made-up rows: a third share one score, to exercise a heavy tie.
    rows = [(i, 0.5 if i % 3 == 0 else round(rng.random(), 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, score double").repartition(7)
    ranked, n = global_positions(df, [F.col("score").desc(), F.col("id").asc()])
    got = {r["id"]: r["position"] for r in ranked.collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert n == len(rows)
    assert [got[r[0]] for r in expected] == list(range(len(rows)))


def test_prefix_sums_match_a_sorted_scan(spark):
    rng = random.Random(5)
    rows = [("a" if i % 2 else "b", round(rng.random(), 4), rng.randint(0, 3)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, s double, v long").groupBy("g", "s").agg(F.sum("v").alias("v"))
    out = descending_prefix_sums(df, ["g"], "s", ["v"], bins=16).collect()
    for g in ("a", "b"):
        mine = sorted(((r["s"], r["v_cum"]) for r in out if r["g"] == g), reverse=True)
        total = 0
        for s, cum in mine:
            total += sum(v for gg, ss, v in rows if gg == g and ss == s)
            assert cum == total


def test_metrics_on_small_known_cases(spark):
    cases = [
        ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], 5 / 6, 3 / 4),
        ([1, 1, 0, 0, 1, 0], [0.9, 0.5, 0.5, 0.5, 0.2, 0.1], 7 / 10, 2 / 3),
        ([1, 0, 0, 0], [0.5, 0.5, 0.5, 0.5], 1 / 4, 1 / 2),
        ([0, 0, 0], [0.2, 0.3, 0.4], 0.0, None),
    ]
    for labels, scores, ap, auc in cases:
        df = spark.createDataFrame([("x", y, s) for y, s in zip(labels, scores)], "split string, is_churn long, score double")
        m = ranking_metrics(df, ["split"]).first()
        assert abs(m["average_precision"] - ap) < 1e-12
        assert (m["roc_auc"] is None) if auc is None else abs(m["roc_auc"] - auc) < 1e-12


def test_precision_in_the_top_fraction(spark):
    """Cohorts made up for the test: a tie at the cut, an inexact product, repeated rows and a single row."""
    tie = [("tie", i, int(i in (2, 5)), 0.9 if i < 2 else 0.4) for i in range(12)]
    hundred = [("hundred", i, int(i % 4 == 0), 1 - i / 200) for i in range(100)]
    repeated = [("repeated", 7, 1, 0.6)] * 5 + [("repeated", 8, 0, 0.2)] * 15
    rows = tie + hundred + repeated + [("single", 1, 0, 0.3)]
    df = spark.createDataFrame(rows, "split string, user_id long, is_churn long, score double").repartition(5)
    got = {r["split"]: (r["top_rows"], r["precision"]) for r in precision_at_k(df, ["split"], [0.29], tie_break=["user_id"]).collect()}
    # 0.29 * 100 is a little under 29 in doubles, so 28 rows count.
    assert got == {"tie": (3, 1 / 3), "hundred": (28, 7 / 28), "repeated": (5, 1.0), "single": (1, 0.0)}
