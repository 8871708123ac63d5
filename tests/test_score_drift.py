"""Streamed score quantiles: exact counts, ranks within the bound, restarts and other batches."""

import bisect
import datetime as dt
import random

from churnkit.sources.tables import RISK_SCORES
from churnkit.streaming.score_drift import maintain_score_drift, quantile_rows, daily_sketches, read_score_drift


def made_up_scores(n):
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 1)
    for i in range(n):
        scored = start + dt.timedelta(hours=rng.randrange(72))
        yield (i, start, rng.choice(["2024.04", "b/c =", ""]), None if i % 50 == 0 else round(rng.random() ** 3, 3), scored)


def check(rows, scores):
    groups = {}
    for _, _, version, score, scored in scores:
        if score is not None:
            groups.setdefault((version, scored.date()), []).append(score)
    assert len(rows) == 7 * len(groups)
    for r in rows:
        values = sorted(groups[r.model_version, r.day])
        n, low, high = len(values), bisect.bisect_left(values, r.value) + 1, bisect.bisect_right(values, r.value)
        slack = max(1, 0.001 * n)
        assert r.scores == n and low <= high
        assert low <= r.q * n + slack and high >= r.q * n - slack


def test_restarts_and_batches_do_not_matter(spark, tmp_path):
    scores = list(made_up_scores(6000))
    for name, cuts in (("many", [0, 500, 2500, 2600, 6000]), ("one", [0, 6000])):
        incoming, output, progress = (f"{tmp_path}/{name}/{d}" for d in ("incoming", "output", "progress"))
        for a, b in zip(cuts, cuts[1:]):
            spark.createDataFrame(scores[a:b], RISK_SCORES).coalesce(2).write.mode("append").parquet(incoming)
            stream = spark.readStream.schema(RISK_SCORES).option("maxFilesPerTrigger", 1).parquet(incoming)
            maintain_score_drift(stream, output, progress)
        check(read_score_drift(spark, output).collect(), scores)


def test_ranks_of_a_large_day(spark):
    rows = spark.range(400_000).selectExpr(
        "id user_id", "timestamp '2024-03-01 00:00:00' payment_date", "'a' model_version", "rand(5) score", "timestamp '2024-03-01 12:00:00' scored_at"
    ).cache()
    check(quantile_rows(daily_sketches(rows)).collect(), rows.collect())
