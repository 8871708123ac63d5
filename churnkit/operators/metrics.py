"""Ranking metrics of a churn score: average precision, ROC-AUC, precision@k.

Rows are first grouped by distinct score, so heavy ties collapse into one
row before any ordering.  With ``p``/``q`` the positives/negatives of a
score group, ``TP``/``FP`` their running sums from the top score down
(including the group) and ``P``/``N`` the totals:

* average precision = ``sum(p * TP / (TP + FP)) / P`` (0.0 when ``P = 0``);
  the step-wise form, not the trapezoidal area;
* ROC-AUC = ``sum(q * (TP - p / 2)) / (P * N)``, so tied positive/negative
  pairs count one half (NULL when a class is absent).

Precision@k keeps the ``max(1, floor(k * n))`` highest-scoring rows of each
group, ties broken by caller-given columns, and takes their share of
positives.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.ordering import descending_prefix_sums, global_positions

#: Approximate quantiles are off by at most one in this many rows.
QUANTILE_ACCURACY = 10_000


def _score_groups(df: DataFrame, groups: list[str], score: str, label: str) -> DataFrame:
    return (
        df.where(F.col(label).isin(0, 1))
        .groupBy(*groups, score)
        .agg(F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_q"))
    )


def ranking_metrics(
    df: DataFrame,
    groups: list[str],
    score: str = "score",
    label: str = "is_churn",
    bins: int = 4096,
    lo: float = 0.0,
    hi: float = 1.0,
) -> DataFrame:
    """Per group: ``rows``, ``positives``, ``average_precision``, ``roc_auc``."""
    g = _score_groups(df, groups, score, label)
    cum = descending_prefix_sums(g, groups, score, ["_p", "_q"], bins=bins, lo=lo, hi=hi)
    tp, fp = F.col("_p_cum").cast("double"), F.col("_q_cum").cast("double")
    per = cum.groupBy(*groups).agg(
        F.sum(F.col("_p") + F.col("_q")).cast("long").alias("rows"),
        F.sum("_p").cast("long").alias("positives"),
        F.sum("_q").cast("long").alias("_n"),
        F.sum(F.col("_p") * tp / (tp + fp)).alias("_ap"),
        F.sum(F.col("_q") * (tp - F.col("_p") / F.lit(2.0))).alias("_auc"),
    )
    return per.select(
        *groups,
        "rows",
        "positives",
        F.when(F.col("positives") > 0, F.col("_ap") / F.col("positives")).otherwise(F.lit(0.0)).alias("average_precision"),
        F.when((F.col("positives") > 0) & (F.col("_n") > 0), F.col("_auc") / (F.col("positives") * F.col("_n"))).alias(
            "roc_auc"
        ),
    )


def top_rows(n: int, k: float) -> int:
    """Size of the top fraction ``k`` of ``n`` rows, at least one (doubles)."""
    return max(1, int(math.floor(k * n)))


def _cuts(rows: DataFrame, groups: list[str], ks: list[float], score: str) -> DataFrame | None:
    """Per group and ``k``: ``top_rows``, and scores ``_low`` and ``_high`` between which the last of them lies.

    Approximate quantiles bracket the score at the cut, and counts of the rows
    above and from it on prove the bracket; one that fails is widened.
    ``_above`` of the top rows score above ``_high``.
    """
    spark, margin = rows.sparkSession, 4 / QUANTILE_ACCURACY
    types = "".join(f"{g} {rows.schema[g].dataType.simpleString()}, " for g in groups)
    schema = f"{types}k double, top_rows long, _low double, _high double, _above long"
    value, proven = F.col(score), []
    open_ks: list[float] = sorted({float(k) for k in ks})
    done: set[tuple] = set()
    while open_ks:
        shares = [min(1.0, max(0.0, 1 - k + side * margin)) for k in open_ks for side in (-1, 1)]
        quantiles = F.percentile_approx(score, F.array(*map(F.lit, shares)), QUANTILE_ACCURACY)
        tried = []
        for r in rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), quantiles.alias("_q")).collect():
            for i, k in enumerate(open_ks):
                low, high = (r["_q"][2 * i + side] if 0 < shares[2 * i + side] < 1 else (-math.inf, math.inf)[side] for side in (0, 1))
                tried.append((*(r[g] for g in groups), k, top_rows(r["_n"], k), low, high, 0))
        if not tried:
            return None
        cut = F.broadcast(spark.createDataFrame(tried, schema).drop("_above"))  # one row per group and k
        counts = rows.join(cut, groups).groupBy(*groups, "k", "top_rows", "_low", "_high").agg(
            F.count_if(value > F.col("_high")).alias("_above"), F.count_if(value >= F.col("_low")).alias("_reach")
        )
        found = [r for r in counts.collect() if margin >= 1 or r["_above"] < r["top_rows"] <= r["_reach"]]
        fresh = [r for r in found if tuple(r)[: len(groups) + 1] not in done]
        proven += [tuple(r)[:-1] for r in fresh]
        done |= {tuple(r)[: len(groups) + 1] for r in fresh}
        open_ks = sorted({t[len(groups)] for t in tried if t[: len(groups) + 1] not in done})
        margin *= 16
    return spark.createDataFrame(proven, schema)


def top_fraction(
    df: DataFrame, groups: list[str], ks: list[float], score: str = "score", tie_break: list[str] | None = None
) -> DataFrame | None:
    """The ``max(1, floor(k * n))`` highest-scoring rows of each group, with ``k`` and ``top_rows``; None without rows.

    Only rows whose scores lie close to the cut are sorted, by score and then
    ``tie_break``; all above it are taken as they are.  Null scores come last.
    """
    keys = groups or ["_all"]
    ordered = df.withColumns({"_score": F.coalesce(F.col(score).cast("double"), F.lit(-math.inf))} | ({} if groups else {"_all": F.lit(0)}))
    cuts = _cuts(ordered.select(*keys, "_score"), keys, ks, "_score")
    if cuts is None:
        return None
    placed = ordered.join(F.broadcast(cuts), keys)  # one row per group and k
    near = placed.where(F.col("_score").between(F.col("_low"), F.col("_high")))
    order = [F.col(c) for c in (*keys, "k")] + [F.col("_score").desc()] + [F.col(c).asc() for c in tie_break or []]
    ranked, _ = global_positions(near, order, "_position")
    starts = ranked.groupBy(*keys, "k").agg(F.min("_position").alias("_start"))
    last = ranked.join(F.broadcast(starts), [*keys, "k"]).where(F.col("_position") - F.col("_start") < F.col("top_rows") - F.col("_above"))
    columns = [*df.columns, "k", "top_rows"]
    return placed.where(F.col("_score") > F.col("_high")).select(*columns).unionByName(last.select(*columns))


def precision_at_k(
    df: DataFrame,
    groups: list[str],
    ks: list[float],
    score: str = "score",
    label: str = "is_churn",
    tie_break: list[str] | None = None,
) -> DataFrame:
    """Per group and ``k``: ``top_rows`` and the share of positives among them."""
    top = top_fraction(df.select(*groups, score, label, *(tie_break or [])), groups, ks, score, tie_break)
    if top is None:
        types = "".join(f"{g} {df.schema[g].dataType.simpleString()}, " for g in groups)
        return df.sparkSession.createDataFrame([], f"{types}k double, top_rows bigint, precision double")
    hits = top.groupBy(*groups, "k", "top_rows").agg(F.count_if(F.col(label) == 1).alias("_hits"))
    return hits.select(*groups, "k", "top_rows", (F.col("_hits") / F.col("top_rows")).alias("precision"))


REPORT_COLUMNS = [
    "pr_auc_val",
    "roc_auc_val",
    "pr_auc_test",
    "roc_auc_test",
    "precision_at_5_val",
    "precision_at_5_test",
    "precision_at_10_val",
    "precision_at_10_test",
]


def evaluation_report(scored: DataFrame, score: str = "score", label: str = "is_churn", tie_break: list[str] | None = None) -> DataFrame:
    """One row of eight metrics on the ``val`` and ``test`` cohorts (NULL when empty)."""
    rows = scored.where(F.col("split").isin("val", "test"))
    rm = ranking_metrics(rows, ["split"], score, label)
    pk = precision_at_k(rows, ["split"], [0.05, 0.10], score, label, tie_break or ["user_id", "payment_date"])
    spark = scored.sparkSession
    cells = rm.select(
        F.concat(F.lit("pr_auc_"), "split").alias("metric"), F.col("average_precision").alias("value")
    ).unionByName(rm.select(F.concat(F.lit("roc_auc_"), "split").alias("metric"), F.col("roc_auc").alias("value")))
    cells = cells.unionByName(
        pk.select(
            F.concat(F.lit("precision_at_"), F.round(F.col("k") * 100).cast("int").cast("string"), F.lit("_"), "split").alias("metric"),
            F.col("precision").alias("value"),
        )
    )
    axis = spark.createDataFrame([(c,) for c in REPORT_COLUMNS], "metric string")
    wide = axis.join(cells, "metric", "left").groupBy().pivot("metric", REPORT_COLUMNS).agg(F.first("value"))
    return wide.select(*[F.col(c).cast("double") for c in REPORT_COLUMNS])
