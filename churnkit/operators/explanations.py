"""The share of every feature in a churn score: exact Shapley values of a boosted tree model.

A leaf adds its value to a row's log-odds if the row meets the leaf's
conditions on every feature.  A feature that is not known yet lets the row
pass with the share of training weight that went that way.  With ``m`` (1 or 0)
for a met condition and ``w`` for its share, the leaf's expected value is a
product over its features, and the Shapley value of feature ``f`` is

    value * (m_f - w_f) * integral over t in [0, 1] of the product of w_g + t (m_g - w_g), g other than f.

The product is a polynomial in ``t``, so a Gauss-Legendre rule with enough
points integrates it exactly.  It depends only on which conditions are met, so
it is computed once for each pattern among a batch of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.boosting import BoostedTreesModel, Tree


@dataclass
class Leaf:
    """A leaf's value, the features on its path, their shares, and per feature the splits with the side to take."""

    value: float
    features: np.ndarray
    shares: np.ndarray
    sides: list[list[tuple[int, bool]]]


def leaves_of(tree: Tree) -> list[Leaf]:
    out = []
    for node, value in tree.leaves.items():
        path: dict[int, list[tuple[int, bool]]] = {}
        shares: dict[int, float] = {}
        while node:
            parent, left = (node - 1) // 2, node % 2 == 1
            split = tree.splits[parent]
            feature, share = split["feature"], split["left_share"]
            path.setdefault(feature, []).append((parent, left))
            shares[feature] = shares.get(feature, 1.0) * (share if left else 1 - share)
            node = parent
        out.append(Leaf(value, np.array(list(path), np.int64), np.array(list(shares.values())), list(path.values())))
    return out


def leaf_shares(leaf: Leaf, met: np.ndarray) -> np.ndarray:
    """Shapley values of the leaf's features for each row of ``met``, which says whose conditions hold."""
    points, weights = np.polynomial.legendre.leggauss(len(leaf.features) // 2 + 1)
    known = met - leaf.shares
    factors = leaf.shares[:, None] + known[:, :, None] * (points + 1) / 2
    others = factors.prod(1, keepdims=True) / factors  # no factor is 0, since every branch has some weight
    return leaf.value * known * (others * weights).sum(2) / 2


def contributions(model: BoostedTreesModel, trees: list[tuple[Tree, list[Leaf]]], X: np.ndarray) -> np.ndarray:
    """Per row and feature, the share in the log-odds; ``X`` has raw values with NaN where missing."""
    out = np.zeros(X.shape)
    codes = {j: model.codes(X[:, j], name) for j, name in enumerate(model.features) if name in model.categories}
    for tree, leaves in trees:
        goes_left = {}
        for node, split in tree.splits.items():
            j = split["feature"]
            if j in codes:
                missing, left = codes[j] < 0, np.isin(codes[j], split["left_codes"])
            else:
                edges = model.edges[model.features[j]]
                missing = np.isnan(X[:, j])
                left = X[:, j] <= (edges[split["threshold_bin"]] if split["threshold_bin"] < len(edges) else np.inf)
            goes_left[node] = np.where(missing, split["default_left"], left)
        for leaf in leaves:
            if not len(leaf.features):
                continue
            pattern = np.zeros(len(X), np.int64)
            for i, sides in enumerate(leaf.sides):
                pattern |= np.logical_and.reduce([goes_left[node] == left for node, left in sides]).astype(np.int64) << i
            seen, place = np.unique(pattern, return_inverse=True)
            met = (seen[:, None] >> np.arange(len(leaf.features))) & 1
            out[:, leaf.features] += leaf_shares(leaf, met)[place]
    return out


def explain_scores(model: BoostedTreesModel, df: DataFrame) -> DataFrame:
    """Add ``score``, ``base`` and ``contributions`` (in the order of the model's features) to every row.

    ``base`` plus the contributions is the log-odds of the score, by the trees
    up to the best round.  Missing values take part as the model routes them,
    and a feature that no tree uses contributes 0.
    """
    trees = [(tree, leaves_of(tree)) for tree in model.trees[: model.best_round + 1]]
    base = model.base_margin + sum(leaf.value * leaf.shares.prod() for _, leaves in trees for leaf in leaves)
    bare = BoostedTreesModel(**{**model.__dict__, "trees": [], "history": []})
    shared = df.sparkSession.sparkContext.broadcast((bare, trees))

    @F.pandas_udf("array<double>")
    def explain(*columns: pd.Series) -> pd.Series:
        X = np.column_stack([c.astype("float64").to_numpy(na_value=np.nan) for c in columns])
        return pd.Series(list(contributions(*shared.value, X)))

    features = [F.col(c).cast("double") for c in model.features]
    return model.transform(df).withColumns({"base": F.lit(float(base)), "contributions": explain(*features)})
