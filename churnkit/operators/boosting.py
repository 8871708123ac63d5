"""Histogram gradient-boosted trees for binary churn: many fits at once, one executor task each.

Boosting is sequential, and one fit on a bounded number of rows takes
milliseconds per round in NumPy, so each fit runs inside a single task and
several settings are fitted side by side.  ``MAX_FIT_ROWS`` bounds the labelled
rows that a fit may see; above it, whole users are drawn by a hash, with the same
code at every size.  Everything else (cohorts, class weight, scoring, metrics)
works on all rows in Spark.

Training follows second-order boosting with logistic loss (Chen and Guestrin,
KDD 2016):

* per row ``g = w (p - y)`` and ``h = w p (1 - p)``, ``w`` the class weight of
  positives (1 for negatives);
* for node sums ``G``, ``H``: ``T(G) = sign(G) max(|G| - alpha, 0)``,
  ``S = T(G)^2 / (H + lambda)``; a split gains ``S(L) + S(R) - S(parent)``
  and needs gain above ``gamma`` and ``H >= min_child_weight`` on both sides;
* leaves output ``-learning_rate T(G) / (H + lambda)``;
* each split learns which side missing values take; numeric features split
  between quantile bins, categorical features between values ordered by ``G / H``.

Rows are sorted before a fit, so that neither partitioning nor task order
changes the sums, and the same seed gives the same trees.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.encoding import CATEGORICAL, NUMERIC

#: A fit sees at most about this many rows of the train and val cohorts.
MAX_FIT_ROWS = 100_000


@dataclass
class BoostParams:
    learning_rate: float = 0.1
    max_depth: int = 4
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    min_child_weight: float = 1.0
    reg_lambda: float = 1.0
    reg_alpha: float = 0.0
    gamma: float = 0.0
    num_boost_round: int = 100
    early_stopping_rounds: int | None = None
    seed: int = 42
    max_bins: int = 256

    def check(self) -> None:
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must be in (0, 1]")
        if self.max_depth < 1 or self.num_boost_round < 1:
            raise ValueError("max_depth and num_boost_round must be positive")
        if not (0 < self.subsample <= 1 and 0 < self.colsample_bytree <= 1):
            raise ValueError("subsample and colsample_bytree must be in (0, 1]")
        if self.early_stopping_rounds is not None and self.early_stopping_rounds < 1:
            raise ValueError("early_stopping_rounds must be positive")


@dataclass
class Tree:
    """A tree in heap layout: node ``i`` has children ``2i+1`` and ``2i+2``."""

    splits: dict[int, dict] = field(default_factory=dict)  # node -> split description
    leaves: dict[int, float] = field(default_factory=dict)  # node -> value


@dataclass
class BoostedTreesModel:
    numeric: list[str]
    categorical: list[str]
    edges: dict[str, list[float]]
    categories: dict[str, list]
    base_margin: float
    trees: list[Tree]
    best_round: int
    params: dict
    history: list[dict] = field(default_factory=list)

    # ----- persistence -------------------------------------------------
    def to_json(self) -> str:
        d = asdict(self)
        d["trees"] = [
            {"splits": {str(k): v for k, v in t.splits.items()}, "leaves": {str(k): v for k, v in t.leaves.items()}}
            for t in self.trees
        ]
        return json.dumps(d)

    @classmethod
    def from_json(cls, text: str) -> BoostedTreesModel:
        d = json.loads(text)
        d["trees"] = [
            Tree({int(k): v for k, v in t["splits"].items()}, {int(k): float(v) for k, v in t["leaves"].items()})
            for t in d["trees"]
        ]
        return cls(**d)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model (features, bins, categories, trees, best round) to a folder."""
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTreesModel:
        return cls.from_json(spark.read.parquet(path).first()["model"])

    # ----- scoring -----------------------------------------------------
    @property
    def features(self) -> list[str]:
        return self.numeric + self.categorical

    def _arrays(self, n_trees: int) -> dict[str, np.ndarray]:
        """The first trees as arrays: per tree and node its feature, leaf value and split, and per split who goes left."""
        shape = (n_trees, 2 ** (int(self.params["max_depth"]) + 1) - 1)
        arrays = {"feature": np.zeros(shape, np.int32), "split": np.full(shape, -1, np.int32), "value": np.zeros(shape)}
        cuts, missing, left = [], [], []
        codes = max([len(self.categories[c]) for c in self.categorical] + [1])
        for t, tree in enumerate(self.trees[:n_trees]):
            for node, s in tree.splits.items():
                arrays["feature"][t, node], arrays["split"][t, node] = s["feature"], len(cuts)
                # Past the last edge, all known values go left and only missing ones right.
                edges = self.edges.get(self.features[s["feature"]], [])
                cuts.append(edges[s["threshold_bin"]] if s["threshold_bin"] < len(edges) else np.inf)
                missing.append(s["default_left"])
                left.append(np.isin(np.arange(codes), s["left_codes"]))
            for node, v in tree.leaves.items():
                arrays["value"][t, node] = v
        return arrays | {"cut": np.array(cuts), "missing": np.array(missing, bool), "left": np.array(left, bool).reshape(-1, codes)}

    def codes(self, x: np.ndarray, name: str) -> np.ndarray:
        """The place of each value in the feature's category list, or -1."""
        values = np.asarray(self.categories[name], dtype=float)
        if not len(values):
            return np.full(len(x), -1)
        places = np.clip(np.searchsorted(values, x), 0, len(values) - 1)
        return np.where(values[places] == x, places, -1)

    def margin_numpy(self, X: np.ndarray, arrays: dict[str, np.ndarray]) -> np.ndarray:
        """Margins of raw feature rows (NaN = missing) under the trees in ``arrays``."""
        X = X.copy()
        for j, name in enumerate(self.categorical, len(self.numeric)):
            codes = self.codes(X[:, j], name)
            X[:, j] = np.where(codes < 0, np.nan, codes)
        rows, out = np.arange(len(X)), np.full(len(X), self.base_margin)
        for feature, split, value in zip(arrays["feature"], arrays["split"], arrays["value"], strict=True):
            node = np.zeros(len(X), np.int64)
            while len(arrays["cut"]):
                s = split[node]
                if (s < 0).all():
                    break
                f = feature[node]
                x = X[rows, f]
                known = np.nan_to_num(x).astype(np.int64)
                inside = np.where(f < len(self.numeric), 0, known)
                left = np.where(f < len(self.numeric), x <= arrays["cut"][s], arrays["left"][s, inside])
                left = np.where(np.isnan(x), arrays["missing"][s], left)
                node = np.where(s < 0, node, 2 * node + np.where(left, 1, 2))
            out = out + value[node]
        return out

    def transform(self, df: DataFrame, output: str = "score", n_trees: int | None = None) -> DataFrame:
        """Add the churn probability, using trees up to the best round by default."""
        n_trees = self.best_round + 1 if n_trees is None else n_trees
        bare = BoostedTreesModel(**{**self.__dict__, "trees": [], "history": []})
        shared = df.sparkSession.sparkContext.broadcast((bare, self._arrays(n_trees)))

        @F.pandas_udf("double")
        def score(*cols: pd.Series) -> pd.Series:
            model, arrays = shared.value
            X = np.column_stack([c.astype("float64").to_numpy(na_value=np.nan) for c in cols])
            return pd.Series(1.0 / (1.0 + np.exp(-model.margin_numpy(X, arrays))))

        return df.withColumn(output, score(*[F.col(c).cast("double") for c in self.features]))

    def importance(self) -> list[tuple[str, float, int]]:
        """(feature, mean gain, splits) over all trees, for features used at least once."""
        gains: dict[int, list[float]] = {}
        for tree in self.trees:
            for s in tree.splits.values():
                gains.setdefault(s["feature"], []).append(s["gain"])
        return [(self.features[f], float(np.mean(g)), len(g)) for f, g in sorted(gains.items())]


def average_precision(score: np.ndarray, label: np.ndarray) -> float:
    """Step-wise average precision with tied scores as one group; 0 without positives."""
    order = np.argsort(-score, kind="stable")
    last = np.append(np.flatnonzero(np.diff(score[order])), len(order) - 1)
    hits = np.cumsum(label[order])[last]
    return float((np.diff(hits, prepend=0) * hits / (last + 1)).sum() / hits[-1]) if hits[-1] else 0.0


class _Fit:
    """One fit on rows held in memory."""

    def __init__(self, X: np.ndarray, y: np.ndarray, val: np.ndarray, p: BoostParams, weight: float, numeric: list[str], categorical: list[str]):
        p.check()
        order = np.lexsort((*np.nan_to_num(X, nan=-np.inf).T, y, val))
        X, self.y, self.val, self.p = X[order], y[order], val[order], p
        self.weight = np.where(self.y == 1, weight, 1.0)
        edges, categories = {}, {}
        for j, name in enumerate([*numeric, *categorical]):
            known = np.unique(X[~np.isnan(X[:, j]) & ~self.val, j])
            if name in categorical:
                categories[name] = known.tolist()
            else:
                if len(known) > p.max_bins:
                    known = np.unique(np.nanquantile(X[~self.val, j], np.linspace(0, 1, p.max_bins + 1)[1:], method="lower"))
                edges[name] = known[:-1].tolist()
        train = ~self.val
        mean = (self.weight * self.y)[train].sum() / max(self.weight[train].sum(), 1e-9)
        base = float(np.log(mean / (1 - mean))) if 0 < mean < 1 else 0.0
        self.model = BoostedTreesModel(numeric, categorical, edges, categories, base, [], 0, asdict(p))
        self.bins = 1 + max(len(v) for v in [*categories.values(), *([0, *e] for e in edges.values()), [0]])
        self.codes = np.empty(X.shape, np.int64)  # the last bin holds missing values
        for j, name in enumerate(self.model.features):
            bins = self.model.codes(X[:, j], name) if name in categorical else np.searchsorted(edges[name], X[:, j])
            self.codes[:, j] = np.where(np.isnan(X[:, j]) | (bins < 0), self.bins - 1, bins)

    def strength(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(g) - self.p.reg_alpha, 0) ** 2 / np.maximum(h + self.p.reg_lambda, 1e-12)

    def leaf(self, g: float, h: float) -> float:
        return float(-self.p.learning_rate * np.sign(g) * max(abs(g) - self.p.reg_alpha, 0) / max(h + self.p.reg_lambda, 1e-12))

    def grow(self, g: np.ndarray, h: np.ndarray, rows: np.ndarray, features: np.ndarray) -> tuple[Tree, np.ndarray]:
        """A tree grown level by level on ``rows``, and the value it gives to every row."""
        tree, node, open_nodes = Tree(), np.zeros(len(self.y), np.int64), [0]
        cells, last = len(features) * self.bins, self.bins - 1
        categorical = features >= len(self.model.numeric)
        for depth in range(self.p.max_depth + 1):
            if not open_nodes:
                break
            place = np.full(2 ** (depth + 1) - 1, -1)
            place[open_nodes] = np.arange(len(open_nodes))
            at = place[node[rows]]
            live = rows[at >= 0]
            index = (at[at >= 0, None] * len(features) + np.arange(len(features))) * self.bins + self.codes[np.ix_(live, features)]
            shape = (len(open_nodes), len(features), self.bins)
            G, H = (np.bincount(index.ravel(), np.repeat(v[live], len(features)), len(open_nodes) * cells).reshape(shape) for v in (g, h))
            total_g, total_h = G[:, 0].sum(-1), H[:, 0].sum(-1)
            left = np.zeros((len(open_nodes), self.bins), bool)
            chosen, nodes_below = np.full(len(open_nodes), -1), []
            if depth < self.p.max_depth:
                # Categories are ordered by G / H, empty ones last; bins of numbers stay in order.
                ratio = np.where(H[..., :last] > 0, G[..., :last] / np.maximum(H[..., :last], 1e-12), np.inf)
                order = np.where(categorical[None, :, None], np.argsort(ratio, -1, kind="stable"), np.arange(last))
                sums = [np.cumsum(np.take_along_axis(v[..., :last], order, -1), -1)[..., None] for v in (G, H)]
                lg, lh = (np.concatenate([s, s + v[..., last:, None]], -1) for s, v in zip(sums, (G, H), strict=True))
                tg, th = total_g[:, None, None, None], total_h[:, None, None, None]
                gain = self.strength(lg, lh) + self.strength(tg - lg, th - lh) - self.strength(tg, th)
                enough = max(self.p.min_child_weight, 1e-9)
                gain = np.where((lh >= enough) & (th - lh >= enough), gain, -np.inf).reshape(len(open_nodes), -1)
                best = gain.argmax(1)
            for i, n in enumerate(open_nodes):
                if depth == self.p.max_depth or not gain[i, best[i]] > max(self.p.gamma, 1e-9):
                    tree.leaves[n] = self.leaf(total_g[i], total_h[i])
                    continue
                f, cut, missing_left = np.unravel_index(best[i], (len(features), last, 2))
                bins = order[i, f, : cut + 1]
                left[i, bins], left[i, last] = True, bool(missing_left)
                chosen[i] = features[f]
                tree.splits[n] = {
                    "feature": int(features[f]), "kind": "cat" if categorical[f] else "num", "threshold_bin": int(cut),
                    "left_codes": sorted(bins.tolist()) if categorical[f] else [], "default_left": bool(missing_left), "gain": float(gain[i, best[i]]),
                    "left_share": float(lh[i, f, cut, missing_left] / total_h[i]),
                }
                nodes_below += [2 * n + 1, 2 * n + 2]
            at = place[np.minimum(node, len(place) - 1)]
            moving = np.flatnonzero((at >= 0) & (node < len(place)) & (chosen[at] >= 0))
            i = at[moving]
            node[moving] = 2 * node[moving] + np.where(left[i, self.codes[moving, chosen[i]]], 1, 2)
            open_nodes = nodes_below
        values = np.zeros(2 ** (self.p.max_depth + 1))
        values[list(tree.leaves)] = list(tree.leaves.values())
        return tree, values[node]

    def run(self) -> BoostedTreesModel:
        p, model = self.p, self.model
        margin, train = np.full(len(self.y), model.base_margin), np.flatnonzero(~self.val)
        best = -1.0
        for number in range(p.num_boost_round):
            random = np.random.default_rng([p.seed, number])
            rows = train[random.random(len(train)) < p.subsample]
            size = max(1, round(p.colsample_bytree * len(model.features)))
            features = np.sort(random.choice(len(model.features), size, replace=False))
            chance = 1 / (1 + np.exp(-margin))
            tree, values = self.grow(self.weight * (chance - self.y), self.weight * chance * (1 - chance), rows, features)
            model.trees.append(tree)
            margin = margin + values
            train_ap = average_precision(margin[train], self.y[train]) if len(train) else 0.0
            val_ap = average_precision(margin[self.val], self.y[self.val]) if self.val.any() else None
            model.history.append({"round": number, "train_ap": train_ap, "val_ap": val_ap})
            if val_ap is None or val_ap > best:
                best, model.best_round = val_ap or 0.0, number
            elif p.early_stopping_rounds and number - model.best_round >= p.early_stopping_rounds:
                break
        return model


def fit_many(
    df: DataFrame,
    params: list[BoostParams],
    scale_pos_weight: float,
    numeric: list[str] = NUMERIC,
    categorical: list[str] = CATEGORICAL,
    max_rows: int = MAX_FIT_ROWS,
    label: str = "is_churn",
    keep_trees: bool = True,
) -> list[BoostedTreesModel]:
    """Fit each of ``params`` on the rows whose ``split`` is ``train``, with patience on ``val``, one task per fit.

    With ``keep_trees=False`` the models come back with their history only.
    """
    features = [*numeric, *categorical]
    rows = df.where(F.col("split").isin("train", "val") & F.col(label).isNotNull())
    share = int(1_000_000 * min(1.0, max_rows / max(1, rows.count())))
    rows = rows.where(F.pmod(F.xxhash64("user_id"), F.lit(1_000_000)) < share)
    table = rows.select(
        F.explode(F.array(*[F.lit(i) for i in range(len(params))])).alias("fit"),
        (F.col("split") == "val").alias("val"),
        F.col(label).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)],
    )

    def fit(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = pa.Table.from_batches(batches).to_pandas()
        number = key[0].as_py()
        X = data[[f"x{i}" for i in range(len(features))]].to_numpy(dtype=float, na_value=np.nan)
        model = _Fit(X, data["label"].to_numpy(), data["val"].to_numpy(dtype=bool), params[number], scale_pos_weight, numeric, categorical).run()
        if not keep_trees:
            model.trees = []
        yield pa.record_batch([pa.array([number], pa.int32()), pa.array([model.to_json()])], ["fit", "model"])

    fitted = table.groupBy("fit").applyInArrow(fit, "fit int, model string").collect()
    models = {r["fit"]: BoostedTreesModel.from_json(r["model"]) for r in fitted}
    if len(models) < len(params):
        raise ValueError("no labelled rows to train on")
    return [models[i] for i in range(len(params))]


def train_boosted_trees(
    df: DataFrame,
    params: BoostParams,
    scale_pos_weight: float,
    numeric: list[str] = NUMERIC,
    categorical: list[str] = CATEGORICAL,
    max_rows: int = MAX_FIT_ROWS,
) -> BoostedTreesModel:
    """Fit one model; see :func:`fit_many`."""
    params.check()
    return fit_many(df, [params], scale_pos_weight, numeric, categorical, max_rows)[0]
