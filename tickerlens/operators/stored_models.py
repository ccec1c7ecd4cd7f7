"""Boosted trees kept as a table, one row per ticker, so that any later job can score with them.

A model is stored as flat arrays over the nodes of all its trees: inner nodes
name a feature and a threshold (values up to it go left) and their children,
leaves have feature -1 and a value. ``root`` and ``weight`` hold a value per tree.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickerlens.operators.boosting import BoostedTrees
from tickerlens.operators.grouped_model import BoostParams, training_tasks
from tickerlens.operators.shipping import ship_package

MODEL_TABLE = ("ticker string, n_train long, root array<int>, weight array<double>, feature array<int>, threshold array<double>, "
               "left array<int>, right array<int>, value array<double>")


def flat_trees(model: BoostedTrees) -> dict[str, np.ndarray]:
    """The nodes of all trees in one set of arrays; thresholds are feature values instead of bins."""
    sizes = [len(tree.value) for tree in model.trees]
    root = np.cumsum([0] + sizes[:-1])
    feature, bins = (np.concatenate([getattr(tree, name) for tree in model.trees]) for name in ("feature", "bin"))
    threshold = np.array([model.thresholds[f][b] if f >= 0 else 0.0 for f, b in zip(feature, bins)])
    child = lambda side: np.concatenate([np.where(getattr(tree, side) >= 0, getattr(tree, side) + start, -1) for tree, start in zip(model.trees, root)])
    return {"root": root, "weight": np.array(model.weights), "feature": feature, "threshold": threshold,
            "left": child("left"), "right": child("right"), "value": np.concatenate([tree.value for tree in model.trees])}


def predict_flat(model, x: np.ndarray) -> np.ndarray:
    """Predictions of a stored model for the rows of ``x``."""
    feature, threshold, value = np.asarray(model["feature"]), np.asarray(model["threshold"]), np.asarray(model["value"])
    left, right = np.asarray(model["left"]), np.asarray(model["right"])
    out, rows = np.zeros(len(x)), np.arange(len(x))
    for root, weight in zip(model["root"], model["weight"]):
        node = np.full(len(x), root)
        while (inner := feature[node] >= 0).any():
            goes_left = x[rows, np.maximum(feature[node], 0)] <= threshold[node]
            node = np.where(inner, np.where(goes_left, left[node], right[node]), node)
        out += weight * value[node]
    return out


def fit_models(rows: DataFrame, feature_cols: Sequence[str], label_col: str, params: BoostParams) -> DataFrame:
    """One model per ticker, fitted on all of its rows; see the module for the columns."""
    ship_package()
    feature_cols, size = list(feature_cols), (params.n_trees, params.max_depth, params.max_bins, params.step_size)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        model = BoostedTrees(*size).fit(rows[feature_cols].to_numpy(float), rows[label_col].to_numpy(float))
        return pd.DataFrame([{"ticker": key[0], "n_train": len(rows), **{k: v.tolist() for k, v in flat_trees(model).items()}}])

    needed = rows.select(*dict.fromkeys(["ticker", "date", *feature_cols, label_col]))
    return needed.repartition(training_tasks(rows.sparkSession), "ticker").groupBy("ticker").applyInPandas(fit, MODEL_TABLE)


def score_with(models: DataFrame, rows: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Score rows with their ticker's stored model: columns ticker, date, close, prediction. Tickers without a model are left out."""
    ship_package()
    feature_cols = list(feature_cols)

    def score(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if model.empty:
            rows = rows[:0]
        prediction = predict_flat(model.iloc[0], rows[feature_cols].to_numpy(float)) if len(rows) else []
        return rows[["ticker", "date", "close"]].assign(prediction=prediction)

    needed = rows.select(*dict.fromkeys(["ticker", "date", "close", *feature_cols]))
    return needed.groupBy("ticker").cogroup(models.groupBy("ticker")).applyInPandas(score, "ticker string, date date, close double, prediction double")
