"""Choosing each ticker's model settings on later training rows."""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickerlens.operators.boosting import BoostedTrees
from tickerlens.operators.grouped_model import BoostParams, training_tasks
from tickerlens.operators.shipping import ship_package

SETTINGS_ROW = ("ticker string, trees int, bins int, step double, n_fit long, n_validation long, n_holdout long, "
                "validation_rmse double, chosen int, holdout_rmse double")


def compare_settings(split: DataFrame, feature_cols: Sequence[str], label_col: str, settings: Sequence[BoostParams],
                     fraction: float) -> DataFrame:
    """One row per ticker and setting with its error on the last train rows; the least error is chosen.

    ``split`` has ticker, date and split ('train' or 'holdout'). Models are fitted on
    the first ``fraction`` of a ticker's train rows and compared on the others;
    ties go to the setting listed first. Only the chosen setting is fitted again, on
    all train rows, and measured on the holdout. Tickers with fewer than two train
    rows are left out. A ticker has at most one row per trading day.
    """
    ship_package()
    feature_cols = list(feature_cols)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        x, y = rows[feature_cols].to_numpy(float), rows[label_col].to_numpy(float)
        n_train = int((rows["split"] == "train").sum())
        n_fit = math.floor(n_train * fraction)
        if n_train < 2:
            return pd.DataFrame(columns=[c.split()[0] for c in SETTINGS_ROW.split(", ")])

        def error(params: BoostParams, first: int, last: int) -> float:
            model = BoostedTrees(params.n_trees, params.max_depth, params.max_bins, params.step_size).fit(x[:first], y[:first])
            return float(np.sqrt(np.mean((model.predict(x[first:last]) - y[first:last]) ** 2)))

        errors = [error(s, n_fit, n_train) for s in settings]
        best = int(np.argmin(errors))
        return pd.DataFrame([
            (rows["ticker"].iloc[0], s.n_trees, s.max_bins, s.step_size, n_fit, n_train - n_fit, len(rows) - n_train, e,
             int(i == best), error(s, n_train, len(rows)) if i == best else None)
            for i, (s, e) in enumerate(zip(settings, errors))
        ], columns=[c.split()[0] for c in SETTINGS_ROW.split(", ")])

    needed = split.select("ticker", "date", "split", *dict.fromkeys([*feature_cols, label_col]))
    return needed.repartition(training_tasks(split.sparkSession), "ticker").groupBy("ticker").applyInPandas(compare, SETTINGS_ROW)
