"""One independent boosted-tree model per group, all groups trained in one Spark job.

MLlib fits one model per call and cannot run inside a task, so a backtest of
hundreds of (ticker, as-of) models would be hundreds of serial jobs. Here the
rows of every group are shuffled to their group with ``applyInPandas`` and each
task fits the small models of its groups with ``boosting.BoostedTrees``. A
group is one ticker's history (at most one row per trading day), which bounds
its size; the groups themselves spread over all tasks.

Input rows carry a ``kind``: 'history' rows are fit and scored, 'forecast' rows
are only scored. The train/holdout split comes from a ``split`` column, or is
taken inside each group (first ``floor(n * fraction)`` history rows by date)
when ``split_fraction`` is given.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickerlens.operators.boosting import BoostedTrees
from tickerlens.operators.shipping import ship_package


@dataclass(frozen=True)
class BoostParams:
    """Model size: trees, depth, bins per feature and step size; ``seed`` is kept for
    reproducibility bookkeeping (the fit uses no sampling, so it is deterministic)."""

    n_trees: int = 10
    max_depth: int = 5
    max_bins: int = 64
    step_size: float = 0.25
    seed: int = 42


# The backtest and sentiment models: 10 trees, depth 5, 64 bins, step 0.25.
BACKTEST_PARAMS = BoostParams(10, 5, 64, 0.25)
# The single-series price model: 20 trees, depth 5, 32 bins, step 0.10.
PRICE_PARAMS = BoostParams(20, 5, 32, 0.10)


def training_tasks(spark: SparkSession) -> int:
    """How many tasks share the groups to train: the session's shuffle partitions, and one per core at least.

    Groups are small and training is CPU-bound. A stated number keeps adaptive
    execution from joining the groups into a few tasks.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def fit_predict_by_group(rows: DataFrame, group_cols: Sequence[str], feature_cols: Sequence[str],
                         label_col: str, params: BoostParams, *, split_fraction: float | None = None,
                         passthrough: Sequence[str] = (), emit: str = "scored",
                         partitions: int | None = None) -> DataFrame:
    """Fit one model per group on its train rows and score the group's rows.

    ``emit='scored'`` returns holdout rows, forecast rows and rows with a true
    ``keep`` column (when present); ``emit='all'`` returns every row. Groups
    without a train row return nothing. Output: group columns, ``date``,
    ``kind``, ``split``, ``n_train``, the passthrough columns and ``prediction``.
    """
    ship_package()
    group_cols, feature_cols, passthrough = list(group_cols), list(feature_cols), list(passthrough)
    has_keep = "keep" in rows.columns
    has_split = "split" in rows.columns and split_fraction is None
    fields = {f.name: f for f in rows.schema.fields}
    needed = list(dict.fromkeys(
        group_cols + ["date", "kind"] + feature_cols + [label_col] + passthrough
        + (["split"] if has_split else []) + (["keep"] if has_keep else [])
    ))
    out_schema = T.StructType(
        [fields[c] for c in group_cols]
        + [T.StructField("date", T.DateType()), T.StructField("kind", T.StringType()),
           T.StructField("split", T.StringType()), T.StructField("n_train", T.LongType())]
        + [fields[c] for c in passthrough if c not in group_cols and c != "date"]
        + [T.StructField("prediction", T.DoubleType())]
    )
    out_cols = [f.name for f in out_schema.fields]
    pass_cols = [c for c in passthrough if c not in group_cols and c != "date"]
    fraction = split_fraction
    n_trees, max_depth, max_bins, step = params.n_trees, params.max_depth, params.max_bins, params.step_size

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
        history = (pdf["kind"] == "history").to_numpy()
        if fraction is not None:
            n_hist = int(history.sum())
            n_train = int(math.floor(n_hist * fraction))
            order = np.cumsum(history)
            split = np.where(history, np.where(order <= n_train, "train", "holdout"), None)
        else:
            split = np.where(history, pdf["split"].to_numpy(dtype=object), None)
            n_train = int((split == "train").sum())
        if n_train == 0:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in out_cols})
        X = pdf[feature_cols].to_numpy(dtype=float)
        y = pdf[label_col].to_numpy(dtype=float)
        train = split == "train"
        model = BoostedTrees(n_trees, max_depth, max_bins, step).fit(X[train], y[train])
        pred = model.predict(X)
        if emit == "all":
            mask = np.ones(len(pdf), dtype=bool)
        else:
            mask = (split == "holdout") | (~history)
            if has_keep:
                mask |= pdf["keep"].eq(True).to_numpy(dtype=bool)
        out = pd.DataFrame({c: pdf.loc[mask, c].to_numpy() for c in group_cols})
        out["date"] = pdf.loc[mask, "date"].to_numpy()
        out["kind"] = pdf.loc[mask, "kind"].to_numpy()
        out["split"] = split[mask]
        out["n_train"] = n_train
        for c in pass_cols:
            out[c] = pdf.loc[mask, c].to_numpy()
        out["prediction"] = pred[mask]
        return out[out_cols]

    parts = partitions or training_tasks(rows.sparkSession)
    spread = rows.select(*needed).repartition(parts, *group_cols)
    return spread.groupBy(*group_cols).applyInPandas(fit_group, out_schema)
