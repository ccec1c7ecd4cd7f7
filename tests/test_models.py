"""The per-group boosted trees: agreement with MLlib, determinism and group independence."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlens.operators.boosting import BoostedTrees, candidate_splits
from tickerlens.operators.grouped_model import BoostParams, fit_predict_by_group


def test_matches_mllib_on_a_two_tree_stump():
    # MLlib with maxIter=2, maxDepth=1, stepSize=0.25 predicts 0.25, 0.75, 10.25, 10.75 here.
    X = np.array([[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]])
    y = np.array([0.0, 1.0, 10.0, 11.0])
    pred = BoostedTrees(n_trees=2, max_depth=1, max_bins=32, step_size=0.25).fit(X, y).predict(X)
    assert np.allclose(pred, [0.25, 0.75, 10.25, 10.75])


def test_split_points_are_midpoints_or_quantiles():
    assert np.allclose(candidate_splits(np.array([1.0, 1.0, 2.0, 4.0]), 32), [1.5, 3.0])
    many = candidate_splits(np.arange(1000, dtype=float), 32)
    assert len(many) <= 31 and np.all(np.diff(many) > 0)


def _series(n=600, seed=3):
    rng = np.random.default_rng(seed)
    close = 50 + np.cumsum(rng.normal(0, 1, n))
    X = np.column_stack([close + rng.normal(0, 0.5, n), close + 1, close - 1, close, rng.integers(1, 9, n)])
    return X, close


def test_error_is_comparable_to_mllib(spark):
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.regression import GBTRegressor

    X, y = _series()
    cut = int(len(y) * 0.8)
    ours = BoostedTrees(10, 5, 64, 0.25).fit(X[:cut], y[:cut]).predict(X[cut:])
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), float(t)) for x, t in zip(X, y)], ["features", "label"])
    train = spark.createDataFrame(df.take(cut))
    test = spark.createDataFrame(df.collect()[cut:])
    model = GBTRegressor(maxIter=10, maxDepth=5, maxBins=64, stepSize=0.25, seed=42).fit(train)
    theirs = np.array([r.prediction for r in model.transform(test).collect()])
    rmse_ours = float(np.sqrt(np.mean((ours - y[cut:]) ** 2)))
    rmse_theirs = float(np.sqrt(np.mean((theirs - y[cut:]) ** 2)))
    assert rmse_ours <= 1.25 * rmse_theirs + 0.1


def test_fit_repeats_exactly():
    X, y = _series()
    a = BoostedTrees(20, 5, 32, 0.1).fit(X, y).predict(X)
    b = BoostedTrees(20, 5, 32, 0.1).fit(X, y).predict(X)
    assert np.array_equal(a, b)


def _rows(spark, ticker, n, seed):
    rng = np.random.default_rng(seed)
    close = 20 + np.cumsum(rng.normal(0, 1, n))
    start = dt.date(2024, 1, 1)
    data = [(ticker, start + dt.timedelta(days=i), float(c), float(c) * 1.01, "history") for i, c in enumerate(close)]
    return spark.createDataFrame(data, "ticker string, date date, close double, f2 double, kind string")


def test_groups_are_independent(spark):
    params = BoostParams(10, 3, 16, 0.25)
    alone = fit_predict_by_group(_rows(spark, "A", 50, 1), ["ticker"], ["close", "f2"], "close", params,
                                 split_fraction=0.8, passthrough=["close"])
    both = fit_predict_by_group(_rows(spark, "A", 50, 1).unionByName(_rows(spark, "B", 80, 2)), ["ticker"],
                                ["close", "f2"], "close", params, split_fraction=0.8, passthrough=["close"])
    a = sorted((r.date, r.prediction) for r in alone.collect())
    b = sorted((r.date, r.prediction) for r in both.where(F.col("ticker") == "A").collect())
    assert a == b and len(a) == 10
    assert {r.n_train for r in both.where(F.col("ticker") == "B").collect()} == {64}


def test_group_without_train_rows_returns_nothing(spark):
    out = fit_predict_by_group(_rows(spark, "A", 1, 1), ["ticker"], ["close", "f2"], "close",
                               BoostParams(2, 2, 8, 0.5), split_fraction=0.8)
    assert out.count() == 0


@pytest.mark.parametrize("n", [2, 5, 11])
def test_split_inside_groups_matches_floor_rule(spark, n):
    out = fit_predict_by_group(_rows(spark, "A", n, 4), ["ticker"], ["close", "f2"], "close",
                               BoostParams(2, 2, 8, 0.5), split_fraction=0.8, emit="all").collect()
    assert sum(r.split == "train" for r in out) == int(n * 0.8)
