"""Models fitted by MLlib: of a single series, or one of all tickers together.

MLlib fits one model per call, on all executors. Jobs that need a model of each
ticker use ``grouped_model``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from tickerlens.operators.features import FEATURE_COLUMNS
from tickerlens.operators.grouped_model import BoostParams


def assemble_features(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS, out: str = "features") -> DataFrame:
    """Pack the feature columns, in order, into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def fit_gbt(train: DataFrame, params: BoostParams, label: str = "close") -> GBTRegressionModel:
    """Fit MLlib's GBT regressor (squared loss, no subsampling) on assembled rows."""
    return GBTRegressor(
        featuresCol="features", labelCol=label, maxIter=params.n_trees, maxDepth=params.max_depth,
        maxBins=params.max_bins, stepSize=params.step_size, seed=params.seed,
    ).fit(train)


def predict(model: GBTRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` to assembled rows."""
    return model.transform(df)


def fit_pooled_gbt(train: DataFrame, params: BoostParams, label: str = "close") -> PipelineModel:
    """One model of all tickers, with the ticker as a category, and the preparation of its features.

    Trees need a bin for each ticker of the training rows and one for others.
    """
    tickers = StringIndexer(inputCol="ticker", outputCol="ticker_index", handleInvalid="keep").fit(train)
    columns = VectorAssembler(inputCols=[*FEATURE_COLUMNS, "ticker_index"], outputCol="features")
    trees = GBTRegressor(
        featuresCol="features", labelCol=label, maxIter=params.n_trees, maxDepth=params.max_depth,
        maxBins=max(params.max_bins, len(tickers.labels) + 1), stepSize=params.step_size, seed=params.seed)
    return Pipeline(stages=[tickers, columns, trees]).fit(train)
