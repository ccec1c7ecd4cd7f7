"""Model jobs: per-ticker price and sentiment models, the next-close model and the walk-forward backtest.

Every job trains all of its models in one distributed job
(``grouped_model.fit_predict_by_group``) and computes metrics with Spark
aggregates over the scored rows.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.dates import as_date
from tickerlens.operators.as_of_model import fit_predict_as_of
from tickerlens.operators.backtest import BACKTEST_DAYS, latest_by_as_of
from tickerlens.operators.features import FEATURE_COLUMNS, forecast_frame, latest_rows, with_next_close
from tickerlens.operators.grouped_model import BACKTEST_PARAMS, PRICE_PARAMS, BoostParams, fit_predict_by_group
from tickerlens.operators.mllib_model import fit_pooled_gbt
from tickerlens.operators.settings import compare_settings
from tickerlens.operators.splits import TRAIN_FRACTION, train_holdout_split as split_series
from tickerlens.plans.common import BACKTEST_TICKERS, END_DATE, features
from tickerlens.plans.features import backtest_features, sentiment_features
from tickerlens.session import work_dir

TRAILING_DAYS = 30
FORECAST_DAYS = 6
RECENT_DAYS = 60
SENTIMENT_FEATURES = FEATURE_COLUMNS + ["sentiment"]


def _metrics(scored: DataFrame, keys, label: str = "close") -> DataFrame:
    """Training size and holdout RMSE, MAE and R squared per key, in one pass over the scored rows."""
    holdout = F.col("split") == "holdout"
    err = F.when(holdout, F.col("prediction") - F.col(label))
    y = F.when(holdout, F.col(label))
    mse = F.avg(err * err)
    var = F.var_pop(y)
    return scored.groupBy(*keys).agg(
        F.max("n_train").cast("bigint").alias("n_train"),
        F.count_if(holdout).cast("bigint").alias("n_holdout"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.try_divide(mse, F.when(var != 0, var))).alias("r2"),
    )


def series_scores(feats: DataFrame, as_of, feature_cols, params: BoostParams, carried=(), passthrough=("open", "close"),
                  trailing_days: int = TRAILING_DAYS, forecast_days: int = FORECAST_DAYS) -> DataFrame:
    """Fit one model per ticker on its train rows; score holdout, trailing-month and forecast rows."""
    end = as_date(as_of)
    history = split_series(feats).withColumn("kind", F.lit("history")).withColumn(
        "keep", F.col("date").between(F.date_sub(end, trailing_days), end)
    )
    future = forecast_frame(latest_rows(feats, end), end, forecast_days, carried=list(carried)).withColumn(
        "kind", F.lit("forecast")
    )
    rows = history.unionByName(future, allowMissingColumns=True)
    return fit_predict_by_group(rows, ["ticker"], feature_cols, "close", params, passthrough=list(passthrough) + list(carried))


def price_scores(spark: SparkSession, data_dir: str, as_of=END_DATE, params: BoostParams = PRICE_PARAMS,
                 trailing_days: int = TRAILING_DAYS) -> DataFrame:
    return series_scores(features(spark, data_dir), as_of, FEATURE_COLUMNS, params, trailing_days=trailing_days)


def price_model_holdout_metrics(spark: SparkSession, data_dir: str, params: BoostParams = PRICE_PARAMS) -> DataFrame:
    """One price model per ticker (20 trees, depth 5, 32 bins, step 0.1); holdout RMSE, MAE and R squared."""
    return _metrics(price_scores(spark, data_dir, params=params), ["ticker"])


def price_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted close of every holdout row."""
    return price_scores(spark, data_dir).where(F.col("split") == "holdout").select(
        "ticker", "date", "open", "close", "prediction"
    )


def recent_holdout_predictions(spark: SparkSession, data_dir: str, as_of=END_DATE, days: int = RECENT_DAYS) -> DataFrame:
    """Holdout predictions dated ``as_of - days .. as_of``, counted from the as-of date."""
    end = as_date(as_of)
    return price_model_predictions(spark, data_dir).where(F.col("date").between(F.date_sub(end, days), end))


def price_model_trailing_scores(spark: SparkSession, data_dir: str, as_of=END_DATE, days: int = TRAILING_DAYS) -> DataFrame:
    """The last ``days`` days of each modelled ticker's features, training rows included, scored."""
    end = as_date(as_of)
    return (
        price_scores(spark, data_dir, as_of, trailing_days=days)
        .where((F.col("kind") == "history") & F.col("date").between(F.date_sub(end, days), end))
        .select("ticker", "date", "open", "close", "prediction")
    )


def price_model_forecast(spark: SparkSession, data_dir: str, as_of=END_DATE) -> DataFrame:
    """Predicted close for ``as_of + 2 .. as_of + 6`` from each ticker's carried-forward last bar."""
    return price_scores(spark, data_dir, as_of).where(F.col("kind") == "forecast").select(
        "ticker", "date", "close", "prediction"
    )


def sentiment_scores(spark: SparkSession, data_dir: str, as_of=END_DATE) -> DataFrame:
    return series_scores(sentiment_features(spark, data_dir), as_of, SENTIMENT_FEATURES, BACKTEST_PARAMS,
                         carried=["sentiment"])


def sentiment_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve-feature model (prices plus stored sentiment) per ticker; holdout metrics."""
    return _metrics(sentiment_scores(spark, data_dir), ["ticker"])


def sentiment_model_forecast(spark: SparkSession, data_dir: str, as_of=END_DATE) -> DataFrame:
    """Projection with the twelve-feature model, scored with all twelve training columns."""
    return sentiment_scores(spark, data_dir, as_of).where(F.col("kind") == "forecast").select(
        "ticker", "date", "close", F.col("sentiment").cast("int"), "prediction"
    )


def sentiment_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors of the price-only and price-plus-sentiment models side by side."""
    price = price_model_holdout_metrics(spark, data_dir).select(
        "ticker", F.col("n_holdout").alias("price_n_holdout"), F.col("rmse").alias("price_rmse"),
        F.col("mae").alias("price_mae"),
    )
    senti = sentiment_model_metrics(spark, data_dir).select(
        "ticker", F.col("n_holdout").alias("sentiment_n_holdout"), F.col("rmse").alias("sentiment_rmse"),
        F.col("mae").alias("sentiment_mae"),
    )
    return price.join(senti, "ticker").select(
        "ticker", "price_n_holdout", "sentiment_n_holdout", "price_rmse", "sentiment_rmse", "price_mae", "sentiment_mae"
    )


def next_close_model(spark: SparkSession, data_dir: str, params: BoostParams = PRICE_PARAMS) -> DataFrame:
    """Per-ticker models of the next feature row's close; the last row has no label and drops."""
    labelled = split_series(with_next_close(features(spark, data_dir))).withColumn("kind", F.lit("history"))
    scored = fit_predict_by_group(labelled, ["ticker"], FEATURE_COLUMNS, "next_close", params,
                                  passthrough=["next_close"])
    return _metrics(scored, ["ticker"], label="next_close")


def pooled_price_model(spark: SparkSession, data_dir: str, params: BoostParams = PRICE_PARAMS, store: str | None = None) -> DataFrame:
    """One price model of all tickers together, stored below ``store``; its holdout errors beside those of the tickers' own models.

    The ticker is a category among the features, so training needs a bin for
    each ticker. Tickers without training rows are scored too.
    """
    store = store or work_dir(spark, "pooled_price_model")
    rows = os.path.join(store, "rows")
    split_series(features(spark, data_dir)).write.mode("overwrite").parquet(rows)
    split = spark.read.parquet(rows)
    train = split.where(F.col("split") == "train")
    own = price_model_holdout_metrics(spark, data_dir, params).select("ticker", F.col("rmse").alias("own_rmse"))
    if train.isEmpty():
        return _metrics(split.withColumn("prediction", F.lit(None).cast("double")).where("false"), ["ticker"]).join(own, "ticker", "left")
    model = os.path.join(store, "model")
    fit_pooled_gbt(train, params).write().overwrite().save(model)
    scored = PipelineModel.load(model).transform(split)
    return _metrics(scored, ["ticker"]).join(own, "ticker", "left")


def model_settings_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare eight tree settings per ticker on its later training rows; holdout error of the one chosen."""
    settings = [BoostParams(trees, 5, bins, step) for trees in (10, 20) for bins in (32, 64) for step in (0.10, 0.25)]
    return compare_settings(split_series(features(spark, data_dir)), FEATURE_COLUMNS, "close", settings, TRAIN_FRACTION)


# Walk-forward backtest ---------------------------------------------------------------------------

def walk_forward_scores(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                        days: int = BACKTEST_DAYS, params: BoostParams = BACKTEST_PARAMS,
                        fraction: float = TRAIN_FRACTION, tickers=None, sentiment: bool = False) -> DataFrame:
    """One model per (as_of, ticker) on the history known at as_of, all in one job.

    The first 80% of the rows known at as_of train. Each date's forecast frame is
    built in Spark from the ticker's latest row and scored by the same model.
    ``sentiment`` asks for the twelve-feature model.
    """
    return scores_as_of(backtest_features(spark, data_dir, n, tickers, sentiment), end, days, params, fraction, sentiment)


def scores_as_of(feats: DataFrame, end, days: int = BACKTEST_DAYS, params: BoostParams = BACKTEST_PARAMS,
                 fraction: float = TRAIN_FRACTION, sentiment: bool = False) -> DataFrame:
    """``walk_forward_scores`` over given feature rows with their ticker's ``position``."""
    feats = feats.where(F.col("date") <= as_date(end))
    carried = ["position", "sentiment"] if sentiment else ["position"]
    future = forecast_frame(latest_by_as_of(feats, end, days), F.col("as_of"), FORECAST_DAYS, keys=("as_of", "ticker"), carried=carried)
    return fit_predict_as_of(feats, future, SENTIMENT_FEATURES if sentiment else FEATURE_COLUMNS, "close", params,
                             fraction=fraction, trailing_days=TRAILING_DAYS, passthrough=["open", "close", "position"])


def model_summary(scored: DataFrame) -> DataFrame:
    """Per (as_of, ticker): training size, holdout RMSE and the final forecast (as_of + 6)."""
    holdout = F.col("split") == "holdout"
    err2 = (F.col("prediction") - F.col("close")) ** 2
    is_fc = F.col("kind") == "forecast"
    return scored.groupBy("as_of", "ticker").agg(
        F.max("n_train").cast("bigint").alias("n_train"),
        F.sqrt(F.avg(F.when(holdout, err2))).alias("rmse"),
        F.max_by("prediction", F.when(is_fc, F.col("date"))).alias("forecast"),
    )


def per_ticker_as_of_models(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                            tickers=None) -> DataFrame:
    """Holdout RMSE and final forecast of every (as_of, ticker) backtest model."""
    return model_summary(walk_forward_scores(spark, data_dir, end, n, tickers=tickers)).select("as_of", "ticker", "n_train", "rmse", "forecast")


def walk_forward_forecasts(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                           tickers=None) -> DataFrame:
    """Each backtest date's five-day projection per ticker."""
    return walk_forward_scores(spark, data_dir, end, n, tickers=tickers).where(F.col("kind") == "forecast").select(
        "as_of", "ticker", "date", "close", "prediction"
    )


def walk_forward_trailing_scores(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                                 tickers=None) -> DataFrame:
    """Each backtest date's last thirty days per ticker, scored by that date's model."""
    scored = walk_forward_scores(spark, data_dir, end, n, tickers=tickers)
    return scored.where(
        (F.col("kind") == "history") & (F.col("date") >= F.date_sub(F.col("as_of"), TRAILING_DAYS))
    ).select("as_of", "ticker", "date", "open", "close", "prediction")


def walk_forward_error_summary(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                               tickers=None) -> DataFrame:
    """Per ticker: how many backtest models, and the least, mean and greatest holdout RMSE."""
    models = per_ticker_as_of_models(spark, data_dir, end, n, tickers)
    return models.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("as_of_count"), F.min("rmse").alias("min_rmse"),
        F.avg("rmse").alias("mean_rmse"), F.max("rmse").alias("max_rmse"),
    )
