"""The daily buy/sell report over a backtest month, and its accuracy summary.

Per weekday as-of date and ticker: the projected close, the model's holdout
RMSE, the latest recent actual bar, and a ranking score; per as-of date the
best and worst scores are the predicted picks and the best and worst actual
moves the actual picks. Every date and ticker is one plan; the report is
written as one headed CSV per as-of date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.sentiment import scaled_delta
from tickerlens.operators.adjustment import adjusted_prices
from tickerlens.operators.backtest import BACKTEST_DAYS, as_of_history, first_after
from tickerlens.operators.picks import add_picks
from tickerlens.operators.splits import train_holdout_split as split_series
from tickerlens.plans.common import BACKTEST_TICKERS, END_DATE, chosen_tickers, clean
from tickerlens.plans.features import backtest_features
from tickerlens.plans.models import FORECAST_DAYS, RECENT_DAYS, walk_forward_scores
from tickerlens.plans.news import weekly_gains_of
from tickerlens.plans.sql import BACKTEST_CTE
from tickerlens.session import work_dir
from tickerlens.sources.report import read_report, report_columns, write_report


def finish_report(results: DataFrame, store: str | None, spark: SparkSession, name: str) -> DataFrame:
    """Pick per day, write one CSV per as_of, and return the report as written."""
    picked = add_picks(results.withColumn("actual_change", F.col("actual_close") - F.col("actual_open")))
    report = report_columns(picked, "predicted_close", "actual_open", "actual_close", "rmse", "score")
    path = store or work_dir(spark, name)
    write_report(report, path)
    return read_report(spark, path)


def model_results(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                  recent_days: int = RECENT_DAYS, tickers=None, sentiment: bool = False) -> DataFrame:
    """Per (as_of, ticker): forecast, holdout RMSE, latest recent actual bar and listing position.

    One aggregate over the scored rows, so the models are trained once. Groups
    without a holdout row dated ``as_of - recent_days .. as_of`` are left out.
    """
    return results_of(walk_forward_scores(spark, data_dir, end, n, tickers=tickers, sentiment=sentiment), recent_days)


def results_of(scored: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """``model_results`` of rows that the models of a backtest have scored."""
    holdout = F.col("split") == "holdout"
    recent = holdout & (F.col("date") >= F.date_sub(F.col("as_of"), recent_days))
    is_fc = F.col("kind") == "forecast"
    err2 = (F.col("prediction") - F.col("close")) ** 2
    results = scored.groupBy("as_of", "ticker").agg(
        F.sqrt(F.avg(F.when(holdout, err2))).alias("rmse"),
        F.max_by("prediction", F.when(is_fc, F.col("date"))).alias("forecast"),
        F.max_by(F.struct("date", "open", "close"), F.when(recent, F.col("date"))).alias("actual"),
        F.max("position").alias("position"),
    )
    return (
        results.where(F.col("actual").isNotNull())
        .select(
            "as_of", "ticker", "position", "rmse", F.col("actual.date").alias("actual_date"),
            F.col("actual.open").alias("actual_open"), F.col("actual.close").alias("actual_close"),
            F.col("forecast").alias("predicted_close"),
        )
        .withColumn("delta", F.col("predicted_close") - F.col("actual_close"))
    )


def daily_pick_report(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                      store: str | None = None, tickers=None) -> DataFrame:
    """The backtest report with the walk-forward models; score is the predicted move."""
    results = model_results(spark, data_dir, end, n, tickers=tickers).withColumn("score", F.col("delta"))
    return finish_report(results, store, spark, "daily_pick_report")


def daily_pick_report_with_news(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                                store: str | None = None, tickers=None) -> DataFrame:
    """The backtest report with the predicted move scaled by the past week's news gain."""
    gains = weekly_gains_of(spark, data_dir, chosen_tickers(spark, data_dir, tickers, n), end, BACKTEST_DAYS)
    results = scaled_by_news(model_results(spark, data_dir, end, n, tickers=tickers), gains)
    return finish_report(results, store, spark, "daily_pick_report_with_news")


def scaled_by_news(results: DataFrame, gains: DataFrame) -> DataFrame:
    """Results with the predicted move scaled by the ticker's news gain of the day as their score."""
    joined = results.join(gains.select("as_of", "ticker", "up_gain", "down_gain"), ["as_of", "ticker"], "left")
    up, down = F.coalesce("up_gain", F.lit(1.0)), F.coalesce("down_gain", F.lit(1.0))
    return joined.withColumn("score", scaled_delta(F.col("delta"), up, down))


def sentiment_walk_forward_report(spark: SparkSession, data_dir: str, end=END_DATE, n: int = 0,
                                  store: str | None = None, tickers=None) -> DataFrame:
    """The backtest report with the twelve-feature model, beside the picks of the price-only model.

    Covers every listed ticker unless told otherwise. The price-only model
    picks among the same tickers of a day. The CSV files hold the report's own columns.
    """
    price = model_results(spark, data_dir, end, n, tickers=tickers).select("as_of", "ticker", F.col("delta").alias("price_score"))
    both = model_results(spark, data_dir, end, n, tickers=tickers, sentiment=True).join(price, ["as_of", "ticker"])
    # Stored, so that the models are trained once for the report and the picks beside it.
    path = work_dir(spark, "sentiment_results")
    both.withColumn("score", F.col("delta")).write.parquet(path)
    results = spark.read.parquet(path)
    report = finish_report(results, store, spark, "sentiment_walk_forward_report")
    picks = add_picks(results, score="price_score", move="price_score").select(
        "as_of", F.col("ticker").alias("Stock"), F.col("predicted_buy").alias("PriceOnlyStockToBuy"),
        F.col("predicted_sell").alias("PriceOnlyStockToSell"))
    return report.join(picks, ["as_of", "Stock"])


def pick_strategy_returns(spark: SparkSession, data_dir: str, end=END_DATE, n: int = 0, tickers=None) -> DataFrame:
    """What following each day's picks would have returned, against holding every candidate.

    A return runs from the close that the day's report shows to the first close on or
    after the forecast's date, both adjusted for splits and dividends. It is null
    while that bar is missing. Covers every listed ticker unless told otherwise.
    """
    results = model_results(spark, data_dir, end, n, tickers=tickers)
    picked = add_picks(results, score="delta", move="delta")
    prices = adjusted_prices(clean(spark, data_dir)).select("ticker", "date", "adj_close")
    bought = prices.select("ticker", F.col("date").alias("actual_date"), F.col("adj_close").alias("entry"))
    sold = first_after(prices, end, FORECAST_DAYS).select("as_of", "ticker", F.col("adj_close").alias("exit"))
    held = picked.join(bought, ["ticker", "actual_date"], "left").join(sold, ["as_of", "ticker"], "left").withColumn(
        "return", F.when(F.col("entry") > 0, F.col("exit") / F.col("entry") - 1))
    of = lambda pick, column: F.max(F.when(F.col(pick) == 1, F.col(column)))
    return held.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("candidates"),
        of("predicted_buy", "ticker").alias("buy_stock"), of("predicted_buy", "return").alias("buy_return"),
        of("predicted_sell", "ticker").alias("sell_stock"), of("predicted_sell", "return").alias("sell_return"),
        F.avg("return").alias("mean_return"), F.max("return").alias("best_return"), F.min("return").alias("worst_return"))


def baseline_daily_report(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                          store: str | None = None, tickers=None) -> DataFrame:
    """The report with the seven-bar average standing in for the model, so every value is checkable."""
    history = split_series(as_of_history(backtest_features(spark, data_dir, n, tickers), end, BACKTEST_DAYS),
                           keys=("as_of", "ticker"))
    holdout = history.where(F.col("split") == "holdout")
    err2 = (F.col("moving_avg_close") - F.col("close")) ** 2
    recent = holdout.where(F.col("date") >= F.date_sub(F.col("as_of"), RECENT_DAYS))
    results = (
        holdout.groupBy("as_of", "ticker").agg(F.sqrt(F.avg(err2)).alias("rmse"), F.max("position").alias("position"))
        .join(
            recent.groupBy("as_of", "ticker").agg(F.max_by(F.struct("open", "close", "moving_avg_close"), F.col("date")).alias("a")),
            ["as_of", "ticker"],
        )
        .select(
            "as_of", "ticker", "position", "rmse",
            F.col("a.open").alias("actual_open"), F.col("a.close").alias("actual_close"),
            F.col("a.moving_avg_close").alias("predicted_close"),
        )
        .withColumn("score", F.col("predicted_close") - F.col("actual_close"))
    )
    return finish_report(results, store, spark, "baseline_daily_report")


def pick_accuracy_summary(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                          tickers=None) -> DataFrame:
    """Per ticker over the backtest: days, predicted and actual picks, and days both agreed."""
    r = daily_pick_report(spark, data_dir, end, n, tickers=tickers)
    return r.groupBy("Stock").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("PredictedStockToBuy").cast("bigint").alias("buy_picks"),
        F.sum("PredictedStockToSell").cast("bigint").alias("sell_picks"),
        F.sum("ActualStockToBuy").cast("bigint").alias("actual_buys"),
        F.sum("ActualStockToSell").cast("bigint").alias("actual_sells"),
        F.count_if((F.col("PredictedStockToBuy") == 1) & (F.col("ActualStockToBuy") == 1)).cast("bigint").alias("buy_hits"),
        F.count_if((F.col("PredictedStockToSell") == 1) & (F.col("ActualStockToSell") == 1)).cast("bigint").alias("sell_hits"),
    )


# Reference SQL (DuckDB, raw tables as views) -----------------------------------------------------

BASELINE_DAILY_REPORT_SQL = "WITH " + BACKTEST_CTE + """,
flagged AS (SELECT *, rank > CAST(floor(n_rows * 0.8) AS BIGINT) AS holdout FROM history_split),
errors AS (
  SELECT as_of, ticker, max(position) AS position,
         sqrt(avg((moving_avg_close - close) * (moving_avg_close - close))) AS rmse
  FROM flagged WHERE holdout GROUP BY as_of, ticker
),
recent AS (
  SELECT as_of, ticker, open, close, moving_avg_close FROM flagged
  WHERE holdout AND date >= as_of - 60
  QUALIFY row_number() OVER (PARTITION BY as_of, ticker ORDER BY date DESC) = 1
),
results AS (
  SELECT r.as_of, r.ticker, e.position, e.rmse, r.open AS actual_open, r.close AS actual_close,
         r.moving_avg_close AS predicted_close, r.moving_avg_close - r.close AS score, r.close - r.open AS change
  FROM recent r JOIN errors e USING (as_of, ticker)
)
SELECT as_of, ticker AS Stock, predicted_close AS PredictedClose, actual_open AS ActualOpen,
  actual_close AS ActualClose, rmse AS RMSE, score AS SentimentValue,
  CAST(row_number() OVER (PARTITION BY as_of ORDER BY score DESC, position) = 1 AS INTEGER) AS PredictedStockToBuy,
  CAST(row_number() OVER (PARTITION BY as_of ORDER BY score ASC, position) = 1 AS INTEGER) AS PredictedStockToSell,
  CAST(change = max(change) OVER (PARTITION BY as_of) AS INTEGER) AS ActualStockToBuy,
  CAST(change = min(change) OVER (PARTITION BY as_of) AS INTEGER) AS ActualStockToSell,
  change AS ActualDailyChange
FROM results"""


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                                 tickers=None) -> DataFrame:
    """How good the walk-forward projections were, per ticker and days ahead.

    Every forecast row (dated as_of + 2 .. as_of + 6) is paired with the
    ticker's clean bar of that calendar date, when one exists (weekends and
    holidays have none). Per (ticker, horizon): the number of pairs, the mean
    absolute error and the RMSE of the forecast against the actual close, and
    the same errors of the naive forecast that the price stays at the carried
    close.
    """
    forecasts = walk_forward_scores(spark, data_dir, end, n, tickers=tickers).where(F.col("kind") == "forecast").select(
        "as_of", "ticker", "date", F.col("close").alias("carried_close"), "prediction"
    )
    actual = clean(spark, data_dir).select("ticker", "date", F.col("close").alias("actual_close"))
    paired = forecasts.join(actual, ["ticker", "date"]).withColumn("horizon", F.datediff("date", "as_of"))
    err = F.col("prediction") - F.col("actual_close")
    naive = F.col("carried_close") - F.col("actual_close")
    return paired.groupBy("ticker", "horizon").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(naive)).alias("naive_mae"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"),
    )
