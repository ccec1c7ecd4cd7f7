"""Jobs over the feature table: the table itself, splits, windows, frames and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.backtest import BACKTEST_DAYS, as_of_history
from tickerlens.operators.features import (
    FEATURE_ROW, feature_row, forecast_frame, latest_rows, preview, price_features, trailing_window,
)
from tickerlens.operators.metrics import regression_metrics
from tickerlens.operators.splits import TRAIN_FRACTION, holdout_rows, train_holdout_split as split_series
from tickerlens.plans.common import BACKTEST_TICKERS, END_DATE, chosen_tickers, clean, features, keep_tickers, raw
from tickerlens.plans.sql import BACKTEST_CTE, CLEAN_BARS_CTE, FEATURES_CTE, MARKS_CTE, SPLIT_CTE
from tickerlens.schemas import CLEAN_BARS
from tickerlens.session import work_dir
from tickerlens.sources.bars import clean_bars
from tickerlens.sources.marks import read_marks

FEATURE_SCHEMA_COLUMNS = ["ticker"] + FEATURE_ROW


def write_feature_table(feats: DataFrame, path: str) -> None:
    """Store features partitioned by ticker, replacing only the tickers present."""
    (
        feats.select(*FEATURE_SCHEMA_COLUMNS)
        .repartition("ticker")
        .sortWithinPartitions("ticker", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ticker")
        .parquet(path)
    )


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    layout = price_features(spark.createDataFrame([], CLEAN_BARS)).select(*FEATURE_SCHEMA_COLUMNS).schema
    return spark.read.schema(layout).parquet(path).select(*FEATURE_SCHEMA_COLUMNS)


def price_feature_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Build the per-ticker feature table from the clean bars and store it partitioned by ticker."""
    store = store or work_dir(spark, "price_feature_table")
    write_feature_table(features(spark, data_dir), store)
    return read_feature_table(spark, store)


def train_holdout_split(spark: SparkSession, data_dir: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Each ticker's feature rows ranked by date and split into the first 80% and the rest."""
    return split_series(features(spark, data_dir), fraction=fraction).select(
        "ticker", "date", "rank", "n_rows", "n_train", "split"
    )


def latest_feature_row(spark: SparkSession, data_dir: str, as_of=END_DATE) -> DataFrame:
    """Each ticker's most recent feature row on or before ``as_of``."""
    return feature_row(latest_rows(features(spark, data_dir), as_of))


def forecast_feature_frame(spark: SparkSession, data_dir: str, as_of=END_DATE, days: int = 6) -> DataFrame:
    """The latest row carried onto ``as_of + 2 .. as_of + days`` with features recomputed there."""
    latest = latest_rows(features(spark, data_dir), as_of)
    return feature_row(forecast_frame(latest, as_of, days))


def trailing_month_features(spark: SparkSession, data_dir: str, as_of=END_DATE, days: int = 30) -> DataFrame:
    """Full-history feature rows dated ``as_of - days .. as_of``."""
    return feature_row(trailing_window(features(spark, data_dir), as_of, days))


def feature_preview(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The first ``n`` feature rows by ticker then date."""
    return feature_row(preview(features(spark, data_dir), n))


def backtest_features(spark: SparkSession, data_dir: str, n: int = BACKTEST_TICKERS, tickers=None,
                      sentiment: bool = False) -> DataFrame:
    """Feature rows of the tickers a backtest covers, with their position.

    These are the given ``tickers``, or the first ``n`` listed, or with ``n=0``
    all listed. Other tickers' bars are dropped before they are cleaned. With
    ``sentiment`` the rows are those of the twelve-feature model.
    """
    chosen = chosen_tickers(spark, data_dir, tickers, n, numbered=True)
    bounded = tickers is not None or n > 0
    bars = clean_bars(keep_tickers(raw(spark, data_dir, "price_bars"), chosen, bounded))
    feats = sentiment_features(spark, data_dir, bars) if sentiment else price_features(bars)
    return feats.join(F.broadcast(chosen) if bounded else chosen, "ticker")


def as_of_feature_history(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                          days: int = BACKTEST_DAYS, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Every backtest date with the feature rows each chosen ticker had by then, ranked and split."""
    history = as_of_history(backtest_features(spark, data_dir, n), end, days)
    split = split_series(history, keys=("as_of", "ticker"), fraction=fraction)
    return split.select("as_of", "ticker", "date", "rank", "n_rows", "split", "close", "moving_avg_close")


def moving_average_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R squared of the seven-bar average as a predictor of close, per ticker's holdout."""
    holdout = holdout_rows(split_series(features(spark, data_dir)))
    m = regression_metrics(holdout, ["ticker"], prediction="moving_avg_close", label="close")
    return m.select("ticker", F.col("n").cast("bigint").alias("n_holdout"), "rmse", "mae", "r2")


def sentiment_features(spark: SparkSession, data_dir: str, bars: DataFrame | None = None) -> DataFrame:
    """Clean bars (all, unless given) inner-joined with the stored daily sentiment, then the feature table over the joined rows.

    The join comes first, so lags and averages skip days without a mark.
    """
    marks = read_marks(raw(spark, data_dir, "sentiment_marks")).select("ticker", "date", "sentiment")
    joined = (clean(spark, data_dir) if bars is None else bars).join(marks, ["ticker", "date"], "inner")
    return price_features(joined, extra=["sentiment"])


def sentiment_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve-feature model's input: price features over bars that have a sentiment mark."""
    return feature_row(sentiment_features(spark, data_dir), extra=["sentiment"])


def sentiment_join_at_midnight(spark: SparkSession, data_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Bars matched to marks only where the bar's instant is midnight of the mark's date in ``zone``."""
    marks = read_marks(raw(spark, data_dir, "sentiment_marks")).select("ticker", "date", "sentiment")
    midnight = F.make_timestamp(
        F.year("date"), F.month("date"), F.dayofmonth("date"), F.lit(0), F.lit(0), F.lit(0), F.lit(zone)
    )
    keyed = marks.select("ticker", F.col("date").alias("mark_date"), midnight.alias("bar_ts"), "sentiment")
    bars = clean(spark, data_dir).select("ticker", "bar_ts", "close")
    return bars.join(keyed, ["ticker", "bar_ts"], "inner").select(
        "ticker", F.col("mark_date").alias("date"), "bar_ts", "close", "sentiment"
    )




# Reference SQL (DuckDB, raw tables as views) -----------------------------------------------------

_FEATURE_COLS = """ticker, date, open, high, low, close, volume, open_close_change, max_day_change, lag_close,
       daily_change, moving_avg_close, dividend, stock_split"""

PRICE_FEATURE_TABLE_SQL = "WITH " + FEATURES_CTE + "\nSELECT " + _FEATURE_COLS + " FROM features"

TRAIN_HOLDOUT_SPLIT_SQL = "WITH " + SPLIT_CTE + """
SELECT ticker, date, rank, n_rows, n_train, CASE WHEN rank <= n_train THEN 'train' ELSE 'holdout' END AS split
FROM split"""

LATEST_FEATURE_ROW_SQL = "WITH " + FEATURES_CTE + """
SELECT """ + _FEATURE_COLS + """ FROM features WHERE date <= DATE '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1"""

FORECAST_FEATURE_FRAME_SQL = "WITH " + FEATURES_CTE + r""",
latest AS (
  SELECT * FROM features WHERE date <= DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
),
carried AS (
  SELECT l.ticker, CAST(d AS DATE) AS date, open, high, low, close, volume, open_close_change, dividend, stock_split
  FROM latest l, range(DATE '2025-01-01', DATE '2025-01-07', INTERVAL 1 DAY) t(d)
),
framed AS (
  SELECT ticker, date, open, high, low, close, volume, open_close_change, high - low AS max_day_change,
         lag(close) OVER w AS lag_close, close - lag(close) OVER w AS daily_change,
         avg(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_close, dividend, stock_split
  FROM carried WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT """ + _FEATURE_COLS + " FROM framed WHERE lag_close IS NOT NULL"

TRAILING_MONTH_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT """ + _FEATURE_COLS + """ FROM features WHERE date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'"""

FEATURE_PREVIEW_SQL = "WITH " + FEATURES_CTE + """
SELECT """ + _FEATURE_COLS + """ FROM features ORDER BY ticker COLLATE "C", date LIMIT 8"""

AS_OF_FEATURE_HISTORY_SQL = "WITH " + BACKTEST_CTE + """
SELECT as_of, ticker, date, rank, n_rows,
       CASE WHEN rank <= CAST(floor(n_rows * 0.8) AS BIGINT) THEN 'train' ELSE 'holdout' END AS split,
       close, moving_avg_close
FROM history_split"""

MOVING_AVERAGE_BASELINE_METRICS_SQL = "WITH " + SPLIT_CTE + """
SELECT ticker, count(*) AS n_holdout,
       sqrt(avg((moving_avg_close - close) * (moving_avg_close - close))) AS rmse,
       avg(abs(moving_avg_close - close)) AS mae,
       CASE WHEN var_pop(close) = 0 THEN NULL
            ELSE 1 - avg((moving_avg_close - close) * (moving_avg_close - close)) / var_pop(close) END AS r2
FROM split WHERE rank > n_train GROUP BY ticker"""

SENTIMENT_FEATURE_TABLE_SQL = "WITH " + CLEAN_BARS_CTE + "," + MARKS_CTE.lstrip() + r""",
joined AS (SELECT c.*, m.sentiment FROM clean c JOIN marks m USING (ticker, date)),
derived AS (
  SELECT ticker, date, open, high, low, close, volume,
         CASE WHEN open = 0 THEN NULL ELSE (close - open) / open END AS open_close_change,
         high - low AS max_day_change, lag(close) OVER w AS lag_close, close - lag(close) OVER w AS daily_change,
         avg(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_close,
         CAST(CASE WHEN dividends > 0 THEN 1 ELSE 0 END AS INTEGER) AS dividend,
         CAST(CASE WHEN stock_splits <> 1 THEN 1 ELSE 0 END AS INTEGER) AS stock_split, sentiment
  FROM joined WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT """ + _FEATURE_COLS + """, sentiment FROM derived
WHERE open_close_change IS NOT NULL AND lag_close IS NOT NULL"""

SENTIMENT_JOIN_AT_MIDNIGHT_SQL = "WITH " + CLEAN_BARS_CTE + "," + MARKS_CTE.lstrip() + """
SELECT c.ticker, m.date, c.bar_ts, c.close, m.sentiment
FROM clean c JOIN marks m ON c.ticker = m.ticker
 AND c.bar_ts = timezone('America/New_York', CAST(m.date AS TIMESTAMP))"""
