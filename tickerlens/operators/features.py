"""The per-ticker daily feature table and the frames derived from it.

All windows are partitioned by the series key (ticker, or ticker and as-of date
in a backtest) and ordered by date, so each series is sorted on its own and no
window ever gathers the whole table in one partition. A series holds at most
one row per calendar day, which bounds every window partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import as_date, day_range
from tickerlens.functions.prices import dividend_flag, max_day_change, open_close_change, split_flag

# Model inputs, in the order the models see them.
FEATURE_COLUMNS = [
    "open", "high", "low", "close", "volume",
    "open_close_change", "max_day_change", "daily_change", "moving_avg_close",
    "dividend", "stock_split",
]

# Columns of a feature row after the key.
FEATURE_ROW = [
    "date", "open", "high", "low", "close", "volume",
    "open_close_change", "max_day_change", "lag_close", "daily_change", "moving_avg_close",
    "dividend", "stock_split",
]

MOVING_AVERAGE_ROWS = 7


def _series(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("date")


def derive_features(bars: DataFrame, keys: Sequence[str] = ("ticker",), extra: Sequence[str] = (),
                    no_split: float = 1.0) -> DataFrame:
    """Add the feature columns to bars, before any row is dropped.

    ``lag_close`` and ``moving_avg_close`` share one window specification, so
    Spark plans a single exchange and sort for both.
    """
    keys = list(keys)
    w = _series(keys)
    lag_close = F.lag("close").over(w)
    return bars.select(
        *keys, "date", "open", "high", "low", "close", "volume",
        open_close_change(F.col("open"), F.col("close")).alias("open_close_change"),
        max_day_change(F.col("high"), F.col("low")).alias("max_day_change"),
        lag_close.alias("lag_close"),
        (F.col("close") - lag_close).alias("daily_change"),
        F.avg("close").over(w.rowsBetween(-(MOVING_AVERAGE_ROWS - 1), 0)).alias("moving_avg_close"),
        dividend_flag(F.col("dividends")).alias("dividend"),
        split_flag(F.col("stock_splits"), no_split).alias("stock_split"),
        *extra,
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows holding any null or NaN."""
    return df.dropna(how="any")


def price_features(clean: DataFrame, keys: Sequence[str] = ("ticker",), extra: Sequence[str] = (),
                   no_split: float = 1.0) -> DataFrame:
    """The feature table: derive over every clean bar, then drop rows with a null.

    Each ticker loses its first bar (no previous close) and its zero-open bars
    (no ratio), whose closes still count in later lags and averages.
    """
    return drop_incomplete(derive_features(clean, keys, extra, no_split))


def latest_rows(features: DataFrame, as_of, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Each key's most recent row dated on or before ``as_of``; a hash aggregate, no sort."""
    keys = list(keys)
    cols = [c for c in features.columns if c not in keys]
    return (
        features.where(F.col("date") <= as_date(as_of))
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.col("date")).alias("r"))
        .select(*keys, "r.*")
    )


def trailing_window(df: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows dated ``as_of - days`` to ``as_of``, both inclusive; apply after the windows."""
    end = as_date(as_of)
    return df.where(F.col("date").between(F.date_sub(end, days), end))


def forecast_frame(latest: DataFrame, as_of, days: int = 6, keys: Sequence[str] = ("ticker",),
                   carried: Sequence[str] = ()) -> DataFrame:
    """Carry each key's latest row onto the calendar days after ``as_of`` and recompute features there.

    Rows are dated ``as_of + 1`` to ``as_of + days``; lag, change, range and the
    seven-row average are recomputed over these rows alone, and the first row
    (which has no previous close) is dropped, leaving ``days - 1`` rows.
    ``as_of`` may be a date or a column of the ``latest`` rows.
    """
    keys = list(keys)
    end = as_date(as_of)
    future = latest.select(
        *keys,
        F.explode(day_range(F.date_add(end, 1), F.date_add(end, days))).alias("date"),
        "open", "high", "low", "close", "volume", "open_close_change", "dividend", "stock_split",
        *carried,
    )
    w = _series(keys)
    lag_close = F.lag("close").over(w)
    framed = future.select(
        *keys, "date", "open", "high", "low", "close", "volume", "open_close_change",
        max_day_change(F.col("high"), F.col("low")).alias("max_day_change"),
        lag_close.alias("lag_close"),
        (F.col("close") - lag_close).alias("daily_change"),
        F.avg("close").over(w.rowsBetween(-(MOVING_AVERAGE_ROWS - 1), 0)).alias("moving_avg_close"),
        "dividend", "stock_split", *carried,
    )
    return drop_incomplete(framed)


def preview(df: DataFrame, n: int = 8, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """The first ``n`` rows by key then date: a top-k, planned as TakeOrderedAndProject."""
    return df.orderBy(*keys, "date").limit(n)


def feature_row(df: DataFrame, keys: Sequence[str] = ("ticker",), extra: Sequence[str] = ()) -> DataFrame:
    return df.select(*keys, *FEATURE_ROW, *extra)


def with_next_close(features: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Label each feature row with the close of the key's next feature row; the last row drops."""
    w = _series(keys)
    return features.withColumn("next_close", F.lead("close").over(w)).where(F.col("next_close").isNotNull())
