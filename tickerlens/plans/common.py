"""Shared inputs of the jobs, built lazily from the raw tables of one data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.sources.bars import clean_bars
from tickerlens.sources.tables import read_table
from tickerlens.sources.universe import listed_tickers, ticker_list, universe_tickers
from tickerlens.operators.features import price_features

# Default as-of and end date of the reports and series.
END_DATE = dt.date(2024, 12, 31)
# Tickers a backtest covers by default: the first ten of the listing.
BACKTEST_TICKERS = 10


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(raw(spark, data_dir, "price_bars"))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_features(clean(spark, data_dir))


def chosen_tickers(spark: SparkSession, data_dir: str, tickers=None, n: int = 0, numbered: bool = False) -> DataFrame:
    """The tickers a job covers: an explicit list, the first ``n`` listed, or all listed.

    ``numbered`` asks for their ``position`` too: the place in the given list or in the listing.
    """
    if tickers is not None:
        return ticker_list(spark, tickers)
    if n > 0 or numbered:
        return universe_tickers(raw(spark, data_dir, "universe"), n).select("ticker", "position")
    return listed_tickers(raw(spark, data_dir, "universe")).select("ticker")


def keep_tickers(df: DataFrame, tickers: DataFrame, bounded: bool) -> DataFrame:
    """Semi join on ticker; the list is broadcast only when its size is bounded by a parameter."""
    side = tickers.select("ticker")
    if bounded:
        side = F.broadcast(side)
    return df.join(side, "ticker", "left_semi")
