"""Per-bar price expressions used as model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def open_close_change(open_: Column, close: Column) -> Column:
    """``(close - open) / open``; null when open is 0, so such bars later drop out."""
    return F.try_divide(close - open_, open_)


def max_day_change(high: Column, low: Column) -> Column:
    """The day's range ``high - low``."""
    return high - low


def dividend_flag(dividends: Column) -> Column:
    """1 on a day that paid a dividend, else 0."""
    return F.when(dividends > 0, 1).otherwise(0).cast("int")


def split_flag(stock_splits: Column, no_split: float = 1.0) -> Column:
    """1 when the split ratio differs from ``no_split``, else 0.

    The provider writes 0 on days without a split, so with the default
    ``no_split=1`` nearly every day is flagged; this is the model's rule.
    Pass ``no_split=0`` to flag only real splits.
    """
    return F.when(stock_splits != F.lit(float(no_split)), 1).otherwise(0).cast("int")


def real_split_flag(stock_splits: Column) -> Column:
    """1 on a day with an actual split ratio (above 0 and not 1)."""
    return F.when((stock_splits > 0) & (stock_splits != 1.0), 1).otherwise(0).cast("int")


def actual_change(open_: Column, close: Column) -> Column:
    """The bar's own move ``close - open``."""
    return close - open_


def is_missing(c: Column) -> Column:
    """Null or NaN."""
    return c.isNull() | F.isnan(c)
