"""Prices adjusted for later splits and dividends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _amount(value: Column) -> Column:
    """The value where it is a finite number above 0, else null."""
    return F.when((value > 0) & (value < float("inf")), value)


def adjusted_prices(bars: DataFrame) -> DataFrame:
    """Each clean bar in terms of its ticker's last bar.

    Prices are divided by the ratios of all later splits and reduced by the share
    of the preceding close that each later dividend paid out. A dividend without a
    preceding bar, or not below its close, is ignored. A later bar scales all
    earlier ones alike, so returns between two bars stay as they are.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    ratio = F.coalesce(_amount(F.col("stock_splits")), F.lit(1.0))
    paid, before = _amount(F.col("dividends")) * ratio, F.lag("close").over(series)
    events = bars.withColumn("_ratio", ratio).withColumn("_payout", F.when(before > paid, 1 - paid / before).otherwise(1.0))
    factors = events.withColumn("split_factor", F.coalesce(F.product("_ratio").over(later), F.lit(1.0))).withColumn(
        "dividend_factor", F.coalesce(F.product("_payout").over(later), F.lit(1.0)))
    return factors.select(
        "ticker", "date", "split_factor", "dividend_factor",
        *[(F.col(c) / F.col("split_factor") * F.col("dividend_factor")).alias(f"adj_{c}") for c in ("open", "high", "low", "close")],
        (F.col("volume") * F.col("split_factor")).alias("adj_volume"))
