"""Backtest calendars and the as-of fan-out of a series.

A backtest runs every weekday as-of date of a period. Each date sees only the
rows dated on or before it. The fan-out is a generator over each row's own
date (no join): a row dated d belongs to every as-of date from d to the end.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import as_date, weekday_dates

BACKTEST_DAYS = 31


def backtest_start(end, days: int = BACKTEST_DAYS):
    return F.date_sub(as_date(end), days - 1)


def as_of_history(rows: DataFrame, end, days: int = BACKTEST_DAYS) -> DataFrame:
    """Copy each row onto every backtest as-of date on or after its own date."""
    start, stop = backtest_start(end, days), as_date(end)
    return rows.withColumn("as_of", F.explode(weekday_dates(F.greatest(F.col("date"), start), stop)))


def latest_by_as_of(rows: DataFrame, end, days: int = BACKTEST_DAYS,
                    keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """For every backtest date, each key's latest row on or before it, without a group-by.

    A row dated d is the latest for the as-of dates from d up to the day before
    the key's next row, so it is copied onto exactly those dates.
    """
    start, stop = backtest_start(end, days), as_date(end)
    with_next = rows.withColumn("_next", F.lead("date").over(Window.partitionBy(*keys).orderBy("date")))
    last_day = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), stop), stop)
    return with_next.withColumn("as_of", F.explode(weekday_dates(F.greatest(F.col("date"), start), last_day))).drop("_next")


def first_after(rows: DataFrame, end, ahead: int, days: int = BACKTEST_DAYS, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """For every backtest date, each key's first row dated ``as_of + ahead`` or later.

    Like ``latest_by_as_of``, a row is copied onto exactly the dates it serves: those
    whose date ahead lies after the key's row before it.
    """
    start, stop = backtest_start(end, days), as_date(end)
    before = F.lag("date").over(Window.partitionBy(*keys).orderBy("date"))
    first = F.greatest(start, F.date_sub(F.col("_before"), ahead - 1))
    last = F.least(stop, F.date_sub(F.col("date"), ahead))
    return rows.withColumn("_before", before).withColumn("as_of", F.explode(weekday_dates(first, last))).drop("_before")
