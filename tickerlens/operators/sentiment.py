"""Article classes to daily counts, shares, news scores and 0/1 sentiment series.

Each article is classified once. Windows of news (the expanding window of the
stored series, the week before a date) are running sums over a complete daily
calendar per ticker, so no article is rescored per window and no window
needs a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import as_date, day_range
from tickerlens.functions.sentiment import buy_signal, down_gain, news_score, up_gain

CLASSES = [("Positive", "pos"), ("Neutral", "neu"), ("Negative", "neg")]
WEEK = 7


def class_counts(classified: DataFrame, keys) -> DataFrame:
    """Counts of positive, neutral and negative articles per key."""
    c = F.col("class")
    return classified.groupBy(*keys).agg(
        F.count_if(c == "positive").cast("bigint").alias("pos"),
        F.count_if(c == "neutral").cast("bigint").alias("neu"),
        F.count_if(c == "negative").cast("bigint").alias("neg"),
    )


def daily_counts(classified: DataFrame, start=None, end=None) -> DataFrame:
    """Class counts per (ticker, publication date), dated articles only, optionally within [start, end]."""
    dated = classified.where(F.col("date").isNotNull())
    if start is not None:
        dated = dated.where(F.col("date") >= as_date(start))
    if end is not None:
        dated = dated.where(F.col("date") <= as_date(end))
    return class_counts(dated, ["ticker", "date"])


def range_counts(classified: DataFrame, tickers: DataFrame, start, end) -> DataFrame:
    """Class counts per listed ticker over articles dated in [start, end]; zero for tickers without news."""
    counts = class_counts(
        classified.where(F.col("date").between(as_date(start), as_date(end))), ["ticker"]
    )
    return tickers.select("ticker").join(counts, "ticker", "left").select(
        "ticker", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pos", "neu", "neg")]
    )


def with_score(counts: DataFrame) -> DataFrame:
    """Add ``score`` (null without articles) and the 0/1 ``sentiment``."""
    score = news_score(F.col("pos"), F.col("neu"), F.col("neg"))
    return counts.withColumn("score", score).withColumn("sentiment", buy_signal(F.col("score")))


def calendar_counts(daily: DataFrame, tickers: DataFrame, first, last) -> DataFrame:
    """Every (ticker, day) from ``first`` to ``last`` with that day's class counts (0 when none)."""
    days = tickers.select("ticker", F.explode(day_range(as_date(first), as_date(last))).alias("date"))
    return days.join(daily, ["ticker", "date"], "left").select(
        "ticker", "date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pos", "neu", "neg")]
    )


def expanding_series(classified: DataFrame, tickers: DataFrame, end, days: int = 365) -> DataFrame:
    """For i = 1 .. days-1, the row dated ``end - i`` counts the ticker's articles dated in [end - i, end].

    Later news shapes earlier rows: this is the stored series' rule. Each
    ticker gets exactly ``days - 1`` rows.
    """
    end_c = as_date(end)
    first = F.date_sub(end_c, days - 1)
    daily = daily_counts(classified, first, end_c)
    cal = calendar_counts(daily, tickers, first, end_c)
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    running = cal.select("ticker", "date", *[F.sum(c).over(w).alias(c) for c in ("pos", "neu", "neg")])
    return with_score(running.where(F.col("date") < end_c)).select(
        "ticker", "date", "pos", "neu", "neg", "score", "sentiment"
    )


def trailing_series(classified: DataFrame, tickers: DataFrame, end, days: int = 365, width: int = WEEK) -> DataFrame:
    """Rows dated ``end - i`` (i = 1 .. days-1), each counting the articles dated in [d - width + 1, d]."""
    end_c = as_date(end)
    first_row = F.date_sub(end_c, days - 1)
    last_row = F.date_sub(end_c, 1)
    daily = daily_counts(classified, F.date_sub(first_row, width - 1), last_row)
    cal = calendar_counts(daily, tickers, F.date_sub(first_row, width - 1), last_row)
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(width - 1), 0)
    rolling = cal.select("ticker", "date", *[F.sum(c).over(w).alias(c) for c in ("pos", "neu", "neg")])
    return with_score(rolling.where(F.col("date") >= first_row)).select(
        "ticker", "date", "pos", "neu", "neg", "score", "sentiment"
    )


def weekly_gains(classified: DataFrame, tickers: DataFrame, end, days: int = 31, lookback: int = WEEK) -> DataFrame:
    """Per backtest weekday ``as_of`` in the ``days`` dates ending at ``end`` and ticker: the score of
    the articles dated in [as_of - lookback, as_of] and the gain factors for predicted rises and falls."""
    end_c = as_date(end)
    first_as_of = F.date_sub(end_c, days - 1)
    first_day = F.date_sub(first_as_of, lookback)
    cal = calendar_counts(daily_counts(classified, first_day, end_c), tickers, first_day, end_c)
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-lookback, 0)
    rolling = cal.select("ticker", F.col("date").alias("as_of"), *[F.sum(c).over(w).alias(c) for c in ("pos", "neu", "neg")])
    scored = rolling.where((F.col("as_of") >= first_as_of) & (F.weekday("as_of") < 5)).withColumn(
        "score", news_score(F.col("pos"), F.col("neu"), F.col("neg"))
    )
    return scored.select(
        "as_of", "ticker",
        (F.col("pos") + F.col("neu") + F.col("neg")).cast("bigint").alias("articles"),
        "score",
        up_gain(F.col("score")).alias("up_gain"),
        down_gain(F.col("score")).alias("down_gain"),
    )


def shares(counts: DataFrame) -> DataFrame:
    """Three rows per ticker with articles: class, count, percentage share and a chart label.

    The label rounds the share half to even, as Python's ``round`` does.
    """
    n = F.col("pos") + F.col("neu") + F.col("neg")
    stacked = counts.where(n > 0).select(
        "ticker", n.alias("n"),
        F.explode(F.array(*[F.struct(F.lit(label).alias("class"), F.col(c).alias("count")) for label, c in CLASSES])).alias("x"),
    )
    share = F.lit(100.0) * F.col("x.count") / F.col("n")
    return stacked.select(
        "ticker", F.col("x.class").alias("class"), F.col("x.count").cast("bigint").alias("count"),
        share.alias("share"),
    ).withColumn(
        "label", F.format_string("%s [%d%%]", F.col("class"), F.bround(F.col("share"), 0).cast("bigint"))
    )
