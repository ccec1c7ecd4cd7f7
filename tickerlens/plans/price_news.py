"""What the news said around price moves: falls from a peak, and whether tone leads or follows prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tickerlens.functions.sentiment import news_score
from tickerlens.operators.adjustment import adjusted_prices
from tickerlens.operators.news_windows import window_counts
from tickerlens.operators.sentiment import WEEK, daily_counts
from tickerlens.plans.bars import ADJUSTED_PRICE_HISTORY_SQL
from tickerlens.plans.common import clean
from tickerlens.plans.news import ARTICLE_POLARITY_CLASS_SQL, classified

#: A bar is down when it is below its peak by more than rounding.
PEAK_TOLERANCE = 1e-9
LAGS = range(-5, 6)


def _by_date() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date")


def usable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted closes that are finite and above 0: ticker, date, price."""
    price = F.col("adj_close")
    return adjusted_prices(clean(spark, data_dir)).where((price > 0) & (price < float("inf"))).select("ticker", "date", price.alias("price"))


def _score() -> Column:
    return news_score(F.col("pos"), F.col("neu"), F.col("neg")).alias("score")


def price_fall_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fall of a ticker's price from a peak until it recovers, with the news from the week before the peak on.

    ``depth`` is the share of the peak that was lost at the lowest bar and
    ``bars`` how many bars the fall took. ``recovery_date`` is null while it lasts.
    """
    peak = F.max("price").over(_by_date().rowsBetween(Window.unboundedPreceding, 0))
    bars = usable_prices(spark, data_dir).withColumn("peak", peak).withColumn("next_date", F.lead("date").over(_by_date()))
    down = F.col("price") < F.col("peak") * (1 - PEAK_TOLERANCE)
    # A bar that is not down opens a stretch; the down bars after it are its fall.
    marked = bars.withColumn("down", down).withColumn("stretch", F.count_if(~F.col("down")).over(_by_date()))
    in_fall = lambda c: F.when(F.col("down"), F.col(c))
    falls = marked.groupBy("ticker", "stretch").agg(
        F.min("date").alias("peak_date"), F.min_by("date", F.when(F.col("down"), F.struct("price", "date"))).alias("low_date"),
        F.max_by("next_date", "date").alias("recovery_date"), F.count_if("down").alias("bars"),
        (1 - F.min(in_fall("price")) / F.max(in_fall("peak"))).alias("depth"),
    ).where("bars > 0")
    windows = falls.withColumn("start", F.date_sub("peak_date", WEEK)).withColumn("end", F.col("recovery_date"))
    return window_counts(daily_counts(classified(spark, data_dir)), windows).select(
        "ticker", "peak_date", "low_date", "recovery_date", "bars", "depth", "pos", "neu", "neg", _score())


def news_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a ticker's news tone goes with its price moves up to five bars later or earlier.

    A bar's tone is the score of the news since the bar before. A positive lag
    pairs tone with later moves. ``correlation`` is Pearson's over the pairs,
    null when one side never changes.
    """
    bars = usable_prices(spark, data_dir).select(
        "ticker", "date", (F.col("price") / F.lag("price").over(_by_date()) - 1).alias("move"),
        F.date_add(F.lag("date").over(_by_date()), 1).alias("start"), F.col("date").alias("end"))
    toned = window_counts(daily_counts(classified(spark, data_dir)), bars).select("ticker", "date", "move", _score())
    moves = toned.select("ticker", "score", *[F.lead("move", lag).over(_by_date()).alias(f"move{i}") for i, lag in enumerate(LAGS)])

    def pair(i: int, lag: int) -> Column:
        move = F.when(F.col("score").isNotNull(), F.col(f"move{i}"))
        tone = F.when(F.col(f"move{i}").isNotNull(), F.col("score"))
        varied = (F.min(move) < F.max(move)) & (F.min(tone) < F.max(tone))
        # Spark's own corr() divides by zero where one side never changes, even inside a condition.
        correlation = F.try_divide(F.regr_sxy(tone, move), F.sqrt(F.regr_sxx(tone, move)) * F.sqrt(F.regr_syy(tone, move)))
        return F.struct(F.lit(lag).alias("lag"), F.count(move).alias("pairs"), F.when(varied, correlation).alias("correlation"))

    return moves.groupBy("ticker").agg(F.array(*[pair(i, lag) for i, lag in enumerate(LAGS)]).alias("lags")).select("ticker", F.inline("lags"))


# Reference SQL (DuckDB, raw tables as views) -----------------------------------------------------

_PRICES_AND_NEWS = "WITH adjusted AS (" + ADJUSTED_PRICE_HISTORY_SQL + "), articles_by_class AS (" + ARTICLE_POLARITY_CLASS_SQL + """),
prices AS (SELECT ticker, date, adj_close AS price FROM adjusted WHERE isfinite(adj_close) AND adj_close > 0),"""

_SCORE = """CASE WHEN pos + neu + neg > 0 THEN
  CAST(pos AS DOUBLE) / (pos + neu + neg) * 1.0 + CAST(neu AS DOUBLE) / (pos + neu + neg) * 0.25 + CAST(neg AS DOUBLE) / (pos + neu + neg) * -1.0 END AS score"""

_COUNTS = """count(*) FILTER (WHERE class = 'positive') AS pos, count(*) FILTER (WHERE class = 'neutral') AS neu,
       count(*) FILTER (WHERE class = 'negative') AS neg"""

PRICE_FALL_NEWS_SQL = _PRICES_AND_NEWS + """
peaks AS (SELECT *, max(price) OVER w AS peak, lead(date) OVER w AS next_date FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)),
marked AS (SELECT *, price < peak * (1 - 1e-9) AS down FROM peaks),
stretches AS (SELECT *, count(*) FILTER (WHERE NOT down) OVER (PARTITION BY ticker ORDER BY date) AS stretch FROM marked),
falls AS (
  SELECT ticker, min(date) AS peak_date, arg_min(date, (price, date)) FILTER (WHERE down) AS low_date,
         CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE max(next_date) END AS recovery_date,
         count(*) FILTER (WHERE down) AS bars, 1 - min(price) FILTER (WHERE down) / max(peak) FILTER (WHERE down) AS depth
  FROM stretches GROUP BY ticker, stretch HAVING count(*) FILTER (WHERE down) > 0),
counted AS (
  SELECT f.ticker, peak_date, low_date, recovery_date, bars, depth, """ + _COUNTS + """
  FROM falls f LEFT JOIN articles_by_class a ON a.ticker = f.ticker AND a.date >= peak_date - 7 AND (recovery_date IS NULL OR a.date <= recovery_date)
  GROUP BY ALL)
SELECT *, """ + _SCORE + " FROM counted"

NEWS_LEAD_LAG_SQL = _PRICES_AND_NEWS + """
numbered AS (SELECT ticker, date, price / lag(price) OVER w - 1 AS move, lag(date) OVER w AS before, row_number() OVER w AS place
             FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)),
counted AS (SELECT b.ticker, place, move, """ + _COUNTS + """
            FROM numbered b LEFT JOIN articles_by_class a ON a.ticker = b.ticker AND a.date > before AND a.date <= b.date GROUP BY ALL),
toned AS (SELECT *, """ + _SCORE + """ FROM counted),
lags AS (SELECT CAST(unnest(range(-5, 6)) AS INTEGER) AS lag),
pairs AS (SELECT t.ticker, lag, t.score, m.move FROM toned t CROSS JOIN lags
          LEFT JOIN toned m ON m.ticker = t.ticker AND m.place = t.place + lag)
SELECT ticker, lag, count(*) FILTER (WHERE score IS NOT NULL AND move IS NOT NULL) AS pairs,
       CASE WHEN count(DISTINCT score) FILTER (WHERE move IS NOT NULL) > 1 AND count(DISTINCT move) FILTER (WHERE score IS NOT NULL) > 1
            THEN corr(score, move) END AS correlation
FROM pairs GROUP BY ticker, lag"""
