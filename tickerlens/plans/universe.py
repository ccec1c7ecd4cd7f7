"""Jobs over the ticker listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.plans.common import clean, features, raw
from tickerlens.plans.news import hits
from tickerlens.plans.sql import FEATURES_CTE, HITS_CTE, MARKS_CTE, UNIVERSE_CTE
from tickerlens.sources.marks import read_marks
from tickerlens.sources.universe import universe_tickers as listing


def universe_tickers(spark: SparkSession, data_dir: str, n: int = 0) -> DataFrame:
    """Usable listed tickers in document order with their position; the first ``n`` when n > 0."""
    return listing(raw(spark, data_dir, "universe"), n)


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed ticker: clean bars, feature rows, news articles, stored marks and the last bar date."""
    tickers = listing(raw(spark, data_dir, "universe"), 0).select("position", "ticker")
    bars = clean(spark, data_dir).groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"), F.max("date").alias("last_bar"))
    feats = features(spark, data_dir).groupBy("ticker").agg(F.count(F.lit(1)).alias("feature_rows"))
    arts = hits(spark, data_dir).select("ticker", "link").distinct().groupBy("ticker").agg(F.count(F.lit(1)).alias("articles"))
    marks = read_marks(raw(spark, data_dir, "sentiment_marks")).groupBy("ticker").agg(F.count(F.lit(1)).alias("marks"))
    out = tickers
    for part in (bars, feats, arts, marks):
        out = out.join(part, "ticker", "left")
    return out.select(
        "position", "ticker",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("bars", "feature_rows", "articles", "marks")],
        "last_bar",
    )


# Reference SQL (DuckDB, raw tables as views) -----------------------------------------------------

UNIVERSE_TICKERS_SQL = "WITH " + UNIVERSE_CTE + "\nSELECT position, ticker, doc_pos, entry_key, cik, title FROM listed"

UNIVERSE_COVERAGE_SQL = "WITH " + UNIVERSE_CTE + "," + FEATURES_CTE.lstrip() + "," + HITS_CTE.lstrip() + "," + MARKS_CTE.lstrip() + """
SELECT l.position, l.ticker,
  (SELECT count(*) FROM clean c WHERE c.ticker = l.ticker) AS bars,
  (SELECT count(*) FROM features f WHERE f.ticker = l.ticker) AS feature_rows,
  (SELECT count(DISTINCT link) FROM hits h WHERE h.ticker = l.ticker) AS articles,
  (SELECT count(*) FROM marks m WHERE m.ticker = l.ticker) AS marks,
  (SELECT max(date) FROM clean c WHERE c.ticker = l.ticker) AS last_bar
FROM listed l"""
