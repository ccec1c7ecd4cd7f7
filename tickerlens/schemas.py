"""Declared schemas of the raw input tables. Reads never infer types."""

from pyspark.sql import types as T

UNIVERSE = T.StructType([
    T.StructField("doc_pos", T.LongType()),
    T.StructField("entry_key", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("cik", T.LongType()),
    T.StructField("title", T.StringType()),
])

PRICE_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_time", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

NEWS_HITS = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("media", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("published_text", T.StringType()),
    T.StructField("searched_at", T.TimestampType()),
])

ARTICLE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

SENTIMENT_MARKS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("sentiment", T.IntegerType()),
])

RAW_TABLES = {
    "universe": UNIVERSE,
    "price_bars": PRICE_BARS,
    "news_hits": NEWS_HITS,
    "article_pages": ARTICLE_PAGES,
    "lexicon": LEXICON,
    "sentiment_marks": SENTIMENT_MARKS,
}

# Stored clean bar history, one row per (ticker, date).
CLEAN_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("bar_ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CLEAN_BAR_COLUMNS = [f.name for f in CLEAN_BARS.fields]
