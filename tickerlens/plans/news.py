"""Jobs over news hits and article pages: ingest, text, polarity, sentiment series and coverage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.dates import as_date
from tickerlens.operators import sentiment as S
from tickerlens.operators.articles import (
    ARTICLE_COLUMNS, article_classes, article_scores, assemble_articles, extract_pages, latest_good_pages, pages_of,
)
from tickerlens.operators.articles import article_summaries as summaries_of
from tickerlens.operators.mentions import ticker_mentions
from tickerlens.operators.summaries import article_keywords as keywords_of
from tickerlens.operators.wordfreq import approx_top_words, top_words
from tickerlens.plans.common import BACKTEST_TICKERS, END_DATE, chosen_tickers, keep_tickers, raw
from tickerlens.plans.sql import (
    ARTICLES_CTE, CLASSES_CTE, HITS_CTE, MARKS_CTE, PAGES_CTE, SUMMARIES_CTE, UNIVERSE_CTE,
)
from tickerlens.session import work_dir
from tickerlens.sources.marks import read_marks, unreadable_marks, write_sentiment_file
from tickerlens.sources.news import HIT_COLUMNS, ingest_hits, unresolved_hits

RANGE_START = "2024-12-01"
RANGE_END = "2024-12-31"
SERIES_DAYS = 365
HLL_LG_K = 14


# Shared inputs -----------------------------------------------------------------------------------

def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_hits(raw(spark, data_dir, "news_hits"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_pages(raw(spark, data_dir, "article_pages"))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_articles(hits(spark, data_dir), pages(spark, data_dir))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "lexicon")


def wanted(spark: SparkSession, data_dir: str, start=None, end=None, tickers: DataFrame | None = None):
    """Articles as ``ticker, link, date`` with the text of the pages they need.

    With ``start`` and ``end`` only articles first published in that range
    count, with ``tickers`` only those about one of them; other pages are left out
    before their text is extracted.
    """
    return wanted_of(hits(spark, data_dir), raw(spark, data_dir, "article_pages"), start, end, tickers)


def wanted_of(found: DataFrame, downloads: DataFrame, start=None, end=None, tickers: DataFrame | None = None):
    """``wanted`` for ingested hits and raw page downloads."""
    if tickers is not None:
        found = found.join(tickers.select("ticker"), "ticker", "left_semi")
    pairs = found.groupBy("ticker", "link").agg(F.min("published_date").alias("date"))
    if start is not None:
        pairs = pairs.where(F.col("date").between(as_date(start), as_date(end)))
    if start is not None or tickers is not None:
        downloads = pages_of(downloads, pairs)
    return pairs, extract_pages(downloads)


def summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries_of(*wanted(spark, data_dir), lexicon(spark, data_dir))


def classified(spark: SparkSession, data_dir: str, start=None, end=None, tickers: DataFrame | None = None) -> DataFrame:
    """Polarity class per article, of those that ``wanted`` selects."""
    return article_classes(*wanted(spark, data_dir, start, end, tickers), lexicon(spark, data_dir))


def classified_before(spark: SparkSession, data_dir: str, end, days: int, tickers: DataFrame) -> DataFrame:
    """Polarity class per article about ``tickers`` from the ``days`` days before ``end``, and ``end`` itself."""
    return classified(spark, data_dir, F.date_sub(as_date(end), days), end, tickers)


# Ingest and search -------------------------------------------------------------------------------

def news_hit_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Drop re-delivered hits, resolve publication dates and store the hits table.

    Hits whose date does not resolve are also written to ``<store>/unresolved``.
    """
    store = store or work_dir(spark, "news_hit_ingest")
    table = os.path.join(store, "hits")
    hits(spark, data_dir).write.mode("overwrite").parquet(table)
    stored = spark.read.parquet(table).select(*HIT_COLUMNS)
    unresolved_hits(stored).write.mode("overwrite").parquet(os.path.join(store, "unresolved"))
    return stored


def news_search_range(spark: SparkSession, data_dir: str, tickers=None, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Articles about the given tickers (default: every listed ticker) first published in [start, end]."""
    chosen = chosen_tickers(spark, data_dir, tickers).where(F.length(F.trim("ticker")) > 0)
    found = keep_tickers(hits(spark, data_dir), chosen, bounded=tickers is not None)
    first_key = F.struct(F.col("published_date").isNull(), F.col("published_date"), F.col("hit_id"))
    pairs = found.groupBy("ticker", "link").agg(
        F.min("published_date").alias("published_date"),
        F.min_by(F.struct("media", "title"), first_key).alias("h"),
        F.count(F.lit(1)).alias("hits"),
    )
    return pairs.where(F.col("published_date").between(as_date(start), as_date(end))).select(
        "ticker", "link", "published_date", "h.media", "h.title", F.col("hits").cast("bigint")
    )


# Article text ------------------------------------------------------------------------------------

def news_text_search(spark: SparkSession, data_dir: str, tickers=None, start=None, end=None) -> DataFrame:
    """Articles whose headline or story mentions a ticker, under whatever ticker they were filed.

    Covers every listed ticker, or those given. With ``start`` or ``end``, only articles
    first published in that range are searched. ``tagged`` tells whether a hit
    of the article carries the ticker.
    """
    chosen = chosen_tickers(spark, data_dir, tickers)
    found = hits(spark, data_dir)
    links = found.groupBy("link").agg(F.min("published_date").alias("published_date"))
    if start is not None:
        links = links.where(F.col("published_date") >= as_date(start))
    if end is not None:
        links = links.where(F.col("published_date") <= as_date(end))
    headlines = found.select("link", F.col("title").alias("text")).distinct().join(links.select("link"), "link", "left_semi")
    stories = latest_good_pages(extract_pages(pages_of(raw(spark, data_dir, "article_pages"), links)))
    mentions = ticker_mentions(headlines, chosen).withColumn("part", F.lit("headline")).unionByName(
        ticker_mentions(stories.select(F.col("url").alias("link"), F.col("body").alias("text")), chosen).withColumn("part", F.lit("story")))
    tags = found.select("ticker", "link").distinct().withColumn("tag", F.lit(True))
    return (
        mentions.groupBy("ticker", "link")
        .agg(F.bool_or(F.col("part") == "headline").alias("in_headline"), F.bool_or(F.col("part") == "story").alias("in_story"))
        .join(links, "link").join(tags, ["ticker", "link"], "left")
        .select("ticker", "link", "published_date", "in_headline", "in_story", F.col("tag").isNotNull().alias("tagged"))
    )


def article_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline and story text of every fetch attempt, failed ones as empty rows."""
    return pages(spark, data_dir)


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One article record per (ticker, link) with the text of its latest successful download."""
    return articles(spark, data_dir).select(*ARTICLE_COLUMNS)


def article_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent non-stop words of each downloaded article."""
    fetched = articles(spark, data_dir).where(F.col("fetched"))
    return keywords_of(fetched, lexicon(spark, data_dir), k)


def article_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-sentence extractive summary of each article; unfetched articles get ''."""
    return summaries(spark, data_dir)


def polarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """VADER-style neg, neu, pos and compound scores of each article summary."""
    return article_scores(*wanted(spark, data_dir), lexicon(spark, data_dir))


def article_polarity_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each summary's positive and negative lexicon weight and its class."""
    return classified(spark, data_dir)


# Sentiment ---------------------------------------------------------------------------------------

def daily_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, neutral and negative article counts per ticker and publication day."""
    c = S.daily_counts(classified(spark, data_dir))
    return c.select(
        "ticker", "date", F.col("pos").alias("positive"), F.col("neu").alias("neutral"),
        F.col("neg").alias("negative"), (F.col("pos") + F.col("neu") + F.col("neg")).alias("total"),
    )


def sentiment_shares(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Per ticker with articles in [start, end]: each class's count, share and pie-chart label."""
    return S.shares(S.class_counts(classified(spark, data_dir, start, end), ["ticker"]))


def ticker_sentiment_score(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Every listed ticker's weighted news score over [start, end] and its buy signal."""
    tickers = chosen_tickers(spark, data_dir)
    counts = S.range_counts(classified(spark, data_dir, start, end, tickers), tickers, start, end)
    return S.with_score(counts).select("ticker", "pos", "neu", "neg", "score", F.col("sentiment").alias("signal"))


def computed_series(spark: SparkSession, data_dir: str, end=END_DATE, days: int = SERIES_DAYS) -> DataFrame:
    tickers = chosen_tickers(spark, data_dir)
    return S.expanding_series(classified_before(spark, data_dir, end, days, tickers), tickers, end, days)


def sentiment_series(spark: SparkSession, data_dir: str, end=END_DATE, days: int = SERIES_DAYS,
                     store: str | None = None) -> DataFrame:
    """Each listed ticker's daily 0/1 series over expanding news windows, written as a sentiment file.

    The series is stored once under ``<store>/series``; the sentiment file
    (``<store>/file``) is written from the stored rows.
    """
    store = store or work_dir(spark, "sentiment_series")
    table = os.path.join(store, "series")
    computed_series(spark, data_dir, end, days).write.mode("overwrite").parquet(table)
    series = spark.read.parquet(table)
    write_sentiment_file(series, os.path.join(store, "file"))
    return series.select("ticker", "date", "pos", "neu", "neg", "score", "sentiment")


def trailing_sentiment_series(spark: SparkSession, data_dir: str, end=END_DATE, days: int = SERIES_DAYS) -> DataFrame:
    """Each listed ticker's daily 0/1 series from the week of news up to each day only."""
    tickers = chosen_tickers(spark, data_dir)
    return S.trailing_series(classified_before(spark, data_dir, end, days + S.WEEK, tickers), tickers, end, days)


def weekly_news_gain(spark: SparkSession, data_dir: str, end=END_DATE, n: int = BACKTEST_TICKERS,
                     days: int = 31) -> DataFrame:
    """Per backtest weekday and chosen ticker: last week's news score and the move gain factors."""
    return weekly_gains_of(spark, data_dir, chosen_tickers(spark, data_dir, n=n), end, days)


def weekly_gains_of(spark: SparkSession, data_dir: str, tickers: DataFrame, end, days: int) -> DataFrame:
    """``weekly_news_gain`` for the given tickers."""
    return S.weekly_gains(classified_before(spark, data_dir, end, days + S.WEEK, tickers), tickers, end, days)


def sentiment_marks_read(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The stored sentiment file resolved to one row per (ticker, date).

    Lines whose date is missing or unreadable are written to ``store`` (a
    fresh work folder by default) so they can be inspected.
    """
    lines = raw(spark, data_dir, "sentiment_marks")
    unreadable_marks(lines).write.mode("overwrite").parquet(store or work_dir(spark, "unreadable_marks"))
    return read_marks(lines)


def sentiment_mark_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: days in both the stored file and a fresh series, how many agree, and one-sided days."""
    stored = read_marks(raw(spark, data_dir, "sentiment_marks")).select("ticker", "date", F.col("sentiment").alias("s_old"))
    fresh = computed_series(spark, data_dir).select("ticker", "date", F.col("sentiment").alias("s_new"))
    both = stored.join(fresh, ["ticker", "date"], "full")
    return both.groupBy("ticker").agg(
        F.count_if(F.col("s_old").isNotNull() & F.col("s_new").isNotNull()).cast("bigint").alias("both"),
        F.count_if(F.col("s_old") == F.col("s_new")).cast("bigint").alias("agree"),
        F.count_if(F.col("s_new").isNull()).cast("bigint").alias("stored_only"),
        F.count_if(F.col("s_old").isNull()).cast("bigint").alias("computed_only"),
    )


# Words -------------------------------------------------------------------------------------------

def word_frequencies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty most common non-stop words across each ticker's summaries."""
    return top_words(summaries(spark, data_dir), lexicon(spark, data_dir), k)


def approx_word_frequencies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Estimated most common summary words per ticker, one pass, bounded memory per task."""
    return approx_top_words(summaries(spark, data_dir), lexicon(spark, data_dir), k)


# Coverage ----------------------------------------------------------------------------------------

def failed_download_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose every download attempt failed, with attempts and the last status."""
    return (
        _pages_status(spark, data_dir)
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.col("ok").cast("int")).alias("any_ok"),
            F.max("fetched_at").alias("last_attempt"),
            F.max_by(F.struct("http_status"), F.struct("fetched_at", "page_id")).alias("last"),
        )
        .where(F.col("any_ok") == 0)
        .select("url", "attempts", "last_attempt", F.col("last.http_status").alias("last_status"))
    )


def _pages_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "article_pages").select(
        "page_id", "url", "fetched_at", "http_status",
        ((F.col("http_status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)).alias("ok"),
    )


def fetched_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links with at least one successful download; needs no page text."""
    return _pages_status(spark, data_dir).where(F.col("ok")).select(F.col("url").alias("link")).distinct()


def ticker_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and month of publication: articles, their hits, downloaded ones and the failed share."""
    pairs = hits(spark, data_dir).groupBy("ticker", "link").agg(
        F.min("published_date").alias("date"), F.count(F.lit(1)).alias("n_hits")
    )
    got = fetched_links(spark, data_dir).withColumn("fetched", F.lit(True))
    arts = pairs.where(F.col("date").isNotNull()).join(got, "link", "left")
    return (
        arts.groupBy("ticker", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.sum("n_hits").cast("bigint").alias("hits"),
            F.count_if(F.col("fetched")).cast("bigint").alias("fetched"),
        )
        .withColumn("unfetched_share", F.lit(1.0) - F.col("fetched") / F.col("articles"))
    )


def outlet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet (null included): hits, distinct articles, tickers covered and downloaded articles."""
    got = fetched_links(spark, data_dir).withColumn("fetched", F.lit(True))
    h = hits(spark, data_dir).join(got, "link", "left")
    return h.groupBy("media").agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("link").alias("articles"),
        F.countDistinct("ticker").alias("tickers"),
        F.countDistinct(F.when(F.col("fetched"), F.col("link"))).alias("fetched_articles"),
    )


def approx_news_reach(spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct articles and outlets per ticker and month, from mergeable HLL sketches.

    With ``lg_k = 14`` the relative standard error is about 0.8%; small counts
    stay in the sketch's exact list mode.
    """
    dated = hits(spark, data_dir).where(F.col("published_date").isNotNull())
    return dated.groupBy("ticker", F.trunc("published_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("link", lg_k)).alias("articles"),
        F.hll_sketch_estimate(F.hll_sketch_agg("media", lg_k)).alias("outlets"),
    )


# Reference SQL (DuckDB, raw tables as views) -----------------------------------------------------

_SCORE = """CASE WHEN pos + neu + neg = 0 THEN NULL ELSE
  (CAST(pos AS DOUBLE) / (pos + neu + neg)) * 1.0 + (CAST(neu AS DOUBLE) / (pos + neu + neg)) * 0.25
  + (CAST(neg AS DOUBLE) / (pos + neu + neg)) * -1.0 END"""

NEWS_HIT_INGEST_SQL = "WITH " + HITS_CTE + "\nSELECT * FROM hits"

NEWS_SEARCH_RANGE_SQL = "WITH " + UNIVERSE_CTE + "," + HITS_CTE.lstrip() + r""",
found AS (SELECT h.* FROM hits h WHERE h.ticker IN (SELECT ticker FROM listed)),
firsts AS (
  SELECT ticker, link, media, title FROM found
  QUALIFY row_number() OVER (PARTITION BY ticker, link ORDER BY published_date ASC NULLS LAST, hit_id) = 1
),
pairs AS (SELECT ticker, link, min(published_date) AS published_date, count(DISTINCT hit_id) AS hits FROM found GROUP BY ALL)
SELECT p.ticker, p.link, p.published_date, f.media, f.title, p.hits
FROM pairs p JOIN firsts f USING (ticker, link)
WHERE p.published_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'"""

ARTICLE_TEXT_EXTRACTION_SQL = "WITH " + PAGES_CTE + """
SELECT page_id, url, fetched_at, ok, media_host, title, body FROM pages"""

NEWS_ARTICLES_SQL = "WITH " + ARTICLES_CTE + """
SELECT ticker, link, date, media, headline, fetched, page_id, title, body FROM articles"""

ARTICLE_KEYWORDS_SQL = "WITH " + ARTICLES_CTE + r""",
body_tokens AS (
  SELECT ticker, link, unnest(regexp_extract_all(lower(body), '[\pL'']+')) AS token FROM articles WHERE fetched
),
counted AS (
  SELECT ticker, link, token, count(*) AS n FROM body_tokens
  WHERE token NOT IN (SELECT term FROM lexicon WHERE kind = 'stop') GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, link ORDER BY n DESC, token COLLATE "C") AS r FROM counted
)
SELECT a.ticker, a.link, coalesce(k.keywords, []) AS keywords
FROM (SELECT ticker, link FROM articles WHERE fetched) a
LEFT JOIN (SELECT ticker, link, list(token ORDER BY r) AS keywords FROM ranked WHERE r <= 10 GROUP BY ALL) k USING (ticker, link)"""

ARTICLE_SUMMARIES_SQL = "WITH " + SUMMARIES_CTE + """
SELECT ticker, link, date, n_sentences, summary FROM summaries"""

ARTICLE_POLARITY_CLASS_SQL = "WITH " + CLASSES_CTE + """
SELECT ticker, link, date, pos, neg, class FROM classes"""

DAILY_SENTIMENT_COUNTS_SQL = "WITH " + CLASSES_CTE + """
SELECT ticker, date, count(*) FILTER (WHERE class = 'positive') AS positive,
       count(*) FILTER (WHERE class = 'neutral') AS neutral, count(*) FILTER (WHERE class = 'negative') AS negative,
       count(*) AS total
FROM classes WHERE date IS NOT NULL GROUP BY ticker, date"""

SENTIMENT_SHARES_SQL = "WITH " + CLASSES_CTE + r""",
counts AS (
  SELECT ticker, count(*) FILTER (WHERE class = 'positive') AS pos, count(*) FILTER (WHERE class = 'neutral') AS neu,
         count(*) FILTER (WHERE class = 'negative') AS neg, count(*) AS n
  FROM classes WHERE date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY ticker
),
stacked AS (
  SELECT ticker, 'Positive' AS class, pos AS count, n FROM counts UNION ALL
  SELECT ticker, 'Neutral', neu, n FROM counts UNION ALL
  SELECT ticker, 'Negative', neg, n FROM counts
)
SELECT ticker, class, count, 100.0 * count / n AS share,
       class || ' [' || CAST(CAST(round_even(100.0 * count / n, 0) AS BIGINT) AS VARCHAR) || '%]' AS label
FROM stacked"""

TICKER_SENTIMENT_SCORE_SQL = "WITH " + UNIVERSE_CTE + "," + CLASSES_CTE.lstrip() + """,
counts AS (
  SELECT l.ticker,
         count(c.class) FILTER (WHERE c.class = 'positive') AS pos, count(c.class) FILTER (WHERE c.class = 'neutral') AS neu,
         count(c.class) FILTER (WHERE c.class = 'negative') AS neg
  FROM listed l LEFT JOIN classes c ON c.ticker = l.ticker AND c.date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  GROUP BY l.ticker
)
SELECT ticker, pos, neu, neg, """ + _SCORE + """ AS score,
       CAST(CASE WHEN """ + _SCORE + """ >= 0.7 THEN 1 ELSE 0 END AS INTEGER) AS signal
FROM counts"""

def _series_base(first: str, stop: str, base: str | None = None) -> str:
    return (base or _SERIES_BASE).replace("@FIRST@", first).replace("@STOP@", stop)


_SERIES_BASE = "WITH " + UNIVERSE_CTE + "," + CLASSES_CTE.lstrip() + """,
daily AS (
  SELECT ticker, date, count(*) FILTER (WHERE class = 'positive') AS pos,
         count(*) FILTER (WHERE class = 'neutral') AS neu, count(*) FILTER (WHERE class = 'negative') AS neg
  FROM classes WHERE date IS NOT NULL GROUP BY ticker, date
),
calendar AS (
  SELECT l.ticker, CAST(d AS DATE) AS date FROM listed l, range(DATE '@FIRST@', DATE '@STOP@', INTERVAL 1 DAY) t(d)
),
filled AS (
  SELECT c.ticker, c.date, coalesce(d.pos, 0) AS pos, coalesce(d.neu, 0) AS neu, coalesce(d.neg, 0) AS neg
  FROM calendar c LEFT JOIN daily d USING (ticker, date)
)"""

SENTIMENT_SERIES_SQL = _series_base("2024-01-02", "2025-01-01") + """,
running AS (
  SELECT ticker, date,
    sum(pos) OVER w AS pos, sum(neu) OVER w AS neu, sum(neg) OVER w AS neg
  FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, CAST(pos AS BIGINT) AS pos, CAST(neu AS BIGINT) AS neu, CAST(neg AS BIGINT) AS neg,
       """ + _SCORE + """ AS score, CAST(CASE WHEN """ + _SCORE + """ >= 0.7 THEN 1 ELSE 0 END AS INTEGER) AS sentiment
FROM running WHERE date < DATE '2024-12-31'"""

TRAILING_SENTIMENT_SERIES_SQL = _series_base("2023-12-27", "2024-12-31") + """,
rolling AS (
  SELECT ticker, date,
    sum(pos) OVER w AS pos, sum(neu) OVER w AS neu, sum(neg) OVER w AS neg
  FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, CAST(pos AS BIGINT) AS pos, CAST(neu AS BIGINT) AS neu, CAST(neg AS BIGINT) AS neg,
       """ + _SCORE + """ AS score, CAST(CASE WHEN """ + _SCORE + """ >= 0.7 THEN 1 ELSE 0 END AS INTEGER) AS sentiment
FROM rolling WHERE date >= DATE '2024-01-02'"""

WEEKLY_NEWS_GAIN_SQL = _series_base(
    "2024-11-24", "2025-01-01", _SERIES_BASE.replace("FROM listed l,", "FROM (SELECT * FROM listed WHERE position < 10) l,")) + """,
rolling AS (
  SELECT ticker, date AS as_of,
    sum(pos) OVER w AS pos, sum(neu) OVER w AS neu, sum(neg) OVER w AS neg
  FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
),
scored AS (SELECT *, """ + _SCORE + """ AS score FROM rolling WHERE as_of >= DATE '2024-12-01' AND isodow(as_of) <= 5)
SELECT as_of, ticker, CAST(pos + neu + neg AS BIGINT) AS articles, score,
  CASE WHEN score IS NULL THEN 1.0 WHEN score >= 0.7 THEN 1.5 WHEN score >= 0.3 THEN 1.0 ELSE 0.5 END AS up_gain,
  CASE WHEN score IS NULL THEN 1.0 WHEN score >= 0.7 THEN 0.5 WHEN score >= 0.3 THEN 1.0 ELSE 1.5 END AS down_gain
FROM scored"""

SENTIMENT_MARKS_READ_SQL = "WITH " + MARKS_CTE + """
SELECT ticker, date, sentiment, line_no, writes, conflicting FROM marks"""

SENTIMENT_MARK_AGREEMENT_SQL = "WITH computed AS (" + SENTIMENT_SERIES_SQL + "),\n" + MARKS_CTE.lstrip() + """
SELECT ticker,
  count(*) FILTER (WHERE o.sentiment IS NOT NULL AND n.sentiment IS NOT NULL) AS both,
  count(*) FILTER (WHERE o.sentiment = n.sentiment) AS agree,
  count(*) FILTER (WHERE n.sentiment IS NULL) AS stored_only,
  count(*) FILTER (WHERE o.sentiment IS NULL) AS computed_only
FROM (SELECT ticker, date, sentiment FROM marks) o FULL JOIN (SELECT ticker, date, sentiment FROM computed) n USING (ticker, date)
GROUP BY ticker"""

WORD_FREQUENCIES_SQL = "WITH " + SUMMARIES_CTE + r""",
words AS (
  SELECT ticker, unnest(regexp_extract_all(lower(summary), '[\pL'']+')) AS word FROM summaries
),
counted AS (
  SELECT ticker, word, count(*) AS count FROM words
  WHERE word NOT IN (SELECT term FROM lexicon WHERE kind = 'stop') GROUP BY ALL
)
SELECT ticker, CAST(r AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY count DESC, word COLLATE "C") AS r FROM counted
) WHERE r <= 20"""

FAILED_DOWNLOAD_LIST_SQL = """
SELECT url, count(*) AS attempts, max(fetched_at) AS last_attempt, arg_max(http_status, (fetched_at, page_id)) AS last_status
FROM article_pages GROUP BY url
HAVING count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL AND length(html) > 0) = 0"""

TICKER_NEWS_COVERAGE_SQL = "WITH " + HITS_CTE + """,
good AS (SELECT DISTINCT url FROM article_pages WHERE http_status = 200 AND length(html) > 0),
pairs AS (SELECT ticker, link, min(published_date) AS date, count(*) AS n_hits FROM hits GROUP BY ALL)
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS articles, CAST(sum(n_hits) AS BIGINT) AS hits,
       count(*) FILTER (WHERE link IN (SELECT url FROM good)) AS fetched,
       1.0 - CAST(count(*) FILTER (WHERE link IN (SELECT url FROM good)) AS DOUBLE) / count(*) AS unfetched_share
FROM pairs WHERE date IS NOT NULL GROUP BY ALL"""

OUTLET_COVERAGE_SQL = "WITH " + HITS_CTE + """,
good AS (SELECT DISTINCT url FROM article_pages WHERE http_status = 200 AND length(html) > 0)
SELECT media, count(DISTINCT hit_id) AS hits, count(DISTINCT link) AS articles, count(DISTINCT ticker) AS tickers,
       count(DISTINCT link) FILTER (WHERE link IN (SELECT url FROM good)) AS fetched_articles
FROM hits GROUP BY media"""
