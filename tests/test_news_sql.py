"""News and text jobs against their reference SQL on the raw tables."""

import pytest

from tests.compare import assert_same_rows, duck_rows
from tickerlens.plans import news, universe

CASES = [
    (news.news_hit_ingest, news.NEWS_HIT_INGEST_SQL),
    (news.news_search_range, news.NEWS_SEARCH_RANGE_SQL),
    (news.article_text_extraction, news.ARTICLE_TEXT_EXTRACTION_SQL),
    (news.news_articles, news.NEWS_ARTICLES_SQL),
    (news.article_keywords, news.ARTICLE_KEYWORDS_SQL),
    (news.article_summaries, news.ARTICLE_SUMMARIES_SQL),
    (news.article_polarity_class, news.ARTICLE_POLARITY_CLASS_SQL),
    (news.daily_sentiment_counts, news.DAILY_SENTIMENT_COUNTS_SQL),
    (news.sentiment_shares, news.SENTIMENT_SHARES_SQL),
    (news.ticker_sentiment_score, news.TICKER_SENTIMENT_SCORE_SQL),
    (news.sentiment_series, news.SENTIMENT_SERIES_SQL),
    (news.trailing_sentiment_series, news.TRAILING_SENTIMENT_SERIES_SQL),
    (news.weekly_news_gain, news.WEEKLY_NEWS_GAIN_SQL),
    (news.sentiment_marks_read, news.SENTIMENT_MARKS_READ_SQL),
    (news.sentiment_mark_agreement, news.SENTIMENT_MARK_AGREEMENT_SQL),
    (news.word_frequencies, news.WORD_FREQUENCIES_SQL),
    (news.failed_download_list, news.FAILED_DOWNLOAD_LIST_SQL),
    (news.ticker_news_coverage, news.TICKER_NEWS_COVERAGE_SQL),
    (news.outlet_coverage, news.OUTLET_COVERAGE_SQL),
    (universe.universe_tickers, universe.UNIVERSE_TICKERS_SQL),
    (universe.universe_coverage, universe.UNIVERSE_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(sql, data_dir))
