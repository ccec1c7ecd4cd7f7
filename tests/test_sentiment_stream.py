"""The sentiment signal kept current by streams. Hits and pages are made up for the test."""

import datetime as dt
import os

from tickerlens.schemas import ARTICLE_PAGES, LEXICON, NEWS_HITS, UNIVERSE
from tickerlens.streaming.news import sentiment_signal_stream


def test_pages_are_scored_once_and_later_downloads_revise_the_signal(spark, scratch):
    hits, pages, store = (os.path.join(scratch, name) for name in ("hits", "pages", "store"))
    at, link = lambda day: dt.datetime(2024, 1, day, 12), "https://news.example/1"
    listing = spark.createDataFrame([(0, "0", "ABC", 1, "Abc")], UNIVERSE)
    lexicon = spark.createDataFrame([("rise", 2.0, "valence"), ("fall", -2.0, "valence")], LEXICON)

    def arrive(page_id: int, word: str) -> dict:
        html = f"<html><title>News</title><article><p>Prices {word}.</p></article></html>"
        spark.createDataFrame([(page_id, link, at(3 + page_id), 200, html)], ARTICLE_PAGES).coalesce(1).write.mode("append").parquet(pages)
        signal = sentiment_signal_stream(spark, hits, pages, listing, lexicon, store, dt.date(2024, 1, 10), days=10)
        return {row.date.day: (row.pos, row.neu, row.neg) for row in signal.collect()}

    spark.createDataFrame([(1, "ABC", link, "News", "News", "Jan 3, 2024", at(3))], NEWS_HITS).coalesce(1).write.parquet(hits)
    for page_id, word, counts in ((1, "rise", (1, 0, 0)), (2, "fall", (0, 0, 1))):
        assert arrive(page_id, word) == {day: counts if day >= 3 else (0, 0, 0) for day in range(1, 10)}
    scored = spark.read.parquet(os.path.join(store, "page_classes"))
    assert sorted(row.page_id for row in scored.collect()) == [1, 2]
    assert "html" not in scored.columns
