"""Edge cases of validation, date parsing, HTML extraction, polarity rules and the listing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlens.functions.dates import mark_date, published_date
from tickerlens.operators.articles import extract_pages
from tickerlens.operators.polarity import text_classes
from tickerlens.schemas import ARTICLE_PAGES, LEXICON, PRICE_BARS, UNIVERSE
from tickerlens.sources.bars import clean_bars, quarantine_bars
from tickerlens.sources.marks import read_marks
from tickerlens.sources.universe import universe_tickers

UTC = dt.timezone.utc
FETCH = dt.datetime(2024, 1, 10, 22, 0, tzinfo=UTC)


def raw_bar(ticker, bar_time, o=10.0, h=11.0, lo=9.0, c=10.5, v=100, fetched=FETCH):
    return (ticker, bar_time, o, h, lo, c, v, 0.0, 0.0, fetched)


def test_validation_and_latest_copy(spark):
    later = FETCH + dt.timedelta(days=3)
    rows = [
        raw_bar("AAA", "2024-01-08 00:00:00-05:00", c=10.0),
        raw_bar("AAA", "2024-01-08 00:00:00-05:00", c=10.0),           # exact repeat
        raw_bar("AAA", "2024-01-08 00:00:00-05:00", c=11.0, fetched=later),  # restated later
        raw_bar("AAA", "2024-01-09 00:00:00-05:00", c=float("nan")),  # NaN close
        raw_bar("AAA", "2024-01-10 00:00:00-05:00", v=None),          # missing volume
        raw_bar("AAA", "2024-13-40 00:00:00-05:00"),                  # not a date
        raw_bar("AAA", "2024-01-11 00:00:00-05:00", c=12.0),
        raw_bar("AAA", "2024-01-11 00:00:00-05:00", c=12.5),          # same fetch: greatest close wins
        raw_bar(" aaa ", "2024-01-08 00:00:00-05:00"),                # tickers compare exactly
    ]
    raw = spark.createDataFrame(rows, PRICE_BARS)
    clean = {(r.ticker, r.date): r for r in clean_bars(raw).collect()}
    assert set(clean) == {("AAA", dt.date(2024, 1, 8)), ("AAA", dt.date(2024, 1, 11)), (" aaa ", dt.date(2024, 1, 8))}
    assert clean[("AAA", dt.date(2024, 1, 8))].close == 11.0
    assert clean[("AAA", dt.date(2024, 1, 11))].close == 12.5
    assert clean[("AAA", dt.date(2024, 1, 8))].bar_ts == dt.datetime(2024, 1, 8, 5, 0)
    reasons = sorted(r.reason for r in quarantine_bars(raw).collect())
    assert reasons == ["bad_time", "missing_price", "missing_volume"]


def test_clean_is_order_independent_and_idempotent(spark):
    rows = [raw_bar("AAA", f"2024-01-{d:02d} 00:00:00-05:00", c=float(d)) for d in range(2, 20)]
    raw = spark.createDataFrame(rows, PRICE_BARS)
    once = sorted(clean_bars(raw).collect())
    assert sorted(clean_bars(raw.unionByName(raw).repartition(4)).collect()) == once


@pytest.mark.parametrize("text,expected", [
    ("Mar 5, 2024", dt.date(2024, 3, 5)),
    ("  Dec 31, 2023 ", dt.date(2023, 12, 31)),
    ("30 mins ago", dt.date(2024, 1, 10)),
    ("23 hours ago", dt.date(2024, 1, 10)),
    ("1 day ago", dt.date(2024, 1, 9)),
    ("3 days ago", dt.date(2024, 1, 7)),
    ("1 days ago", dt.date(2024, 1, 9)),
    ("yesterday", None),
    ("Feb 30, 2024", None),
    ("99999999999999999999 days ago", None),
    ("99999999 days ago", None),
    (None, None),
])
def test_published_date(spark, text, expected):
    searched = dt.datetime(2024, 1, 10, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(text, searched)], "t string, s timestamp")
    assert df.select(published_date(F.col("t"), F.col("s")).alias("d")).first().d == expected


def test_published_date_ignores_session_zone(spark):
    searched = dt.datetime(2024, 1, 10, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([("2 hours ago", searched)], "t string, s timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(published_date(F.col("t"), F.col("s")).alias("d")).first().d == dt.date(2024, 1, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("text,expected", [
    ("2024-04-15", dt.date(2024, 4, 15)), ("4/15/2024", dt.date(2024, 4, 15)), ("04/05/2024", dt.date(2024, 4, 5)),
    ("2024-4-15", None), ("15.04.2024", None), ("", None), (None, None),
])
def test_mark_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(mark_date(F.col("t")).alias("d")).first().d == expected


def test_repeated_marks_keep_first_written(spark):
    lines = spark.createDataFrame(
        [(1, "2024-04-15", "AMZN", 0), (7, "4/15/2024", "AMZN", 1), (9, "bad", "AMZN", 1), (3, "2024-04-14", "AMZN", 1)],
        "line_no long, date_text string, ticker string, sentiment int",
    )
    rows = {r.date: r for r in read_marks(lines).collect()}
    assert rows[dt.date(2024, 4, 15)].sentiment == 0 and rows[dt.date(2024, 4, 15)].writes == 2
    assert rows[dt.date(2024, 4, 15)].conflicting is True
    assert rows[dt.date(2024, 4, 14)].conflicting is False and len(rows) == 2


# A made-up article page, with the clutter real pages carry.
PAGE = """<html><head><title>ACME &amp; Co &middot; Daily</title>
<script>var s = '<p>Sponsored</p>';</script><style>p {}</style></head>
<body><nav>Home</nav><!-- <p>hidden</p> --><ARTICLE class="x"><H1>Big news</H1>
<P>Shares rose &quot;sharply&quot;.<p>Costs &lt;fell&gt;&nbsp;again &copy; 2024.</ARTICLE>
<footer><p>Footer</p></footer></body></html>"""

STORY = """<title>T</title><div class="ad">Ad</div><div class="story"><p>Story text</p></div>"""


def test_extract_pages(spark):
    fetched = dt.datetime(2024, 1, 1, tzinfo=UTC)
    pages = spark.createDataFrame([
        (1, "https://www.Example.com/a", fetched, 200, PAGE),
        (2, "http://news.example.org:8080/b?x=1", fetched, 200, STORY),
        (3, "https://example.net/c", fetched, 404, None),
        (4, "https://example.net/d", fetched, 200, ""),
    ], ARTICLE_PAGES)
    out = {r.page_id: r for r in extract_pages(pages).collect()}
    assert out[1].title == "ACME & Co · Daily"
    assert out[1].body == 'Big news Shares rose "sharply". Costs <fell> again © 2024.'
    assert out[1].media_host == "example.com" and out[1].ok
    assert out[2].body == "Story text" and out[2].media_host == "news.example.org"
    assert (out[3].ok, out[3].title, out[3].body) == (False, "", "")
    assert (out[4].ok, out[4].body) == (False, "")


def test_polarity_rules(spark):
    lexicon = spark.createDataFrame([
        ("good", 2.0, "valence"), ("bad", -2.0, "valence"), ("very", 0.3, "booster"),
        ("not", -0.74, "negation"), ("the", 0.0, "stop"),
    ], LEXICON)
    texts = spark.createDataFrame([
        ("a", "Good news"),            # v = 2: pos 3
        ("b", "Very bad"),             # v = -2.3: neg 3.3
        ("c", "not the very good"),    # booster then negation: (2 + 0.3) * -0.74 = -1.702: neg 2.702
        ("d", "not one two three good"),  # negation four tokens back does not apply
        ("e", ""),
    ], "link string, summary string").withColumn("ticker", F.lit("T"))
    rows = {r.link: r for r in text_classes(texts, lexicon).collect()}
    assert (rows["a"].pos, rows["a"].neg, rows["a"]["class"]) == (3.0, 0.0, "positive")
    assert rows["b"].neg == pytest.approx(3.3) and rows["b"]["class"] == "negative"
    assert rows["c"].neg == pytest.approx(2.702) and rows["c"]["class"] == "negative"
    assert rows["d"].pos == pytest.approx(3.0)
    assert (rows["e"].pos, rows["e"].neg, rows["e"]["class"]) == (0.0, 0.0, "neutral")


def test_universe_order_and_cleanup(spark):
    uni = spark.createDataFrame([
        (0, "12", "kvz", 1, "K"), (3, "3", " QOR ", 2, "Q"), (5, "1", "KVZ", 1, "K class B"),
        (7, "0", "", 3, "E"), (9, "2", None, 4, "N"), (11, "20", "abc", 5, "A"),
    ], UNIVERSE)
    rows = universe_tickers(uni).orderBy("position").collect()
    assert [(r.position, r.ticker, r.doc_pos) for r in rows] == [(0, "KVZ", 0), (1, "QOR", 3), (2, "ABC", 11)]
    assert [r.ticker for r in universe_tickers(uni, 2).orderBy("position").collect()] == ["KVZ", "QOR"]
