"""The tickers and windows that backtest and model jobs cover."""

import datetime as dt

from pyspark.sql import functions as F

from tickerlens.functions.text import first_story, page_text, tokens
from tickerlens.plans.features import price_feature_table
from tickerlens.plans.models import per_ticker_as_of_models, price_model_trailing_scores
from tickerlens.plans.reports import baseline_daily_report
from tickerlens.schemas import PRICE_BARS


def test_no_limit_means_every_listed_ticker(spark, sf0001):
    count = spark.read.parquet(f"{sf0001}/universe.parquet").count()
    every = sorted(baseline_daily_report(spark, sf0001, n=0).collect())
    assert every and every == sorted(baseline_daily_report(spark, sf0001, n=count).collect())


def test_chosen_tickers_only(spark, sf0001):
    stocks = [r.Stock for r in baseline_daily_report(spark, sf0001, n=0).select("Stock").distinct().orderBy("Stock").collect()]
    chosen = stocks[-2:]
    assert {r.Stock for r in baseline_daily_report(spark, sf0001, tickers=chosen).collect()} == set(chosen)
    assert {r.ticker for r in per_ticker_as_of_models(spark, sf0001, tickers=chosen[:1]).collect()} == {chosen[0]}


def test_longer_windows_keep_their_training_rows(spark, sf0001):
    end = dt.date(2024, 12, 31)
    short, long = (price_model_trailing_scores(spark, sf0001, end, days) for days in (30, 400))
    first = long.agg(F.min("date")).first()[0]
    assert long.count() > short.count() and first is not None and (end - first).days > 30


def test_numeric_tickers_and_single_bars(spark, scratch):
    row = lambda ticker, day: (ticker, f"2024-01-{day:02d} 00:00:00-05:00", 1.0, 2.0, 0.5, 1.5, 10, 0.0, 0.0, dt.datetime(2024, 2, 1))
    for name, rows in (("numeric", [row("0700", d) for d in (2, 3, 4)]), ("single", [row("A", 2)])):
        spark.createDataFrame(rows, PRICE_BARS).write.parquet(f"{scratch}/{name}/price_bars.parquet")
    assert {r.ticker for r in price_feature_table(spark, f"{scratch}/numeric").collect()} == {"0700"}
    assert price_feature_table(spark, f"{scratch}/single").count() == 0


def test_words_and_pages(spark):
    html = '<article-header>no</article-header><div data-class="story">no</div><div id="x" class="story">a\u00a0 b</div>'
    rows = spark.createDataFrame([("\u0130stanbul isn't X1", html)], "text string, html string")
    words, story = rows.select(tokens(F.col("text")), page_text(first_story(F.col("html")))).first()
    assert words == ["\u0130stanbul".lower(), "isn't", "x"] and story == "a b"
