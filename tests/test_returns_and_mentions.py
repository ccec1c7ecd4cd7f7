"""Adjusted prices, strategy returns, ticker mentions and settings, worked by hand or by brute force."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tickerlens.operators.adjustment import adjusted_prices
from tickerlens.operators.backtest import first_after
from tickerlens.operators.mentions import ticker_mentions
from tickerlens.plans import common, models, news, reports


def test_adjusted_prices_by_hand(spark):
    bar = "ticker string, date date, open double, high double, low double, close double, volume long, dividends double, stock_splits double"
    day = lambda d: dt.date(2024, 1, d)
    rows = [
        ("A", day(1), 100.0, 100.0, 100.0, 100.0, 10, 7.0, 0.0),  # no bar before it: the dividend is ignored
        ("A", day(2), 50.0, 50.0, 50.0, 50.0, 20, 0.0, 2.0),
        ("A", day(3), 45.0, 45.0, 45.0, 45.0, 20, 5.0, float("nan")),
        ("A", day(4), 46.0, 46.0, 46.0, 46.0, 20, 99.0, None),  # more than the close before it: ignored
        ("B", day(4), 3.0, 3.0, 3.0, 3.0, 1, None, 3.0),
    ]
    got = {(r.ticker, r.date.day): r for r in adjusted_prices(spark.createDataFrame(rows, bar)).collect()}
    assert [got["A", d].split_factor for d in (1, 2, 3, 4)] == [2.0, 1.0, 1.0, 1.0]
    assert [got["A", d].adj_close for d in (1, 2, 3, 4)] == pytest.approx([45.0, 45.0, 45.0, 46.0])
    assert got["A", 1].adj_volume == 20.0 and got["B", 4].adj_close == 3.0


def test_first_row_after_each_date(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 15, 16, 29)]
    rows = spark.createDataFrame([("A", d) for d in days], "ticker string, date date")
    got = {r.as_of: r.date for r in first_after(rows, dt.date(2024, 1, 26), 6, days=26).collect()}
    want = {}
    for n in range(1, 27):
        as_of = dt.date(2024, 1, n)
        later = [d for d in days if d >= as_of + dt.timedelta(days=6)]
        if as_of.weekday() < 5 and later:
            want[as_of] = min(later)
    assert got == want


def test_mentions_stand_alone(spark):
    texts = [("a", "(KVZ) up"), ("b", "KVZX kvz 1KVZ KVZé"), ("c", "buy BRK-B: now"), ("d", "BRK-BB, BRK B"), ("e", None), ("f", "")]
    tickers = spark.createDataFrame([("KVZ",), ("BRK-B",), ("BRK",), ("--",)], "ticker string")
    got = {tuple(r) for r in ticker_mentions(spark.createDataFrame(texts, "link string, text string"), tickers).select("ticker", "link").collect()}
    assert got == {("KVZ", "a"), ("BRK-B", "c"), ("BRK", "c"), ("BRK", "d")}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_text_search_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    names = [r.ticker for r in common.chosen_tickers(spark, data_dir).collect() if re.search(r"[^\W_]", r.ticker)]
    word = re.compile(r"(?<![^\W_])(" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")(?![^\W_])")
    want = {}
    for r in news.hits(spark, data_dir).where("link is not null").select("link", "title").distinct().collect():
        for t in word.findall(r.title or ""):
            want.setdefault((t, r.link), set()).add("headline")
    for r in news.articles(spark, data_dir).where("link is not null").select("link", "body").distinct().collect():
        for t in word.findall(r.body):
            want.setdefault((t, r.link), set()).add("story")
    rows = news.news_text_search(spark, data_dir).collect()
    assert len(rows) == len(want) > 0
    tagged = {tuple(r) for r in news.hits(spark, data_dir).select("ticker", "link").distinct().collect()}
    for r in rows:
        assert want[r.ticker, r.link] == {p for p, is_in in (("headline", r.in_headline), ("story", r.in_story)) if is_in}
        assert r.tagged == ((r.ticker, r.link) in tagged)


def test_strategy_returns(spark, sf0001):
    report = reports.daily_pick_report(spark, sf0001, n=0)
    picks = {r.as_of: (r.buy, r.sell, r.n) for r in report.groupBy("as_of").agg(
        F.max(F.expr("if(PredictedStockToBuy = 1, Stock, null)")).alias("buy"),
        F.max(F.expr("if(PredictedStockToSell = 1, Stock, null)")).alias("sell"), F.count("*").alias("n")).collect()}
    rows = reports.pick_strategy_returns(spark, sf0001).collect()
    assert {r.as_of: (r.buy_stock, r.sell_stock, r.candidates) for r in rows} == picks
    series = {}
    for r in adjusted_prices(common.clean(spark, sf0001)).orderBy("date").collect():
        series.setdefault(r.ticker, []).append((r.date, r.adj_close))
    bought = {(r.as_of, r.ticker): r.actual_date for r in reports.model_results(spark, sf0001, n=0).collect()}
    for r in rows:
        returns = {}
        for (as_of, ticker), day in bought.items():
            later = [c for d, c in series[ticker] if d >= as_of + dt.timedelta(days=6)]
            if as_of == r.as_of and later:
                returns[ticker] = later[0] / dict(series[ticker])[day] - 1
        assert r.buy_return == pytest.approx(returns.get(r.buy_stock)) if r.buy_stock in returns else r.buy_return is None
        assert r.best_return == (pytest.approx(max(returns.values())) if returns else None)
        assert r.mean_return == (pytest.approx(sum(returns.values()) / len(returns)) if returns else None)


def test_sentiment_report_beside_price_picks(spark, sf0001, scratch):
    rows = reports.sentiment_walk_forward_report(spark, sf0001, store=scratch).collect()
    price = {(r.as_of, r.Stock): r.SentimentValue for r in reports.daily_pick_report(spark, sf0001, n=0).collect()}
    days = {}
    for r in rows:
        days.setdefault(r.as_of, []).append(r)
        assert r.SentimentValue == pytest.approx(r.PredictedClose - r.ActualClose)
    assert days
    for day, stocks in days.items():
        assert [sum(r[c] for r in stocks) for c in ("PredictedStockToBuy", "PredictedStockToSell", "PriceOnlyStockToBuy", "PriceOnlyStockToSell")] == [1] * 4
        best = next(r.Stock for r in stocks if r.PriceOnlyStockToBuy)
        assert price[day, best] == max(price[day, r.Stock] for r in stocks)


def test_one_setting_chosen_per_ticker(spark, sf0001):
    rows = models.model_settings_selection(spark, sf0001).collect()
    tickers = {}
    for r in rows:
        tickers.setdefault(r.ticker, []).append(r)
    assert tickers
    for found in tickers.values():
        assert len(found) == 8 and sum(r.chosen for r in found) == 1
        best = min(found, key=lambda r: (r.validation_rmse, r.trees, r.bins, r.step))
        assert best.chosen == 1 and all((r.holdout_rmse is not None) == (r.chosen == 1) for r in found)
        assert best.n_fit == int(0.8 * (best.n_fit + best.n_validation))
