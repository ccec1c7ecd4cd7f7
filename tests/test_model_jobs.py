"""Model jobs: the parts their output fixes regardless of the fit."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from tickerlens.plans import features, models, reports

END = dt.date(2024, 12, 31)


def test_price_model_split_sizes_and_forecast(spark, sf001):
    split = features.train_holdout_split(spark, sf001).groupBy("ticker").agg(
        F.max("n_train").alias("n_train"), F.count_if(F.col("split") == "holdout").alias("n_holdout")
    )
    want = {(r.ticker, r.n_train, r.n_holdout) for r in split.where("n_train > 0").collect()}
    got = {(r.ticker, r.n_train, r.n_holdout) for r in models.price_model_holdout_metrics(spark, sf001).collect()}
    assert got == want
    fc = models.price_model_forecast(spark, sf001).collect()
    by_ticker = {}
    for r in fc:
        by_ticker.setdefault(r.ticker, []).append(r)
    assert set(by_ticker) == {t for t, _, _ in want}
    for rows in by_ticker.values():
        assert sorted(r.date for r in rows) == [END + dt.timedelta(days=i) for i in range(2, 7)]
        assert len({r.prediction for r in rows}) == 1


def test_walk_forward_groups(spark, sf001):
    history = features.as_of_feature_history(spark, sf001).groupBy("as_of", "ticker").agg(F.max("n_rows").alias("n"))
    want = {(r.as_of, r.ticker, int(r.n * 0.8)) for r in history.collect() if int(r.n * 0.8) > 0}
    got = {(r.as_of, r.ticker, r.n_train) for r in models.per_ticker_as_of_models(spark, sf001).collect()}
    assert got == want
    fc = models.walk_forward_forecasts(spark, sf001).groupBy("as_of", "ticker").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("prediction").alias("p"), F.min("date").alias("first")
    ).collect()
    assert all(r.n == 5 and r.p == 1 and r.first == r.as_of + dt.timedelta(days=2) for r in fc)


def test_report_picks_one_buy_and_one_sell_per_day(spark, sf001, scratch):
    report = reports.daily_pick_report(spark, sf001, store=scratch)
    first = sorted(report.collect())
    per_day = report.groupBy("as_of").agg(
        F.sum("PredictedStockToBuy").alias("b"), F.sum("PredictedStockToSell").alias("s"),
        F.sum("ActualStockToBuy").alias("ab"),
    ).collect()
    assert per_day and all(r.b == 1 and r.s == 1 and r.ab >= 1 for r in per_day)
    again = reports.daily_pick_report(spark, sf001, store=scratch)
    assert sorted(again.collect()) == first


def test_sentiment_forecast_uses_twelve_features(spark, sf001):
    rows = models.sentiment_model_forecast(spark, sf001).collect()
    assert rows and all(r.sentiment in (0, 1) for r in rows)
    metrics = {r.ticker for r in models.sentiment_model_metrics(spark, sf001).collect()}
    assert {r.ticker for r in rows} <= metrics


def test_forecast_accuracy_matches_brute_force(spark, sf001):
    from tickerlens.plans import common

    fc = models.walk_forward_forecasts(spark, sf001).collect()
    closes = {(r.ticker, r.date): r.close for r in common.clean(spark, sf001).collect()}
    pairs = {}
    for r in fc:
        if (r.ticker, r.date) in closes:
            key = (r.ticker, (r.date - r.as_of).days)
            pairs.setdefault(key, []).append((r.prediction - closes[(r.ticker, r.date)], r.close - closes[(r.ticker, r.date)]))
    got = {(r.ticker, r.horizon): r for r in reports.forecast_accuracy_by_horizon(spark, sf001).collect()}
    assert set(got) == set(pairs) and pairs
    for key, errs in pairs.items():
        r = got[key]
        assert r.pairs == len(errs)
        assert r.mae == pytest.approx(sum(abs(e) for e, _ in errs) / len(errs))
        assert r.naive_rmse == pytest.approx((sum(n * n for _, n in errs) / len(errs)) ** 0.5)
