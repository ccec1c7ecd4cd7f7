"""Model predictions, backtest summaries and the news-scaled report, recomputed from the jobs they rest on."""

import datetime as dt

import pytest

from tickerlens.plans import common, features, models, news, reports


def test_holdout_predictions_and_their_errors(spark, sf0001):
    rows = models.price_model_predictions(spark, sf0001).collect()
    split = features.train_holdout_split(spark, sf0001).where("split = 'holdout' and n_train > 0").collect()
    assert rows and {(r.ticker, r.date) for r in rows} == {(r.ticker, r.date) for r in split}
    errors = {}
    for r in rows:
        errors.setdefault(r.ticker, []).append(r.prediction - r.close)
    for m in models.price_model_holdout_metrics(spark, sf0001).collect():
        assert m.mae == pytest.approx(sum(map(abs, errors[m.ticker])) / len(errors[m.ticker]))
    as_of = max(r.date for r in rows) - dt.timedelta(days=3)
    recent = {(r.ticker, r.date) for r in models.recent_holdout_predictions(spark, sf0001, as_of, 10).collect()}
    assert recent == {(r.ticker, r.date) for r in rows if as_of - dt.timedelta(days=10) <= r.date <= as_of}


def test_next_close_has_one_row_less(spark, sf0001):
    count = {r.ticker: r["count"] for r in common.features(spark, sf0001).groupBy("ticker").count().collect()}
    rows = models.next_close_model(spark, sf0001).collect()
    assert rows and all(r.n_train == int(0.8 * (count[r.ticker] - 1)) for r in rows)
    assert all(r.n_train + r.n_holdout == count[r.ticker] - 1 for r in rows)


def test_model_comparison_holds_both_errors(spark, sf0001):
    price, senti = ({r.ticker: r for r in job(spark, sf0001).collect()}
                    for job in (models.price_model_holdout_metrics, models.sentiment_model_metrics))
    rows = models.sentiment_model_comparison(spark, sf0001).collect()
    assert {r.ticker for r in rows} == set(price) & set(senti)
    assert all((r.price_rmse, r.sentiment_mae) == (pytest.approx(price[r.ticker].rmse), pytest.approx(senti[r.ticker].mae)) for r in rows)


def test_backtest_summaries(spark, sf0001):
    errors = {}
    for r in models.per_ticker_as_of_models(spark, sf0001).collect():
        errors.setdefault(r.ticker, []).append(r.rmse)
    for r in models.walk_forward_error_summary(spark, sf0001).collect():
        found = errors.pop(r.ticker)
        assert (r.as_of_count, r.min_rmse, r.max_rmse) == (len(found), pytest.approx(min(found)), pytest.approx(max(found)))
        assert r.mean_rmse == pytest.approx(sum(found) / len(found))
    assert not errors
    known = {(r.as_of, r.ticker, r.date) for r in features.as_of_feature_history(spark, sf0001).where(
        "date >= date_sub(as_of, 30) and floor(n_rows * 0.8) > 0").collect()}
    assert {(r.as_of, r.ticker, r.date) for r in models.walk_forward_trailing_scores(spark, sf0001).collect()} == known


def test_news_scales_the_predicted_move(spark, sf0001):
    plain = reports.daily_pick_report(spark, sf0001).collect()
    gains = {(r.as_of, r.ticker): r for r in news.weekly_news_gain(spark, sf0001).collect()}
    scaled = {(r.as_of, r.Stock): r for r in reports.daily_pick_report_with_news(spark, sf0001).collect()}
    assert set(scaled) == {(r.as_of, r.Stock) for r in plain}
    for r in plain:
        gain = gains.get((r.as_of, r.Stock))
        factor = 1.0 if gain is None or r.SentimentValue == 0 else gain.up_gain if r.SentimentValue > 0 else gain.down_gain
        assert scaled[r.as_of, r.Stock].SentimentValue == pytest.approx(r.SentimentValue * factor)
    summary = {r.Stock: r for r in reports.pick_accuracy_summary(spark, sf0001).collect()}
    for stock, r in summary.items():
        own = [p for p in plain if p.Stock == stock]
        assert (r.days, r.buy_picks) == (len(own), sum(p.PredictedStockToBuy for p in own))
        assert r.buy_hits == sum(p.PredictedStockToBuy * p.ActualStockToBuy for p in own)
