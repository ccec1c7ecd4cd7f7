"""Hand-worked cases for the operators, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlens.functions.sentiment import buy_signal, down_gain, news_score, scaled_delta, up_gain
from tickerlens.operators.features import forecast_frame, latest_rows, price_features
from tickerlens.operators.metrics import regression_metrics
from tickerlens.operators.picks import add_picks
from tickerlens.operators.splits import train_holdout_split
from tickerlens.schemas import CLEAN_BARS

D0 = dt.date(2024, 3, 1)


def bars_of(spark, ticker, opens_closes, start=D0, shuffle=False):
    rows = []
    for i, (o, c) in enumerate(opens_closes):
        d = start + dt.timedelta(days=i)
        ts = dt.datetime(d.year, d.month, d.day, 5, 0)
        rows.append((ticker, d, ts, float(o), float(max(o, c)), float(min(o, c)), float(c), 100 + i, 0.0, 0.0,
                     dt.datetime(2024, 6, 1)))
    if shuffle:
        rows = rows[::-1]
    return spark.createDataFrame(rows, CLEAN_BARS)


SERIES = [(10, 10), (10, 12), (12, 11), (11, 15), (15, 14), (14, 16), (16, 20), (20, 17), (17, 18)]
EXPECTED = [  # open_close_change, daily_change, moving_avg_close for rows 2..9
    (0.2, 2, 11), (-0.083333, -1, 11), (0.363636, 4, 12), (-0.066667, -1, 12.4),
    (0.142857, 2, 13), (0.25, 4, 14), (-0.15, -3, 15), (0.058824, 1, 15.857143),
]


def test_feature_table_hand_worked(spark):
    feats = price_features(bars_of(spark, "AAA", SERIES, shuffle=True)).orderBy("date").collect()
    assert len(feats) == 8
    for row, (occ, chg, avg) in zip(feats, EXPECTED):
        assert row.open_close_change == pytest.approx(occ, abs=1e-6)
        assert row.daily_change == pytest.approx(chg)
        assert row.moving_avg_close == pytest.approx(avg, abs=1e-6)
        assert row.stock_split == 1 and row.dividend == 0


def test_other_tickers_do_not_change_a_ticker(spark):
    alone = price_features(bars_of(spark, "AAA", SERIES)).collect()
    noise = bars_of(spark, "BBB", [(5, 6)] * 20)
    mixed = price_features(bars_of(spark, "AAA", SERIES).unionByName(noise).repartition(3)).where("ticker = 'AAA'")
    assert sorted(alone) == sorted(mixed.collect())


def test_zero_open_drops_its_row_but_its_close_counts(spark):
    feats = price_features(bars_of(spark, "AAA", [(10, 10), (0, 12), (12, 14)])).orderBy("date").collect()
    assert [r.date for r in feats] == [D0 + dt.timedelta(days=2)]
    assert feats[0].lag_close == 12.0 and feats[0].moving_avg_close == pytest.approx(12.0)


def test_split_of_eight_rows(spark):
    split = train_holdout_split(price_features(bars_of(spark, "AAA", SERIES))).orderBy("date").collect()
    assert [r.split for r in split] == ["train"] * 6 + ["holdout"] * 2
    assert {r.n_rows for r in split} == {8} and {r.n_train for r in split} == {6}


def test_one_row_series_is_holdout(spark):
    split = train_holdout_split(price_features(bars_of(spark, "AAA", [(1, 1), (1, 2)]))).collect()
    assert [(r.rank, r.split) for r in split] == [(1, "holdout")]


def test_forecast_frame_is_flat(spark):
    feats = price_features(bars_of(spark, "AAA", SERIES))
    as_of = D0 + dt.timedelta(days=8)
    frame = forecast_frame(latest_rows(feats, as_of), as_of).orderBy("date").collect()
    assert [r.date for r in frame] == [as_of + dt.timedelta(days=i) for i in range(2, 7)]
    for r in frame:
        assert r.close == 18 and r.daily_change == 0 and r.moving_avg_close == pytest.approx(18)
        assert r.open_close_change == pytest.approx(0.058824, abs=1e-6)


def test_metrics_hand_worked(spark):
    df = spark.createDataFrame([("A", 10.0, 11.0), ("A", 12.0, 12.0), ("A", 14.0, 12.0), ("A", 16.0, 17.0)],
                               "k string, close double, prediction double")
    m = regression_metrics(df, ["k"]).first()
    assert m.rmse == pytest.approx(1.224745, abs=1e-6)
    assert m.mae == pytest.approx(1.0)
    assert m.r2 == pytest.approx(0.7)


def test_constant_label_gives_null_r2(spark):
    df = spark.createDataFrame([("A", 5.0, 4.0), ("A", 5.0, 6.0)], "k string, close double, prediction double")
    assert regression_metrics(df, ["k"]).first().r2 is None


@pytest.mark.parametrize("pos,neu,neg,score,signal,up,down", [
    (8, 1, 1, 0.725, 1, 6.0, -2.0),
    (5, 4, 1, 0.5, 0, 4.0, -4.0),
    (0, 10, 0, 0.25, 0, 2.0, -6.0),
    (19, 6, 10, 0.3, 0, 2.0, -6.0),
    (0, 0, 10, -1.0, 0, 2.0, -6.0),
    (0, 0, 0, None, 0, 4.0, -4.0),
])
def test_news_score_bands(spark, pos, neu, neg, score, signal, up, down):
    df = spark.createDataFrame([(pos, neu, neg)], "pos long, neu long, neg long")
    s = news_score(F.col("pos"), F.col("neu"), F.col("neg"))
    row = df.select(
        s.alias("score"), buy_signal(s).alias("signal"),
        scaled_delta(F.lit(4.0), up_gain(s), down_gain(s)).alias("up"),
        scaled_delta(F.lit(-4.0), up_gain(s), down_gain(s)).alias("down"),
    ).first()
    if score is None:
        assert row.score is None
    elif (pos, neu, neg) == (19, 6, 10):
        assert row.score < 0.3 and row.score == pytest.approx(0.3)
    else:
        assert row.score == pytest.approx(score)
    assert (row.signal, row.up, row.down) == (signal, up, down)


def test_picks_ties(spark):
    df = spark.createDataFrame(
        [(D0, "A", 0, 2.0, 3.0), (D0, "B", 1, 2.0, 3.0), (D0, "C", 2, -1.0, 0.0)],
        "as_of date, ticker string, position int, score double, actual_change double",
    )
    rows = {r.ticker: r for r in add_picks(df).collect()}
    assert [rows[t].predicted_buy for t in "ABC"] == [1, 0, 0]
    assert [rows[t].predicted_sell for t in "ABC"] == [0, 0, 1]
    assert [rows[t].actual_buy for t in "ABC"] == [1, 1, 0]
    assert [rows[t].actual_sell for t in "ABC"] == [0, 0, 1]


