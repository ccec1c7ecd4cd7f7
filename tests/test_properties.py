"""Properties: features equal a brute-force computation, and later bars never change earlier backtests."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerlens.operators.features import price_features
from tickerlens.plans import models
from tickerlens.schemas import CLEAN_BARS

prices = st.lists(st.tuples(st.sampled_from([0.0, 1.0, 2.5, 10.0, 33.3]), st.floats(0.5, 50, allow_nan=False)),
                  min_size=1, max_size=25)


def brute_force(series):
    out, closes = [], []
    for i, (o, c) in enumerate(series):
        closes.append(c)
        if i == 0 or o == 0:
            continue
        window = closes[max(0, i - 6): i + 1]
        out.append((i, (c - o) / o, c - closes[i - 1], sum(window) / len(window)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prices)
def test_features_match_brute_force(spark, series):
    start = dt.date(2024, 1, 1)
    rows = [("T", start + dt.timedelta(days=i), dt.datetime(2024, 1, 1), o, max(o, c), min(o, c), c, 1, 0.0, 1.0,
             dt.datetime(2024, 6, 1)) for i, (o, c) in enumerate(series)]
    got = price_features(spark.createDataFrame(rows[::-1], CLEAN_BARS)).orderBy("date").collect()
    want = brute_force(series)
    assert len(got) == len(want)
    for r, (i, occ, chg, avg) in zip(got, want):
        assert r.date == start + dt.timedelta(days=i)
        assert r.open_close_change == pytest.approx(occ) and r.daily_change == pytest.approx(chg)
        assert r.moving_avg_close == pytest.approx(avg) and r.stock_split == 0


def test_later_bars_do_not_change_earlier_backtests(spark, sf001, scratch):
    cut = dt.date(2024, 12, 16)
    for name in ("universe", "price_bars"):
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "price_bars":
            df = df.where(F.substring("bar_time", 1, 10) <= cut.isoformat())
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    full = {(r.as_of, r.ticker): r for r in models.per_ticker_as_of_models(spark, sf001).collect() if r.as_of <= cut}
    early = {(r.as_of, r.ticker): r for r in models.per_ticker_as_of_models(spark, scratch).collect() if r.as_of <= cut}
    assert full and set(full) == set(early)
    for key, r in full.items():
        assert (r.n_train, r.rmse, r.forecast) == (early[key].n_train, early[key].rmse, early[key].forecast)
