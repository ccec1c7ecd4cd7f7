"""Models that are trained once and score a stream, and the day's run over its stores."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickerlens.functions.dates import utc_date
from tickerlens.operators.boosting import BoostedTrees
from tickerlens.operators.features import FEATURE_COLUMNS, price_features
from tickerlens.operators.stored_models import flat_trees, predict_flat
from tickerlens.plans.common import raw
from tickerlens.plans.end_of_day import end_of_day, take_in
from tickerlens.plans.reports import daily_pick_report_with_news
from tickerlens.sources.bars import clean_bars, read_bar_history
from tickerlens.streaming.scores import score_bars, train_once

TABLES = {"price_bars": "fetched_at", "news_hits": "searched_at", "article_pages": "fetched_at"}


def test_stored_trees_predict_like_the_model():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 4)).round(1)
    model = BoostedTrees(12, 4, 16, 0.2).fit(x, x[:, 0] * 3 + np.abs(x[:, 1]))
    other = rng.normal(size=(1000, 4)).round(1)
    assert np.array_equal(predict_flat(flat_trees(model), other), model.predict(other))


def last_days(spark, sf, column: str, share: float) -> dt.date:
    """A date that leaves about ``share`` of the bars' downloads for later."""
    days = sorted(r[0] for r in raw(spark, sf, "price_bars").select(utc_date(F.col(column))).collect())
    return days[int(len(days) * (1 - share))]


def test_stream_is_scored_by_the_first_models(spark, sf0001, scratch):
    bars = raw(spark, sf0001, "price_bars")
    cut = last_days(spark, sf0001, "fetched_at", 0.3)
    early, late = bars.where(utc_date(F.col("fetched_at")) <= F.lit(cut)), bars.where(utc_date(F.col("fetched_at")) > F.lit(cut))
    store, landing = os.path.join(scratch, "store"), os.path.join(scratch, "landing")
    train_once(spark, early, store, cut)
    late.sample(0.5, seed=1).coalesce(1).write.parquet(landing)
    score_bars(spark, landing, store, cut)
    # A restart brings the rest and some rows again; what it is given to train on must not matter any more.
    late.coalesce(1).write.mode("append").parquet(landing)
    train_once(spark, bars, store, cut)
    found = score_bars(spark, landing, store, cut).collect()

    train = price_features(clean_bars(early)).where(F.col("date") <= F.lit(cut)).toPandas()
    rows = price_features(clean_bars(bars)).where(F.col("date") > F.lit(cut)).toPandas()
    want = []
    for ticker, known in train.sort_values("date").groupby("ticker"):
        model = BoostedTrees(20, 5, 32, 0.1).fit(known[FEATURE_COLUMNS].to_numpy(float), known["close"].to_numpy(float))
        due = rows[rows["ticker"] == ticker]
        if len(due):
            want += list(zip(due["ticker"], due["date"], due["close"], model.predict(due[FEATURE_COLUMNS].to_numpy(float)).tolist()))
    assert want
    assert_same_rows(found, want)


def test_daily_runs_and_one_run_report_the_same(spark, sf0001, scratch):
    tables = {name: raw(spark, sf0001, name) for name in [*TABLES, "universe", "lexicon"]}
    day = last_days(spark, sf0001, "fetched_at", 0.1)
    day += dt.timedelta(days=[0, 0, 0, 0, 0, 2, 1][day.weekday()])

    def run(store: str, date: dt.date, since: dt.date | None = None):
        new = [tables[n].where(utc_date(F.col(t)) >= F.lit(since)) if since else tables[n] for n, t in TABLES.items()]
        return end_of_day(spark, store, *new, tables["universe"], tables["lexicon"], date)

    once = run(os.path.join(scratch, "once"), day).collect()
    store = os.path.join(scratch, "daily")
    before = [tables[n].where(utc_date(F.col(t)) < F.lit(day)) for n, t in TABLES.items()]
    take_in(spark, store, *before)
    assert_same_rows(run(store, day, day).collect(), once)
    assert_same_rows(run(store, day, day).collect(), once)
    for n, t in TABLES.items():
        tables[n].where(utc_date(F.col(t)) <= F.lit(day)).write.parquet(os.path.join(scratch, "known", f"{n}.parquet"))
    for n in ("universe", "lexicon"):
        tables[n].write.parquet(os.path.join(scratch, "known", f"{n}.parquet"))
    report = daily_pick_report_with_news(spark, os.path.join(scratch, "known"), day, n=0).where(F.col("as_of") == F.lit(day)).collect()
    assert report
    assert_same_rows([tuple(r)[:-1] for r in once], report)

    bars = [clean_bars(tables["price_bars"].where(utc_date(F.col("fetched_at")) < F.lit(day + dt.timedelta(days=d)))) for d in (0, 1)]
    changed = {r.ticker: r["count"] for r in bars[1].exceptAll(bars[0]).groupBy("ticker").count().collect()}
    assert {r.Stock: r.changed_bars for r in once} == {r.Stock: changed.get(r.Stock, 0) for r in once}
    assert_same_rows(read_bar_history(spark, os.path.join(store, "history")).collect(), bars[1].collect())

    saturday = day + dt.timedelta(days=5 - day.weekday())
    assert run(store, saturday, day).count() == 0
