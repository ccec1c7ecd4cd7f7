"""News counted in any windows, and around price moves."""

import datetime as dt
import os
import random

import pytest

from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_root
from tickerlens.operators.news_windows import window_counts
from tickerlens.plans import price_news
from tickerlens.schemas import RAW_TABLES


def test_window_counts_match_brute_force(spark):
    rng, day = random.Random(5), lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    daily = [(t, day(n), rng.randrange(4), rng.randrange(3), rng.randrange(2)) for t in "ab" for n in rng.sample(range(60), 30)]
    windows = [(rng.choice("abc"), day(s), rng.choice([None, day(s + rng.randrange(-2, 30))]), i) for i, s in enumerate(rng.choices(range(-5, 65), k=200))]
    found = window_counts(spark.createDataFrame(daily, "ticker string, date date, pos long, neu long, neg long"),
                          spark.createDataFrame(windows, "ticker string, start date, end date, id int"))
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    held = lambda w: [d for d in daily if d[0] == w[0] and w[1] <= d[1] and (w[2] is None or d[1] <= w[2])]
    assert_same_rows(found.collect(), [(*w, *(sum(d[i] for d in held(w)) for i in (2, 3, 4))) for w in windows])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(price_news.price_fall_news, price_news.PRICE_FALL_NEWS_SQL), (price_news.news_lead_lag, price_news.NEWS_LEAD_LAG_SQL)])
def test_jobs_match_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    want = duck_rows(sql, path)
    assert want
    assert_same_rows(job(spark, path).collect(), want)


def test_lead_lag_of_a_ticker_with_unchanging_tone(spark, scratch):
    """Made-up prices and news. No article was downloaded, so each day is neutral: pairs, but nothing to correlate."""
    at = lambda n: dt.datetime(2024, 1, 1 + n, 23)
    bars = [("FLAT", f"2024-01-{1 + n:02} 00:00:00-05:00", *[10.0 + n % 3] * 4, 100, 0.0, 0.0, at(n)) for n in range(12)]
    hits = [(n, "FLAT", f"https://news.example/{n}", "News", "Day", "Jan %d, 2024" % (1 + n), at(n)) for n in range(12)]
    rows = {"price_bars": bars, "news_hits": hits, "article_pages": [], "lexicon": [("rise", 2.0, "valence")]}
    for name, values in rows.items():
        spark.createDataFrame(values, RAW_TABLES[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    found = price_news.news_lead_lag(spark, scratch).collect()
    assert len(found) == 11 and max(row.pairs for row in found) == 11
    assert {row.correlation for row in found} == {None}
