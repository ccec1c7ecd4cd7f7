"""Estimates against exact brute-force counts over the same rows."""

from pyspark.sql import functions as F

from tickerlens.plans import news


def test_approx_word_frequencies_within_bounds(spark, sf001):
    exact = news.word_frequencies(spark, sf001, k=10_000)
    approx = {(r.ticker, r.word): r["count"] for r in news.approx_word_frequencies(spark, sf001).collect()}
    totals = {r.ticker: r.total for r in exact.groupBy("ticker").agg(F.sum("count").alias("total")).collect()}
    truth = {}
    for r in exact.collect():
        truth.setdefault(r.ticker, {})[r.word] = r["count"]
    for (ticker, word), count in approx.items():
        assert abs(truth[ticker].get(word, 0) - count) <= 0.001 * totals[ticker]
    for ticker, counts in truth.items():
        ranked = sorted(counts.values(), reverse=True)
        twentieth = ranked[min(19, len(ranked) - 1)]
        must = [w for w, c in counts.items() if c > twentieth + 0.002 * totals[ticker]]
        assert all((ticker, w) in approx for w in must)


def test_approx_news_reach_within_bounds(spark, sf001):
    approx = {(r.ticker, r.month): r for r in news.approx_news_reach(spark, sf001).collect()}
    dated = news.hits(spark, sf001).where(F.col("published_date").isNotNull())
    exact = dated.groupBy("ticker", F.trunc("published_date", "month").alias("month")).agg(
        F.countDistinct("link").alias("articles"), F.countDistinct("media").alias("outlets")
    ).collect()
    assert len(exact) == len(approx)
    misses = 0
    for r in exact:
        a = approx[(r.ticker, r.month)]
        for got, want in ((a.articles, r.articles), (a.outlets, r.outlets)):
            if want < 100:
                assert got == want
            elif abs(got - want) > 0.02 * want:
                misses += 1
    assert misses <= 0.05 * 2 * len(exact)


def test_polarity_scores_are_shares(spark, sf0001):
    for r in news.polarity_scores(spark, sf0001).collect():
        total = r.neg + r.neu + r.pos
        assert abs(total - 1.0) < 1e-9 or total == 0.0
        assert -1.0 <= r.compound <= 1.0
