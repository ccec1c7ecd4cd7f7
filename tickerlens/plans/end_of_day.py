"""The day's production run: take in what was downloaded, then forecast, pick and report from the stores.

The stores lie in one folder: the clean bar ``history``, the rejected bars in
``quarantine``, the ``hits`` and ``pages`` as delivered, and the ``report``, a
headed CSV per run date. Taking in the same downloads again changes no store.
Runs follow each other by date.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.dates import utc_date
from tickerlens.operators import sentiment as S
from tickerlens.operators.articles import article_classes
from tickerlens.operators.features import price_features
from tickerlens.plans.models import scores_as_of
from tickerlens.plans.news import wanted_of
from tickerlens.plans.reports import finish_report, results_of, scaled_by_news
from tickerlens.schemas import ARTICLE_PAGES, NEWS_HITS
from tickerlens.sources.bars import has_history, merge_bar_batch, quarantine_bars, read_bar_history
from tickerlens.sources.news import ingest_hits
from tickerlens.sources.universe import ticker_list, universe_tickers


def _add_new(rows: DataFrame, key: str, time: str, path: str) -> None:
    """Append the rows whose key the store does not hold yet, by the month of ``time``."""
    spark = rows.sparkSession
    new = rows.dropDuplicates([key]).withColumn("month", F.trunc(utc_date(F.col(time)), "month"))
    if has_history(spark, path):
        months = [r.month for r in new.select("month").distinct().collect()]
        stored = spark.read.parquet(path).where(F.col("month").isin(months)) if months else spark.read.parquet(path)
        new = new.join(stored.select(key), key, "left_anti")
    new.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(path)


def take_in(spark: SparkSession, store: str, bars: DataFrame, hits: DataFrame, pages: DataFrame) -> None:
    """Merge downloads into the stores. Rows that come again change nothing, if rejected bars come in whole days."""
    merge_bar_batch(spark, bars, os.path.join(store, "history"), os.path.join(store, "staging"), count_changes=False)
    rejected = quarantine_bars(bars).withColumn("day", utc_date(F.col("fetched_at")))
    rejected.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(
        os.path.join(store, "quarantine"))
    _add_new(hits, "hit_id", "searched_at", os.path.join(store, "hits"))
    _add_new(pages, "page_id", "fetched_at", os.path.join(store, "pages"))


def end_of_day(spark: SparkSession, store: str, bars: DataFrame, hits: DataFrame, pages: DataFrame, universe: DataFrame,
               lexicon: DataFrame, run_date: dt.date, tickers=None) -> DataFrame:
    """Take in the downloads up to the end of ``run_date`` (UTC) and report that day from the stores.

    Covers every listed ticker that has a model, or those given. The report has
    the columns of the CSV file and ``changed_bars``, how many of the ticker's
    clean bars are new or restated since the day began. At weekends the stores
    are brought up to date and the report is empty.
    """
    known = lambda rows, time: rows.where(utc_date(F.col(time)) <= F.lit(run_date))
    take_in(spark, store, known(bars, "fetched_at"), known(hits, "searched_at"), known(pages, "fetched_at"))

    chosen = ticker_list(spark, tickers) if tickers is not None else universe_tickers(universe).select("ticker", "position")
    history = read_bar_history(spark, os.path.join(store, "history")).join(chosen.select("ticker"), "ticker", "left_semi")
    results = results_of(scores_as_of(price_features(history).join(chosen, "ticker"), run_date, days=1))

    found = ingest_hits(spark.read.schema(NEWS_HITS).parquet(os.path.join(store, "hits")).select(*NEWS_HITS.names))
    downloads = spark.read.schema(ARTICLE_PAGES).parquet(os.path.join(store, "pages")).select(*ARTICLE_PAGES.names)
    week = run_date - dt.timedelta(days=S.WEEK)
    classified = article_classes(*wanted_of(found, downloads, week, run_date, chosen), lexicon)
    gains = S.weekly_gains(classified, chosen.select("ticker"), run_date, days=1)

    report = finish_report(scaled_by_news(results, gains), os.path.join(store, "report"), spark, "end_of_day").where(
        F.col("as_of") == F.lit(run_date))
    # A bar whose current copy came today was not there before, or differs from what was.
    changed = history.where(utc_date(F.col("fetched_at")) >= F.lit(run_date)).groupBy("ticker").agg(F.count(F.lit(1)).alias("changed_bars"))
    return report.join(changed.withColumnRenamed("ticker", "Stock"), "Stock", "left").select(
        *report.columns, F.coalesce("changed_bars", F.lit(0)).alias("changed_bars"))
