"""Stored tables and files: merges, reruns, appends and streaming restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tickerlens.schemas import PRICE_BARS
from tickerlens.sources.bars import clean_bars, merge_bar_batch, read_bar_history, write_bar_history
from tickerlens.sources.marks import append_marks, read_marks, read_sentiment_file, write_sentiment_file
from tickerlens.sources.report import REPORT_COLUMNS, read_report, write_report
from tickerlens.streaming.bars import ingest_bars

UTC = dt.timezone.utc


def bar(ticker, day, close, fetched_day):
    return (ticker, f"2024-01-{day:02d} 00:00:00-05:00", close, close + 1, close - 1, close, 10, 0.0, 0.0,
            dt.datetime(2024, 2, fetched_day, tzinfo=UTC))


def test_merge_upserts_only_touched_tickers(spark, scratch):
    old = spark.createDataFrame([bar("A", d, 10.0 + d, 1) for d in range(2, 8)] + [bar("B", 2, 5.0, 1)], PRICE_BARS)
    history = os.path.join(scratch, "history")
    write_bar_history(clean_bars(old), history)
    batch = spark.createDataFrame([bar("A", 3, 99.0, 5), bar("A", 9, 20.0, 5), bar("A", 4, 1.0, 1)], PRICE_BARS)
    stats = merge_bar_batch(spark, batch, history, os.path.join(scratch, "staging"))
    assert stats == {"inserted": 1, "updated": 1}
    expected = sorted(clean_bars(old.unionByName(batch)).collect())
    assert sorted(read_bar_history(spark, history).collect()) == expected
    again = merge_bar_batch(spark, batch, history, os.path.join(scratch, "staging"))
    assert again == {"inserted": 0, "updated": 0}
    assert sorted(read_bar_history(spark, history).collect()) == expected


def test_interrupted_merge_is_finished_by_the_next(spark, scratch):
    old = spark.createDataFrame([bar("A", d, 10.0 + d, 1) for d in range(2, 8)] + [bar("B", 2, 5.0, 1)], PRICE_BARS)
    history, staging = os.path.join(scratch, "history"), os.path.join(scratch, "staging")
    write_bar_history(clean_bars(old), history)
    batch = spark.createDataFrame([bar("A", 9, 20.0, 5)], PRICE_BARS)
    merge_bar_batch(spark, batch, history, staging)
    # As if the job had died after a ticker's old folder was deleted and before the new one was in place.
    os.rename(os.path.join(history, "ticker=A"), os.path.join(scratch, "lost"))
    os.rename(os.path.join(staging, "_PUBLISHED"), os.path.join(scratch, "mark"))
    merge_bar_batch(spark, batch, history, staging)
    assert sorted(read_bar_history(spark, history).collect()) == sorted(clean_bars(old.unionByName(batch)).collect())


def test_report_rerun_replaces_its_date(spark, scratch):
    def report(as_of, stock, close):
        row = [stock, close, 1.0, close, 0.5, 0.1, 1, 0, 1, 0, 0.2]
        return spark.createDataFrame([(as_of, *row)], "as_of date, " + ", ".join(
            f"{c} {'string' if c == 'Stock' else 'int' if 'StockTo' in c else 'double'}" for c in REPORT_COLUMNS))

    d1, d2 = dt.date(2024, 12, 2), dt.date(2024, 12, 3)
    write_report(report(d1, "A", 1.0).unionByName(report(d2, "A", 2.0)), scratch)
    write_report(report(d2, "B", 3.0), scratch)
    rows = sorted((r.as_of, r.Stock, r.PredictedClose) for r in read_report(spark, scratch).collect())
    assert rows == [(d1, "A", 1.0), (d2, "B", 3.0)]
    assert len([f for f in os.listdir(os.path.join(scratch, "as_of=2024-12-03")) if f.endswith(".csv")]) == 1


def test_sentiment_file_append_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "sentiment")
    first = spark.createDataFrame([("AMZN", dt.date(2024, 4, d), d % 2) for d in range(1, 6)],
                                  "ticker string, date date, sentiment int")
    write_sentiment_file(first, path)
    new = spark.createDataFrame([("AMZN", dt.date(2024, 4, d), 1) for d in range(4, 9)],
                                "ticker string, date date, sentiment int")
    assert append_marks(spark, new, path) == 3
    assert append_marks(spark, new, path) == 0
    lines = read_sentiment_file(spark, path).collect()
    assert len(lines) == 8 and len({r.line_no for r in lines}) == 8
    assert all(len(r.date_text) == 10 for r in lines)
    marks = {r.date: r.sentiment for r in read_marks(read_sentiment_file(spark, path)).collect()}
    assert marks[dt.date(2024, 4, 5)] == 1 and marks[dt.date(2024, 4, 4)] == 0 and marks[dt.date(2024, 4, 8)] == 1
    old_max = max(r.line_no for r in lines if r.date_text <= "2024-04-05")
    assert min(r.line_no for r in lines if r.date_text > "2024-04-05") > old_max


def test_streaming_ingest_survives_restart_and_replay(spark, scratch):
    rows = [bar(t, d, float(d * k), f) for t, k in (("A", 1), ("B", 2)) for d in range(2, 12) for f in (1, 3)]
    raw = spark.createDataFrame(rows, PRICE_BARS)
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    parts = raw.withColumn("p", F.pmod(F.xxhash64(*raw.columns), F.lit(3)))
    for i in (0, 1):
        parts.where(F.col("p") == i).drop("p").coalesce(1).write.mode("append").parquet(landing)
    ingest_bars(spark, landing, store)
    for i in (2, 0):  # the last part, then a replay of the first
        parts.where(F.col("p") == i).drop("p").coalesce(1).write.mode("append").parquet(landing)
    out = ingest_bars(spark, landing, store)
    assert sorted(out.collect()) == sorted(clean_bars(raw).collect())


def test_continuous_ingest_picks_up_new_files(spark, scratch):
    rows = [bar("C", d, float(d), 1) for d in range(2, 9)]
    raw = spark.createDataFrame(rows, PRICE_BARS)
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    raw.where("close < 5").coalesce(1).write.parquet(landing)
    query = ingest_bars(spark, landing, store, interval="1 second")
    try:
        query.processAllAvailable()
        raw.where("close >= 5").coalesce(1).write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(read_bar_history(spark, os.path.join(store, "history")).collect()) == sorted(clean_bars(raw).collect())


def test_merge_into_empty_history_inserts_everything(spark, scratch):
    batch = spark.createDataFrame([bar("A", d, 1.0 + d, 1) for d in range(2, 6)] + [bar("A", 2, 9.0, 2)], PRICE_BARS)
    history = os.path.join(scratch, "history")
    assert merge_bar_batch(spark, batch, history, os.path.join(scratch, "staging")) == {"inserted": 4, "updated": 0}
    assert sorted(read_bar_history(spark, history).collect()) == sorted(clean_bars(batch).collect())
    assert merge_bar_batch(spark, batch, history, os.path.join(scratch, "staging")) == {"inserted": 0, "updated": 0}
