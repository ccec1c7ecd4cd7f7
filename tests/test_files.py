"""File-format readers and the MLlib single-series path, on small files written here."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tickerlens.operators.features import FEATURE_COLUMNS, price_features
from tickerlens.operators.grouped_model import BoostParams
from tickerlens.operators.mllib_model import assemble_features, fit_gbt, predict
from tickerlens.sources.bars import clean_bars
from tickerlens.sources.files import price_lines, read_listing_json, read_price_csv, read_sentiment_csv
from tickerlens.sources.marks import read_marks, write_sentiment_file
from tickerlens.sources.universe import universe_tickers


def test_price_csv_to_clean_bars(spark, scratch):
    folder = os.path.join(scratch, "prices")
    os.makedirs(folder)
    header = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits\n"
    with open(os.path.join(folder, "AMZN.csv"), "w") as f:
        f.write(header + "2024-03-07 00:00:00-05:00,10,11,9,10.5,100,0,0\n"
                         "2024-03-08 00:00:00-05:00,10.5,12,10,11.5,3000000000,0.1,0\n")
    with open(os.path.join(folder, "MSFT.csv"), "w") as f:
        f.write(header + "2024-03-11 00:00:00-04:00,20,21,19,20.5,5,0,2\n")
    bars = clean_bars(read_price_csv(spark, folder)).orderBy("ticker", "date").collect()
    assert [(b.ticker, b.date) for b in bars] == [
        ("AMZN", dt.date(2024, 3, 7)), ("AMZN", dt.date(2024, 3, 8)), ("MSFT", dt.date(2024, 3, 11))]
    assert bars[1].volume == 3_000_000_000 and bars[2].bar_ts == dt.datetime(2024, 3, 11, 4, 0)


def test_sentiment_csv_both_formats(spark, scratch):
    path = os.path.join(scratch, "sentiment.csv")
    with open(path, "w", newline="") as f:
        f.write("Date,Ticker,Sentiment\r\n4/15/2024,AMZN,0\r\n4/14/2024,AMZN,1\r\n2024-04-15,AMZN,1\r\n")
    marks = {r.date: (r.sentiment, r.writes) for r in read_marks(read_sentiment_csv(spark, path)).collect()}
    assert marks == {dt.date(2024, 4, 15): (0, 2), dt.date(2024, 4, 14): (1, 1)}


def test_columns_go_by_name_and_broken_lines_are_kept_apart(spark, scratch):
    # Made up: columns in reverse order, a line that ends early and one with text in place of a price.
    with open(os.path.join(scratch, "KVZ.csv"), "w") as f:
        f.write("Fetched At,Stock Splits,Dividends,Volume,Close,Low,High,Open,Date\n"
                "2024-03-09 01:02:03.000004+00:00,0,0.1,7,10.5,9,11,10,2024-03-08 00:00:00-05:00\n"
                "2024-03-09 01:02:03+00:00,0,0.1,7\n2024-03-09 01:02:03+00:00,0,0,7,high,9,11,10,2024-03-08 00:00:00-05:00\n")
    (row,) = read_price_csv(spark, scratch).collect()
    assert tuple(row) == ("KVZ", "2024-03-08 00:00:00-05:00", 10.0, 11.0, 9.0, 10.5, 7, 0.1, 0.0, dt.datetime(2024, 3, 9, 1, 2, 3, 4))
    assert [r.line[-3:] for r in price_lines(spark, scratch).where("broken").collect()] == ["1,7", ":00"]


def test_sentiment_files_with_and_without_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "marks")
    series = spark.createDataFrame([("0700", dt.date(2024, 3, d), d % 2) for d in (1, 2, 3)], "ticker string, date date, sentiment int")
    write_sentiment_file(series, folder)
    with open(os.path.join(scratch, "plain.csv"), "w") as f:
        f.write("Date,Ticker,Sentiment\n4/15/2024,AMZN,1\n")
    both = read_marks(read_sentiment_csv(spark, [folder, os.path.join(scratch, "plain.csv")]))
    assert {(r.ticker, r.date, r.sentiment) for r in both.collect()} == {
        *(tuple(r) for r in series.collect()), ("AMZN", dt.date(2024, 4, 15), 1)}


def test_listing_keeps_document_order(spark, scratch):
    path = os.path.join(scratch, "tickers.json")
    doc = {"10": {"cik_str": 1, "ticker": "ZZZ", "title": "Z"}, "2": {"cik_str": 2, "ticker": "aaa ", "title": "A"},
           "7": {"cik_str": 3, "ticker": "", "title": "E"}, "1": {"cik_str": 4, "ticker": "MMM", "title": "M"}}
    with open(path, "w") as f:
        json.dump(doc, f)
    rows = universe_tickers(read_listing_json(spark, path)).orderBy("position").collect()
    assert [(r.ticker, r.entry_key) for r in rows] == [("ZZZ", "10"), ("AAA", "2"), ("MMM", "1")]


def test_mllib_single_series(spark):
    rows = []
    for i in range(60):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        c = 50.0 + (i % 7) - (i % 3)
        rows.append(("T", d, dt.datetime(2024, 1, 1), c - 0.5, c + 1, c - 1, c, 10 + i, 0.0, 0.0, dt.datetime(2024, 6, 1)))
    from tickerlens.schemas import CLEAN_BARS
    feats = assemble_features(price_features(spark.createDataFrame(rows, CLEAN_BARS)))
    model = fit_gbt(feats.where(F.col("date") < dt.date(2024, 2, 15)), BoostParams(10, 5, 64, 0.25))
    scored = predict(model, feats).select("close", "prediction").collect()
    assert len(scored) == 59 and model.numFeatures == len(FEATURE_COLUMNS)
