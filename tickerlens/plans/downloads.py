"""Load the files of a run into stored tables and report per ticker what they held."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.session import work_dir
from tickerlens.sources.bars import clean_bars, quarantine_bars, read_bar_history, write_bar_history
from tickerlens.sources.files import price_lines, read_listing_json, read_sentiment_csv
from tickerlens.sources.marks import read_marks, unreadable_marks
from tickerlens.sources.universe import universe_tickers


def load_files(spark: SparkSession, prices: str, listing: str, sentiment: str, store: str | None = None) -> DataFrame:
    """Store the price files' clean bars, the listing's tickers and the sentiment file's days; one row per ticker.

    Below ``store`` lie ``history``, ``universe`` and ``marks``, and what could
    not be used: ``broken_lines`` with their file, ``rejected_bars`` with the
    reason and ``unreadable_marks``. Columns: ticker, position in the listing,
    bars, last_date, last_close, rejected_lines (broken ones), marks and positive_marks.
    """
    store = store or work_dir(spark, "downloaded_files")
    place = lambda name: os.path.join(store, name)

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(place(name))
        return spark.read.schema(rows.schema).parquet(place(name))

    lines = kept(price_lines(spark, prices), "lines")
    broken = kept(lines.where("broken").select("ticker", "file", "line"), "broken_lines")
    downloads = lines.where("not broken").drop("file", "line", "broken")
    quarantine_bars(downloads).write.mode("overwrite").parquet(place("rejected_bars"))
    write_bar_history(clean_bars(downloads), place("history"))
    universe = kept(universe_tickers(read_listing_json(spark, listing)), "universe")
    written = kept(read_sentiment_csv(spark, sentiment), "sentiment_lines")
    unreadable_marks(written).write.mode("overwrite").parquet(place("unreadable_marks"))
    marks = kept(read_marks(written), "marks")

    count = F.count(F.lit(1))
    held = [
        lines.select("ticker").distinct(),
        universe.select("ticker", "position"),
        read_bar_history(spark, place("history")).groupBy("ticker").agg(
            count.alias("bars"), F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close")),
        broken.groupBy("ticker").agg(count.alias("rejected_lines")),
        marks.groupBy("ticker").agg(count.alias("marks"), F.count_if(F.col("sentiment") == 1).alias("positive_marks")),
    ]
    rows = held[0]
    for part in held[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    number = lambda name: F.coalesce(F.max(name), F.lit(0)).cast("bigint").alias(name)
    return rows.groupBy("ticker").agg(
        F.max("position").alias("position"), number("bars"), F.max("last_date").alias("last_date"), F.max("last_close").alias("last_close"),
        number("rejected_lines"), number("marks"), number("positive_marks"))
