"""The stored daily sentiment file: ``Date, Ticker, Sentiment`` lines, newest first per run.

Runs write ISO dates, older files hold ``M/d/yyyy``; both are read. A day
written more than once keeps the first value written (the least line number).
Appending writes only (ticker, date) keys the file does not hold yet, so an
append is idempotent and re-runs never multiply rows in a later join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions.dates import mark_date

# Header of the sentiment file, as downstream readers expect it.
FILE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Ticker", T.StringType()),
    T.StructField("Sentiment", T.IntegerType()),
])


def parsed_marks(lines: DataFrame) -> DataFrame:
    """Raw lines (``line_no, date_text, ticker, sentiment``) with their parsed ``date``."""
    return lines.withColumn("date", mark_date(F.col("date_text")))


def read_marks(lines: DataFrame) -> DataFrame:
    """One row per (ticker, date) among readable lines: the first written value, the number of
    writes and whether they disagree."""
    readable = parsed_marks(lines).where(F.col("date").isNotNull())
    return (
        readable.groupBy("ticker", "date")
        .agg(
            F.min_by(F.struct("sentiment", "line_no"), F.col("line_no")).alias("first"),
            F.count(F.lit(1)).alias("writes"),
            (F.min("sentiment") != F.max("sentiment")).alias("conflicting"),
        )
        .select("ticker", "date", "first.sentiment", "first.line_no", "writes", "conflicting")
    )


def unreadable_marks(lines: DataFrame) -> DataFrame:
    """Lines whose date is missing or in neither format."""
    return parsed_marks(lines).where(F.col("date").isNull()).drop("date")


def read_sentiment_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a stored sentiment file, in the raw line layout."""
    return spark.read.schema(FILE_SCHEMA).option("header", True).csv(path).select(
        "line_no", F.col("Date").alias("date_text"), F.col("Ticker").alias("ticker"),
        F.col("Sentiment").alias("sentiment"),
    )


def _file_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line_no", F.col("date_text").alias("Date"), F.col("ticker").alias("Ticker"),
        F.col("sentiment").alias("Sentiment"),
    )


def write_sentiment_file(series: DataFrame, path: str, first_line: int = 1) -> None:
    """Create a sentiment file (with header) from (ticker, date, sentiment) rows, ISO dates,
    newest first within each ticker."""
    _file_lines(number_lines(series, first_line)).write.mode("overwrite").option("header", True).csv(path)


def number_lines(rows: DataFrame, first_line: int) -> DataFrame:
    """Give (ticker, date, sentiment) rows line numbers from ``first_line`` on, newest first per ticker.

    Numbers are unique and, within a ticker, increase from the newest date to
    the oldest; they come from the partition index and the row's place in it,
    so no single task numbers every row and no sampling pass is needed.
    """
    ordered = (
        rows.select("ticker", "date", "sentiment")
        .repartition("ticker")
        .sortWithinPartitions("ticker", F.col("date").desc())
    )
    return ordered.select(
        (F.lit(first_line) + F.monotonically_increasing_id()).alias("line_no"),
        F.date_format("date", "yyyy-MM-dd").alias("date_text"),
        "ticker",
        F.col("sentiment").cast("int").alias("sentiment"),
    )


def append_marks(spark: SparkSession, new_rows: DataFrame, path: str) -> int:
    """Append (ticker, date, sentiment) rows whose key no readable line of the file holds.

    Appended lines carry ISO dates and line numbers after the file's greatest.
    Returns the number of lines appended; appending the same rows again adds none.
    """
    stored = read_sentiment_file(spark, path)
    known = parsed_marks(stored).where(F.col("date").isNotNull()).select("ticker", "date").distinct()
    fresh = new_rows.select("ticker", "date", "sentiment").join(known, ["ticker", "date"], "left_anti")
    fresh = fresh.dropDuplicates(["ticker", "date"])
    last = stored.agg(F.max("line_no")).first()[0] or 0
    numbered = number_lines(fresh, int(last) + 1).cache()
    count = numbered.count()
    if count:
        _file_lines(numbered).write.mode("append").option("header", True).csv(path)
    numbered.unpersist()
    return count
