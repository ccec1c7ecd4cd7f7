"""Readers for the file formats a market-data job receives: per-ticker bar CSVs, the plain
sentiment CSV and the JSON ticker listing. Each maps its format onto the raw table layout
the rest of the library consumes."""

from __future__ import annotations

from functools import reduce
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a downloaded per-ticker bar file, in any order. The last may be missing.
PRICE_FILE = ["Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits", "Fetched At"]

# Columns of a sentiment file. Files that this library writes number their lines, others don't.
SENTIMENT_FILE = ["line_no", "Date", "Ticker", "Sentiment"]

# One entry of the ticker listing document.
LISTING_ENTRY = T.MapType(T.StringType(), T.StructType([
    T.StructField("cik_str", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("title", T.StringType()),
]))


def with_header(lines: DataFrame, names: list[str]) -> DataFrame:
    """Lines (``file``, ``cells``) without the headers, and with their file's header as ``header``.

    A header is a line of nothing but ``names``. Headers are broadcast: there
    is one for each file, and the driver lists the files anyway.
    """
    filled = F.array_compact("cells")
    is_header = (F.size(filled) > 1) & (F.size(F.array_except(filled, F.array(*[F.lit(n) for n in names]))) == 0)
    headers = lines.where(is_header).groupBy("file").agg(F.first("cells").alias("header"))
    return lines.where(~is_header).join(F.broadcast(headers), "file", "left")


def _cell(name: str) -> Column:
    """The text of a line's field by the name in its file's header; null where it is empty or missing."""
    return F.nullif(F.get("cells", (F.array_position("header", name) - 1).cast("int")), F.lit(""))


def price_lines(spark: SparkSession, path: str, suffix: str = ".csv") -> DataFrame:
    """Every line of headed bar CSVs in the raw ``price_bars`` layout, with ``file``, ``line`` and ``broken``.

    The ticker is the file name without ``suffix``. Columns go by their names.
    A file without download times counts as downloaded when it was last
    changed. A line is broken if it has not as many fields as its file's
    header, or text in place of a number.
    """
    lines = spark.read.text(path).where(F.length("value") > 0).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_modification_time").alias("modified"), F.col("value").alias("line"),
        F.split(F.regexp_replace("value", "\r$", ""), ",", -1).alias("cells"))
    numbers = {"open": "Open", "high": "High", "low": "Low", "close": "Close", "dividends": "Dividends", "stock_splits": "Stock Splits"}
    kinds = {**{n: ("double", c) for n, c in numbers.items()}, "volume": ("bigint", "Volume"), "fetched_at": ("timestamp", "Fetched At")}
    unread = [_cell(c).isNotNull() & _cell(c).try_cast(kind).isNull() for kind, c in kinds.values()]
    broken = F.col("header").isNull() | (F.size("cells") != F.size("header")) | reduce(Column.__or__, unread)
    value = lambda n: _cell(kinds[n][1]).try_cast(kinds[n][0])
    return with_header(lines, PRICE_FILE).select(
        F.regexp_replace("name", "(?i)" + re.escape(suffix) + "$", "").alias("ticker"), _cell("Date").alias("bar_time"),
        *[value(n).alias(n) for n in ("open", "high", "low", "close", "volume")],
        *[F.coalesce(value(n), F.lit(0.0)).alias(n) for n in ("dividends", "stock_splits")],
        F.coalesce(value("fetched_at"), "modified").alias("fetched_at"), "file", "line", broken.alias("broken"))


def read_price_csv(spark: SparkSession, path: str, suffix: str = ".csv") -> DataFrame:
    """The whole lines of headed bar CSVs, one file per ticker, in the raw ``price_bars`` layout."""
    return price_lines(spark, path, suffix).where(~F.col("broken")).drop("file", "line", "broken")


def read_sentiment_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sentiment files as raw sentiment lines, with or without line numbers of their own.

    Lines without a number are numbered down each file, which one task reads
    in order, so the first written line of a day wins.
    """
    lines = spark.read.schema("a string, b string, c string, d string").option("multiLine", True).csv(path).select(
        F.col("_metadata.file_path").alias("file"), F.array("a", "b", "c", "d").alias("cells"),
        (F.monotonically_increasing_id() + 1).alias("place"))
    return with_header(lines, SENTIMENT_FILE).select(
        F.coalesce(_cell("line_no").try_cast("bigint"), "place").alias("line_no"), _cell("Date").alias("date_text"),
        _cell("Ticker").alias("ticker"), _cell("Sentiment").try_cast("int").alias("sentiment"))


def read_listing_json(spark: SparkSession, path: str) -> DataFrame:
    """The JSON ticker listing (an object of entries) in the raw ``universe`` layout.

    A listing is one document, so it is read whole; ``posexplode`` of the
    parsed map keeps the document order as ``doc_pos``.
    """
    doc = spark.read.text(path, wholetext=True)
    entries = doc.select(F.posexplode(F.from_json("value", LISTING_ENTRY)).alias("doc_pos", "entry_key", "e"))
    return entries.select(
        F.col("doc_pos").cast("bigint"), "entry_key", F.col("e.ticker").alias("ticker"),
        F.col("e.cik_str").alias("cik"), F.col("e.title").alias("title"),
    )
