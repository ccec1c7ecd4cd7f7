"""The ticker listing: usable tickers in document order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.operators.ordering import global_ordinal

UNIVERSE_COLUMNS = ["position", "ticker", "doc_pos", "entry_key", "cik", "title"]


def listed_tickers(universe: DataFrame) -> DataFrame:
    """One row per usable ticker: trimmed, upper-cased, first listing (least doc_pos) kept."""
    norm = universe.withColumn("ticker", F.upper(F.trim(F.col("ticker")))).where(
        F.col("ticker").isNotNull() & (F.length("ticker") > 0)
    )
    return (
        norm.groupBy("ticker")
        .agg(F.min_by(F.struct("doc_pos", "entry_key", "cik", "title"), F.col("doc_pos")).alias("e"))
        .select("ticker", "e.*")
    )


def universe_tickers(universe: DataFrame, n: int = 0) -> DataFrame:
    """Usable tickers with their 0-based ``position`` in document order; the first ``n`` if n > 0.

    Order is by ``doc_pos``, never by the entry key. With ``n > 0`` this is a
    top-n (each partition keeps its first n, then n rows are ranked); with
    ``n <= 0`` every ticker is numbered by a distributed ordinal.
    """
    kept = listed_tickers(universe)
    if n > 0:
        top = kept.orderBy("doc_pos").limit(n)
        ranked = top.withColumn("position", (F.row_number().over(Window.orderBy("doc_pos")) - 1).cast("int"))
    else:
        ranked = global_ordinal(kept, ["doc_pos"], "position")
    return ranked.select(*UNIVERSE_COLUMNS)


def ticker_list(spark, tickers) -> DataFrame:
    """The given ticker symbols, compared exactly, with their 0-based ``position`` in the list."""
    return spark.createDataFrame([(t, i) for i, t in enumerate(dict.fromkeys(tickers))], "ticker string, position int")
