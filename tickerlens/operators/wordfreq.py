"""Most common words per ticker: exact counts and a bounded-memory estimate.

The estimate is Spark's mergeable frequent-items sketch. With ``tracked`` words
per ticker an estimated count is off by at most ``3.5 * T / tracked``, where T
is the ticker's token total; the default keeps that below 0.001 T.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.text import tokens
from tickerlens.operators.sizing import broadcast_if_small
from tickerlens.operators.summaries import stop_terms

TOP_WORDS = 20
TRACKED_WORDS = 6000


def ticker_words(texts: DataFrame, lexicon: DataFrame, text_col: str = "summary") -> DataFrame:
    """One row per non-stop token of each ticker's texts."""
    words = texts.select("ticker", F.explode(tokens(F.col(text_col))).alias("token"))
    return words.join(broadcast_if_small(stop_terms(lexicon)), "token", "left_anti").select(
        "ticker", F.col("token").alias("word")
    )


def top_words(texts: DataFrame, lexicon: DataFrame, k: int = TOP_WORDS, text_col: str = "summary") -> DataFrame:
    """The ``k`` most frequent words per ticker, ties by word in code-point order, ranked 1..k."""
    counts = ticker_words(texts, lexicon, text_col).groupBy("ticker", "word").agg(F.count(F.lit(1)).alias("count"))
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("count").desc(), F.col("word")))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("ticker", "rank", "word", "count")


def approx_top_words(texts: DataFrame, lexicon: DataFrame, k: int = TOP_WORDS, tracked: int = TRACKED_WORDS,
                     text_col: str = "summary") -> DataFrame:
    """Estimated ``k`` most frequent words per ticker, ranked by estimate, ties by word."""
    top = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(tracked))
    found = ticker_words(texts, lexicon, text_col).groupBy("ticker").agg(top.alias("top"))
    ranked = F.array_sort(F.transform("top", lambda x: F.struct((-x["count"]).alias("less"), x["item"].alias("word"))))
    return found.select("ticker", F.posexplode(ranked).alias("i", "w")).select(
        "ticker", (F.col("i") + 1).cast("int").alias("rank"), "w.word", (-F.col("w.less")).alias("count")
    )
