"""Which texts mention which tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.sizing import broadcast_if_small

_SIGN = r"[\p{L}\p{Nd}]"


def ticker_mentions(texts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Distinct ``ticker, link`` where one of the link's texts holds the ticker as a word of its own.

    ``texts`` has link and text. Case counts, and no letter or digit may stand
    directly before or after the ticker. Texts and tickers meet on a run of letters and
    digits, the ticker's first; tickers with other signs, such as ``BRK-B``, are then looked
    up in the text. Tickers without any letter or digit are not searched for.
    """
    run = F.lit(f"({_SIGN}+)")
    names = tickers.select("ticker", F.regexp_extract("ticker", f"({_SIGN}+)", 1).alias("run")).where("run != ''")
    runs = texts.select("link", F.explode(F.array_distinct(F.regexp_extract_all("text", run))).alias("run"))
    met = runs.join(broadcast_if_small(names), "run")
    literal = F.regexp_replace("ticker", r"([^\p{L}\p{Nd}])", r"\\$1")
    word = F.concat(F.lit(f"(?<!{_SIGN})"), literal, F.lit(f"(?!{_SIGN})"))
    compound = met.where("ticker != run").select("ticker", "link").distinct().join(texts, "link").where(F.rlike("text", word))
    return met.where("ticker = run").select("ticker", "link").unionByName(compound.select("ticker", "link")).distinct()
