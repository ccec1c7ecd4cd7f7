"""Count news in any windows of days, however many there are and however they overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLASSES = ["pos", "neu", "neg"]


def window_counts(daily: DataFrame, windows: DataFrame) -> DataFrame:
    """The articles of each class within ``start`` and ``end``, both inclusive, added to the windows.

    ``daily`` holds counts per ticker and date, ``windows`` the columns ticker,
    start and end (null for no end) and any others. A window's count is the
    running total at its end less that on the day before its start. Both are
    looked up in one pass over the ticker's days and edges, so no article meets
    a window in a join.
    """
    spans = windows.select("ticker", "start", "end").distinct()
    last = F.coalesce("end", F.lit("9999-12-31").cast("date"))
    edges = spans.where(F.col("start") <= last).select("ticker", F.struct("start", "end").alias("span"), F.explode(F.array(
        F.struct(last.alias("date"), F.lit(1).alias("sign")), F.struct(F.date_sub("start", 1).alias("date"), F.lit(-1).alias("sign")))).alias("edge"))
    events = daily.select("ticker", "date", *CLASSES).unionByName(
        edges.select("ticker", "span", "edge.date", "edge.sign"), allowMissingColumns=True)
    so_far = Window.partitionBy("ticker").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = events.select("ticker", "span", "sign", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in CLASSES])
    counts = totals.where(F.col("span").isNotNull()).groupBy("ticker", "span").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in CLASSES])
    found = counts.select(F.col("ticker").alias("_ticker"), F.col("span.start").alias("_start"), F.col("span.end").alias("_end"), *CLASSES)
    same = (F.col("ticker") == F.col("_ticker")) & (F.col("start") == F.col("_start")) & F.col("end").eqNullSafe(F.col("_end"))
    joined = windows.join(found, same, "left")
    return joined.select(*windows.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in CLASSES])
