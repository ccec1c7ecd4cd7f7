"""Daily buy and sell picks across tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_picks(results: DataFrame, score: str = "score", move: str = "actual_change",
              position: str = "position", day: str = "as_of") -> DataFrame:
    """Flag predicted and actual picks per day.

    Predicted buy and sell go to exactly one ticker each: the greatest and the
    least score, ties to the lesser listing position, whatever the sign. Actual
    buy and sell flag every ticker equal to the day's greatest and least move.
    """
    best = Window.partitionBy(day).orderBy(F.col(score).desc(), F.col(position).asc())
    worst = Window.partitionBy(day).orderBy(F.col(score).asc(), F.col(position).asc())
    whole = Window.partitionBy(day)

    def flag(cond):
        return F.when(cond, 1).otherwise(0).cast("int")

    return (
        results.withColumn("predicted_buy", flag(F.row_number().over(best) == 1))
        .withColumn("predicted_sell", flag(F.row_number().over(worst) == 1))
        .withColumn("actual_buy", flag(F.col(move) == F.max(move).over(whole)))
        .withColumn("actual_sell", flag(F.col(move) == F.min(move).over(whole)))
    )
