"""Regression metrics per series, all in one aggregate pass."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, keys: Sequence[str], prediction: str = "prediction",
                       label: str = "close") -> DataFrame:
    """``n``, RMSE, MAE and R squared per key.

    R squared is ``1 - mean(err^2) / var_pop(label)``, null when the label is
    constant; it equals MLlib's evaluator and can be negative.
    """
    err = F.col(prediction) - F.col(label)
    mse = F.avg(err * err)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.try_divide(mse, F.when(F.var_pop(label) != 0, F.var_pop(label)))).alias("r2"),
    )
