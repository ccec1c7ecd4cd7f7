"""Chronological train/holdout splits of each series."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN_FRACTION = 0.8


def train_holdout_split(features: DataFrame, keys: Sequence[str] = ("ticker",),
                        fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Rank each series' rows by date; the first ``floor(n * fraction)`` are 'train', the rest 'holdout'.

    Adds ``rank``, ``n_rows``, ``n_train`` and ``split``. Both windows share
    the partitioning, so the series is shuffled once. A one-row series has its
    row in holdout.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy("date")
    whole = Window.partitionBy(*keys)
    n_rows = F.count(F.lit(1)).over(whole)
    n_train = F.floor(n_rows * F.lit(fraction)).cast("bigint")
    return (
        features.withColumn("rank", F.row_number().over(ordered).cast("int"))
        .withColumn("n_rows", n_rows.cast("bigint"))
        .withColumn("n_train", n_train)
        .withColumn("split", F.when(F.col("rank") <= F.col("n_train"), "train").otherwise("holdout"))
    )


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def holdout_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "holdout")
