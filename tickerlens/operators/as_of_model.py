"""A model for every backtest date of a ticker, fitted on the part of its history known then.

A ticker's history is sent to its trainers once for each of ``DATE_BLOCKS``
blocks of dates, however many dates a backtest has. A trainer takes each date's
history as the first rows of the whole one. A group is one ticker's history (at
most one row per trading day) and the forecast rows of its dates.
"""

from __future__ import annotations

import datetime as dt
import math
from typing import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.operators.boosting import BoostedTrees
from tickerlens.operators.grouped_model import BoostParams, training_tasks
from tickerlens.operators.shipping import ship_package

DATE_BLOCKS = 4


def fit_predict_as_of(history: DataFrame, forecast: DataFrame, feature_cols: Sequence[str], label_col: str,
                      params: BoostParams, *, fraction: float, trailing_days: int,
                      passthrough: Sequence[str] = ()) -> DataFrame:
    """Fit and score one model per (as_of, ticker) of the ``forecast`` rows.

    A model is trained on the first ``floor(n * fraction)`` of the ticker's ``n``
    history rows dated on or before as_of. It scores the other known rows
    (split 'holdout'), known rows of the last ``trailing_days`` days and the forecast
    rows. Dates without a row to train on return nothing. Output: as_of, ticker,
    date, kind ('history' or 'forecast'), split, n_train, the passthrough columns
    and prediction.
    """
    ship_package()
    feature_cols = list(feature_cols)
    values = list(dict.fromkeys([*feature_cols, label_col, *passthrough]))
    blocks = F.sequence(F.lit(0), F.lit(DATE_BLOCKS - 1))
    rows = history.select(
        "ticker", F.explode(blocks).alias("block"), F.lit(None).cast("date").alias("as_of"), "date", *values
    ).unionByName(forecast.select(
        "ticker", F.pmod(F.unix_date("as_of"), F.lit(DATE_BLOCKS)).alias("block"), "as_of", "date", *values
    ))
    schema = T.StructType(
        [T.StructField("as_of", T.DateType()), T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
         T.StructField("kind", T.StringType()), T.StructField("split", T.StringType()), T.StructField("n_train", T.LongType())]
        + [history.schema[c] for c in passthrough] + [T.StructField("prediction", T.DoubleType())]
    )
    columns = schema.names
    size = params.n_trees, params.max_depth, params.max_bins, params.step_size

    def fit_ticker(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", kind="mergesort", ignore_index=True)
        past = rows[rows["as_of"].isna()].drop(columns="as_of").reset_index(drop=True).assign(kind="history")
        x, y = past[feature_cols].to_numpy(float), past[label_col].to_numpy(float)
        scored = []
        for as_of, future in rows[rows["as_of"].notna()].groupby("as_of"):
            n = int((past["date"] <= as_of).sum())
            n_train = math.floor(n * fraction)
            if n_train == 0:
                continue
            model = BoostedTrees(*size).fit(x[:n_train], y[:n_train])
            known = past[:n].assign(split=["train"] * n_train + ["holdout"] * (n - n_train))
            shown = known[(known["split"] == "holdout") | (known["date"] >= as_of - dt.timedelta(days=trailing_days))]
            for part in (shown, future.assign(kind="forecast", split=None)):
                scored.append(part.assign(as_of=as_of, n_train=n_train, prediction=model.predict(part[feature_cols].to_numpy(float)))[columns])
        return pd.concat(scored) if scored else pd.DataFrame(columns=columns)

    return (
        rows.repartition(training_tasks(rows.sparkSession), "ticker", "block")
        .groupBy("ticker", "block").applyInPandas(fit_ticker, schema)
    )
