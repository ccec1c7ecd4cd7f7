"""Score bars as they stream in, with models that were trained once.

``train_once`` stores the history known at the start and a model per ticker.
``score_bars`` then merges each batch into that history and scores the batch's
tickers again from it, so a late or restated bar revises its own row and the
later ones whose lag or average it enters. Models never change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.dates import as_date
from tickerlens.operators.features import FEATURE_COLUMNS, price_features
from tickerlens.operators.grouped_model import PRICE_PARAMS, BoostParams
from tickerlens.operators.stored_models import MODEL_TABLE, fit_models, score_with
from tickerlens.sources.bars import has_history, merge_bar_batch, read_bar_history
from tickerlens.streaming.bars import bar_stream, start

SCORES = "date date, close double, prediction double, ticker string"


def train_once(spark: SparkSession, bars: DataFrame, store: str, trained_to, params: BoostParams = PRICE_PARAMS) -> None:
    """Store ``bars`` (raw downloads), and a model per ticker fitted on its feature rows up to ``trained_to``.

    Does nothing if the store holds its models already. Feature rows after
    ``trained_to`` that ``bars`` hold are scored at once.
    """
    models = os.path.join(store, "models")
    if has_history(spark, os.path.join(models, "_SUCCESS")):
        return
    merge_bar_batch(spark, bars, os.path.join(store, "history"), os.path.join(store, "staging"), count_changes=False)
    feats = price_features(read_bar_history(spark, os.path.join(store, "history")))
    fit_models(feats.where(F.col("date") <= as_date(trained_to)), FEATURE_COLUMNS, "close", params).write.mode("overwrite").parquet(models)
    rescore(spark, store, bars.select("ticker").distinct(), trained_to)


def rescore(spark: SparkSession, store: str, tickers: DataFrame, trained_to) -> None:
    """Replace the scores of the given tickers by those of their stored history."""
    models = spark.read.schema(MODEL_TABLE).parquet(os.path.join(store, "models")).join(tickers, "ticker", "left_semi")
    bars = read_bar_history(spark, os.path.join(store, "history")).join(models.select("ticker"), "ticker", "left_semi")
    scored = score_with(models, price_features(bars).where(F.col("date") > as_date(trained_to)), FEATURE_COLUMNS)
    # A row without a date stands for each ticker, so that its old scores also go when none are left.
    empty = models.select("ticker")
    (
        scored.unionByName(empty, allowMissingColumns=True).repartition("ticker").sortWithinPartitions("ticker", "date")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ticker").parquet(os.path.join(store, "scores"))
    )


def read_scores(spark: SparkSession, store: str) -> DataFrame:
    scores = spark.read.schema(SCORES).parquet(os.path.join(store, "scores"))
    return scores.where(F.col("date").isNotNull()).select("ticker", "date", "close", "prediction")


def score_bars(spark: SparkSession, landing: str, store: str, trained_to, files_per_batch: int = 1, interval: str | None = None):
    """Score every feature row after ``trained_to`` whose ticker has a model, as bar files land.

    Progress lives in ``<store>/checkpoint``; a batch that runs again leaves the
    same scores. Without ``interval`` the job consumes what has landed and
    returns the scores; with one it keeps running and returns the ``StreamingQuery``.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        merge_bar_batch(spark, batch, os.path.join(store, "history"), os.path.join(store, "staging"), count_changes=False)
        rescore(spark, store, batch.select("ticker").distinct(), trained_to)

    writer = bar_stream(spark, landing, files_per_batch).writeStream.foreachBatch(update).option(
        "checkpointLocation", os.path.join(store, "checkpoint"))
    query = start(writer, interval)
    return query or read_scores(spark, store)
