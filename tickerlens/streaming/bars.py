"""Streaming bar ingest and feature refresh.

Each micro-batch is upserted into the stored clean history with the same
latest-download-wins merge as a batch merge, touching only the batch's
tickers; the feature refresh then rebuilds the features of those tickers, so a
late or restated bar revises its own row and every later row whose lag or
seven-bar average it enters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.features import price_features
from tickerlens.schemas import PRICE_BARS
from tickerlens.sources.bars import merge_bar_batch, quarantine_bars, read_bar_history


def bar_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Raw bar downloads landing as Parquet files, read with the declared schema."""
    return spark.readStream.schema(PRICE_BARS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def start(writer, interval: str | None):
    """Start a stream writer: consume what has landed and stop, or keep running every ``interval``."""
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


def _run(stream: DataFrame, handler, checkpoint: str, interval: str | None = None):
    return start(stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint), interval)


def ingest_bars(spark: SparkSession, landing: str, store: str, files_per_batch: int = 1,
                interval: str | None = None):
    """Consume every landed bar file into ``<store>/history``; rejected rows go to ``<store>/quarantine``.

    Progress lives in ``<store>/checkpoint``; rerunning after a stop resumes
    there, and a replayed batch merges to the same rows. Without ``interval``
    the job consumes what has landed and returns the stored history; with one
    (e.g. ``"1 minute"``) it keeps running and returns the ``StreamingQuery``.
    """
    history = os.path.join(store, "history")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        quarantine_bars(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(store, "quarantine", f"batch_id={batch_id}")
        )
        merge_bar_batch(spark, batch, history, os.path.join(store, "staging"), count_changes=False)

    query = _run(bar_stream(spark, landing, files_per_batch), upsert, os.path.join(store, "checkpoint"), interval)
    return query or read_bar_history(spark, history)


def refresh_features(spark: SparkSession, landing: str, store: str, files_per_batch: int = 1,
                     interval: str | None = None):
    """Keep ``<store>/features`` equal to the feature table of the stored clean history.

    Returns the feature table, or the running ``StreamingQuery`` with ``interval``.
    """
    from tickerlens.plans.features import read_feature_table, write_feature_table

    history = os.path.join(store, "history")
    feature_path = os.path.join(store, "features")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_bar_batch(spark, batch, history, os.path.join(store, "staging"), count_changes=False)
        touched = batch.select("ticker").distinct()
        bars = read_bar_history(spark, history).join(touched, "ticker", "left_semi")
        write_feature_table(price_features(bars), feature_path)

    query = _run(bar_stream(spark, landing, files_per_batch), upsert, os.path.join(store, "checkpoint"), interval)
    return query or read_feature_table(spark, feature_path)
