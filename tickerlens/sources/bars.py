"""Daily price bars: validation, latest-copy resolution, quarantine and the stored history.

Raw bars arrive unordered, repeated, restated and late. A copy is valid when its
time parses and its prices and volume are present; among the valid copies of a
(ticker, date) bar the latest download wins. Resolution is a max over an
ordering key, so it is order-independent and idempotent: feeding the same rows
again, or older copies, never changes the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.dates import bar_instant, trade_date
from tickerlens.functions.prices import is_missing
from tickerlens.schemas import CLEAN_BAR_COLUMNS, CLEAN_BARS

PRICE_COLUMNS = ["open", "high", "low", "close"]

# Among valid copies with the same download time, the greatest of these values wins.
TIE_BREAK = ["close", "open", "high", "low", "volume", "dividends", "stock_splits"]

# Stands in a staging folder whose rows have reached the history.
PUBLISHED = "_PUBLISHED"


def rejection_reason(bars: DataFrame) -> Column:
    """Why a raw row fails validation, or null for a valid row; the first matching reason wins."""
    missing_price = None
    for c in PRICE_COLUMNS:
        cond = is_missing(F.col(c))
        missing_price = cond if missing_price is None else (missing_price | cond)
    return (
        F.when(F.col("date").isNull() | F.col("bar_ts").isNull(), "bad_time")
        .when(missing_price, "missing_price")
        .when(F.col("volume").isNull(), "missing_volume")
    )


def with_validation(raw: DataFrame) -> DataFrame:
    """Raw bars plus ``date``, ``bar_ts`` and ``reason`` (null when valid)."""
    parsed = raw.withColumn("date", trade_date(F.col("bar_time"))).withColumn(
        "bar_ts", bar_instant(F.col("bar_time"))
    )
    return parsed.withColumn("reason", rejection_reason(parsed))


def valid_copies(raw: DataFrame) -> DataFrame:
    """Every valid raw copy, in the clean-bar column layout."""
    return with_validation(raw).where(F.col("reason").isNull()).select(*CLEAN_BAR_COLUMNS)


def latest_copies(copies: DataFrame) -> DataFrame:
    """Resolve valid copies to one row per (ticker, date): greatest fetched_at, then TIE_BREAK.

    A hash aggregate with map-side partial aggregation: a ticker holds at most
    one bar per day, and no sort is needed.
    """
    order = F.struct("fetched_at", *TIE_BREAK)
    payload = F.struct(*[c for c in CLEAN_BAR_COLUMNS if c not in ("ticker", "date")])
    return (
        copies.groupBy("ticker", "date")
        .agg(F.max_by(payload, order).alias("bar"))
        .select("ticker", "date", "bar.*")
        .select(*CLEAN_BAR_COLUMNS)
    )


def clean_bars(raw: DataFrame) -> DataFrame:
    """One row per (ticker, date) that has a valid copy: its latest valid download."""
    return latest_copies(valid_copies(raw))


def quarantine_bars(raw: DataFrame) -> DataFrame:
    """Every raw row that fails validation, repeats included, with its reason."""
    return (
        with_validation(raw)
        .where(F.col("reason").isNotNull())
        .select(
            "ticker", "bar_time",
            F.when(F.col("reason") != "bad_time", F.col("date")).alias("date"),
            "open", "high", "low", "close", "volume", "dividends", "stock_splits", "fetched_at",
            "reason",
        )
    )


def write_bar_history(bars: DataFrame, path: str) -> None:
    """Store clean bars partitioned by ticker, replacing only the tickers present in ``bars``."""
    (
        bars.select(*CLEAN_BAR_COLUMNS)
        .repartition("ticker")
        .sortWithinPartitions("ticker", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ticker")
        .parquet(path)
    )


def read_bar_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean bar history, in the clean-bar column layout."""
    return spark.read.schema(CLEAN_BARS).parquet(path).select(*CLEAN_BAR_COLUMNS)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def has_history(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def publish_merged(spark: SparkSession, staging: str, path: str) -> None:
    """Replace the tickers staged by a merge, then mark the staged rows as published.

    Replacing a ticker deletes its folder before the new one takes its place.
    If the job dies in between, the staged rows still hold the whole history of
    these tickers and the next merge publishes them again.
    """
    write_bar_history(spark.read.schema(CLEAN_BARS).parquet(staging), path)
    fs, mark = _file_system(spark, os.path.join(staging, PUBLISHED))
    fs.create(mark, True).close()


def finish_interrupted_merge(spark: SparkSession, staging: str, path: str) -> None:
    """Publish staged rows that an earlier merge completed but did not get to publish in whole."""
    if has_history(spark, os.path.join(staging, "_SUCCESS")) and not has_history(spark, os.path.join(staging, PUBLISHED)):
        publish_merged(spark, staging, path)


def merge_bar_batch(spark: SparkSession, batch_raw: DataFrame, path: str, staging: str,
                    count_changes: bool = True) -> dict:
    """Upsert a batch of raw downloads into the stored history at ``path``.

    Only tickers that the batch touches are read and rewritten. The merged rows
    of those tickers are first written to ``staging`` (a folder the caller owns
    for this run) so the stored partitions are never read and overwritten by
    the same job, and a merge that was interrupted is finished by the next one
    with the same ``staging``. Rerunning with the same batch leaves the history unchanged.
    Returns the counts of inserted and updated (ticker, date) keys (empty when
    ``count_changes`` is false, which saves one job per batch).
    """
    finish_interrupted_merge(spark, staging, path)
    incoming = latest_copies(valid_copies(batch_raw)).cache()
    if not has_history(spark, path):
        write_bar_history(incoming, path)
        inserted = read_bar_history(spark, path).count() if count_changes else None
        incoming.unpersist()
        return {"inserted": inserted, "updated": 0} if count_changes else {}
    touched = incoming.select("ticker").distinct()
    current = read_bar_history(spark, path).join(touched, "ticker", "left_semi")
    merged_path = staging
    latest_copies(current.unionByName(incoming)).write.mode("overwrite").parquet(merged_path)
    merged = spark.read.schema(CLEAN_BARS).parquet(merged_path).select(*CLEAN_BAR_COLUMNS)
    if not count_changes:
        publish_merged(spark, staging, path)
        incoming.unpersist()
        return {}
    old = current.select("ticker", "date", F.col("fetched_at").alias("old_fetched"),
                         F.struct(*TIE_BREAK).alias("old_values"))
    counts = (
        merged.join(old, ["ticker", "date"], "left")
        .agg(
            F.count_if(F.col("old_fetched").isNull()).alias("inserted"),
            F.count_if(
                F.col("old_fetched").isNotNull()
                & ((F.col("old_fetched") != F.col("fetched_at")) | (F.col("old_values") != F.struct(*TIE_BREAK)))
            ).alias("updated"),
        )
        .first()
    )
    publish_merged(spark, staging, path)
    incoming.unpersist()
    return {"inserted": int(counts["inserted"] or 0), "updated": int(counts["updated"] or 0)}
