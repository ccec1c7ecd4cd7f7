"""Streaming news jobs: hit ingest, running hit counts and the week-back sentiment signal."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.dates import utc_date
from tickerlens.schemas import ARTICLE_PAGES, NEWS_HITS
from tickerlens.sources.news import HIT_COLUMNS, resolve_hits
from tickerlens.streaming.bars import start


#: The stored signal; tickers are text even where all of them are digits.
SIGNAL = "date date, pos long, neu long, neg long, score double, sentiment int, ticker string"


def hit_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(NEWS_HITS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def page_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(ARTICLE_PAGES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def ingest_hits_stream(spark: SparkSession, landing: str, store: str, files_per_batch: int = 1,
                       interval: str | None = None):
    """Deduplicate hits by hit_id across all batches and restarts into ``<store>/hits``.

    The seen hit_ids live in the streaming state store (checkpointed), and the
    Parquet file sink commits each batch exactly once. State grows with the
    distinct hit_ids; on a cluster use the RocksDB state store provider.
    """
    table = os.path.join(store, "hits")
    deduped = resolve_hits(hit_stream(spark, landing, files_per_batch)).dropDuplicates(["hit_id"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", os.path.join(store, "checkpoint"))
        .outputMode("append")
    )
    query = start(writer, interval)
    return query or spark.read.schema(deduped.schema).parquet(table).select(*HIT_COLUMNS)


def hit_counts_stream(spark: SparkSession, landing: str, store: str, files_per_batch: int = 1,
                      interval: str | None = None):
    """Running hits and distinct links per (ticker, UTC search date).

    Copies are dropped by hit_id first; each batch's updated counts are written
    under ``<store>/counts/batch_id=N`` (a replay rewrites the same folder) and
    the current table takes each key's row from its latest batch.
    """
    hits = hit_stream(spark, landing, files_per_batch).dropDuplicates(["hit_id"]).withColumn(
        "search_date", utc_date(F.col("searched_at"))
    )
    counts = hits.groupBy("ticker", "search_date").agg(
        F.count(F.lit(1)).alias("hits"), F.collect_set("link").alias("link_set")
    )
    log = os.path.join(store, "counts")

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.select("ticker", "search_date", "hits", F.size("link_set").cast("bigint").alias("links")).write.mode(
            "overwrite"
        ).parquet(os.path.join(log, f"batch_id={batch_id}"))

    writer = counts.writeStream.outputMode("update").foreachBatch(record).option(
        "checkpointLocation", os.path.join(store, "checkpoint")
    )
    query = start(writer, interval)
    return query or current_counts(spark, log)


def _exists(spark: SparkSession, path: str) -> bool:
    from tickerlens.sources.bars import has_history

    return has_history(spark, path)


def current_counts(spark: SparkSession, log: str) -> DataFrame:
    rows = spark.read.parquet(log)
    return rows.groupBy("ticker", "search_date").agg(
        F.max_by(F.struct("hits", "links"), F.col("batch_id")).alias("c")
    ).select("ticker", "search_date", F.col("c.hits").cast("bigint").alias("hits"), F.col("c.links").cast("bigint").alias("links"))


def sentiment_signal_stream(spark: SparkSession, hit_landing: str, page_landing: str, universe: DataFrame,
                            lexicon: DataFrame, store: str, end, days: int = 365, files_per_batch: int = 1,
                            interval: str | None = None):
    """Keep the week-back daily sentiment signal current as hits and pages arrive.

    Hits land in a stored table, and pages in one of their polarity classes:
    each page is scored once, when it arrives. (Each batch is stored under its
    own batch id, so a replay rewrites rather than adds.) The tickers a batch
    touches (its hits' tickers and the tickers of its pages' links) are then
    counted again from the stored rows and their signal partitions replaced.
    """
    from tickerlens.operators.articles import PAGE_CLASSES, extract_pages, page_classes, with_page_classes
    from tickerlens.operators.sentiment import trailing_series
    from tickerlens.sources.news import ingest_hits
    from tickerlens.sources.universe import listed_tickers

    hits_log, classes_log = os.path.join(store, "hits"), os.path.join(store, "page_classes")
    signal = os.path.join(store, "signal")
    listed = listed_tickers(universe).select("ticker")
    hit_cols = [f.name for f in NEWS_HITS.fields]
    page_cols = [f.name for f in ARTICLE_PAGES.fields]

    merged = hit_stream(spark, hit_landing, files_per_batch).select(F.struct(*hit_cols).alias("hit")).unionByName(
        page_stream(spark, page_landing, files_per_batch).select(F.struct(*page_cols).alias("page")), allowMissingColumns=True)

    def rescore(batch: DataFrame, batch_id: int) -> None:
        new = f"batch_id={batch_id}"
        pages = extract_pages(batch.where(F.col("page").isNotNull()).select("page.*"))
        batch.where(F.col("hit").isNotNull()).select("hit.*").write.mode("overwrite").parquet(os.path.join(hits_log, new))
        page_classes(pages, lexicon).write.mode("overwrite").parquet(os.path.join(classes_log, new))
        new_hits = spark.read.schema(NEWS_HITS).parquet(os.path.join(hits_log, new))
        new_pages = spark.read.schema(PAGE_CLASSES).parquet(os.path.join(classes_log, new))
        all_hits = ingest_hits(spark.read.schema(NEWS_HITS).parquet(hits_log).select(*hit_cols))
        all_pages = spark.read.schema(PAGE_CLASSES).parquet(classes_log).drop("batch_id")
        touched = (
            new_hits.select("ticker")
            .unionByName(all_hits.join(new_pages.select(F.col("url").alias("link")), "link", "left_semi").select("ticker"))
            .distinct()
            .join(listed, "ticker", "left_semi")
        )
        if _exists(spark, signal):
            unseen = listed.join(spark.read.schema(SIGNAL).parquet(signal).select("ticker").distinct(), "ticker", "left_anti")
        else:
            unseen = listed
        touched = touched.unionByName(unseen).distinct()
        pairs = all_hits.join(touched, "ticker", "left_semi").groupBy("ticker", "link").agg(F.min("published_date").alias("date"))
        series = trailing_series(with_page_classes(pairs, all_pages), touched, end, days)
        (
            series.repartition("ticker").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("ticker").parquet(signal)
        )

    writer = merged.writeStream.foreachBatch(rescore).option("checkpointLocation", os.path.join(store, "checkpoint"))
    query = start(writer, interval)
    return query or spark.read.schema(SIGNAL).parquet(signal).select("ticker", "date", "pos", "neu", "neg", "score", "sentiment")


