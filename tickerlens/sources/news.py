"""News search hits: drop re-delivered copies and resolve publication dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.dates import published_date

HIT_COLUMNS = ["hit_id", "ticker", "link", "media", "title", "published_text", "published_date", "searched_at"]


def resolve_hits(hits: DataFrame) -> DataFrame:
    """Add ``published_date`` resolved from the publication text and search time."""
    return hits.withColumn("published_date", published_date(F.col("published_text"), F.col("searched_at"))).select(
        *HIT_COLUMNS
    )


def ingest_hits(raw_hits: DataFrame) -> DataFrame:
    """One row per hit_id (copies are identical), with its publication date resolved.

    Ticker, link and media are kept exactly as delivered.
    """
    return resolve_hits(raw_hits.dropDuplicates(["hit_id"]))


def unresolved_hits(hits: DataFrame) -> DataFrame:
    """Ingested hits whose publication date does not resolve."""
    return hits.where(F.col("published_date").isNull())
