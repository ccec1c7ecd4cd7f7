"""Pack documents into training batches with the least padding.

Sequences are padded to the length of their bucket. Dynamic programming over
the histogram of all lengths chooses the bucket lengths that pad least in
total; each bucket is then cut into batches of a fixed token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.mixing import WORD
from tickerlens.llm.numbering import numbered
from tickerlens.llm.tables import read, stored

MAX_TOKENS = 2048
BUCKETS = 12
BATCH_TOKENS = 32_768


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` lengths, the longest among them, that pad the counted sequences least."""
    if not len(lengths):
        return []
    order = np.argsort(lengths)
    lengths, counts = np.asarray(lengths, np.int64)[order], np.asarray(counts, np.int64)[order]
    rows = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    n = len(lengths)
    # least[j]: padding of the j shortest lengths with the buckets so far
    least = np.full(n + 1, np.iinfo(np.int64).max // 4)
    least[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        after, cut = least.copy(), np.arange(n + 1)
        for j in range(1, n + 1):
            padding = least[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            i = int(padding.argmin())
            if padding[i] < after[j]:
                after[j], cut[j] = padding[i], i
        cuts.append(cut)
        least = after
    chosen, j = [], n
    for cut in reversed(cuts):
        if cut[j] < j:
            chosen.append(int(lengths[j - 1]))
            j = cut[j]
    return chosen[::-1]


def pack(docs: DataFrame, max_tokens: int = MAX_TOKENS, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assign every part of every document to a place in a batch.

    Tokens are words here. Documents longer than ``max_tokens`` are cut into
    parts of that length. Returns a row for each part: doc_id, first_token,
    n_tokens, bucket_tokens (the length its sequence is padded to), batch
    (numbered in its bucket) and slot. A batch holds as many sequences as fit
    into ``batch_tokens`` after padding, one at least; only the last batch of a
    bucket may hold fewer. A text without words, or null, has one row with 0
    tokens and no place. Repeated rows are packed as often as they come.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    parts = stored(
        docs.select("doc_id", words.alias("n_words"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.col("n_words") - 1) / max_tokens)).cast("int"))))
        .select("doc_id", (F.col("part").cast("long") * max_tokens).alias("first_token"),
                F.least(F.lit(max_tokens), F.col("n_words") - F.col("part") * max_tokens).cast("long").alias("n_tokens")), "parts")
    # One row for each length up to max_tokens.
    histogram = parts.where("n_tokens > 0").groupBy("n_tokens").count().toPandas()
    lengths = bucket_lengths(histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy(), buckets)
    bounds = F.array(*[F.lit(x).cast("long") for x in lengths]) if lengths else F.array(F.lit(None).cast("long"))
    bucket = F.array_min(F.filter(bounds, lambda b: b >= F.col("n_tokens")))
    placed = numbered(parts.withColumn("bucket_tokens", F.when(F.col("n_tokens") > 0, bucket)),
                      ["bucket_tokens"], ["doc_id", "first_token"], "place", int(histogram["count"].sum()))
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_tokens")))
    return placed.select(
        "doc_id", "first_token", "n_tokens", "bucket_tokens",
        F.when(F.col("n_tokens") > 0, F.floor(F.col("place") / rows)).alias("batch"),
        F.when(F.col("n_tokens") > 0, F.col("place") % rows).alias("slot"))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into batches."""
    return pack(read(spark, data_dir, "documents"))
