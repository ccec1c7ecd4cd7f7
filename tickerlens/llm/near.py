"""Near copies by an inverted join of MinHash signature coordinates.

A text's signature holds, for each of many hash functions, the smallest hash of
its word shingles; the share of equal coordinates of two signatures estimates
how much their shingle sets overlap. Pairs must agree in ``MATCHES`` of
``COORDINATES`` places. By the prefix rule it is then enough to post a text
under its rarest coordinate values: two texts with that many matches share one
of the ``COORDINATES - MATCHES + 1`` rarest. Very common values, those of
passages that many texts share, are skipped that way and cause no candidates.
Candidates are compared in blocks, where collisions are counted and the pairs
above the match threshold are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.components import components
from tickerlens.llm.hashing import minhashes, permutations, shingle_hashes, slices, word_hashes
from tickerlens.llm.tables import among, read, stored
from tickerlens.operators.shipping import ship_package

COORDINATES = 64
#: A pair with a likeness of 0.8 has 51 equal coordinates on average and fewer than 38 once in about 23,000 cases.
MATCHES = 38
BLOCK_DOCS = 200
SEED = 41


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the sorted distinct hashes of its word shingles, and its signature.

    Coordinates have 64 bits: the smallest of many hashes lie close together,
    and with 32 bits unrelated texts of a large corpus would share some by chance.
    """
    functions = permutations(COORDINATES, SEED)
    for _, _, data, offsets in slices(texts):
        hashes, first, _, _ = word_hashes(data, offsets)
        shingles, begin = shingle_hashes(hashes, first, words)
        signatures = minhashes(shingles, begin, functions, np.uint64)
        for i in range(len(offsets) - 1):
            yield np.unique(shingles[begin[i]:begin[i + 1]]), signatures[i]


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by near copies: columns doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of ``words``-word shingles overlap
    in at least ``percent`` of their union. component_id is the smallest doc_id
    reachable over links, and kept marks the document that bears it. A text
    with fewer words is one shingle; null, empty and blank texts have none and
    link with nothing. Rows that repeat a doc_id are taken as one document in
    the grouping; a null doc_id gets the component of its text's copies.
    """
    ship_package()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), m.view(np.int64))
                     for s, m in shingle_sets(batch.column(1), words)]
            signatures = np.concatenate([x[2] for x in found]) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * COORDINATES, signatures),
            ], ["doc_id", "n_shingles", "digest", "signature"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(texts.mapInArrow(sets, "doc_id long, n_shingles long, digest binary, signature array<long>"), "signatures")

    # Texts with equal shingle sets are one class, represented by its smallest doc_id.
    classes = stored(
        found.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "classes")
    links = confirmed_links(texts, suspects(classes), words, percent)
    groups = components(links)

    labelled = classes.select("digest", "node").join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    whole = found.select("doc_id", "n_shingles", "digest").join(labelled, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return whole.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.col("component").isNull()).alias("kept"))


def suspects(classes: DataFrame) -> DataFrame:
    """Texts that may have near copies, with the group to look for them in: columns node, cluster.

    Texts that share one of their rarest coordinate values end up in one cluster.
    """
    posts = classes.select("node", F.posexplode("signature").alias("place", "low")).select(
        "node", F.xxhash64("place", "low").alias("value"))
    common = posts.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Values of one text only count as its rarest but need no posting.
    prefix = F.greatest(F.lit(0), F.size("shared") + (COORDINATES - MATCHES + 1 - COORDINATES))
    rarest = stored(
        posts.join(common, "value").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared"))
        .select("node", F.explode(F.slice("shared", F.lit(1), prefix)).alias("post")).select("node", "post.value"), "postings")
    hubs = rarest.groupBy("value").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = components(rarest.join(hubs, "value").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    return near.select("node", F.col("component").alias("cluster"))


def confirmed_links(texts: DataFrame, suspects: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links: columns a and b. A block of texts yields links that connect what is alike, not all pairs."""
    sizes = suspects.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("blocks"))
    dealt = suspects.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), words))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "cluster", "blocks", "block")),
                 pa.array([s.tobytes() for s, _ in found], pa.binary()), pa.array([m.astype(np.uint32).tobytes() for _, m in found], pa.binary())],
                ["node", "cluster", "blocks", "block", "shingles", "signature"])

    members = among(texts, suspects.select("node"), "doc_id").join(dealt, F.col("doc_id") == F.col("node")).select("node", "cluster", "blocks", "block", "text")
    full = members.mapInArrow(sets, "node long, cluster long, blocks int, block int, shingles binary, signature binary")
    # Each two blocks of a cluster meet in one task.
    met = full.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "shingles", "signature", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        return spanning_links(block["node"].to_numpy(), [np.frombuffer(s, np.uint64) for s in block["shingles"]],
                              np.stack([np.frombuffer(s, np.uint32) for s in block["signature"]]), percent)

    return met.groupBy("cluster", "low", "high").applyInPandas(compare, "a long, b long")


def spanning_links(nodes: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> pd.DataFrame:
    """Link each text of a block to the first one that it is connected with by near copies inside the block."""
    n = len(nodes)
    alike = np.zeros((n, n), bool)
    for i in range(n):
        alike[i] = (signatures == signatures[i]).sum(1) >= MATCHES
    if alike.sum() > n:
        lengths = np.array([len(s) for s in sets])
        overlap = common_counts(sets)
        alike &= 100 * overlap >= percent * (lengths[:, None] + lengths[None, :] - overlap)
    return spanning(nodes, alike)


def spanning(nodes: np.ndarray, alike: np.ndarray) -> pd.DataFrame:
    """Links from each node to the first one that it is connected with, given which nodes are alike."""
    n = len(nodes)
    root = np.arange(n)
    for _ in range(n):
        lowest = np.where(alike, root[None, :], n).min(1)
        lowest = np.minimum(lowest, root)
        lowest = lowest[lowest]
        if (lowest == root).all():
            break
        root = lowest
    moved = root != np.arange(n)
    return pd.DataFrame({"a": nodes[moved], "b": nodes[root[moved]]})


def common_counts(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """How many members each two sets share, as a matrix product over the members that two sets or more have."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1
    shared = times[member] > 1
    owner, member = owner[shared], place[member[shared]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    out = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(member[-1]) + 1 if len(member) else 0, columns):
        part = slice(*np.searchsorted(member, [start, start + columns]))
        held = np.zeros((len(sets), columns), np.float32)
        held[owner[part], member[part] - start] = 1
        out += (held @ held.T).astype(np.int64)
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay when of each group of near copies only one is kept."""
    kept = near_copies(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents, on shingles of four words."""
    return near_copies(read(spark, data_dir, "documents"), words=4)
