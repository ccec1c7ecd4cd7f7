"""Short fingerprints of texts whose likeness estimates how much of the texts agrees.

A fingerprint keeps 16 bits of the smallest hash of a text's word shingles
under each of many universal hash functions. Documents that agree in a band of
coordinates are compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.components import components
from tickerlens.llm.hashing import minhashes, permutations, shingle_hashes, slices, word_hashes
from tickerlens.llm.near import confirmed_links, spanning
from tickerlens.llm.tables import stored
from tickerlens.operators.shipping import ship_package

COORDINATES = 64
#: Coordinates to a band: two texts with a likeness of 0.8 share none of the 16 bands once in about 5,000 cases.
BAND = 4
#: A pair with a likeness of 0.8 has 51 equal coordinates on average and fewer than 38 once in about 23,000 cases.
AGREEING = 38
#: Fingerprints of a band that are compared at once.
PART = 500
WORDS = 5
SEED = 10


def signatures(texts: pa.Array, words: int = WORDS) -> np.ndarray:
    """One row of 16-bit coordinates for each text. Texts without words have all bits set."""
    functions = permutations(COORDINATES, SEED)
    found = [np.zeros((0, COORDINATES), np.uint16)]
    for _, _, data, offsets in slices(texts):
        hashes, first, _, _ = word_hashes(data, offsets)
        found.append(minhashes(*shingle_hashes(hashes, first, words), functions).astype(np.uint16))
    return np.concatenate(found)


def fingerprinted(rows: DataFrame, columns: dict[str, str], words: int = WORDS) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each text column to its fingerprint's name.

    A fingerprint is a string of hexadecimal digits, four for each coordinate.
    Texts with the same words have the same one; a null text counts as empty.
    """
    ship_package()
    others = [c for c in rows.columns if c not in columns]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array([row.tobytes().hex() for row in signatures(batch.column(c), words).astype(">u2")], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), *prints], [*others, *columns.values()])

    schema = rows.select(*others).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    return rows.mapInArrow(add, schema)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal coordinates of two fingerprints, from 0 to 1."""
    part = lambda text, i: F.substring(text, i * 4 + 1, F.lit(4))
    equal = F.filter(F.sequence(F.lit(0), F.lit(COORDINATES - 1)), lambda i: part(a, i) == part(b, i))
    return F.size(equal) / F.lit(float(COORDINATES))


def alike_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Documents with others of much the same text: node (doc_id) and component, the smallest doc_id of the group.

    Texts with the same set of word shingles count as one. Fingerprints that
    share a band are compared; only texts whose fingerprints agree in
    ``AGREEING`` coordinates, or that are connected by such, are read again and
    linked if their sets overlap in ``percent`` of their union. Documents
    without a partner, without words or without a doc_id have no row.
    """
    ship_package()
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = permutations(COORDINATES, SEED)
        for batch in batches:
            digests, prints = [], []
            for _, _, data, offsets in slices(batch.column(1)):
                hashes, first, _, _ = word_hashes(data, offsets)
                shingles, begin = shingle_hashes(hashes, first, WORDS)
                prints += [row.tobytes() for row in minhashes(shingles, begin, functions).astype(np.uint16)]
                digests += [hashlib.blake2b(np.unique(shingles[a:b]).tobytes(), digest_size=16).digest() if b > a else None
                            for a, b in zip(begin, begin[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(prints, pa.binary())],
                                             ["doc_id", "digest", "print"])

    prints = stored(texts.mapInArrow(add, "doc_id long, digest binary, print binary").where("digest is not null"), "prints")
    classes = stored(prints.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("print").alias("print")), "classes")
    clusters = components(agreeing(classes)).withColumnRenamed("component", "cluster")
    groups = components(confirmed_links(texts, clusters, WORDS, percent))
    labelled = classes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    found = prints.select("doc_id", "digest").join(labelled, "digest").select(F.col("doc_id").alias("node"), "component").distinct()
    several = found.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("component")
    return found.join(several, "component").select("node", "component")


def agreeing(classes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints which share a band and agree in AGREEING coordinates.

    ``classes`` has node and print. Many bands are shared by the very same
    texts; of those only one is compared. Large groups are compared part
    against part.
    """
    band = lambda i: F.xxhash64(F.lit(i), F.substring("print", i * BAND * 2 + 1, BAND * 2))
    posts = classes.where("node is not null").select("node", F.explode(F.array(*[band(i) for i in range(COORDINATES // BAND)])).alias("band")).repartition("band")
    same = ["n", "low", "high", "mark"]
    shared = posts.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min("node").alias("low"), F.max("node").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("mark")).where("n > 1").groupBy(*same).agg(F.min("band").alias("band"))
    members = posts.join(shared.select("band", F.ceil(F.col("n") / PART).cast("int").alias("parts")), "band")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    met = members.join(classes.select("node", "print"), "node").withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "node", "print", "band", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        prints = np.frombuffer(b"".join(group["print"]), np.uint16).reshape(len(group), COORDINATES)
        return spanning(group["node"].to_numpy(), np.stack([(prints == own).sum(1) >= AGREEING for own in prints]))

    return met.groupBy("band", "first", "second").applyInPandas(compare, "a long, b long")
