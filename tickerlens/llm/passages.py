"""Remove passages that repeat across documents, keeping the first.

Texts are cut at places that the words themselves decide: ends of lines and
sentences, and words whose hash meets a condition. A passage is thus cut alike
wherever it stands, also in the middle of a sentence. From each cut, the words
up to the first cut that leaves enough of them are compared by digests; of equal
runs the first by doc_id and place stays. What is removed has stood in one piece
before, so a short phrase that many texts happen to share does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.hashing import characters, mixed, run_hashes, slices, word_hashes
from tickerlens.llm.tables import among, read, stored
from tickerlens.operators.shipping import ship_package

PASSAGE_WORDS = 20
#: One word in so many ends a unit by its hash.
UNIT_WORDS = 6
_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def runs(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Row, start and end character and two digests of every run of whole units with ``least`` words or just above.

    A unit ends with its line, with a word that ends in a full stop, exclamation
    or question mark, or with a word whose hash says so. It reaches up to the
    next unit's first word.
    """
    words, first, starts, ends = word_hashes(data, offsets)
    if not len(words):
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (words, words)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    opens = np.ones(len(words), bool)
    opens[1:] = (_SENTENCE_END[data[ends[:-1] - 1]] | (lines[starts[1:]] > lines[ends[:-1]])
                 | (words[:-1] % np.uint64(UNIT_WORDS) == 0))
    opens[first[:-1][np.diff(first) > 0]] = True
    begin = np.flatnonzero(opens)
    row = np.searchsorted(first, begin, "right") - 1
    place = characters(data)
    text_start, text_end = place[offsets[row]], place[offsets[row + 1]]
    start = place[starts[begin]] - text_start
    end = np.where(np.append(row[1:] != row[:-1], True), text_end - text_start, np.append(start[1:], 0))
    bounds = np.append(begin, len(words))
    after = np.minimum(np.searchsorted(bounds, begin + least), len(begin))
    whole = (bounds[after] >= begin + least) & (bounds[after] <= first[row + 1])
    begin, after = begin[whole], after[whole]
    return (row[whole], start[whole], end[after - 1], run_hashes(words, begin, bounds[after]),
            run_hashes(mixed(words + np.uint64(1)), begin, bounds[after]))


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The passages to remove from each document: doc_id and ``removed``, their start and end characters by place.

    Only documents with such passages have a row. Rows that repeat a doc_id
    count as one document.
    """
    ship_package()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column(1)):
                row, start, end, first, second = runs(data, offsets, passage_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low).take(pa.array(row)), pa.array(start), pa.array(end),
                     pa.array(first.view(np.int64)), pa.array(second.view(np.int64))],
                    ["doc_id", "start", "end", "first", "second"])

    found = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(cut, "doc_id long, start long, end long, first long, second long")
        .where("doc_id is not null"), "runs")
    origins = stored(
        found.groupBy("first", "second").agg(F.min(F.struct("doc_id", "start", "end")).alias("origin"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"), "origins")
    # A run that overlaps its own first occurrence leaves that one whole.
    again = among(found, origins.select("first").distinct(), "first").join(origins, ["first", "second"]).where(
        "struct(doc_id, start, end) <> origin").select(
        "doc_id", F.when(F.col("doc_id") == F.col("origin.doc_id"), F.greatest("start", "origin.end")).otherwise(F.col("start")).alias("start"),
        "end").where("start < end").distinct()
    # Runs of one document that overlap or touch form a passage.
    in_text = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    passages = (
        again.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))


def without_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Every document with the text that is left: doc_id, text, n_removed (characters) and ``removed``.

    ``removed`` holds the places of the removed passages in the original text.
    Null texts stay null.
    """
    passages = repeated_passages(docs, passage_words).withColumnRenamed("doc_id", "_id")
    none = F.array().cast("array<struct<start bigint, end bigint>>")
    whole = docs.select("doc_id", "text").join(passages, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "removed", F.coalesce("removed", none))
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("removed.end"))
    starts = F.concat(F.col("removed.start"), F.array(F.length("text").cast("long")))
    left = F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring(F.col("text"), (a + 1).cast("int"), (b - a).cast("int"))), "")
    return whole.select(
        "doc_id", F.when(F.size("removed") == 0, F.col("text")).otherwise(left).alias("text"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"), "removed")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return without_repeated_passages(read(spark, data_dir, "documents"))
