"""Phrases whose words belong together, found by best-first growth.

A phrase scores high if it makes up most of what its parts occur in. The score
of everything that begins with a phrase has an upper bound, because nothing
longer occurs more often: ``2 f(phrase) / (f(first word) + f(phrase))``. Phrases
are counted in the texts only where that bound still reaches the last place of
their language's list. Each pass over the texts settles the best of what is
open, which moves the last place, until nothing open can reach it.

What a pass should count is told to it by bitmaps of fixed size. They let some
more phrases through than wanted, never fewer, and a phrase is counted always or
never, so all counts are whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.hashing import mixed, slices, word_hashes
from tickerlens.llm.tables import read, stored
from tickerlens.operators.shipping import ship_package

LONGEST = 4
LEAST = 30
TOP = 2000
#: A phrase that occurs in a longer one in so many percent of its cases is left to that one.
COVERED_PERCENT = 80
#: Each pass also opens phrases whose bound is a little below the last place, as that place tends to fall.
SLACK = 0.85
#: The bitmaps take 4 MB each, whatever the texts hold.
BITS = 25
SLICE_BYTES = 1 << 20

_SEPARATOR = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[_SEPARATOR] = 32


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Hashes of all words of some texts, the number of each word's piece and language, and the bytes and places of the words."""
    langs = batch.column(0).dictionary_encode()
    for low, high, data, offsets in slices(batch.column(1), SLICE_BYTES):
        words, first, starts, ends = word_hashes(data, offsets, _FOLD)
        marks = np.concatenate([[0], np.cumsum(_SEPARATOR[data])])
        opens = np.zeros(len(words), bool)
        opens[1:] = marks[starts[1:]] > marks[ends[:-1]]
        opens[first[:-1][np.diff(first) > 0]] = True
        lang = np.repeat(langs.indices.to_numpy()[low:high], np.diff(first))
        yield words, np.cumsum(opens), lang, langs.dictionary, data, starts, ends


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, _, lang, names, data, starts, ends in _runs(batch):
            _, at, n = np.unique(mixed(words + lang.astype(np.uint64)), return_index=True, return_counts=True)
            low = _lowered(data)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(lang[at])), pa.array(words[at].view(np.int64)),
                 pa.array([low[i:j].decode() for i, j in zip(starts[at].tolist(), ends[at].tolist())], pa.string()), pa.array(n)],
                ["lang", "hash", "word", "n"])


def _lowered(data: np.ndarray) -> bytes:
    low = np.arange(256, dtype=np.uint8)
    low[65:91] += 32
    return low[data].tobytes()


def _places(words: np.ndarray, size: int) -> np.ndarray:
    """The bitmap place of each run of ``size`` words; see _place."""
    n = max(len(words) - size + 1, 0)
    parts = [words[i:i + n] >> np.uint64(9 * i) for i in range(size)]
    return (reduce(np.bitwise_xor, parts) & np.uint64((1 << BITS) - 1)).astype(np.int64)


def _place(words: str) -> Column:
    return F.expr(f"aggregate(transform({words}, (w, i) -> shiftrightunsigned(w, 9 * i)), 0L, (a, b) -> a ^ b) & {(1 << BITS) - 1}L")


def bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase's place, built by the executors in parts of 4 KB."""
    place = _place("words") + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros((1 << BITS) // 8, np.uint8)
    for part, bits in parts:
        out[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _held(bits: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    place = _places(words, size)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def counted_phrases(texts: DataFrame, sizes: list[int], frequent: np.ndarray, wanted: np.ndarray | None, least: int) -> DataFrame:
    """Phrases that occur at least ``least`` times: columns lang, words (hashes) and n.

    Pairs are counted if both words are frequent. Longer phrases are counted if
    all their pairs are, and they are wanted or one word longer than a wanted one.
    """
    spark = texts.sparkSession
    maps = spark.sparkContext.broadcast((frequent, wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, wanted = maps.value
        for batch in batches:
            for words, piece, lang, names, *_ in _runs(batch):
                for size in sizes:
                    n = len(words) - size + 1
                    if n <= 0:
                        continue
                    inner = 1 if size == 2 else 2
                    held, keep = _held(frequent, words, inner), piece[size - 1:] == piece[:n]
                    for i in range(size - inner + 1):
                        keep &= held[i:i + n]
                    if size > 2:
                        part = _held(wanted, words, size - 1)
                        keep &= part[:n] | part[1:n + 1] | _held(wanted, words, size)
                    at = np.flatnonzero(keep)
                    key = lang[at].astype(np.uint64)
                    for i in range(size):
                        key = mixed(key + words[at + i])
                    _, first, times = np.unique(key, return_index=True, return_counts=True)
                    at = at[first]
                    hashes = words[at[:, None] + np.arange(size)].reshape(-1).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [names.take(pa.array(lang[at])), pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * size, hashes),
                         pa.array(times)], ["lang", "words", "n"])

    return texts.mapInArrow(count, "lang string, words array<long>, n long").groupBy("lang", "words").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)


def _ratio(of: Column, total: Column) -> Column:
    """2,000,000 times ``of`` / ``total``, rounded down, without overflow."""
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * of.cast("decimal(19,0)"), total.cast("decimal(20,0)"))


def scored(known: DataFrame) -> DataFrame:
    """Every counted phrase of two words and more with the cut that scores lowest.

    Columns lang, words, n, score, l, r, ``missing`` (a part that has not been
    counted yet; the score is then an upper bound) and ``longer``, the count of
    the most frequent phrase that is one word longer and holds this one.
    """
    phrases = known.where(F.size("words") > 1)
    count = known.select(F.col("lang").alias("_lang"), F.col("words").alias("_words"), F.col("n").alias("_n"))
    cuts = phrases.select("lang", "words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    for side, part in (("l", F.slice("words", F.lit(1), F.col("k"))), ("r", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))):
        cuts = cuts.withColumn("_part", part).join(count, (F.col("lang") == F.col("_lang")) & (F.col("_part") == F.col("_words")), "left")
        cuts = cuts.withColumn(side, F.coalesce("_n", "n")).withColumn(
            f"no_{side}", F.when(F.col("_n").isNull(), F.col("_part"))).drop("_lang", "_words", "_n", "_part")
    best = cuts.withColumn("score", _ratio(F.col("n"), F.col("l") + F.col("r"))).groupBy("lang", "words", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"),
        F.array_distinct(F.flatten(F.collect_list(F.array_compact(F.array("no_l", "no_r"))))).alias("missing"))
    covers = known.where(F.size("words") > 2).select(
        F.col("lang").alias("_lang"), "n", F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))).alias("_words"))
    longer = covers.groupBy("_lang", "_words").agg(F.max("n").alias("longer"))
    return best.join(longer, (F.col("lang") == F.col("_lang")) & (F.col("words") == F.col("_words")), "left").select(
        "lang", "words", "n", "cut.score", "cut.l", "cut.r", "missing", "longer")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The best phrases of two to four words in each language.

    Columns lang, rank, phrase, a (occurrences), l, r (those of its parts at the
    cut that scores lowest), n (words of the language) and score, 2,000,000 *
    a / (l + r) rounded down. Phrases occur ``least`` times or more and lie
    between punctuation marks and line ends. A null language is ``und``, a null
    text is empty, repeated rows count each time. Each language has its first
    ``top`` phrases by score, occurrences and text.
    """
    ship_package()
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = stored(texts.mapInArrow(_counted_words, "lang string, hash long, word string, n long")
                   .groupBy("lang", "hash", "word").agg(F.sum("n").alias("n")), "words")
    known = words.where(F.col("n") >= least).select("lang", F.array("hash").alias("words"), "n")
    pairs = stored(counted_phrases(texts, [2], bitmap(known), None, least), "pairs")
    frequent, known = bitmap(known.unionByName(pairs)), known.unionByName(pairs)
    opened = None
    while True:
        rated = stored(scored(known), "phrases")
        kept = rated.where(f"longer is null or 100 * cast(longer as decimal(20,0)) < {COVERED_PERCENT} * cast(n as decimal(20,0))")
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        last = kept.select("lang", "score", place.alias("place")).where(F.col("place") <= top).where(F.col("place") == top).select(
            F.col("lang").alias("_lang"), F.col("score").alias("last"))
        first = words.select(F.col("lang").alias("_l"), F.col("hash").alias("_first"), F.col("n").alias("first_n"))
        reach = (
            rated.join(last, F.col("lang") == F.col("_lang"), "left").join(first, (F.col("lang") == F.col("_l")) & (F.col("words")[0] == F.col("_first")))
            .select("lang", "words", "score", "missing", F.coalesce("last", F.lit(0)).alias("last"), _ratio(F.col("n"), F.col("first_n") + F.col("n")).alias("bound"))
        )
        growing = reach.where((F.size("words") < LONGEST) & (F.col("bound") >= F.floor(F.col("last") * SLACK))).select("lang", "words", (F.col("bound") >= F.col("last")).alias("due"))
        if opened is not None:
            growing = growing.join(opened, ["lang", "words"], "left_anti")
        asked = reach.where("score >= last").select("lang", F.explode("missing").alias("words"))
        growing = stored(growing.unionByName(asked.distinct().withColumn("due", F.lit(None).cast("boolean"))), "growing")
        if not growing.where("due is null or due").take(1):
            break
        found = stored(counted_phrases(texts, list(range(3, LONGEST + 1)), frequent, bitmap(growing), least), "longer")
        known = stored(known.unionByName(found).groupBy("lang", "words").agg(F.max("n").alias("n")), "known")
        # A phrase that was only asked for has its own count now but not those of longer ones.
        grown = growing.where("due is not null").select("lang", "words")
        opened = grown if opened is None else opened.unionByName(grown)

    tied = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n")))
    best = kept.where(F.size("missing") == 0).withColumn("tied", tied).where(F.col("tied") <= top)
    letters = words.select(F.col("lang").alias("_lang"), "hash", "word")
    spelled = best.select("lang", "words", F.posexplode("words").alias("at", "_hash")).join(
        letters, (F.col("lang") == F.col("_lang")) & (F.col("_hash") == F.col("hash"))).groupBy("lang", "words").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("words_n")).withColumnRenamed("lang", "_lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (
        best.join(spelled, ["lang", "words"]).join(totals, F.col("lang") == F.col("_lang"))
        .select("lang", "phrase", F.col("n").alias("a"), "l", "r", F.col("words_n").alias("n"), "score")
        .withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in all documents."""
    return collocations(read(spark, data_dir, "documents"))
