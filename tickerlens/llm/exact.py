"""Exact copies by block naming: every text gets an integer identity that no other text shares.

Texts are cut into blocks of a fixed size, the distinct blocks are sorted and
numbered, and the numbers of neighbouring blocks are paired and numbered again
until one number is left. Two texts have the same number of blocks and the same
last number exactly when they are equal. Everything runs in Spark's own
operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.tables import read, stored

BLOCK_CHARS = 4096
NAMES_PER_SHARD = 50_000


def without_space(text: Column) -> Column:
    """The text without ASCII white space; empty for null."""
    text = F.coalesce(text, F.lit(""))
    for space in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose texts are equal without white space and choose which one stays.

    Returns a row for each row of ``docs``: doc_id, keep_id (the copy with the
    most characters, then the smallest doc_id), group_size, kept and
    text_sha256. Null texts count as empty, and all empty texts are copies of
    one another. Rows that repeat a doc_id are judged together: all are kept if
    the id stays. A null doc_id stays only if its group has no other.
    """
    body = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                       without_space(F.col("text")).alias("body"))
    cut = F.when(F.length("body") <= block_chars, F.array("body")).otherwise(
        F.regexp_extract_all("body", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    blocks = body.withColumn("blocks", cut)
    texts = stored(blocks.select(
        "doc_id", "n_chars", F.sha2("body", 256).alias("text_sha256"),
        F.transform("blocks", lambda b: F.unhex(F.sha2(b, 256))).alias("digests"),
    ), "texts")
    shards = docs.count() // NAMES_PER_SHARD + 1

    # Blocks are told apart by their whole content. Only then do digests stand for them; two contents with one
    # digest would stop the job instead of merging two texts.
    contents = blocks.select(F.explode("blocks").alias("block")).distinct()
    names = stored(_named(contents.select(F.unhex(F.sha2("block", 256)).alias("digest")), ["digest"], shards), "names")
    single = (
        texts.where(F.size("digests") == 1).withColumn("digest", F.col("digests")[0]).join(names, "digest")
        .select("doc_id", "n_chars", "text_sha256", F.lit(1).alias("n_blocks"), "name")
    )
    several = texts.where(F.size("digests") > 1)
    most = several.agg(F.max(F.size("digests"))).first()[0] or 1
    if most > 1:
        pieces = (
            several.select("doc_id", "text_sha256", F.posexplode("digests").alias("pos", "digest"))
            .join(names, "digest").select("doc_id", "text_sha256", "pos", "name")
        )
        while most > 1:
            pieces, most = _paired(pieces, shards), (most + 1) // 2
        whole = pieces.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"), "name")
        several = several.join(whole, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_sha256") == F.col("_sha")))
        single = single.unionByName(several.select(
            "doc_id", "n_chars", "text_sha256", F.size("digests").alias("n_blocks"), "name"))
    identities = stored(single, "identities")

    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id")).alias("best")
    groups = identities.groupBy("n_blocks", "name").agg(best, F.count(F.lit(1)).alias("group_size"))
    return identities.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "text_sha256")


def _named(distinct: DataFrame, key: list[str], shards: int) -> DataFrame:
    """Number distinct keys by sorting them within shards; the shard is part of the number."""
    order = Window.partitionBy("shard").orderBy(*key)
    same = F.lit(True)
    for k in key:
        same = same & (F.lag(k).over(order) == F.col(k))
    name = F.when(same, F.raise_error(F.lit("two different blocks share a digest")).cast("long")).otherwise(
        F.shiftleft(F.col("shard"), 40) + F.row_number().over(order))
    return distinct.withColumn("shard", F.pmod(F.xxhash64(*key), F.lit(shards)).cast("long")).select(*key, name.alias("name"))


def _paired(pieces: DataFrame, shards: int) -> DataFrame:
    """Replace each two neighbouring numbers of a text by the number of the pair."""
    side = lambda k: F.max(F.when(F.col("pos") % 2 == k, F.col("name")))
    pairs = stored(
        pieces.groupBy("doc_id", "text_sha256", F.floor(F.col("pos") / 2).cast("int").alias("at"))
        .agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right")), "pairs")
    names = _named(pairs.select("left", "right").distinct(), ["left", "right"], shards)
    return pairs.join(names, ["left", "right"]).select("doc_id", "text_sha256", F.col("at").alias("pos"), "name")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay when of equal texts only one is kept."""
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(read(spark, data_dir, "documents"))
