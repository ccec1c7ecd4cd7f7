"""Numbering the rows of each group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 20_000


def numbered(rows: DataFrame, keys: list[str], by: list[str], name: str, total: int,
             shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Add the 0-based place of each row among the rows with equal ``keys``.

    The order within a group follows a hash of the columns ``by``, so it is
    arbitrary but the same in every run. Each group is cut into shards by that
    hash, numbered apart and offset by the shards before it: a group that
    holds most of the table still spreads over many tasks. ``total`` is the
    number of rows and sets the number of shards. ``rows`` is read twice.
    """
    shards = total // shard_rows + 1
    hashed = rows.withColumn("_hash", F.xxhash64(*by)).withColumn("_shard", F.pmod("_hash", F.lit(shards)))
    before = Window.partitionBy(*keys).orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    groups = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    offsets = (
        hashed.groupBy(*keys, "_shard").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select(*groups, F.col("_shard").alias("_in"), "_offset")
    )
    place = F.row_number().over(Window.partitionBy(*keys, "_shard").orderBy("_hash", *by)) - 1
    same = F.col("_shard") == F.col("_in")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    return (
        hashed.withColumn("_place", place).join(offsets, same)
        .withColumn(name, F.col("_place") + F.col("_offset"))
        .drop("_hash", "_shard", "_place", "_offset", "_in", *[f"_key{i}" for i in range(len(keys))])
    )
