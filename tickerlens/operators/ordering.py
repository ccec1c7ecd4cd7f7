"""Global positions of rows without passing the whole table through one task."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.session import checkpoint_root


def global_ordinal(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in the order of ``order`` (a unique key).

    Rows are range-partitioned on the order, numbered within each range, and
    the ranges are offset by the sizes of the ranges before them. Only the
    per-range counts (one row per partition) are combined in one place. The
    numbered rows are checkpointed so the partition ids used for the offsets
    are the ones the numbers were taken in.
    """
    checkpoint_root(df.sparkSession)
    order = list(order)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    ).checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
