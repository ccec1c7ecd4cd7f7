"""Reading text tables and storing intermediate ones where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.session import work_dir

#: So many long ids take about 80 MB in each executor.
BROADCAST_IDS = 5_000_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows below the session's checkpoint folder and read them back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The folder is shared by all executors and may be emptied once the results
    that came from it are written.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in the one long column of ``ids``.

    Up to BROADCAST_IDS ids are sent to the rows, so that long texts stay where
    they are; more ids meet the rows in a shuffle.
    """
    ids = ids.select(F.col(ids.columns[0]).alias(key))
    few = ids.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids, key, "left_semi")
