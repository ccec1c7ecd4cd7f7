"""Reading the raw input tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerlens.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table (``universe``, ``price_bars``, ...) of a folder of Parquet files."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))
