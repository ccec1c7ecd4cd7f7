"""The daily buy/sell report: one headed CSV per as-of date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The report's columns, in file order.
REPORT_COLUMNS = [
    "Stock", "PredictedClose", "ActualOpen", "ActualClose", "RMSE", "SentimentValue",
    "PredictedStockToBuy", "PredictedStockToSell", "ActualStockToBuy", "ActualStockToSell", "ActualDailyChange",
]

REPORT_FILE = T.StructType(
    [T.StructField("Stock", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("PredictedClose", "ActualOpen", "ActualClose", "RMSE", "SentimentValue")]
    + [T.StructField(c, T.IntegerType()) for c in ("PredictedStockToBuy", "PredictedStockToSell", "ActualStockToBuy", "ActualStockToSell")]
    + [T.StructField("ActualDailyChange", T.DoubleType()), T.StructField("as_of", T.DateType())]
)


def write_report(report: DataFrame, path: str) -> None:
    """Write one headed CSV per as_of (folder ``as_of=<date>``), replacing only the dates written."""
    (
        report.select(*REPORT_COLUMNS, "as_of")
        .repartition("as_of")
        .sortWithinPartitions("as_of", "Stock")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("as_of")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_FILE).option("header", True).csv(path).select("as_of", *REPORT_COLUMNS)


def report_columns(results: DataFrame, predicted: str, actual_open: str, actual_close: str, rmse: str,
                   score: str) -> DataFrame:
    """Rename picked results to the report's columns."""
    return results.select(
        "as_of", F.col("ticker").alias("Stock"),
        F.col(predicted).alias("PredictedClose"), F.col(actual_open).alias("ActualOpen"),
        F.col(actual_close).alias("ActualClose"), F.col(rmse).alias("RMSE"), F.col(score).alias("SentimentValue"),
        F.col("predicted_buy").alias("PredictedStockToBuy"), F.col("predicted_sell").alias("PredictedStockToSell"),
        F.col("actual_buy").alias("ActualStockToBuy"), F.col("actual_sell").alias("ActualStockToSell"),
        F.col("actual_change").alias("ActualDailyChange"),
    )
