"""The gate before a load of workbooks: complete ones in, all others aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.schemas import RAW_ORDER_SCHEMA
from procura.sources.layers import path_exists
from procura.sources.workbooks import inspect_workbooks


def _path(root: str, entry: str) -> str:
    return f"{root.rstrip('/')}/workbook_intake/entry={entry}"


def take_in_workbooks(workbooks: DataFrame, root: str) -> DataFrame:
    """Decode all workbooks once and write, under ``root``, the order rows
    of the complete ones (see :func:`accepted_orders`) and the table
    ``quarantined_workbooks``, which names each other workbook with its
    missing columns or the error. Returns one row per workbook: file_id,
    file_name, status, missing_columns and data_rows."""
    spark = workbooks.sparkSession
    inspected = inspect_workbooks(workbooks)
    kind = F.when(F.col("status").isNull(), "order").otherwise("workbook")
    inspected.withColumn("entry", kind).write.mode("overwrite").partitionBy("entry").parquet(f"{root.rstrip('/')}/workbook_intake")
    schema = inspected.select("file_id", "status", "missing_columns", "data_rows", "error").schema
    about = _path(root, "workbook")
    found = spark.read.schema(schema).parquet(about) if path_exists(spark, about) else spark.createDataFrame([], schema)
    named = workbooks.select("file_id", "file_name").join(found, "file_id")
    quarantined = named.where(F.col("status") != "accepted").select("file_id", "file_name", "status", "missing_columns", "error")
    quarantined.write.mode("overwrite").parquet(f"{root.rstrip('/')}/quarantined_workbooks")
    return named.select("file_id", "file_name", "status", "missing_columns", "data_rows")


def accepted_orders(spark: SparkSession, root: str) -> DataFrame:
    """The raw order rows of the accepted workbooks, ready for the Silver build."""
    path = _path(root, "order")
    return spark.read.schema(RAW_ORDER_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RAW_ORDER_SCHEMA)
