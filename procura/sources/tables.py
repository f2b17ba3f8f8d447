"""Readers for the raw input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.functions.numeric import null_if_nan
from procura.schemas import ALIAS_SCHEMA, RAW_ORDER_SCHEMA, UPLOAD_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob that matches exactly table ``name`` under ``root``; streaming
    file sources need a folder or a glob rather than a single file."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def _nan_to_null(df: DataFrame) -> DataFrame:
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: null_if_nan(F.col(c)) for c in doubles}) if doubles else df


def spread_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer splits
    than ``min_partitions`` (default: the session's default parallelism).

    Parquet splits by row group, so one small file with one row group is a
    single task, and every narrow step after it (text cleaning, date
    parsing, alias joins, map-side deduplication) would run on one core.
    Large inputs already have at least as many splits as cores and are
    returned unchanged, so no extra shuffle is added at scale.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def read_purchase_orders(spark: SparkSession, path: str) -> DataFrame:
    """Raw purchase-order rows with the declared schema; NaN becomes null.
    Under-split inputs are spread over the cluster (see :func:`spread_input`)."""
    return spread_input(_nan_to_null(spark.read.schema(RAW_ORDER_SCHEMA).parquet(path)))


def read_name_aliases(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALIAS_SCHEMA).parquet(path)


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(UPLOAD_SCHEMA).parquet(path)


def read_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The two inputs of the Silver build: raw orders and the alias list."""
    return (
        read_purchase_orders(spark, table_path(root, "purchase_orders")),
        read_name_aliases(spark, table_path(root, "name_aliases")),
    )
