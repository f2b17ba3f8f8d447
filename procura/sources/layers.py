"""Silver and Gold storage: one Parquet folder per table under a root."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_DIMENSION_TABLES = {"dim_supplier", "dim_product", "dim_warehouse", "dim_date"}


def layer_path(root: str, table: str) -> str:
    """Where ``table`` lives: ``silver/supply_chain``, ``gold/dimensions/*``,
    ``gold/facts/*`` or ``gold/aggregations/*``."""
    root = root.rstrip("/")
    if table == "silver":
        return f"{root}/silver/supply_chain"
    if table in _DIMENSION_TABLES:
        return f"{root}/gold/dimensions/{table}"
    if table.startswith("fact_"):
        return f"{root}/gold/facts/{table}"
    if table.startswith("agg_"):
        return f"{root}/gold/aggregations/{table}"
    raise ValueError(f"unknown table {table!r}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object
    store), asked through Hadoop's FileSystem API."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def read_layer(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, table))


def write_layer(df: DataFrame, root: str, table: str, partition_by: Sequence[str] = ()) -> int:
    """Replace ``table`` with ``df`` and return the number of rows written.

    The count is observed while the rows are written, so it costs no
    second pass over the data. ``partition_by`` lays the table out in one
    folder per value of those columns, so readers filtering on them skip
    whole folders (for example the fact by ``date_id``).
    """
    observed = Observation(f"rows_{table}")
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(layer_path(root, table))
    return int(observed.get["rows"])


def write_layers(
    tables: Mapping[str, DataFrame],
    root: str,
    concurrent: bool = True,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, int]:
    """Write independent tables, submitting their jobs together so small
    tables share the cluster instead of waiting for each other. Returns the
    row count of each table, in the order given. ``partition_by`` maps a
    table name to its partition columns."""
    layout = partition_by or {}
    if not concurrent or len(tables) < 2:
        return {name: write_layer(df, root, name, layout.get(name, ())) for name, df in tables.items()}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(write_layer, df, root, name, layout.get(name, ())) for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}
