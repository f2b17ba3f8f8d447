"""Gold jobs: dimensions, fact and aggregates, each gated before writing.

Every gate runs before the first Gold write of a job, so a failed gate
leaves the previously published tables untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from procura.operators import aggregates as agg
from procura.operators import checks, model
from procura.operators.headers import assert_columns
from procura.schemas import DIMENSIONS, FACT_COLUMNS, SILVER_REQUIRED_FOR_FACT
from procura.sources.layers import read_layer, write_layer, write_layers


@dataclass
class GoldReport:
    """Row counts of every table a job read or wrote, plus fact profiles."""

    row_counts: dict[str, int] = field(default_factory=dict)
    profiles: dict[str, dict] = field(default_factory=dict)

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        rows = [(name, int(count)) for name, count in self.row_counts.items()]
        return spark.createDataFrame(rows, "table_name string, row_count bigint")


DIMENSION_BUILDERS = {
    "dim_supplier": model.dim_supplier,
    "dim_product": model.dim_product,
    "dim_warehouse": model.dim_warehouse,
    "dim_date": model.dim_date,
}

AGGREGATE_BUILDERS = {
    "agg_supplier_performance": agg.agg_supplier_performance,
    "agg_warehouse_performance": agg.agg_warehouse_performance,
    "agg_monthly_procurement": agg.agg_monthly_procurement,
    "agg_transport_performance": agg.agg_transport_performance,
}


def build_gold(silver: DataFrame) -> dict[str, DataFrame]:
    """The nine Gold tables as lazy plans over ``silver`` (no gates, no
    writes): four dimensions, the fact and four rollups of it."""
    fact = model.fact_procurement(silver)
    tables = {name: build(silver) for name, build in DIMENSION_BUILDERS.items()}
    tables["fact_procurement"] = fact
    tables.update({name: build(fact) for name, build in AGGREGATE_BUILDERS.items()})
    return tables


def check_dimensions(silver: DataFrame) -> None:
    """Gate: every supplier, product and warehouse id has one attribute tuple."""
    checks.assert_unique_dimension_keys(silver)


def check_fact_inputs(silver: DataFrame) -> None:
    """Gates: Silver has the fact's 20 required columns and no null keys."""
    assert_columns(silver, SILVER_REQUIRED_FOR_FACT, "Silver")
    checks.assert_no_null_keys(silver)


def profile_fact(fact: DataFrame) -> dict[str, dict]:
    """Invalid order dates, grain, key nulls and control totals of the fact."""
    return {
        "invalid_dates": checks.invalid_date_count(fact).first().asDict(),
        "grain": checks.grain_report(fact).first().asDict(),
        "key_nulls": checks.foreign_key_nulls(fact).first().asDict(),
        "totals": checks.business_totals(fact).first().asDict(),
    }


def publish_aggregates(fact: DataFrame, root: str) -> dict[str, int]:
    assert_columns(fact, FACT_COLUMNS, "the fact")
    return write_layers({name: build(fact) for name, build in AGGREGATE_BUILDERS.items()}, root)


def write_gold(silver: DataFrame, root: str, fact_partition_by: Sequence[str] = ()) -> None:
    """Replace the nine Gold tables with those of ``silver``, without gates."""
    tables = {name: build(silver) for name, build in DIMENSION_BUILDERS.items()}
    tables["fact_procurement"] = model.fact_procurement(silver)
    write_layers(tables, root, partition_by={"fact_procurement": fact_partition_by})
    publish_aggregates(read_layer(silver.sparkSession, root, "fact_procurement"), root)


def gated_dimensions(silver: DataFrame) -> dict[str, DataFrame]:
    """Build the four dimensions, persist the three keyed ones, and gate
    their key uniqueness on those same rows, so the distinct tuples are
    computed once for both the gate and the write. Raises
    :class:`GateError` on a conflict, after releasing the persisted rows;
    otherwise the caller releases them after writing."""
    dims = {name: build(silver) for name, build in DIMENSION_BUILDERS.items()}
    keyed = {name: dims[name].persist(StorageLevel.MEMORY_AND_DISK) for name in DIMENSIONS}
    try:
        checks.assert_unique_keys(checks.key_conflicts(keyed))
    except checks.GateError:
        release(keyed)
        raise
    return {**dims, **keyed}


def release(tables: dict[str, DataFrame]) -> None:
    for df in tables.values():
        df.unpersist()


def gold_dimensions_job(spark: SparkSession, root: str) -> GoldReport:
    """Read Silver, gate key uniqueness, write the four dimensions."""
    silver = read_layer(spark, root, "silver")
    report = GoldReport({"silver": silver.count()})
    dims = gated_dimensions(silver)
    try:
        report.row_counts.update(write_layers(dims, root))
    finally:
        release(dims)
    return report


def gold_fact_job(spark: SparkSession, root: str) -> GoldReport:
    """Read Silver, gate required columns and null keys, write the fact and
    profile the written table."""
    silver = read_layer(spark, root, "silver")
    check_fact_inputs(silver)
    report = GoldReport({"silver": silver.count()})
    report.row_counts["fact_procurement"] = write_layer(model.fact_procurement(silver), root, "fact_procurement")
    report.profiles = profile_fact(read_layer(spark, root, "fact_procurement"))
    return report


def gold_aggregations_job(spark: SparkSession, root: str) -> GoldReport:
    """Read the fact, check its columns, write the four aggregates. Each
    reads only its own columns of the stored fact."""
    fact = read_layer(spark, root, "fact_procurement")
    assert_columns(fact, FACT_COLUMNS, "the fact")
    report = GoldReport({"fact_procurement": fact.count()})
    report.row_counts.update(publish_aggregates(fact, root))
    return report
