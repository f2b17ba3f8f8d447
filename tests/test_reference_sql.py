"""Every query against its reference SQL, run by DuckDB over the same input
tables: the two must return the same multiset of rows."""

from __future__ import annotations

import pytest

from procura.plans import from_tables
from procura.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duckdb_rows, same_rows, spark_rows

# Silver's run columns are free values (one batch id and run time per run).
RUN_COLUMNS = {
    name: ["etl_batch_id", "etl_processed_timestamp"]
    for name in ("silver_etl", "silver_etl_literal", "stream_silver_snapshot", "silver_incremental")
}

# The small copy with nulls, repeated rows and repeated keys exercises the
# gates, null groups and alias conflicts; every query runs on it too.
ODD_QUERIES = sorted(REFERENCE_SQL)


def _check(spark, root: str, name: str) -> None:
    df = getattr(from_tables, name)(spark, root)
    sql = REFERENCE_SQL[name]
    if name in RUN_COLUMNS:
        df = df.drop(*RUN_COLUMNS[name])
        sql = f"SELECT * EXCLUDE ({', '.join(RUN_COLUMNS[name])}) FROM ({sql})"
    spark_cols, spark_result = spark_rows(df)
    duck_cols, duck_result = duckdb_rows(sql, root)
    assert spark_cols == duck_cols
    assert same_rows(spark_result, duck_result), diff(spark_result, duck_result)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
