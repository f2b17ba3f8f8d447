"""Gold aggregates maintained batch by batch equal those built once over all rows."""

from __future__ import annotations

import random

import pytest

from procura.operators.model import fact_procurement
from procura.operators.running_totals import TABLES
from procura.plans.gold import AGGREGATE_BUILDERS
from procura.plans.silver import build_silver
from procura.schemas import RAW_ORDER_SCHEMA
from procura.sources.layers import read_layer
from procura.streaming.gold import merge_batch, start_gold_incremental
from procura.streaming.uploads import append_new_records
from tests.compare import diff, same_rows, spark_rows
from tests.rows import DEFAULT_ALIASES, aliases, raw_orders


def _orders(spark):
    """Made-up rows: copies, orders whose lines are far apart, missing keys and dates, and late rows."""
    random_ = random.Random(11)
    rows = [
        {
            "file_id": i % 7, "order_id": random_.choice([None, *[f"PO-{n:010d}" for n in range(25)]]),
            "order_date": random_.choice(["2024-01-10", "2024-02-03", "2023-12-31", "TBD", None]),
            "actual_delivery": random_.choice(["2024-02-20", None]), "supplier_id": random_.choice(["S1", "S1", "S2", None, ""]),
            "warehouse_id": random_.choice(["W1", "W2"]), "transport_mode": random_.choice(["Road", "Truck", "Sea", None]),
            "quantity_received": random_.choice([0, 5, None]), "unit_cost": random_.choice([1.25, 3.0, None]),
            "defect_count": random_.choice([0, 2]),
        }
        for i in range(120)
    ]
    return raw_orders(spark, *rows, *rows[:40]).collect()


def _frame(spark, rows):
    return spark.createDataFrame([tuple(row) for row in rows], RAW_ORDER_SCHEMA)


def _land(spark, rows, folder, name):
    _frame(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def _assert_current(spark, rows, out):
    """All four written tables equal the ones built from ``rows`` at once."""
    fact = fact_procurement(build_silver(_frame(spark, rows), aliases(spark, *DEFAULT_ALIASES)))
    for name in TABLES:
        columns, found = spark_rows(read_layer(spark, out, name))
        expected_columns, expected = spark_rows(AGGREGATE_BUILDERS[name](fact))
        assert columns == expected_columns and same_rows(found, expected), f"{name}: {diff(found, expected)}"


@pytest.mark.parametrize("seed, batches", [(1, 4), (2, 2)])
def test_any_order_and_split_gives_the_batch_result(spark, workdir, seed, batches):
    rows = _orders(spark)
    random.Random(seed).shuffle(rows)
    landing, checkpoint = f"{workdir}/landing", f"{workdir}/checkpoint"
    for i in range(batches):
        _land(spark, rows[i::batches], landing, f"{i}.parquet")
        # Every start resumes from the checkpoint of the one before.
        start_gold_incremental(
            spark, f"{landing}/*", aliases(spark, *DEFAULT_ALIASES), workdir, checkpoint, files_per_trigger=1
        ).awaitTermination()
    _assert_current(spark, rows, workdir)

    # The last micro-batch once more, as after a failure just before it was done.
    merge_batch(spark, workdir, batches - 1)
    _assert_current(spark, rows, workdir)


def test_totals_that_are_gone_are_added_up_again(spark, workdir):
    rows = _orders(spark)
    names = aliases(spark, *DEFAULT_ALIASES)
    for epoch in range(3):
        _land(spark, rows[epoch::3], workdir, f"rows-{epoch}")
        append_new_records(spark.read.parquet(f"{workdir}/rows-{epoch}"), names, workdir, epoch)
        merge_batch(spark, workdir, epoch)
    # Going back by one, the totals of the micro-batch before it have been replaced.
    merge_batch(spark, workdir, 1)
    merge_batch(spark, workdir, 2)
    _assert_current(spark, rows, workdir)
