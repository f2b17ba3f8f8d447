"""Streaming jobs: stream result equals the batch result, restarts neither
lose nor repeat work, late files never move Silver back."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from procura.plans.silver import build_silver
from procura.sources.layers import read_layer
from procura.sources.tables import read_inputs, table_path
from procura.streaming import uploads as streaming
from tests.compare import normalize_rows, same_rows

RUN = ["etl_batch_id", "etl_processed_timestamp"]


def _land(table, folder: str, name: str) -> None:
    """Drop one file into a landing folder, with a later modification time
    than the files before it."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    time.sleep(0.05)


def _upload_slices(small_dir: str, parts: int):
    uploads = pq.read_table(table_path(small_dir, "upload_files")).sort_by([("uploaded_at", "ascending"), ("file_id", "ascending")])
    size = -(-uploads.num_rows // parts)
    return [uploads.slice(i * size, size) for i in range(parts)], uploads


def _rows(df):
    return normalize_rows(df.drop(*[c for c in RUN if c in df.columns]).collect())


def test_incremental_silver_equals_batch_and_survives_restart(spark, small_dir, workdir):
    raw, aliases = read_inputs(spark, small_dir)
    orders = pq.read_table(table_path(small_dir, "purchase_orders"))
    file_ids = sorted(set(orders.column("file_id").to_pylist()))
    landing, out, checkpoint = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/checkpoint"
    thirds = [file_ids[i::3] for i in range(3)]
    for i, ids in enumerate(thirds[:2]):
        _land(orders.filter(pc.is_in(orders.column("file_id"), pa.array(ids))), landing, f"orders-{i}.parquet")
    streaming.start_silver_incremental(spark, landing, aliases, out, checkpoint, files_per_trigger=1).awaitTermination()
    first = streaming.read_incremental_silver(spark, out)
    assert first.select("etl_batch_id").distinct().count() == 2

    # A re-sent file of already-seen rows and the last third arrive after a restart.
    _land(orders.filter(pc.is_in(orders.column("file_id"), pa.array(thirds[0]))), landing, "orders-resent.parquet")
    _land(orders.filter(pc.is_in(orders.column("file_id"), pa.array(thirds[2]))), landing, "orders-2.parquet")
    streaming.start_silver_incremental(spark, landing, aliases, out, checkpoint, files_per_trigger=1).awaitTermination()
    final = streaming.read_incremental_silver(spark, out)
    batch = build_silver(raw, aliases)
    assert final.count() == batch.count()
    assert same_rows(_rows(final), _rows(batch))


def test_incremental_batches_compare_nulls_replay_and_may_be_empty(spark, workdir):
    from tests.rows import DEFAULT_ALIASES, aliases, raw_orders

    # Made-up rows: B lacks most dates, C repeats A's values in another spelling.
    known = aliases(spark, *DEFAULT_ALIASES)
    undated = {"order_id": "B", "order_date": "unknown", "actual_delivery": None, "unit_cost": None}
    batches = [
        raw_orders(spark).limit(0),
        raw_orders(spark, {"order_id": "A"}, undated, undated),
        raw_orders(spark, undated, {"order_id": "A", "transport_mode": " truck "}, {"order_id": "C", "order_date": "2023-12-31"}),
    ]
    streaming.append_new_records(batches[0], known, workdir, 0)
    assert streaming.read_incremental_silver(spark, workdir).count() == 0
    for epoch in (1, 2, 2):
        streaming.append_new_records(batches[epoch], known, workdir, epoch)
    rows = streaming.read_incremental_silver(spark, workdir).select("order_id", "etl_batch_id").collect()
    assert sorted(map(tuple, rows)) == [("A", "microbatch-1"), ("B", "microbatch-1"), ("C", "microbatch-2")]


def test_snapshots_follow_the_latest_upload(spark, small_dir, workdir):
    raw, aliases = read_inputs(spark, small_dir)
    slices, uploads = _upload_slices(small_dir, 3)
    landing, out, checkpoint = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/checkpoint"
    _land(slices[0], landing, "uploads-0.parquet")
    _land(slices[1], landing, "uploads-1.parquet")
    streaming.start_silver_snapshots(spark, landing, raw, aliases, out, checkpoint, files_per_trigger=1).awaitTermination()
    log = streaming.upload_log(spark, out)
    assert log.count() == slices[0].num_rows + slices[1].num_rows

    # Restart with one more file: finished uploads are not processed again.
    _land(slices[2], landing, "uploads-2.parquet")
    streaming.start_silver_snapshots(spark, landing, raw, aliases, out, checkpoint, files_per_trigger=1).awaitTermination()
    log = streaming.upload_log(spark, out)
    assert log.count() == uploads.num_rows
    assert log.select("file_id").distinct().count() == uploads.num_rows

    last = uploads.slice(uploads.num_rows - 1, 1).column("file_id")[0].as_py()
    expected = build_silver(raw.where(raw.file_id == last), aliases)
    assert same_rows(_rows(read_layer(spark, out, "silver")), _rows(expected))

    # A late file carrying an older upload does not move Silver back.
    _land(slices[0].slice(0, 1), landing, "uploads-late.parquet")
    streaming.start_silver_snapshots(spark, landing, raw, aliases, out, checkpoint, files_per_trigger=1).awaitTermination()
    assert same_rows(_rows(read_layer(spark, out, "silver")), _rows(expected))


def _gold_files(root: str) -> dict[str, float]:
    out = {}
    for folder, _, files in os.walk(os.path.join(root, "gold")):
        for name in files:
            out[os.path.join(folder, name)] = os.path.getmtime(os.path.join(folder, name))
    return out


def test_failed_gate_keeps_previous_gold(spark, workdir):
    import datetime as dt

    from procura.schemas import UPLOAD_SCHEMA
    from tests.rows import DEFAULT_ALIASES, aliases, raw_orders

    alias_df = aliases(spark, *DEFAULT_ALIASES)
    # Made-up uploads: file 1 is clean; in file 2 one supplier carries two countries.
    orders = raw_orders(
        spark,
        {"file_id": 1, "order_id": "A"},
        {"file_id": 2, "order_id": "B", "supplier_country": "India"},
        {"file_id": 2, "order_id": "C", "supplier_country": "IN"},
    )
    landing, out, checkpoint = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/checkpoint"
    for file_id in (1, 2):
        upload = spark.createDataFrame(
            [(file_id, f"po_{file_id}.xlsx", dt.datetime(2024, 1, file_id), 100, ["Orders"], ["order_id"])], UPLOAD_SCHEMA
        )
        _land(upload.toArrow(), landing, f"uploads-{file_id}.parquet")
        outcomes = {}
        streaming.start_silver_snapshots(
            spark, landing, orders, alias_df, out, checkpoint, gold=True, files_per_trigger=1,
            on_batch=outcomes.__setitem__,
        ).awaitTermination()
        if file_id == 1:
            assert list(outcomes.values()) == ["published"]
            published = _gold_files(out)
            assert published
        else:
            assert list(outcomes.values())[0].startswith("gate failed")
            assert _gold_files(out) == published
            assert {r.order_id for r in read_layer(spark, out, "silver").collect()} == {"B", "C"}


def _upload(spark, file_id: int):
    import datetime as dt

    from procura.schemas import UPLOAD_SCHEMA

    row = (file_id, f"po_{file_id}.xlsx", dt.datetime(2024, 1, file_id), 100, ["Orders"], ["order_id"])
    return spark.createDataFrame([row], UPLOAD_SCHEMA)


def test_every_upload_of_a_micro_batch_is_built_and_gold_keeps_the_last_good_one(spark, workdir):
    from tests.rows import DEFAULT_ALIASES, aliases, raw_orders

    # Made-up uploads in one micro-batch: in the last one a supplier carries two countries.
    orders = raw_orders(
        spark,
        {"file_id": 1, "order_id": "A"},
        {"file_id": 2, "order_id": "B"},
        {"file_id": 3, "order_id": "C", "supplier_country": "India"},
        {"file_id": 3, "order_id": "D", "supplier_country": "IN"},
    )
    uploads = _upload(spark, 1).union(_upload(spark, 2)).union(_upload(spark, 3))
    out = f"{workdir}/out"
    outcome = streaming.snapshot_batch(spark, uploads, 0, orders, aliases(spark, *DEFAULT_ALIASES), out, gold=True)
    assert outcome.startswith("gate failed")
    built = spark.read.parquet(f"{out}/_stream_state/snapshots/epoch=0").select("file_id", "order_id").collect()
    assert {tuple(r) for r in built} == {(1, "A"), (2, "B"), (3, "C"), (3, "D")}
    assert {r.order_id for r in read_layer(spark, out, "silver").collect()} == {"C", "D"}
    assert {r.order_id for r in read_layer(spark, out, "fact_procurement").collect()} == {"B"}


def test_snapshots_see_order_rows_that_land_later(spark, workdir):
    from tests.rows import DEFAULT_ALIASES, aliases, raw_orders

    landing, orders, out = f"{workdir}/landing", f"{workdir}/orders", f"{workdir}/out"
    raw_orders(spark, {"file_id": 1, "order_id": "A"}).write.parquet(orders)
    query = streaming.start_silver_snapshots(
        spark, _landed(spark, landing, 1), lambda: spark.read.parquet(orders), aliases(spark, *DEFAULT_ALIASES), out,
        f"{workdir}/checkpoint", available_now=False,
    )
    try:
        query.processAllAvailable()
        raw_orders(spark, {"file_id": 2, "order_id": "B"}).write.mode("append").parquet(orders)
        _landed(spark, landing, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert [r.order_id for r in read_layer(spark, out, "silver").collect()] == ["B"]


def _landed(spark, landing: str, file_id: int) -> str:
    _land(_upload(spark, file_id).toArrow(), landing, f"uploads-{file_id}.parquet")
    return landing


def test_snapshot_files_do_not_multiply_with_uploads(spark, workdir):
    from tests.rows import DEFAULT_ALIASES, aliases, raw_orders

    # Made-up uploads of two lines each.
    orders = raw_orders(spark, *[{"file_id": i, "order_id": f"{i}-{line}"} for i in range(1, 31) for line in "AB"])
    stored = streaming.write_snapshots(orders.select("file_id").distinct(), orders, aliases(spark, *DEFAULT_ALIASES), f"{workdir}/snapshots")
    assert stored.count() == 60
    assert len(stored.inputFiles()) <= 8


def test_well_split_micro_batch_is_not_reshuffled(spark, workdir, monkeypatch):
    from tests.rows import raw_orders

    # Made-up order lines in three files.
    raw_orders(spark, *[{"order_id": str(i)} for i in range(3)]).repartition(3, "order_id", "row_no").write.option("maxRecordsPerFile", 1).parquet(f"{workdir}/orders")
    splits = []
    monkeypatch.setattr(streaming, "append_new_records", lambda batch, *_: splits.append("Exchange" in batch._jdf.queryExecution().executedPlan().toString()))
    for number, wanted in enumerate((1, 1000)):
        streaming.start_silver_incremental(
            spark, f"{workdir}/orders", None, f"{workdir}/out", f"{workdir}/checkpoint-{number}", spread_partitions=wanted
        ).awaitTermination()
    assert splits == [False, True]
