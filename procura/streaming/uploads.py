"""Upload-driven Silver and Gold refreshes with Structured Streaming.

Two ways to keep Silver current as uploads land:

* **Snapshots** (:func:`start_silver_snapshots`): every upload replaces
  Silver with the Silver of that upload alone, and optionally republishes
  Gold right after, as an upload-triggered job would. The stream reads the
  upload list; each micro-batch builds the Silver of every upload it
  carries, each from its own purchase-order rows, and the latest becomes
  the current Silver. Which upload Silver and Gold hold is recorded, so a
  replayed or late batch never moves them back to an older upload.
* **Incremental** (:func:`start_silver_incremental`): purchase-order rows
  stream in, are cleaned, and are appended unless an equal cleaned record
  was stored by any earlier micro-batch. The stored table itself is what
  new records are compared with, month by month of their order date, so no
  streaming state grows with the data.

Both write through ``foreachBatch`` into folders named after the
micro-batch, so a replay after a failure rewrites the same output instead
of appending twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procura.functions.ranking import rank_rows
from procura.operators.checks import GateError
from procura.operators.cleaning import clean_purchase_orders, deduplicate
from procura.operators.enrich import add_lineage
from procura.operators.headers import MissingColumnsError
from procura.plans.gold import check_dimensions, check_fact_inputs
from procura.plans.refresh import publish_gold
from procura.plans.silver import build_silver, enrich_records
from procura.schemas import ALIAS_SCHEMA, DIMENSIONS, ORDER_COLUMNS, RAW_ORDER_SCHEMA, SILVER_COLUMNS, UPLOAD_SCHEMA
from procura.sources.layers import layer_path, path_exists
from procura.sources.tables import spread_input

APPLIED_SCHEMA = "file_id bigint, uploaded_at timestamp_ntz, epoch bigint"
LOG_SCHEMA = "file_id bigint, file_name string, uploaded_at timestamp_ntz, epoch bigint, arrival int, applied boolean"


def _state_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_stream_state/{name}"


def _read_state(spark: SparkSession, root: str, name: str):
    """The upload that ``name`` ("applied": Silver, "published": Gold) holds, or None."""
    path = _state_path(root, name)
    if not path_exists(spark, path):
        return None
    return spark.read.schema(APPLIED_SCHEMA).parquet(path).first()


def _write_state(spark: SparkSession, root: str, name: str, upload: Row, epoch: int) -> None:
    spark.createDataFrame([(upload.file_id, upload.uploaded_at, epoch)], APPLIED_SCHEMA).write.mode(
        "overwrite"
    ).parquet(_state_path(root, name))


def _later(upload: Row, held: Row | None) -> bool:
    return held is None or (upload.uploaded_at, upload.file_id) >= (held.uploaded_at, held.file_id)


def _latest(uploads: DataFrame) -> Row | None:
    return uploads.select(
        F.max_by(F.struct("file_id", "uploaded_at"), F.struct("uploaded_at", "file_id")).alias("u")
    ).first()["u"]


def write_snapshots(
    uploads: DataFrame, orders: DataFrame, aliases: DataFrame, path: str, literal: bool = False
) -> DataFrame:
    """Build the Silver of every upload in ``uploads`` from its own rows, in
    one job, and write it to ``path``; returns the stored rows, with their
    ``file_id``.

    An upload's rows lie together in one file, sorted by ``file_id``, so the
    number of files follows the amount of data, not the number of uploads."""
    rows = orders.join(uploads.select("file_id").distinct(), "file_id", "left_semi")
    cleaned = clean_purchase_orders(rows, aliases, literal=literal).repartition("file_id")
    records = deduplicate(cleaned, ["file_id", *ORDER_COLUMNS])
    processed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    silver = add_lineage(enrich_records(records, literal), "upload", processed_at).withColumn(
        "etl_batch_id", F.concat(F.lit("upload-"), F.col("file_id").cast("string"))
    )
    silver = silver.select(*SILVER_COLUMNS, "file_id")
    silver.sortWithinPartitions("file_id").write.mode("overwrite").parquet(path)
    return silver.sparkSession.read.schema(silver.schema).parquet(path)


def failing_uploads(snapshots: DataFrame) -> DataFrame:
    """The ``file_id`` of every upload whose own Silver fails a Gold gate: a
    null dimension key, or an id with conflicting attributes."""
    keys = [columns[0] for columns in DIMENSIONS.values()]
    failing = snapshots.where(reduce(Column.__or__, [F.col(k).isNull() for k in keys])).select("file_id")
    for key, *attributes in DIMENSIONS.values():
        versions = snapshots.select("file_id", key, *attributes).distinct().groupBy("file_id", key).count()
        failing = failing.unionByName(versions.where("count > 1").select("file_id"))
    return failing.distinct()


def _publish_latest(
    spark: SparkSession, root: str, uploads: DataFrame, snapshots: DataFrame, latest: Row, epoch: int
) -> str | None:
    """Publish Gold from the latest upload that passes the gates, unless Gold is newer already."""
    passing = _latest(uploads.join(failing_uploads(snapshots), "file_id", "left_anti"))
    silver_of = lambda upload: snapshots.where(F.col("file_id") == F.lit(upload.file_id)).select(*SILVER_COLUMNS)
    if passing is not None and _later(passing, _read_state(spark, root, "published")):
        publish_gold(spark, root, silver=silver_of(passing))
        _write_state(spark, root, "published", passing, epoch)
    if passing is not None and passing.file_id == latest.file_id:
        return "published"
    try:
        check_fact_inputs(silver_of(latest))
        check_dimensions(silver_of(latest))
    except (GateError, MissingColumnsError) as failure:
        return f"gate failed: {failure}"
    return None


def snapshot_batch(
    spark: SparkSession,
    uploads: DataFrame,
    epoch: int,
    orders: DataFrame,
    aliases: DataFrame,
    root: str,
    gold: bool = False,
    literal: bool = False,
) -> str | None:
    """Handle one micro-batch of uploads; returns the outcome of the Gold
    refresh for its latest upload ("published", "gate failed: ...") or None
    without Gold. Every upload gets its own Silver snapshot; the latest one
    becomes the current Silver."""
    latest = _latest(uploads)
    if latest is None:
        return None
    newer = _later(latest, _read_state(spark, root, "applied"))

    arrivals = rank_rows(uploads, [F.col("uploaded_at").asc(), F.col("file_id").asc()], "arrival")
    log = arrivals.select(
        "file_id",
        "file_name",
        "uploaded_at",
        F.lit(epoch).cast("bigint").alias("epoch"),
        "arrival",
        ((F.col("file_id") == latest.file_id) & F.lit(newer)).alias("applied"),
    )
    log.write.mode("overwrite").parquet(f"{_state_path(root, 'uploads')}/epoch={epoch}")

    snapshots = write_snapshots(uploads, orders, aliases, f"{_state_path(root, 'snapshots')}/epoch={epoch}", literal)
    if newer:
        current = snapshots.where(F.col("file_id") == F.lit(latest.file_id)).select(*SILVER_COLUMNS)
        current.write.mode("overwrite").parquet(layer_path(root, "silver"))
        _write_state(spark, root, "applied", latest, epoch)
    return _publish_latest(spark, root, uploads, snapshots, latest, epoch) if gold else None


def start_silver_snapshots(
    spark: SparkSession,
    uploads_source: str,
    orders: DataFrame | Callable[[], DataFrame],
    aliases: DataFrame | Callable[[], DataFrame],
    root: str,
    checkpoint: str,
    gold: bool = False,
    literal: bool = False,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    on_batch: Callable[[int, str | None], None] | None = None,
) -> StreamingQuery:
    """Stream the upload list from ``uploads_source`` (a folder or glob of
    Parquet files) and rebuild Silver, and with ``gold`` the nine Gold
    tables, after each micro-batch. ``orders`` is the purchase-order table.
    A DataFrame keeps the file list it was made with, so a stream that runs
    on while order files land takes a function instead, called for each
    micro-batch; the same goes for ``aliases``. Progress is kept in
    ``checkpoint``; a restart resumes after the last finished batch."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(uploads_source)

    def handle(batch: DataFrame, epoch: int) -> None:
        now = [x() if callable(x) else x for x in (orders, aliases)]
        outcome = snapshot_batch(batch.sparkSession, batch, epoch, *now, root, gold, literal)
        if on_batch:
            on_batch(epoch, outcome)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def upload_log(spark: SparkSession, root: str) -> DataFrame:
    """Every upload the snapshot stream processed, with its micro-batch,
    arrival position in that batch and whether Silver took it."""
    return spark.read.parquet(_state_path(root, "uploads"))


def incremental_path(root: str) -> str:
    return f"{root.rstrip('/')}/silver_incremental"


def start_silver_incremental(
    spark: SparkSession,
    orders_source: str,
    aliases: DataFrame,
    root: str,
    checkpoint: str,
    literal: bool = False,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    spread: bool = True,
    spread_partitions: int | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Stream purchase-order rows from ``orders_source`` and append each new
    distinct cleaned record to the incremental Silver under ``root``.

    Uploads are small files that Parquet cannot split, so with ``spread`` a
    micro-batch with fewer splits than ``spread_partitions`` (default: the
    session's parallelism) is first spread round-robin over so many tasks
    for the row-by-row cleaning; otherwise the source's own splits are kept.

    Late uploads of old orders are compared with all earlier records too.
    ``after_batch`` is called with the number of each stored micro-batch,
    before it counts as done; after a failure it may be called again.
    """
    reader = spark.readStream.schema(RAW_ORDER_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        if spread:
            batch = spread_input(batch, spread_partitions)
        append_new_records(batch, aliases, root, epoch, literal)
        if after_batch:
            after_batch(epoch)

    writer = reader.parquet(orders_source).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def append_new_records(raw: DataFrame, aliases: DataFrame, root: str, epoch: int, literal: bool = False) -> None:
    """Clean the rows of micro-batch ``epoch`` and store the records that no
    earlier micro-batch stored; a replay rewrites the same folder.

    Copies collapse before the shuffle, which is the only one of a first
    micro-batch: each task then writes its part of every month. Equal records
    have the same order month, so only those months of the stored table are read.
    """
    spark, target = raw.sparkSession, incremental_path(root)
    # Months since year 0; records without an order date share month -1.
    month = F.coalesce(F.year("order_date") * 12 + F.month("order_date"), F.lit(-1))
    records = deduplicate(clean_purchase_orders(raw, aliases, literal=literal)).withColumn("order_month", month)
    compared = bool(epoch) and path_exists(spark, target)
    if compared:
        records.persist()
    try:
        new = records
        if compared:
            months = [r.order_month for r in records.select("order_month").distinct().collect()]
            stored = _stored_batches(spark, root).where((F.col("epoch") < epoch) & F.col("order_month").isin(months))
            record = F.struct(*ORDER_COLUMNS)
            stored = stored.select(F.xxhash64(*ORDER_COLUMNS).alias("stored_hash"), record.alias("stored"))
            new = records.join(stored, (F.xxhash64(*ORDER_COLUMNS) == F.col("stored_hash")) & (record == F.col("stored")), "left_anti")
        processed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        silver = add_lineage(enrich_records(new, literal), f"microbatch-{epoch}", processed_at)
        silver.select(*SILVER_COLUMNS, "order_month").write.mode("overwrite").partitionBy("order_month").parquet(
            f"{target}/epoch={epoch}"
        )
    finally:
        if compared:
            records.unpersist()


def _stored_batches(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with their ``epoch`` and ``order_month``, also when no micro-batch had any record."""
    schema = build_silver(spark.createDataFrame([], RAW_ORDER_SCHEMA), spark.createDataFrame([], ALIAS_SCHEMA)).schema
    return spark.read.schema(schema.add("epoch", "long").add("order_month", "integer")).parquet(incremental_path(root))


def read_incremental_silver(spark: SparkSession, root: str) -> DataFrame:
    """The incremental Silver: every micro-batch's new records."""
    return _stored_batches(spark, root).select(*SILVER_COLUMNS)


def read_incremental_batch(spark: SparkSession, root: str, epoch: int) -> DataFrame:
    """The Silver records that micro-batch ``epoch`` was the first to bring."""
    return _stored_batches(spark, root).where(F.col("epoch") == epoch).select(*SILVER_COLUMNS)
