"""User sessions kept current as events arrive, in any order.

Time is cut into slots as long as the gap that ends a session, so events of
a user in one slot always belong together. Each micro-batch reduces its new
events to the first and last time and the number of events per user and
slot; these add up over micro-batches, and sessions are made of slots, not
of events. A late event so extends a session, joins two, or forms its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from procura.operators.cleaning import without_records
from procura.schemas import EVENT_SCHEMA
from procura.sources.layers import path_exists

SESSION_GAP = dt.timedelta(minutes=30)
_SLOTS = "user_id bigint, slot bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, events bigint, epoch bigint"


def _events_path(root: str) -> str:
    return f"{root.rstrip('/')}/session_events"


def _slots_path(root: str) -> str:
    return f"{root.rstrip('/')}/_stream_state/session_slots"


def _slot(ts: str, gap: dt.timedelta) -> Column:
    """Whole gaps since the year 1, free of time zones."""
    return F.expr(f"({ts} - timestamp_ntz'0001-01-01') div interval '{int(gap.total_seconds())}' second")


def event_slots(events: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """First and last time and number of events per user and slot."""
    return events.groupBy("user_id", _slot("ts", gap).alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events")
    )


def sessions(slots: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """One row per session from slots, which separate batches may have in common.

    A user has at most one row per slot in the window, however many events.
    """
    total = slots.groupBy("user_id", "slot").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("events").alias("events"))
    in_time = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first_ts") - F.lag("last_ts").over(in_time) >= F.lit(gap), F.lit(True))
    numbered = total.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"), F.sum("events").alias("events")
    ).drop("session")


def _stored_events(spark: SparkSession, root: str) -> DataFrame:
    stored = T.StructType([*EVENT_SCHEMA.fields]).add("late", "boolean").add("epoch", "long").add("day", "date")
    return spark.read.schema(stored).parquet(_events_path(root))


def append_events(batch: DataFrame, root: str, epoch: int, gap: dt.timedelta = SESSION_GAP, lateness: dt.timedelta | None = None) -> None:
    """Store the events that micro-batch ``epoch`` is the first to bring, and
    their slots; a replay rewrites the same folders.

    Rows equal in every column are one event, and equal events fall on the
    same day, so only the days of the batch are compared with what is stored.
    """
    spark, columns = batch.sparkSession, EVENT_SCHEMA.names
    events = batch.where("user_id is not null and ts is not null").select(*columns).distinct().withColumn("day", F.to_date("ts")).persist()
    try:
        new, late = events, F.lit(False)
        if epoch and path_exists(spark, _events_path(root)):
            days = [r.day for r in events.select("day").distinct().collect()]
            new = without_records(events, _stored_events(spark, root).where((F.col("epoch") < epoch) & F.col("day").isin(days)), columns)
        if lateness is not None and epoch and path_exists(spark, _slots_path(root)):
            latest = read_slots(spark, root).where(F.col("epoch") < epoch).agg(F.max("last_ts")).first()[0]
            late = F.col("ts") < F.lit(str(latest - lateness)).cast("timestamp_ntz") if latest else late
        new.withColumn("late", late).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{_events_path(root)}/epoch={epoch}")
    finally:
        events.unpersist()
    in_time = _stored_events(spark, root).where((F.col("epoch") == epoch) & ~F.col("late"))
    event_slots(in_time, gap).write.mode("overwrite").parquet(f"{_slots_path(root)}/epoch={epoch}")


def start_user_sessions(
    spark: SparkSession,
    events_source: str,
    root: str,
    checkpoint: str,
    gap: dt.timedelta = SESSION_GAP,
    lateness: dt.timedelta | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream events from ``events_source`` into the sessions under ``root``.

    An event ``gap`` (whole seconds) or more after the user's previous one
    starts a new session; keep the gap of a ``root`` that has events. Events
    without a user or a time are left out. By default no event is too late,
    and neither the order of arrival nor the split into micro-batches changes
    the result. With ``lateness``, events that much older than the latest
    time of earlier micro-batches are set aside (:func:`late_events`).
    Progress is kept in ``checkpoint``.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.parquet(events_source).writeStream.foreachBatch(
        lambda batch, epoch: append_events(batch, root, epoch, gap, lateness)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_slots(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_SLOTS).parquet(_slots_path(root))


def read_user_sessions(spark: SparkSession, root: str, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """The sessions of all events so far: user_id, session_start, session_end and events."""
    return sessions(read_slots(spark, root), gap)


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """The events set aside for coming too late."""
    return _stored_events(spark, root).where("late").select(*EVENT_SCHEMA.names)
