"""The notification load, fed by a stream of notifications instead of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.plans.notifications import notification_load
from landfall.sinks.targets import Target
from landfall.streaming.once import load_once, stream_target


def notification_stream_load(
    spark: SparkSession,
    notifications: DataFrame,
    target: "Target | str",
    checkpoint: str,
    report_table: str,
    report_location: str | None = None,
    mount: str | None = None,
    scheme: str = "gs",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start loading the object of every notification arriving on the stream ``notifications``.

    ``notifications`` is any streaming DataFrame with ``notice_id``, ``bucket`` and ``name`` (a
    message queue, or notification files landing in a folder).  Each micro-batch runs
    ``notification_load``: one load per notification row, failures reported and never blocking
    the others.  The micro-batch is persisted while it is used, so the source is read once.  Progress is recorded in
    ``checkpoint``, so a restart never takes a committed micro-batch again, and a replayed one adds no row twice to a shared target, or
    to an external table with a batch column (see ``landfall.streaming.once``).
    """
    target = stream_target(spark, target)
    target.prepare(spark)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        notices = batch.persist()

        def load(into: Target) -> DataFrame:
            return notification_load(batch.sparkSession, notices, into, mount, scheme).select(
                F.lit(checkpoint).alias("stream"), F.lit(batch_id).cast("bigint").alias("batch_id"), "*"
            )

        try:
            load_once(spark, checkpoint, batch_id, target, report_table, report_location, load)
        finally:
            notices.unpersist()

    writer = notifications.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
