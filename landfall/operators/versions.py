"""Trace every version that an object ever had, from the store's notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_VERSION = ["bucket", "name", "generation"]


def version_history(notifications: DataFrame, runs: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per version: ``created_at``, ``deleted_at``, whether it has the ``same_content`` as the one before, and how many ``loads`` took it.

    A version is there once an ``OBJECT_FINALIZE`` message names it.  Its digest is that of its last manifest; without one, or without a
    version before, ``same_content`` is null.  A finished run took the version that stood when it began.
    """
    notices = notifications.dropDuplicates(["notice_id"])
    at = lambda kind: F.min(F.when(F.col("event_type") == kind, F.col("event_time")))
    versions = notices.groupBy(_VERSION).agg(at("OBJECT_FINALIZE").alias("created_at"), at("OBJECT_DELETE").alias("deleted_at")).where(
        "created_at IS NOT NULL")
    digests = manifests.groupBy(_VERSION).agg(F.max_by(F.struct("content_md5"), F.struct("sent_at", "manifest_id")).alias("last"))
    before = F.lag("last.content_md5").over(Window.partitionBy("bucket", "name").orderBy("generation"))
    known = versions.join(digests, _VERSION, "left").withColumn("same_content", F.col("last.content_md5") == before)

    finished = runs.where("finished_at IS NOT NULL").join(notices.select("notice_id", "bucket", "name"), "notice_id")
    stood = (F.col("created_at") <= F.col("started_at")) & (F.col("deleted_at").isNull() | (F.col("deleted_at") > F.col("started_at")))
    taken = finished.join(versions, ["bucket", "name"]).where(stood).groupBy("load_id", "bucket", "name").agg(F.max("generation").alias("generation"))
    loads = taken.groupBy(_VERSION).agg(F.count("*").alias("loads"))
    return known.join(loads, _VERSION, "left").select(
        *_VERSION, "created_at", "deleted_at", "same_content", F.coalesce("loads", F.lit(0)).alias("loads"))
