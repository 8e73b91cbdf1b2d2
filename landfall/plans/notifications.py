"""Notification-driven loads: every storage notification loads the object it names.

The deployed pattern this replaces ran one cluster job per notification.  Here a whole table (or
micro-batch) of notifications is one call: each notification is still its own load, with its
own report row, and a failed object never blocks the others, but all loads share one footer
pass and one write (see ``load_objects``).  A redelivered or repeated notification is loaded
again, as each event was before: nothing remembers earlier loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.paths import landing_uri, object_uri
from landfall.plans.files import LOADED, load_objects
from landfall.plans.report import append_report
from landfall.sinks.targets import Target, as_target


def notification_load(
    spark: SparkSession,
    notifications: DataFrame,
    target: "Target | str",
    mount: str | None = None,
    scheme: str = "gs",
    report_table: str | None = None,
    report_location: str | None = None,
) -> DataFrame:
    """Load, once per notification row, the object at its ``bucket`` and ``name``; return the report.

    Names are taken literally (spaces, brackets and accents are not patterns).  An object's URI
    is ``scheme://bucket/name``; it is read there, or at ``mount/bucket/name`` when the buckets
    are mounted as folders under ``mount``.  The report has one row per notification:
    ``notice_id``, ``bucket``, ``name``, ``uri``, ``target``, ``status``, ``row_count`` (rows that
    load appended), ``error``, ``detail`` and ``loaded_at``.  With ``report_table`` it is also appended there,
    where later runs keep it.

    Notifications are grouped by URI with a map-side partial count before the shuffle, so an
    object named by a third of all notifications is still one small group; the report joins the
    notifications back to one outcome row per object.
    """
    target = as_target(target)
    with_uri = notifications.withColumn("uri", object_uri("bucket", "name", scheme)).withColumn(
        "__path", landing_uri("bucket", "name", mount, scheme)
    )
    objects = with_uri.groupBy(F.col("__path").alias("uri")).agg(F.count(F.lit(1)).alias("copies"))
    outcome = load_objects(spark, objects, target).withColumnRenamed("uri", "__path")
    report = with_uri.join(outcome, "__path", "left").select(
        "notice_id",
        "bucket",
        "name",
        "uri",
        F.lit(target.name).alias("target"),
        F.coalesce("status", F.lit("failed")).alias("status"),
        F.coalesce("rows_per_load", F.lit(0)).cast("bigint").alias("row_count"),
        F.when(F.col("status") == LOADED, F.lit(None).cast("string"))
        .otherwise(F.coalesce("error", F.lit("object was not loaded")))
        .alias("error"),
        "detail",
        "loaded_at",
    )
    append_report(report, report_table, report_location)
    return report


def load_reconciliation(report: DataFrame) -> DataFrame:
    """Per notified (``bucket``, ``name``): notifications, successful loads, rows per load, rows appended.

    ``rows_per_load`` is NULL for an object that never loaded; ``rows_appended`` is then 0.  The
    sum of ``rows_appended`` is the number of rows the notification load added to its target.
    """
    loaded = F.col("status") == LOADED
    return report.groupBy("bucket", "name").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.count(F.when(loaded, True)).alias("loads_ok"),
        F.max(F.when(loaded, F.col("row_count"))).alias("rows_per_load"),
        F.coalesce(F.sum(F.when(loaded, F.col("row_count"))), F.lit(0)).cast("bigint").alias("rows_appended"),
    )


def repeat_notified_objects(notifications: DataFrame) -> DataFrame:
    """Objects named by two or more notification rows, with the rows and distinct notices naming them.

    Counted in two aggregation steps, first per (object, notice) and then per object, so that
    both steps combine partial counts map-side and a hot object never lands whole on one task.
    """
    per_notice = notifications.groupBy("bucket", "name", "notice_id").agg(F.count(F.lit(1)).alias("n"))
    per_object = per_notice.groupBy("bucket", "name").agg(
        F.sum("n").cast("bigint").alias("notifications"),
        F.count("notice_id").alias("distinct_notices"),
    )
    return per_object.filter(F.col("notifications") >= 2)
