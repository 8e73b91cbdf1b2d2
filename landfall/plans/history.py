"""What earlier loads took: how long they needed, and what an outage made them miss.

A past load took the version of its object that was current when it began, so a load that began before the object was
last written doesn't count for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.files import LOADED, load_objects
from landfall.plans.report import append_report
from landfall.session import keep
from landfall.sinks.targets import Target, as_target


def finished_loads(runs: DataFrame, notifications: DataFrame) -> DataFrame:
    """The loads in the log ``runs`` that came to their end, each with the object its notification names.

    A message that was delivered again counts once; runs with an unknown notification are left out.
    """
    notices = notifications.select("notice_id", "bucket", "name", "event_time").dropDuplicates(["notice_id"])
    return runs.where("finished_at IS NOT NULL").join(notices, "notice_id")


def _took(objects: DataFrame, loads: DataFrame) -> Column:
    return ((objects["bucket"] == loads["bucket"]) & (objects["name"] == loads["name"])
            & (loads["started_at"] >= objects["time_created"]))


def load_latency(objects: DataFrame, loads: DataFrame) -> DataFrame:
    """Time from the notification to the end of the first load that took each object's current version.

    ``objects`` has ``bucket``, ``name`` and ``time_created``, ``loads`` is what :func:`finished_loads` returns.
    Objects that no load took have no row.
    """
    first = F.min(F.struct("finished_at", "load_id", "notice_id", "event_time")).alias("first")
    taken = objects.join(loads, _took(objects, loads)).groupBy(objects["bucket"], objects["name"]).agg(first)
    wait = F.col("first.finished_at") - F.col("first.event_time")
    part = lambda unit: F.extract(F.lit(unit), wait)
    seconds = part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")
    return taken.select("bucket", "name", "first.notice_id", "first.event_time", F.col("first.finished_at").alias("loaded_at"),
                        seconds.cast("double").alias("latency_seconds"))


def catch_up_load(spark: SparkSession, objects: DataFrame, loads: DataFrame, target: Target | str, report_table: str,
                  report_location: str | None = None) -> DataFrame:
    """Load every object whose current version no earlier load took; return this run's report.

    ``objects`` has ``bucket``, ``name``, ``uri`` and ``time_created``; ``loads`` is what :func:`finished_loads`
    returns.  Each load is recorded in ``report_table`` with the version it took, and later catch-ups skip what is loaded
    there.  Objects that failed are reported and tried again next time.
    """
    target = as_target(target)
    due = objects.select("bucket", "name", "uri", "time_created")
    due = due.join(loads, _took(due, loads), "left_anti")
    if spark.catalog.tableExists(report_table):
        caught_up = spark.table(report_table).where(F.col("status") == LOADED)
        due = due.join(caught_up, ["bucket", "name", "time_created"], "left_anti")
    due = keep(due.dropDuplicates(["uri"]))
    outcome = load_objects(spark, due.select("uri", F.lit(1).alias("copies")), target)
    report = keep(due.join(outcome, "uri").select(
        "bucket", "name", "time_created", "uri", F.lit(target.name).alias("target"), "status",
        F.col("rows_per_load").alias("row_count"), "error", "detail", "loaded_at"))
    append_report(report, report_table, report_location)
    return report
