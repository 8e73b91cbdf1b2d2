"""Daily loads driven by a table of requests, and the check for files that have not arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.paths import dated_object_name, landing_uri, request_day
from landfall.plans.files import LOADED, load_objects
from landfall.plans.report import append_report
from landfall.sinks.targets import Target, as_target


def expected_objects(requests: DataFrame, mount: str | None = None, scheme: str = "gs") -> DataFrame:
    """Requests with ``day`` (``run_day``, else the date of ``requested_at``), ``object_name`` and ``uri``.

    ``uri`` is where the object is read: ``scheme://bucket/object_name``, or
    ``mount/bucket/object_name`` when buckets are mounted under ``mount``.
    """
    day = request_day("run_day", "requested_at")
    return (
        requests.withColumn("day", day)
        .withColumn("object_name", dated_object_name("folder", "day", "file_prefix", "file_suffix"))
        .withColumn("uri", landing_uri("bucket", "object_name", mount, scheme))
    )


def daily_backfill(
    spark: SparkSession,
    requests: DataFrame,
    target: "Target | str",
    mount: str | None = None,
    scheme: str = "gs",
    report_table: str | None = None,
    report_location: str | None = None,
) -> DataFrame:
    """Run the daily load once per request, each independently; return one report row per request.

    Every loadable day's file is appended, once per request naming it (a day requested twice loads
    twice); a missing, empty or bad file fails its own request only.  The report gives
    ``request_id``, ``run_day`` (the day used), ``object_name``, ``status``, ``row_count``,
    ``error``, ``detail`` and ``loaded_at``.
    """
    target = as_target(target)
    wanted = expected_objects(requests, mount, scheme)
    objects = wanted.groupBy("uri").agg(F.count(F.lit(1)).alias("copies"))
    outcome = load_objects(spark, objects, target)
    report = wanted.join(outcome, "uri", "left").select(
        "request_id",
        F.col("day").alias("run_day"),
        "object_name",
        F.coalesce("status", F.lit("failed")).alias("status"),
        F.coalesce("rows_per_load", F.lit(0)).cast("bigint").alias("row_count"),
        F.when(F.col("status") == LOADED, F.lit(None).cast("string"))
        .otherwise(F.coalesce("error", F.lit("no object name could be formed")))
        .alias("error"),
        "detail",
        "loaded_at",
    )
    append_report(report, report_table, report_location)
    return report


def missing_daily_files(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Requests whose expected object has no inventory row with the same ``bucket`` and ``name``.

    Names compare exactly (case, spaces and accents count).  An object that exists but is empty
    or unreadable is not listed: this finds uploads that are missing or misnamed.  The anti join
    shuffles only the two name columns of the inventory.
    """
    wanted = expected_objects(requests)
    present = inventory.select("bucket", F.col("name").alias("object_name"))
    return wanted.join(present, ["bucket", "object_name"], "left_anti").select(
        "request_id", F.col("day").alias("run_day"), "bucket", "object_name"
    )


def misfiled_daily_files(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """For each request whose expected object is missing, the objects that carry its day elsewhere.

    A candidate is an inventory object in the same bucket, under the request's folder, whose file
    name (the last part of its name) holds the request's day as ``yyyy-MM-dd``: a retry folder,
    a copy such as ``... (1).parquet``, another suffix or another case.  Requests with no
    candidate give no row.  A name with several days is a candidate for each.  Every object is listed
    under each folder above it, and the two sides meet on an equality of bucket, folder and day, so
    no request is ever paired with objects of other folders.
    """
    missing = missing_daily_files(requests, inventory).join(
        expected_objects(requests).select("request_id", "folder"), "request_id"
    )
    base = F.substring_index("name", "/", -1)
    stamps = F.array_distinct(F.regexp_extract_all(base, F.lit(r"(?=(\d{4}-\d{2}-\d{2}))"), F.lit(1)))
    days = inventory.select(
        "bucket", F.col("name").alias("found_name"), F.col("size_bytes").alias("found_size"), F.explode(stamps).alias("stamp")
    )
    dated = days.withColumn("run_day", F.try_to_date("stamp", "yyyy-MM-dd")).filter(F.col("run_day").isNotNull()).drop("stamp")
    depth = F.size(F.split("found_name", "/")) - 1
    above = lambda k: F.array_join(F.slice(F.split("found_name", "/"), F.lit(1), k), "/")
    folders = F.transform(F.sequence(F.lit(1), depth), above)
    candidates = dated.filter(depth > 0).withColumn("folder", F.explode(folders))
    return missing.join(candidates, ["bucket", "folder", "run_day"]).select(
        "request_id", "run_day", "bucket", F.col("object_name").alias("expected_name"), "found_name", "found_size"
    )
