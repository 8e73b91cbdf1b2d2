"""Ready-made jobs over a folder of tables, one Parquet file per table (``<folder>/<table>.parquet``).

Each job takes a session and the folder and returns a DataFrame.  Beside each is the same result
written as SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.paths import dated_file_name, object_uri, request_day
from landfall.operators.inspection import describe_schema, preview, row_counts
from landfall.operators.projection import project_columns
from landfall.operators.versions import version_history
from landfall.plans.daily import misfiled_daily_files, missing_daily_files
from landfall.plans.notifications import repeat_notified_objects
from landfall.schema import TRIP_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def notification_uris(spark: SparkSession, folder: str) -> DataFrame:
    """Each notification's object URI, ``gs://bucket/name``, redeliveries included."""
    notes = read_table(spark, folder, "bucket_notifications")
    return notes.select("notice_id", object_uri("bucket", "name", "gs").alias("uri"))


NOTIFICATION_URIS_SQL = """
SELECT notice_id, 'gs://' || bucket || '/' || name AS uri
FROM bucket_notifications
"""


def daily_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily request's day and file name, ``prefix + yyyy-MM-dd + suffix``."""
    requests = read_table(spark, folder, "daily_requests")
    day = request_day("run_day", "requested_at")
    return requests.select(
        "request_id",
        day.alias("day"),
        dated_file_name(day, "file_prefix", "file_suffix").alias("file_name"),
    )


DAILY_FILE_NAMES_SQL = """
SELECT request_id,
       coalesce(run_day, CAST(requested_at AS DATE)) AS day,
       file_prefix || strftime(coalesce(run_day, CAST(requested_at AS DATE)), '%Y-%m-%d') || file_suffix AS file_name
FROM daily_requests
"""


def repeat_notified(spark: SparkSession, folder: str) -> DataFrame:
    """Objects named by more than one notification row."""
    return repeat_notified_objects(read_table(spark, folder, "bucket_notifications"))


REPEAT_NOTIFIED_SQL = """
SELECT bucket, name, count(*) AS notifications, count(DISTINCT notice_id) AS distinct_notices
FROM bucket_notifications
GROUP BY bucket, name
HAVING count(*) >= 2
"""


def missing_daily_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Daily requests whose expected object is not in the landed-object inventory."""
    return missing_daily_files(read_table(spark, folder, "daily_requests"), read_table(spark, folder, "landed_objects"))


MISSING_DAILY_UPLOADS_SQL = """
WITH wanted AS (
  SELECT request_id, bucket,
         coalesce(run_day, CAST(requested_at AS DATE)) AS run_day,
         folder || '/' || file_prefix || strftime(coalesce(run_day, CAST(requested_at AS DATE)), '%Y-%m-%d') || file_suffix AS object_name
  FROM daily_requests
)
SELECT w.request_id, w.run_day, w.bucket, w.object_name
FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM landed_objects o WHERE o.bucket = w.bucket AND o.name = w.object_name)
"""


def misfiled_daily_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """For daily requests whose file is missing, the landed objects that carry the same day elsewhere."""
    return misfiled_daily_files(read_table(spark, folder, "daily_requests"), read_table(spark, folder, "landed_objects"))


MISFILED_DAILY_UPLOADS_SQL = r"""
WITH wanted AS (
  SELECT request_id, bucket, folder,
         coalesce(run_day, CAST(requested_at AS DATE)) AS run_day,
         folder || '/' || file_prefix || strftime(coalesce(run_day, CAST(requested_at AS DATE)), '%Y-%m-%d') || file_suffix AS object_name
  FROM daily_requests
),
missing AS (
  SELECT * FROM wanted w
  WHERE NOT EXISTS (SELECT 1 FROM landed_objects o WHERE o.bucket = w.bucket AND o.name = w.object_name)
),
candidates AS (
  SELECT bucket, name, size_bytes,
         TRY_CAST(nullif(regexp_extract(regexp_extract(name, '[^/]*$'), '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS day
  FROM landed_objects
)
SELECT m.request_id, m.run_day, m.bucket, m.object_name AS expected_name, c.name AS found_name, c.size_bytes AS found_size
FROM missing m JOIN candidates c
  ON c.bucket = m.bucket AND c.day = m.run_day AND starts_with(c.name, m.folder || '/')
"""


def trip_projection(spark: SparkSession, folder: str) -> DataFrame:
    """``trip_records`` cut to the six trip columns, in order."""
    return project_columns(read_table(spark, folder, "trip_records"), TRIP_COLUMNS)


TRIP_PROJECTION_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, tip_amount
FROM trip_records
"""


def trip_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five projected trips, ordered by the six columns ascending, NULLs first."""
    return preview(trip_projection(spark, folder), 5, order_by=TRIP_COLUMNS)


TRIP_PREVIEW_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, tip_amount
FROM trip_records
ORDER BY VendorID NULLS FIRST, tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST,
         passenger_count NULLS FIRST, trip_distance NULLS FIRST, tip_amount NULLS FIRST
LIMIT 5
"""


def trip_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``trip_records`` before and after the six-column projection."""
    trips = read_table(spark, folder, "trip_records")
    return row_counts(trips, project_columns(trips, TRIP_COLUMNS))


TRIP_ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM trip_records) AS rows_in,
       (SELECT count(*) FROM (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
                                     passenger_count, trip_distance, tip_amount FROM trip_records)) AS rows_projected
"""


def trip_projection_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The schema of the six-column projection, as rows."""
    return describe_schema(trip_projection(spark, folder))


TRIP_PROJECTION_SCHEMA_SQL = """
SELECT * FROM (VALUES
  (1, 'VendorID', 'bigint', true),
  (2, 'tpep_pickup_datetime', 'timestamp_ntz', true),
  (3, 'tpep_dropoff_datetime', 'timestamp_ntz', true),
  (4, 'passenger_count', 'double', true),
  (5, 'trip_distance', 'double', true),
  (6, 'tip_amount', 'double', true)
) AS t(position, column_name, data_type, nullable)
"""



def object_versions(spark: SparkSession, folder: str) -> DataFrame:
    """How long each version of an object stood, whether its content was new, and how many loads took it."""
    tables = ("bucket_notifications", "load_runs", "upload_manifests")
    return version_history(*(read_table(spark, folder, name) for name in tables))


OBJECT_VERSIONS_SQL = """
WITH notices AS (SELECT DISTINCT notice_id, bucket, name, generation, event_type, event_time FROM bucket_notifications),
versions AS (
  SELECT bucket, name, generation,
         min(event_time) FILTER (event_type = 'OBJECT_FINALIZE') AS created_at,
         min(event_time) FILTER (event_type = 'OBJECT_DELETE') AS deleted_at
  FROM notices GROUP BY ALL HAVING created_at IS NOT NULL),
digests AS (
  SELECT bucket, name, generation, content_md5 FROM upload_manifests
  QUALIFY row_number() OVER (PARTITION BY bucket, name, generation ORDER BY sent_at DESC, manifest_id DESC) = 1),
taken AS (
  SELECT r.load_id, v.bucket, v.name, max(v.generation) AS generation
  FROM load_runs r JOIN (SELECT DISTINCT notice_id, bucket, name FROM notices) n USING (notice_id) JOIN versions v USING (bucket, name)
  WHERE r.finished_at IS NOT NULL AND v.created_at <= r.started_at AND (v.deleted_at IS NULL OR v.deleted_at > r.started_at)
  GROUP BY ALL)
SELECT v.bucket, v.name, v.generation, created_at, deleted_at,
       content_md5 = lag(content_md5) OVER (PARTITION BY v.bucket, v.name ORDER BY v.generation) AS same_content,
       (SELECT count(*) FROM taken t WHERE (t.bucket, t.name, t.generation) = (v.bucket, v.name, v.generation)) AS loads
FROM versions v LEFT JOIN digests USING (bucket, name, generation)
"""
