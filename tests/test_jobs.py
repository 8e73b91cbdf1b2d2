"""Ready-made table jobs agree with the SQL that states their results."""

import math

import duckdb
import pytest

from landfall import jobs

TABLES = ["landed_objects", "trip_records", "bucket_notifications", "daily_requests", "load_runs", "upload_manifests"]

CASES = [
    (jobs.notification_uris, jobs.NOTIFICATION_URIS_SQL),
    (jobs.daily_file_names, jobs.DAILY_FILE_NAMES_SQL),
    (jobs.repeat_notified, jobs.REPEAT_NOTIFIED_SQL),
    (jobs.missing_daily_uploads, jobs.MISSING_DAILY_UPLOADS_SQL),
    (jobs.misfiled_daily_uploads, jobs.MISFILED_DAILY_UPLOADS_SQL),
    (jobs.object_versions, jobs.OBJECT_VERSIONS_SQL),
    (jobs.trip_projection, jobs.TRIP_PROJECTION_SQL),
    (jobs.trip_preview, jobs.TRIP_PREVIEW_SQL),
    (jobs.trip_row_counts, jobs.TRIP_ROW_COUNTS_SQL),
    (jobs.trip_projection_schema, jobs.TRIP_PROJECTION_SCHEMA_SQL),
]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, duck, job, sql):
    df = job(spark, tables_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    result = duck.sql(sql)
    want = sorted((tuple(_norm(v) for v in r) for r in result.fetchall()), key=_key)
    assert df.columns == result.columns
    assert got == want
