"""Path builders, literal paths and the lossless-widening rules."""

import datetime

import pytest

from landfall.functions.paths import dated_file_name, literal_path, object_uri, request_day
from landfall.schema import accepted_sources, widens_losslessly


def test_object_uri_joins_exactly_and_keeps_nulls(spark):
    df = spark.createDataFrame(
        [("b", "a b/[1] é.parquet"), (None, "x"), ("b", None)], "bucket string, name string"
    )
    got = [r[0] for r in df.select(object_uri("bucket", "name", "gs")).collect()]
    assert got == ["gs://b/a b/[1] é.parquet", None, None]


def test_dated_file_name_defaults_to_request_date(spark):
    rows = [
        (datetime.date(2024, 3, 2), datetime.datetime(2024, 3, 3, 6, 0), "Yellow_", ".parquet "),
        (None, datetime.datetime(2024, 2, 29, 23, 59, 59), "yellow_tripdata_", ".parquet"),
        (None, datetime.datetime(2024, 2, 29, 1, 0), None, ".parquet"),
    ]
    df = spark.createDataFrame(rows, "run_day date, requested_at timestamp_ntz, p string, s string")
    day = request_day("run_day", "requested_at")
    got = df.select(day.alias("d"), dated_file_name(day, "p", "s").alias("f")).collect()
    assert [tuple(r) for r in got] == [
        (datetime.date(2024, 3, 2), "Yellow_2024-03-02.parquet "),
        (datetime.date(2024, 2, 29), "yellow_tripdata_2024-02-29.parquet"),
        (datetime.date(2024, 2, 29), None),
    ]


def test_literal_path_escapes_glob_characters():
    assert literal_path("/l/b/a[1] {x}*?.parquet") == r"/l/b/a\[1\] \{x\}\*\?.parquet"
    assert literal_path("/l/b/plain (1).parquet") == "/l/b/plain (1).parquet"


@pytest.mark.parametrize(
    "source,target,ok",
    [
        ("int", "bigint", True),
        ("bigint", "bigint", True),
        ("double", "bigint", False),
        ("bigint", "double", False),
        ("int", "double", True),
        ("float", "double", True),
        ("string", "double", False),
        ("date", "timestamp_ntz", True),
        ("timestamp", "timestamp_ntz", False),
        ("decimal(10,2)", "decimal(12,2)", True),
        ("decimal(10,2)", "decimal(10,3)", False),
    ],
)
def test_widening(source, target, ok):
    assert widens_losslessly(source, target) is ok


def test_accepted_sources_match_widening():
    for target in ["bigint", "double", "timestamp_ntz"]:
        for source in accepted_sources(target):
            assert widens_losslessly(source, target)


def test_mounted_uris_never_leave_the_root(spark):
    from landfall.functions.paths import landing_uri

    rows = [("b", "d/x.parquet"), ("b", "../x.parquet"), ("b", "d/../../x"), ("b", "/etc/x"), ("a/b", "x"), ("..", "x"),
            ("b", "d/..x/y..z.parquet")]
    df = spark.createDataFrame(rows, "bucket string, name string")
    got = [r[0] for r in df.select(landing_uri("bucket", "name", "/mnt/landing")).collect()]
    assert got == ["/mnt/landing/b/d/x.parquet", None, None, None, None, None, "/mnt/landing/b/d/..x/y..z.parquet"]
