"""One-file loads, batched independent loads, notification and daily loads."""

import datetime
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landfall import (
    TRIP_COLUMNS,
    ConnectorTarget,
    TableTarget,
    daily_backfill,
    load_objects,
    load_reconciliation,
    missing_daily_files,
    notification_load,
    repeat_notified_objects,
)
from tests.fixtures import SIX, build_odd_landing, corrupt_pages, trip_rows, write_trips


def target(scratch, table_name):
    return TableTarget(table_name, location=os.path.join(scratch, "target"))


def test_load_objects_counts_copies_and_isolates_failures(spark, scratch, table_name):
    spec = build_odd_landing(f"{scratch}/landing")
    rows = [(f"{scratch}/landing/{name}", 3 if i == 0 else 1) for i, name in enumerate(spec)]
    rows.append((f"{scratch}/landing/bkt/absent.parquet", 2))
    objects = spark.createDataFrame(rows, "uri string, copies int")
    outcome = {r["uri"][len(scratch) + 9:]: r for r in load_objects(spark, objects, target(scratch, table_name)).collect()}
    expected_rows = 0
    for i, (name, want) in enumerate(spec.items()):
        got = outcome[name]
        assert got["status"] == ("loaded" if want["loadable"] else "failed"), name
        assert (got["error"] is None) == want["loadable"]
        if want["loadable"]:
            assert got["rows_per_load"] == want["rows"]
            expected_rows += want["rows"] * (3 if i == 0 else 1)
    assert outcome["bkt/absent.parquet"]["error"] == "object not found"
    assert spark.table(table_name).count() == expected_rows


def test_damaged_pages_fail_only_their_object(spark, scratch, table_name):
    for i in range(4):
        write_trips(f"{scratch}/landing/b/f{i}.parquet", trip_rows(2000, 1000 * i))
    corrupt_pages(f"{scratch}/landing/b/f2.parquet")
    objects = spark.createDataFrame([(f"{scratch}/landing/b/f{i}.parquet", 1) for i in range(4)], "uri string, copies int")
    outcome = {r["uri"].rsplit("/", 1)[1]: r for r in load_objects(spark, objects, target(scratch, table_name)).collect()}
    assert outcome["f2.parquet"]["status"] == "failed" and outcome["f2.parquet"]["error"] == "load failed"
    assert all(outcome[f"f{i}.parquet"]["status"] == "loaded" for i in (0, 1, 3))
    assert spark.table(table_name).count() == 6000


def test_declared_load_fills_missing_columns_with_null(spark, scratch, table_name):
    spec = build_odd_landing(f"{scratch}/landing")
    objects = spark.createDataFrame([(f"{scratch}/landing/{n}", 1) for n in spec], "uri string, copies int")
    load_objects(spark, objects, target(scratch, table_name), declared=True)
    got = spark.table(table_name)
    assert got.count() == sum(s["rows"] for s in spec.values() if s["declared"])
    lower = f"{scratch}/landing/bkt/depot-1/yellow_tripdata_2024-01-18.parquet"
    assert got.filter(F.col("VendorID").isNull()).count() >= spec[lower[len(scratch) + 9:]]["rows"]


def _notifications(spark):
    # Made-up notifications: one object named three times (a redelivery among them) and a temporary
    # object that no longer exists.
    rows = [
        (1, "bkt", "depot-1/yellow_tripdata_2024-01-15.parquet", "OBJECT_FINALIZE"),
        (1, "bkt", "depot-1/yellow_tripdata_2024-01-15.parquet", "OBJECT_FINALIZE"),
        (2, "bkt", "depot-1/yellow_tripdata_2024-01-15.parquet", "OBJECT_METADATA_UPDATE"),
        (3, "bkt", "depot-1/yellow_tripdata_2024-01-21[1].parquet", "OBJECT_FINALIZE"),
        (4, "bkt", "depot-1/yellow_tripdata_2024-01-17.parquet", "OBJECT_FINALIZE"),
        (5, "tmp", "depot-1/yellow_tripdata_2024-01-15.parquet.tmp", "OBJECT_DELETE"),
        (6, "bkt", "depot-1/révision été/yellow_tripdata_2024-01-22.parquet", "OBJECT_FINALIZE"),
    ]
    return spark.createDataFrame(rows, "notice_id bigint, bucket string, name string, event_type string")


def test_notification_load_reports_every_notification(spark, scratch, table_name):
    build_odd_landing(f"{scratch}/landing")
    report = notification_load(spark, _notifications(spark), target(scratch, table_name), mount=f"{scratch}/landing")
    rows = report.collect()
    assert len(rows) == 7
    assert sum(r["row_count"] for r in rows) == spark.table(table_name).count() == 3 * 20 + 3 + 2
    by_id = {}
    for r in rows:
        by_id.setdefault(r["notice_id"], []).append(r)
    assert by_id[3][0]["uri"] == "gs://bkt/depot-1/yellow_tripdata_2024-01-21[1].parquet"
    assert by_id[4][0]["status"] == "failed" and "VendorID double -> bigint" in by_id[4][0]["error"]
    assert by_id[5][0]["error"] == "object not found"
    recon = {r["name"]: r for r in load_reconciliation(report).collect()}
    first = recon["depot-1/yellow_tripdata_2024-01-15.parquet"]
    assert (first["notifications"], first["loads_ok"], first["rows_per_load"], first["rows_appended"]) == (3, 3, 20, 60)
    bad = recon["depot-1/yellow_tripdata_2024-01-17.parquet"]
    assert (bad["loads_ok"], bad["rows_per_load"], bad["rows_appended"]) == (0, None, 0)
    repeats = {r["name"]: tuple(r)[2:] for r in repeat_notified_objects(_notifications(spark)).collect()}
    assert repeats == {"depot-1/yellow_tripdata_2024-01-15.parquet": (3, 2)}


def test_notification_load_through_a_connector(spark, scratch):
    build_odd_landing(f"{scratch}/landing")
    orc = ConnectorTarget("orc", {"path": f"{scratch}/external", "stagingLocation": f"{scratch}/staging"})
    notification_load(spark, _notifications(spark), orc, mount=f"{scratch}/landing")
    assert spark.read.orc(f"{scratch}/external").count() == 65


def _requests(spark):
    rows = [
        (1, datetime.datetime(2024, 1, 16, 6), "bkt", "depot-1", "yellow_tripdata_", ".parquet", datetime.date(2024, 1, 15)),
        (2, datetime.datetime(2024, 1, 16, 7), "bkt", "depot-1", "yellow_tripdata_", ".parquet", datetime.date(2024, 1, 15)),
        (3, datetime.datetime(2024, 1, 16, 8), "bkt", "depot-1", "yellow_tripdata_", ".parquet", None),
        (4, datetime.datetime(2024, 1, 25, 6), "bkt", "depot-1", "Yellow_tripdata_", ".parquet", datetime.date(2024, 1, 20)),
        (5, datetime.datetime(2024, 1, 25, 6), "bkt", "depot-1", "yellow_tripdata_", ".parquet ", datetime.date(2024, 1, 23)),
        (6, datetime.datetime(2024, 1, 25, 6), "bkt", "depot-1", "yellow_tripdata_", ".parquet", datetime.date(2024, 1, 24)),
    ]
    schema = "request_id bigint, requested_at timestamp_ntz, bucket string, folder string, file_prefix string, file_suffix string, run_day date"
    return spark.createDataFrame(rows, schema)


def test_daily_backfill_loads_each_request(spark, scratch, table_name):
    build_odd_landing(f"{scratch}/landing")
    report = {r["request_id"]: r for r in daily_backfill(spark, _requests(spark), target(scratch, table_name), mount=f"{scratch}/landing").collect()}
    assert [report[i]["status"] for i in range(1, 7)] == ["loaded", "loaded", "loaded", "failed", "failed", "failed"]
    assert report[3]["run_day"] == datetime.date(2024, 1, 16)
    assert report[3]["object_name"] == "depot-1/yellow_tripdata_2024-01-16.parquet"
    assert report[6]["error"] == "zero-byte object"
    assert spark.table(table_name).count() == 20 + 20 + 12


def test_missing_daily_files(spark):
    inventory = spark.createDataFrame(
        [("bkt", "depot-1/yellow_tripdata_2024-01-15.parquet"), ("bkt", "depot-1/yellow_tripdata_2024-01-24.parquet")],
        "bucket string, name string",
    )
    got = sorted(r["request_id"] for r in missing_daily_files(_requests(spark), inventory).collect())
    assert got == [3, 4, 5]


def test_much_repeated_object_is_spread_before_copying(spark, scratch, table_name):
    from landfall.sources.landed import COPIES_PER_TASK

    path = write_trips(f"{scratch}/landing/b/hot.parquet", trip_rows(50))
    cold = write_trips(f"{scratch}/landing/b/cold.parquet", trip_rows(5, 100))
    objects = spark.createDataFrame([(path, COPIES_PER_TASK * 4), (cold, 2)], "uri string, copies int")
    outcome = {r["uri"]: r for r in load_objects(spark, objects, target(scratch, table_name)).collect()}
    assert outcome[path]["rows_per_load"] == 50
    got = spark.table(table_name)
    assert got.count() == 50 * COPIES_PER_TASK * 4 + 10
    assert got.groupBy(*TRIP_COLUMNS).count().filter("count = 128").count() == 50
    assert len(set(r[0] for r in spark.read.parquet(f"{scratch}/target").select(F.input_file_name()).collect())) > 1


def test_loads_are_split_into_jobs_of_bounded_size(spark, scratch, table_name, monkeypatch):
    import landfall.plans.files as files

    monkeypatch.setattr(files, "FILES_PER_JOB", 2)
    paths = [write_trips(f"{scratch}/landing/b/f{i}.parquet", trip_rows(3, 10 * i)) for i in range(5)]
    objects = spark.createDataFrame([(p, 1) for p in paths], "uri string, copies int")
    outcome = load_objects(spark, objects, target(scratch, table_name)).collect()
    assert all(r["status"] == "loaded" for r in outcome)
    assert spark.table(table_name).count() == 15


def test_every_accepted_widening_loads_exactly(spark, scratch, table_name):
    rows = trip_rows(12)
    narrow = {
        "VendorID": pa.int16(),
        "passenger_count": pa.float32(),
        "trip_distance": pa.int32(),
        "tpep_dropoff_datetime": pa.date32(),
    }
    converted = [
        {**r, "trip_distance": int(r["trip_distance"]), "tpep_dropoff_datetime": r["tpep_dropoff_datetime"].date()} for r in rows
    ]
    path = write_trips(f"{scratch}/landing/b/narrow.parquet", converted, types=narrow)
    plain = write_trips(f"{scratch}/landing/b/plain.parquet", rows)
    objects = spark.createDataFrame([(path, 1), (plain, 1)], "uri string, copies int")
    outcome = {r["uri"]: r["status"] for r in load_objects(spark, objects, target(scratch, table_name)).collect()}
    assert outcome == {path: "loaded", plain: "loaded"}
    got = spark.table(table_name)
    assert got.count() == 24
    midnight = got.filter(F.col("tpep_dropoff_datetime") == F.lit(rows[0]["tpep_dropoff_datetime"].date()).cast("timestamp_ntz"))
    assert midnight.count() >= 1


@pytest.mark.parametrize("files", [1, 12])
def test_a_failing_target_stops_the_load_instead_of_failing_every_file(spark, scratch, table_name, files):
    paths = [write_trips(f"{scratch}/landing/b/f{i}.parquet", trip_rows(2, 10 * i)) for i in range(files)]
    objects = spark.createDataFrame([(p, 1) for p in paths], "uri string, copies int")
    broken = ConnectorTarget("no.such.connector.format", {"path": f"{scratch}/external"})
    with pytest.raises(Exception, match="no.such.connector.format"):
        load_objects(spark, objects, broken)
    assert not os.path.exists(f"{scratch}/external")


def test_many_damaged_files_never_stop_the_good_ones(spark, scratch, table_name):
    bad = [write_trips(f"{scratch}/landing/b/a{i}.parquet", trip_rows(50, 10 * i)) for i in range(9)]
    for path in bad:
        corrupt_pages(path)
    good = [write_trips(f"{scratch}/landing/b/z{i}.parquet", trip_rows(4, 10 * i)) for i in range(3)]
    objects = spark.createDataFrame([(p, 1) for p in bad + good], "uri string, copies int")
    outcome = {r["uri"]: r["status"] for r in load_objects(spark, objects, target(scratch, table_name)).collect()}
    assert outcome == {p: "failed" for p in bad} | {p: "loaded" for p in good}
    assert spark.table(table_name).count() == 12


def test_hidden_names_load_when_they_are_asked_for(spark, scratch, table_name):
    path = write_trips(f"{scratch}/landing/b/_late.parquet", trip_rows(7))
    plain = write_trips(f"{scratch}/landing/b/plain.parquet", trip_rows(7))
    report = load_objects(spark, spark.createDataFrame([(path, 2), (plain, 1)], "uri string, copies int"), target(scratch, table_name))
    assert {(r["uri"], r["rows_per_load"]) for r in report.collect()} == {(path, 7), (plain, 7)}
    assert spark.table(table_name).count() == 21
    assert spark.table(table_name).distinct().count() == spark.read.parquet(plain).select(SIX).distinct().count()


def test_damaged_objects_with_hidden_names_are_reported_as_failed(spark, scratch, table_name):
    names = ["_damaged.parquet", ".damaged.parquet", "_sound.parquet", "plain.parquet"]
    paths = [write_trips(f"{scratch}/landing/b/{name}", trip_rows(2000)) for name in names]
    for path in paths[:2]:
        corrupt_pages(path)
    report = load_objects(spark, spark.createDataFrame([(p, 1) for p in paths], "uri string, copies int"), target(scratch, table_name))
    outcome = {r["uri"]: (r["status"], r["rows_per_load"], r["error"]) for r in report.collect()}
    assert outcome == dict.fromkeys(paths[:2], ("failed", 0, "load failed")) | dict.fromkeys(paths[2:], ("loaded", 2000, None))
    assert spark.table(table_name).count() == 4000


def test_many_files_with_many_copies_keep_their_tasks(spark, scratch):
    from landfall.schema import TRIP_SCHEMA
    from landfall.session import exact_names
    from landfall.sources.landed import Part, read_parts

    paths = [write_trips(f"{scratch}/landing/b/f{i}.parquet", trip_rows(2, i)) for i in range(20)]
    stored = tuple(f.dataType.simpleString() for f in TRIP_SCHEMA.fields)
    assert read_parts(exact_names(spark), [Part(p, 40, stored, 2) for p in paths], TRIP_SCHEMA).rdd.getNumPartitions() >= 20


def test_only_large_files_are_indexed_on_the_driver(spark, scratch, monkeypatch):
    import landfall.sources.landed as landed
    from landfall.schema import TRIP_SCHEMA
    from landfall.session import exact_names

    monkeypatch.setattr(landed, "WHOLE_ROWS", 5)
    stored = tuple(f.dataType.simpleString() for f in TRIP_SCHEMA.fields)
    parts = [landed.Part(write_trips(f"{scratch}/landing/b/f{n}.parquet", trip_rows(n, n)), 1, stored, n) for n in (4, 5, 6)]
    rows = landed.read_parts(exact_names(spark), parts, TRIP_SCHEMA)
    assert [f.rsplit("/", 1)[1] for f in rows.inputFiles()] == ["f6.parquet"]
    assert rows.count() == 15


def test_misfiled_files_are_found_under_every_day_in_their_name(spark):
    from landfall import misfiled_daily_files

    name = "depot-1/retry/yellow_tripdata_2024-01-16_to_2024-01-20.parquet"
    inventory = spark.createDataFrame([("bkt", name, 1), ("bkt", f"other/{name}", 1)], "bucket string, name string, size_bytes bigint")
    assert sorted(r["request_id"] for r in misfiled_daily_files(_requests(spark), inventory).collect()) == [3, 4]


def test_misfiled_daily_files_point_at_where_the_day_went(spark):
    from landfall import misfiled_daily_files

    inventory = spark.createDataFrame(
        [
            ("bkt", "depot-1/retry/2024/01/yellow_tripdata_2024-01-16.parquet", 10),
            ("bkt", "depot-1/yellow_tripdata_2024-01-20 (1).parquet", 11),
            ("bkt", "depot-1/yellow_tripdata_2024-01-20.PARQUET", 12),
            ("bkt", "depot-2/yellow_tripdata_2024-01-20.parquet", 13),
            ("bkt", "depot-1/yellow_tripdata_2024-01-15.parquet", 14),
            ("bkt", "depot-1/notes-2024-13-45.txt", 15),
        ],
        "bucket string, name string, size_bytes bigint",
    )
    got = sorted((r["request_id"], r["found_name"]) for r in misfiled_daily_files(_requests(spark), inventory).collect())
    assert got == [
        (3, "depot-1/retry/2024/01/yellow_tripdata_2024-01-16.parquet"),
        (4, "depot-1/yellow_tripdata_2024-01-20 (1).parquet"),
        (4, "depot-1/yellow_tripdata_2024-01-20.PARQUET"),
    ]


def test_reports_say_when_each_object_loaded(spark, scratch, table_name):
    import datetime

    build_odd_landing(f"{scratch}/landing")
    before = datetime.datetime.now()
    rows = notification_load(spark, _notifications(spark), target(scratch, table_name), mount=f"{scratch}/landing").collect()
    for row in rows:
        assert (row["loaded_at"] is None) == (row["status"] == "failed")
        if row["loaded_at"] is not None:
            assert row["loaded_at"] >= before - datetime.timedelta(seconds=5)


def test_notifications_without_a_name_fail_on_their_own(spark, scratch, table_name):
    build_odd_landing(f"{scratch}/landing")
    # Made-up notifications, one of them missing its object name.
    notes = spark.createDataFrame(
        [(1, "bkt", "depot-1/yellow_tripdata_2024-01-15.parquet"), (2, "bkt", None), (3, None, "x.parquet")],
        "notice_id bigint, bucket string, name string",
    )
    report = {r["notice_id"]: r for r in notification_load(spark, notes, target(scratch, table_name), mount=f"{scratch}/landing").collect()}
    assert report[1]["status"] == "loaded"
    assert report[2]["status"] == report[3]["status"] == "failed"
    assert report[2]["error"] and report[2]["row_count"] == 0
    assert spark.table(table_name).count() == 20


def test_nanosecond_timestamps_are_refused_before_loading(spark, scratch, table_name):
    rows = trip_rows(5)
    path = write_trips(f"{scratch}/landing/b/nanos.parquet", rows,
                       types={"tpep_pickup_datetime": pa.timestamp("ns"), "tpep_dropoff_datetime": pa.timestamp("ns")})
    import pyarrow.parquet as pq

    assert str(pq.read_schema(path).field("tpep_pickup_datetime").type) == "timestamp[ns]"
    objects = spark.createDataFrame([(path, 1)], "uri string, copies int")
    row = load_objects(spark, objects, target(scratch, table_name)).first()
    assert row["status"] == "failed"
    assert "tpep_pickup_datetime" in row["error"] and row["error"] != "load failed"
