"""Inventory drift, load latency and catch-up loads over small landings."""

import datetime
import os

from landfall import catch_up_load, finished_loads, inventory_drift, list_objects, load_latency
from tests.fixtures import trip_rows, write_trips

DAY = datetime.datetime(2024, 3, 1)


def at(hours, **more):
    return DAY + datetime.timedelta(hours=hours, **more)


def _loads(spark, runs, notices):
    return finished_loads(
        spark.createDataFrame(runs, "load_id bigint, notice_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz"),
        spark.createDataFrame(notices, "notice_id bigint, bucket string, name string, event_time timestamp_ntz"))


def test_listing_takes_every_file_and_drift_compares_names_exactly(spark, scratch):
    for path in ("bkt/a/x.parquet", "bkt/_late/.hidden", "bkt/top é.csv", "other/x"):
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        open(f"{scratch}/{path}", "w").close()
    os.makedirs(f"{scratch}/bkt/empty")
    stored = list_objects(spark, scratch)
    assert {(r.bucket, r.name) for r in stored.collect()} == {
        ("bkt", "a/x.parquet"), ("bkt", "_late/.hidden"), ("bkt", "top é.csv"), ("other", "x")}
    inventory = spark.createDataFrame(
        [("bkt", "a/X.parquet"), ("bkt", "top é.csv"), ("bkt", "top é.csv"), ("other", "x")], "bucket string, name string")
    assert {tuple(r) for r in inventory_drift(stored, inventory).collect()} == {
        ("bkt", "a/X.parquet", "gone"), ("bkt", "a/x.parquet", "unlisted"), ("bkt", "_late/.hidden", "unlisted")}


def test_latency_is_that_of_the_first_finished_load_of_the_current_version(spark):
    objects = spark.createDataFrame([("b", "x", at(2)), ("b", "never", at(0))], "bucket string, name string, time_created timestamp_ntz")
    notices = [(1, "b", "x", at(1)), (2, "b", "x", at(2)), (2, "b", "x", at(2))]
    runs = [(1, 1, at(1), at(30)), (2, 2, at(3), None), (3, 2, at(4), at(28, microseconds=250_000)), (4, 2, at(3), at(29)),
            (5, 99, at(3), at(4))]
    found = load_latency(objects, _loads(spark, runs, notices)).collect()
    assert [(r.name, r.notice_id, r.latency_seconds) for r in found] == [("x", 2, 26 * 3600 + 0.25)]


def test_catch_up_loads_what_was_missed_once_and_again_when_rewritten(spark, scratch, table_name):
    names = ["taken", "missed", "cut off", "rewritten"]
    objects = [("b", n, write_trips(f"{scratch}/b/{n}.parquet", trip_rows(3, 10 * k)), at(5)) for k, n in enumerate(names)]
    broken = f"{scratch}/b/broken.parquet"
    with open(broken, "w") as file:
        file.write("made up for this test: not Parquet")
    objects.append(("b", "broken", broken, at(5)))
    fields = "bucket string, name string, uri string, time_created timestamp_ntz"
    notices = [(k, "b", n, at(1)) for k, n in enumerate(names)]
    loads = _loads(spark, [(0, 0, at(6), at(7)), (2, 2, at(6), None), (3, 3, at(4), at(7))], notices)

    def run(rows):
        report = catch_up_load(spark, spark.createDataFrame(rows, fields), loads, table_name, f"{table_name}_report")
        return {(r["name"], r["status"], r["row_count"]) for r in report.collect()}

    failed = ("broken", "failed", 0)
    assert run(objects) == {("missed", "loaded", 3), ("cut off", "loaded", 3), ("rewritten", "loaded", 3), failed}
    assert run(objects) == {failed}
    objects[1] = (*objects[1][:3], at(9))
    assert run(objects) == {("missed", "loaded", 3), failed}
    assert spark.table(table_name).count() == 12
