"""Footer reads and the loadability check over a landing with every kind of object."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall import check_columns, duplicate_landed_files, landing_schema_audit, landing_schemas, object_row_counts, read_footers
from landfall.functions.paths import landing_uri
from tests.fixtures import build_odd_landing, trip_rows, write_trips


def _objects(spark, root, spec):
    rows = [tuple(name.split("/", 1)) for name in spec]
    return spark.createDataFrame(rows, "bucket string, name string").withColumn("uri", landing_uri("bucket", "name", root))


def test_footers_match_pyarrow(spark, scratch):
    spec = build_odd_landing(scratch)
    uris = [os.path.join(scratch, n) for n in spec] + [os.path.join(scratch, "bkt/absent.parquet")]
    df = spark.createDataFrame([(u,) for u in uris], "uri string")
    got = {r["uri"]: r for r in read_footers(df).collect()}
    for uri in uris:
        row = got[uri]
        if not os.path.exists(uri):
            assert not row["exists"] and row["footer_error"] == "object not found"
        elif os.path.getsize(uri) == 0:
            assert not row["is_parquet"] and row["footer_error"] == "zero-byte object"
        else:
            try:
                meta = pq.ParquetFile(uri).metadata
            except Exception:
                assert not row["is_parquet"] and row["footer_error"] == "not a readable Parquet file"
                continue
            assert row["is_parquet"] and row["num_rows"] == meta.num_rows
            assert [c["column_name"] for c in row["columns"]] == pq.read_schema(uri).names


def test_audit_flags_each_kind(spark, scratch):
    spec = build_odd_landing(scratch)
    audit = {f"{r['bucket']}/{r['name']}": r for r in landing_schema_audit(_objects(spark, scratch, spec)).collect()}
    assert set(audit) == set(spec)
    for name, want in spec.items():
        assert audit[name]["loadable"] is want["loadable"], name
    assert audit["bkt/depot-1/yellow_tripdata_2024-01-17.parquet"]["refused_columns"] == ["VendorID"]
    assert audit["bkt/depot-1/yellow_tripdata_2024-01-18.parquet"]["missing_columns"] == ["VendorID"]
    assert audit["bkt/depot-1/yellow_tripdata_2024-01-19.parquet"]["missing_columns"] == ["tip_amount"]
    assert audit["bkt/depot-1/yellow_tripdata_2024-01-24.parquet"]["is_parquet"] is False
    assert audit["bkt/depot-1/yellow_tripdata_2024-01-24.parquet"]["missing_columns"] is None


def test_declared_check_allows_missing_but_not_refused(spark, scratch):
    spec = build_odd_landing(scratch)
    objects = _objects(spark, scratch, spec)
    checked = check_columns(read_footers(objects), declared=True)
    got = {f"{r['bucket']}/{r['name']}": r["loadable"] for r in checked.collect()}
    for name, want in spec.items():
        assert got[name] is want["declared"], name


def test_schemas_and_counts(spark, scratch):
    spec = build_odd_landing(scratch)
    objects = _objects(spark, scratch, spec)
    counts = {f"{r['bucket']}/{r['name']}": r["row_count"] for r in object_row_counts(objects).collect()}
    assert counts == {n: s["rows"] for n, s in spec.items() if s["rows"] is not None}
    cols = landing_schemas(objects).filter(F.col("name") == "depot-1/yellow_tripdata_2024-01-16.parquet").orderBy("position")
    first = cols.first()
    assert (first["position"], first["column_name"], first["data_type"]) == (1, "VendorID", "int")


def test_duplicate_files_found_by_content_not_name(spark, scratch):
    from tests.fixtures import trip_rows, write_trips

    rows = trip_rows(30) + trip_rows(2)
    write_trips(f"{scratch}/b/d/day.parquet", rows)
    write_trips(f"{scratch}/b/d/day (1).parquet", list(reversed(rows)), columns=["fare_amount"] + list(reversed(
        ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "tip_amount"])))
    write_trips(f"{scratch}/b/d/retry/day+x.parquet", rows)
    write_trips(f"{scratch}/b/d/other.parquet", rows[:-1])
    write_trips(f"{scratch}/b/d/empty.parquet", [])
    write_trips(f"{scratch}/b/d/empty2.parquet", [])
    names = ["d/day.parquet", "d/day (1).parquet", "d/retry/day+x.parquet", "d/other.parquet", "d/empty.parquet", "d/empty2.parquet"]
    objects = spark.createDataFrame([("b", n, f"{scratch}/b/{n}") for n in names], "bucket string, name string, uri string")
    got = {r["name"]: (r["row_count"], r["copy_of"], r["files_in_group"]) for r in duplicate_landed_files(spark, objects).collect()}
    assert got == {
        "d/day.parquet": (32, "b/d/day (1).parquet", 3),
        "d/day (1).parquet": (32, "b/d/day (1).parquet", 3),
        "d/retry/day+x.parquet": (32, "b/d/day (1).parquet", 3),
    }


def test_copies_with_hidden_names_and_of_several_slices_are_found(spark, scratch, monkeypatch):
    from landfall.operators import duplicates
    from tests.fixtures import corrupt_pages

    monkeypatch.setattr(duplicates, "SLICE_ROWS", 700)
    names = ["_late.parquet", ".late.parquet", "day.parquet", "grouped.parquet", "damaged.parquet", "other.parquet"]
    paths = [write_trips(f"{scratch}/b/{n}", trip_rows(2000, int(n == "other.parquet"))) for n in names]
    pq.write_table(pq.read_table(paths[2]), paths[3], row_group_size=300)
    corrupt_pages(paths[4])
    objects = spark.createDataFrame([("b", n, p) for n, p in zip(names, paths)], "bucket string, name string, uri string")
    got = {r["name"]: (r["row_count"], r["copy_of"], r["files_in_group"]) for r in duplicate_landed_files(spark, objects).collect()}
    assert got == dict.fromkeys(names[:4], (2000, "b/.late.parquet", 4))


def test_files_that_differ_in_where_their_nulls_stand_are_no_duplicates(spark, scratch):
    row = trip_rows(1)[0]
    for name, values in (("a", {"trip_distance": None, "tip_amount": 3.0}), ("b", {"trip_distance": 3.0, "tip_amount": None})):
        write_trips(f"{scratch}/bkt/{name}.parquet", [{**row, **values}])
    objects = spark.createDataFrame([("bkt", f"{n}.parquet", f"{scratch}/bkt/{n}.parquet") for n in "ab"], "bucket string, name string, uri string")
    assert duplicate_landed_files(spark, objects).collect() == []


def test_paths_within_each_kind_of_store():
    from landfall.sources.footers import store_and_path

    assert store_and_path("gs://bkt/a b/x%20[1].parquet") == ("gs://bkt", "bkt/a b/x%20[1].parquet")
    assert store_and_path("s3a://bkt/x.parquet") == ("s3://bkt", "bkt/x.parquet")
    assert store_and_path("hdfs://name:8020/d/x.parquet") == ("hdfs://name:8020", "/d/x.parquet")
    assert store_and_path("abfss://box@account.dfs.core.windows.net/d/x.parquet") == (
        "abfs://box@account.dfs.core.windows.net", "box/d/x.parquet")
    assert store_and_path("file:///d/x.parquet") == (None, "/d/x.parquet")
    assert store_and_path("/d/x.parquet") == (None, "/d/x.parquet")


def test_an_error_of_the_storage_is_raised_and_damage_is_an_outcome(scratch):
    from pyarrow import fs

    from landfall.sources.footers import inspect_object

    with open(f"{scratch}/damaged.parquet", "wb") as file:
        file.write(b"no parquet at all")

    class Away:
        def get_file_info(self, path):
            raise TimeoutError("storage timed out")

    assert inspect_object(f"{scratch}/damaged.parquet", {None: fs.LocalFileSystem()})["footer_error"] == "not a readable Parquet file"
    with pytest.raises(TimeoutError):
        inspect_object(f"{scratch}/damaged.parquet", {None: Away()})
