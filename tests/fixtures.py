"""Small trip files built by the tests, including the odd shapes a landing holds.

All rows are made up for the tests.  Timestamps are written in microseconds without a time
zone, as trip files store them.
"""

from __future__ import annotations

import contextlib
import datetime
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq

T0 = datetime.datetime(2024, 1, 15, 8, 0, 0)

SIX = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "tip_amount"]


def trip_rows(n: int, start: int = 0) -> list[dict]:
    """``n`` made-up trips; some carry NULLs, negative tips or a dropoff before the pickup."""
    rows = []
    for i in range(start, start + n):
        pickup = T0 + datetime.timedelta(minutes=7 * i)
        rows.append(
            {
                "VendorID": None if i % 11 == 0 else (i % 2) + 1,
                "tpep_pickup_datetime": pickup,
                "tpep_dropoff_datetime": pickup + datetime.timedelta(minutes=(i % 5) - 1),
                "passenger_count": None if i % 4 == 0 else float(i % 6),
                "trip_distance": float(i) / 3,
                "tip_amount": -1.5 if i % 9 == 0 else float(i % 7),
                "fare_amount": 10.0 + i,
            }
        )
    return rows


ARROW = {
    "VendorID": pa.int64(),
    "tpep_pickup_datetime": pa.timestamp("us"),
    "tpep_dropoff_datetime": pa.timestamp("us"),
    "passenger_count": pa.float64(),
    "trip_distance": pa.float64(),
    "tip_amount": pa.float64(),
    "fare_amount": pa.float64(),
}


def write_trips(path: str, rows: list[dict], columns: list[str] | None = None, types: dict | None = None,
                rename: dict | None = None) -> str:
    """Write ``rows`` as Parquet at ``path`` with ``columns`` (default: the six and a fare), typed per ``types``."""
    columns = columns or SIX + ["fare_amount"]
    types = {**ARROW, **(types or {})}
    rename = rename or {}
    arrays, fields = [], []
    for column in columns:
        values = [r.get(column) for r in rows]
        if pa.types.is_floating(types[column]) and column == "VendorID":
            values = [None if v is None else float(v) for v in values]
        arrays.append(pa.array(values, types[column]))
        fields.append(pa.field(rename.get(column, column), types[column]))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.Table.from_arrays(arrays, schema=pa.schema(fields)), path)
    return path


def write_bytes(path: str, data: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)
    return path


def build_odd_landing(root: str) -> dict[str, dict]:
    """A landing with one of each kind of object; returns name -> expectations, relative to ``root``.

    ``rows`` is the number of trips, ``loadable`` whether a six-column load takes it, and
    ``declared`` whether a declared-schema load takes it.
    """
    spec: dict[str, dict] = {}

    def add(name, loadable, rows, declared=None, **kw):
        spec[name] = {"loadable": loadable, "rows": rows, "declared": loadable if declared is None else declared, **kw}

    bkt = os.path.join(root, "bkt")
    write_trips(f"{bkt}/depot-1/yellow_tripdata_2024-01-15.parquet", trip_rows(20))
    add("bkt/depot-1/yellow_tripdata_2024-01-15.parquet", True, 20)
    write_trips(f"{bkt}/depot-1/yellow_tripdata_2024-01-16.parquet", trip_rows(12, 100), types={"VendorID": pa.int32()})
    add("bkt/depot-1/yellow_tripdata_2024-01-16.parquet", True, 12)
    write_trips(f"{bkt}/depot-1/yellow_tripdata_2024-01-17.parquet", trip_rows(7, 200), types={"VendorID": pa.float64()})
    add("bkt/depot-1/yellow_tripdata_2024-01-17.parquet", False, 7, declared=False)
    write_trips(f"{bkt}/depot-1/yellow_tripdata_2024-01-18.parquet", trip_rows(5, 300), rename={"VendorID": "vendorid"})
    add("bkt/depot-1/yellow_tripdata_2024-01-18.parquet", False, 5, declared=True, null_columns=["VendorID"])
    write_trips(f"{bkt}/depot-1/yellow_tripdata_2024-01-19.parquet", trip_rows(6, 400),
                columns=[c for c in SIX if c != "tip_amount"])
    add("bkt/depot-1/yellow_tripdata_2024-01-19.parquet", False, 6, declared=True, null_columns=["tip_amount"])
    write_trips(f"{bkt}/depot-1/yellow_tripdata_2024-01-20 (1).parquet", trip_rows(4, 500),
                columns=["fare_amount"] + list(reversed(SIX)))
    add("bkt/depot-1/yellow_tripdata_2024-01-20 (1).parquet", True, 4)
    write_trips(f"{bkt}/depot-1/yellow_tripdata_2024-01-21[1].parquet", trip_rows(3, 600))
    add("bkt/depot-1/yellow_tripdata_2024-01-21[1].parquet", True, 3)
    write_trips(f"{bkt}/depot-1/révision été/yellow_tripdata_2024-01-22.parquet", trip_rows(2, 700))
    add("bkt/depot-1/révision été/yellow_tripdata_2024-01-22.parquet", True, 2)
    write_trips(f"{bkt}/depot-1/yellow_tripdata_2024-01-23.parquet", [])
    add("bkt/depot-1/yellow_tripdata_2024-01-23.parquet", True, 0)
    write_bytes(f"{bkt}/depot-1/yellow_tripdata_2024-01-24.parquet", b"")
    add("bkt/depot-1/yellow_tripdata_2024-01-24.parquet", False, None, zero_byte=True)
    # Made-up CSV bytes standing in for a file that is not Parquet.
    write_bytes(f"{bkt}/depot-1/yellow_tripdata_2024-01-25.csv", b"VendorID,trip_distance\n1,2.5\n")
    add("bkt/depot-1/yellow_tripdata_2024-01-25.csv", False, None)
    # A checksum-looking side file that holds no checksum of its neighbour.
    write_bytes(f"{bkt}/depot-1/.yellow_tripdata_2024-01-15.parquet.crc", b"not-a-checksum")
    add("bkt/depot-1/.yellow_tripdata_2024-01-15.parquet.crc", False, None, hidden=True)
    write_bytes(f"{bkt}/depot-1/_SUCCESS", b"")
    add("bkt/depot-1/_SUCCESS", False, None, hidden=True, zero_byte=True)
    nested = "deep/" * 12
    write_trips(f"{root}/archive/depot-2/{nested}yellow_tripdata_2024-01-26.parquet", trip_rows(9, 800))
    add(f"archive/depot-2/{nested}yellow_tripdata_2024-01-26.parquet", True, 9)
    return spec


def corrupt_pages(path: str) -> None:
    """Overwrite bytes inside the data pages of a Parquet file, keeping its footer readable."""
    size = os.path.getsize(path)
    with open(path, "r+b") as handle:
        handle.seek(4)
        handle.write(b"\xff" * max(1, min(size // 3, size - 200)))


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
