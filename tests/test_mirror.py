"""A table that follows a landing through new, rewritten, deleted and damaged files."""

import os

import pytest

from landfall import TRIP_COLUMNS, Mirror, settle_mirror, update_mirror
from tests.fixtures import corrupt_pages, trip_rows, write_bytes, write_trips


def held(spark, mirror):
    return sorted((tuple(r) for r in spark.newSession().table(mirror.table).collect()), key=str)


def expected(*parts):
    return sorted((tuple(r[c] for c in TRIP_COLUMNS) for rows in parts for r in rows), key=str)


@pytest.fixture
def update(spark, scratch, table_name):
    mirror = Mirror(table_name, f"{scratch}/mirror")

    def run(*names):
        named = spark.createDataFrame([(f"{scratch}/in/{n}",) for n in names for _ in range(2)] + [(None,)], "uri string")
        return {os.path.basename(r.uri): (r.status, r.row_count) for r in update_mirror(spark, named, mirror).collect()}

    run.mirror = mirror
    return run


def test_the_table_follows_the_files(spark, scratch, update):
    a, b, rewritten = trip_rows(20), trip_rows(9, 50) * 2, trip_rows(5, 200)
    write_trips(f"{scratch}/in/a b.parquet", a)
    write_trips(f"{scratch}/in/_b.parquet", b)
    write_trips(f"{scratch}/in/none.parquet", [])
    write_bytes(f"{scratch}/in/c.csv", b"made up, not Parquet")
    names = ["a b.parquet", "_b.parquet", "none.parquet", "c.csv", "absent"]
    assert update(*names) == {"a b.parquet": ("loaded", 20), "_b.parquet": ("loaded", 18), "none.parquet": ("loaded", 0),
                              "c.csv": ("failed", 0), "absent": ("failed", 0)}
    assert held(spark, update.mirror) == expected(a, b)
    assert update(*names) == {} and update() == {}

    open_reader = spark.table(update.mirror.table)
    write_trips(f"{scratch}/in/a b.parquet", rewritten)
    write_trips(f"{scratch}/in/c.csv", a)
    os.unlink(f"{scratch}/in/_b.parquet")
    assert update(*names) == {"a b.parquet": ("replaced", 5), "_b.parquet": ("removed", 0), "c.csv": ("loaded", 20)}
    assert held(spark, update.mirror) == expected(rewritten, a)
    assert open_reader.count() == 38  # a reader that began before still has the old rows

    write_trips(f"{scratch}/in/_b.parquet", b)
    assert update("_b.parquet") == {"_b.parquet": ("loaded", 18)}
    for _ in range(2):
        settle_mirror(spark, update.mirror)
        assert held(spark, update.mirror) == expected(rewritten, a, b) and update(*names) == {}
    os.unlink(f"{scratch}/in/a b.parquet")
    assert update(*names) == {"a b.parquet": ("removed", 0)}
    assert held(spark, update.mirror) == expected(a, b)


def test_a_file_that_becomes_damaged_loses_its_rows(spark, scratch, update):
    path = write_trips(f"{scratch}/in/a.parquet", trip_rows(3000))
    assert update("a.parquet") == {"a.parquet": ("loaded", 3000)}
    corrupt_pages(path)
    assert update("a.parquet") == {"a.parquet": ("failed", 0)}
    assert held(spark, update.mirror) == []


def test_an_update_that_was_cut_off_is_repeated(spark, scratch, update, monkeypatch):
    write_trips(f"{scratch}/in/a.parquet", trip_rows(4))
    update.mirror.prepare(spark)
    publish = Mirror.publish

    def cut_off(self, session, seen, first, folders):
        session.sql(f"ALTER TABLE {self.rows} ADD PARTITION (_step={seen[1] + 1}) LOCATION '{folders[self.rows]}'")
        raise SystemError("cut off for the test")

    monkeypatch.setattr(Mirror, "publish", cut_off)
    with pytest.raises(SystemError):
        update("a.parquet")
    monkeypatch.setattr(Mirror, "publish", publish)
    assert held(spark, update.mirror) == []
    assert update("a.parquet") == {"a.parquet": ("loaded", 4)} and len(held(spark, update.mirror)) == 4
