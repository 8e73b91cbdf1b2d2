"""Read many landed Parquet files at once as rows of a target schema.

Spark's reader keeps an index of its files on the driver and looks at every folder above each of them, which costs more than
reading a small file.  So tasks open the files of up to :data:`WHOLE_ROWS` rows themselves, and only larger ones, which
several tasks should share, go to Spark's reader.  Of these, files whose stored types are the same are read together in one
scan, with exactly those types, so Spark's reader never converts a type itself; each scan's projection then widens to the
target types with an ordinary cast, exact for every widening a load accepts.  A file that is loaded several times has its
rows repeated with ``explode``; all scans are unioned into one DataFrame, so a single job reads every file once.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.paths import literal_path
from landfall.sources.direct import is_hidden, read_whole_objects

# Rows are spread over more tasks before their copies are made, so that a much-repeated object does
# not write all of its copies from one task: one task for every this many copies of an object.
COPIES_PER_TASK = 32

# A file of no more rows is read by one task.
WHOLE_ROWS = 1_000_000


@dataclass(frozen=True)
class Part:
    """One loadable object: what to read, how many loads, its stored types and footer row count."""

    uri: str
    copies: int
    stored: tuple[str | None, ...]
    num_rows: int


def _read_by_one_task(part: Part) -> bool:
    return part.num_rows <= WHOLE_ROWS or is_hidden(part.uri)


def _read_group(exact: SparkSession, parts: list[Part], schema: T.StructType) -> DataFrame:
    """One scan of files that share a copy count and, if they are large, stored types; cast to the target types.

    Files are read with the types they store, so Spark's reader never converts a type itself;
    the projection then widens with an ordinary cast, which is exact for every widening the
    audit accepts.
    """
    stored = parts[0].stored
    if _read_by_one_task(parts[0]):
        named = exact.createDataFrame([(p.uri,) for p in parts], "uri string")
        return _repeated(read_whole_objects(named, schema, strict=True), parts)
    read_ddl = ", ".join(f"`{f.name}` {t}" for f, t in zip(schema.fields, stored) if t is not None)
    scan = exact.read.schema(read_ddl).parquet(*[literal_path(p.uri) for p in parts])
    columns = [
        (F.col(f"`{f.name}`").cast(f.dataType) if t is not None else F.lit(None).cast(f.dataType)).alias(f.name)
        for f, t in zip(schema.fields, stored)
    ]
    return _repeated(scan.select(*columns), parts)


def _repeated(rows: DataFrame, parts: list[Part]) -> DataFrame:
    copies = parts[0].copies
    if copies >= COPIES_PER_TASK:
        # Never fewer tasks than files, or a group of many files would be squeezed into a few.
        spread = len(parts) * (copies // COPIES_PER_TASK + 1)
        rows = rows.repartition(min(spread, max(len(parts), 4 * rows.sparkSession.sparkContext.defaultParallelism)))
    if copies > 1:
        rows = rows.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("__copy")
    return rows


def read_parts(exact: SparkSession, parts: list[Part], schema: T.StructType) -> DataFrame:
    """The rows of ``parts`` as ``schema``, copies included: one scan per group, all unioned."""
    groups: dict[tuple, list[Part]] = defaultdict(list)
    for part in parts:
        groups[(part.copies, None if _read_by_one_task(part) else part.stored)].append(part)
    frames = [_read_group(exact, members, schema) for members in groups.values()]
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.unionByName(frame)
    return rows
