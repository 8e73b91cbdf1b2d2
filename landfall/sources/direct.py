"""Read Parquet objects in tasks with Arrow, where Spark's own reader can't serve.

Spark's reader skips objects whose names begin with ``_`` or ``.`` even when they are named, and can't tell
a damaged object from storage that fails for a moment.  Here damage is an outcome of the object, while a
storage error fails the task, so that Spark tries again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from landfall import schema as _schema
from landfall.schema import type_name, widens_losslessly
from landfall.sources.footers import WatchedFile, _open, _spark_type

# Runs inside tasks; its code is shipped with them, as that of the footer reader.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(_schema)


class DamagedObject(Exception):
    """The object's bytes were read but are not the Parquet data its footer promises."""


def _with_instants(kind, physical: Iterator[str]):
    """The Arrow type ``kind`` with INT96 time stamps, which are instants, in UTC; ``physical`` has the type of each leaf."""
    import pyarrow as pa
    import pyarrow.types as pt

    if pt.is_struct(kind):
        return pa.struct([f.with_type(_with_instants(f.type, physical)) for f in kind])
    if pt.is_map(kind):
        return pa.map_(_with_instants(kind.key_type, physical), _with_instants(kind.item_type, physical))
    if pt.is_list(kind) or pt.is_large_list(kind):
        make = pa.list_ if pt.is_list(kind) else pa.large_list
        return make(kind.value_field.with_type(_with_instants(kind.value_type, physical)))
    return pa.timestamp("us", "UTC") if next(physical) == "INT96" else kind


def object_batches(uri: str, columns: list[str] | None = None, within: range | None = None) -> Iterator:
    """The object's rows as Arrow batches of those ``columns`` it has; raises :class:`DamagedObject` for bad data.

    INT96 time stamps come as instants in microseconds, as Spark's reader presents them.  ``within`` asks for the row
    groups that begin at one of these row numbers only.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    filesystem, path = _open(uri)
    with filesystem.open_input_file(path) as file:
        watched = WatchedFile(file)
        try:
            parquet = pq.ParquetFile(watched, coerce_int96_timestamp_unit="us")
            names = None if columns is None else [c for c in columns if c in parquet.schema_arrow.names]
            physical = [parquet.schema.column(k).physical_type for k in range(parquet.metadata.num_columns)]
            leaves = iter(physical)
            types = {f.name: _with_instants(f.type, leaves) for f in parquet.schema_arrow} if "INT96" in physical else {}
            groups, start = [], 0
            for k in range(parquet.num_row_groups):
                if within is None or start in within:
                    groups.append(k)
                start += parquet.metadata.row_group(k).num_rows
            for batch in parquet.iter_batches(columns=names, row_groups=groups) if groups else ():
                yield batch.cast(pa.schema([f.with_type(types[f.name]) for f in batch.schema])) if types else batch
        except Exception as error:
            if watched.error is not None:
                raise watched.error from error
            raise DamagedObject(f"{uri}: {error}") from error


def is_hidden(uri: str) -> bool:
    """Whether Spark's reader would skip the object for its name."""
    return uri.rstrip("/").rpartition("/")[2].startswith(("_", "."))


def damaged_objects(spark: SparkSession, uris: list[str], columns: list[str]) -> dict[str, str]:
    """The objects among ``uris`` whose data can't be read, with the reason; reads all of them in one job."""

    def check(batches):
        import pyarrow as pa

        for batch in batches:
            found = {}
            for uri in batch.column(0).to_pylist():
                try:
                    for _ in object_batches(uri, columns):
                        pass
                except DamagedObject as error:
                    found[uri] = str(error)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.string())],
                                             names=["uri", "reason"])

    tasks = max(1, min(len(uris), 4 * spark.sparkContext.defaultParallelism))
    listed = spark.createDataFrame([(u,) for u in uris], "uri string").repartition(tasks)
    return {r["uri"]: r["reason"] for r in listed.mapInArrow(check, "uri string, reason string").collect()}


def read_whole_objects(objects: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Every row of the objects in column ``uri``, as ``schema``; an object that can't be read whole gives no rows.

    Columns match by exact name; those an object lacks are null.  An object that stores a type which doesn't
    fit ``schema`` without loss gives no rows either.  Each object is read once to check it and again for its
    rows, so that none is ever held in memory or delivered in part.

    With ``strict`` such an object fails the job instead, as it does in Spark's reader, and objects are read once.
    """
    wanted = to_arrow_schema(schema)
    target = {f.name: type_name(f.dataType) for f in schema.fields}

    def read(batches):
        import pyarrow as pa

        def fits(batch):
            return all(widens_losslessly(_spark_type(f.type), target[f.name]) for f in batch.schema)

        def fitted(batch):
            columns = [batch.column(f.name).cast(f.type) if f.name in batch.schema.names else pa.nulls(batch.num_rows, f.type)
                       for f in wanted]
            return pa.RecordBatch.from_arrays(columns, schema=wanted)

        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                if strict:
                    for rows in object_batches(uri, wanted.names):
                        if not fits(rows):
                            raise TypeError(f"{uri}: stored types don't fit {target}")
                        yield fitted(rows)
                    continue
                try:
                    if not all(fits(rows) and fitted(rows) for rows in object_batches(uri, wanted.names)):
                        continue
                except (DamagedObject, pa.ArrowInvalid, pa.ArrowNotImplementedError):
                    continue
                for rows in object_batches(uri, wanted.names):
                    yield fitted(rows)

    return objects.select("uri").mapInArrow(read, schema)


def read_slices(slices: DataFrame, schema: T.StructType, slice_rows: int) -> DataFrame:
    """The rows of parts of objects, beside the ``uri`` of their object: the columns of ``schema`` as ``_0``, ``_1`` and so on.

    ``slices`` has ``uri`` and ``slice``; a slice is the row groups that begin in its ``slice_rows`` rows.  The objects' types must
    fit ``schema``.  A damaged slice gives a part of its rows or none, so whoever needs whole objects counts them.
    """
    wanted = to_arrow_schema(schema)

    def read(batches):
        import pyarrow as pa

        names = ["uri", *(f"_{k}" for k in range(len(wanted)))]
        for batch in batches:
            for uri, number in zip(batch.column("uri").to_pylist(), batch.column("slice").to_pylist(), strict=True):
                try:
                    for rows in object_batches(uri, wanted.names, range(number * slice_rows, (number + 1) * slice_rows)):
                        columns = [rows.column(f.name).cast(f.type) for f in wanted]
                        yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(uri), rows.num_rows), *columns], names=names)
                except DamagedObject:
                    continue

    fields = [T.StructField(f"_{k}", f.dataType) for k, f in enumerate(schema.fields)]
    return slices.select("uri", "slice").mapInArrow(read, T.StructType([T.StructField("uri", T.StringType()), *fields]))
