"""Read the Parquet footer of many objects at once, on the executors, without reading their rows.

A landing holds files with drifting schemas, so no single Spark read can describe them all: a
merged schema hides per-file differences and fails on conflicting types.  Instead the URIs are
spread over tasks and each task opens every file's footer with Arrow, which costs one short read
at the end of each file.  The result gives, per URI, whether the object exists and is Parquet,
its row count from the footer metadata and its columns in file order with Spark type names.
"""

from __future__ import annotations

import math
import sys
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The footer reader runs inside tasks; ship this module's code with them so that executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMN_TYPE = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)

FOOTER_FIELDS = [
    T.StructField("exists", T.BooleanType()),
    T.StructField("size", T.LongType()),
    T.StructField("is_parquet", T.BooleanType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("columns", T.ArrayType(COLUMN_TYPE, False)),
    T.StructField("footer_error", T.StringType()),
    T.StructField("footer_detail", T.StringType()),
    T.StructField("object_version", T.StringType()),
]

# Hadoop scheme names and the Arrow file systems that read the same stores.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "gcs": "gs", "abfss": "abfs"}


class WatchedFile:
    """A file that remembers whether reading it from storage failed."""

    def __init__(self, file):
        self.file, self.error = file, None

    def read(self, size: int = -1) -> bytes:
        try:
            return self.file.read(None if size < 0 else size)
        except Exception as error:
            self.error = error
            raise

    def __getattr__(self, name: str):
        return getattr(self.file, name)


def store_and_path(uri: str) -> tuple[str | None, str]:
    """The URI of the store that holds ``uri`` (None for local files) and the path by which Arrow names it there.

    The path is taken literally, with no percent-decoding.
    """
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return None, path
    if "://" not in uri:
        return None, uri
    scheme, rest = uri.split("://", 1)
    authority, _, key = rest.partition("/")
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    store = f"{scheme}://{unquote(authority)}"
    if scheme == "hdfs":
        return store, f"/{key}"
    # Azure names the account after the container: container@account.host.
    bucket = authority.partition("@")[0] if scheme == "abfs" else authority
    return store, f"{bucket}/{key}"


def _open(uri: str, clients: dict | None = None):
    """An Arrow file system and path for ``uri``; ``clients`` keeps one file system per store for further calls."""
    from pyarrow import fs

    store, path = store_and_path(uri)
    clients = {} if clients is None else clients
    if store not in clients:
        clients[store] = fs.LocalFileSystem() if store is None else fs.FileSystem.from_uri(store)[0]
    return clients[store], path


def _spark_type(arrow_type, physical: str | None = None) -> str:
    """The Spark type name under which Spark's Parquet reader presents a column."""
    import pyarrow as pa
    import pyarrow.types as pt

    if physical == "INT96":
        return "timestamp"
    if pt.is_dictionary(arrow_type):
        return _spark_type(arrow_type.value_type)
    simple = [
        (pt.is_boolean, "boolean"),
        (pt.is_int8, "tinyint"),
        (pt.is_int16, "smallint"),
        (pt.is_int32, "int"),
        (pt.is_int64, "bigint"),
        (pt.is_uint8, "smallint"),
        (pt.is_uint16, "int"),
        (pt.is_uint32, "bigint"),
        (pt.is_uint64, "decimal(20,0)"),
        (pt.is_float32, "float"),
        (pt.is_float64, "double"),
        (pt.is_date32, "date"),
        (pt.is_string, "string"),
        (pt.is_large_string, "string"),
        (pt.is_binary, "binary"),
        (pt.is_large_binary, "binary"),
        (pt.is_fixed_size_binary, "binary"),
    ]
    for test, name in simple:
        if test(arrow_type):
            return name
    if pt.is_decimal(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    if pt.is_timestamp(arrow_type):
        if arrow_type.unit == "ns":
            return f"unsupported:{arrow_type}"
        return "timestamp" if arrow_type.tz is not None else "timestamp_ntz"
    if pt.is_list(arrow_type) or pt.is_large_list(arrow_type):
        return f"array<{_spark_type(arrow_type.value_type)}>"
    if pt.is_map(arrow_type):
        return f"map<{_spark_type(arrow_type.key_type)},{_spark_type(arrow_type.item_type)}>"
    if pt.is_struct(arrow_type):
        inner = ",".join(f"{f.name}:{_spark_type(f.type)}" for f in arrow_type)
        return f"struct<{inner}>"
    if arrow_type == pa.null():
        return "void"
    return f"unsupported:{arrow_type}"


def inspect_object(uri: str, clients: dict | None = None) -> dict:
    """Footer facts of one object, whose damage or absence is an outcome; errors of the storage are raised.

    A raised error fails the task, so that Spark tries again and no object is given up for an outage.  ``footer_error`` is a fixed message naming the kind of failure; ``footer_detail`` carries the
    URI and the underlying exception text.  ``object_version`` changes whenever the object is written again, by its time and size.
    """
    import pyarrow.parquet as pq
    from pyarrow import fs

    out = {
        "exists": False, "size": None, "is_parquet": False, "num_rows": None,
        "columns": None, "footer_error": None, "footer_detail": None, "object_version": None,
    }
    try:
        filesystem, path = _open(uri, clients)
    except ValueError as exc:
        # No store can be meant by such a URI.
        out["footer_error"], out["footer_detail"] = "object cannot be opened", f"{uri}: {exc}"
        return out
    info = filesystem.get_file_info(path)
    if info.type == fs.FileType.NotFound:
        out["footer_error"], out["footer_detail"] = "object not found", uri
        return out
    if info.type != fs.FileType.File:
        out["footer_error"], out["footer_detail"] = "not a file", uri
        return out
    out["exists"], out["size"] = True, info.size
    out["object_version"] = f"{info.mtime_ns}-{info.size}"
    if info.size == 0:
        out["footer_error"], out["footer_detail"] = "zero-byte object", uri
        return out
    with filesystem.open_input_file(path) as handle:
        try:
            try:
                parquet = pq.ParquetFile(handle)
            except Exception:
                # Read again through Python, which is slower but tells a failing store from a damaged object.
                watched = WatchedFile(handle)
                watched.seek(0)
                parquet = pq.ParquetFile(watched)
        except Exception as exc:
            if watched.error is not None:
                raise watched.error from exc
            out["footer_error"], out["footer_detail"] = "not a readable Parquet file", f"{uri}: {exc}"
            return out
        metadata, arrow_schema = parquet.metadata, parquet.schema_arrow
        physical = {}
        for i in range(metadata.num_columns):
            column = metadata.schema.column(i)
            if "." not in column.path:
                physical[column.path] = column.physical_type
    out["is_parquet"] = True
    out["num_rows"] = metadata.num_rows
    out["columns"] = [
        {
            "position": i + 1,
            "column_name": field.name,
            "data_type": _spark_type(field.type, physical.get(field.name)),
            "nullable": bool(field.nullable),
        }
        for i, field in enumerate(arrow_schema)
    ]
    return out


def read_footers(
    objects: DataFrame,
    uri_col: str = "uri",
    threads: int = 16,
    objects_per_task: int = 256,
    rows: int | None = None,
) -> DataFrame:
    """Append the footer fields to every row of ``objects``, reading each ``uri_col`` once per row.

    The rows are spread over ``ceil(rows / objects_per_task)`` tasks, capped at twice the
    cluster's parallelism, and each task opens its footers ``threads`` at a time, since the work
    is waiting on storage.  All other columns pass through unchanged.  ``rows``, when the caller
    already knows how many rows ``objects`` has, saves counting them.
    """
    spark = objects.sparkSession
    out_schema = T.StructType(objects.schema.fields + FOOTER_FIELDS)
    if rows is None:
        rows = objects.count()
    parallel = spark.sparkContext.defaultParallelism
    tasks = max(1, min(2 * parallel, math.ceil(rows / objects_per_task)))
    field_names = [f.name for f in FOOTER_FIELDS]

    def footers(batches):
        import pyarrow as pa

        column_type = pa.list_(
            pa.field(
                "element",
                pa.struct(
                    [
                        pa.field("position", pa.int32(), False),
                        pa.field("column_name", pa.string(), False),
                        pa.field("data_type", pa.string(), False),
                        pa.field("nullable", pa.bool_(), False),
                    ]
                ),
                False,
            )
        )
        types = [pa.bool_(), pa.int64(), pa.bool_(), pa.int64(), column_type, pa.string(), pa.string(), pa.string()]
        clients: dict = {}
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                uris = batch.column(uri_col).to_pylist()
                facts = list(pool.map(lambda u: inspect_object(u, clients) if u is not None else {"footer_error": "no URI"}, uris))
                arrays = list(batch.columns)
                for name, typ in zip(field_names, types):
                    arrays.append(pa.array([f.get(name) for f in facts], type=typ))
                yield pa.RecordBatch.from_arrays(arrays, names=list(batch.schema.names) + field_names)

    return objects.repartition(tasks).mapInArrow(footers, out_schema)
