"""List every object of a landing, whatever its name, size or type.

Spark's own readers pass over empty files and names that begin with ``_`` or ``.``, so tasks list the folders
themselves, one level of the tree at a time.  No listing ever reaches the driver.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import keep, listing_parallelism
from landfall.sources.footers import _open

# Runs inside tasks; its code is shipped with them, as that of the footer reader.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """``bucket``, ``name``, ``length`` and ``modified`` of every file under ``root``, which holds one folder per bucket.

    Files directly in ``root`` belong to no bucket and are left out.
    """

    def look(batches):
        import pyarrow as pa
        from pyarrow import fs

        clients: dict = {}
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                filesystem, path = _open(root, clients)
                base = path.rstrip("/")
                found = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i.path[len(base) + 1:] for i in found], pa.string()),
                     pa.array([i.size for i in found], pa.int64()), pa.array([i.mtime for i in found], pa.timestamp("us", "UTC")),
                     pa.array([i.type == fs.FileType.Directory for i in found], pa.bool_())],
                    names=["path", "length", "modified", "is_folder"])

    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not folders.isEmpty():
        spread = folders.repartition(listing_parallelism(spark))
        levels.append(keep(spread.mapInArrow(look, "path string, length bigint, modified timestamp, is_folder boolean")))
        folders = levels[-1].where("is_folder").select("path")
    files = levels[0]
    for level in levels[1:]:
        files = files.union(level)
    slash = F.instr("path", "/")
    return files.where(~F.col("is_folder") & (slash > 0)).select(
        F.substring_index("path", "/", 1).alias("bucket"), F.expr("substr(path, instr(path, '/') + 1)").alias("name"), "length", "modified")
