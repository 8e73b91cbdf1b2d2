"""Find landed files whose trips are the same as another file's, before they are loaded twice.

Depots re-upload files under new names (``... (1).parquet``, ``...[1].parquet``, retry folders).
Every such copy would be appended again by a notification or arrival load.  This job reads the
rows a load would append from every loadable file, once, and gives each file a fingerprint that
does not depend on row order: its row count and two independent sums of per-row hashes
(``xxhash64`` and Murmur3 ``hash`` over the columns).  Files with equal fingerprints hold the
same multiset of rows.  The sums are partial aggregates, so each task folds its rows before the
shuffle by file.  Tasks read the files by URI, a large one in several slices, and no list of files
is ever held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.audit import check_columns
from landfall.schema import TRIP_SCHEMA
from landfall.session import keep
from landfall.sources.direct import read_slices
from landfall.sources.footers import read_footers

# Rows of an object that one task reads at least, so that a large object is read by several.
SLICE_ROWS = 1 << 20


def duplicate_landed_files(spark: SparkSession, objects: DataFrame, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Loadable objects whose rows of ``schema`` equal, as a multiset, those of another object.

    ``objects`` has ``bucket``, ``name`` and ``uri``.  Returns one row per such object:
    ``bucket``, ``name``, ``row_count``, ``copy_of`` (the first ``bucket/name`` of its group, in
    name order) and ``files_in_group``.  Files with no rows or with damaged data are left out.
    """
    checked = keep(
        check_columns(read_footers(objects.select("bucket", "name", "uri")), schema)
        .filter(F.col("loadable") & (F.col("num_rows") > 0))
        .select("bucket", "name", "uri", "num_rows")
    )
    last = F.floor((F.col("num_rows") - 1) / SLICE_ROWS)
    slices = checked.dropDuplicates(["uri"]).select("uri", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("slice"))
    tasks = 4 * spark.sparkContext.defaultParallelism
    rows = read_slices(slices.repartition(tasks), schema, SLICE_ROWS)
    columns = [F.col(f"_{k}") for k in range(len(schema.fields))]
    # Hashes pass over nulls, so where they stand is hashed too.
    columns += [column.isNull() for column in columns]
    prints = (
        rows.select(
            "uri",
            F.xxhash64(*columns).cast("decimal(38,0)").alias("h1"),
            F.hash(*columns).cast("decimal(38,0)").alias("h2"),
        )
        .groupBy("uri")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("h1").alias("s1"), F.sum("h2").alias("s2"))
    )
    # Fewer rows than the footer promises mean damaged data.
    named = keep(prints.join(checked, "uri").where("row_count = num_rows"))
    fingerprint = ["row_count", "s1", "s2"]
    # Counted and joined back, so that a file copied very often is never gathered in one task.
    groups = named.groupBy(*fingerprint).agg(
        F.count(F.lit(1)).alias("files_in_group"), F.min(F.concat_ws("/", "bucket", "name")).alias("copy_of")
    )
    return named.join(groups.filter(F.col("files_in_group") > 1), fingerprint).select(
        "bucket", "name", "row_count", "copy_of", "files_in_group"
    )
