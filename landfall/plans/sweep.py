"""Find the files in a shared target's storage that no reader needs: those of cut-off loads and of loads replaced since."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sinks.shared import SharedTarget, _spec
from landfall.sources.listing import list_objects


def forget_replaced(spark: SparkSession, target: SharedTarget, versions: int = 1) -> int:
    """Drop loads from the catalog that were replaced ``versions`` exchanges ago or earlier; return how many.

    Readers that began before those exchanges must have ended.  Files stay, and :func:`leftover_files` finds them from then on.
    """
    last = target.version(spark) + 1 - versions
    replaced = target.partitions(spark).where(F.col("until") <= last).collect()
    for p in replaced:
        spark.sql(f"ALTER TABLE {target.stored} DROP IF EXISTS {_spec(p['since'], p['until'], p['load'])}")
    return len(replaced)


def leftover_files(spark: SparkSession, target: SharedTarget, before: datetime.datetime) -> DataFrame:
    """``path`` and ``modified`` of the files in the target's storage that belong to no load and last changed ``before``.

    A running load's files belong to no load yet, so ``before`` must lie further back than any load takes.  The files can be deleted
    without harm to the target; this function deletes nothing.
    """
    folder = target.folder(spark)
    # Reads no column, only where the rows lie.
    needed = spark.table(target.stored).select(F.element_at(F.split("_metadata.file_path", "/"), -2).alias("bucket")).distinct()
    old = list_objects(spark, folder).where(F.col("modified") < F.lit(before))
    return old.join(needed, "bucket", "left_anti").select(F.concat(F.lit(f"{folder}/"), "bucket", F.lit("/"), "name").alias("path"), "modified")
