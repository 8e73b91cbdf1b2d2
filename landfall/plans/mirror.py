"""Keep a table equal to a landing: a rewritten file's rows replace its earlier ones, and a deleted file's rows go.

Every update adds one step: the rows of new and rewritten files, and a list of what changed.  Nothing stored is ever rewritten, so an
update costs as much as the files that changed, however large the table.  Readers use a view that leaves out the rows of files which a
later step cleared.  The view names the steps that count, and moves on to a new step at once, so a reader sees a file's old
rows or its new ones, never both or neither.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.audit import check_columns
from landfall.operators.duplicates import SLICE_ROWS
from landfall.schema import TRIP_SCHEMA
from landfall.session import keep
from landfall.sources.direct import read_slices
from landfall.sources.footers import read_footers

#: What an update did with a file.  ``clears`` is the step before which the file's rows no longer count, if it had any.
CHANGES = "uri string, status string, row_count bigint, error string, detail string, object_version string, clears int"


@dataclass(frozen=True)
class Mirror:
    """The view ``table`` over the stored tables ``<table>_rows`` and ``<table>_changes``, whose files lie under ``location``.

    All are created on first use.  The catalog must outlive the sessions that update the mirror, as a metastore does.
    """

    table: str
    location: str
    schema: T.StructType = TRIP_SCHEMA

    @property
    def rows(self) -> str:
        return f"{self.table}_rows"

    @property
    def changes(self) -> str:
        return f"{self.table}_changes"

    def live(self, first: int, last: int, more: str = "") -> str:
        """SQL for the rows that count after the steps from ``first`` to ``last``, with the columns ``more`` in front."""
        columns = ", ".join(f"r.`{f.name}`" for f in self.schema.fields)
        return (f"SELECT {more}{columns} FROM {self.rows} r LEFT ANTI JOIN {self.changes} c "
                f"ON r._uri = c.uri AND r._step < c.clears AND c._step <= {last} WHERE r._step BETWEEN {first} AND {last}")

    def steps(self, spark: SparkSession) -> tuple[int, int]:
        """The first and last step that readers see."""
        text = spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}").where("col_name = 'View Text'").collect()[-1]["data_type"]
        first, last = re.search(r"_step BETWEEN (\d+) AND (\d+)$", text).groups()
        return int(first), int(last)

    def prepare(self, spark: SparkSession) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        for name, fields in ((self.rows, f"_uri string, {columns}"), (self.changes, CHANGES)):
            folder = _text(f"{self.location}/{name.rpartition('.')[2]}")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}, _step INT) USING parquet PARTITIONED BY (_step) LOCATION {folder}")
        spark.sql(f"CREATE VIEW IF NOT EXISTS {self.table} AS {self.live(1, 0)}")

    def new_folder(self) -> str:
        return f"{self.location}/steps/{uuid.uuid4().hex}"

    def publish(self, spark: SparkSession, seen: tuple[int, int], first: int, folders: dict[str, str]) -> None:
        """Add ``folders`` (by table) as the step after those ``seen``, and show readers the steps from ``first`` to it."""
        step = seen[1] + 1
        if self.steps(spark) != seen:
            raise RuntimeError(f"{self.table} was updated by someone else meanwhile; it was left as it is")
        for name, folder in folders.items():
            # An update that was cut off may have got this far.
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (_step={step})")
            spark.sql(f"ALTER TABLE {name} ADD PARTITION (_step={step}) LOCATION {_text(folder)}")
        spark.sql(f"ALTER VIEW {self.table} AS {self.live(first, step)}")


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def update_mirror(spark: SparkSession, objects: DataFrame, mirror: Mirror) -> DataFrame:
    """Bring ``mirror`` up to date with the files in column ``uri`` of ``objects``, and report what changed.

    Files may be named any number of times, as by repeated notifications, and need not have changed: what counts is
    whether storage now holds another version (by time and size) than the mirror has seen.  The report has one row for each file that
    changed: ``status`` is ``loaded``, ``replaced``, ``removed`` or ``failed``, ``row_count`` the rows that the file has in the mirror
    now.  A file that can't be loaded any more has none.  A file that is overwritten while it is read is put right by the update
    that its own notification brings.  Only one update may run at a time.  It can be repeated if it was cut off.
    """
    mirror.prepare(spark)
    seen = mirror.steps(spark)
    step = seen[1] + 1
    named = objects.select("uri").where("uri IS NOT NULL").distinct()
    now = check_columns(read_footers(named), mirror.schema).select(
        "uri", "exists", "object_version", "num_rows", "loadable", "error", F.col("footer_detail").alias("detail"))
    past = spark.table(mirror.changes).where(F.col("_step") <= seen[1]).groupBy("uri").agg(
        F.max_by(F.struct("object_version", "row_count", "status"), "_step").alias("past"))
    same = F.col("past").isNotNull() & F.col("object_version").eqNullSafe(F.col("past.object_version"))
    changed = keep(now.join(past, "uri", "left").where(~same))
    if changed.isEmpty():
        return spark.createDataFrame([], CHANGES).drop("clears")

    last_slice = F.floor((F.col("num_rows") - 1) / SLICE_ROWS)
    slices = changed.where("loadable AND num_rows > 0").select("uri", F.explode(F.sequence(F.lit(0).cast("bigint"), last_slice)).alias("slice"))
    rows = read_slices(slices.repartition(4 * spark.sparkContext.defaultParallelism), mirror.schema, SLICE_ROWS)
    folders = {mirror.rows: mirror.new_folder(), mirror.changes: mirror.new_folder()}
    rows.toDF("_uri", *mirror.schema.names).write.parquet(folders[mirror.rows])

    written = spark.read.parquet(folders[mirror.rows]).groupBy(F.col("_uri").alias("uri")).agg(F.count("*").alias("written"))
    whole = F.col("loadable") & (F.coalesce("written", F.lit(0)) == F.col("num_rows"))
    held = F.coalesce("past.row_count", F.lit(0)) > 0
    status = (F.when(whole & F.col("past.status").isin("loaded", "replaced"), "replaced").when(whole, "loaded")
              .when(~F.col("exists") & F.col("past").isNotNull(), "removed").otherwise("failed"))
    error = F.when(status == "failed", F.coalesce("error", F.lit("damaged, or overwritten while it was read")))
    # Rows of a file that wasn't read whole are cleared together with the earlier ones.
    clears = F.when(F.col("loadable") & ~whole, step + 1).when(held, step)
    report = changed.join(written, "uri", "left").select(
        "uri", status.alias("status"), F.when(whole, F.col("num_rows")).otherwise(0).cast("bigint").alias("row_count"), error.alias("error"),
        F.when(status == "failed", F.col("detail")).alias("detail"), "object_version", clears.cast("int").alias("clears"))
    report.write.parquet(folders[mirror.changes])
    mirror.publish(spark, seen, max(1, seen[0]), folders)
    return spark.read.schema(CHANGES).parquet(folders[mirror.changes]).drop("clears")


def settle_mirror(spark: SparkSession, mirror: Mirror) -> None:
    """Write the rows that count into few large files, so that reading the mirror no longer passes over cleared ones.

    Steps that an earlier call replaced leave the catalog; the files of all steps remain for readers still at work in them.
    Updates must wait meanwhile.
    """
    seen, folder = mirror.steps(spark), mirror.new_folder()
    spark.sql(mirror.live(*seen, more="r._uri, ")).hint("rebalance").write.parquet(folder)
    mirror.publish(spark, seen, seen[1] + 1, {mirror.rows: folder})
    for row in spark.sql(f"SHOW PARTITIONS {mirror.rows}").collect():
        old = int(row["partition"].partition("=")[2])
        if old < seen[0]:
            spark.sql(f"ALTER TABLE {mirror.rows} DROP IF EXISTS PARTITION (_step={old})")
