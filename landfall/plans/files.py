"""Load many landed objects into one target as independent loads, in as few Spark jobs as possible.

Each requested object is one load or several (``copies``): an object named by three
notifications is appended three times.  Logically every load stands alone, so a bad object fails
only its own loads.  Physically the work is batched:

1. The footer of every distinct object is read once, on the executors (``read_footers``), and
   checked against the target schema (``check_columns``).  Objects that are absent, zero-byte,
   not Parquet, lack a column or store a refused type fail here, before any row is written.
2. The loadable objects are read together and appended in a single job: one scan per group of
   objects sharing a copy count and stored column types, each cast to the target types, each
   copy count applied with ``explode``, all unioned into one write (``read_parts``).  There is
   no join, and no shuffle except for much-repeated objects, whose rows are spread round-robin
   over several tasks before the copies are made: every file is read once however often it is
   loaded.
3. If that job fails, its objects are read once more in full, without writing anything.  Objects
   whose data is damaged fail; the others are appended again.  If all of them can be read, the
   fault is the target's: the load raises, so that a stream retries the batch and no object is
   ever given up for an outage.

Only the loadable objects' URIs, copy counts and footer row counts reach the driver, because
Spark's file reader must be handed its paths there; they arrive one partition at a time and are
appended in jobs of at most ``FILES_PER_JOB`` files.  The outcome per object stays a DataFrame, but for
loads known to be small (``CHECKED_AT_ONCE``), which bring it along.
The rows each load appended come from the footer's row count; the write observes the total it
wrote and that total must equal the sum of those counts.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.operators.audit import check_columns
from landfall.session import exact_names, keep
from landfall.sinks.targets import Target, as_target
from landfall.sources.direct import damaged_objects
from landfall.sources.footers import read_footers
from landfall.sources.landed import Part, read_parts

log = logging.getLogger(__name__)

LOADED, FAILED = "loaded", "failed"

# Loadable objects are appended in jobs of at most this many files, so that neither the driver's
# file index nor a failed job's retry ever covers the whole landing at once.
FILES_PER_JOB = 20_000

# The outcome of so many objects may lie on the driver, which spares small loads most of their jobs.
CHECKED_AT_ONCE = 1000


def _append(exact: SparkSession, parts: list[Part], target: Target, failures: dict[str, str]) -> int:
    """Append ``parts`` in one job, without those found damaged; raises if the target is at fault."""
    expected = sum(p.num_rows * p.copies for p in parts)
    observation = Observation("load")
    try:
        rows = read_parts(exact, parts, target.schema)
        target.append(rows.observe(observation, F.count(F.lit(1)).alias("rows")))
    except Exception:
        damaged = damaged_objects(exact, [p.uri for p in parts], target.schema.names)
        if not damaged:
            raise
        failures.update(damaged)
        sound = [p for p in parts if p.uri not in damaged]
        return _append(exact, sound, target, failures) if sound else 0
    written = int(observation.get["rows"])
    if written != expected:
        log.warning("wrote %d rows where the footers promised %d", written, expected)
    return written


def load_objects(spark: SparkSession, objects: DataFrame, target: "Target | str", declared: bool = False,
                 at_most: int | None = None) -> DataFrame:
    """Run ``copies`` independent loads of each ``uri`` in ``objects`` into ``target``.

    ``objects`` holds one row per distinct URI with the number of loads wanted.  With
    ``declared`` the target schema is imposed on every file: a column the file lacks (under its
    exact name) is NULL, while a column stored with a type that cannot widen still fails the
    object.  Otherwise a file must carry every target column.  The target is created if absent.

    ``objects`` may be read through a different path than it is reported under: ``uri`` is what
    is read.  ``at_most``, when the caller knows that ``objects`` has no more rows, saves counting them; up to
    :data:`CHECKED_AT_ONCE` objects are then checked in a single job.  Returns, per ``uri``: ``status`` (``loaded`` or ``failed``), ``rows_per_load`` (rows
    one load of it appended, 0 when failed), ``error`` (a fixed message, NULL exactly when loaded)
    ``detail`` (the underlying exception text, when there is one) and ``loaded_at`` (when the
    appends ended, NULL when failed).
    """
    target = as_target(target)
    target.prepare(spark)
    exact = exact_names(spark)
    wanted = objects.select("uri", "copies")

    def check(rows: int) -> DataFrame:
        return check_columns(read_footers(wanted, rows=rows), target.schema, declared).select(
            "uri", "copies", "stored_types", "num_rows", "loadable", "error", "footer_detail"
        )

    if at_most is not None and at_most <= CHECKED_AT_ONCE:
        few = check(at_most)
        found = few.collect()
        checked, loadable = spark.createDataFrame(found, few.schema), (r for r in found if r["loadable"])
    else:
        wanted = wanted.persist()
        try:
            checked = keep(check(wanted.count()))
        finally:
            wanted.unpersist()
        loadable = checked.filter(F.col("loadable")).select("uri", "copies", "stored_types", "num_rows").toLocalIterator()
    failures: dict[str, str] = {}
    chunk: list[Part] = []
    for r in loadable:
        chunk.append(Part(r["uri"], int(r["copies"]), tuple(r["stored_types"]), int(r["num_rows"])))
        if len(chunk) == FILES_PER_JOB:
            _append(exact, chunk, target, failures)
            chunk = []
    if chunk:
        _append(exact, chunk, target, failures)
    target.refresh(spark)
    finished = datetime.datetime.now(datetime.timezone.utc)
    if failures:
        checked = checked.join(spark.createDataFrame(list(failures.items()), "uri string, load_detail string"), "uri", "left")
    else:
        checked = checked.withColumn("load_detail", F.lit(None).cast("string"))
    loaded = F.col("loadable") & F.col("load_detail").isNull()
    return checked.select(
        "uri",
        F.when(loaded, F.lit(LOADED)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(loaded, F.col("num_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_per_load"),
        F.when(loaded, F.lit(None).cast("string"))
        .when(F.col("load_detail").isNotNull(), F.lit("load failed"))
        .otherwise(F.col("error"))
        .alias("error"),
        F.coalesce("load_detail", "footer_detail").alias("detail"),
        F.when(loaded, F.lit(finished)).cast("timestamp").alias("loaded_at"),
    )
