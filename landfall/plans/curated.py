"""Build the table that analysts query: every landed trip once, whatever copies, repeats and schema drift the files bring."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.paths import literal_path
from landfall.session import exact_names, keep
from landfall.sources.direct import read_whole_objects
from landfall.sources.footers import read_footers
from landfall.sources.landed import WHOLE_ROWS

#: Files that one task reads, unless the cluster has tasks to spare.
FILES_PER_TASK = 1000

_DOUBLES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
            "airport_fee"]
#: All columns of a trip, in order.
TRIP_DETAILS = T.StructType([
    T.StructField("VendorID", T.LongType()), T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()), T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()), T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()), T.StructField("PULocationID", T.LongType()), T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()), *(T.StructField(name, T.DoubleType()) for name in _DOUBLES)])


def read_drifted(spark: SparkSession, objects: DataFrame, schema: T.StructType) -> list[DataFrame]:
    """The rows of all readable Parquet files among ``objects`` (``uri``), as ``schema``, in a frame or two for each layout that they have.

    A column is taken from the file's column of the same name, ignoring case, and cast; one that the file lacks is null.
    Only layouts and the paths of large files come to the driver; tasks open all other files themselves.
    """
    def stored(name: str) -> Column:
        found = F.get(F.filter("columns", lambda c: F.lower(c.column_name) == F.lower(F.lit(name))), F.lit(0))
        return F.when(found.isNotNull(), F.array(found.column_name, found.data_type))

    layout = F.to_json(F.array(*[stored(f.name) for f in schema.fields]))
    whole = (F.col("num_rows") <= WHOLE_ROWS) | F.element_at(F.split("uri", "/"), -1).rlike("^[_.]")
    readable = keep(read_footers(objects.select("uri").distinct()).where("is_parquet").select("uri", whole.alias("whole"), layout.alias("layout")))
    exact, frames = exact_names(spark), []
    for found in readable.groupBy("layout", "whole").count().collect():
        columns = json.loads(found["layout"])
        if not any(columns):
            continue
        names = ", ".join(f"`{c[0]}` {c[1]}" for c in columns if c)
        uris = readable.where((F.col("layout") == found["layout"]) & (F.col("whole") == found["whole"])).select("uri")
        if found["whole"]:
            tasks = max(min(found["count"], 4 * spark.sparkContext.defaultParallelism), found["count"] // FILES_PER_TASK)
            files = read_whole_objects(uris.repartition(tasks), exact.createDataFrame([], names).schema, strict=True)
        else:
            files = exact.read.schema(names).parquet(*[literal_path(r["uri"]) for r in uris.toLocalIterator()])
        frames.append(files.select(*[(F.col(f"`{c[0]}`") if c else F.lit(None)).cast(f.dataType).alias(f.name)
                                     for f, c in zip(schema.fields, columns, strict=True)]))
    return frames


def curate_trips(spark: SparkSession, objects: DataFrame, first: datetime.date, last: datetime.date, trips: str, quarantine: str) -> None:
    """Write the trips of all ``objects`` (``uri``) to the new table ``trips``, each once, and implausible ones to ``quarantine``.

    Rows equal in all of :data:`TRIP_DETAILS` are one trip, in one file or several.  A trip is plausible if its pickup lies on a day from
    ``first`` to ``last`` and its dropoff isn't earlier.  Others are kept with the ``reason``.  Both tables must not exist yet.
    """
    found = spark.createDataFrame([], TRIP_DETAILS)
    for frame in read_drifted(spark, objects, TRIP_DETAILS):
        found = found.union(frame)
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    outside = ~F.to_date(pickup).between(F.lit(first), F.lit(last))
    reason = F.when(pickup.isNull() | dropoff.isNull(), "no time").when(outside, "outside the period").when(dropoff < pickup, "ends before it starts")
    # Counted as one trip before the tables part, so the files are read and compared once.
    once = keep(found.distinct().withColumn("reason", reason))
    once.where("reason IS NULL").drop("reason").write.mode("error").saveAsTable(trips)
    once.where("reason IS NOT NULL").write.mode("error").saveAsTable(quarantine)
