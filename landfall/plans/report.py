"""Load reports: one row per load attempt, kept in an append-only table.

A report row names the object, the target, the outcome (``loaded`` or ``failed``), the rows that
load appended, the error (NULL exactly when loaded) and when the load ended.  Reports are appended to a Parquet table
so that later runs keep them, including the rows of failed objects that a stream's checkpoint
has already moved past.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from landfall.sinks.tables import create_table_if_needed

LOAD_REPORT = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def single_report(spark: SparkSession, uri: str, target: str, row_count: int) -> DataFrame:
    """The report row of one successful batch load."""
    now = datetime.datetime.now(datetime.timezone.utc)
    return spark.createDataFrame([(uri, target, "loaded", int(row_count), None, None, now)], LOAD_REPORT)


def failed_report(spark: SparkSession, uri: str, target: str, error: BaseException) -> DataFrame:
    """The report row of one failed batch load: its first error line, and the error's type."""
    message = (str(error).strip().splitlines() or [type(error).__name__])[0][:1000]
    return spark.createDataFrame([(uri, target, "failed", 0, message, type(error).__name__, None)], LOAD_REPORT)


def append_report(report: DataFrame, table: str | None, location: str | None = None) -> None:
    """Append ``report`` to ``table`` (created from its schema on first use); no-op without a table."""
    if table is None:
        return
    spark = report.sparkSession
    create_table_if_needed(spark, table, report.schema, location)
    report.write.mode("append").saveAsTable(table)
