"""Compare landed files with what their depots say they wrote, before a day's trips are trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.paths import landing_uri
from landfall.sources.footers import read_footers


def upload_completeness(landed: DataFrame, manifests: DataFrame, mount: str | None = None, scheme: str = "gs") -> DataFrame:
    """``rows_written``, ``rows_landed`` and ``status`` of every stated upload and every readable Parquet file.

    ``landed`` and ``manifests`` name files by ``bucket`` and ``name``, compared exactly.  Of a file's manifests the last one sent counts.
    The status is the first that applies: ``missing`` (no such file), ``unreadable`` (not Parquet), ``unstated`` (no number of rows is
    known), ``short``, ``over`` or ``complete``.  Only footers are read.  Files are found at ``mount`` or by their URI.
    """
    stated = manifests.groupBy("bucket", "name").agg(
        F.max_by(F.struct("rows_written"), F.struct("sent_at", "manifest_id")).alias("last"), F.lit(True).alias("stated"))
    files = landed.select("bucket", "name").distinct().join(stated, ["bucket", "name"], "full").select(
        "bucket", "name", F.col("last.rows_written").alias("rows_written"), "stated", landing_uri("bucket", "name", mount, scheme).alias("uri"))
    found = read_footers(files).where("stated OR is_parquet")
    written, held = F.col("rows_written"), F.col("num_rows")
    status = (F.when(~F.col("exists"), "missing").when(~F.col("is_parquet"), "unreadable").when(written.isNull(), "unstated")
              .when(held < written, "short").when(held > written, "over").otherwise("complete"))
    return found.select("bucket", "name", "rows_written", held.alias("rows_landed"), status.alias("status"))
