"""Append through any Spark connector, passing its options through unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def connector_sink(
    df: DataFrame,
    format: str,
    options: Mapping[str, str] | None = None,
    session_conf: Mapping[str, str] | None = None,
) -> int:
    """Append ``df`` through the connector ``format``; return the rows written.

    ``options`` (target table, staging location, create disposition and so on) reach the writer
    unchanged, and ``session_conf`` entries are set on the session first, for connectors that
    read a staging location from there.  The mode is always append: rows already in the external
    table stay.  A connector that is not installed fails when the write is planned, before any
    row moves.
    """
    spark = df.sparkSession
    for key, value in (session_conf or {}).items():
        spark.conf.set(key, value)
    observation = Observation("connector")
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.format(format).mode("append")
    writer.options(**dict(options or {})).save()
    return int(observation.get["rows"])
