"""Compare a store's own inventory with what storage holds, before a backfill trusts it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inventory_drift(stored: DataFrame, inventory: DataFrame) -> DataFrame:
    """Objects (``bucket``, ``name``) that only one side knows, with ``drift``.

    ``gone``: the inventory lists it, storage has no such file.  ``unlisted``: the other way round.  Names are
    compared exactly; an object listed in several versions counts once.
    """
    sides = stored.select("bucket", "name", F.lit(True).alias("held"), F.lit(False).alias("listed")).union(
        inventory.select("bucket", "name", F.lit(False), F.lit(True)))
    known = sides.groupBy("bucket", "name").agg(F.max("held").alias("held"), F.max("listed").alias("listed"))
    drift = F.when(F.col("listed"), F.lit("gone")).otherwise(F.lit("unlisted"))
    return known.where("held != listed").select("bucket", "name", drift.alias("drift"))
