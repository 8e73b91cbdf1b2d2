"""Catalog tables as load targets: create once, then append only.

Two Spark defaults lose data silently and are avoided here.  ``saveAsTable`` in append mode with
a ``path`` option and a table not yet in the catalog replaces what is at that path, so a table is
always registered first (``create_table_if_needed``) and appended to by name afterwards.  And a
table append casts ``7.9`` into ``7`` for a ``bigint`` column, so ``append_table`` compares types
first and allows only lossless widening.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.schema import type_name, widens_losslessly


class AppendRefusedError(ValueError):
    """The rows do not fit the target table; nothing was written."""


def already_exists(error: AnalysisException) -> bool:
    """Whether a statement failed since what it creates was there before."""
    return "ALREADY_EXIST" in (error.getCondition() or "")


def create_table_if_needed(spark: SparkSession, table: str, schema: T.StructType, location: str | None = None) -> bool:
    """Create ``table`` as a Parquet table with ``schema`` unless it exists; True when created.

    With ``location`` the table is external: its files live there, and a later session (whose
    catalog may be empty) registers the same location again without touching the data.  An
    existing table keeps its schema and rows, also if another load creates it at the same moment.  A missing
    database is an error, as a load has no business creating one.
    """
    if spark.catalog.tableExists(table):
        return False
    try:
        spark.catalog.createTable(table, path=location, source="parquet", schema=schema)
    except AnalysisException as error:
        if not already_exists(error):
            raise
        return False
    return True


def parquet_folder(spark: SparkSession, table: str) -> str | None:
    """The folder of an unpartitioned Parquet table; None for any other table."""
    # The table's own facts come after its columns, so they win over columns of the same name.
    facts = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if (facts.get("Provider") or "").lower() != "parquet" or "# Partition Information" in facts:
        return None
    return facts["Location"].rstrip("/")


def check_append(df: DataFrame, target: T.StructType) -> None:
    """Raise ``AppendRefusedError`` unless ``df`` has exactly the target's columns, each widenable."""
    names = [f.name for f in target.fields]
    lacking = [n for n in names if n not in df.columns]
    extra = [c for c in df.columns if c not in names]
    if lacking or extra:
        raise AppendRefusedError(f"columns do not match the target: lacking {lacking}, extra {extra}")
    have = {f.name: f.dataType for f in df.schema.fields}
    refused = [
        f"{f.name} {type_name(have[f.name])} -> {type_name(f.dataType)}"
        for f in target.fields
        if not widens_losslessly(type_name(have[f.name]), type_name(f.dataType))
    ]
    if refused:
        raise AppendRefusedError(f"types cannot widen without loss: {', '.join(refused)}")


def aligned_to(df: DataFrame, target: T.StructType) -> DataFrame:
    """``df`` with the target's column order and types (casts here only ever widen)."""
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in target.fields]:
        return df
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.fields])


def append_table(df: DataFrame, table: str) -> int:
    """Append every row of ``df`` to the existing ``table``; return the rows written.

    Columns match by name.  Missing or extra columns, or a type that cannot widen without loss,
    refuse the append before anything is written.  Rows are never updated, replaced or
    deduplicated.  The count is observed while the write runs, with no second pass.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    check_append(df, target)
    observation = Observation("append")
    aligned_to(df, target).observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("append").saveAsTable(table)
    return int(observation.get["rows"])
