"""Decide, from each object's footer, whether a load into a target schema can take it.

A file is loadable when it is readable Parquet and every target column is present under exactly
its name (case counts) with a stored type that widens to the target type without loss.  Under a
declared schema a missing column is allowed and read as NULL, but a refused type still fails.
Everything here is a column expression over the footer rows, so the check runs on the executors
next to the footer reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.schema import TRIP_SCHEMA, accepted_sources, sql_text, type_name
from landfall.sources.footers import read_footers


def check_columns(footers: DataFrame, schema: T.StructType = TRIP_SCHEMA, declared: bool = False) -> DataFrame:
    """Add ``missing_columns``, ``refused_columns``, ``present``, ``stored_types``, ``loadable``, ``error``.

    ``missing_columns`` lists target columns the file lacks under their exact name and
    ``refused_columns`` those it stores with a type that cannot widen without loss; both are
    NULL for an object that is not readable Parquet.  ``present`` flags, in target order, the
    columns the file can supply and ``stored_types`` their stored type names (NULL where it cannot).
    ``error`` is NULL exactly when ``loadable``.

    Each target column's stored type is looked up once, into a column of its own, and everything
    else is built from those: the lookups are the only array searches, and the rest stays plain
    comparisons that code generation handles cheaply.  The expressions are written as SQL, since building
    the same ones call by call takes longer than checking a small load.
    """
    names = [sql_text(f.name) for f in schema.fields]
    targets = [type_name(f.dataType) for f in schema.fields]
    stored = [f"__stored_{i}" for i in range(len(names))]
    missing = [f"{s} IS NULL" for s in stored]
    refused = [f"({s} IS NOT NULL AND {s} NOT IN ({', '.join(map(sql_text, accepted_sources(t)))}))" for s, t in zip(stored, targets)]

    def array(values) -> str:
        return f"array({', '.join(values)})"

    def names_where(conditions: list[str]) -> str:
        picked = array(f"CASE WHEN {c} THEN {n} END" for c, n in zip(conditions, names))
        return f"CASE WHEN __parquet THEN filter({picked}, x -> x IS NOT NULL) END"

    changes = (f"CASE WHEN {r} THEN concat({n}, ' ', {s}, {sql_text(f' -> {t}')}) END" for r, n, s, t in zip(refused, names, stored, targets))
    any_refused = " OR ".join(["false", *refused])
    looked_up = {s: F.expr(f"get(filter(columns, c -> c.column_name = {n}), 0).data_type") for s, n in zip(stored, names)}
    looked_up["__parquet"] = F.expr("coalesce(is_parquet, false)")
    outcome = {
        "missing_columns": names_where(missing),
        "refused_columns": names_where(refused),
        "present": array(f"{s} IS NOT NULL AND NOT {r}" for s, r in zip(stored, refused)),
        "stored_types": array(f"CASE WHEN NOT {r} THEN {s} END" for s, r in zip(stored, refused)),
        "loadable": f"__parquet AND NOT ({' OR '.join([any_refused, *([] if declared else missing)])})",
    }
    error = f"""CASE WHEN loadable THEN CAST(NULL AS STRING)
        WHEN NOT __parquet THEN coalesce(footer_error, 'not a readable Parquet file')
        WHEN {any_refused} THEN concat('column types that cannot widen without loss: ', concat_ws(', ', {', '.join(changes)}))
        ELSE concat('missing columns (names are matched exactly): ', array_join(missing_columns, ', ')) END"""
    checked = footers.withColumns(looked_up).withColumns({name: F.expr(text) for name, text in outcome.items()})
    return checked.withColumn("error", F.expr(error)).drop(*looked_up)


def landing_schema_audit(objects: DataFrame, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Per object (``bucket``, ``name``, ``uri``): is it Parquet, what it lacks or refuses, is it loadable."""
    checked = check_columns(read_footers(objects.select("bucket", "name", "uri")), schema)
    return checked.select(
        "bucket",
        "name",
        F.coalesce(F.col("is_parquet"), F.lit(False)).alias("is_parquet"),
        "missing_columns",
        "refused_columns",
        "loadable",
    )


def landing_schemas(objects: DataFrame) -> DataFrame:
    """One row per column of every readable Parquet object, in file order, with Spark type names."""
    footers = read_footers(objects.select("bucket", "name", "uri")).filter(F.col("is_parquet"))
    return footers.select("bucket", "name", F.explode("columns").alias("c")).select(
        "bucket",
        "name",
        F.col("c.position").alias("position"),
        F.col("c.column_name").alias("column_name"),
        F.col("c.data_type").alias("data_type"),
        F.col("c.nullable").alias("nullable"),
    )


def object_row_counts(objects: DataFrame) -> DataFrame:
    """Rows of every readable Parquet object, from its footer: repeated and all-NULL rows count."""
    footers = read_footers(objects.select("bucket", "name", "uri")).filter(F.col("is_parquet"))
    return footers.select("bucket", "name", F.col("num_rows").alias("row_count"))
