"""Where a load appends: a catalog table, or an external table behind a connector."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.schema import TRIP_SCHEMA
from landfall.session import marker_exists
from landfall.sinks.connector import connector_sink
from landfall.sinks.shared import SharedTarget
from landfall.sinks.tables import aligned_to, append_table, check_append, create_table_if_needed


@dataclass(frozen=True)
class TableTarget:
    """A catalog table, created with ``schema`` (at ``location`` when given) on first use."""

    table: str
    location: str | None = None
    schema: T.StructType = TRIP_SCHEMA

    @property
    def name(self) -> str:
        return self.table

    def prepare(self, spark: SparkSession) -> None:
        create_table_if_needed(spark, self.table, self.schema, self.location)

    def check(self, df: DataFrame) -> None:
        check_append(df, self.schema)

    def append(self, df: DataFrame) -> int:
        return append_table(df, self.table)

    def refresh(self, spark: SparkSession) -> None:
        """Drop ``spark``'s cached file listing of the table, after rows were appended elsewhere."""
        spark.catalog.refreshTable(self.table)


@dataclass(frozen=True)
class ConnectorTarget:
    """An external table reached through the Spark connector ``format``.

    ``options`` go to the writer unchanged (target table, staging location, create disposition);
    ``session_conf`` is set on the session before each write.  Rows are checked against
    ``schema`` before anything reaches the connector, and sent with its column order and types.

    With ``batch_column`` the external table has one more column, in which stream loads write the name of the micro-batch.
    A batch that is processed again after a crash is compared with what the table holds of it, so no row is added twice.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    session_conf: Mapping[str, str] = field(default_factory=dict)
    schema: T.StructType = TRIP_SCHEMA
    batch_column: str | None = None

    @property
    def name(self) -> str:
        return str(self.options.get("table") or self.options.get("dbtable") or self.options.get("path") or self.format)

    def prepare(self, spark: SparkSession) -> None:
        for key, value in self.session_conf.items():
            spark.conf.set(key, value)

    def check(self, df: DataFrame) -> None:
        check_append(df, self.schema)

    def append(self, df: DataFrame) -> int:
        check_append(df, self.schema)
        return connector_sink(aligned_to(df, self.schema), self.format, self.options, self.session_conf)

    def refresh(self, spark: SparkSession) -> None:
        """Nothing is cached on this side of a connector."""


    def begin(self, spark: SparkSession, batch: str, staging: str, again: bool) -> "ConnectorBatch":
        """A target that gathers the rows of one micro-batch in a new folder under ``staging`` until they are published."""
        return ConnectorBatch(self, batch, f"{staging}/{uuid.uuid4().hex}", again)


@dataclass(frozen=True)
class ConnectorBatch:
    """The rows of one micro-batch on their way to an external table; ``again`` if it was begun before."""

    target: ConnectorTarget
    batch: str
    folder: str
    again: bool

    @property
    def name(self) -> str:
        return self.target.name

    @property
    def schema(self) -> T.StructType:
        return self.target.schema

    def prepare(self, spark: SparkSession) -> None:
        self.target.prepare(spark)

    def append(self, df: DataFrame) -> None:
        check_append(df, self.schema)
        aligned_to(df, self.schema).write.mode("append").parquet(self.folder)

    def publish(self, spark: SparkSession) -> None:
        """Send what the external table doesn't hold yet of the batch, in one write."""
        some = marker_exists(spark, self.folder)
        rows = spark.read.schema(self.schema).parquet(self.folder) if some else spark.createDataFrame([], self.schema)
        if self.again:
            try:
                held = spark.read.format(self.target.format).options(**self.target.options).load()
                rows = rows.exceptAll(aligned_to(held.where(F.col(self.target.batch_column) == self.batch), self.schema))
            except AnalysisException as error:  # the first run ended before there was a table
                if "NOT_FOUND" not in (error.getCondition() or ""):
                    raise
        named = rows.withColumn(self.target.batch_column, F.lit(self.batch))
        connector_sink(named, self.target.format, self.target.options, self.target.session_conf)

    def refresh(self, spark: SparkSession) -> None:
        """Nothing has reached the external table yet."""


Target = TableTarget | ConnectorTarget | SharedTarget


def as_target(target: "Target | str") -> Target:
    """A table name is shorthand for a ``TableTarget`` with the trip schema."""
    return TableTarget(target) if isinstance(target, str) else target
