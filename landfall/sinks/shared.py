"""A table that many loads append to at once, where readers see each load whole or not at all.

Every load writes files to a folder of its own and then adds that folder to the catalog as one partition, in one step.  No file is
ever moved, and loads never touch each other's.  Readers use a view with the table's columns only.  The view names a version, and each
partition says since and until which version it counts.  So other partitions can take the place of any number of loads, as when
small files are merged, in one step too: the view moves on to the next version.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.schema import TRIP_SCHEMA, sql_text
from landfall.sinks.tables import aligned_to, already_exists, check_append

# The version until which a load counts that nothing has replaced.
OPEN = 2**31 - 1

_TURN = "(exchange)"  # the partition that only one exchange at a time can add


def _spec(since: int, until: int, load: str) -> str:
    return f"PARTITION (_since={since}, _until={until}, _load={sql_text(load)})"


@dataclass(frozen=True)
class SharedTarget:
    """A load target for many writers: the view ``table`` over the stored table ``<table>_loads``.

    Both are created on first use, the files at ``location`` or else in a folder of the table's database.  The catalog must
    outlive the sessions that load, as a metastore does, since only it knows which files count.
    """

    table: str
    location: str | None = None
    schema: T.StructType = TRIP_SCHEMA

    @property
    def name(self) -> str:
        return self.table

    @property
    def stored(self) -> str:
        return f"{self.table}_loads"

    def _view(self, version: int) -> str:
        columns = ", ".join(f"`{f.name}`" for f in self.schema.fields)
        return f"SELECT {columns} FROM {self.stored} WHERE _since <= {version} AND _until > {version}"

    def prepare(self, spark: SparkSession) -> None:
        """Create the table and its view unless they are there; loads that start together may all do so."""
        if spark.catalog.tableExists(self.table):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        for statement in (
            f"CREATE TABLE IF NOT EXISTS {self.stored} ({columns}, _since INT, _until INT, _load STRING) USING parquet "
            f"PARTITIONED BY (_since, _until, _load) LOCATION {sql_text(self.location or self._default_location(spark))}",
            f"CREATE VIEW IF NOT EXISTS {self.table} AS {self._view(0)}",
        ):
            try:
                spark.sql(statement)
            except AnalysisException as error:  # another load was faster
                if not already_exists(error):
                    raise

    def _default_location(self, spark: SparkSession) -> str:
        database, _, name = self.stored.rpartition(".")
        return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{name}"

    def as_created(self, spark: SparkSession) -> "SharedTarget":
        """This target with the columns that the existing table has, whatever ``schema`` says."""
        return replace(self, schema=spark.table(self.table).schema)

    def folder(self, spark: SparkSession) -> str:
        """Where the loads' folders lie."""
        facts = spark.sql(f"DESCRIBE TABLE EXTENDED {self.stored}").where("col_name = 'Location'").collect()
        return facts[-1]["data_type"].rstrip("/")

    def version(self, spark: SparkSession) -> int:
        """The version that readers see."""
        text = spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}").where("col_name = 'View Text'").collect()[-1]["data_type"]
        return int(re.search(r"_since <= (\d+)", text)[1])

    def partitions(self, spark: SparkSession, load: str | None = None) -> DataFrame:
        """``since``, ``until`` and ``load`` of every load that the catalog knows, or of one only."""
        one = f" PARTITION (_load={sql_text(load)})" if load else ""
        parts = F.split("partition", "/")
        value = lambda k: F.expr(f"substr(parts[{k}], instr(parts[{k}], '=') + 1)")
        # The catalog escapes a few characters of names as %XX.
        return spark.sql(f"SHOW PARTITIONS {self.stored}{one}").select(parts.alias("parts")).select(
            value(0).cast("int").alias("since"), value(1).cast("int").alias("until"),
            F.url_decode(F.replace(value(2), F.lit("+"), F.lit("%2B"))).alias("load")).where(F.col("load") != _TURN)

    def begin(self, spark: SparkSession, load: str) -> "OneLoad":
        """A target that gathers all appends of the load named ``load``, until it is published."""
        self.prepare(spark)
        known = bool(spark.sql(f"SHOW PARTITIONS {self.stored} PARTITION (_load={sql_text(load)})").collect())
        return OneLoad(self, load, f"{self.folder(spark)}/{uuid.uuid4().hex}", known)

    def check(self, df: DataFrame) -> None:
        check_append(df, self.schema)

    def append(self, df: DataFrame) -> int:
        self.prepare(df.sparkSession)
        name = uuid.uuid4().hex
        load = OneLoad(self, name, f"{self.folder(df.sparkSession)}/{name}", published=False)
        written = load.append(df)
        load.publish(df.sparkSession)
        return written

    def refresh(self, spark: SparkSession) -> None:
        """Readers ask the catalog for the loads each time."""


@dataclass(frozen=True)
class OneLoad:
    """The rows of one load, in a folder that becomes part of ``target`` when the load is published.

    A load that was ``published`` before takes no rows again, so it can be repeated after a crash.
    """

    target: SharedTarget
    load: str
    folder: str
    published: bool
    _written: list[int] = field(default_factory=list)

    @property
    def name(self) -> str:
        return self.target.name

    @property
    def schema(self) -> T.StructType:
        return self.target.schema

    def prepare(self, spark: SparkSession) -> None:
        """The table is there since the load began."""

    def check(self, df: DataFrame) -> None:
        self.target.check(df)

    def append(self, df: DataFrame) -> int:
        self.check(df)
        if self.published:
            return df.count()
        observation = Observation("rows of one load")
        rows = aligned_to(df, self.schema).observe(observation, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("append").parquet(self.folder)
        self._written.append(int(observation.get["rows"]))
        return self._written[-1]

    def publish(self, spark: SparkSession) -> None:
        """Make all rows of the load visible at once; a load without rows leaves no trace."""
        if sum(self._written):
            try:
                spark.sql(f"ALTER TABLE {self.target.stored} ADD {_spec(0, OPEN, self.load)} LOCATION {sql_text(self.folder)}")
            except AnalysisException as error:  # the same load ran twice at a time, and the other was faster
                if not already_exists(error):
                    raise

    def refresh(self, spark: SparkSession) -> None:
        """Nothing is visible in the table yet."""


class ExchangeRefusedError(RuntimeError):
    """Another exchange was at work, or replaced some of the same loads first; the table was left as it was."""


@contextmanager
def _turn(spark: SparkSession, target: SharedTarget, wait: float) -> Iterator[None]:
    """Hold the only turn to exchange loads of ``target``."""
    given_up = time.monotonic() + wait
    while True:
        try:
            spark.sql(f"ALTER TABLE {target.stored} ADD {_spec(-1, -1, _TURN)}")
            break
        except AnalysisException as error:
            if not already_exists(error):
                raise
            if time.monotonic() > given_up:
                raise ExchangeRefusedError(f"{target.table}: another exchange holds the turn; if it was cut off, call end_turn") from error
            time.sleep(0.2)
    try:
        yield
    finally:
        end_turn(spark, target)


def end_turn(spark: SparkSession, target: SharedTarget) -> None:
    """Let the next exchange of loads begin; call it by hand only after one was cut off."""
    spark.sql(f"ALTER TABLE {target.stored} DROP IF EXISTS {_spec(-1, -1, _TURN)}")


def exchange_loads(spark: SparkSession, target: SharedTarget, old: list[str], new: OneLoad | None, wait: float = 600) -> None:
    """Let the rows of ``new`` take the place of the loads named in ``old``, in one step for readers.

    Loads that are appended meanwhile stay as they are.  The files of the old loads remain, for readers still at work in them.
    """
    target = target.as_created(spark)
    with _turn(spark, target, wait):
        version = target.version(spark)
        known = target.partitions(spark).collect()
        rename = lambda p, until: spark.sql(
            f"ALTER TABLE {target.stored} {_spec(p['since'], p['until'], p['load'])} RENAME TO {_spec(p['since'], until, p['load'])}")
        # What an exchange did that was cut off before its last step doesn't count yet, and is undone.
        for p in known:
            if p["since"] > version:
                spark.sql(f"ALTER TABLE {target.stored} DROP IF EXISTS {_spec(p['since'], p['until'], p['load'])}")
            elif version < p["until"] < OPEN:
                rename(p, OPEN)
        live = {p["load"]: p.asDict() | {"until": OPEN} for p in known if p["since"] <= version < p["until"]}
        gone = [load for load in old if load not in live]
        if gone:
            raise ExchangeRefusedError(f"{target.table}: {len(gone)} of the loads to replace were replaced before, such as {gone[0]}")
        if new is not None and sum(new._written):
            spark.sql(f"ALTER TABLE {target.stored} ADD {_spec(version + 1, OPEN, new.load)} LOCATION {sql_text(new.folder)}")
        for load in old:
            rename(live[load], version + 1)
        spark.sql(f"ALTER VIEW {target.table} AS {target._view(version + 1)}")
