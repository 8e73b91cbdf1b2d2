"""Create-if-needed, type-checked appends and the connector sink."""

import datetime
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import TRIP_SCHEMA, AppendRefusedError, append_table, connector_sink, create_table_if_needed

ROWS = [
    (1, datetime.datetime(2024, 1, 1, 8), datetime.datetime(2024, 1, 1, 7, 50), None, 1.5, -2.0),
    (1, datetime.datetime(2024, 1, 1, 8), datetime.datetime(2024, 1, 1, 7, 50), None, 1.5, -2.0),
    (None, datetime.datetime(2024, 1, 2, 9), datetime.datetime(2024, 1, 2, 9, 30), 2.0, 0.0, 0.0),
]


def trips(spark):
    return spark.createDataFrame(ROWS, TRIP_SCHEMA)


def test_create_once_then_keep(spark, scratch, table_name):
    location = os.path.join(scratch, "t")
    assert create_table_if_needed(spark, table_name, TRIP_SCHEMA, location)
    assert spark.table(table_name).count() == 0
    append_table(trips(spark), table_name)
    other = T.StructType(TRIP_SCHEMA.fields + [T.StructField("extra", T.StringType())])
    assert not create_table_if_needed(spark, table_name, other, location)
    assert spark.table(table_name).columns == [f.name for f in TRIP_SCHEMA.fields]
    assert spark.table(table_name).count() == 3


def test_location_is_registered_again_without_losing_rows(spark, scratch, table_name):
    location = os.path.join(scratch, "t")
    create_table_if_needed(spark, table_name, TRIP_SCHEMA, location)
    append_table(trips(spark), table_name)
    spark.sql(f"DROP TABLE {table_name}")
    assert os.listdir(location)
    create_table_if_needed(spark, table_name, TRIP_SCHEMA, location)
    assert spark.table(table_name).count() == 3
    append_table(trips(spark), table_name)
    assert spark.table(table_name).count() == 6


def test_missing_database_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        create_table_if_needed(spark, "no_such_database_here.t", TRIP_SCHEMA, os.path.join(scratch, "t"))


def test_append_twice_doubles_and_keeps_duplicates(spark, scratch, table_name):
    create_table_if_needed(spark, table_name, TRIP_SCHEMA, os.path.join(scratch, "t"))
    assert append_table(trips(spark), table_name) == 3
    assert append_table(trips(spark), table_name) == 3
    got = spark.table(table_name)
    assert got.count() == 6
    assert got.filter(F.col("VendorID").isNull()).count() == 2


def test_append_widens_int_and_matches_by_name(spark, scratch, table_name):
    create_table_if_needed(spark, table_name, TRIP_SCHEMA, os.path.join(scratch, "t"))
    df = trips(spark).withColumn("VendorID", F.col("VendorID").cast("int"))
    reordered = df.select(*reversed(df.columns))
    append_table(reordered, table_name)
    assert spark.table(table_name).schema["VendorID"].dataType.simpleString() == "bigint"
    assert sorted(r[0] for r in spark.table(table_name).select("VendorID").collect() if r[0] is not None) == [1, 1]


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.withColumn("VendorID", F.col("VendorID").cast("double") + 0.9),
        lambda df: df.drop("tip_amount"),
        lambda df: df.withColumn("extra", F.lit(1)),
        lambda df: df.withColumnRenamed("VendorID", "vendorid"),
    ],
)
def test_refused_appends_leave_the_table_unchanged(spark, scratch, table_name, change):
    create_table_if_needed(spark, table_name, TRIP_SCHEMA, os.path.join(scratch, "t"))
    append_table(trips(spark), table_name)
    with pytest.raises(AppendRefusedError):
        append_table(change(trips(spark)), table_name)
    assert spark.table(table_name).count() == 3


def test_appending_zero_rows_changes_nothing(spark, scratch, table_name):
    create_table_if_needed(spark, table_name, TRIP_SCHEMA, os.path.join(scratch, "t"))
    assert append_table(trips(spark).limit(0), table_name) == 0
    assert spark.table(table_name).count() == 0


def test_connector_round_trip_keeps_rows_and_passes_options(spark, scratch):
    path = os.path.join(scratch, "external")
    options = {"path": path, "table": "w.trips", "stagingLocation": os.path.join(scratch, "staging")}
    assert connector_sink(trips(spark), "orc", options, {"spark.landfall.stagingLocation": options["stagingLocation"]}) == 3
    connector_sink(trips(spark), "orc", options)
    back = spark.read.format("orc").load(path)
    assert back.count() == 6
    assert back.schema["tpep_pickup_datetime"].dataType.simpleString() == "timestamp_ntz"
    assert spark.conf.get("spark.landfall.stagingLocation") == options["stagingLocation"]


def test_missing_connector_writes_nothing(spark, scratch):
    with pytest.raises(Exception) as err:
        connector_sink(trips(spark), "no.such.connector.format", {"path": os.path.join(scratch, "x")})
    assert "DATA_SOURCE_NOT_FOUND" in str(err.value) or "Failed to find" in str(err.value)
    assert not os.path.exists(os.path.join(scratch, "x"))


def test_a_new_application_reopens_the_location(spark, scratch, table_name):
    import subprocess
    import sys
    import textwrap

    location = os.path.join(scratch, "t")
    create_table_if_needed(spark, table_name, TRIP_SCHEMA, location)
    append_table(trips(spark), table_name)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(
        f"""
        import datetime
        from pyspark.sql import SparkSession
        from landfall import TRIP_SCHEMA, append_table, create_table_if_needed
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        spark.sql("CREATE DATABASE IF NOT EXISTS landfall_tests")
        assert not spark.catalog.tableExists("{table_name}")
        create_table_if_needed(spark, "{table_name}", TRIP_SCHEMA, "{location}")
        row = (3, datetime.datetime(2024, 1, 3), datetime.datetime(2024, 1, 3, 1), 1.0, 2.0, 0.5)
        append_table(spark.createDataFrame([row], TRIP_SCHEMA), "{table_name}")
        print("ROWS", spark.table("{table_name}").count())
        """
    )
    env = {**os.environ, "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, env=env, timeout=300)
    assert "ROWS 4" in done.stdout, done.stderr[-2000:]
    spark.catalog.refreshTable(table_name)
    assert spark.table(table_name).count() == 4
