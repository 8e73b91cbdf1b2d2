"""Trip-file columns and the type rules that decide what an append may accept."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The six columns a trip load keeps, in target order.
TRIP_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "tip_amount",
)

# Target types of the six trip columns; every column is nullable.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
    ]
)

# Lossless widenings, by Spark type name: a stored type on the left may be
# appended to a column of any type on the right.  Every value of the stored
# type has an exact image in the wider one, and Spark's Parquet reader
# performs these conversions itself.  long -> double is absent on purpose:
# integers above 2**53 would be rounded.
_WIDENS_TO = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz",),
}

_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")


def type_name(data_type: T.DataType) -> str:
    """Spark's short name for a type, as in ``bigint`` or ``timestamp_ntz``."""
    return data_type.simpleString()


def sql_text(value: str) -> str:
    """``value`` as an SQL string."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def widens_losslessly(source: str, target: str) -> bool:
    """True when every value of type ``source`` is exactly representable in ``target``."""
    if source == target:
        return True
    if target in _WIDENS_TO.get(source, ()):
        return True
    src, dst = _DECIMAL.fullmatch(source), _DECIMAL.fullmatch(target)
    if src and dst:
        (sp, ss), (dp, ds) = map(int, src.groups()), map(int, dst.groups())
        return ds >= ss and dp - ds >= sp - ss
    return False


def accepted_sources(target: str) -> list[str]:
    """Stored type names that may be appended to a column of type ``target``."""
    names = {target}
    names.update(src for src, dsts in _WIDENS_TO.items() if target in dsts)
    return sorted(names)
