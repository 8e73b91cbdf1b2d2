"""landfall: load landed Parquet files into analytical tables with Spark.

Files land in a bucket (or any Hadoop file system).  landfall reads a named file, a day's file,
the files named by a table or stream of notifications, or every file as it arrives; keeps the
chosen columns with exact-name and lossless-type checks; previews, counts and describes the
data; and appends it to a catalog table (created on first use) or through any Spark connector,
reporting the outcome of every load.
"""

from landfall.functions.paths import dated_file_name, landing_uri, literal_path, object_uri, request_day
from landfall.operators.audit import check_columns, landing_schema_audit, landing_schemas, object_row_counts
from landfall.operators.completeness import upload_completeness
from landfall.operators.duplicates import duplicate_landed_files
from landfall.operators.inventory import inventory_drift
from landfall.operators.versions import version_history
from landfall.plans.curated import curate_trips
from landfall.plans.daily import daily_backfill, expected_objects, misfiled_daily_files, missing_daily_files
from landfall.plans.daily_files import write_daily_files
from landfall.plans.files import load_objects
from landfall.plans.history import catch_up_load, finished_loads, load_latency
from landfall.plans.mirror import Mirror, settle_mirror, update_mirror
from landfall.plans.notifications import load_reconciliation, notification_load, repeat_notified_objects
from landfall.plans.sweep import forget_replaced, leftover_files
from landfall.schema import TRIP_COLUMNS, TRIP_SCHEMA, widens_losslessly
from landfall.sinks.connector import connector_sink
from landfall.sinks.shared import ExchangeRefusedError, SharedTarget, exchange_loads
from landfall.sinks.tables import AppendRefusedError, append_table, create_table_if_needed
from landfall.sinks.targets import ConnectorTarget, TableTarget
from landfall.sources.footers import read_footers
from landfall.sources.listing import list_objects
from landfall.streaming.notifications import notification_stream_load

__all__ = [
    "AppendRefusedError",
    "ConnectorTarget",
    "ExchangeRefusedError",
    "Mirror",
    "SharedTarget",
    "TRIP_COLUMNS",
    "TRIP_SCHEMA",
    "TableTarget",
    "catch_up_load",
    "check_columns",
    "curate_trips",
    "daily_backfill",
    "dated_file_name",
    "duplicate_landed_files",
    "exchange_loads",
    "expected_objects",
    "finished_loads",
    "forget_replaced",
    "inventory_drift",
    "landing_schema_audit",
    "landing_schemas",
    "landing_uri",
    "literal_path",
    "leftover_files",
    "list_objects",
    "load_latency",
    "load_objects",
    "load_reconciliation",
    "misfiled_daily_files",
    "missing_daily_files",
    "notification_load",
    "notification_stream_load",
    "object_row_counts",
    "object_uri",
    "read_footers",
    "repeat_notified_objects",
    "request_day",
    "settle_mirror",
    "update_mirror",
    "upload_completeness",
    "version_history",
    "widens_losslessly",
    "write_daily_files",
]
