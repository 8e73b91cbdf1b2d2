"""Split trips into one Parquet file per pickup day, named as the daily load expects them."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.session import keep
from landfall.sources.footers import _open

# Runs inside tasks; its code is shipped with them, as that of the footer reader.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAY = "_file_day"


def write_daily_files(trips: DataFrame, folder: str, prefix: str = "yellow_tripdata_", suffix: str = ".parquet",
                      time: str = "tpep_pickup_datetime") -> DataFrame:
    """Write ``trips`` to ``folder`` as one file per day of ``time``, named ``prefix + yyyy-MM-dd + suffix``; return ``file_name`` and ``rows``.

    ``folder`` must exist.  A task streams a day's rows to a hidden name and renames the finished file, so no file under
    its final name is ever incomplete, and a file of that name from an earlier run is replaced.  A row without a time belongs to no
    day and fails the job.  Days are dealt to tasks whole, as each is one file.
    """
    wanted = to_arrow_schema(trips.schema)

    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        filesystem, base = _open(folder.rstrip("/"))
        day, writer, draft, rows = None, None, None, 0

        def finished() -> pa.RecordBatch:
            writer.close()
            name = f"{prefix}{day}{suffix}"
            filesystem.move(draft, f"{base}/{name}")
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([rows], pa.int64())], names=["file_name", "rows"])

        try:
            for batch in batches:
                days = batch.column(_DAY)
                if days.null_count:
                    raise ValueError(f"a row has no {time}, so it belongs to no day")
                for found in pc.unique(days).to_pylist():
                    if found != day:
                        if writer is not None:
                            yield finished()
                        day, rows, draft = found, 0, f"{base}/.{uuid.uuid4().hex}"
                        writer = pq.ParquetWriter(draft, wanted, filesystem=filesystem)
                    part = batch.filter(pc.equal(days, found)).select(wanted.names)
                    writer.write_batch(pa.RecordBatch.from_arrays(part.columns, schema=wanted))
                    rows += part.num_rows
            if writer is not None:
                yield finished()
                writer = None
        finally:
            if writer is not None and sys.exc_info()[0] is not None:
                writer.close()
                filesystem.delete_file(draft)

    dated = trips.withColumn(_DAY, F.date_format(time, "yyyy-MM-dd"))
    return keep(dated.repartition(_DAY).sortWithinPartitions(_DAY).mapInArrow(write, "file_name string, rows bigint"))
