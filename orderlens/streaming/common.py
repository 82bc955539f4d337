"""Shared pieces of the streaming jobs.

Sources are Parquet folders (or files) read with their declared schema.
Event-time operators need ``timestamp`` columns, so event times are carried
as ``timestamp`` in the stream (the session runs in UTC, so the wall-clock
value is unchanged) and converted back to ``timestamp_ntz`` on output.

Sinks that are not Spark's exactly-once file sink use ``foreachBatch`` and
commit each micro-batch's output to a folder named by the batch id via a
rename: a batch replayed after a failure finds its folder and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.storage import is_folder
from orderlens.sources.tables import SCHEMAS


def stream_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Path the file source watches for table ``name``: the ``<name>.parquet``
    folder, or, when that is a single file, a one-file pattern matching it
    (the file source expects a folder or a pattern)."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return path if is_folder(spark, path) else path[:-1] + "[t]"


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                path: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path or stream_path(spark, base_dir, name))


def run_until_caught_up(writer, checkpoint: str):
    """Start a query that processes everything available, then stops; the
    checkpoint lets a later run resume where this one ended."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
