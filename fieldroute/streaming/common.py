"""Shared pieces of the streaming jobs: sources, state folders and running to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldroute.sources.output import scratch_dir
from fieldroute.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of table ``name`` appended as Parquet files under ``source``.

    ``source`` is a folder (or glob) that receives new files; new files are picked
    up in arrival order and each is read once, tracked by the query's checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_glob(base_dir: str, name: str) -> str:
    """Stream source covering table ``name`` of a folder of tables (a file or a folder of parts)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet*"


def state_dir(spark: SparkSession, job: str, given: str | None) -> str:
    return given or scratch_dir(spark, job)


def run_available(query_builder, checkpoint: str):
    """Starts a query over everything available now, waits for it, and returns it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
