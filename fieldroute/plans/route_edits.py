"""Route edit jobs: replay edit requests over the saved plans and persist the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldroute.operators import route_edits as RE
from fieldroute.sources.output import mark_current, new_version_dir, scratch_dir, write_parquet
from fieldroute.sources.tables import Tables, with_fields


def _apply(spark: SparkSession, base_dir: str, actions: tuple[str, ...]) -> DataFrame:
    t = Tables(spark, base_dir)
    return RE.apply_requests(t.route_stops, t.route_requests, actions)


def route_request_apply(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Applies every edit request and stores the resulting plans as a new version.

    The new plan state and the ids of the applied requests are written to a fresh
    version folder; the version pointer moves only after both writes succeed. The
    result is the stored state read back.
    """
    t = Tables(spark, base_dir)
    root = root or scratch_dir(spark, "route_plans")
    version = new_version_dir(root)
    state = RE.apply_requests(t.route_stops, t.route_requests)
    write_parquet(state.withColumn("month", F.date_format("day", "yyyy-MM")), f"{version}/stops",
                  partition_by=["month"])
    applied = RE.normalized_requests(t.route_requests).select("request_id", "rep_id", "action", "requested_at")
    write_parquet(applied, f"{version}/applied_requests")
    mark_current(spark, root, version)
    return spark.read.schema(with_fields(RE.STOP_SCHEMA, ("month", T.StringType()))).parquet(f"{version}/stops") \
        .select(*RE.STOP_COLUMNS)


def route_toggle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plans after only the toggle requests."""
    return _apply(spark, base_dir, ("toggle",))


def route_remove(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plans after only the remove requests."""
    return _apply(spark, base_dir, ("remove",))


def route_move(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plans after only the move requests."""
    return _apply(spark, base_dir, ("move",))


def route_save_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plans after only the save requests."""
    t = Tables(spark, base_dir)
    return RE.replace_days(t.route_stops, t.route_requests, ("save",))


def route_clear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plans after only the day and month clear requests."""
    t = Tables(spark, base_dir)
    return RE.replace_days(t.route_stops, t.route_requests, ("clear_day", "clear_month"))
