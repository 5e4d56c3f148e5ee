"""Saved route plans kept current from the stream of edit requests.

Each micro-batch:

1. drops request ids already in the request log (redeliveries), comparing only
   with batches before this one so a replayed batch is not mistaken for its own
   copy, and writes its new requests to the log under its batch id, partitioned
   by month so later batches read only the months they touch;
2. finds the (rep, month) plans its requests touch;
3. recomputes only those plans by replaying the starting plans plus every logged
   request of those plans in requested order, which gives the same state in
   whatever batches or order the requests arrived;
4. overwrites only those (rep, month) partitions of the stored plans; a plan left
   empty is stored as a single tombstone row so that the old partition is
   replaced, and readers skip tombstones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldroute.operators import route_edits as RE
from fieldroute.sources.output import path_exists
from fieldroute.sources.tables import SCHEMAS, Tables, with_fields
from fieldroute.streaming.common import run_available, state_dir, table_glob, table_stream

LOG_SCHEMA = with_fields(SCHEMAS["route_requests"], ("batch_id", T.LongType()), ("log_month", T.StringType()))


def _month(day_col: str = "day"):
    return F.date_format(day_col, "yyyy-MM")


def _request_months(requests: DataFrame) -> DataFrame:
    return requests.select(F.trim("rep_id").alias("rep_id"),
                           F.coalesce(_month(), F.trim("month")).alias("month")).distinct()


def route_request_stream(spark: SparkSession, base_dir: str, state: str | None = None,
                         requests_source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumes the edit requests available now and returns the current stored plans."""
    root = state_dir(spark, "route_request_stream", state)
    log_dir, plans_dir = f"{root}/request_log", f"{root}/plans"
    initial = Tables(spark, base_dir).route_stops.withColumn("rep_id", F.trim("rep_id"))
    stream = table_stream(spark, requests_source or table_glob(base_dir, "route_requests"), "route_requests",
                          max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["request_id"])
        if path_exists(spark, log_dir):
            earlier = spark.read.schema(LOG_SCHEMA).parquet(log_dir).filter(F.col("batch_id") < batch_id)
            fresh = fresh.join(earlier.select("request_id"), "request_id", "left_anti")
        (fresh.withColumn("log_month", F.coalesce(_month(), F.trim("month")))
         .write.mode("overwrite").partitionBy("log_month").parquet(f"{log_dir}/batch_id={batch_id}"))
        this_batch = spark.read.schema(LOG_SCHEMA).parquet(f"{log_dir}/batch_id={batch_id}")
        touched = _request_months(this_batch)
        # The months one batch touches are few; naming them lets the scans below skip all other months.
        months = sorted(r[0] for r in touched.select("month").distinct().collect() if r[0] is not None)
        if not months:
            return
        log = (spark.read.schema(LOG_SCHEMA).parquet(log_dir)
               .filter(F.col("log_month").isin(months) & (F.col("batch_id") <= batch_id))
               .drop("batch_id", "log_month"))
        day_ranges = [F.col("day").between(F.lit(f"{m}-01").cast("date"), F.last_day(F.lit(f"{m}-01").cast("date")))
                      for m in months]
        in_months = day_ranges[0]
        for r in day_ranges[1:]:
            in_months = in_months | r
        start = initial.filter(in_months).withColumn("month", _month()) \
            .join(touched, ["rep_id", "month"], "left_semi").drop("month")
        logged = _touched_requests(log, touched)
        state_rows = RE.apply_requests(start, logged).withColumn("month", _month()).withColumn("tombstone", F.lit(False))
        tombstones = touched.join(state_rows.select("rep_id", "month").distinct(), ["rep_id", "month"], "left_anti") \
            .select("rep_id", F.lit(None).cast("date").alias("day"), F.lit(None).cast("int").alias("position"),
                    F.lit(None).cast("string").alias("customer_id"), F.lit(None).cast("string").alias("store_id"),
                    "month", F.lit(True).alias("tombstone"))
        (state_rows.unionByName(tombstones).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("rep_id", "month").parquet(plans_dir))

    # Spark adds _SUCCESS after the last file, so plans from a write that was cut short are written anew.
    if not path_exists(spark, f"{plans_dir}/_SUCCESS"):
        no_requests = spark.createDataFrame([], SCHEMAS["route_requests"])
        seed = RE.apply_requests(initial, no_requests).select(*RE.STOP_COLUMNS).withColumn("month", _month()).withColumn("tombstone", F.lit(False))
        seed.write.mode("overwrite").partitionBy("rep_id", "month").parquet(plans_dir)
    run_available(stream.writeStream.foreachBatch(apply_batch), f"{root}/checkpoint")
    return read_plans(spark, plans_dir)


def _touched_requests(log: DataFrame, touched: DataFrame) -> DataFrame:
    keyed = log.withColumn("_rep", F.trim("rep_id")).withColumn("_m", F.coalesce(_month(), F.trim("month")))
    t = touched.select(F.col("rep_id").alias("_rep"), F.col("month").alias("_m"))
    return keyed.join(t, ["_rep", "_m"], "left_semi").drop("_rep", "_m")


def read_plans(spark: SparkSession, plans_dir: str) -> DataFrame:
    """Stored plans without tombstones, in the plan columns."""
    schema = with_fields(RE.STOP_SCHEMA, ("month", T.StringType()), ("tombstone", T.BooleanType()))
    return spark.read.schema(schema).parquet(plans_dir).filter(~F.col("tombstone")).select(*RE.STOP_COLUMNS)
