"""Service times kept current while new visit-log rows arrive.

The running aggregate keeps one sum and one count of minutes per customer key in
Spark's state store; each micro-batch emits the keys it changed, with their new
totals, and those are merged into the stored result. Totals are absolute, so a
batch replayed after a restart merges to the same result. All visited customers are
kept; the published portfolio is applied when the result is read, so a customer who
enters the portfolio later has all its visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldroute import DEFAULT_AS_OF
from fieldroute.operators import visits as V
from fieldroute.plans.portfolio import build_portfolio
from fieldroute.functions.columns import customer_key, mean_minutes, whole_microseconds
from fieldroute.sources.output import current_version, mark_current, new_version_dir
from fieldroute.sources.tables import Tables
from fieldroute.streaming.common import run_available, state_dir, table_glob, table_stream

RESULT_SCHEMA = "customer_key string, total_micros long, visit_count long"


def visit_stream_service_time(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state: str | None = None,
                              visits_source: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumes the visit rows available now and returns the service time of each published customer."""
    root = state_dir(spark, "visit_stream_service_time", state)
    rows = table_stream(spark, visits_source or table_glob(base_dir, "visit_log"), "visit_log", max_files_per_trigger)
    usable = V.usable_visits(V.ingest_visits(rows))
    totals = usable.groupBy("customer_key").agg(F.sum(whole_microseconds("minutes")).alias("total_micros"),
                                                F.count(F.lit(1)).alias("visit_count"))
    results = f"{root}/results"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        previous = current_version(spark, results)
        merged = batch.select("customer_key", "total_micros", "visit_count")
        if previous is not None:
            kept = spark.read.schema(RESULT_SCHEMA).parquet(previous).join(merged, "customer_key", "left_anti")
            merged = kept.unionByName(merged)
        version = new_version_dir(results)
        merged.write.mode("overwrite").parquet(version)
        mark_current(spark, results, version, {"batch_id": batch_id})

    run_available(totals.writeStream.outputMode("update").foreachBatch(merge_batch), f"{root}/checkpoint")
    published = build_portfolio(Tables(spark, base_dir), as_of, ranked=False).select(customer_key().alias("customer_key"))
    return read_service_times(spark, results).join(published, "customer_key", "left_semi")


def read_service_times(spark: SparkSession, results: str) -> DataFrame:
    """Mean minutes and number of usable visits of every customer seen so far."""
    version = current_version(spark, results)
    if version is None:
        return spark.createDataFrame([], "customer_key string, minutes int, visit_count long")
    r = spark.read.schema(RESULT_SCHEMA).parquet(version)
    return r.select("customer_key", mean_minutes("total_micros", "visit_count").alias("minutes"), "visit_count")
