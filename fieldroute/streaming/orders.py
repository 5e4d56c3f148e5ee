"""Active customers kept current from the order header and line streams.

Headers and lines are joined as two streams with no watermark: a line may arrive
before or after its header, however late, and still meet it. Only rows that can
matter are kept in the join state (live branch-01 headers dated in the activity
window, orders with a live invoiced line). Repeats are dropped before the join, so
state grows with orders, not with their lines, and distinct customers are emitted
once each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldroute import DEFAULT_AS_OF
from fieldroute.operators import orders as O
from fieldroute.sources.output import path_exists
from fieldroute.streaming.common import run_available, state_dir, table_glob, table_stream

KEY = O.KEY


def active_customer_stream(headers: DataFrame, lines: DataFrame, as_of, days: int = O.ACTIVE_DAYS) -> DataFrame:
    """Streaming plan: distinct customers with an invoiced live line on a live header in the window."""
    start, end = O.window_bounds(as_of, days=days)
    h = O.live_headers(headers).filter(F.col("order_day").between(start, end)).select("branch", "order_id", *KEY)
    h = h.dropDuplicates()
    ln = O.invoiced_lines(lines).select("branch", "order_id").dropDuplicates()
    return h.join(ln, ["branch", "order_id"], "inner").select(*KEY).dropDuplicates(KEY)


def order_stream_active_customers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                  state: str | None = None, headers_source: str | None = None,
                                  lines_source: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumes the header and line streams available now and returns the active customers.

    Results are appended per micro-batch to a folder named by the batch id, so a
    batch replayed after a restart overwrites its own output instead of adding
    to it; the checkpoint records which input files were consumed.
    """
    root = state_dir(spark, "order_stream_active_customers", state)
    headers = table_stream(spark, headers_source or table_glob(base_dir, "order_headers"), "order_headers",
                           max_files_per_trigger)
    lines = table_stream(spark, lines_source or table_glob(base_dir, "order_lines"), "order_lines",
                         max_files_per_trigger)
    out = f"{root}/active"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    builder = active_customer_stream(headers, lines, as_of).writeStream.outputMode("append").foreachBatch(write_batch)
    run_available(builder, f"{root}/checkpoint")
    return read_active(spark, out)


def read_active(spark: SparkSession, out: str) -> DataFrame:
    if not path_exists(spark, out):  # no batch has been written yet
        return spark.createDataFrame([], "customer_id string, store_id string")
    return spark.read.parquet(out).select(*KEY).distinct()
