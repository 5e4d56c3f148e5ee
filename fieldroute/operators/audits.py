"""Data-quality audits over the raw ERP extract.

Each audit is an aggregation or anti join keyed on the columns in question, so it
runs over the whole extract in one pass and never gathers rows on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldroute.functions.columns import as_date, customer_key, is_blank
from fieldroute.operators.orders import KEY
from fieldroute.sources.tables import MASTER_BRANCH, ORDER_BRANCH, trim_text


def order_date_audit(headers: DataFrame, as_of) -> DataFrame:
    """Header rows whose order date is blank, malformed, not a real day, or after ``as_of``."""
    text = F.trim("order_date")
    parsed = F.try_to_date(text, "yyyyMMdd")
    eight = text.rlike(r"^[0-9]{8}$")
    reason = (F.when(F.coalesce(text, F.lit("")) == "", "blank")
              .when(~eight, "malformed")
              .when(parsed.isNull(), "invalid")
              .when(parsed > F.lit(as_date(as_of)), "future"))
    return headers.select("recno", F.trim("branch").alias("branch"), F.trim("order_id").alias("order_id"),
                          "order_date", reason.alias("reason"), is_blank("deleted").alias("live")) \
        .filter(F.col("reason").isNotNull())


def orphan_order_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines with no header of the same trimmed branch and order number, in any state."""
    h = headers.select(F.trim("branch").alias("branch"), F.trim("order_id").alias("order_id")).distinct()
    ln = lines.select("recno", F.trim("branch").alias("branch"), F.trim("order_id").alias("order_id"),
                      F.trim("product_id").alias("product_id"), "amount",
                      (~is_blank("invoice_id")).alias("invoiced"), (~is_blank("deleted")).alias("deleted"))
    return ln.join(h, ["branch", "order_id"], "left_anti").select(
        "recno", "branch", "order_id", "product_id", "amount", "invoiced", "deleted")


def cross_branch_order_ids(headers: DataFrame) -> DataFrame:
    """Order numbers held by more than one header row, in one branch or several."""
    h = headers.select(F.trim("order_id").alias("order_id"), F.trim("branch").alias("branch"),
                       is_blank("deleted").alias("_live"), customer_key(F.col("customer_id"), F.col("store_id")).alias("_c"))
    g = h.groupBy("order_id").agg(
        F.array_sort(F.collect_set("branch")).alias("branches"), F.count(F.lit(1)).alias("header_rows"),
        F.count(F.when(F.col("_live"), 1)).alias("live_rows"), F.array_sort(F.collect_set("_c")).alias("customers"))
    return g.filter(F.col("header_rows") > 1)


def late_order_rows(headers: DataFrame, min_delay_days: int = 7) -> DataFrame:
    """Live branch-01 headers with a valid date whose row was written ``min_delay_days`` or more later."""
    h = trim_text(headers, keep_raw=())
    day = F.when(F.col("order_date").rlike(r"^[0-9]{8}$"), F.try_to_date("order_date", "yyyyMMdd"))
    h = h.filter((F.col("deleted") == "") & (F.col("branch") == ORDER_BRANCH)).withColumn("order_day", day) \
        .filter(F.col("order_day").isNotNull())
    delay = F.datediff(F.to_date("row_stamp"), F.col("order_day"))
    return h.select("recno", "order_id", *KEY, F.col("order_day").alias("order_date"), "row_stamp",
                    delay.cast("int").alias("delay_days")).filter(F.col("delay_days") >= min_delay_days)


def duplicate_customer_records(customers: DataFrame) -> DataFrame:
    """Trimmed customer keys held by several master rows, with live counts, branches and names."""
    c = customers.select(F.trim("customer_id").alias("customer_id"), F.trim("store_id").alias("store_id"),
                         F.trim("branch").alias("branch"), F.trim("name").alias("name"),
                         (is_blank("deleted") & is_blank("branch")).alias("_live"))
    g = c.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_live"), 1)).alias("live_rows"),
                            F.array_sort(F.collect_set("branch")).alias("branches"),
                            F.array_sort(F.collect_set("name")).alias("names"))
    return g.filter(F.col("rows") > 1)


def live_flag(table: str) -> F.Column:
    branch = ORDER_BRANCH if table in ("order_headers", "order_lines") else MASTER_BRANCH
    return (F.col("deleted") == "") & (F.col("branch") == branch)


MASTER_KEYS = {"customer_master": KEY, "rep_master": ["rep_id"], "product_master": ["product_id"]}


def quarantine_reasons(table: str, df: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Normalized rows of one ERP table with a ``live`` flag and the quarantine ``reason`` (null if clean).

    Headers: order date is not a valid yyyyMMdd day. Lines: no header with the same
    branch and order number. Masters: a live row whose key has another live row.
    """
    t = trim_text(df).withColumn("live", live_flag(table))
    if table == "order_headers":
        day = F.when(F.col("order_date").rlike(r"^[0-9]{8}$"), F.try_to_date("order_date", "yyyyMMdd"))
        return t.withColumn("order_day", day).withColumn(
            "reason", F.when(F.col("order_day").isNull(), F.lit("invalid_order_date")))
    if table == "order_lines":
        h = trim_text(headers.select("branch", "order_id")).distinct().withColumn("_has_header", F.lit(True))
        return t.join(h, ["branch", "order_id"], "left").withColumn(
            "reason", F.when(F.col("_has_header").isNull(), F.lit("no_header"))).drop("_has_header")
    keys = MASTER_KEYS[table]
    live_counts = t.filter("live").groupBy(*keys).agg(F.count(F.lit(1)).alias("_live_rows"))
    return t.join(live_counts, keys, "left").withColumn(
        "reason", F.when(F.col("live") & (F.col("_live_rows") > 1), F.lit("duplicate_live_key"))).drop("_live_rows")


def ingest_report(checked: dict[str, DataFrame]) -> DataFrame:
    """Rows read, live and quarantined per table."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
                    F.count(F.when(F.col("live"), 1)).alias("rows_live"),
                    F.count(F.col("reason")).alias("rows_invalid"))
             for name, df in checked.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
