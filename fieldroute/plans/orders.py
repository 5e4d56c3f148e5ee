"""Order-level jobs: invoiced items, order totals, customer metrics, activity and ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldroute import DEFAULT_AS_OF
from fieldroute.functions.columns import count_few
from fieldroute.operators import orders as O
from fieldroute.session import materialize
from fieldroute.sources.tables import Tables

KEY = O.KEY
DEFAULT_MONTHS = O.month_range("2025-08", "2026-07")


def invoiced_order_items(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live invoiced branch-01 lines of the 12 months up to ``as_of`` with their header's customer, rep and date."""
    t = Tables(spark, base_dir)
    return O.invoiced_order_items(t.order_headers, t.order_lines, as_of)


def order_totals(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, order and rep: order date, invoiced value and distinct products."""
    return O.order_totals(invoiced_order_items(spark, base_dir, as_of))


def customer_metrics_12m(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer across all reps: 12-month revenue, monthly average, mean mix, orders, last order."""
    return O.customer_metrics(order_totals(spark, base_dir, as_of))


def active_customers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers with an invoiced line on an order dated in the 120 days up to ``as_of``."""
    t = Tables(spark, base_dir)
    items = O.invoiced_order_items(t.order_headers, t.order_lines, as_of)
    return O.active_customers(items, as_of)


def latest_owner(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per active customer, the rep of its latest order in the 120-day window (higher number wins a tie)."""
    return O.latest_owner(order_totals(spark, base_dir, as_of), as_of)


def uninvoiced_orders(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders still waiting for an invoice on some line, with open value and age, for reps to chase."""
    t = Tables(spark, base_dir)
    return O.uninvoiced_orders(t.order_headers, t.order_lines, as_of)


def customer_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoiced revenue, orders and distinct products per customer and calendar month, whole history."""
    t = Tables(spark, base_dir)
    items = O.order_items(t.order_headers, t.order_lines, as_of=None)
    return (items.withColumn("month", F.date_format("order_date", "yyyy-MM"))
            .groupBy(*KEY, "month")
            .agg(F.sum("amount").alias("revenue"), F.count_distinct("order_id").alias("order_count"),
                 count_few("product_id").alias("distinct_products")))


def monthly_owner_history(spark: SparkSession, base_dir: str, months: list[str] | None = None) -> DataFrame:
    """The owning rep of every active customer at each month end, and whether it changed.

    Each invoiced item is tagged with the month ends whose activity window holds it (at
    most five), so all months are resolved in one aggregation. Items are read
    over the 12 months before the earliest month end through the last one.
    """
    months = months or DEFAULT_MONTHS
    ends = O.month_ends(months)
    t = Tables(spark, base_dir)
    h = O.live_headers(t.order_headers).filter(
        F.col("order_day").between(F.date_sub(F.lit(min(ends)), O.ACTIVE_DAYS), F.lit(max(ends))))
    items = _items_from(h, t.order_lines)
    # Items are tagged, not order totals: an order number used again later still counts at the earlier month end.
    tagged = O.tag_month_ends(items, "order_date", months, O.ACTIVE_DAYS)
    owners = (tagged.groupBy("month", *KEY).agg(F.max(F.struct("order_date", "order_id", "rep_id")).alias("_o"))
              .select("month", *KEY, F.col("_o.rep_id").alias("rep_id"), F.col("_o.order_id").alias("order_id"),
                      F.col("_o.order_date").alias("order_date")))
    # Read twice below (this month and the month before); materialized so the orders are aggregated once.
    owners = materialize(owners)
    nxt = {m: n for m, n in zip(months, months[1:])}
    shift = F.create_map(*[x for m, n in nxt.items() for x in (F.lit(m), F.lit(n))]) if nxt else None
    if shift is None:
        return owners.withColumn("changed", F.lit(None).cast("boolean"))
    prev = owners.select(F.element_at(shift, F.col("month")).alias("month"), *KEY,
                         F.col("rep_id").alias("prev_rep")).filter(F.col("month").isNotNull())
    out = owners.join(prev, ["month", *KEY], "left")
    return out.select("month", *KEY, "rep_id", "order_id", "order_date",
                      F.when(F.col("prev_rep").isNull(), F.lit(None).cast("boolean"))
                      .otherwise(F.col("prev_rep") != F.col("rep_id")).alias("changed"))


def _items_from(live_headers: DataFrame, lines: DataFrame) -> DataFrame:
    h = live_headers.select("branch", "order_id", *KEY, "rep_id", F.col("order_day").alias("order_date"))
    ln = O.invoiced_lines(lines).select("branch", "order_id", "product_id", "amount")
    return h.join(ln, ["branch", "order_id"], "inner")


def new_and_lapsed_customers(spark: SparkSession, base_dir: str, months: list[str] | None = None) -> DataFrame:
    """Per month end, customers who became active and who stopped being active since the previous month end."""
    months = months or DEFAULT_MONTHS
    before_of = {O.previous_month(m): m for m in months}
    all_months = sorted({*before_of, *months})
    ends = O.month_ends(all_months)
    t = Tables(spark, base_dir)
    h = O.live_headers(t.order_headers).filter(
        F.col("order_day").between(F.date_sub(F.lit(min(ends)), O.ACTIVE_DAYS), F.lit(max(ends))))
    days = _items_from(h, t.order_lines).select(*KEY, "order_date").distinct()
    active = O.tag_month_ends(days, "order_date", all_months, O.ACTIVE_DAYS).select("month", *KEY).distinct()
    shift = F.create_map(*[x for m, n in before_of.items() for x in (F.lit(m), F.lit(n))])
    now = active.filter(F.col("month").isin(months)).select("month", *KEY, F.lit(1).alias("now"), F.lit(0).alias("before"))
    before = active.select(F.element_at(shift, F.col("month")).alias("month"), *KEY, F.lit(0).alias("now"),
                           F.lit(1).alias("before")).filter(F.col("month").isNotNull())
    flags = now.unionByName(before).groupBy("month", *KEY).agg(F.max("now").alias("now"), F.max("before").alias("before"))
    return flags.filter(F.col("now") != F.col("before")).select(
        "month", *KEY, F.when(F.col("now") == 1, "new").otherwise("lapsed").alias("status"))


def rep_month_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per selling rep and calendar month over the whole history: invoiced revenue, orders, distinct
    buying customers and distinct products, the sales side of each rep's month (blank rep included)."""
    t = Tables(spark, base_dir)
    items = O.order_items(t.order_headers, t.order_lines, as_of=None).withColumn("month", F.date_format("order_date", "yyyy-MM"))
    sold = materialize(items.groupBy("rep_id", "month", *KEY, "order_id", "product_id").agg(F.sum("amount").alias("amount")))
    by_month = sold.groupBy("rep_id", "month")
    totals = by_month.agg(F.sum("amount").alias("revenue"), F.count_distinct("order_id").alias("orders"), count_few("product_id").alias("products"))
    buyers = by_month.agg(F.count_distinct(*KEY).alias("customers"))
    both = totals.unionByName(buyers, allowMissingColumns=True).groupBy("rep_id", "month")
    return both.agg(F.max("revenue").cast("decimal(28,2)").alias("revenue"), *[F.max(c).alias(c) for c in ("orders", "customers", "products")])
