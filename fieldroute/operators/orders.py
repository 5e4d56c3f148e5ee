"""Orders: live invoiced items, per-order totals, customer metrics, activity and ownership.

The shape follows the sales query it replaces: lines are reduced to orders and
orders to customers before any master-data join, so every shuffle after the
first carries at most one row per order or per customer, and each aggregation
combines map-side first (a key account with a large share of all orders costs
no more than any other customer).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldroute.functions.columns import as_date, erp_date, exact_mean, is_blank, monthly_average
from fieldroute.sources.tables import ORDER_BRANCH, trim_text

KEY = ["customer_id", "store_id"]
METRIC_MONTHS = 12
ACTIVE_DAYS = 120


def window_bounds(as_of, months: int | None = None, days: int | None = None) -> tuple[Column, Column]:
    """Inclusive bounds ending on ``as_of``: ``months`` back (Spark ``add_months``) or ``days`` back."""
    end = F.lit(as_date(as_of))
    if months is not None:
        return F.add_months(end, -months), end
    return F.date_sub(end, days), end


def normalized_headers(headers: DataFrame) -> DataFrame:
    """Order headers with text trimmed and ``order_day`` parsed from the ``yyyyMMdd`` text."""
    return trim_text(headers, keep_raw=("order_date",)).withColumn("order_day", erp_date("order_date"))


def normalized_lines(lines: DataFrame) -> DataFrame:
    return trim_text(lines)


def live_headers(headers: DataFrame, branch: str = ORDER_BRANCH) -> DataFrame:
    """Live (not soft-deleted) headers of one branch with a valid order date."""
    h = normalized_headers(headers)
    return h.filter((F.col("deleted") == "") & (F.col("branch") == branch) & F.col("order_day").isNotNull())


def invoiced_lines(lines: DataFrame) -> DataFrame:
    """Live lines that carry an invoice number; the rest of a partly invoiced order still counts."""
    ln = normalized_lines(lines)
    return ln.filter((F.col("deleted") == "") & ~is_blank("invoice_id"))


def order_items(headers: DataFrame, lines: DataFrame, as_of=None, months: int | None = METRIC_MONTHS,
                branch: str = ORDER_BRANCH) -> DataFrame:
    """Live invoiced lines joined to their live header on (branch, order_id).

    With ``as_of`` only headers dated in the ``months`` up to ``as_of`` (both ends
    inclusive) count; without it the whole history does. The join is on branch and
    number because the same number exists in both branches.
    """
    h = live_headers(headers, branch)
    if as_of is not None:
        start, end = window_bounds(as_of, months=months)
        h = h.filter(F.col("order_day").between(start, end))
        if "order_month" in headers.columns:
            # Headers laid out by order month: name the months of the window so whole folders are skipped.
            end_day = as_date(as_of)
            total = end_day.year * 12 + end_day.month - 1 - (months or 0)
            first = f"{total // 12:04d}-{total % 12 + 1:02d}"
            h = h.filter(F.col("order_month").between(first, end_day.strftime("%Y-%m")))
    h = h.select(F.col("recno").alias("header_recno"), "branch", "order_id", *KEY, "rep_id",
                 F.col("order_day").alias("order_date"))
    ln = invoiced_lines(lines).select(F.col("recno").alias("line_recno"), "branch", "order_id", "product_id",
                                      "quantity", "amount")
    items = h.join(ln, ["branch", "order_id"], "inner")
    return items.select("header_recno", "line_recno", "order_id", *KEY, "rep_id", "order_date", "product_id",
                        "quantity", "amount")


def invoiced_order_items(headers: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """The 12-month invoiced items, the shared base of the portfolio and product-mix jobs."""
    return order_items(headers, lines, as_of, METRIC_MONTHS)


def order_products(items: DataFrame) -> DataFrame:
    """One row per customer, order, rep and product, with the columns that order and product totals are made of.

    These rows can stand for ``items`` in both; ``lines`` counts the items behind each.
    """
    return items.groupBy(*KEY, "order_id", "rep_id", "product_id").agg(
        F.max("order_date").alias("order_date"), F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("quantity").cast("decimal(28,2)").alias("quantity"), F.count(F.lit(1)).alias("lines"))


def order_totals(items: DataFrame) -> DataFrame:
    """Per (customer, store, order, rep): latest date, exact value and distinct products."""
    return (items.groupBy(*KEY, "order_id", "rep_id")
            .agg(F.max("order_date").alias("order_date"),
                 F.sum("amount").cast("decimal(28,2)").alias("order_value"),
                 F.count_distinct("product_id").alias("distinct_products")))


def metric_columns() -> list[Column]:
    """Aggregates of customer metrics over order-total rows."""
    return [
        F.sum("order_value").cast("decimal(28,2)").alias("revenue_12m"),
        F.sum("distinct_products").alias("_mix_total"),
        F.count(F.lit(1)).alias("order_count"),
        F.max("order_date").alias("last_order"),
    ]


def finish_metrics(df: DataFrame) -> DataFrame:
    return (df.withColumn("monthly_revenue", monthly_average("revenue_12m"))
            .withColumn("avg_mix", exact_mean("_mix_total", "order_count", 1, 8))
            .drop("_mix_total"))


METRIC_COLUMNS = ["revenue_12m", "monthly_revenue", "avg_mix", "order_count", "last_order"]


def customer_metrics(totals: DataFrame) -> DataFrame:
    """Per customer across all reps: revenue, revenue / 12, mean distinct products per order,
    order count and last order date. The divisor is always 12."""
    m = finish_metrics(totals.groupBy(*KEY).agg(*metric_columns()))
    return m.select(*KEY, *METRIC_COLUMNS)


def _owner_candidate(start: Column, end: Column) -> Column:
    """The order-total row as a comparable struct when it lies in the activity window."""
    return F.when(F.col("order_date").between(start, end),
                  F.struct(F.col("order_date"), F.col("order_id"), F.col("rep_id")))


def latest_owner(totals: DataFrame, as_of, days: int = ACTIVE_DAYS) -> DataFrame:
    """The rep of each customer's most recent order in the activity window.

    The latest date wins, then the higher order number. Computed as a max over a
    (date, order, rep) struct, a hash aggregate that combines map-side, rather than
    a window that would send all of a large customer's orders to one task.
    """
    start, end = window_bounds(as_of, days=days)
    owners = (totals.filter(F.col("order_date").between(start, end))
              .groupBy(*KEY).agg(F.max(F.struct("order_date", "order_id", "rep_id")).alias("_o")))
    return owners.select(*KEY, F.col("_o.rep_id").alias("rep_id"), F.col("_o.order_id").alias("order_id"),
                         F.col("_o.order_date").alias("order_date"))


def metrics_and_owner(totals: DataFrame, as_of, days: int = ACTIVE_DAYS) -> DataFrame:
    """Customer metrics and latest owner from one aggregation over 12-month order totals.

    Only customers with an order in the activity window have an owner; the rest are
    dropped. One shuffle on the customer key replaces two aggregations and a join.
    """
    start, end = window_bounds(as_of, days=days)
    agg = totals.groupBy(*KEY).agg(*metric_columns(), F.max(_owner_candidate(start, end)).alias("_o"))
    agg = finish_metrics(agg.filter(F.col("_o").isNotNull()))
    return agg.select(*KEY, F.col("_o.rep_id").alias("rep_id"), F.col("_o.order_id").alias("owner_order_id"),
                      F.col("_o.order_date").alias("owner_order_date"), *METRIC_COLUMNS)


def uninvoiced_orders(headers: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Orders dated up to ``as_of`` with live lines that have no invoice yet: open lines and value, invoiced lines and age.

    Lines are reduced to one row per order number before they meet the headers, so a
    line counts once for each header of its number.
    """
    is_open = is_blank("invoice_id")
    ln = normalized_lines(lines).filter((F.col("deleted") == "") & (F.col("branch") == ORDER_BRANCH))
    per_number = ln.groupBy("order_id").agg(
        F.count_if(is_open).alias("open_lines"), F.sum(F.when(is_open, F.col("amount"))).alias("open_value"),
        F.count_if(~is_open).alias("invoiced_lines")).filter("open_lines > 0")
    end = F.lit(as_date(as_of))
    h = live_headers(headers).filter(F.col("order_day") <= end).select("order_id", *KEY, "rep_id", "order_day")
    orders = h.join(per_number, "order_id").groupBy(*KEY, "order_id", "rep_id").agg(
        F.max("order_day").alias("order_date"), F.sum("open_lines").alias("open_lines"),
        F.coalesce(F.sum("open_value"), F.lit(0)).cast("decimal(28,2)").alias("open_value"),
        F.sum("invoiced_lines").alias("invoiced_lines"))
    return orders.withColumn("age_days", F.datediff(end, "order_date"))


def active_customers(items: DataFrame, as_of, days: int = ACTIVE_DAYS) -> DataFrame:
    """Distinct customers with an invoiced item dated in the ``days`` up to ``as_of``."""
    start, end = window_bounds(as_of, days=days)
    return items.filter(F.col("order_date").between(start, end)).select(*KEY).distinct()


def month_ends(months: list[str]) -> list[dt.date]:
    """Last calendar day of each ``yyyy-MM``."""
    out = []
    for m in months:
        y, mo = (int(x) for x in m.split("-"))
        nxt = dt.date(y + (mo == 12), mo % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
    return out


def month_range(first: str, last: str) -> list[str]:
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def previous_month(month: str) -> str:
    y, m = (int(x) for x in month.split("-"))
    return f"{y - 1:04d}-12" if m == 1 else f"{y:04d}-{m - 1:02d}"


def tag_month_ends(df: DataFrame, date_col: str, months: list[str], days: int) -> DataFrame:
    """Each row once per listed month whose end-of-month window ``[end - days, end]`` holds ``date_col``.

    The month ends form a literal array, so this is a projection plus explode:
    every month is evaluated in the same pass instead of one job per month.
    """
    ends = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(e).alias("month_end"))
                     for m, e in zip(months, month_ends(months))])
    tagged = df.withColumn("_me", F.explode(F.filter(
        ends, lambda e: (F.col(date_col) <= e["month_end"]) & (F.col(date_col) >= F.date_sub(e["month_end"], days)))))
    return tagged.withColumn("month", F.col("_me.month")).withColumn("month_end", F.col("_me.month_end")).drop("_me")
