"""Revenue to expect from each customer, learned from how earlier buying went on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldroute.functions.columns import as_date
from fieldroute.operators.orders import KEY, METRIC_MONTHS
from fieldroute.session import materialize

#: Upper ends of the groups of customers that share a factor: purchase days in 12 months, and days since the last one.
PURCHASE_DAYS = (2, 5, 10, 20)
DAYS_SINCE = (20, 45, 90)
#: Factors tried for each group.
FACTORS = [i / 10 for i in range(31)]


def _history(end: Column) -> Column:
    """Revenue and purchase days of the 12 months up to ``end``, and the days since the last purchase."""
    in_year = F.col("order_date").between(F.add_months(end, -METRIC_MONTHS), end)
    return F.struct(F.sum(F.when(in_year, F.col("revenue"))).cast("double").alias("revenue"), F.count_if(in_year).alias("days"),
                    F.datediff(end, F.max(F.when(in_year, F.col("order_date")))).alias("since"))


def _group(history: str) -> Column:
    days = sum(((F.col(f"{history}.days") > n).cast("int") for n in PURCHASE_DAYS), F.lit(0))
    since = sum(((F.col(f"{history}.since") > n).cast("int") for n in DAYS_SINCE), F.lit(0))
    return days * (len(DAYS_SINCE) + 1) + since


def revenue_forecast(items: DataFrame, as_of, months: int = 3) -> DataFrame:
    """Recent revenue of each customer, and the revenue to expect in the ``months`` after ``as_of``.

    A customer's pace is its revenue of 12 months, brought to ``months``. How much of it goes on depends on how often and
    how lately the customer bought, so customers are grouped by both. Each group's factor is the one that
    would have missed the last ``months`` least, in absolute terms, seen from their start. Items dated after ``as_of`` are ignored.
    """
    end = F.lit(as_date(as_of))
    start = F.add_months(end, -months)
    days = items.filter(F.col("order_date") <= end).groupBy(*KEY, "order_date").agg(F.sum("amount").alias("revenue"))
    recent = F.coalesce(F.sum(F.when(F.col("order_date") > start, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)")
    customers = materialize(days.groupBy(*KEY).agg(_history(end).alias("now"), _history(start).alias("before"), recent.alias("recent_revenue")))

    def pace(history: str) -> Column:
        return F.greatest(F.coalesce(f"{history}.revenue", F.lit(0.0)), F.lit(0.0)) * months / METRIC_MONTHS

    missed = [F.struct(F.sum(F.abs(F.col("recent_revenue").cast("double") - pace("before") * f)).alias("missed"), F.lit(f).alias("factor"))
              for f in FACTORS]
    learned = customers.filter("before.days > 0").groupBy(_group("before").alias("group")).agg(F.array_min(F.array(*missed)).alias("best"))
    current = customers.filter("now.days > 0").withColumn("group", _group("now"))
    # One row for each of twenty groups.
    return current.join(F.broadcast(learned), "group", "left").select(
        *KEY, "recent_revenue", (pace("now") * F.coalesce("best.factor", F.lit(1.0))).alias("expected_revenue"))
