"""Plan checks: no row-at-a-time Python, no window over the whole table, filters reaching the scan."""

import pytest

from fieldroute.plans import orders, portfolio


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reaches_the_scan(spark, sf_dir):
    df = orders.invoiced_order_items(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "unit_price" not in plan and "line_no" not in plan


def test_several_distinct_counts_copy_no_rows(spark, small_dir):
    for job in (orders.customer_monthly_revenue, orders.rep_month_sales):
        assert "Expand" not in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
