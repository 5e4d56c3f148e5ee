"""Forecasts and month plans: their laws on the tables, held-out error and travel, and small hand-made cases."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldroute.operators.forecast import revenue_forecast
from fieldroute.plans import portfolio, routes
from fieldroute.sources.tables import Tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(data_root(), "sf0.1")


def km(a, b):
    (p, x), (q, y) = [tuple(map(math.radians, z)) for z in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_forecast_of_no_orders_and_of_returns(spark):
    schema = "customer_id string, store_id string, order_date date, amount decimal(18,2)"
    assert revenue_forecast(spark.createDataFrame([], schema), "2026-04-30").count() == 0
    returned = spark.createDataFrame([("A", "1", dt.date(2026, 4, 1), -5), ("B", "1", dt.date(2026, 5, 1), 9)], "a string, b string, c date, d int")
    rows = revenue_forecast(returned.toDF("customer_id", "store_id", "order_date", "amount"), "2026-04-30").collect()
    assert [(r[0], float(r["recent_revenue"]), r["expected_revenue"]) for r in rows] == [("A", -5.0, 0.0)]


def test_month_plan_visits_everyone_once_and_travels_little(spark, large_dir, tmp_path):
    got = routes.optimized_month_plan(spark, large_dir, root=str(tmp_path)).collect()
    points = {tuple(r["customer_key"].split("_")): r for r in routes.customer_points(spark, large_dir).collect() if r["coordinate_in_range"]}
    assert Counter((r["customer_id"], r["store_id"]) for r in got) == Counter(dict.fromkeys(points, 1))
    homes = {r["rep_id"]: None if r["home_is_default"] else (r["home_lat"], r["home_lon"]) for r in
             routes.RouteInputs(Tables(spark, large_dir), "2026-07-20").homes().collect()}
    days = {r["day"] for r in routes.business_days(spark, large_dir, ["2026-08"]).collect()}
    place = lambda r: (points[r["customer_id"], r["store_id"]]["lat"], points[r["customer_id"], r["store_id"]]["lon"])

    def legs(rep, stops):
        start = homes[rep] or tuple(np.mean(stops, axis=0))
        return [km(a, b) for a, b in zip([start, *stops], stops)]

    planned, sizes = defaultdict(list), Counter(r["rep_id"] for r in got)
    for r in sorted(got, key=lambda r: r["position"]):
        planned[r["rep_id"], r["day"]].append(r)
    limit = {rep: max(10, math.ceil(n / len(days))) for rep, n in sizes.items()}
    for (rep, day), stops in planned.items():
        assert day in days and len(stops) <= limit[rep] and [r["position"] for r in stops] == list(range(1, len(stops) + 1))
        assert [r["leg_km"] for r in stops] == pytest.approx(legs(rep, [place(r) for r in stops]), abs=1e-6)
    ranked = defaultdict(list)
    for r in sorted(portfolio.customer_portfolio(spark, large_dir).collect(), key=lambda r: r["rank"]):
        if (r["customer_id"], r["store_id"]) in points:
            ranked[r["rep_id"]].append(place(r))
    by_rank = sum(sum(legs(rep, stops[i:i + limit[rep]])) for rep, stops in ranked.items() for i in range(0, len(stops), limit[rep]))
    share = sum(r["leg_km"] for r in got) / by_rank
    print("travel against rank order:", share)
    assert share <= 0.4
    stored = routes.read_routes(spark, str(tmp_path), "2026-08")
    assert stored.count() == len(got)
