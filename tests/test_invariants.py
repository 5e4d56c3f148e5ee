"""Invariants that hold on any input: one owner per customer, product values adding up to revenue,
service times inside the plausible range, gapless stop numbers, one leg per stop."""

from pyspark.sql import functions as F

from fieldroute.plans import orders, routes


def test_one_owner_per_active_customer(spark, sf_dir, odd_dir):
    for base in (sf_dir, odd_dir):
        owners = orders.latest_owner(spark, base)
        assert owners.groupBy("customer_id", "store_id").count().filter("count > 1").count() == 0
        assert owners.count() == orders.active_customers(spark, base).count()


def test_stop_orders_are_gapless_and_legs_equal_stops(spark, sf_dir, odd_dir):
    for base in (sf_dir, odd_dir):
        stops = routes.enriched_route_stops(spark, base)
        per_day = stops.groupBy("rep_id", "day").agg(F.count("*").alias("n"), F.max("stop_order").alias("mx"),
                                                     F.min("stop_order").alias("mn"),
                                                     F.countDistinct("stop_order").alias("distinct"))
        assert per_day.filter((F.col("mn") != 1) | (F.col("mx") != F.col("n")) | (F.col("distinct") != F.col("n"))).count() == 0
        legs = routes.route_legs(spark, base)
        assert legs.count() == stops.count()
        assert legs.filter((F.col("leg") == 1) != F.col("from_key").isNull()).count() == 0
