"""Route plans: calendars, enriched stops, totals, legs, labels and exports for every rep at once.

A route day is one rep's ordered list of stops, so every per-day window here is
partitioned by (rep, day) and holds one day's stops. Calendars are generated per
rep with ``sequence`` and ``explode`` rather than by pairing reps with days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldroute.functions.columns import customer_key, day_label, local_timestamp, month_key, pt_br_grouping

EARTH_RADIUS_KM = 6371.0
NAME_LABEL_MAX = 26
ELLIPSIS = "…"


def month_first_days(months: list[str]) -> list[dt.date]:
    return [dt.date(int(m[:4]), int(m[5:7]), 1) for m in months]


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates of any scope; the calendar is a fixed, small table."""
    return F.broadcast(holidays.select("day").distinct())


def explode_business_days(df: DataFrame, months: list[str], holidays: DataFrame) -> DataFrame:
    """Each row of ``df`` once per business day (Monday to Friday, not a holiday) of ``months``."""
    firsts = F.array(*[F.lit(d) for d in month_first_days(months)])
    days = F.flatten(F.transform(firsts, lambda f: F.sequence(f, F.last_day(f))))
    out = df.withColumn("day", F.explode(days)).filter(F.weekday("day") < 5)
    return out.join(holiday_days(holidays), "day", "left_anti")


def business_days(spark, months: list[str], holidays: DataFrame) -> DataFrame:
    """Working days of ``months`` with month key and planner label."""
    seed = spark.range(1).select(F.lit(1).alias("_one"))
    days = explode_business_days(seed, months, holidays)
    return days.select(month_key("day").alias("month"), "day", day_label("day").alias("day_label"))


def normalized_stops(stops: DataFrame) -> DataFrame:
    return stops.select(F.trim("rep_id").alias("rep_id"), "day", "position", F.trim("customer_id").alias("customer_id"),
                        F.trim("store_id").alias("store_id"))


def enrich_stops(stops: DataFrame, points: DataFrame) -> DataFrame:
    """Stops on the rep's own mappable customers, renumbered 1.. per day by position."""
    s = normalized_stops(stops).withColumn("customer_key", customer_key())
    p = points.select("rep_id", "customer_key", "name", "city", "lat", "lon", "monthly_revenue", "mix", "cls")
    j = s.join(p, ["rep_id", "customer_key"], "inner")
    w = Window.partitionBy("rep_id", "day").orderBy("position", "customer_key")
    return j.select("rep_id", "day", F.row_number().over(w).alias("stop_order"), "customer_key", "name", "city",
                    "lat", "lon", "monthly_revenue", "mix", "cls")


def day_totals(enriched: DataFrame) -> DataFrame:
    """Per rep and day: stops and the sum of their already rounded monthly revenues."""
    return enriched.groupBy("rep_id", "day").agg(F.count(F.lit(1)).alias("stops"),
                                                 F.sum("monthly_revenue").cast("long").alias("revenue"))


def month_totals(enriched: DataFrame) -> DataFrame:
    """Per rep and month: days with a route and planned visits."""
    return enriched.groupBy("rep_id", month_key("day").alias("month")).agg(
        F.count_distinct("day").alias("route_days"), F.count(F.lit(1)).alias("visits"))


def route_calendar(reps: DataFrame, months: list[str], holidays: DataFrame, enriched: DataFrame) -> DataFrame:
    """Every business day of ``months`` for every rep, with its stop count and a has-route flag."""
    days = explode_business_days(reps.select("rep_id").distinct(), months, holidays)
    counts = day_totals(enriched).select("rep_id", "day", "stops")
    j = days.join(counts, ["rep_id", "day"], "left")
    stops = F.coalesce("stops", F.lit(0).cast("long"))
    return j.select("rep_id", "day", day_label("day").alias("day_label"), stops.alias("stops"),
                    (stops > 0).alias("has_route"))


def monthly_route_plan(calendar: DataFrame, enriched: DataFrame, homes: DataFrame) -> DataFrame:
    """The planner's month view: each business day's stops and revenue, with the month's totals."""
    dt_ = day_totals(enriched).select("rep_id", "day", "revenue")
    mt = month_totals(enriched)
    j = (calendar.join(dt_, ["rep_id", "day"], "left")
         .withColumn("month", month_key("day"))
         .join(mt, ["rep_id", "month"], "left")
         .join(homes.select("rep_id", "label"), "rep_id", "left"))
    revenue = F.coalesce("revenue", F.lit(0).cast("long"))
    return j.select("rep_id", "label", "day", "day_label", "stops", revenue.alias("revenue"),
                    pt_br_grouping(revenue).alias("revenue_text"),
                    F.coalesce("route_days", F.lit(0).cast("long")).alias("route_days"),
                    F.coalesce("visits", F.lit(0).cast("long")).alias("visits"))


def route_legs(enriched: DataFrame, homes: DataFrame) -> DataFrame:
    """n legs for a day of n stops: home to stop 1, then stop k-1 to stop k; no return leg."""
    w = Window.partitionBy("rep_id", "day").orderBy("stop_order")
    h = homes.select("rep_id", "home_lat", "home_lon")
    j = enriched.join(h, "rep_id", "left")
    prev_key, prev_lat, prev_lon = (F.lag(c).over(w) for c in ("customer_key", "lat", "lon"))
    first = F.col("stop_order") == 1
    return j.select("rep_id", "day", F.col("stop_order").alias("leg"),
                    F.when(first, F.lit(None).cast("string")).otherwise(prev_key).alias("from_key"),
                    F.when(first, F.col("home_lat")).otherwise(prev_lat).alias("from_lat"),
                    F.when(first, F.col("home_lon")).otherwise(prev_lon).alias("from_lon"),
                    F.col("customer_key").alias("to_key"), F.col("lat").alias("to_lat"),
                    F.col("lon").alias("to_lon"))


def great_circle_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM):
    """Haversine distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dlmb = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def leg_distances(legs: DataFrame) -> DataFrame:
    """Per rep and day: legs, total and longest great-circle kilometres."""
    km = great_circle_km(F.col("from_lat"), F.col("from_lon"), F.col("to_lat"), F.col("to_lon"))
    return legs.withColumn("km", km).groupBy("rep_id", "day").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("km").alias("km"), F.max("km").alias("longest_km"))


def _tie_up_tenths_of_thousandths(n):
    """Tenths of ``n / 1000`` rounded to nearest with ties up, judged on the exact double value.

    Only n ending in 50 is a tie in decimal terms; whether the double nearest n/1000
    lies at or above that tie is decided exactly with Dekker's product split.
    """
    d = n.cast("double") / F.lit(1000.0)
    split = F.lit(134217729.0) * d
    hi = split - (split - d)
    lo = d - hi
    prod = d * F.lit(1000.0)
    err = (hi * F.lit(1000.0) - prod) + lo * F.lit(1000.0)
    at_or_above = ((prod - n.cast("double")) + err) >= 0
    base = F.floor(n / F.lit(100)).cast("long")
    rem = n - base * 100
    return base + F.when(rem > 50, 1).when((rem == 50) & at_or_above, 1).otherwise(0)


def sheet_labels(enriched: DataFrame) -> DataFrame:
    """Printable route-sheet columns: shortened name, compact revenue and class badge."""
    name = F.coalesce(F.col("name"), F.lit(""))
    name_label = F.when(F.char_length(name) <= NAME_LABEL_MAX, name) \
        .otherwise(F.concat(F.substring(name, 1, NAME_LABEL_MAX - 1), F.lit(ELLIPSIS)))
    n = F.col("monthly_revenue")
    tenths = _tie_up_tenths_of_thousandths(n)
    compact = F.concat((tenths / 10).cast("long").cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit("k"))
    revenue_label = F.when(n <= 999, n.cast("string")).otherwise(compact)
    cls_label = F.when(F.coalesce(F.trim("cls"), F.lit("")) == "", F.lit("?")).otherwise(F.col("cls"))
    return enriched.select("rep_id", "day", "stop_order", name_label.alias("name_label"),
                           revenue_label.alias("revenue_label"), cls_label.alias("cls_label"))


def export_documents(enriched: DataFrame, homes: DataFrame, exported_at) -> DataFrame:
    """One document per rep and month: metadata and, per route day, the ordered stops."""
    stop = F.struct(F.col("stop_order").alias("ordem"), F.col("customer_key").alias("id"), F.col("name").alias("nome"),
                    F.col("city").alias("cidade"), "lat", "lon", F.col("monthly_revenue").alias("fatMediaMes"),
                    "mix", "cls")
    per_day = (enriched.withColumn("month", month_key("day"))
               .groupBy("rep_id", "month", "day").agg(F.array_sort(F.collect_list(stop)).alias("stops")))
    per_month = per_day.groupBy("rep_id", "month").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.date_format("day", "yyyy-MM-dd"), F.col("stops")))))
        .alias("rotas"),
        F.count(F.lit(1)).alias("total_days"), F.sum(F.size("stops")).cast("long").alias("total_visits"))
    stamp = F.date_format(local_timestamp(exported_at), "yyyy-MM-dd'T'HH:mm:ss.SSS")
    h = homes.select("rep_id", "label", "home_lat", "home_lon")
    j = per_month.join(h, "rep_id", "left")
    meta = F.struct(F.col("label").alias("setor"), F.col("month").alias("mes"), stamp.alias("exportadoEm"),
                    F.col("total_days").alias("totalDias"), F.col("total_visits").alias("totalVisitas"),
                    F.struct(F.col("home_lat").alias("lat"), F.col("home_lon").alias("lon")).alias("home"))
    return j.select("rep_id", "month", meta.alias("meta"), "rotas")


def coverage(enriched: DataFrame, portfolio_sizes: DataFrame) -> DataFrame:
    """Per rep and month: portfolio size, distinct planned customers, customers on several days, share."""
    e = enriched.withColumn("month", month_key("day"))
    per_key = e.groupBy("rep_id", "month", "customer_key").agg(F.count_distinct("day").alias("_days"))
    g = per_key.groupBy("rep_id", "month").agg(F.count(F.lit(1)).alias("planned"),
                                               F.count(F.when(F.col("_days") > 1, 1)).alias("repeated"))
    j = g.join(portfolio_sizes, "rep_id", "left")
    portfolio = F.coalesce("portfolio", F.lit(0).cast("long"))
    return j.select("rep_id", "month", portfolio.alias("portfolio"), "planned", "repeated",
                    (F.col("planned") / portfolio).alias("share"))


def draft_month_plan(numbered_points: DataFrame, month_days: DataFrame) -> DataFrame:
    """Deals each rep's numbered customers round-robin over the month's business days.

    ``numbered_points`` has (rep_id, r, customer_id, store_id); ``month_days`` has
    (day_no, day) for the month's D business days. Customer r goes to day
    ((r - 1) mod D) + 1 at position ceil(r / D).
    """
    days_in_month = month_days.count()  # one number: business days of one month, at most 23
    if days_in_month == 0:
        return numbered_points.select("rep_id", F.lit(None).cast("date").alias("day"),
                                      F.lit(None).cast("int").alias("position"), "customer_id", "store_id").limit(0)
    p = numbered_points.withColumn("day_no", ((F.col("r") - 1) % days_in_month) + 1) \
        .withColumn("position", F.ceil(F.col("r") / F.lit(days_in_month)).cast("int"))
    return p.join(F.broadcast(month_days), "day_no", "inner").select(
        "rep_id", "day", "position", "customer_id", "store_id")
