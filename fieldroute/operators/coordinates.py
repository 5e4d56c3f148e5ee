"""Typed customer coordinates: parsing, classification and the planner's map points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldroute.functions.columns import coordinate, customer_key, round_half_up_long, strict_coordinate

# Expected area of customer locations, in degrees (latitude south to north, longitude west to east).
DEFAULT_BOX = {"lat_min": -34.0, "lat_max": 6.0, "lon_min": -74.0, "lon_max": -34.0}


def in_box(lat, lon, box: dict | None = None):
    b = box or DEFAULT_BOX
    return lat.between(b["lat_min"], b["lat_max"]) & lon.between(b["lon_min"], b["lon_max"])


def coordinate_status(lat_text: str, lon_text: str, box: dict | None = None) -> tuple:
    """(lat, lon, status) columns classifying typed coordinates, first matching rule wins."""
    lt, ln = F.trim(F.col(lat_text)), F.trim(F.col(lon_text))
    lat, lon = coordinate(lat_text), coordinate(lon_text)
    status = (F.when(F.coalesce(lt, F.lit("")) == "", "blank").when(F.coalesce(ln, F.lit("")) == "", "blank")
              .when((lt == "0") | (ln == "0"), "zero")
              .when(lat.isNull() | lon.isNull(), "unparsed")
              .when((lat == 0) | (lon == 0), "zero_value")
              .when(~in_box(lat, lon, box), "out_of_range")
              .when(F.col(lat_text).contains(",") | F.col(lon_text).contains(","), "comma")
              .otherwise("ok"))
    return lat, lon, status


def customer_points(snapshot: DataFrame, box: dict | None = None, keep_dropped: bool = False,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Mappable customers as planner points: parsed coordinates, rounded monthly revenue, class and mix.

    Rows whose latitude or longitude is not a dot-decimal number, is NaN or is 0 are
    dropped (or, with ``keep_dropped``, kept with ``drop_reason``); rows outside the
    box are kept and flagged.
    """
    lat, lon = strict_coordinate("latitude"), strict_coordinate("longitude")
    df = snapshot.withColumn("lat", lat).withColumn("lon", lon)
    unparsed = F.col("lat").isNull() | F.col("lon").isNull() | F.isnan("lat") | F.isnan("lon")
    zero = (F.col("lat") == 0) | (F.col("lon") == 0)
    df = df.withColumn("drop_reason", F.when(unparsed, "unparsed").when(zero, "zero"))
    out = df.select(
        "rep_id", customer_key().alias("customer_key"), *["customer_id", "store_id"], "name", "city", "lat", "lon",
        round_half_up_long(F.col("revenue_12m") / F.lit(12)).alias("monthly_revenue"),
        F.col("sales_class").alias("cls"), F.col("avg_mix").cast("double").alias("mix"),
        F.when(F.col("drop_reason").isNull(), in_box(F.col("lat"), F.col("lon"), box)).alias("coordinate_in_range"),
        "drop_reason", "latitude", "longitude", *extra)
    return out if keep_dropped else out.filter(F.col("drop_reason").isNull())


POINT_COLUMNS = ["rep_id", "customer_key", "name", "city", "lat", "lon", "monthly_revenue", "cls", "mix",
                 "coordinate_in_range"]
