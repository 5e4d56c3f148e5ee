"""Territories: region lookup, viewer entitlements, summaries and route starting points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldroute.functions.columns import territory_key
from fieldroute.sources.tables import MASTER_BRANCH, trim_text

# Starting point used when a territory has no home on file (latitude, longitude in degrees).
DEFAULT_HOME = (-20.5386, -47.4005)

ROLES = ("management", "regional", "rep")


def region_lookup(profiles: DataFrame) -> DataFrame:
    """Folded territory key to region; when several rows fold to one key the smallest region is used."""
    return (profiles.select(territory_key("region_key").alias("territory_key"), "region")
            .groupBy("territory_key").agg(F.min("region").alias("region")))


def rep_regions(directory: DataFrame, profiles: DataFrame) -> DataFrame:
    """The region of each directory rep by accent- and case-folded territory; null when none matches."""
    reps = directory.select("rep_id", "territory", territory_key("territory").alias("territory_key"))
    return reps.join(region_lookup(profiles), "territory_key", "left").select(
        "rep_id", "territory", "territory_key", "region")


def visible_territories(reps_with_region: DataFrame, viewers: DataFrame, parts: int = 64) -> DataFrame:
    """(viewer, rep) pairs each viewer may see.

    Every viewer gets one scope key and every rep offers the three keys it can be
    seen through (everyone, its region, its code), so the entitlement is a single
    equi-join instead of a condition evaluated over all viewer and rep pairs. All
    reps share the key for everyone, and many share a region, so such keys are split into ``parts``
    by rep: a viewer looks in each part, and no task meets all reps of a key.
    """
    v = viewers.select("viewer_id", "role", F.col("region").alias("viewer_region"),
                       F.trim("rep_id").alias("viewer_rep"))
    scope = (F.when(F.col("role") == "management", F.lit("*"))
             .when((F.col("role") == "regional") & F.col("viewer_region").isNotNull(),
                   F.concat(F.lit("region:"), F.col("viewer_region")))
             .when((F.col("role") == "rep") & F.col("viewer_rep").isNotNull(),
                   F.concat(F.lit("rep:"), F.col("viewer_rep"))))
    every_part = F.when(F.col("role") == "rep", F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(parts - 1)))
    v = v.withColumn("scope", scope).filter(F.col("scope").isNotNull()).withColumn("part", F.explode(every_part))
    part = F.pmod(F.hash("rep_id"), F.lit(parts))

    def offer(key, in_part):
        return F.struct(key.alias("scope"), in_part.alias("part"))

    offered = F.array(offer(F.lit("*"), part), offer(F.concat(F.lit("region:"), F.col("region")), part),
                      offer(F.concat(F.lit("rep:"), F.col("rep_id")), F.lit(0)))
    r = reps_with_region.select("rep_id", "territory", "region", F.inline(offered)).filter(F.col("scope").isNotNull())
    return v.join(r, ["scope", "part"], "inner").select("viewer_id", "role", "rep_id", "territory", "region")


def territory_summary(visible: DataFrame, directory: DataFrame) -> DataFrame:
    """Per viewer, each visible rep with name, region and customer count, ranked by rep code."""
    d = directory.select("rep_id", "rep_name", "customer_count")
    w = Window.partitionBy("viewer_id").orderBy("rep_id")
    return visible.join(d, "rep_id", "left").select(
        "viewer_id", "rep_id", "territory", "rep_name", "region",
        F.coalesce("customer_count", F.lit(0).cast("long")).alias("customer_count"),
        F.row_number().over(w).alias("rank"))


def rep_home_assignment(directory: DataFrame, profiles: DataFrame, default_home=DEFAULT_HOME) -> DataFrame:
    """Each rep's route starting point: its territory's home, else the default point, with the planner label."""
    homes = profiles.filter(F.col("home_lat").isNotNull() & F.col("home_lon").isNotNull()).select(
        F.trim("territory").alias("territory"), "home_name", "home_lat", "home_lon", F.lit(True).alias("_found"))
    j = directory.select("rep_id", "territory").join(homes, "territory", "left")
    found = F.col("_found").isNotNull()
    home_name = F.when(found, F.col("home_name"))
    return j.select(
        "rep_id", "territory", home_name.alias("home_name"),
        F.when(found, F.col("home_lat")).otherwise(F.lit(default_home[0])).alias("home_lat"),
        F.when(found, F.col("home_lon")).otherwise(F.lit(default_home[1])).alias("home_lon"),
        (~found).alias("home_is_default"),
        F.when(home_name.isNotNull(), F.concat(home_name, F.lit(" ("), F.col("territory"), F.lit(")")))
        .otherwise(F.col("territory")).alias("label"))


def territory_key_collisions(reps: DataFrame, profiles: DataFrame) -> DataFrame:
    """Folded keys that several differently written territory names share."""
    r = trim_text(reps).filter((F.col("deleted") == "") & (F.col("branch") == MASTER_BRANCH)) \
        .select(F.col("territory").alias("name"))
    p1 = profiles.select(F.trim("territory").alias("name"))
    p2 = profiles.select(F.trim("region_key").alias("name"))
    names = r.unionByName(p1).unionByName(p2).filter(F.col("name").isNotNull()).distinct() \
        .withColumn("territory_key", territory_key("name"))
    g = names.groupBy("territory_key").agg(F.array_sort(F.collect_set("name")).alias("names")) \
        .filter(F.size("names") >= 2)
    regions = profiles.select(territory_key("region_key").alias("territory_key"), "region") \
        .filter(F.col("region").isNotNull()) \
        .groupBy("territory_key").agg(F.array_sort(F.collect_set("region")).alias("regions"))
    return g.join(regions, "territory_key", "left").select(
        "territory_key", "names", F.coalesce("regions", F.array().cast("array<string>")).alias("regions"))
