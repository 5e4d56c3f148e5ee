"""Route-planning jobs: map points, calendars, enriched stops, totals, legs, labels and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldroute import DEFAULT_AS_OF
from fieldroute.functions.columns import customer_key, month_key
from fieldroute.operators import coordinates as CO
from fieldroute.operators import geo as G
from fieldroute.operators import portfolio as P
from fieldroute.operators import routes as RT
from fieldroute.operators import territories as TR
from fieldroute.operators import visits as V
from fieldroute.operators.ranking import rank_within
from fieldroute.plans.portfolio import DEFAULT_GENERATED_AT, build_portfolio, shared_portfolio
from fieldroute.session import materialize
from fieldroute.sources.output import current_version, mark_current, new_version_dir, scratch_dir, write_parquet
from fieldroute.sources.snapshots import read_snapshot, write_snapshot
from fieldroute.sources.tables import SCHEMAS, Tables, with_fields

DEFAULT_MONTHS = ["2026-06", "2026-07", "2026-08"]
DEFAULT_EXPORTED_AT = dt.datetime(2026, 7, 20, 18, 30, 0)


class RouteInputs:
    """The portfolio-derived inputs of the route jobs.

    Jobs that read the portfolio through several branches (points, homes, calendars)
    keep ``shared=True`` so it is computed once and materialized; a job with a single
    branch passes ``shared=False`` and skips the extra write.
    """

    def __init__(self, t: Tables, as_of, box: dict | None = None, ranked: bool = False, shared: bool = True):
        self.t, self.as_of, self.box = t, as_of, box
        self.portfolio = shared_portfolio(t, as_of, ranked=ranked) if shared else build_portfolio(t, as_of, ranked)
        self.ranked = ranked

    def points(self, keep_dropped: bool = False) -> DataFrame:
        extra = ("rank",) if self.ranked else ()
        snap = P.portfolio_snapshot(self.portfolio, DEFAULT_GENERATED_AT, extra=extra)
        if self.ranked:
            return CO.customer_points(snap.withColumnRenamed("rank", "_rank"), self.box, keep_dropped,
                                      extra=("_rank",))
        return CO.customer_points(snap, self.box, keep_dropped)

    def directory(self) -> DataFrame:
        return P.rep_directory(self.portfolio)

    def enriched(self) -> DataFrame:
        return RT.enrich_stops(self.t.route_stops, self.points())

    def homes(self) -> DataFrame:
        return TR.rep_home_assignment(self.directory(), self.t.territory_profiles)

    def own_homes(self) -> DataFrame:
        """Homes of the reps, null where the territory has none on file."""
        return self.homes().select("rep_id", *[F.when(~F.col("home_is_default"), F.col(c)).alias(c) for c in ("home_lat", "home_lon")])


def points(t: Tables, as_of, box: dict | None = None, keep_dropped: bool = False, ranked: bool = False) -> DataFrame:
    return RouteInputs(t, as_of, box, ranked, shared=False).points(keep_dropped)


def enriched(t: Tables, as_of) -> DataFrame:
    return RouteInputs(t, as_of, shared=False).enriched()


def customer_points(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, box: dict | None = None) -> DataFrame:
    """Mappable portfolio customers as route-planner points."""
    return points(Tables(spark, base_dir), as_of, box).select(*CO.POINT_COLUMNS)


def unmappable_customers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, box: dict | None = None) -> DataFrame:
    """Portfolio customers that cannot be mapped or lie outside the expected area, with the reason."""
    p = points(Tables(spark, base_dir), as_of, box, keep_dropped=True)
    reason = F.coalesce(F.col("drop_reason"), F.when(~F.col("coordinate_in_range"), F.lit("out_of_range")))
    return p.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "rep_id", "customer_id", "store_id", "latitude", "longitude", "reason")


def business_days(spark: SparkSession, base_dir: str, months: list[str] | None = None) -> DataFrame:
    """Working days of the months (Monday to Friday minus holidays) with the planner's day label."""
    return RT.business_days(spark, months or DEFAULT_MONTHS, Tables(spark, base_dir).holidays)


def enriched_route_stops(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Saved stops on the rep's own mappable customers, renumbered gaplessly per day."""
    return enriched(Tables(spark, base_dir), as_of)


def route_day_totals(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per rep and route day: stops and the sum of their rounded monthly revenues."""
    return RT.day_totals(enriched(Tables(spark, base_dir), as_of))


def route_month_totals(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per rep and month: days with a route and planned visits."""
    return RT.month_totals(enriched(Tables(spark, base_dir), as_of))


def _calendar(inputs: RouteInputs, months) -> DataFrame:
    return RT.route_calendar(inputs.directory(), months or DEFAULT_MONTHS, inputs.t.holidays, inputs.enriched())


def route_calendar(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, months: list[str] | None = None) -> DataFrame:
    """Every business day for every published rep with its stop count."""
    return _calendar(RouteInputs(Tables(spark, base_dir), as_of), months)


def monthly_route_plan(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                       months: list[str] | None = None) -> DataFrame:
    """Each rep's business days with stops, day revenue and month totals."""
    inputs = RouteInputs(Tables(spark, base_dir), as_of)
    return RT.monthly_route_plan(_calendar(inputs, months), inputs.enriched(), inputs.homes())


def route_legs(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Consecutive legs of each route day from the rep's home, without a return leg."""
    inputs = RouteInputs(Tables(spark, base_dir), as_of)
    return RT.route_legs(inputs.enriched(), inputs.homes())


def route_leg_distances(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Great-circle length of each route day and of its longest leg."""
    inputs = RouteInputs(Tables(spark, base_dir), as_of)
    return RT.leg_distances(RT.route_legs(inputs.enriched(), inputs.homes()))


def route_sheet_labels(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Printable route-sheet columns per stop."""
    return RT.sheet_labels(enriched(Tables(spark, base_dir), as_of))


def route_export(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, exported_at=DEFAULT_EXPORTED_AT,
                 out_dir: str | None = None) -> DataFrame:
    """One export document per rep and month, written as JSON (one document per line)."""
    inputs = RouteInputs(Tables(spark, base_dir), as_of)
    docs = RT.export_documents(inputs.enriched(), inputs.homes(), exported_at)
    out = out_dir or scratch_dir(spark, "route_export")
    write_snapshot(docs, f"{out}/documents")
    return read_snapshot(spark, f"{out}/documents", docs.schema)


def route_coverage(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per rep and month: how much of the portfolio is planned and how much is planned twice."""
    inputs = RouteInputs(Tables(spark, base_dir), as_of)
    sizes = inputs.portfolio.groupBy("rep_id").agg(F.count(F.lit(1)).alias("portfolio"))
    return RT.coverage(inputs.enriched(), sizes)


def draft_month_plan(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, month: str = "2026-08") -> DataFrame:
    """Each rep's ranked mappable customers dealt round-robin over the month's business days."""
    t = Tables(spark, base_dir)
    pts = points(t, as_of, ranked=True)
    numbered = rank_within(pts.select("rep_id", "customer_id", "store_id", "_rank"), ["rep_id"],
                           [F.col("_rank"), F.col("customer_id"), F.col("store_id")], name="r")
    days = RT.business_days(spark, [month], t.holidays)
    month_days = days.select(F.row_number().over(Window.partitionBy("month").orderBy("day")).alias("day_no"), "day")
    return RT.draft_month_plan(numbered, month_days)


def optimized_month_plan(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, month: str = "2026-08", max_stops: int = 10,
                         root: str | None = None) -> DataFrame:
    """Every rep's month with each mappable customer visited once, on days that keep travel short.

    The plan is stored under ``root`` as saved route stops, a new version that :func:`read_routes` reads.
    """
    inputs = RouteInputs(Tables(spark, base_dir), as_of)
    days = RT.business_days(spark, [month], inputs.t.holidays).select("day").orderBy("day").collect()  # at most 23
    numbered = spark.createDataFrame([(i, r["day"]) for i, r in enumerate(days)], "day_number int, day date")
    plan = materialize(G.plan_month(inputs.points().filter("coordinate_in_range"), inputs.own_homes(), numbered, len(days), max_stops))
    root = root or scratch_dir(spark, "month_plan")
    version = new_version_dir(root)
    saved_at = F.lit(as_of).cast("timestamp_ntz").alias("saved_at")
    stops = plan.select("rep_id", "day", "position", "customer_id", "store_id", saved_at, month_key("day").alias("month"))
    write_parquet(stops, version, partition_by=["month"])
    mark_current(spark, root, version)
    return plan


def route_store_write(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Persists the saved plans as a new version partitioned by month, then reports each month.

    Readers follow the version pointer, which moves only after the write completes,
    so a month that became empty simply is not in the new version.
    """
    root = root or scratch_dir(spark, "route_store")
    version = new_version_dir(root)
    stops = Tables(spark, base_dir).route_stops.withColumn("month", month_key("day"))
    write_parquet(stops, version, partition_by=["month"])
    mark_current(spark, root, version)
    back = read_routes(spark, root)
    return back.groupBy("month").agg(F.count_distinct("rep_id").alias("reps"),
                                     F.count_distinct("rep_id", "day").alias("route_days"),
                                     F.count(F.lit(1)).alias("stops"))


def read_routes(spark: SparkSession, root: str, month: str | None = None, rep_id: str | None = None) -> DataFrame:
    """Saved plans of the current version; a month or rep with no plan gives no rows, not an error."""
    schema = with_fields(SCHEMAS["route_stops"], ("month", T.StringType()))
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(version)
    if month is not None:
        df = df.filter(F.col("month") == month)
    if rep_id is not None:
        df = df.filter(F.col("rep_id") == rep_id)
    return df


def route_plan_adherence(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per planned stop: whether a usable visit to that customer was logged on the planned day."""
    t = Tables(spark, base_dir)
    e = enriched(t, as_of)
    ok = V.usable_visits(V.ingest_visits(t.visit_log)).withColumn("day", F.to_date("check_in"))
    per_day = ok.groupBy("customer_key", "day").agg(F.count(F.lit(1)).alias("visits"), F.sum("minutes").alias("minutes"))
    j = e.join(per_day, ["customer_key", "day"], "left")
    visits = F.coalesce("visits", F.lit(0).cast("long"))
    return j.select("rep_id", "day", "stop_order", "customer_key", (visits > 0).alias("visited"),
                    visits.alias("visits"), "minutes")


def route_day_workload(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per rep and planned day: stops and their total expected service minutes."""
    t = Tables(spark, base_dir)
    inputs = RouteInputs(t, as_of)
    keys = inputs.portfolio.select(customer_key().alias("customer_key")).distinct()
    times = V.service_time(V.usable_visits(V.ingest_visits(t.visit_log)).join(keys, "customer_key", "left_semi"))
    j = inputs.enriched().join(times.select("customer_key", "minutes"), "customer_key", "left")
    return j.groupBy("rep_id", "day").agg(F.count(F.lit(1)).alias("stops"), F.count("minutes").alias("timed_stops"),
                                          F.coalesce(F.sum("minutes"), F.lit(0)).cast("long").alias("service_minutes"))
