"""Portfolio jobs: who owns each active customer, what it is worth, and views over that."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldroute import DEFAULT_AS_OF
from fieldroute.functions.columns import local_timestamp
from fieldroute.operators import orders as O
from fieldroute.operators import portfolio as P
from fieldroute.plans.order_store import sold_items, sold_products
from fieldroute.session import materialize
from fieldroute.sources.output import mark_current, new_version_dir, scratch_dir
from fieldroute.sources.snapshots import read_snapshot, write_snapshot
from fieldroute.sources.tables import Tables

KEY = O.KEY
DEFAULT_GENERATED_AT = dt.datetime(2026, 7, 20, 6, 0, 0)


class EmptyPortfolioError(RuntimeError):
    """The portfolio came out empty; nothing was published."""


def build_portfolio(t: Tables, as_of=DEFAULT_AS_OF, ranked: bool = True, sold: DataFrame | None = None) -> DataFrame:
    """The portfolio at ``as_of``, from ``sold`` if the job already has the 12 months' items or their ``order_products``."""
    items = sold_items(t, as_of) if sold is None else sold
    owners = O.metrics_and_owner(O.order_totals(items), as_of)
    return P.portfolio_of(owners, t.customer_master, t.rep_master, t.routing_exclusions, ranked)


def shared_portfolio(t: Tables, as_of=DEFAULT_AS_OF, ranked: bool = False, sold: DataFrame | None = None) -> DataFrame:
    """The portfolio computed once and checkpointed to the session's shared checkpoint folder.

    Jobs that read the portfolio through several branches (points, homes, calendars,
    keys) use this copy, so the order aggregation behind it runs once per job
    instead of once per branch. It holds one row per owned customer.
    """
    return materialize(build_portfolio(t, as_of, ranked=ranked, sold=sold))


def customer_portfolio(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, erp_dir: str | None = None,
                       order_store: str | None = None) -> DataFrame:
    """Active customers with owning rep, master data and 12-month worth, ranked within each rep.

    ``erp_dir`` points at normalized ERP tables (see ``erp_extract_ingest``) to read them pruned,
    ``order_store`` at an order store (see ``order_history_store``) to read only the 12 months' lines.
    """
    return build_portfolio(Tables(spark, base_dir, erp_dir, order_store), as_of)


def portfolio_snapshot(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                       generated_at=DEFAULT_GENERATED_AT, root: str | None = None) -> DataFrame:
    """Publishes the customer and rep snapshots, stamped with ``generated_at``, and returns the customers read back.

    Both become one new version under ``root`` (a fresh scratch folder by default). An empty portfolio
    raises before anything is written.
    """
    portfolio = shared_portfolio(Tables(spark, base_dir), as_of)
    if portfolio.isEmpty():
        raise EmptyPortfolioError(f"empty portfolio for as_of {as_of}; nothing was written")
    root = root or scratch_dir(spark, "portfolio")
    version = new_version_dir(root)
    customers = P.portfolio_snapshot(portfolio, generated_at)
    write_snapshot(customers, f"{version}/portfolio")
    write_snapshot(P.rep_directory(portfolio).withColumn("generated_at", local_timestamp(generated_at)), f"{version}/reps")
    mark_current(spark, root, version, {"as_of": str(as_of), "generated_at": str(generated_at)})
    return read_snapshot(spark, f"{version}/portfolio", customers.schema)


def rep_directory(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per rep that owns a portfolio customer."""
    return P.rep_directory(build_portfolio(Tables(spark, base_dir), as_of, ranked=False))


def excluded_portfolio_rows(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active customers left out of the portfolio with the first rule that removed each."""
    t = Tables(spark, base_dir)
    return P.excluded_portfolio_rows(t.order_headers, t.order_lines, t.customer_master, t.rep_master,
                                     t.routing_exclusions, as_of)


def owner_revenue_split(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per portfolio customer, revenue sold by the owner versus by other reps."""
    t = Tables(spark, base_dir)
    sold = sold_products(t, as_of)
    portfolio = build_portfolio(t, as_of, ranked=False, sold=sold).select(*KEY, F.col("rep_id").alias("owner"))
    per_rep = sold.groupBy(*KEY, "rep_id").agg(F.sum("amount").alias("value"))
    joined = portfolio.join(per_rep, KEY, "left")
    own = F.col("rep_id") == F.col("owner")
    zero = F.lit(0).cast("decimal(28,2)")
    return (joined.groupBy(*KEY, "owner")
            .agg(F.coalesce(F.sum(F.when(own, F.col("value"))), zero).cast("decimal(28,2)").alias("own_revenue"),
                 F.coalesce(F.sum(F.when(~own, F.col("value"))), zero).cast("decimal(28,2)").alias("other_revenue"),
                 F.count_distinct(F.when(~own, F.col("rep_id"))).alias("other_reps"))
            .select(*KEY, F.col("owner").alias("rep_id"), "own_revenue", "other_revenue", "other_reps"))


def rep_portfolio_kpis(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per rep: portfolio size, revenue, mean mix and customers per sales class."""
    p = build_portfolio(Tables(spark, base_dir), as_of, ranked=False)
    cls = F.col("sales_class")
    return p.groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue_12m").cast("decimal(38,2)").alias("revenue_12m"),
        F.sum("monthly_revenue").cast("decimal(24,2)").alias("monthly_revenue"),
        F.avg(F.col("avg_mix").cast("double")).alias("mean_mix"),
        F.count(F.when(cls == "A", 1)).alias("class_a"),
        F.count(F.when(cls == "B", 1)).alias("class_b"),
        F.count(F.when(cls == "C", 1)).alias("class_c"),
        F.count(F.when(~cls.isin("A", "B", "C"), 1)).alias("class_none"))


def territory_class_breakdown(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per territory and sales class: portfolio customers, cities covered, revenue and share."""
    p = shared_portfolio(Tables(spark, base_dir), as_of)
    g = p.groupBy("territory", "sales_class").agg(
        F.count(F.lit(1)).alias("customers"), F.count_distinct("city").alias("cities"),
        F.sum("revenue_12m").cast("decimal(38,2)").alias("revenue_12m"))
    totals = p.groupBy("territory").agg(F.count(F.lit(1)).alias("_territory_customers"))
    return (g.join(totals, "territory")
            .withColumn("share", F.col("customers") / F.col("_territory_customers"))
            .drop("_territory_customers"))


def customer_groups_by_tax_root(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Companies with several stores: portfolio rows grouped by the 8-digit root of a 14-digit tax id."""
    p = build_portfolio(Tables(spark, base_dir), as_of, ranked=False)
    p = p.filter(F.col("tax_id").rlike(r"^[0-9]{14}$")).withColumn("root", F.substring("tax_id", 1, 8))
    g = p.groupBy("root").agg(
        F.count(F.lit(1)).alias("stores"), F.count_distinct("customer_id").alias("codes"),
        F.array_sort(F.collect_set("rep_id")).alias("reps"),
        F.sum("revenue_12m").cast("decimal(38,2)").alias("revenue_12m"))
    return g.filter(F.col("stores") >= 2)


def portfolio_changes_between_dates(spark: SparkSession, base_dir: str, as_of_before="2026-06-20",
                                    as_of_after=DEFAULT_AS_OF) -> DataFrame:
    """Customers that entered, left or changed owner between two as-of dates."""
    t = Tables(spark, base_dir)
    before = build_portfolio(t, as_of_before, ranked=False).groupBy(*KEY).agg(F.min("rep_id").alias("rep_before"))
    after = build_portfolio(t, as_of_after, ranked=False).groupBy(*KEY).agg(F.min("rep_id").alias("rep_after"))
    both = before.join(after, KEY, "full_outer")
    change = (F.when(F.col("rep_before").isNull(), "added")
              .when(F.col("rep_after").isNull(), "removed")
              .when(F.col("rep_before") != F.col("rep_after"), "owner_changed"))
    return both.withColumn("change", change).filter(F.col("change").isNotNull()) \
        .select(*KEY, "change", "rep_before", "rep_after")


def rep_selection(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, rep_id: str | None = None,
                  territory: str | None = None) -> DataFrame:
    """The planner opening one rep: select by code, or by territory name ignoring case and
    surrounding blanks (lowest code when several match), and list that rep's portfolio.
    With neither given, the rep with the lowest code is opened, as the planner does first."""
    p = shared_portfolio(Tables(spark, base_dir), as_of, ranked=True)
    reps = P.rep_directory(p)
    if rep_id is not None:
        chosen = reps.filter(F.col("rep_id") == F.lit(rep_id.strip()))
    elif territory is not None:
        wanted = F.upper(F.trim(F.lit(territory)))
        chosen = reps.filter(F.upper(F.trim("territory")) == wanted)
    else:
        chosen = reps
    chosen = chosen.agg(F.min("rep_id").alias("rep_id"))
    return (p.join(chosen, "rep_id", "left_semi")
            .select("rep_id", "territory", *KEY, "monthly_revenue", "rank"))
