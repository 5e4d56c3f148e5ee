"""The customer portfolio: active customers, their owning rep, master data and worth.

Rules kept from the routing application:

* the owner is the rep of the latest order in the activity window, chosen before
  any rep filter, so a customer whose owner is unknown, blank or excluded drops
  out instead of falling back to an earlier rep;
* the owner is credited with all 12-month revenue, including other reps' sales;
* T-SQL compares text ignoring trailing blanks, so all text is trimmed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldroute.functions.columns import (clean_text, customer_key, is_blank, local_timestamp, number_or_zero,
                                          single_quotes, territory_slug)
from fieldroute.operators.orders import KEY, METRIC_COLUMNS, invoiced_order_items, metrics_and_owner, order_totals
from fieldroute.operators.ranking import rank_within
from fieldroute.sources.tables import MASTER_BRANCH, trim_text

# Reasons a customer of the activity window is left out, in the order they are checked.
EXCLUSION_REASONS = ("no_customer", "no_rep", "blocked", "no_coordinates", "excluded_customer",
                     "no_territory", "excluded_territory")

PORTFOLIO_COLUMNS = ["rep_id", "rep_name", "territory", "customer_id", "store_id", "name", "city", "latitude",
                     "longitude", "sales_class", "customer_type", "tax_id", "monthly_revenue", "avg_mix",
                     "revenue_12m", "order_count", "last_order", "last_visit", "visit_count", "rank"]

SNAPSHOT_COLUMNS = ["rep_id", "customer_id", "store_id", "name", "city", "latitude", "longitude", "sales_class",
                    "customer_type", "tax_id", "monthly_revenue", "avg_mix", "revenue_12m", "order_count",
                    "last_order", "last_visit", "visit_count"]


def live_master(df: DataFrame) -> DataFrame:
    """Live rows of a shared master table: not soft-deleted and in the blank master branch."""
    t = trim_text(df)
    return t.filter((F.col("deleted") == "") & (F.col("branch") == MASTER_BRANCH))


def live_customers(customers: DataFrame) -> DataFrame:
    return live_master(customers)


def live_reps(reps: DataFrame) -> DataFrame:
    return live_master(reps)


def excluded_keys(exclusions: DataFrame) -> DataFrame:
    """Distinct (customer_id, store_id) pairs on the hand-kept exclusion list."""
    e = trim_text(exclusions)
    return e.filter(F.col("kind") == "customer").select(*KEY).dropna().distinct()


def excluded_territories(exclusions: DataFrame) -> DataFrame:
    """Distinct trimmed territory names on the exclusion list."""
    e = trim_text(exclusions)
    return e.filter(F.col("kind") == "territory").select("territory").dropna().distinct()


def portfolio_candidates(owners: DataFrame, customers: DataFrame, reps: DataFrame,
                         exclusions: DataFrame) -> DataFrame:
    """Every owned customer with its master rows and the first rule that removes it, if any.

    ``owners`` has one row per active customer with ``rep_id`` and metrics. Customer and
    rep rows are joined left so that a missing one becomes a reason rather than a
    silently lost row; the portfolio is the rows with no reason.
    """
    cust = live_customers(customers).select(
        *KEY, F.col("recno").alias("customer_recno"), "name", "city", "latitude", "longitude", "sales_class",
        "customer_type", "tax_id", "blocked", F.lit(True).alias("_has_customer"))
    rep = live_reps(reps).select("rep_id", "rep_name", "territory", F.lit(True).alias("_has_rep"))
    ex_keys = excluded_keys(exclusions).withColumn("_excluded_customer", F.lit(True))
    ex_terr = excluded_territories(exclusions).withColumn("_excluded_territory", F.lit(True))

    df = (owners.join(cust, KEY, "left")
          .join(rep, "rep_id", "left")
          .join(ex_keys, KEY, "left")
          .join(ex_terr, "territory", "left"))
    reason = (F.when(F.col("_has_customer").isNull(), "no_customer")
              .when(F.col("_has_rep").isNull(), "no_rep")
              .when(F.coalesce(F.col("blocked"), F.lit("1")) == "1", "blocked")
              .when(F.col("latitude").isNull() | F.col("latitude").isin("", "0")
                    | F.col("longitude").isNull() | F.col("longitude").isin("", "0"), "no_coordinates")
              .when(F.col("_excluded_customer"), "excluded_customer")
              .when(is_blank("territory"), "no_territory")
              .when(F.col("_excluded_territory"), "excluded_territory"))
    return df.withColumn("exclusion_reason", reason).drop("_has_customer", "_has_rep", "_excluded_customer",
                                                          "_excluded_territory")


def owners_with_metrics(headers: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Latest owner plus 12-month metrics for every customer active at ``as_of``."""
    return metrics_and_owner(order_totals(invoiced_order_items(headers, lines, as_of)), as_of)


def customer_portfolio(headers: DataFrame, lines: DataFrame, customers: DataFrame, reps: DataFrame,
                       exclusions: DataFrame, as_of, ranked: bool = True) -> DataFrame:
    """Active customers with owner, master data and worth, ranked within each rep by revenue."""
    return portfolio_of(owners_with_metrics(headers, lines, as_of), customers, reps, exclusions, ranked)


def portfolio_of(owners: DataFrame, customers: DataFrame, reps: DataFrame, exclusions: DataFrame, ranked: bool = True) -> DataFrame:
    """The portfolio for customers whose owner and metrics are known."""
    cand = portfolio_candidates(owners, customers, reps, exclusions)
    kept = cand.filter(F.col("exclusion_reason").isNull())
    out = kept.select(
        "rep_id", "rep_name", "territory", *KEY, "name", "city", "latitude", "longitude",
        clean_text("sales_class").alias("sales_class"), clean_text("customer_type").alias("customer_type"),
        clean_text("tax_id").alias("tax_id"),
        F.coalesce("monthly_revenue", F.lit(0).cast("decimal(14,2)")).alias("monthly_revenue"),
        F.coalesce("avg_mix", F.lit(0).cast("decimal(8,1)")).alias("avg_mix"),
        F.coalesce("revenue_12m", F.lit(0).cast("decimal(28,2)")).alias("revenue_12m"),
        F.coalesce("order_count", F.lit(0).cast("long")).alias("order_count"),
        F.coalesce(F.date_format("last_order", "yyyy-MM-dd"), F.lit("")).alias("last_order"),
        # The ERP extract carries no visit history; the published snapshot keeps these constant.
        F.lit("").alias("last_visit"), F.lit(0).cast("int").alias("visit_count"),
        "customer_recno")
    if not ranked:
        return out.drop("customer_recno")
    out = rank_within(out, ["rep_id"], [F.col("revenue_12m").desc(), F.col("customer_id"), F.col("store_id"),
                                        F.col("customer_recno")])
    return out.select(*PORTFOLIO_COLUMNS)


def excluded_portfolio_rows(headers: DataFrame, lines: DataFrame, customers: DataFrame, reps: DataFrame,
                            exclusions: DataFrame, as_of) -> DataFrame:
    """Active customers left out of the portfolio, each with the first rule that removed it.

    A customer with several master rows is excluded only when every row is; its
    reason is then the earliest rule among its rows.
    """
    cand = portfolio_candidates(owners_with_metrics(headers, lines, as_of), customers, reps, exclusions)
    order = F.array_position(F.array(*[F.lit(r) for r in EXCLUSION_REASONS]), F.col("exclusion_reason"))
    per_key = cand.groupBy(*KEY).agg(
        F.max(F.col("exclusion_reason").isNull()).alias("_kept"),
        F.min(F.struct(order.alias("o"), F.col("exclusion_reason").alias("r"), F.col("rep_id").alias("rep"))).alias("_f"))
    return per_key.filter(~F.col("_kept")).select(*KEY, F.col("_f.rep").alias("rep_id"),
                                                 F.col("_f.r").alias("reason"))


def portfolio_snapshot(portfolio: DataFrame, generated_at, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 17 published columns with cleaned text, stamped with the refresh time (plus ``extra`` columns)."""
    return portfolio.select(
        "rep_id", *KEY, single_quotes("name").alias("name"), "city",
        F.translate("latitude", ",", ".").alias("latitude"), F.translate("longitude", ",", ".").alias("longitude"),
        "sales_class", "customer_type", "tax_id",
        number_or_zero("monthly_revenue", "decimal(14,2)").alias("monthly_revenue"),
        number_or_zero("avg_mix", "decimal(8,1)").alias("avg_mix"),
        number_or_zero("revenue_12m", "decimal(28,2)").alias("revenue_12m"),
        number_or_zero("order_count", "long").alias("order_count"),
        "last_order", "last_visit", "visit_count",
        local_timestamp(generated_at).alias("generated_at"), *extra)


def rep_directory(portfolio: DataFrame) -> DataFrame:
    """One row per rep owning a portfolio customer: code, name, territory, slug and customer count."""
    return (portfolio.groupBy("rep_id", "rep_name", "territory").agg(F.count(F.lit(1)).alias("customer_count"))
            .select("rep_id", "rep_name", "territory", territory_slug("territory").alias("territory_slug"),
                    "customer_count"))


def published_keys(portfolio: DataFrame) -> DataFrame:
    """Distinct published customer keys (``code_store``) of a portfolio or snapshot."""
    return portfolio.select(customer_key().alias("customer_key")).distinct()


__all__ = ["customer_portfolio", "excluded_portfolio_rows", "portfolio_snapshot", "rep_directory",
           "portfolio_candidates", "owners_with_metrics", "published_keys", "KEY", "METRIC_COLUMNS"]
