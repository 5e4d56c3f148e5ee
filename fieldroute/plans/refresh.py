"""The daily refresh: portfolio, rep and product snapshots from one as_of, published together or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldroute import DEFAULT_AS_OF
from fieldroute.functions.columns import as_date, local_timestamp
from fieldroute.operators import orders as O
from fieldroute.operators import portfolio as P
from fieldroute.operators import products as PR
from fieldroute.plans.order_store import sold_products
from fieldroute.plans.portfolio import DEFAULT_GENERATED_AT, EmptyPortfolioError, shared_portfolio
from fieldroute.sources.output import mark_current, new_version_dir, scratch_dir
from fieldroute.sources.snapshots import write_snapshot
from fieldroute.sources.tables import Tables

KEY = O.KEY
OUTPUTS = ("portfolio", "reps", "products")


def refresh(spark: SparkSession, base_dir: str, root: str, as_of=DEFAULT_AS_OF,
            generated_at=DEFAULT_GENERATED_AT, erp_dir: str | None = None, order_store: str | None = None) -> dict[str, str]:
    """Builds the three snapshots from one as_of and publishes them as one new version.

    The order lines are read once, for the portfolio and the products. The portfolio is
    checkpointed, so the emptiness check and the three outputs share it. An empty portfolio raises
    before anything is written; the version pointer moves only after all three
    writes succeed, so readers keep the previous version on any failure.
    """
    t = Tables(spark, base_dir, erp_dir, order_store)
    sold = sold_products(t, as_of)
    portfolio = shared_portfolio(t, as_of, sold=sold)
    if portfolio.isEmpty():
        raise EmptyPortfolioError(f"empty portfolio for as_of {as_of}; the published version is unchanged")
    stamp = local_timestamp(generated_at)
    mix = PR.customer_product_mix(sold, t.product_master, as_of).join(portfolio.select(*KEY).distinct(), KEY,
                                                                        "left_semi")
    outputs = {
        "portfolio": P.portfolio_snapshot(portfolio, generated_at),
        "reps": P.rep_directory(portfolio).withColumn("generated_at", stamp),
        "products": PR.nest_products(mix),
    }
    version = new_version_dir(root)
    paths = {}
    for name in OUTPUTS:
        paths[name] = f"{version}/{name}"
        write_snapshot(outputs[name], paths[name])
    mark_current(spark, root, version, {"as_of": str(as_date(as_of)), "generated_at": str(generated_at)})
    return paths


def daily_refresh(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, generated_at=DEFAULT_GENERATED_AT,
                  root: str | None = None, erp_dir: str | None = None, order_store: str | None = None) -> DataFrame:
    """Runs the refresh and reports each published output's row count, read back from the files."""
    root = root or scratch_dir(spark, "published")
    paths = refresh(spark, base_dir, root, as_of, generated_at, erp_dir, order_store)
    day = F.lit(as_date(as_of))
    counts = [spark.read.text(paths[name]).agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("row_count"),
                                               day.alias("as_of"))
              for name in OUTPUTS]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
