"""Row numbers within groups that stay balanced when one group is very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldroute.session import materialize

_SLICE_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[Column], name: str = "rank",
                num_partitions: int | None = None, dtype: str = "int") -> DataFrame:
    """Adds a 1-based gapless row number of type ``dtype`` within ``group_cols`` in ``order_cols`` order.

    ``order_cols`` together with ``group_cols`` should form a total order so the result
    is deterministic. A window partitioned by the group would send every row of a
    group to one task, so a rep owning a third of all customers would make one task
    the whole job. Instead rows are range-partitioned on (group, order), which splits
    a large group over several partitions; each row's number is its offset inside its
    partition slice plus the size of the group's slices in earlier partitions. The
    per-slice table has at most (groups + partitions) rows.
    """
    sort_cols = [F.col(c) for c in group_cols] + list(order_cols)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The range partitioner samples its input in a job of its own, so the input is materialized
    # first: the plan that produced it (often a large aggregation) then runs once, not twice.
    source = materialize(df)
    # The numbered rows are read by two branches below; materializing them once guarantees both see
    # the same range boundaries and the same row ids.
    ordered = materialize(source.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
                          .withColumn("_rid", F.monotonically_increasing_id())
                          .withColumn("_slice", F.shiftright(F.col("_rid"), _SLICE_SHIFT)))
    slices = ordered.groupBy(*group_cols, "_slice").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    s = slices.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)], "_slice", "_first", "_offset")
    cond = [ordered[c].eqNullSafe(s[f"_g{i}"]) for i, c in enumerate(group_cols)] + [ordered["_slice"] == s["_slice"]]
    ranked = ordered.join(s, cond, "inner").drop(s["_slice"]).drop(*[f"_g{i}" for i in range(len(group_cols))])
    ranked = ranked.withColumn(name, (F.col("_rid") - F.col("_first") + F.col("_offset") + 1).cast(dtype))
    return ranked.drop("_rid", "_slice", "_first", "_offset")


def running_sums(df: DataFrame, group_cols: list[str], bin_col: str, order_cols: list[str], sums: dict[str, str]) -> DataFrame:
    """Adds sums over a group's rows up to and including each row: ``sums`` maps new columns to the columns they add up.

    Rows are ordered by ``bin_col``, then ``order_cols``. Each bin is summed on its own and starts from the total of the
    bins before it, so a large group is spread over as many tasks as it has bins.
    """
    df = materialize(df)  # read twice below
    within = Window.partitionBy(*group_cols, bin_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group_cols).orderBy(bin_col).rowsBetween(Window.unboundedPreceding, -1)
    bins = df.groupBy(*group_cols, bin_col).agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    bins = bins.select(*group_cols, bin_col, *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in sums])
    summed = df.select("*", *[F.sum(c).over(within).alias(name) for name, c in sums.items()]).join(bins, [*group_cols, bin_col])
    return summed.withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums}).drop(*[f"_{name}" for name in sums])
