"""The skew-safe rank against a plain window, with one group holding most of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldroute.operators.ranking import rank_within


def test_rank_within_matches_window_row_number(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string")).alias("grp"),
        ((F.col("id") * 7919) % 1000).alias("score"), F.col("id"))
    got = rank_within(df, ["grp"], [F.col("score").desc(), F.col("id")], num_partitions=7)
    w = Window.partitionBy("grp").orderBy(F.col("score").desc(), F.col("id"))
    want = df.withColumn("rank", F.row_number().over(w))
    assert sorted(tuple(r) for r in got.select("grp", "id", "rank").collect()) == \
        sorted(tuple(r) for r in want.select("grp", "id", "rank").collect())
