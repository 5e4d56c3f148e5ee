"""Chat formatting: logged snapshots of a growing conversation collapse to the longest, which is then rendered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no other one continues: conv_id, n_turns, n_copies and text.

    ``turns`` has conv_id, turn, role and text. A conversation that equals the first turns of a longer
    one is a snapshot of it and goes; of equal ones the least conv_id stays and ``n_copies`` counts them.
    Each prefix has a 128-bit hash: the exclusive or of its turns' hashes, each taken with its position, so
    it rolls on by one turn at a time. Turns are ordered by number, then role and text; rows repeated in all
    four columns count once. Turns without conv_id form one conversation. A null role or text renders as
    ``unknown`` or nothing.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(by_turn)
    turns = turns.withColumn("_n", place)
    said = [F.xxhash64(F.lit(seed), "_n", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))) for seed in (0, 1)]
    upto = Window.partitionBy("conv_id").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = turns.select("conv_id", "_n", F.bit_xor(said[0]).over(upto).alias("_a"), F.bit_xor(said[1]).over(upto).alias("_b"),
                            F.lead("_n").over(Window.partitionBy("conv_id").orderBy("_n")).isNull().alias("_last"))
    key = ["_n", "_a", "_b"]
    # A first turn that very many conversations share is one row here, after counting within each task.
    continued = prefixes.where("NOT _last").select(*key).distinct()
    kept = prefixes.where("_last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    kept = kept.join(continued, key, "left_anti").select("conv_id", F.col("_n").cast("long").alias("n_turns"), "n_copies")
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n"))
    wanted = turns.join(kept.select(F.col("conv_id").alias("_kept")), F.col("conv_id").eqNullSafe(F.col("_kept")), "left_semi")
    written = wanted.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("_n", line.alias("line")))).alias("_lines"))
    written = written.select(F.col("conv_id").alias("_id"), F.array_join("_lines.line", "").alias("text"))
    return kept.join(written, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
