"""The trie of conversation openings, with totals of every subtree.

A node stands for one sequence of first turns; conversations that begin with it are its members. Totals of
subtrees are found by time-forward processing: nodes are sorted by reverse level order, and each sends its
totals to its parent, which comes later in that order, through a priority queue that spills.

Nodes with many members lie at the top of the trie, and their number is bounded: with n turns in all and a
limit of n / 100,000 members, fewer than 100,000 nodes exceed it. The subtrees below these nodes are dealt to
shards by their top node and summed there; the totals of their tops then pass through the upper part in one
small task. So an opening which a third of all conversations share is spread over all shards.
"""

from __future__ import annotations

import marshal
import os
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fieldroute.llm.common import arrow_batches, arrow_rows, joined_digests
from fieldroute.session import materialize

#: Most nodes of the upper part, which is broadcast and summed in one task.
UPPER_NODES = 100_000
NODE = ["depth", "_a", "_b"]


class SpillingQueue:
    """A priority queue of tuples that keeps ``most`` of them in memory and the others in sorted runs on disk.

    Runs are unnamed files in the folder that Spark gives its tasks for spills; they vanish with the task.
    """

    def __init__(self, most: int = 500_000):
        self._most, self._heap, self._runs = most, [], []
        self._folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None

    def push(self, item: tuple) -> None:
        heappush(self._heap, item)
        if len(self._heap) > self._most:
            run = tempfile.TemporaryFile(dir=self._folder)
            for waiting in sorted(self._heap):
                marshal.dump(waiting, run)
            run.seek(0)
            self._heap.clear()
            self._advance(run)

    def _advance(self, run) -> None:
        try:
            heappush(self._runs, (marshal.load(run), id(run), run))
        except EOFError:
            run.close()

    def pop_equal(self, key: tuple) -> Iterator[tuple]:
        """Removes and yields the items that start with ``key``; none smaller may be left in the queue."""
        while True:
            on_disk = self._runs and (not self._heap or self._runs[0][0] < self._heap[0])
            first = self._runs[0][0] if on_disk else self._heap[0] if self._heap else ()
            if first[:len(key)] != key:
                return
            if on_disk:
                self._advance(heappop(self._runs)[2])
            else:
                heappop(self._heap)
            yield first


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's prefixes, the empty one included: a 128-bit rolling hash, the hash before it, and the words of its last turn."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    said = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    said = said.select("conv_id", F.row_number().over(order).cast("long").alias("depth"), "role", "text")
    hashes = [F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in enumerate(("_x", "_y"))]
    said = said.select("conv_id", "depth", *hashes, F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    empty = conversations.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "_x", "_y", "words")])
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    upto = by_depth.rowsBetween(Window.unboundedPreceding, 0)
    rolled = said.unionByName(empty).select("conv_id", "depth", "words", F.bit_xor("_x").over(upto).alias("_a"), F.bit_xor("_y").over(upto).alias("_b"),
                                            F.lead("depth").over(by_depth).isNull().alias("_ends"))
    return rolled.select("*", F.lag("_a").over(by_depth).alias("_pa"), F.lag("_b").over(by_depth).alias("_pb"))


def _summed(nodes: DataFrame) -> DataFrame:
    """Adds each node's children, leaves and savings to its ancestors within its partition.

    Partitions hold whole subtrees in reverse level order. ``n_children``, ``n_leaves`` and ``saved_tokens`` come
    with what arrived from outside the partition and the node's own savings.
    """
    columns = ["depth", "_a", "_b", "_pa", "_pb", "n_children", "n_leaves", "saved_tokens", "conv_id", "n_convs", "_top"]
    nodes = nodes.select(*columns)
    schema = to_arrow_schema(nodes.schema)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        queue = SpillingQueue()
        for depth, a, b, pa_, pb, children, leaves, saved, *rest in arrow_rows(batches):
            for *_, more_leaves, more_saved in queue.pop_equal((-depth, a, b)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves if children else 1
            if depth and not rest[-1]:
                queue.push((1 - depth, pa_, pb, leaves, saved))
            yield depth, a, b, pa_, pb, children, leaves, saved, *rest

    return nodes.sortWithinPartitions(F.desc("depth"), "_a", "_b").mapInArrow(lambda batches: arrow_batches(totals(batches), schema), nodes.schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: conv_id (its least member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and ends_sha256.

    ``turns`` has conv_id, turn, role and text, ordered by turn, nulls first, then role and text. ``conversations`` may name conversations
    without turns, which are members of the root alone. A null role or text counts as empty; rows without conv_id are left out. Repeated
    turns count one by one. ``saved_tokens`` are the words that needn't be computed again where members share a prefix: over the subtree, the
    words of each node's last turn times its members but one. ``ends_sha256`` is the digest of the members that end at the node, as
    ascending numbers joined by commas. Without conversations there are no nodes.
    """
    turns = turns.where("conv_id IS NOT NULL")
    conversations = (turns if conversations is None else conversations.where("conv_id IS NOT NULL")).select("conv_id").distinct()
    prefixes = materialize(conversation_prefixes(turns, conversations))
    limit = prefixes.count() // UPPER_NODES + 1
    upper = prefixes.groupBy(*NODE).count().where(F.col("count") > limit).select(*NODE, F.lit(True).alias("_upper"))
    prefixes = prefixes.join(F.broadcast(upper), NODE, "left")
    top = F.min(F.when(F.col("_upper").isNull(), F.struct(*NODE))).over(Window.partitionBy("conv_id"))
    prefixes = prefixes.withColumn("_shard", F.when(F.col("_upper").isNull(), top))
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"), F.min("_shard").alias("_shard"),
        F.min("_pa").alias("_pa"), F.min("_pb").alias("_pb"))
    nodes = materialize(nodes.withColumns({"_top": F.coalesce(F.col("depth") == F.col("_shard.depth"), F.lit(False)),
                                           "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}))
    nothing = {"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")}
    lower = materialize(_summed(nodes.where("_shard IS NOT NULL").withColumns(nothing).repartition("_shard")))

    sent = lower.where("_top").groupBy((F.col("depth") - 1).alias("depth"), F.col("_pa").alias("_a"), F.col("_pb").alias("_b")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("_more"))
    upper = nodes.where("_shard IS NULL").join(sent, NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.coalesce("n_leaves", F.lit(0)),
        "saved_tokens": F.col("saved_tokens") + F.coalesce("_more", F.lit(0))})
    upper = materialize(_summed(upper.repartition(1)))

    # A parent with very many children is in the upper part, which is small enough to broadcast.
    parent = lambda part: part.select((F.col("depth") + 1).alias("depth"), F.col("_a").alias("_pa"), F.col("_b").alias("_pb"), F.col("conv_id").alias("parent_conv_id"))
    key = ["depth", "_pa", "_pb"]
    below_upper = upper.unionByName(lower.where("_top")).join(F.broadcast(parent(upper)), key, "left")
    found = below_upper.unionByName(lower.where("NOT _top").join(parent(lower), key))
    ends = joined_digests(prefixes.where("_ends").withColumn("line", F.col("conv_id").cast("string")), NODE, ["conv_id"], "line", ",")
    return found.join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
