"""Repair of conversation structure by the cheapest edits.

A well-formed conversation may open with a system turn and then alternates user and assistant,
ending with the assistant. Edits and their costs: keep a turn (K, 0), give it the other role (R, 1),
delete it (D, 2) or insert an empty turn (I, 5). A truncated turn that stays costs 5 more; blank and
repeated turns must go. Of several cheapest repairs the one whose edit letters sort first is taken.

The search is iterative-deepening A*: depth first, edits in the order of their letters, under a cost
bound that rises until a path is accepted. States that failed under a bound are remembered and not
tried again, so the first accepted path is the answer.

Long conversations are searched in blocks of 32 turns. From the last block to the first, the best way
from each role at a block's start is found, given what the blocks after it cost; a second pass from
the front follows these ways. Both passes stream over a few letters per turn, so memory does not grow
with the length of a conversation. Texts never enter them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldroute.llm.common import arrow_batches, arrow_rows
from fieldroute.session import materialize

BLOCK = 32
#: State before any turn was kept, and the goal of a conversation's last block.
OPEN, END = "^", "$"
_NEXT = {OPEN: "u", "s": "u", "u": "a", "a": "u"}
_BLANKS = " \t\n\x0b\x0c\r"


def marked_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its ``place`` (from 0), ``fault`` and whether it may follow the turn before it.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Turns are ordered by number, nulls first,
    then role and text. ``fault`` is b (no visible character), d (role and text were seen earlier in the conversation),
    t (the text doesn't end a sentence) or a full stop for none. A null role or text counts as empty, and turns without
    conv_id form one conversation.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = turns.withColumn("place", F.row_number().over(in_order).cast("long") - 1)
    by_place = Window.partitionBy("conv_id").orderBy("place")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    last = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    fault = F.when(last == "", "b").when(again, "d").when(~last.isin(".", "!", "?"), "t").otherwise(".")
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(by_place), initial)
    return turns.select("*", fault.alias("fault"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("misplaced"))


def search(codes: str, entry: str, goal: str, failed: dict) -> tuple[int, str] | None:
    """Cost and edits of the best way through a block, or None if no way leads from ``entry`` to ``goal``.

    ``codes`` has the initial of the role and the fault of each turn. Edits come as pairs of the edit's letter and
    the initial of the turn it leaves (- for none). ``failed`` may be shared between searches for the same goal.
    """
    n = len(codes) // 2
    sure = [0] * (n + 1)
    for i in reversed(range(n)):
        sure[i] = sure[i + 1] + (0 if codes[2 * i + 1] == "." else 2)

    def visit(i: int, state: str, budget: int) -> str | None:
        if budget < sure[i] or failed.get((i, state), -1) >= budget:
            return None
        if i == n and (state == goal or goal == END and state in (OPEN, "a")):
            return ""
        role, fault = codes[2 * i:2 * i + 2] if i < n else ("", "")
        follow = _NEXT[state]
        steps = [("D-", 2, i + 1, state)] if i < n else []
        if i < n or goal == END:
            steps.append((f"I{follow}", 5, i, follow))
        if i < n and fault not in "bd":
            more = 5 if fault == "t" else 0
            if role == follow or role == "s" and state == OPEN:
                steps.append((f"K{role}", more, i + 1, role))
            steps.append((f"R{follow}", 1 + more, i + 1, follow))
        for edit, cost, j, after in steps:
            rest = visit(j, after, budget - cost) if cost <= budget else None
            if rest is not None:
                return edit + rest
        failed[i, state] = budget
        return None

    # Deleting every turn and inserting at most two always suffices where there is a way at all; one kept turn may cost 5.
    for bound in range(sure[0], 2 * n + 11):
        path = visit(0, entry, bound)
        if path is not None:
            return bound, path
    return None


_WAYS = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("entries", pa.string()), ("exits", pa.string()),
                   ("costs", pa.list_(pa.int64())), ("paths", pa.list_(pa.string()))])
_EDITS = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("cost", pa.int64()), ("edits", pa.list_(pa.string()))])


def _best_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, last one first: the best way from each role at its start to the end of the conversation."""
    def ways():
        for _, blocks in groupby(arrow_rows(batches), lambda row: row[0]):
            rest = {END: 0}
            for conv_id, block, codes in blocks:
                tables = {goal: {} for goal in rest}
                best = {}
                for entry in _NEXT if block else [OPEN]:
                    found = [(search(codes, entry, goal, tables[goal]), goal) for goal in rest]
                    found = [(way[0] + rest[goal], way[1], goal, way[0]) for way, goal in found if way]
                    best[entry] = min(found)
                rest = {entry: way[0] for entry, way in best.items()}
                yield (conv_id, block, "".join(best), "".join(w[2] for w in best.values()),
                       [w[3] for w in best.values()], [w[1] for w in best.values()])
    return arrow_batches(ways(), _WAYS)


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each turn, along the ways found for the blocks, first block first."""
    def edits():
        for _, blocks in groupby(arrow_rows(batches), lambda row: row[0]):
            state = OPEN
            for conv_id, block, entries, exits, costs, paths in blocks:
                i = entries.index(state)
                state, path = exits[i], paths[i]
                turns, start = [], 0
                for at in range(0, len(path), 2):
                    if path[at] != "I":
                        turns.append(path[start:at + 2])
                        start = at + 2
                turns[-1] += path[start:]
                yield conv_id, block, costs[i], turns
    return arrow_batches(edits(), _EDITS)


def cheapest_edits(marked: DataFrame) -> DataFrame:
    """For each conversation and block of 32 marked turns: the cost, and the edits of each turn as pairs of letters."""
    initial = F.left("role", F.lit(1))
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), "fault")
    blocks = marked.groupBy("conv_id", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("place", code.alias("code"))))["code"], "").alias("codes"))
    ways = blocks.select(F.col("conv_id").cast("long"), "block", "codes").repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block"))
    ways = ways.mapInArrow(_best_ways, "conv_id long, block long, entries string, exits string, costs array<long>, paths array<string>")
    return ways.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        _followed, "conv_id long, block long, cost long, edits array<string>")


def _letters(edits: Column) -> Column:
    """The edit letters of an array of letter pairs, as one string."""
    return F.regexp_replace(F.array_join(edits, ""), "(.).", "$1")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the turns of the repaired conversations.

    The report has conv_id, gaps (turn numbers missing between the least and the greatest), the number of blank, duplicate,
    truncated and illegal turns (the last: roles that may not follow the one before), the cost, and the edit letters as
    ``audit``. Repaired turns have conv_id, place and step (their order), edit, role and text. ``marked_turns`` says how odd
    rows are read. A conversation whose turns all go has a report and no turns.
    """
    marked = materialize(marked_turns(turns))
    edits = materialize(cheapest_edits(marked))
    count = lambda condition: F.count_if(condition).cast("long")
    report = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count(F.col("fault") == "b").alias("blank"), count(F.col("fault") == "d").alias("duplicate"),
        count(F.col("fault") == "t").alias("truncated"), count(F.col("misplaced")).alias("illegal"))
    audits = edits.groupBy(F.col("conv_id").alias("_id")).agg(F.sum("cost").alias("cost"), F.array_join(
        F.sort_array(F.collect_list(F.struct("block", _letters(F.col("edits")).alias("audit"))))["audit"], "").alias("audit"))
    report = report.join(audits, F.col("conv_id").cast("long").eqNullSafe(F.col("_id"))).drop("_id")

    plan = edits.select(F.col("conv_id").alias("_id"), F.col("block").alias("_block"), "edits")
    same = marked["conv_id"].cast("long").eqNullSafe(F.col("_id")) & (F.expr(f"place div {BLOCK}") == F.col("_block"))
    steps = marked.join(plan, same).withColumn("_edits", F.get("edits", (F.col("place") % BLOCK).cast("int")))
    steps = steps.select("conv_id", "place", "role", "text", "_edits", F.posexplode(F.regexp_extract_all("_edits", F.lit("(..)"), F.lit(1))).alias("step", "_pair"))
    edit, initial = F.left("_pair", F.lit(1)), F.right("_pair", F.lit(1))
    repaired = steps.where(edit != "D").select(
        "conv_id", "place", "step", edit.alias("edit"),
        F.when(edit == "K", F.col("role")).when(initial == "u", "user").otherwise("assistant").alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))
    return report, repaired
