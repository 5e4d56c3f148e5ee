"""Shards of nearly equal size, by histogram sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldroute.session import materialize

_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


def _below(sizes: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe, summed over all partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(probes) + 1), np.int64)
        for batch in batches:
            at = np.searchsorted(probes, np.asarray(batch.column("_key")), "right")
            np.add.at(total[0], at, np.asarray(batch.column("_size")))
            total[1] += np.bincount(at, minlength=len(probes) + 1)
        at = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0, at]), pa.array(total[1, at])], ["at", "bytes", "rows"])

    total = np.zeros((2, len(probes) + 1), np.int64)
    for at, size, rows in sizes.mapInArrow(run, "at long, bytes long, rows long").groupBy("at").agg(F.sum("bytes"), F.sum("rows")).collect():
        total[:, at] = size, rows
    return tuple(np.cumsum(total, axis=1)[:, :-1])


def splitters(sizes: DataFrame, total: int, parts: int, tolerance: float, probes: int = 31) -> tuple[np.ndarray, np.ndarray]:
    """Keys that cut ``sizes`` (_key, _size) into parts of nearly equal bytes, and the rows below each.

    Each round counts the bytes below evenly spaced probes inside the bracket of every open splitter and
    narrows the bracket. A splitter is settled within ``tolerance`` of its place, or when at most one row, or
    one key, is left to move across it; the nearer end is taken then.
    """
    goal = np.arange(1, parts) * (total / parts)
    keys = np.stack([np.full(parts - 1, _LOW, object), np.full(parts - 1, _HIGH, object)])
    size = np.stack([np.zeros(parts - 1, np.int64), np.full(parts - 1, total, np.int64)])
    rows = np.stack([np.zeros(parts - 1, np.int64), np.full(parts - 1, 1 << 62, np.int64)])
    while True:
        off = np.abs(size - goal)
        is_open = (off.min(axis=0) > tolerance) & (rows[1] - rows[0] > 1) & (keys[1] - keys[0] > 1).astype(bool)
        if not is_open.any():
            near = off.argmin(axis=0)
            pick = lambda x: x[near, np.arange(parts - 1)]
            return pick(keys).astype(np.int64), pick(rows)
        tried = np.unique([int(a) + (int(b) - int(a)) * i // (probes + 1) for a, b in keys[:, is_open].T for i in range(1, probes + 1)]).astype(np.int64)
        below, count = _below(sizes, tried)
        for i in np.flatnonzero(is_open):
            last = int(np.searchsorted(below, goal[i], "right")) - 1
            for side, at in ((0, last), (1, last + 1)):
                if 0 <= at < len(tried) and keys[0, i] <= tried[at] <= keys[1, i]:
                    keys[side, i], size[side, i], rows[side, i] = int(tried[at]), below[at], count[at]


def shard(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text", part_bytes: int = 128 << 20,
          tolerance: float = 1e-4) -> DataFrame:
    """Deals ``docs`` into ``shards`` shards of nearly equal bytes: doc_id, text, size, shard and slot.

    A row's size is the UTF-8 length of its text plus 1 (null: 1). Rows are ordered by a key of text hash
    and id hash, so equal texts lie together, and a group larger than a shard is cut by id. Shards are cut
    further into parts of about ``part_bytes``, so a task sorts one part and never a whole shard; rows
    before each part are known from the counting rounds, which makes ``slot`` gapless from 0 within a
    shard. The texts are exchanged once. Rows equal in id and text are interchangeable.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    ids = F.xxhash64(F.col(doc_id)).bitwiseAND(F.lit((1 << 24) - 1))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), size.alias("_size"),
                       F.shiftleft(F.shiftright(F.xxhash64(text), 24), 24).bitwiseOR(ids).alias("_key"))
    sizes = materialize(rows.select("_key", "_size"))
    total, count = sizes.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    outer, before = splitters(sizes, total, shards, tolerance * total / shards)
    inner = max(1, round(total / shards / part_bytes))
    if inner > 1:
        keys, below = splitters(sizes, total, shards * inner, total / shards / inner / 10)
        keys, first = np.unique(np.concatenate([outer, keys]), return_index=True)
        below = np.concatenate([before, below])[first]
    else:
        keys, below = outer, before
    below = np.concatenate([[0], below])

    @F.pandas_udf("part long, shard int, before long")
    def placed(key: pd.Series) -> pd.DataFrame:
        # A row on a splitter's key lies above it.
        part, home = np.searchsorted(keys, key, "right"), np.searchsorted(outer, key, "right")
        start = np.concatenate([[0], before])[home]
        return pd.DataFrame({"part": part, "shard": home.astype(np.int32), "before": below[part] - start})

    rows = rows.withColumn("_at", placed("_key"))
    order = Window.partitionBy("_at.part").orderBy("_key", "doc_id", "text")
    return rows.select("doc_id", "text", F.col("_size").alias("size"), F.col("_at.shard").alias("shard"),
                       (F.col("_at.before") + F.row_number().over(order) - 1).alias("slot"))
