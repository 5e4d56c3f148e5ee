"""Row identity, table access and Arrow text buffers shared by the text operators."""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fieldroute.sources.output import scratch_dir

KEY = ["_key_a", "_key_b"]


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and reads it back with nothing of its plan left.

    Loops use this: a checkpoint keeps what Spark has inferred about the columns, which
    multiplies from pass to pass.
    """
    path = scratch_dir(df.sparkSession, "text")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: Column) -> list[Column]:
    """A 128-bit identity of the given values as two longs.

    Rows that agree in all values share it, so they also share what is decided about them;
    nulls count as values. Joining on it needs no unique or filled id column.
    """
    values = [x for c in columns for x in (c.isNull(), c)]
    return [F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in enumerate(KEY)]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its texts; null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Gives freed memory back to the system: Spark keeps idle Python workers, which would hold on to it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def by_size(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20, rows: int = 8192) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds at most ``rows`` rows and ``most`` bytes of text, or is a single row.

    Working memory then follows this size and the longest text, not the batch length.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_buffers(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(max(start + 1, int(np.searchsorted(ends, before + most, "right"))), start + rows)
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, one batch in memory at a time."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def arrow_batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 4096) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``most`` rows."""
    held = []

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == most:
            yield batch()
            held = []
    if held:
        yield batch()


def joined_digests(lines: DataFrame, key: list[str], order: list[str], line: str, separator: str) -> DataFrame:
    """SHA-256 in lower-case hex of each key's ``line`` values, joined by ``separator`` in the given order.

    The lines stream through the hash, so a key may have any number of them. A null line counts as empty.
    """
    schema = lines.select(*key).withColumn("sha256", F.lit("")).schema
    arrow = to_arrow_schema(schema)

    def hashed(batches):
        for key, rows in groupby(arrow_rows(batches), lambda row: row[:-1]):
            digest = hashlib.sha256()
            for i, row in enumerate(rows):
                digest.update(((separator if i else "") + (row[-1] or "")).encode())
            yield *key, digest.hexdigest()

    placed = lines.repartition(*key).sortWithinPartitions(*key, *order).select(*key, line)
    return placed.mapInArrow(lambda batches: arrow_batches(hashed(batches), arrow), schema)
