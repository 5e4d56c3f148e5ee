"""Removal of byte strings that occur earlier in the corpus, by merging sorted runs of sampled suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldroute.llm.common import KEY, by_size, row_key, text_buffers
from fieldroute.llm.words import mix

#: A repeated string has ``LENGTH`` bytes; suffixes are sampled at strings of ``GRAM`` bytes.
LENGTH, GRAM = 100, 32
BEFORE = LENGTH - GRAM

_code = mix(np.arange(301, 557, dtype=np.uint64))


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each byte on, by doubling; GRAM is a power of two."""
    hashes, size = _code[data], 1
    while size < GRAM:
        hashes = mix(hashes[:-size] + np.uint64(3) * hashes[size:]) if len(hashes) > size else hashes[:0]
        size *= 2
    return hashes


def _window(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text's sampled suffixes, and the hashes of their first bytes.

    Every string of ``LENGTH`` bytes holds its least gram, at the same place in each copy of the string.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = _grams(data)
    width = BEFORE + 1
    least = _window(grams, width, np.minimum)
    pad = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_window(np.concatenate([pad, least, pad]), width, np.maximum) == grams)
    return at, grams[at]


def front_coded(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows of bytes: length of the prefix shared with the row before, and all other bytes."""
    differ = np.ones((len(strings), strings.shape[1] + 1), bool)
    differ[1:, :-1] = strings[1:] != strings[:-1]
    shared = differ.argmax(axis=1)
    return shared.astype(np.uint8), strings[np.arange(strings.shape[1]) >= shared[:, None]]


def front_decoded(shared: np.ndarray, rest: np.ndarray, width: int) -> np.ndarray:
    own = np.arange(width) >= shared[:, None]
    strings = np.zeros((len(shared), width), np.uint8)
    strings[own] = rest
    source = np.maximum.accumulate(np.where(own, np.arange(len(shared))[:, None], 0), axis=0)
    return np.take_along_axis(strings, source, axis=0)


def merged(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merges sorted runs of (strings, prefixes shared with the string before) with a loser tree.

    Gives run, place in the run, and the prefix shared with the string given before. Every string in the
    tree carries the length of the prefix it shares with the last one given. The longer prefix wins without
    a look at the strings; equal ones are compared from that length on, so no known prefix is read again.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    end = (-1, None, 0, 0)  # shared prefix, string, run, place; -1 loses against all

    def duel(x: tuple, y: tuple) -> tuple[tuple, tuple]:
        if x[0] != y[0]:
            return (x, y) if x[0] > y[0] else (y, x)
        if x[0] < 0:
            return x, y
        a, b, n = x[1], y[1], x[0]
        if a == b:
            return x, (len(a), *y[1:])
        while a[n] == b[n]:
            n += 1
        return (x, (n, *y[1:])) if a[n] < b[n] else (y, (n, *x[1:]))

    heads = [(0, r[0][0], i, 0) if r[0] else end for i, r in enumerate(runs)] + [end] * (leaves - len(runs))
    losers = [end] * leaves
    level = heads
    while len(level) > 1:
        half = len(level) // 2
        duels = [duel(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [d[1] for d in duels]
        level = [d[0] for d in duels]
    best = level[0]
    while best[0] >= 0:
        shared, _, run, place = best
        yield run, place, shared
        strings, prefixes = runs[run]
        place += 1
        best = (prefixes[place], strings[place], run, place) if place < len(strings) else end
        node = (run + leaves) // 2
        while node:
            best, losers[node] = duel(best, losers[node])
            node //= 2


def _places(parts: int):
    """Anchor hashes of each slice of texts, dealt to ``parts`` parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text", 16 << 20):
            data, offsets = text_buffers(batch.column("_text"))
            found = [anchors(data[a:b]) for a, b in zip(offsets, offsets[1:])]
            rows = np.repeat(np.arange(batch.num_rows, dtype=np.int32), [len(f[0]) for f in found])
            at, grams = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            keys = np.stack([np.asarray(batch.column(k)) for k in KEY], axis=1)
            part = (grams % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(own):
                    used, row = np.unique(rows[own], return_inverse=True)
                    yield pa.RecordBatch.from_pydict({"part": pa.array([part[own[0]]]), "grams": [(grams[own] >> np.uint64(32)).astype(np.uint32).tobytes()],
                                                      "rows": [row.astype(np.int32).tobytes()], "at": [at[own].astype(np.int32).tobytes()], "keys": [keys[used].tobytes()]})
    return run


def _again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places whose gram occurs at another place too, as far as 32 bits of its hash and its part tell."""
    grams, keys, at = [], [], []
    for batch in batches:
        for r in batch.to_pylist():
            grams.append(np.frombuffer(r["grams"], np.uint32))
            keys.append(np.frombuffer(r["keys"], np.int64).reshape(-1, 2)[np.frombuffer(r["rows"], np.int32)])
            at.append(np.frombuffer(r["at"], np.int32))
    if grams:
        grams, keys, at = map(np.concatenate, (grams, keys, at))
        order = np.argsort(grams)
        same = grams[order][1:] == grams[order][:-1]
        twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        twice = twice[np.argsort(keys[twice, 0], kind="stable")]
        for i in range(0, len(twice), 100_000):
            own = twice[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(keys[own, 0]), pa.array(keys[own, 1]), pa.array(at[own])], [*KEY, "at"])


def _runs(parts: int):
    """Sorted, front-coded runs of the suffixes at the given places, with the bytes before them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text", 8 << 20):
            data, offsets = text_buffers(batch.column("_text"))
            places = batch.column("places")
            count = np.asarray(places.value_lengths())
            rows = np.repeat(np.arange(batch.num_rows), count)
            at = np.asarray(places.flatten()).astype(np.int64) + offsets[rows]
            padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
            views = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + LENGTH)
            grams = np.zeros(len(at), np.uint64)
            for i in range(0, len(at), 50_000):  # the gram's bytes alone decide the part
                some = views[at[i:i + 50_000], BEFORE:BEFORE + GRAM]
                grams[i:i + 50_000] = mix(np.ascontiguousarray(some).view(np.uint64) @ np.array([3, 5, 7, 11], np.uint64))
            part = (grams % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            ids, keys = np.asarray(batch.column("doc_id")), [np.asarray(batch.column(k)) for k in KEY]
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(own):
                    both = views[at[own]]
                    own = own[rank := np.argsort(np.ascontiguousarray(both[:, BEFORE:]).view(f"V{LENGTH}").ravel().view(f"S{LENGTH}"), kind="stable")]
                    both, row = both[rank], rows[own]
                    shared, rest = front_coded(both[:, BEFORE:])
                    # Ids and keys are stored once for each document of the run.
                    used, seat = np.unique(row, return_inverse=True)
                    documents = np.stack([ids[used], keys[0][used], keys[1][used]], axis=1)
                    place = np.stack([seat, at[own] - offsets[row], offsets[row + 1] - at[own]]).astype(np.int32)
                    yield pa.RecordBatch.from_pydict({"part": pa.array([part[own[0]]]), "shared": [shared.tobytes()], "rest": [rest.tobytes()],
                                                      "before": [both[:, :BEFORE].tobytes()], "documents": [documents.tobytes()], "place": [place.tobytes()]})
    return run


def _earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the runs of a part and finds the strings around each suffix that start earlier elsewhere."""
    runs, before, place = [], [], []
    for batch in batches:
        for r in batch.to_pylist():
            shared = np.frombuffer(r["shared"], np.uint8)
            strings = front_decoded(shared, np.frombuffer(r["rest"], np.uint8), LENGTH).tobytes()
            runs.append(([strings[i:i + LENGTH] for i in range(0, len(strings), LENGTH)], shared.tolist()))
            before.append(np.frombuffer(r["before"], np.uint8).reshape(-1, BEFORE))
            seat, *rest = np.frombuffer(r["place"], np.int32).reshape(3, -1)
            place.append(np.column_stack([np.frombuffer(r["documents"], np.int64).reshape(-1, 3)[seat], *rest]))
    if not runs:
        return
    first = np.concatenate([[0], np.cumsum([len(p) for p in place])])
    order = np.array(list(merged(runs)), np.int64)
    del runs
    at, shared = first[order[:, 0]] + order[:, 1], order[:, 2]
    before, place = np.concatenate(before)[at], np.concatenate(place)[at]
    # By document and place; rows equal in id and text are one document.
    early = np.lexsort((place[:, 3], place[:, 2], place[:, 1], place[:, 0]))
    same = (place[early][1:, 1:4] == place[early][:-1, 1:4]).all(axis=1)
    early = early[np.concatenate([[True], ~same])]
    left = np.zeros(len(place), np.uint64)
    repeated = np.zeros((len(place), BEFORE + 2), bool)
    for back in range(BEFORE + 1):
        # Strings that start ``back`` bytes before a suffix: equal in those bytes and in the rest.
        group = np.cumsum(shared < LENGTH - back).astype(np.uint64)
        fits = early[(place[early, 3] >= back) & (place[early, 4] >= LENGTH - back)]
        value = mix(left[fits] + group[fits] * np.uint64(0x9E3779B97F4A7C15))
        rank = np.argsort(value, kind="stable")
        repeated[fits[rank[1:]][value[rank][1:] == value[rank][:-1]], back + 1] = True
        if back < BEFORE:
            left = mix(left + _code[before[:, BEFORE - 1 - back]])
    # Neighbouring starts cover one stretch.
    edge = np.diff(np.concatenate([repeated, np.zeros((len(place), 1), bool)], axis=1).view(np.int8), axis=1)
    row, low = np.nonzero(edge == 1)
    high = np.nonzero(edge == -1)[1]
    for i in range(0, len(row), 100_000):
        r, a, b = row[i:i + 100_000], low[i:i + 100_000], high[i:i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(place[r, 1]), pa.array(place[r, 2]), pa.array(place[r, 3] - b + 1), pa.array(place[r, 3] - a + LENGTH)],
                                         [*KEY, "start", "stop"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "_text", 16 << 20):
        data, offsets = text_buffers(batch.column("_text"))
        kept, spans = [], []
        for a, b, found in zip(offsets, offsets[1:], batch.column("spans").to_pylist()):
            joined = []
            for s in sorted((s["start"], s["stop"]) for s in found or ()):
                if joined and s[0] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], s[1])
                else:
                    joined.append(list(s))
            own, parts, end = data[a:b].tobytes(), [], 0
            for start, stop in joined:
                parts.append(own[end:start])
                end = stop
            kept.append(b"".join(parts) + own[end:])
            spans.append([{"start": s, "stop": e} for s, e in joined])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()),
                                          pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))], ["doc_id", "n_bytes", "kept", "removed"])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, the bytes ``kept``, and ``removed`` (maximal runs of bytes).

    A byte goes if a string of 100 bytes that covers it also starts earlier: in a document with a smaller
    id, or further up in its own. Ids are whole numbers; null counts as the greatest, and different texts
    with one id are ordered by hash. Rows equal in id and text are one document. Null reads as empty.

    A full suffix array would hold a suffix for each byte. Here suffixes are sampled where a gram of 32 bytes
    is the least around it, which every string of 100 bytes holds in the same place. Only suffixes whose gram
    occurs again are exchanged, as sorted front-coded runs, and merged. Strings around equal suffixes are
    then told apart by the bytes before them.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), *row_key(F.col(doc_id), F.col(text)), F.col(text).alias("_text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = f"{KEY[0]} long, {KEY[1]} long"
    sampled = texts.mapInArrow(_places(parts), "part int, grams binary, rows binary, at binary, keys binary")
    again = sampled.repartitionById(parts, F.col("part")).mapInArrow(_again, f"{keys}, at int")
    places = again.groupBy(*KEY).agg(F.collect_set("at").alias("places"))
    # Both joins deal the texts out by the same key and columns, so Spark exchanges them once.
    suffixes = texts.join(places, KEY).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)))
    runs = suffixes.mapInArrow(_runs(parts), "part int, shared binary, rest binary, before binary, documents binary, place binary")
    found = runs.repartitionById(parts, F.col("part")).mapInArrow(_earlier, f"{keys}, start long, stop long")
    spans = found.groupBy(*KEY).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, KEY, "left").select("doc_id", "_text", "spans").mapInArrow(
        _kept, f"doc_id {id_type}, n_bytes long, kept binary, removed array<struct<start:long,stop:long>>")
