"""Packing of tokenized documents into sequences of fixed length, by bulk-synchronous best fit."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldroute.llm.common import by_size, stored, text_buffers
from fieldroute.operators.ranking import rank_within
from fieldroute.session import materialize

_blank = np.zeros(256, bool)
_blank[[9, 10, 11, 12, 13, 32]] = True
_plain = np.zeros(256, bool)
_plain[ord("0"):ord("9") + 1] = _plain[ord("A"):ord("Z") + 1] = _plain[ord("a"):ord("z") + 1] = True
_small = np.arange(256, dtype=np.uint8)
_small[ord("A"):ord("Z") + 1] += 32


class WordTokenizer:
    """Encodes texts word by word with a tokenizer that never joins tokens over white space.

    Such a tokenizer gives a text the ids of its words in turn, so each different word is encoded once
    and kept (up to ``most`` words) for as long as the worker process lives.
    """

    def __init__(self, definition: str, most: int = 200_000):
        self.definition, self.most = definition, most
        self.tokenizer, self.known = None, {}

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "most": self.most, "tokenizer": None, "known": {}}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and n + 1 offsets of the texts' ids."""
        if not self.tokenizer:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.definition)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        # Special tokens are written <|...|> and case counts in them; other text is read in lower case.
        if b"<|" not in data.tobytes():
            data = _small[data]
        begins = np.zeros(len(data), bool)
        # A full stop or comma after a plain letter or digit starts a token of its own too.
        begins[1:] = (_blank[data[:-1]] & ~_blank[data[1:]]) | (_plain[data[:-1]] & ((data[1:] == ord(".")) | (data[1:] == ord(","))))
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        begins = np.flatnonzero(begins)
        ends = pa.py_buffer(np.append(begins, len(data)).astype(np.int64))
        words = pa.LargeStringArray.from_buffers(len(begins), ends, pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        distinct = [w.strip("\t\n\x0b\f\r ") for w in words.dictionary.to_pylist()]
        if len(self.known) > self.most:
            self.known.clear()
        new = list({w for w in distinct if w not in self.known})
        # Many words go in one text, with a control character as a word of its own between them.
        mark = self.tokenizer.encode("\x01", add_special_tokens=False).ids[0]
        for i in range(0, len(new), 5000):  # an encoding object is far larger than its ids
            groups = [new[j:j + 100] for j in range(i, min(i + 5000, len(new)), 100)]
            for group, found in zip(groups, self.tokenizer.encode_batch_fast([" \x01 ".join(g) for g in groups], add_special_tokens=False)):
                ids = np.array(found.ids, np.uint32)
                cuts = [-1, *np.flatnonzero(ids == mark).tolist(), len(ids)]
                if len(cuts) != len(group) + 1:  # a word holds the control character itself
                    own = self.tokenizer.encode_batch_fast(group, add_special_tokens=False)
                    self.known.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in zip(group, own))
                    continue
                raw = ids.tobytes()
                self.known.update((w, raw[4 * a + 4:4 * b]) for w, a, b in zip(group, cuts, cuts[1:]))
        ids = [self.known[w] for w in distinct]
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        start = np.cumsum(length) - length
        at = np.asarray(words.indices)
        many = length[at]
        reached = np.concatenate([[0], np.cumsum(many)])
        flat = np.frombuffer(b"".join(ids), np.uint32)[np.repeat(start[at] - reached[:-1], many) + np.arange(reached[-1])]
        return flat, reached[np.searchsorted(begins, offsets)]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokenizes texts and cuts those longer than ``capacity``: doc_id, piece, start, length, ids.

    ``ids`` holds little-endian unsigned 32-bit numbers; each document ends with ``end_id``, so a null or
    empty text is one piece of length 1. The tokenizer must not join tokens over white space and must
    lower-case its input. The driver reads its file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(f.read()))
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            ids, first = shared.value.encode(*text_buffers(batch.column("_text")))
            rows, pieces, starts, lengths, parts = [], [], [], [], []
            for row in range(batch.num_rows):
                own = ids[first[row]:first[row + 1]].tobytes() + end
                for piece, at in enumerate(range(0, len(own), 4 * capacity)):
                    part = own[at:at + 4 * capacity]
                    rows.append(row), pieces.append(piece), starts.append(at // 4), lengths.append(len(part) // 4), parts.append(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts), pa.array(lengths), pa.array(parts, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Matches documents with gaps in supersteps; rows of (length, first rank, first sequence, offset).

    Documents of one length are interchangeable, and so are sequences with one gap. A superstep takes
    the longest open length and sweeps the sorted gaps from its successor, the smallest gap that holds it:
    by rank, each document gets one sequence of that gap, those left over go on to the next gap, and new
    sequences open when no gap is left. The gaps are updated before the next superstep. There are at most
    ``capacity`` lengths and gaps, however many documents there are.
    """
    runs: dict[int, list[tuple[int, int]]] = {}
    gaps: list[int] = []
    placed, opened = [], 0

    def put(gap: int, first: int, n: int) -> None:
        if gap not in runs:
            runs[gap] = []
            insort(gaps, gap)
        runs[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                more = -(-left // (capacity // length))
                put(capacity, opened, more)
                opened += more
                continue
            gap = gaps[at]
            first, n = runs[gap].pop()
            if n > left:
                runs[gap].append((first + left, n - left))
                n = left
            if not runs[gap]:
                del runs[gap], gaps[at]
            placed.append((length, rank, first, capacity - gap))
            if gap > length:
                put(gap - length, first, n)
            rank, left = rank + n, left - n
    return np.array(placed, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, order: list[Column], capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` with a ``length`` from 1 to ``capacity``.

    Pieces are range-sorted by length and ``order``, which numbers those of one length even if they are a
    large share of all. Offsets are gapless from 0 in each sequence; sequence ids are gapless from 0 too.
    """
    ranked = rank_within(pieces, ["length"], order, "_rank", dtype="long")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit(counts, capacity)
    keys = (plan[:, 0] << 48) + plan[:, 1]
    order_ = np.argsort(keys)
    keys, plan = keys[order_], plan[order_]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64) - 1
        at = np.searchsorted(keys, wanted, "right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 2] + wanted - keys[at], "offset": plan[at, 3]})

    return ranked.withColumn("_at", placed("length", "_rank")).select(*pieces.columns, "_at.sequence_id", "_at.offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The pieces of all documents with their token ids and their places in training sequences.

    Ids are written once; only lengths and places are sorted and matched, then joined back to them.
    """
    pieces = token_pieces(docs, tokenizer_file or default_tokenizer()).withColumn("_piece_row", F.monotonically_increasing_id())
    pieces = stored(pieces)
    places = pack(pieces.select("_piece_row", "length"), [F.col("_piece_row")]).drop("length")
    return pieces.join(places, "_piece_row").drop("_piece_row")


def packed_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer_file or default_tokenizer())
    pieces = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pack(pieces, [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")])
