"""Benchmark decontamination by winnowed word fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldroute.llm.common import KEY, by_size, row_key, text_buffers
from fieldroute.llm.words import WORD, hashed_words, mix, windows


def _gram(span: int) -> tuple[int, int]:
    """Words in a fingerprint and fingerprints in a selection window, for shared spans of ``span`` words."""
    size = (span + 1) // 2
    return size, span - size + 1


def _selected(grams: np.ndarray, inside: np.ndarray, width: int) -> np.ndarray:
    """Winnowing: the grams that are the least of some window of ``width`` grams in their text."""
    if not len(grams):
        return inside
    least, whole = grams.copy(), inside.copy()
    for i in range(1, width):
        least[:-i] = np.minimum(least[:-i], grams[i:]) if i < len(grams) else least[:-i]
        whole[:-i] &= inside[i:]
        whole[len(whole) - i:] = False
    least = np.where(whole, least, 0)
    most = least.copy()
    for i in range(1, min(width, len(grams))):
        most[i:] = np.maximum(most[i:], least[:-i])
    return inside & (most == grams)


def fingerprints(docs: DataFrame, keys: str, spans: list[int], with_context: bool, filler: int) -> DataFrame:
    """Winnowed fingerprints of ``_text`` for shared spans of each length in ``spans``.

    ``keys`` names the columns to keep, with types. With context, a row also has the word hashes
    around the fingerprint as far as a span through it can reach, filled with ``filler`` beyond the text.
    """
    names = [x.split()[0] for x in keys.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            words, first = hashed_words(*text_buffers(batch.column("_text")))
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(first))
            for span in spans:
                size, width = _gram(span)
                grams, inside = windows(words, first, size)
                grams = np.maximum(mix(grams + np.uint64(span)), np.uint64(1))
                at = np.flatnonzero(_selected(grams, inside, width))
                rows = text_of[at]
                columns = [batch.column(n).take(pa.array(rows)) for n in names]
                columns += [pa.array(grams[at].view(np.int64)), pa.array(at - first[rows]), pa.array(np.full(len(at), span, np.int32))]
                if with_context:
                    reach = at[:, None] + np.arange(size - span, span)
                    seen = (reach >= first[rows][:, None]) & (reach < first[rows + 1][:, None])
                    context = np.where(seen, words[np.where(seen, reach, 0)], np.uint64(filler)) if len(at) else np.zeros((0, 1), np.uint64)
                    columns.append(pa.array([x.tobytes() for x in context], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, [*names, "gram", "place", "span", *["context"] * with_context])

    return docs.mapInArrow(run, f"{keys}, gram long, place long, span int" + ", context binary" * with_context)


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extends each matching fingerprint over equal words and keeps stretches as long as its span."""
    for batch in batches:
        spans = np.asarray(batch.column("span"))
        for span in np.unique(spans):
            part = batch.filter(pa.array(spans == span))
            size = _gram(int(span))[0]
            reach = int(span) - size
            both = [np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint64).reshape(part.num_rows, -1) for c in ("context", "item_context")]
            same = both[0] == both[1]
            left = np.cumprod(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
            right = np.cumprod(same[:, reach + size:], axis=1).sum(axis=1)
            hit = same[:, reach:reach + size].all(axis=1) & (left + size + right >= span)
            place = np.asarray(part.column("place"))
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c).filter(pa.array(hit)) for c in (*KEY, "item_id")], pa.array((place - left)[hit]), pa.array((place + size + right)[hit])],
                [*KEY, "item_id", "start", "stop"])


def shared_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", span: int = 10) -> DataFrame:
    """Stretches of words that documents share with benchmark items: row key, item_id, start and stop word.

    Every shared run of ``span`` words is found, since any such run holds a whole selection window
    and both sides keep its least fingerprint. An item with fewer words is looked for as a whole. Texts
    without words share nothing. Two passes run over the documents: one finds those with a fingerprint of
    any item, the other extends their matches.
    """
    texts = docs.select(*row_key(F.col(doc_id), F.col(text)), F.col(text).alias("_text"))
    count = F.regexp_count(F.coalesce(F.col(item_text), F.lit("")), F.lit(WORD))
    items = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("_text"), F.least(count, F.lit(span)).alias("_span"))
    # At most ``span`` different numbers.
    spans = sorted(r[0] for r in items.select("_span").distinct().collect() if r[0])
    if not spans:
        spans = [span]
    grams = fingerprints(items, "item_id string, _span int", spans, True, 1).where("span = _span").drop("_span", "place")
    keys = ", ".join(f"{k} long" for k in KEY)
    known = grams.select("gram").distinct()
    suspects = fingerprints(texts, keys, spans, False, 0).join(known, "gram", "left_semi").select(*KEY).distinct()
    found = fingerprints(texts.join(suspects, KEY, "left_semi"), keys, spans, True, 0)
    pairs = found.join(grams.withColumnRenamed("context", "item_context").drop("span"), "gram")
    return pairs.select(*KEY, "item_id", "span", "place", "context", "item_context").mapInArrow(
        _extended, f"{keys}, item_id string, start long, stop long")


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **names) -> DataFrame:
    """One row per row of ``docs``: n_words, n_hit (words inside shared passages) and ``items`` (sorted item ids).

    Rows with the same id and text share one result. Item ids are compared as strings; a null one
    is not listed, though its words are hit.
    """
    passages = shared_passages(docs, items, doc_id, text, **names)
    words = passages.select(*KEY, "start", "stop").distinct().select(*KEY, F.explode(F.sequence("start", F.col("stop") - 1)).alias("w"))
    hit = words.distinct().groupBy(*KEY).agg(F.count("*").alias("n_hit"))
    named = passages.select(*KEY, "item_id").distinct().groupBy(*KEY).agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    count = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    return (docs.select(F.col(doc_id).alias("doc_id"), *row_key(F.col(doc_id), F.col(text)), count.alias("n_words"))
            .join(hit.join(named, KEY), KEY, "left")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", F.array().cast("array<string>"))}))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **names) -> DataFrame:
    """``docs`` without the rows that share a passage with an item, with all their columns."""
    hit = shared_passages(docs, items, doc_id, text, **names).select(*KEY).distinct()
    key = row_key(F.col(doc_id), F.col(text))
    return docs.join(hit, (hit[KEY[0]] == key[0]) & (hit[KEY[1]] == key[1]), "left_anti")
