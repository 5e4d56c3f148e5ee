"""Secret scans: fixed credential patterns, and automata that recognise further credentials by their format."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldroute.llm.automata import Automaton
from fieldroute.llm.common import by_size, stored
from fieldroute.llm.spans import Span, outside, replaced

KINDS = ["assign", "access", "hex", "format"]

_assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", re.ASCII)
_access = re.compile(r"AKIA[A-Z0-9]{14,}+")
_hex = re.compile(r"[0-9a-f]{16,}+")
#: What may be a credential by its format: as long a run of the characters that encodings of random bytes use as labelled ones have.
_token = re.compile(r"[A-Za-z0-9+/_=-]{12,}+")
#: Log2 probability of a pair of characters that no ordinary word shows.
UNSEEN = -10.0
#: Bits that choose one character of a class, if all are equally likely.
_choice = {"d": log2(10), "x": log2(6), "a": log2(20), "A": log2(26)}

_classes = str.maketrans({c: "d" for c in "0123456789"} | {c: "x" for c in "abcdef"} | {c: "a" for c in "ghijklmnopqrstuvwxyz"}
                         | {c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def patterned(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each fixed pattern."""
    spans = [("assign", *m.span()) for m in _assign.finditer(text) if len(m[1]) >= 12]
    spans += [("access", *m.span()) for m in _access.finditer(text)]
    return spans + [("hex", *m.span()) for m in _hex.finditer(text)]


def shape(token: str) -> str:
    """Digits, hexadecimal letters, other small letters and capitals as one symbol each."""
    return token.translate(_classes)


class Formats:
    """Automata of credential formats, and how the letters of ordinary long words follow each other.

    Credentials are random within their format, so its characters count as drawn evenly from their classes.
    """

    def __init__(self, credentials: dict[str, list[str]], ordinary: list[str]):
        self.automata = [Automaton([shape(x) for x in xs]) for xs in credentials.values() if xs]
        follow = Counter(pair for x in ordinary for s in [f"^{x}$"] for pair in zip(s, s[1:]))
        begun = Counter()
        for (a, _), n in follow.items():
            begun[a] += n
        self.ordinary = {pair: max(log2(n / begun[pair[0]]), UNSEEN) for pair, n in follow.items()}

    def score(self, token: str) -> float:
        """Bits by which the best credential format explains the token better than ordinary words do."""
        s = shape(token)
        plain = sum(self.ordinary.get(pair, UNSEEN) for pair in zip("^" + token, token + "$"))
        return max((a.bits(s) for a in self.automata), default=-1e9) - sum(_choice.get(c, 0.0) for c in s) - plain


def learn_formats(docs: DataFrame, text: str = "text", examples: int = 500, words: int = 5000) -> Formats:
    """Learns formats from the credentials that the fixed patterns find in ``docs``.

    Every text is searched; ``examples`` is the number of different values of each kind that the automata are
    fitted on, and ``words`` that of long words of letters which stand for ordinary text. They are those with the least hashes, so the
    choice doesn't depend on the order of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            found = set()
            for t in batch.column("_text").to_pylist():
                spans = patterned(t or "")
                for kind, a, b in spans:
                    found.add((kind, re.split(r"[\x20:=\"']", t[a:b])[-1] if kind == "assign" else t[a:b]))
                if t:
                    found |= {("word", m[0]) for m in _token.finditer(t) if m[0].isalpha() and not m[0].isupper()}
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())], ["kind", "value"])

    found = stored(docs.select(F.col(text).alias("_text")).mapInArrow(run, "kind string, value string").distinct())
    values: dict[str, list[str]] = {}
    for kind in ("assign", "access", "hex", "word"):
        own = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value")
        values[kind] = [r[1] for r in own.limit(words if kind == "word" else examples).collect()]
    return Formats({k: v for k, v in values.items() if k != "word"}, values["word"])


def find_secrets(text: str | None, formats: Formats, least_bits: float = 20.0) -> tuple[list[Span], list[Span]]:
    """Pattern matches of a text, and further tokens that a learned format explains better by ``least_bits``.

    Every token of 12 or more characters is scored. A null or empty text has none.
    """
    if not text:
        return [], []
    fixed = patterned(text)
    tokens = [("format", *m.span()) for m in _token.finditer(text)]
    return fixed, [s for s in outside(tokens, fixed) if formats.score(text[s[1]:s[2]]) >= least_bits]


def redacted(docs: DataFrame, formats: Formats, text: str = "text", filler: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all rows and other columns stay, null and empty texts too."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            clean = [t and replaced(t, sum(find_secrets(t, formats), []), filler) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)


def mark_texts(docs: DataFrame, find: Callable[[str | None], tuple[list[Span], list[Span]]], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, and arrays ``fixed`` and ``learned`` of marked spans."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            found = [find(t) for t in batch.column("_text").to_pylist()]
            rows = [[[dict(zip(("kind", "start", "stop"), s)) for s in f[i]] for f in found] for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows[0], span), pa.array(rows[1], span)], ["doc_id", "fixed", "learned"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,stop:int>>"
    return texts.mapInArrow(run, f"doc_id {kind}, fixed {spans}, learned {spans}")
