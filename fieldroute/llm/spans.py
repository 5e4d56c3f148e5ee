"""Marked stretches of texts: kinds, order, and their written form."""

from __future__ import annotations

#: Kind, first and end character (code points, end exclusive).
Span = tuple[str, int, int]


def written(spans: list[Span], kinds: list[str]) -> str:
    """``kind:start:end`` by start and then by the order of ``kinds``, joined by commas."""
    order = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], order[s[0]], s[2])))


def outside(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans that touch none of ``taken`` and no earlier one of their own."""
    marks = sorted((a, b) for _, a, b in taken)
    kept, i, reached = [], 0, 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        while i < len(marks) and marks[i][0] < end:
            reached = max(reached, marks[i][1])
            i += 1
        if start >= reached:
            kept.append((kind, start, end))
            reached = end
    return kept


def replaced(text: str, spans: list[Span], filler: str) -> str:
    """``text`` with each maximal run of overlapping spans replaced by ``filler``."""
    out, end = [], 0
    for _, a, b in sorted(spans, key=lambda s: s[1]):
        if a >= end:
            out += [text[end:a], filler]
        end = max(end, b)
    return "".join(out) + text[end:]
