"""Personal data: several weak labelers vote on spans, and a classifier learns from their weighted votes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldroute.llm.common import by_size
from fieldroute.llm.spans import Span, outside

KINDS = ["email", "ip", "card", "phone"]

_domain = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_name_end = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_ip = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_card = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Digits with blanks and marks between them, up to the last digit: one number or several side by side.
_digit_run = re.compile(r"(?<![0-9A-Za-z.+-])\(?[0-9]++(?:[\x20().-]++[0-9]++)*+")
#: The usual groups of cards and phones, which tell where a number ends inside such a run.
_grouped = re.compile(r"""(?<![0-9])(?:[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{3}(?![\x20().-]*[0-9]))?|[0-9]{4}([\x20-]?)[0-9]{6}\2[0-9]{5}
    |(?:(?:00[1-9][0-9]{0,2}|1)[\x20.-])?(?:\([0-9]{3}\)[\x20.-]?|[0-9]{3}[\x20.-]?)[0-9]{3}[\x20.-]?[0-9]{4})(?![0-9])""", re.VERBOSE)
#: Addresses with a spelled-out at sign.
_spelled = re.compile(r"\x20?(?:\[at\]|\(at\))\x20?[A-Za-z0-9-]++(?:\x20?(?:\[dot\]|\(dot\)|\.)\x20?[A-Za-z0-9-]++)++", re.IGNORECASE)

#: Words before a span that speak for its kind.
CONTEXT = {
    "email": ["mail", "contact", "write to", "correo", "adresse"],
    "ip": ["ip", "host", "server", "addr", "login"],
    "card": ["card", "visa", "credit", "carte", "karte", "tarjeta"],
    "phone": ["phone", "tel", "call", "fax", "mobile", "handy", "móvil"],
}
#: Common top-level domains, and first digits of card issuers.
DOMAINS = ["com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "us"]
ISSUERS = ["34", "37", "4", "51", "52", "53", "54", "55", "6011", "65", "35", "36"]


def _digits(s: str) -> str:
    return re.sub(r"[^0-9]", "", s)


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def patterned(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each strict pattern."""
    spans, free = [], 0
    for m in _domain.finditer(text):
        # A name can't hold an @, so what lies before this one is looked at once.
        start = m.start() - len(before := text[free:m.start()]) + len(before.rstrip(_name_end))
        if start < m.start():
            spans.append(("email", start, m.end()))
        free = m.end() if start < m.start() else m.start() + 1
    spans += [("ip", *m.span()) for m in _ip.finditer(text) if all(len(x := p.lstrip("0")) <= 3 and int(x or 0) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _card.finditer(text) if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    return spans + [("phone", *m.span()) for m in _phone.finditer(text) if 10 <= len(_digits(m[0])) <= 15]


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The numbers of 10 to 19 digits in a run of digits and separators.

    Numbers in the usual groups are told apart first. What lies between them is one number if it has
    no more than 19 digits; otherwise a number ends at the first blank after its tenth digit.
    """
    if "a" <= text[end:end + 1].lower() <= "z":  # the last word of the run isn't a number, as in "3rd"
        end = max(start, text.rfind(" ", start, end))
    gaps, free = [], start
    for m in _grouped.finditer(text, start, end):
        yield m.span()
        gaps.append((free, m.start()))
        free = m.end()
    for a, b in [*gaps, (free, end)]:
        whole = len(_digits(text[a:b])) <= 19
        first, n = a, 0
        for word in re.finditer(r"[^\x20]+", text[a:b]):
            n += len(_digits(word[0]))
            if not whole and n >= 10:
                yield first, a + word.end()
                first, n = a + word.end(), 0
        yield first, b


def loose(text: str) -> list[Span]:
    """Spans that may be personal data though no strict pattern takes them."""
    spans, free = [], 0
    for m in _spelled.finditer(text):
        start = m.start() - len(before := text[free:m.start()]) + len(before.rstrip(_name_end))
        free = m.end()
        if start < m.start():
            spans.append(("email", start, m.end()))
    for m in _digit_run.finditer(text):
        if m.end() - m.start() < 10:
            continue
        for a, b in _numbers(text, *m.span()):
            value = text[a:b].rstrip(" ().-")
            a, value = a + len(value) - len(value.lstrip(" ).-")), value.lstrip(" ).-")
            n = len(_digits(value))
            if 10 <= n <= 19:
                spans.append(("phone" if n < 14 else "card", a, a + len(value)))
    return spans


def votes(text: str, span: Span, strict: bool) -> tuple[int, int, int]:
    """For (1), against (-1) or no vote (0) of the pattern, gazetteer and context labelers."""
    kind, start, end = span
    value = text[start:end]
    digits = _digits(value)
    if kind == "email":
        listed = 1 if re.split(r"[^A-Za-z0-9]+", value.lower().rstrip(")]"))[-1] in DOMAINS else 0
    elif kind == "ip":
        listed = -1 if value.split(".")[0] in ("0", "127", "255") else 0
    elif kind == "card":
        listed = 1 if digits.startswith(tuple(ISSUERS)) else -1
    else:
        listed = 1 if re.fullmatch(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", value[-14:].strip()) else 0
    form = 1 if strict else -1 if kind == "card" and not luhn(digits) else 0
    before = text[max(0, start - 40):start].lower()
    return form, listed, 1 if any(re.search(rf"\b{w}", before) for w in CONTEXT[kind]) else 0


def features(span: Span, text: str) -> tuple[int, ...]:
    """What the classifier sees of a span's own form: kind, separators, brackets, plus sign and digit count."""
    value = text[span[1]:span[2]]
    n = min(len(_digits(value)), 20)
    return KINDS.index(span[0]), int(bool(re.search(r"[0-9][ .-][0-9]", value))), int("(" in value), int(value.startswith("+")), n // 3


def reliabilities(counts: np.ndarray, ballots: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation over ballots: the probability of each that its span is personal data.

    ``counts`` says how often each row of ``ballots`` was cast. Labelers are taken as independent
    given the truth; each has its own rate of votes for, against and none on true and on false spans.
    """
    truth = np.clip(0.5 + 0.3 * np.sign(ballots.sum(axis=1)), 0.05, 0.95)
    for _ in range(rounds):
        sides = np.stack([(1 - truth) * counts, truth * counts])
        score = np.log(sides.sum(axis=1) + 1)
        score = np.repeat(score[:, None], len(ballots), axis=1)
        for labeler in ballots.T:
            rate = np.stack([sides[:, labeler == v].sum(axis=1) for v in (-1, 0, 1)], axis=1) + 1
            score += np.log(rate / rate.sum(axis=1, keepdims=True))[:, labeler + 1]
        truth = 1 / (1 + np.exp(np.clip(score[0] - score[1], -30, 30)))
    return truth


class Classifier:
    """Logistic regression on one-hot features and votes."""

    def __init__(self, rows: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 25):
        x = np.array([self._inputs(r) for r in rows])
        self.weights = np.zeros(x.shape[1])
        share = counts / counts.sum()
        for _ in range(steps):  # Newton steps with a small ridge
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (share * (truth - p)) - 1e-4 * self.weights
            curve = (x.T * (share * p * (1 - p))) @ x + 1e-4 * np.eye(x.shape[1])
            self.weights += np.linalg.solve(curve, slope)

    @staticmethod
    def _inputs(row) -> np.ndarray:
        kind, apart, bracket, plus, size, *ballot = map(int, row)
        out = np.zeros(4 + 3 + 7 + 9)
        out[kind] = 1
        out[4:7] = apart, bracket, plus
        out[7 + size] = 1
        for i, v in enumerate(ballot):
            out[14 + 3 * i + v + 1] = 1
        return out

    def probability(self, row) -> float:
        return float(1 / (1 + np.exp(-np.clip(self._inputs(row) @ self.weights, -30, 30))))


def learn_spans(docs: DataFrame, text: str = "text") -> Classifier | None:
    """Fits the classifier on all candidate spans of all texts; None if there are none.

    Spans are counted by their few form features and votes, so what reaches the driver is bounded by
    the number of combinations (under 10,000), not by the data.
    """
    names = ["kind", "apart", "bracket", "plus", "size", "form", "listed", "context"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            rows = []
            for t in batch.column("_text").to_pylist():
                if t:
                    strict = patterned(t)
                    rows += [(*features(s, t), *votes(t, s, True)) for s in strict]
                    rows += [(*features(s, t), *votes(t, s, False)) for s in outside(loose(t), strict)]
            columns = np.array(rows, np.int32).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

    found = docs.select(F.col(text).alias("_text")).mapInArrow(run, ", ".join(f"{n} int" for n in names))
    seen = np.array([tuple(r) for r in found.groupBy(*names).agg(F.count("*")).collect()])
    if not len(seen):
        return None
    rows, counts = seen[:, :-1], seen[:, -1].astype(float)
    truth = np.zeros(len(rows))
    for kind in range(len(KINDS)):
        own = rows[:, 0] == kind
        if own.any():
            truth[own] = reliabilities(counts[own], rows[own, 5:])
    return Classifier(rows, truth, counts)


def find_personal(text: str | None, classifier: Classifier | None) -> tuple[list[Span], list[Span]]:
    """Strict matches of a text, and further spans that the classifier takes for personal data; none in a null or empty text."""
    if not text:
        return [], []
    strict = patterned(text)
    more = outside(loose(text), strict)
    return strict, [s for s in more if classifier.probability((*features(s, text), *votes(text, s, False))) >= 0.5]
