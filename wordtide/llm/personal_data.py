"""Find personal data in texts: fixed patterns, and a semi-Markov model for what they miss.

E-mail addresses, IP addresses, card numbers and phone numbers in their plain forms are found by
patterns. A semi-Markov conditional random field then reads the places around digits and at-signs. It
scores whole candidate spans by features of the span (its shape, its digits, the words around it) and a
dynamic programme over spans of bounded length chooses boundaries and kinds together. It learns from
the patterns' own finds and from variants of them in looser notation, which the patterns do not match.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits with what may stand between them in an IP address or card number.
_NUMBERS = re.compile(r"[0-9][0-9 .-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

Span = tuple[str, int, int]  # kind, start, end (exclusive), in code points


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Personal data in plain notation, leftmost first and without overlaps within a kind.

    An address of four numbers needs parts up to 255, a card number 12 to 19 digits and a right check
    digit, a phone number a plus sign and 9 to 15 digits. What fails is dropped, not searched again.
    """
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for numbers in _NUMBERS.finditer(text):
        start, end = numbers.span()
        if end - start >= 7:
            found += [("ip", *m.span()) for m in _IP.finditer(text, start, end)
                      if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split("."))]
        if end - start >= 12:
            for m in _CARD.finditer(text, start, end):
                digits = "".join(_DIGIT.findall(m[0]))
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# Places that may hold personal data: words with a digit or an at-sign, and what links them.
_PLACE = re.compile(r"[^\s0-9@]{0,64}[0-9@](?:[^\s]{0,64}(?:[ ](?=[(+]?[0-9]))?)*+")
_MARK = re.compile("[0-9@]")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|\s|.", re.S)
MAX_ATOMS, MAX_PLACE = 16, 400
# What a text with a find of the patterns holds.
_LIKELY = r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z0-9]|\+[0-9][ ().0-9-]{7}|[0-9]\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]|([0-9][ -]?){12}"


@dataclass(frozen=True)
class Place:
    """A stretch of text cut into atoms: runs of digits, runs of letters and single characters."""

    text: str
    start: int
    ends: tuple[int, ...]  # borders between atoms, from the stretch's start
    following: float = math.inf  # where the next piece begins, if the stretch goes on: spans from there on are its own

    def features(self, i: int, j: int) -> list[str]:
        """What the model sees of the span from border i to border j."""
        span = self.text[self.ends[i]:self.ends[j]]
        digits = sum(map(len, re.findall("[0-9]+", span)))
        shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", lambda m: str(min(len(m[0]), 9)), span))
        before, after = self.text[self.ends[i] - 1:self.ends[i]], self.text[self.ends[j]:self.ends[j] + 1]
        return ["shape " + shape, f"digits {digits}", "set " + "".join(sorted(set(re.sub("[0-9]", "", shape)))),
                "before " + ("a" if before.isalnum() else before), "after " + ("a" if after.isalnum() else after),
                f"card {12 <= digits <= 19 and passes_luhn(''.join(re.findall('[0-9]', span)))}"]


def places(text: str) -> Iterator[Place]:
    """Where to look: every stretch with a digit or an at-sign; long ones in pieces that share as much as a span may hold."""
    if not _MARK.search(text):
        return
    for m in _PLACE.finditer(text):
        start = m.start()
        while start < m.end():
            stretch = text[start:min(start + MAX_PLACE, m.end())]
            ends = (0, *(a.end() for a in _ATOM.finditer(stretch)))
            if start + len(stretch) == m.end():
                yield Place(stretch, start, ends)
                break
            following = start + (ends[-1 - MAX_ATOMS] if len(ends) > 2 * MAX_ATOMS else ends[-2] or ends[-1])
            yield Place(stretch, start, ends, following)
            start = following


@dataclass(frozen=True)
class SpanModel:
    """Weights of (kind, feature); atoms outside spans score 0."""

    weights: dict[tuple[str, str], float]

    def scores(self, place: Place) -> dict[tuple[int, int], list[float]]:
        """Each candidate span's score by kind. A span holds a digit and neither starts nor ends in space."""
        ends, found = place.ends, {}
        for i in range(len(ends) - 1):
            if place.text[ends[i]].isspace():
                continue
            for j in range(i + 1, min(i + MAX_ATOMS, len(ends) - 1) + 1):
                span = place.text[ends[i]:ends[j]]
                if not span[-1].isspace() and len(span) > 5 and ("@" in span or _DIGIT.search(span)):
                    features = place.features(i, j)
                    found[i, j] = [sum(self.weights.get((kind, f), 0.0) for f in features) for kind in KINDS]
        return found

    def best(self, place: Place, least: float = 0.0) -> list[tuple[int, int, int]]:
        """The spans (first border, last border, kind) of the highest total score."""
        n = len(place.ends)
        by_end = defaultdict(list)
        for (i, j), scores in self.scores(place).items():
            kind = max(range(len(KINDS)), key=scores.__getitem__)
            if scores[kind] > least:
                by_end[j].append((i, kind, scores[kind]))
        if not by_end:
            return []
        total, back = [0.0] * n, [None] * n
        for j in range(1, n):
            total[j] = total[j - 1]
            for i, kind, score in by_end[j]:
                if total[i] + score > total[j]:
                    total[j], back[j] = total[i] + score, (i, j, kind)
        spans, j = [], n - 1
        while j > 0:
            if back[j]:
                spans.append(back[j])
            j = back[j][0] if back[j] else j - 1
        return spans[::-1]


def fit_span_model(examples: list[tuple[Place, set[tuple[int, int, int]]]], rounds: int = 6,
                   rate: float = 0.3, decay: float = 1e-3) -> SpanModel:
    """Maximum likelihood over all segmentations, by gradient steps from forward and backward sums."""
    weights: dict[tuple[str, str], float] = defaultdict(float)
    model, seen = SpanModel(weights), defaultdict(lambda: 1e-8)
    for turn in range(rounds):
        for place, gold in examples:
            scores, n = model.scores(place), len(place.ends)
            add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
            starts, stops = defaultdict(list), defaultdict(list)
            for (i, j), by_kind in scores.items():
                for kind, s in enumerate(by_kind):
                    stops[j].append((i, s))
                    starts[i].append((j, s))
            forward, backward = [0.0] * n, [0.0] * n
            for j in range(1, n):
                forward[j] = forward[j - 1]
                for i, s in stops[j]:
                    forward[j] = add(forward[j], forward[i] + s)
            for i in range(n - 2, -1, -1):
                backward[i] = backward[i + 1]
                for j, s in starts[i]:
                    backward[i] = add(backward[i], backward[j] + s)
            for (i, j), by_kind in scores.items():
                features = None
                for kind, s in enumerate(by_kind):
                    slope = ((i, j, kind) in gold) - math.exp(min(0.0, forward[i] + s + backward[j] - forward[-1]))
                    if abs(slope) > 1e-3:
                        features = features or place.features(i, j)
                        for f in features:
                            key = (KINDS[kind], f)
                            step = slope - decay * weights[key]
                            seen[key] += step * step
                            weights[key] += rate * step / math.sqrt(seen[key])
    return SpanModel(dict(weights))


def _looser(text: str, spans: list[Span], rng: random.Random) -> tuple[str, list[Span]]:
    """The text with some of its finds rewritten in notations that the patterns do not match."""
    out, at, moved = [], 0, []
    for kind, start, end in spans:
        if start < at:
            continue
        found = text[start:end]
        if kind == "phone" and rng.random() < 0.6:
            found = rng.choice([re.sub(r"^\+[0-9]+[ .-]*", "", found), "00" + found[1:],
                                re.sub(r"[() .-]+", "-", re.sub(r"^\+[0-9]+[ .-]*", "", found)).strip("-")])
        elif kind == "card" and rng.random() < 0.3:
            digits = "".join(_DIGIT.findall(found))
            found = ".".join(digits[i:i + 4] for i in range(0, len(digits), 4))
        out += [text[at:start], found]
        begin = sum(map(len, out)) - len(found)
        moved.append((kind, begin, begin + len(found)))
        at = end
    return "".join([*out, text[at:]]), moved


def learn_personal_data(docs: DataFrame, text: str = "text", max_texts: int = 400, max_places: int = 800) -> SpanModel:
    """Fit the span model on at most ``max_texts`` texts with finds of the patterns, chosen by hash.

    At most ``max_places`` stretches of these texts are examples, drawn at random. Without such texts the model
    finds nothing.
    """
    chosen = (docs.where(F.col(text).rlike(_LIKELY)).select(F.col(text).alias("text")).distinct()
              .orderBy(F.xxhash64("text"), "text").limit(max_texts))
    examples, rng = [], random.Random(11)
    for row in chosen.toLocalIterator():
        for whole in (row["text"], None):
            if not (spans := pattern_spans(row["text"])):
                break
            if whole is None:
                if not any(kind in ("phone", "card") for kind, _, _ in spans):
                    continue
                whole, spans = _looser(row["text"], spans, rng)
            kinds = {(start, end): KINDS.index(kind) for kind, start, end in spans}
            for place in places(whole):
                border = {place.start + e: k for k, e in enumerate(place.ends)}
                gold = {(border[a], border[b], kind) for (a, b), kind in kinds.items() if a in border and b in border}
                examples.append((place, gold))
    rng.shuffle(examples)
    return fit_span_model(examples[:max_places])


def find_spans(text: str, model: SpanModel, least: float = 2.0) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those with the model's spans that overlap none of them."""
    base = pattern_spans(text)
    found, starts, ends = list(base), [], []
    for _, start, end in sorted(base, key=lambda s: s[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    last = 0
    for place in places(text):
        for i, j, kind in model.best(place, least):
            start, end = place.start + place.ends[i], place.start + place.ends[j]
            # The patterns' finds, joined where they overlap, and the model's own before this one must lie beside it.
            if last <= start < place.following and bisect_right(ends, start) == bisect_left(starts, end):
                found.append((KINDS[kind], start, end))
                last = end
    return base, sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add base_spans (the patterns' finds) and spans (those and the model's) to each row.

    A span gives its kind, start and end (exclusive) in code points. Null and empty texts have none.
    Existing columns of these names are replaced.
    """

    @F.arrow_udf(f"struct<base: {_SPANS}, spans: {_SPANS}>")
    def spans_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("kind", "start", "end")
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            found = [find_spans(t.as_py(), model) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([[dict(zip(names, s)) for s in f[k]] for f in found], span) for k in (0, 1)], ["base", "spans"])

    return (docs.withColumn("_found", spans_of(F.coalesce(F.col(text), F.lit(""))))
            .withColumns({"base_spans": F.col("_found.base"), "spans": F.col("_found.spans")}).drop("_found"))


def mask_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Replace every span in the texts by its kind in angle brackets, such as ``<email>``.

    Overlapping spans are masked together, by the kind of the first. Null texts stay null.
    """

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if (whole := t.as_py()) is None else _masked(whole, find_spans(whole, model)[1])
                         for t in texts], pa.string())

    return docs.withColumn(text, masked(text))


def _masked(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
