"""Personal data in texts: fixed patterns, widened by a semi-Markov conditional random field.

The patterns find well-formed e-mail addresses, IP addresses, card and phone numbers. Around every run of
digits and every @ sign the field scores whole candidate spans of up to five words and chooses boundaries and
kinds jointly, so it also finds data that a pattern misses, such as a number written with unusual separators.
It learns from the patterns' own finds in a bounded sample of the corpus.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import exp

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, str]

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_EMAIL_START = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Every IP address, card and phone number lies in one such run.
_NUMBER_RUN = re.compile(r"\+?[0-9][\x20().0-9-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TRIGGER = re.compile(r"[0-9@]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is right by the Luhn rule."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    found = _EMAIL_START.search(text) if "@" in text else None
    while found:
        yield found.start(), found.end(), "email"
        # The next one may begin right where this one ended, in the middle of a run.
        found = _EMAIL.match(text, found.end()) or _EMAIL_START.search(text, found.end())


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start, then in the order of ``KINDS``; kinds may overlap each other."""
    spans = list(_emails(text))
    for run in _NUMBER_RUN.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        for m in _IP.finditer(text, start, end):
            if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append((*m.span(), "ip"))
        for m in _CARD.finditer(text, start, end):
            digits = _NO_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((*m.span(), "card"))
        for m in _PHONE.finditer(text, start, end):
            if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                spans.append((*m.span(), "phone"))
    return sorted(spans, key=_place)


def _place(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


class SpanField:
    """Semi-Markov conditional random field over the words of a window.

    A labelling cuts the window into spans: single words outside any data, and entities of one to ``LONGEST``
    words. Its score is the sum of the weights of each entity's features; a plain word scores 0.
    """

    LONGEST = 5

    def __init__(self, caution: float = 1.0):
        self.weights: dict[tuple[str, str], float] = {}
        self.caution = caution

    @staticmethod
    def features(text: str, words: list[tuple[int, int]], first: int, last: int) -> list[str]:
        """Features of the whole span, of its characters and of the word before it; none if it cannot be data."""
        span = text[words[first][0]: words[last][1]]
        digits = _NO_DIGIT.sub("", span)
        if not (digits or "@" in span) or not all(_TRIGGER.search(text, *words[i]) for i in (first, last)):
            return []
        shape = re.sub("[0-9]+", "0", re.sub(r"[^\W\d_]+", "a", span))
        letters = "a" in shape
        out = ["any", f"shape {shape[:24]}", f"digits {min(len(digits), 20)} {letters}", f"words {last - first + 1}",
               f"marks {''.join(sorted(set(shape) - {'a', '0', ' '}))[:8]} {letters}"]
        if "@" in span:
            out.append(f"at {span.count('@')} {'.' in span.rpartition('@')[2]} {' ' in span}")
        if not letters and 13 <= len(digits) <= 19:
            out.append(f"luhn {luhn(digits)}")
        if not letters and span.count(".") == 3:
            out.append(f"parts {all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in span.split('.'))}")
        if first:
            before = text[words[first - 1][0]: words[first - 1][1]].lower()
            out.append(f"before {before[-12:]}" if not _TRIGGER.search(before) else "before data")
        return out

    def candidates(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, list[str]]]:
        found = []
        for first in range(len(words)):
            for last in range(first, min(len(words), first + self.LONGEST)):
                if names := self.features(text, words, first, last):
                    found.append((first, last + 1, names))
        return found

    def _score(self, names: list[str], kind: str) -> float:
        return sum(self.weights.get((name, kind), 0.0) for name in names)

    def learn(self, windows: list[tuple[str, list[tuple[int, int]], set[tuple[int, int, str]]]], passes: int = 6) -> None:
        """Adaptive gradient ascent on the conditional likelihood of the given entities, one window at a time."""
        squares: dict[tuple[str, str], float] = defaultdict(lambda: 1.0)
        prepared = [(len(words), self.candidates(text, words), truth) for text, words, truth in windows]
        for _ in range(passes):
            for size, spans, truth in prepared:
                scored = [(a, b, kind, names, exp(min(30.0, self._score(names, kind)))) for a, b, names in spans for kind in KINDS]
                ahead, behind = [1.0] + [0.0] * size, [0.0] * size + [1.0]
                starts, ends = defaultdict(list), defaultdict(list)
                for item in scored:
                    starts[item[0]].append(item)
                    ends[item[1]].append(item)
                for i in range(1, size + 1):
                    ahead[i] = ahead[i - 1] + sum(ahead[a] * w for a, _, _, _, w in ends[i])
                for i in range(size - 1, -1, -1):
                    behind[i] = behind[i + 1] + sum(behind[b] * w for _, b, _, _, w in starts[i])
                for a, b, kind, names, weight in scored:
                    gap = ((a, b, kind) in truth) - ahead[a] * weight * behind[b] / ahead[size]
                    if abs(gap) > 1e-3:
                        for name in names:
                            squares[name, kind] += gap * gap
                            self.weights[name, kind] = self.weights.get((name, kind), 0.0) * 0.9999 + 0.5 * gap / squares[name, kind] ** 0.5

    def decode(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The best labelling's entities. An entity must beat the words outside it by ``caution``."""
        ends = defaultdict(list)
        for a, b, names in self.candidates(text, words):
            value, kind = max((self._score(names, kind), kind) for kind in KINDS)
            if value > self.caution:
                ends[b].append((a, value - self.caution, kind))
        best, back = [0.0], [None]
        for i in range(1, len(words) + 1):
            value, step = best[-1], None
            for a, gain, kind in ends[i]:
                if best[a] + gain > value:
                    value, step = best[a] + gain, (a, kind)
            best.append(value)
            back.append(step)
        found, i = [], len(words)
        while i:
            if back[i]:
                a, kind = back[i]
                found.append((words[a][0], words[i - 1][1], kind))
                i = a
            else:
                i -= 1
        return found[::-1]


def windows_of(text: str, margin: int = 60, longest: int = 400) -> Iterator[list[tuple[int, int]]]:
    """Words around each run of digits and @ signs, without the marks at their ends.

    Runs closer than ``margin`` characters share a window. A window is closed after ``longest`` words, which bounds
    the work for a text that is all digits; the next one goes on from there.
    """
    found = _TRIGGER.search(text)
    while found:
        start = found.start()
        start = max(text.rfind(" ", 0, start), text.rfind("\n", 0, start), -1) + 1
        start = max(start - 30, text.rfind("\n", 0, start) + 1) if start else 0
        while 0 < start and not text[start - 1].isspace():
            start += 1
        words, reach = [], found.end() + margin
        for m in _WORD.finditer(text, start):
            if m.start() > reach or len(words) == longest:
                break
            a, b = m.span()
            while b - a > 1 and text[b - 1] in ".,;:!?)\"'>]":
                b -= 1
            while b - a > 1 and text[a] in "\"'<[":
                a += 1
            words.append((a, b))
            if _TRIGGER.search(text, a, b):
                reach = b + margin
        yield words
        found = _TRIGGER.search(text, max(words[-1][1], found.end()) if words else found.end())


def find_spans(text: str, field: SpanField | None) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans: the field adds those that touch none of the patterns'."""
    base = pattern_spans(text)
    if field is None:
        return base, base
    taken, at, added = sorted(base), 0, []
    for words in windows_of(text):
        for a, b, kind in field.decode(text, words):
            while at < len(taken) and taken[at][1] <= a:
                at += 1
            if not any(s < b and a < e for s, e, _ in taken[at: at + 8]):
                added.append((a, b, kind))
    return base, sorted(base + added, key=_place) if added else base


def fit_field(docs: DataFrame, rows: int = 800) -> SpanField:
    """Learns the field from at most ``rows`` windows of texts that hold digits or @ signs, drawn by a hash of the text.

    An entity of the patterns that fills whole words of a window is true there. Half of the windows are drawn from
    those with such an entity. Only the windows, of a few hundred characters each, reach the driver.
    """
    @F.arrow_udf("array<struct<text string, found boolean>>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text, cuts = value.as_py() or "", []
            spans = pattern_spans(text)
            for words in windows_of(text, longest=40):
                a, b = words[0][0], words[-1][1]
                if b - a <= 600:
                    cuts.append({"text": text[a:b], "found": any(a <= s and e <= b for s, e, _ in spans)})
            out.append(cuts)
        return pa.array(out, pa.list_(pa.struct([("text", pa.string()), ("found", pa.bool_())])))

    part = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1000))
    count = docs.filter(F.col("text").rlike("[0-9@]")).count()
    some = docs.filter(F.col("text").rlike("[0-9@]") & (part <= F.lit(1000 * 4 * rows // max(count, 1))))
    cuts = some.select(F.explode(cut("text")).alias("w")).select("w.*").distinct()
    texts = []
    for found in (True, False):
        chosen = cuts.filter(F.col("found") == found).orderBy(F.xxhash64("text"), "text").limit(rows // 2)
        texts += [r.text for r in chosen.collect()]
    field, examples = SpanField(), []
    for text in texts:
        for words in windows_of(text, longest=40):
            begins, ends = {a: i for i, (a, _) in enumerate(words)}, {b: i + 1 for i, (_, b) in enumerate(words)}
            examples.append((text, words, {(begins[a], ends[b], kind) for a, b, kind in pattern_spans(text) if a in begins and b in ends}))
    field.learn(examples)
    return field


def personal_spans(text: Column, field: SpanField | None) -> Column:
    """Struct of ``base`` and ``spans``: arrays of (kind, start, end) in code points, end exclusive."""
    one = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    ddl = "array<struct<kind string, start long, end long>>"

    @F.arrow_udf(f"base {ddl}, spans {ddl}")
    def find(texts: pa.Array) -> pa.Array:
        columns = [], []
        for value in texts:
            for column, spans in zip(columns, find_spans(value.as_py() or "", field)):
                column.append([{"kind": kind, "start": a, "end": b} for a, b, kind in spans])
        return pa.StructArray.from_arrays([pa.array(c, one) for c in columns], ["base", "spans"])

    return find(text)


def mask_personal_data(docs: DataFrame, field: SpanField | None) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets, as in ``[email]``.

    Overlapping spans become one, named after the first. Null texts stay null; all other columns pass through.
    """
    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text, pieces, at = value.as_py(), [], 0
            for a, b, kind in find_spans(text, field)[1] if text else ():
                if a >= at:
                    pieces += text[at:a], f"[{kind}]"
                at = max(at, b)
            out.append("".join(pieces) + text[at:] if pieces else text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", mask("text"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the patterns' finds, and all spans as text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_field(docs)).alias("f")).select("doc_id", "f.*")

    def listed(name: str) -> Column:
        return F.array_join(F.transform(name, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) AS long) AS n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
