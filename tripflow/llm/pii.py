"""Personal data in texts: strict formats, plus looser ones chosen by boosted trees.

Strict spans (e-mail addresses, IPv4 addresses, card numbers and phone numbers
that pass their checks) are always reported. High-recall generators also
propose looser spans, which may overlap: numbers written like phone or card
numbers, and addresses spelt out with "at" and "dot". Gradient-boosted trees
judge each proposal by its format and its context, and those whose calibrated
probability reaches ``threshold`` are added.

The trees are fitted on a bounded sample of documents. Its strict spans,
rewritten in the usual looser spellings in their own context, are the positive examples. Strict spans
rewritten as other numbers, phone numbers as bare digits that no word before them calls a phone number, and proposals that cannot be what they are proposed
as, are the negative ones. Other proposals may be real personal data and teach
nothing. Invented texts are added, so that a sample with few strict spans will do.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import BoostedTrees, fit

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS = 4_000  # documents the classifier is fitted on, at most
EXAMPLES_PER_DOCUMENT = 50  # at most, so that one long document does not decide what the trees learn
INVENTED_TEXTS = 100  # of each kind, added to the sample
THRESHOLD = 0.95

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A run of digits that cannot start an address at its first digit cannot start one later either.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPELT_ADDRESS = re.compile(r"[ (\[]{1,2}at[ )\]]{1,2}([A-Za-z0-9-]+)[ (\[]{1,2}dot[ )\]]{1,2}([A-Za-z]{2,})", re.IGNORECASE)
NUMBER = re.compile(r"[0-9(][0-9]*+(?:[ ().-]{1,2}[0-9]++)*+")
NOT_DIGIT = re.compile("[^0-9]+")
CUES = {
    "phone": re.compile(r"phone|\btel\b|\bcall\b|mobile|\bfax\b|whatsapp", re.IGNORECASE),
    "card": re.compile(r"card|visa|master|credit|debit|amex", re.IGNORECASE),
    "email": re.compile(r"mail|contact|write|reach", re.IGNORECASE),
}
CONTEXT = 32

Span = tuple[int, int, int]  # start, position in KINDS, end


def luhn(digits: str) -> bool:
    """Whether the card check digit fits."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address by address from its "@", so that long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def strict_spans(text: str) -> list[Span]:
    """Spans that pass their kind's check, leftmost and non-overlapping within each kind, in order."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def proposals(text: str) -> list[Span]:
    """Spans that might be personal data in a looser format."""
    found = []
    for m in SPELT_ADDRESS.finditer(text):
        start = m.start()
        while start > 0 and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
    for m in NUMBER.finditer(text):
        count = len(NOT_DIGIT.sub("", m[0]))
        if 9 <= count <= 15:
            found.append((m.start(), 3, m.end()))
        if 12 <= count <= 19:
            found.append((m.start(), 2, m.end()))
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of one proposal."""
    start, kind, end = span
    value, before = text[start:end], text[max(0, start - CONTEXT) : start]
    digits = NOT_DIGIT.sub("", value)
    groups = [len(g) for g in NOT_DIGIT.split(value) if g]
    edge = text[start - 1 : start] + text[end : end + 1]
    return [
        kind,
        len(value),
        len(digits),
        len(groups),
        max(groups, default=0),
        min(groups, default=0),
        float(kind == 2 and luhn(digits)),
        float("(" in value),
        float("-" in value),
        float("." in value),
        float(sum(c.isalnum() for c in edge)),
        float(before.endswith("+")),
        *(float(bool(cue.search(before))) for cue in CUES.values()),
    ]


def _rewritten(text: str, span: Span) -> Iterator[tuple[str, Span, int]]:
    """Looser and broken spellings of a strict span, each in the span's own context, with their labels."""
    start, kind, end = span
    value, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]

    def put(new: str, label: int, before: str = before) -> tuple[str, Span, int]:
        return before + new + after, (len(before), kind, len(before) + len(new)), label

    if kind == 0:
        name, _, host = value.partition("@")
        yield put(f"{name} at {host.replace('.', ' dot ')}", 1)
        yield put(f"{name} [at] {host.replace('.', ' [dot] ')}", 1)
    elif kind == 2:
        digits = NOT_DIGIT.sub("", value)
        yield put(".".join(digits[i : i + 4] for i in range(0, len(digits), 4)), 1)
        yield put(digits[:-1] + str((int(digits[-1]) + 1) % 10), 0)
    elif kind == 3:
        digits = NOT_DIGIT.sub("", value)
        local = digits[-10:] if len(digits) >= 10 else "0" + digits[-9:]
        yield put(value[1:], 1)
        for mark in "-. ":
            yield put(mark.join((local[:3], local[3:6], local[6:])), 1)
        yield put(f"0{local[:2]} {local[2:6]} {local[6:]}", 1)
        # Digits alone are a phone number only where the words before them speak of one.
        unspoken = CUES["phone"].sub("", before)
        for number in (digits, local):
            yield put(number, 0, unspoken)
            if unspoken != before:
                yield put(number, 1)
        # The same digits as amounts, as one large amount, and as a date with an hour.
        yield put(f"{int(digits[0]) % 9 + 1} {digits[1:4]} {digits[4:7]} {local[-3:]}", 0)
        yield put(" ".join(f"{digits[i : i + 2]}.{digits[i + 2 : i + 4]}" for i in (0, 2, 4)), 0)
        yield put(f"20{digits[:2]}-0{int(digits[2]) % 9 + 1}-1{digits[3]} {digits[4:6]}", 0)


def _harmless(text: str, span: Span, strict: list[Span]) -> bool:
    """Whether a proposal cannot be personal data of its kind: part of a word or an IP address, or a card number whose check fails."""
    start, kind, end = span
    if kind == 3 and any(s[1] == 1 and s[0] < end and start < s[2] for s in strict):
        return True
    if _covered(span, strict):
        return False
    in_word = any(c.isalnum() for c in text[max(0, start - 1) : start] + text[end : end + 1])
    return in_word or (kind == 2 and not luhn(NOT_DIGIT.sub("", text[start:end])))


def _invented_texts() -> Iterator[str]:
    """Texts with strict spans of every kind; no address or number in them is real."""
    rng = random.Random(1)
    leads = ["", "see ", "and then ", "call me: ", "phone ", "card: ", "write to "]
    for i in range(INVENTED_TEXTS):
        area, line = rng.randint(200, 999), rng.randint(1000, 9999)
        digits = f"4{rng.randrange(10**14):014}"
        card = next(digits + c for c in "0123456789" if luhn(digits + c))
        for value in (f"+1 ({area}) 555-{line}", f"+{rng.randint(20, 99)} {area} 555 {line}", card, f"person{i}@mail.example.com"):
            yield f"{rng.choice(leads)}{value} soon"


def examples(text: str) -> list[tuple[list[float], int]]:
    """Labelled proposals from one document."""
    strict = strict_spans(text)
    out = [(features(context, span), label) for s in strict for context, span, label in _rewritten(text, s)]
    return out + [(features(text, p), 0) for p in proposals(text) if _harmless(text, p, strict)]


def _covered(span: Span, strict: list[Span]) -> bool:
    return any(s[0] < span[2] and span[0] < s[2] for s in strict)


def find_spans(text: str, model: BoostedTrees | None, threshold: float) -> tuple[list[Span], list[Span]]:
    """The strict spans of a text, and those the trees add outside them."""
    strict = strict_spans(text)
    taken = np.zeros(len(text) + 1, dtype=bool)
    for start, _, end in strict:
        taken[start:end] = True
    loose = [p for p in proposals(text) if not taken[p[0] : p[2]].any()]
    if not loose or model is None:
        return strict, []
    chance = model.probability(np.array([features(text, p) for p in loose], dtype=float))
    # Of overlapping proposals the likeliest stays; ties go to the earlier one.
    added: list[Span] = []
    for i in np.argsort(-chance, kind="stable"):
        start, _, end = loose[i]
        if chance[i] >= threshold and not taken[start:end].any():
            taken[start:end] = True
            added.append(loose[i])
    return strict, sorted(added)


def fit_model(documents: DataFrame, text_column: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> BoostedTrees | None:
    """The classifier for loose spans, from invented texts and a sample of ``documents`` drawn by a hash of the text."""
    every = max(1, documents.count() // sample_documents)
    text = F.col(text_column).cast("string")
    sample = documents.filter(F.pmod(F.xxhash64(text), F.lit(every)) == 0).select(text.alias("text")).limit(sample_documents)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [e for t in batch.column("text").to_pylist() for e in examples(t or "")[:EXAMPLES_PER_DOCUMENT]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in rows], pa.list_(pa.float64())), pa.array([y for _, y in rows], pa.int32())],
                names=["x", "y"],
            )

    rows = [(r.x, r.y) for r in sample.mapInArrow(label, "x array<double>, y int").collect()]
    rows = sorted(rows + [e for text in _invented_texts() for e in examples(text)])
    return fit(np.array([x for x, _ in rows]), np.array([y for _, y in rows], dtype=float))


SPAN_TYPE = "array<struct<start:int,kind:int,end:int>>"


def with_personal_spans(
    documents: DataFrame,
    model: BoostedTrees | None,
    text_column: str = "text",
    threshold: float = THRESHOLD,
    spans_column: str = "personal_spans",
) -> DataFrame:
    """``documents`` with ``spans_column``: a struct of two span lists, ``strict`` and ``added``.

    A span is (start, position of its kind in KINDS, end) in code points, end
    exclusive; each list is in that order. Null and empty texts have no spans.
    An existing column of that name is replaced; other columns and repeated rows stay.
    """
    arrow_spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def run(texts: pa.Array) -> pa.Array:
        found = [find_spans(t or "", model, threshold) for t in texts.to_pylist()]
        lists = [pa.array([[dict(zip(("start", "kind", "end"), s)) for s in f[i]] for f in found], arrow_spans) for i in (0, 1)]
        return pa.StructArray.from_arrays(lists, names=["strict", "added"])

    find = F.arrow_udf(run, f"strict {SPAN_TYPE}, added {SPAN_TYPE}")
    return documents.withColumn(spans_column, find(F.col(text_column).cast("string")))


def redact(documents: DataFrame, model: BoostedTrees | None, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with every span in ``text_column`` replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans are replaced together, under the first one's kind. Null stays null.
    """

    def run(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            parts, at = [], 0
            for start, kind, end in sorted(sum(find_spans(text or "", model, threshold), [])):
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, end)
            out.append(text if text is None else "".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    return documents.withColumn(text_column, F.arrow_udf(run, "string")(F.col(text_column).cast("string")))
