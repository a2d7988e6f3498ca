"""Personal data in texts: patterns propose, checksums confirm, context adds to the score.

Spans of e-mail addresses, IP addresses, payment cards and phone numbers are always
reported once they pass their checks. Account numbers (IBAN) must pass the mod-97
check. Long keys without a checksum count only near a word such as "token" or
"password", since the same characters can be a harmless identifier elsewhere.

Positions are code points, the end exclusive. Null and empty texts have no spans.
Whole texts are searched in time linear in their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "secret")

# Score of a span by itself, what a context word nearby adds, and what a span needs.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "secret": 0.3}
CONTEXT_BONUS = 0.3
NEEDED = 0.5
CONTEXT_CHARS = 40
CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|contact|write to)\b"),
    "ip": re.compile(r"(?i)\b(ip|host|server|address)\b"),
    "card": re.compile(r"(?i)\b(card|visa|mastercard|amex|credit|payment)\b"),
    "phone": re.compile(r"(?i)\b(phone|tel|call|mobile|fax)\b"),
    "iban": re.compile(r"(?i)\b(iban|account|bank|transfer)\b"),
    "secret": re.compile(r"(?i)(token|secret|password|passwd|api.?key|access.?key|bearer)"),
}

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
SPANS_DDL = "array<struct<kind:string,start:int,end:int,score:double>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
KEY = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9_-]{32,}+")


def luhn(digits: str) -> bool:
    """The check of payment card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """The check of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ outwards: searching for the local part first would try every word.
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield m.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in PHONE.finditer(text):
        if 9 <= len(DIGIT.findall(m[0])) <= 15:
            yield m.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for m in IBAN.finditer(text):
        # Capitals after the number may have been taken in: give up groups from the end.
        ends = [m.end()] + [m.start() + i for i in range(len(m[0]) - 1, 14, -1) if m[0][i] == " "]
        for end in ends:
            account = text[m.start() : end].replace(" ", "")
            if 15 <= len(account) <= 34 and mod97(account):
                yield m.start(), end
                break


def _secrets(text: str) -> Iterator[tuple[int, int]]:
    for m in KEY.finditer(text):
        if DIGIT.search(m[0]) and re.search("[A-Za-z]", m[0]):
            yield m.span()


FINDERS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones, "iban": _ibans, "secret": _secrets}


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data, by kind as in KINDS, then by start."""
    if not text:
        return []
    found = []
    digits = DIGIT.search(text) is not None
    for kind in KINDS:
        if not digits and kind != "email":
            break
        for start, end in FINDERS[kind](text):
            around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS // 2]
            score = BASE_SCORE[kind] + CONTEXT_BONUS * (CONTEXT[kind].search(around) is not None)
            if score >= NEEDED:
                found.append((kind, start, end, round(min(score, 1.0), 2)))
    return found


def redact_text(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlaps merge."""
    spans = sorted((start, end, kind) for kind, start, end, _ in find_spans(text))
    if not spans:
        return text
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_private_data(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add ``spans``: kind, start, end and score of all personal data in each whole text."""

    @F.arrow_udf(SPANS_DDL)
    def spans_of(texts: pa.Array) -> pa.Array:
        names = SPAN.names
        rows = [[dict(zip(names, s)) for s in find_spans(t.as_py())] for t in texts]
        return pa.array(rows, pa.list_(SPAN))

    return df.withColumn(spans, spans_of(F.col(text)))


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by its kind, such as <EMAIL>. Null stays null."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([redact_text(t.as_py()) for t in texts], pa.string())

    return df.withColumn(text, redacted(F.col(text)))


def count_kind(spans: Column, kind: str) -> Column:
    """How many of a row's spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
