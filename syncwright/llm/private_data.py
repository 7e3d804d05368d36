"""Personal data in texts, also where it is disguised.

Plain identifiers (mail and IP addresses, card and phone numbers) are found by patterns in
the text as it stands. Disguised ones are found in a normalised copy: lookalike characters
become ASCII, spelled-out digits become digits, and "name [at] host (dot) org" becomes an
address. Each rewrite remembers where it came from, so spans always refer to the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.frames import documents, span_count, span_text

Span = tuple[str, int, int]

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like ASCII letters.
LOOKALIKES = dict(zip("аеорсхуіјѕАВЕКМНОРСТХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcxyijsABEKMHOPCTXIJSaopvikABEZHIKMNOPTYX", strict=True))
# Invisible characters that split an identifier without changing its looks.
INVISIBLE = "­​‌‍⁠﻿"
# Full-width forms, mathematical letters and digits, circled digits, and the decimal digits of Arabic and Devanagari.
STYLED = "！-～\U0001d400-\U0001d7ff①-⑨٠-٩۰-۹०-९"
ODD_CHARACTER = re.compile(f"[{''.join(LOOKALIKES)}{INVISIBLE}{STYLED}]")

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_NAMED = f"(?:{'|'.join(DIGIT_WORDS)})"
_DIGIT = rf"(?:{_NAMED}|[0-9])"
# Between dots, a number in figures ends where they end: "10.0.0.1 one" isn't 10.0.0.11.
_NUMBER = rf"(?:{_NAMED}(?:[\s,-]+{_DIGIT})*|[0-9]+)"
SPELLED = re.compile(rf"(?<!\w)(?:plus[\s,-]+)?(?:{_NUMBER}(?:\.{_NUMBER})+|{_DIGIT}(?:[\s,-]+{_DIGIT})+)(?!\w)", re.IGNORECASE)
SPELLED_PART = re.compile(rf"plus|\.|{_DIGIT}", re.IGNORECASE)
MIN_SPELLED = 4  # digits in a run, over all its dots; fewer are ordinary prose

_BRACKETED_AT = r"\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*"
_BRACKETED_DOT = r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*"
_DOT = rf"(?:{_BRACKETED_DOT}|\s+dot\s+)"
DOT = re.compile(rf"(?<=\w){_DOT}(?=\w)", re.IGNORECASE)
# A plain "at" counts only before a host whose dots are disguised too.
AT = re.compile(rf"(?<=\w)(?:{_BRACKETED_AT}|\s+at\s+(?=[A-Za-z0-9-]+{_DOT}[A-Za-z]))(?=\w)", re.IGNORECASE)
BRACKETED = re.compile(r"[\[({<]\s*(?:at|@|dot|\.)\s*[\])}>]")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and _luhn(digits)


def _is_ip(found: str) -> bool:
    parts = [p.lstrip("0") for p in found.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_phone(found: str) -> bool:
    return 9 <= len(DIGIT.findall(found)) <= 15


#: Kinds in the order in which results list them.
KINDS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (EMAIL, lambda found: True),
    "ip": (IP, _is_ip),
    "card": (CARD, _is_card),
    "phone": (PHONE, _is_phone),
}


def plain_spans(text: str) -> list[Span]:
    """Identifiers that stand in the text as such, by kind and then by position."""
    digits = bool(DIGIT.search(text))
    needed = {"email": "@" in text, "ip": digits, "card": digits, "phone": digits and "+" in text}
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in KINDS.items() if needed[kind] for m in pattern.finditer(text) if valid(m[0])]


class Normalised:
    """A rewritten text that knows the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = [0]  # where each piece begins in the rewritten text
        self.pieces = [(0, len(text), False)]  # its source span, and whether it was rewritten

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source span of rewritten characters start to end, and whether any was rewritten."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a, _, changed = self.pieces[first]
        b, to, also = self.pieces[last]
        return (
            a if changed else a + start - self.starts[first],
            to if also else b + end - self.starts[last],
            any(p[2] for p in self.pieces[first : last + 1]),
        )

    def rewrite(self, pattern: re.Pattern, replacement: Callable[[str], str | None]) -> Normalised:
        """Replace every match of the pattern, except by None; spans keep pointing to the first source."""
        out, starts, pieces, at, length = [], [], [], 0, 0

        def add(part: str, start: int, end: int, changed: bool) -> None:
            nonlocal length
            if part:
                out.append(part)
                starts.append(length)
                pieces.append((start, end, changed))
                length += len(part)

        def copy(start: int, end: int) -> None:
            while start < end:
                k = bisect_right(self.starts, start) - 1
                stop = min(end, self.starts[k + 1] if k + 1 < len(self.starts) else len(self.text))
                a, b, changed = self.pieces[k]
                shift = start - self.starts[k]
                add(self.text[start:stop], a if changed else a + shift, b if changed else a + shift + stop - start, changed)
                start = stop

        for m in pattern.finditer(self.text):
            part = replacement(m[0])
            if part is None:
                continue
            copy(at, m.start())
            source = self.source(m.start(), m.end())
            add(part, source[0], source[1], True)
            at = m.end()
        copy(at, len(self.text))
        new = Normalised("".join(out))
        new.starts, new.pieces = starts or [0], pieces or [(0, 0, False)]
        return new


def _ascii(character: str) -> str:
    if character in INVISIBLE:
        return ""
    digit = unicodedata.digit(character, None)
    return LOOKALIKES.get(character) or (str(digit) if digit is not None else unicodedata.normalize("NFKC", character))


def _digits(found: str) -> str | None:
    """A spelled run in figures; None if it is too short or in figures already."""
    parts = (p.lower() for p in SPELLED_PART.findall(found))
    figures = "".join("+" if p == "plus" else DIGIT_WORDS.get(p, p) for p in parts)
    return figures if figures != found and len(DIGIT.findall(figures)) >= MIN_SPELLED else None


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that appear only after normalisation, with their spans in the source.

    The tests before each rewrite only skip rewrites that could match nothing.
    """
    lower = text.lower()
    spaced = f" {' '.join(lower.replace('-', ' ').replace(',', ' ').replace('.', ' ').split())} " if any(w in lower for w in DIGIT_WORDS) else ""
    odd = bool(ODD_CHARACTER.search(text))
    if not (odd or "dot" in lower or BRACKETED.search(lower) or any(f" {w} " in spaced for w in DIGIT_WORDS)):
        return []
    normal = Normalised(text)
    if odd:
        normal = normal.rewrite(ODD_CHARACTER, _ascii)
    for pattern, replacement in ((AT, lambda found: "@"), (DOT, lambda found: "."), (SPELLED, _digits)):
        if pattern.search(normal.text):
            normal = normal.rewrite(pattern, replacement)
    found = []
    for kind, start, end in plain_spans(normal.text):
        a, b, changed = normal.source(start, end)
        if changed:
            found.append((kind, a, b))
    return found


def private_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """The plain spans of a text, and all spans with the disguised ones added.

    A disguised span within a plain span of its kind adds nothing and is left out. One that reaches
    further stands beside the plain span, which then covers only a part of the identifier.
    A null text has no spans.
    """
    if not text:
        return [], []
    plain = plain_spans(text)
    added = [d for d in disguised_spans(text) if not any(p[0] == d[0] and p[1] <= d[1] and d[2] <= p[2] for p in plain)]
    order = list(KINDS)
    return plain, sorted({*plain, *added}, key=lambda s: (order.index(s[0]), s[1], s[2]))


def finder() -> Column:
    """A function of a text column: its plain spans and all its spans, as (kind, start, end)."""
    spans = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"plain {spans}, found {spans}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [private_spans(t) for t in texts]
            yield pd.DataFrame({name: [[{"kind": k, "start": a, "end": b} for k, a, b in r[i]] for r in rows] for i, name in enumerate(("plain", "found"))})

    return find


def _joined(spans: list[Span]) -> list[Span]:
    """The spans by position, with overlapping ones made one span of the first one's kind."""
    found: list[Span] = []
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if found and start < found[-1][2]:
            first, begin, until = found[-1]
            found[-1] = (first, begin, max(until, end))
        else:
            found.append((kind, start, end))
    return found


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            for kind, start, end in reversed(_joined(private_spans(t)[1])):
                t = f"{t[:start]}<{kind}>{t[end:]}"
            return t

        return texts.map(one)

    return docs.withColumn(text, masked(F.col(text)))


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: plain counts per kind, their digest, and all spans."""
    found = documents(spark, root).select("doc_id", finder()("text").alias("r")).select("doc_id", "r.*")
    counts = [span_count("plain", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text("plain"), 256).alias("base_sha256"), span_text("found").alias("spans"))
