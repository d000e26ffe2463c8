"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, and again after ``disguises`` has deobfuscated it. Matches found only in the second
pass are mapped back to offsets in the source text. No shuffle is needed, and a vectorised prefilter skips texts that
contain no digit, relevant symbol or obfuscation.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from operator import itemgetter
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronage.llm.batches import Columns, with_arrow_columns
from patronage.llm.disguises import PREFILTER_PATTERN, deobfuscate

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_CONTIGUOUS_CARD_PATTERN = re.compile(r"[0-9]{13,}+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADJACENT_WORD_PATTERN = re.compile(r"[. -]+[^\W\d]+|[^\W\d]+[ -]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
# Maps each digit to the digit sum of its double, for the Luhn check.
_LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")


class PiiSpan(NamedTuple):
    """The kind and position of a PII match. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_pii(documents: DataFrame) -> DataFrame:
    """Add a ``pii`` column of (kind, start, end, disguised) matches in ``text``, sorted by start and then kind.

    Plain matches are the leftmost non-overlapping matches of each kind that pass its validation; different kinds may
    overlap. An obfuscated match is added unless a plain match of the same kind covers it. Null or empty text has no
    matches. Each row is processed independently, in time linear in the length of its text.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        return [
            [find_pii_spans(text) if text else [] for text in _prefilter_texts(texts)]
        ]

    return with_arrow_columns(
        documents,
        ["text"],
        detect_batch,
        "pii array<struct<kind:string,start:int,end:int,disguised:boolean>>",
    )


def redact_pii(documents: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping matches are merged. Adjacent numbers can mask each other, so redaction repeats until ``find_pii``
    finds nothing. All other characters, and null texts, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        return [
            [
                _redact_text(text) if candidate else text
                for text, candidate in zip(texts.to_pylist(), _prefilter_texts(texts))
            ]
        ]

    redacted = with_arrow_columns(documents, ["text"], redact_batch, "text string")
    return redacted.select(
        *("`" + name.replace("`", "``") + "`" for name in documents.columns)
    )


def find_pii_spans(text: str) -> list[PiiSpan]:
    """Return the PII spans in a single text, as described in ``find_pii``."""
    deobfuscated, spans = deobfuscate(text), []
    for kind, detect in DETECTORS.items():
        plain_spans = list(detect(text))
        spans += [PiiSpan(kind, start, end, False) for start, end in plain_spans]
        for bounds in detect(deobfuscated.text) if deobfuscated.text != text else ():
            start, end = deobfuscated.source_span(*bounds)
            if not _is_repeated_digit(
                deobfuscated.text[slice(*bounds)]
            ) and not _duplicates_plain_span(text, start, end, plain_spans):
                spans.append(PiiSpan(kind, start, end, True))
    return sorted(spans, key=itemgetter(1))


def _is_repeated_digit(number: str) -> bool:
    """Check for one repeated digit. Spelled out, this is not a card number even if it passes the Luhn check."""
    return len(set(number) - set(" -")) == 1


def _duplicates_plain_span(
    text: str, start: int, end: int, plain_spans: list[tuple[int, int]]
) -> bool:
    """Check whether a plain match covers the span, except for at most one adjacent word read as a digit, e.g. "one"."""
    index = bisect_left(plain_spans, end, key=itemgetter(0))
    if not index or plain_spans[index - 1][1] <= start:
        return False
    extra_text = (
        text[start : plain_spans[index - 1][0]] + text[plain_spans[index - 1][1] : end]
    )
    return (
        not extra_text
        or " " in extra_text
        and bool(_ADJACENT_WORD_PATTERN.fullmatch(extra_text))
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        texts[i].as_py() if is_candidate else None
        for i, is_candidate in enumerate(candidate_mask)
    ]


def _redact_text(text: str) -> str:
    while spans := [
        *find_pii_spans(text),
        *(
            PiiSpan("card", *bounds, False)
            for bounds in _find_cards(text, _CONTIGUOUS_CARD_PATTERN)
        ),
    ]:
        parts, cursor = [], 0
        for span in sorted(spans, key=itemgetter(1)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        text = "".join([*parts, text[cursor:]])
    return text


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans. Scanning back from the ``@`` avoids trying every letter of a long word as a match start."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP_PATTERN.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield match.span()


def _find_cards(
    text: str, pattern: re.Pattern[str] = _CARD_PATTERN
) -> Iterator[tuple[int, int]]:
    for match in pattern.finditer(text):
        number = _NON_DIGIT_PATTERN.sub("", match[0])
        if (
            12 <= len(number) <= 19
            and sum(
                map(int, number[::-2] + number[-2::-2].translate(_LUHN_DOUBLING_TABLE))
            )
            % 10
            == 0
        ):
            yield match.span()


def _find_phones(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE_PATTERN.finditer(text)
        if 9 <= len(_NON_DIGIT_PATTERN.sub("", match[0])) <= 15
    )


DETECTORS = {
    "email": _find_emails,
    "ip": _find_ips,
    "card": _find_cards,
    "phone": _find_phones,
}
