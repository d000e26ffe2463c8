"""Deobfuscate addresses and numbers while tracking the source offset of each character.

A transducer rewrites the matches of a pattern and records its edits. The transducers run in sequence: homoglyphs,
spelled-out digits, then words or entities that stand for ``@``, ``.``, ``+`` and ``-``. A span of the final text is
mapped back to the source by applying the recorded edits in reverse.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from operator import attrgetter
from typing import NamedTuple

# Cyrillic letters, Greek letters and punctuation, mapped to their ASCII look-alikes.
_HOMOGLYPHS = {
    **dict(zip("аеіјкорсѕухһԁԛԝ", "aeijkopcsyxhdqw")),
    **dict(zip("АВЕІЈКМНОРСЅТУХ", "ABEIJKMHOPCSTYX")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("。｡·−", "...-")),
}
# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(value)
    for names in _DIGIT_NAMES
    for value, name in enumerate(names.split())
}
# Symbol names in the same languages.
_AT = "at|arobase|arroba"
_DOT = "dot|punkt|point|punto"
_PLUS = "plus"
_DASH = "dash|hyphen|strich|tiret|guion"
_DIGIT_NAME_PATTERN = "|".join(_DIGIT_BY_NAME)

# RE2 syntax. Every identifier contains an ``@`` or a digit, and this matches anything the transducers can turn into one.
# A text with no match therefore contains no identifier, regardless of how its dots and other symbols are written.
PREFILTER_PATTERN = rf"[0-9@]|[^\x00-\x7F\xC0-\xFF]|(?i:&commat;|(?:^|[^a-z])(?:{_AT}|{_DIGIT_NAME_PATTERN})(?:[^a-z]|$))"


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern`` with the result of ``rewrite``."""

    pattern: re.Pattern[str]
    rewrite: Callable[[re.Match[str]], str]

    def apply(self, text: str) -> tuple[str, list[_Edit]]:
        edits: list[_Edit] = []

        def rewrite_and_record(match: re.Match[str]) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != 1 or len(match[0]) != 1:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(rewrite_and_record, text), edits


@dataclass(frozen=True)
class DeobfuscatedText:
    """A deobfuscated text and the edits that produced it."""

    text: str
    edits: list[list[_Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text back to its span in the source text."""
        for edits in reversed(self.edits):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    index = bisect_right(edits, position, key=attrgetter("start"))
    edit = edits[index - 1] if index else _Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    position += edit.source_end - edit.end
    return position, position + 1


@cache
def _fold_to_ascii(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category == "Pd":
        return "-"
    folded = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return folded if folded.isascii() else character


def _build_delimited_pattern(names: str) -> str:
    """Build a regex for a symbol name in brackets (including surrounding spaces) or between underscores or hyphens."""
    return rf" {{0,2}}[\[({{<] {{0,2}}(?:{names}) {{0,2}}[\])}}>] {{0,2}}|_(?:{names})_|-(?:{names})-"


_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
_OBFUSCATED_DOT = "|".join(
    [
        _build_delimited_pattern(rf"{_DOT}|\."),
        "&#46;|&period;",
        "(?<=[a-z0-9]) dot (?=[a-z0-9])",
        rf"(?<=[0-9]) (?:{_DOT}|\.) (?=[0-9])",
        r"(?<=[a-z0-9]) \. (?=(?:com|org|net)\b)",
        rf"(?<=[a-z0-9]) (?:{_DOT}) (?=(?:com|org|net|de|fr|es|ch)\b)",
    ]
)
_OBFUSCATED_DOMAIN = (
    rf"(?:{_DOMAIN_LABEL}\.){{0,4}}{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT})[a-z]"
)
_PLAIN_DOMAIN = rf"(?:{_DOMAIN_LABEL}\.){{1,4}}[a-z]{{2,24}}\b(?![.\w]{{0,64}}@)"
_SYMBOL_PATTERNS = {
    "@": _build_delimited_pattern(f"{_AT}|@")
    + f"|&#64;|&commat;|%40| (?:{_AT}|@) (?={_OBFUSCATED_DOMAIN})| @ (?={_PLAIN_DOMAIN})",
    ".": _OBFUSCATED_DOT,
    "+": rf"\b(?:{_PLUS}) ?(?=[0-9])",
    "-": rf"(?<=[0-9]) (?:{_DASH}) (?=[0-9])",
}
_LOCAL_PART_END = re.compile(r"[a-z](?:[._][a-z0-9]+|[0-9]+)\Z", re.I | re.A)


def _rewrite_bare_at(match: re.Match[str]) -> str:
    """Rewrite "at" before a plain domain only after a local part like ``ann.lee`` or ``ann7``; otherwise it is prose."""
    return (
        "@"
        if _LOCAL_PART_END.search(
            match.string, max(match.start() - 64, 0), match.start()
        )
        else match[0]
    )


TRANSDUCERS = (
    Transducer(
        re.compile(r"[^\x00-\x7F\xC0-\xFF]"), lambda match: _fold_to_ascii(match[0])
    ),
    Transducer(
        # Also consume the separator between spelled-out digits, so that "one nine two" becomes a single number.
        re.compile(
            rf"\b({_DIGIT_NAME_PATTERN})\b(?:(?:,? |-)(?=(?:{_DIGIT_NAME_PATTERN})\b))?",
            re.I,
        ),
        lambda match: _DIGIT_BY_NAME.get(match[1].lower(), match[0]),
    ),
    Transducer(
        # The lookahead on the first character rejects most positions without trying every alternative.
        re.compile(
            r"(?=[ \[({<_&%p-])(?:"
            + "|".join(f"({pattern})" for pattern in _SYMBOL_PATTERNS.values())
            + ")",
            re.I | re.A,
        ),
        lambda match: list(_SYMBOL_PATTERNS)[match.lastindex - 1],
    ),
    Transducer(
        re.compile(f" (?:{_AT}) (?={_PLAIN_DOMAIN})", re.I | re.A), _rewrite_bare_at
    ),
)


def deobfuscate(
    text: str, transducers: Iterable[Transducer] = TRANSDUCERS
) -> DeobfuscatedText:
    """Apply the transducers to the text in order, recording the edits of each."""
    edit_history = []
    for transducer in transducers:
        text, edits = transducer.apply(text)
        edit_history.append(edits)
    return DeobfuscatedText(text, edit_history)
