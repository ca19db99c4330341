"""Personal data in plain and disguised form, located in the original text.

Identifiers are first looked for in the text as written. Then small
transducers rewrite the disguises people use: look-alike letters and digits
become ASCII, spelled digits become digits, and "(at)", "[dot]" or "name at
host dot com" become "@" and ".". Each rewrite keeps the source range of every
character it produces, so an identifier found in the rewritten text is reported
at its place in the original.

All positions are code points, ends exclusive. A null text holds nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Possessive repeats and the look-behind keep long digit runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """One identifier: its kind and where it stands in the text."""

    kind: str
    start: int
    end: int


def _emails(text: str):
    """Leftmost non-overlapping addresses, found outwards from each @ in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    for d in digits[-2::-2]:
        total += int(d) * 2 - 9 * (d > "4")
    return total % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find_identifiers(text: str) -> list[Span]:
    """Identifiers that stand in ``text`` as written, by kind and then by place."""
    found = [Span("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(Span("phone", *m.span()))
    return found


# Cyrillic and Greek letters drawn like Latin ones, beside the Latin letter they imitate.
_LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T",
    "Х": "X", "ο": "o", "ν": "v", "α": "a", "Α": "A", "Β": "B", "Ε": "E", "Ο": "O", "Ρ": "P", "Τ": "T",
    "。": ".", "․": ".", "‐": "-", "‑": "-", "–": "-",
}
# Full-width forms repeat ASCII 0x21-0x7E from U+FF01 on.
_LOOKALIKES |= {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}
_INVISIBLE = "\u200b\u200c\u200d\u2060\ufeff"

_SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
            "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_NUMBER_WORD = "|".join(_SPELLED)

_OPEN, _CLOSE = r"[ ]?[\[({<][ ]?", r"[ ]?[\])}>][ ]?"
# A bracketed "at" or "dot" between two parts of an identifier.
_IN_BRACKETS = re.compile(rf"(?i)(?<=\w){_OPEN}(?:(at|@)|dot|\.){_CLOSE}(?=\w)")
# Stands for a bracketed dot until addresses are known; it is one of the look-alikes.
_LEADER = "․"
_DOT = f"(?:(?i: dot )|{_LEADER})"
_NAME, _SITE = r"[\w.%+-]", r"[\w-]++(?:\.[\w-]++)*+"
_DISGUISE = re.compile(
    # Bare words count only as a whole address: first dot last at host dot com. The
    # look-behinds let it start at its first part only, which keeps long chains linear.
    rf"(?P<bare>(?<!{_NAME})(?<!{_NAME}{_LEADER})(?<!{_NAME}(?i: dot ))"
    rf"{_NAME}++(?:{_DOT}{_NAME}++)*+(?:(?i: at ){_SITE}(?:{_DOT}{_SITE})++|@{_SITE}(?:{_DOT}{_SITE})*+))"
    # Four or more number words in a row.
    rf"|(?P<digits>(?i:(?<!\w)(?:plus )?(?:(?:{_NUMBER_WORD})[ -]){{3,}}(?:{_NUMBER_WORD})(?!\w)))"
    rf"|(?P<odd>[{''.join(map(re.escape, _LOOKALIKES))}{_INVISIBLE}])")
_IN_ADDRESS = re.compile(rf"(?i: (?:(at)|dot) )|([{''.join(map(re.escape, _LOOKALIKES))}{_INVISIBLE}])")
_DIGIT_WORD = re.compile(rf"(?i)(plus )|({_NUMBER_WORD})|[ -]")
_BRACKETED = re.compile(r"(?i)[\[({<] ?(?:at|dot|@|\.) ?[\])}>]")
_BARE_WORDS = [" dot ", *(f" {word} " for word in _SPELLED)]
# Every look-alike and invisible character lies beyond the accented Latin letters.
_FAR = re.compile("[\u0370-\uffff]")


def may_hide(text: str) -> bool:
    """Cheap signs of a disguise; a text without one needs no rewriting."""
    spaced = text.lower().replace("-", " ")
    return (any(word in spaced for word in _BARE_WORDS) or bool(_BRACKETED.search(text))
            or not text.isascii() and bool(_FAR.search(text)))


def _unbracketed(text: str):
    """Source range and replacement of every bracketed "at" and "dot", left to right."""
    for m in _IN_BRACKETS.finditer(text):
        yield m.start(), m.end(), "@" if m[1] else _LEADER


def _rewrites(text: str):
    """Source range and replacement of every other disguise in ``text``, left to right."""
    for m in _DISGUISE.finditer(text):
        if m.lastgroup == "odd":
            yield m.start(), m.end(), _LOOKALIKES.get(m[0], "")
        elif m.lastgroup == "bare":
            for w in _IN_ADDRESS.finditer(text, m.start(), m.end()):
                yield w.start(), w.end(), "@" if w[1] else _LOOKALIKES.get(w[2], "") if w[2] else "."
        else:
            for w in _DIGIT_WORD.finditer(text, m.start(), m.end()):
                yield w.start(), w.end(), "+" if w[1] else _SPELLED[w[2].lower()] if w[2] else ""


class Rewritten:
    """A text with its disguises undone, and the way back to the source characters."""

    def __init__(self, text: str, rewrites: Iterable[tuple[int, int, str]]) -> None:
        parts, self._at, self._source = [], [0], [(0, 0)]
        done = length = 0
        for start, end, new in rewrites:
            # A copied stretch and a replacement each get an anchor: place in the
            # rewritten text, source start, and source end for replacements.
            parts += [text[done:start], new]
            self._anchor(length, done, 0)
            length += start - done
            self._anchor(length, start, end)
            length += len(new)
            done = end
        self._anchor(length, done, 0)
        self.text = "".join([*parts, text[done:]])

    def _anchor(self, place: int, start: int, end: int) -> None:
        if self._at[-1] == place:
            self._source[-1] = (start, end)
        else:
            self._at.append(place)
            self._source.append((start, end))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source range behind the rewritten characters from ``start`` to ``end``."""
        i, j = bisect_right(self._at, start) - 1, bisect_right(self._at, end - 1) - 1
        first, replaced = self._source[i]
        last, stop = self._source[j]
        return (first if replaced else first + start - self._at[i],
                stop or last + end - self._at[j])


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show once disguises are undone; none overlaps a plain one of its kind."""
    if not may_hide(text):
        return []
    opened = Rewritten(text, _unbracketed(text))
    view = Rewritten(opened.text, _rewrites(opened.text))
    found = []
    known = {kind: sorted((p.start, p.end) for p in plain if p.kind == kind) for kind in KINDS}
    for kind, start, end in find_identifiers(view.text):
        a, b = opened.source(*view.source(start, end))
        # Plain spans of a kind don't overlap, so only the last one that begins before b can reach it.
        before = bisect_left(known[kind], (b,)) - 1
        if before < 0 or known[kind][before][1] <= a:
            found.append(Span(kind, a, b))
    return found


def in_order(spans: list[Span]) -> list[Span]:
    """Spans by kind, then by start."""
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans merge."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s.start, -s.end)):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
        if start < done < end:
            done = end
    return "".join([*out, text[done:]])
