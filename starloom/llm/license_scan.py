"""Licence texts found in documents, whole or in part.

A generalised suffix automaton holds every run of words of every licence
template. Streaming a document's words through it gives, at each word, the
longest run ending there that some template contains. Long runs are chained in
template order into covered spans; a template covered well enough labels the
document. Short phrases count wherever their words stand consecutively.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. A null or empty text has no words and no labels.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from starloom.llm.corpus import LOWER_ASCII

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices of common licences, as they are copied into files.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    "gpl-3": "licensed under the GNU General Public License, version 3",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation""",
    "cc-by": "licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-sa": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "all-rights-reserved": "All rights reserved",
}

# Everything but digits, lower-case letters and non-ASCII bytes separates words.
_TO_WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in LOWER_ASCII)


def split_words(text: str) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class Notice(NamedTuple):
    """How much of a template a document holds, and the first and last word of it there, counted from 0."""

    share: float
    first: int
    last: int


@dataclass
class _State:
    length: int = 0
    link: int = -1
    ends: list[tuple[int, int]] = field(default_factory=list)  # (template, words up to here)


class TemplateIndex:
    """A suffix automaton over the words of all templates."""

    def __init__(self, templates: Mapping[str, str]) -> None:
        self.labels = list(templates)
        self.sizes: list[int] = []
        self.states, self.next = [_State()], [{}]
        for number, text in enumerate(templates.values()):
            words = split_words(text)
            self.sizes.append(len(words))
            last = 0
            for i, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.states[last].ends.append((number, i))
        # A run also ends wherever a longer run that ends with it does.
        for s in sorted(range(1, len(self.states)), key=lambda s: -self.states[s].length):
            self.states[self.states[s].link].ends += self.states[s].ends

    def _add(self, length: int, link: int, onward: dict[bytes, int]) -> int:
        self.states.append(_State(length, link))
        self.next.append(onward)
        return len(self.states) - 1

    def _split(self, parent: int, word: bytes, child: int) -> int:
        """The state for runs through ``parent`` and ``word`` alone, cut off from longer ones."""
        if self.states[child].length == self.states[parent].length + 1:
            return child
        copy = self._add(self.states[parent].length + 1, self.states[child].link, dict(self.next[child]))
        self.states[child].link = copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.states[parent].link
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:  # another template already has this run
            return self._split(last, word, self.next[last][word])
        new = self._add(self.states[last].length + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.states[last].link
        if last >= 0:
            self.states[new].link = self._split(last, word, self.next[last][word])
        return new

    def runs(self, words: list[bytes], least: int) -> list[tuple[int, int, int]]:
        """Maximal runs of ``least`` words or more that some template contains.

        Each is (end in the document, length, automaton state).
        """
        found, state, length = [], 0, 0
        start, onward, states = self.next[0], self.next, self.states
        for i, word in enumerate(words):
            if state == 0:
                state = start.get(word, 0)
                length = 1 if state else 0
                continue
            if word in onward[state]:
                state, length = onward[state][word], length + 1
                continue
            if length >= least:
                found.append((i, length, state))
            while state > 0 and word not in onward[state]:
                state = states[state].link
                length = states[state].length
            if word in onward[state]:
                state, length = onward[state][word], length + 1
            else:
                state = length = 0
        if length >= least:
            found.append((len(words), length, state))
        return found

    def covered(self, words: list[bytes], least: int = 3, gap: int = 12) -> dict[str, Notice]:
        """Largest share of each template that one chain of runs covers, and where that chain stands.

        A chain follows the template's order and skips at most ``gap`` document
        words between runs, so scattered common phrases don't add up.
        """
        chains: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        best: dict[int, tuple[int, int, int]] = {}
        for end, length, state in self.runs(words, least):
            for template, place in self.states[state].ends:
                total, first = length, end - length
                # Open chains: (end in the document, end in the template, words covered, first word).
                near = [c for c in chains[template] if end - length - c[0] <= gap]
                for _, before, score, begin in near:
                    joined = score + min(length, place - before)
                    if before < place and joined > total:
                        total, first = joined, begin
                chains[template] = [*near, (end, place, total, first)]
                if template not in best or total > best[template][0]:
                    best[template] = total, first, end - 1
        return {self.labels[t]: Notice(n / self.sizes[t], first, last) for t, (n, first, last) in best.items()}


@dataclass(frozen=True)
class LicenseFindings:
    """What one document says about its licence."""

    n_words: int
    places: list[int]
    phrase_labels: list[str]
    labels: list[str]
    score: float
    notices: dict[str, Notice]


class LicenseScanner:
    """Phrases and templates prepared for scanning many documents."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                 least_cover: float = 0.75) -> None:
        self.phrases = [(b" " + b" ".join(split_words(p)) + b" ", label) for p, label in phrases.items()]
        self.index = TemplateIndex(templates)
        self.least_cover = least_cover

    def scan(self, text: str) -> LicenseFindings:
        """Every phrase place (first word, counted from 0), and the labels of phrases and templates.

        ``score`` is the largest covered share of a template, or 1 when a phrase stands in the text.
        ``notices`` tells for each template found, even in small part, where it stands.
        """
        words = split_words(text)
        line = b" " + b" ".join(words) + b" "
        places, named = [], set()
        for phrase, label in self.phrases:
            at, seen, word = line.find(phrase), 0, 0
            while at >= 0:
                word += line.count(b" ", seen, at)
                places.append(word)
                named.add(label)
                seen, at = at, line.find(phrase, at + 1)
        cover = self.index.covered(words)
        labels = named | {label for label, notice in cover.items() if notice.share >= self.least_cover}
        return LicenseFindings(len(words), sorted(places), sorted(named), sorted(labels),
                               1.0 if named else min(1.0, max((n.share for n in cover.values()), default=0.0)), cover)
