"""Stretches of a text that repeat themselves with a period, and the text without the repeats.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are the
same) that holds at least two periods and can't be extended. Runs are found over
the suffixes of the word sequence. Suffixes that begin alike form classes, and
classes are united by decreasing length of their common beginning, so every
union knows exactly how far its two sides agree. Where a union makes two
positions neighbours and they are no further apart than they agree, the words
between them repeat: a run with that distance as period starts at the first
position, unless the word before it repeats as well.

Each text is treated on its own and as a whole. Null and empty texts have no
words and no runs. Words are runs of characters other than ASCII white space,
and their case counts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from itertools import count
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from starloom.llm.corpus import add_per_text

#: Fewest words of a run.
SHORTEST = 12


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _suffix_ranks(words: np.ndarray, most: int) -> list[np.ndarray]:
    """Ranks of the suffixes by their first 1, 2, 4, ... words, until all differ.

    Each has one more entry, 0, for the end of the text. ``most`` exceeds all words.
    """
    ranks, reach = [np.append(words + 1, 0)], 1
    while True:
        follow = np.zeros(len(words), np.int64)
        follow[:max(0, len(words) - reach)] = ranks[-1][reach:-1]
        found, rank = np.unique(ranks[-1][:-1] * (most + 2) + follow, return_inverse=True)
        ranks.append(np.append(rank + 1, 0))
        most, reach = len(words), 2 * reach
        if len(found) == len(words):
            return ranks


def _agreements(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the next one."""
    order = np.argsort(ranks[-1][:-1])
    here, there = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(ranks) - 1)):
        step = (ranks[level][here] == ranks[level][there]) << level
        here += step
        there += step
    return order, here - order[:-1]


def _new_neighbours(large: list[int], small: list[int]) -> list[tuple[int, int]]:
    """Positions of either list that stand side by side once both are in order."""
    pairs, places = [], [bisect_left(large, x) for x in small]
    for i, (x, place) in enumerate(zip(small, places)):
        if place and (i == 0 or places[i - 1] != place):
            pairs.append((large[place - 1], x))
        if place < len(large) and (i + 1 == len(small) or places[i + 1] != place):
            pairs.append((x, large[place]))
    return pairs


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of at least ``SHORTEST`` words, by start and period; equal numbers stand for equal words."""
    # A run agrees with itself one period on for half of its words at least.
    least = SHORTEST // 2
    if len(words) < SHORTEST:
        return []
    order, agree = _agreements(_suffix_ranks(words, int(words.max())))
    chosen = np.flatnonzero(agree >= least)
    chosen = chosen[np.argsort(-agree[chosen], kind="stable")]
    text, suffix, shared = words.tolist(), order.tolist(), agree[chosen].tolist()
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}
    runs = []

    def root(i: int) -> int:
        if i not in parent:
            parent[i], places[i] = i, [suffix[i]]
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for at, alike in zip(chosen.tolist(), shared):
        a, b = root(at), root(at + 1)
        if len(places[a]) < len(places[b]):
            a, b = b, a
        large, small = places[a], places.pop(b)
        parent[b] = a
        for x, y in _new_neighbours(large, small):
            period = y - x
            if period <= alike and period + alike >= SHORTEST and (x == 0 or text[x - 1] != text[y - 1]):
                runs.append(Run(x, period + alike, period))
        if 16 * len(small) < len(large):
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
    return sorted(runs, key=lambda r: (r.start, r.period))


def _repeats(words: np.ndarray) -> bool:
    """Whether some stretch of half the words of the shortest run comes twice. False only if none does."""
    size = SHORTEST // 2
    if len(words) < SHORTEST:
        return False
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i:i + len(mixed)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def runs_of(text: str) -> tuple[list[bytes], list[Run]]:
    """The words of a text and its runs."""
    words = text.encode("utf-8", "surrogatepass").split()
    number = defaultdict(count().__next__)
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    return words, find_runs(ids) if _repeats(ids) else []


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, each run cut down to its first period.

    A word that any run repeats goes, even if it is in the first period of another.
    """
    if not runs:
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        depth[run.start + run.period] += 1
        depth[run.start + run.length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(depth.cumsum()[:-1] == 0)])


def periodicity_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs equally long the first counts, then the one of the smallest period.
    ``exponent_milli`` is a thousand times the run's length in periods, rounded down.
    """
    def measure(texts: list[str]) -> dict[str, list]:
        rows = []
        for text in texts:
            words, runs = runs_of(text)
            best = min(runs, key=lambda r: (-r.length, r.start, r.period), default=None)
            listed = "".join(f"{r.start},{r.length},{r.period}\n" for r in runs)
            rows.append((len(runs), *(best or (None,) * 3), best and 1000 * best.length // best.period,
                         hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapse(words, runs)).hexdigest()))
        return dict(zip(names, map(list, zip(*rows)))) if rows else {n: [] for n in names}

    names = ("n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256")
    schema = ", ".join(f"{n} {'string' if n.endswith('sha256') else 'bigint'}" for n in names)
    return add_per_text(docs, ["doc_id"], schema, measure)
