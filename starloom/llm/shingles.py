"""Hashed word shingles of many texts at once, in numpy.

Words are runs between ASCII white space, with A-Z lower-cased. A text's set
holds the 64-bit hashes of its distinct runs of so many words; a text with
fewer words has itself as its one run, and a text without words an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starloom.llm.corpus import LOWER_ASCII

_LOWER = np.frombuffer(LOWER_ASCII, np.uint8)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x5851F42D4C957F2D)
_BATCH_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the bytes starts, and its hash. The last byte is white space."""
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, lengths = edges[::2], np.diff(edges)[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(lengths.max() + 1, _BASE), dtype=np.uint64)
    values = (_LOWER[data[~space]].astype(np.uint64) + np.uint64(1)) * powers[place]
    return starts, mix(np.add.reduceat(values, np.cumsum(lengths) - lengths))


def _batches(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _BATCH_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def _joined(words: np.ndarray, length: int, runs: int) -> np.ndarray:
    """Hashes of the first ``runs`` runs of ``length`` words."""
    total = np.zeros(runs, np.uint64)
    for i in range(length):
        total = mix(total * _ODD + words[i:i + runs])
    return total


def shingle_sets(texts: list[str], length: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text, for runs of ``length`` words."""
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    for first, last in _batches(data):
        part = data[first:last]
        starts, words = _word_hashes(np.frombuffer(b"".join([t + b" " for t in part]), np.uint8))
        runs = _joined(words, length, max(0, len(words) - length + 1))
        begin = 0
        for end in np.searchsorted(starts, np.cumsum([len(t) + 1 for t in part])):
            if end - begin >= length:
                yield np.unique(runs[begin:end - length + 1])
            else:
                yield _joined(words[begin:end], end - begin, int(end > begin))
            begin = end
