"""A byte-level convolutional quality classifier in numpy.

The UTF-8 bytes of a document are read in overlapping chunks of ``WIDTH`` bytes,
one every ``STRIDE``. Learned filters respond to each chunk; the responses are
max-pooled over segments of ``SEGMENT`` chunks, and the document is described by
the largest and the mean segment value of every filter. A logistic layer turns
those into one probability. The whole text takes part, whatever its length, and
memory is bounded by a block of segments.

A null or empty text is scored as one segment of zero bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

WIDTH, STRIDE, SEGMENT = 8, 4, 64
_SEGMENT_BYTES = SEGMENT * STRIDE
_BLOCK = 2048  # segments computed at a time, half a megabyte of text


def _segments(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of segment bytes, each padded with zeros, and every text's first row.

    A row also holds the bytes that its last chunk shares with the next row of its text.
    """
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    counts = np.array([max(1, -(-len(d) // _SEGMENT_BYTES)) for d in data])
    first = np.concatenate([[0], counts.cumsum()])
    flat = np.zeros(first[-1] * _SEGMENT_BYTES + WIDTH, np.uint8)
    for d, at in zip(data, first):
        flat[at * _SEGMENT_BYTES:at * _SEGMENT_BYTES + len(d)] = np.frombuffer(d, np.uint8)
    rows = np.lib.stride_tricks.sliding_window_view(flat, _SEGMENT_BYTES + WIDTH - STRIDE)[::_SEGMENT_BYTES][:first[-1]].copy()
    # Behind a text comes nothing, not the beginning of the next one.
    rows[first[1:] - 1, _SEGMENT_BYTES:] = 0
    return rows, first[:-1]


@dataclass
class ByteConvNet:
    """Filters as one table per chunk position: ``taps[j, byte, filter]``."""

    filters: int = 16
    seed: int = 11
    taps: np.ndarray = field(init=False)
    bias: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.taps = rng.normal(0, 0.3, (WIDTH, 256, self.filters)).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        self.weights = np.zeros(2 * self.filters, np.float32)

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each segment, and the chunk it comes from."""
        values = np.empty((len(rows), self.filters), np.float32)
        chunks = np.empty((len(rows), self.filters), np.int64)
        for at in range(0, len(rows), _BLOCK):
            block = rows[at:at + _BLOCK]
            response = np.zeros((len(block), SEGMENT, self.filters), np.float32)
            for j in range(WIDTH):
                response += self.taps[j].take(block[:, j:j + _SEGMENT_BYTES - STRIDE + 1:STRIDE], axis=0)
            chunks[at:at + _BLOCK] = response.argmax(1)
            values[at:at + _BLOCK] = np.take_along_axis(
                response, chunks[at:at + _BLOCK, None], 1)[:, 0]
        return np.tanh(values), chunks

    def _features(self, pooled: np.ndarray, first: np.ndarray) -> np.ndarray:
        counts = np.diff([*first, len(pooled)])[:, None]
        return np.hstack([np.maximum.reduceat(pooled, first), np.add.reduceat(pooled, first) / counts])

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each document is a good one."""
        if not texts:
            return np.zeros(0)
        rows, first = _segments(texts)
        # Summed text by text, so rounding doesn't depend on the others either.
        logit = (self._features(self._pooled(rows)[0], first) * self.weights).sum(axis=1) + self.bias
        return 1 / (1 + np.exp(-logit.astype(float)))

    def fit(self, texts: list[str], good: np.ndarray, epochs: int = 12, batch: int = 64,
            rate: float = 0.02) -> "ByteConvNet":
        """Learn filters and weights with Adam; both labels weigh the same in the loss.

        With no text the network stays as it began and scores everything 0.5.
        """
        rng = np.random.default_rng(self.seed)
        good = np.asarray(good, np.float32)
        share = good.mean() if len(good) else 0.5
        balance = np.where(good == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3)).astype(np.float32)
        names = ("taps", "bias", "weights")
        mean, square = ({n: np.zeros_like(getattr(self, n)) for n in names} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                pick = order[at:at + batch]
                grads = self._gradients([texts[i] for i in pick], good[pick], balance[pick])
                step += 1
                now = rate * (1 - epoch / epochs)
                for name, grad in zip(names, grads):
                    mean[name] += 0.1 * (grad - mean[name])
                    square[name] += 0.01 * (grad * grad - square[name])
                    move = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)
                    setattr(self, name, (getattr(self, name) - now * move).astype(np.float32))
        return self

    def _gradients(self, texts: list[str], good: np.ndarray, balance: np.ndarray) -> tuple:
        rows, first = _segments(texts)
        pooled, chunks = self._pooled(rows)
        features = self._features(pooled, first)
        error = (1 / (1 + np.exp(-(features @ self.weights + self.bias))) - good) * balance / len(texts)
        to_features = error[:, None] * self.weights
        counts = np.diff([*first, len(rows)])
        owner = np.repeat(np.arange(len(texts)), counts)
        # The mean passes its error to every segment, the maximum to the segments that reach it.
        to_pooled = (to_features[:, self.filters:] / counts[:, None])[owner]
        to_pooled += to_features[owner, :self.filters] * (pooled == features[owner, :self.filters])
        to_response = (to_pooled * (1 - pooled * pooled)).ravel()
        taps = np.empty_like(self.taps)
        line, filt = np.arange(len(rows))[:, None], np.arange(self.filters)
        for j in range(WIDTH):
            seen = rows[line, chunks * STRIDE + j].astype(np.int64) * self.filters + filt
            taps[j] = np.bincount(seen.ravel(), to_response, 256 * self.filters).reshape(256, -1)
        return taps, error.sum(keepdims=True), features.T @ error + 1e-4 * self.weights
