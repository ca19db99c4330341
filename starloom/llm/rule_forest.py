"""Rule statistics of a document, and an isolation forest that judges them.

The statistics are what hand-written quality rules look at: symbols, repeated
lines, repeated word windows, shouting, word length. A forest of random splits
over them isolates an unusual document after few splits, so a short average
path marks an anomaly. The forest and its threshold are fitted on all labelled
documents: tasks count which regions they fall into, and only counts are gathered.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 5
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(65, 91))
_MARKS = b"!?.,;:"


@dataclass(frozen=True)
class RuleCounts:
    """What the rules count in one text. Words are runs between ASCII white space."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_distinct: int
    n_capitals: int
    n_marks: int

    @property
    def failed(self) -> bool:
        """The plain rules: under ten words, or over a fifth of them in repeated windows."""
        return self.n_words < 10 or 100 * self.n_repeat_words > 20 * self.n_words

    def features(self) -> list[float]:
        """Logarithms of shares that don't depend on the length of the text."""
        n, chars = max(self.n_words, 1), max(self.word_chars, 1)
        shares = (self.n_symbols / chars, self.n_capitals / chars, self.n_marks / n,
                  self.n_repeat_words / n, self.word_chars / n,
                  # Distinct words grow more slowly than words.
                  math.log(self.n_distinct + 1) / math.log(n + 1))
        return [math.log(share + 0.01) for share in shares]


def repeated_words(words: list[bytes]) -> int:
    """Words inside any window of five that stands in the text twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, done = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + WINDOW - max(start, done)
            done = start + WINDOW
    return covered


def count_rules(text: str) -> RuleCounts:
    """The rule statistics of a whole text; the empty text counts zero everywhere."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    packed = b"".join(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda chars: len(packed) - len(packed.translate(None, chars))
    return RuleCounts(
        n_words=len(words), word_chars=len(packed) - without(_CONTINUATION), n_symbols=without(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)), n_repeat_words=repeated_words(words),
        n_distinct=len(set(words)), n_capitals=without(_CAPITALS), n_marks=without(_MARKS))


def average_path(n: int) -> float:
    """Mean depth at which a random binary tree isolates one of ``n`` points."""
    if n < 2:
        return 0.0
    return 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n


class RandomSplits:
    """Trees of random splits of the box from ``low`` to ``high``, all complete to one depth."""

    def __init__(self, low: np.ndarray, high: np.ndarray, depth: int, trees: int = 100, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.trees, self.depth, self.levels = trees, depth, []
        low, high = (np.tile(side, (trees, 1, 1)).astype(float) for side in (low, high))
        for _ in range(depth):
            wide = high > low
            feature = np.argmax(rng.random(wide.shape) * wide, axis=2)[..., None]
            since, to = (np.take_along_axis(side, feature, 2) for side in (low, high))
            cut = since + rng.random(since.shape) * (to - since)
            # What has no width can't be split: an infinite cut sends every row left.
            self.levels.append((feature[..., 0], np.where(to > since, cut, np.inf)[..., 0]))
            below, above = high.copy(), low.copy()
            np.put_along_axis(below, feature, cut, 2)
            np.put_along_axis(above, feature, cut, 2)
            low, high = (np.stack(sides, 2).reshape(trees, -1, low.shape[2]) for sides in ((low, above), (below, high)))

    @property
    def regions(self) -> int:
        """Number of regions of all trees together."""
        return self.trees << self.depth

    def places(self, rows: np.ndarray) -> np.ndarray:
        """The region of each row in each tree; regions are numbered through all trees."""
        tree, line = np.arange(self.trees)[:, None], np.arange(len(rows))
        node = np.zeros((self.trees, len(rows)), np.int64)
        for feature, cut in self.levels:
            node = node * 2 + (rows[line, feature[tree, node]] > cut[tree, node])
        return node + (tree << self.depth)


class IsolationForest:
    """How soon random splits isolate a row from the ordinary ones.

    ``counts`` tells how many ordinary rows lie in each region of the ``splits``.
    A row counts as isolated once it shares its part of the box with less than two
    of every ``OF`` ordinary rows, however many there are.
    """

    OF = 256

    def __init__(self, splits: RandomSplits, counts: np.ndarray) -> None:
        self.splits = splits
        counts = counts.reshape(splits.trees, -1)
        total = int(counts[0].sum())
        size = min(total, self.OF)
        share = size / max(total, 1)
        rest = np.array([average_path(n) for n in range(size + 1)])
        path = splits.depth + rest[np.rint(counts * share).astype(np.int64)]
        for depth in range(splits.depth, -1, -1):
            inside = counts.reshape(splits.trees, 1 << depth, -1).sum(2) * share
            path = np.where(np.repeat(inside < 2, 1 << splits.depth - depth, axis=1), depth, path)
        self.path, self.scale = path.ravel(), average_path(size) or 1.0

    @staticmethod
    def depth(n: int) -> int:
        """Levels of splits that isolate unusual ones among ``n`` rows."""
        return math.ceil(math.log2(max(min(n, IsolationForest.OF), 2))) + 2

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row from 0 to 1; about 0.5 and less is ordinary."""
        return 2.0 ** (-self.path[self.splits.places(rows)].mean(0) / self.scale)


#: Steps in which anomalies are counted to find where the labels part.
STEPS = 10_000


def steps(scores: np.ndarray) -> np.ndarray:
    return np.minimum((scores * STEPS).astype(np.int64), STEPS - 1)


def best_limit(good: np.ndarray, bad: np.ndarray) -> int:
    """The step from which on to reject, given how many good and bad rows have each step.

    A good row lost costs ten times as much as a bad one caught gains. If nothing
    is worth it, the limit lies above all steps.
    """
    above = lambda counts: counts[::-1].cumsum()[::-1] / counts.sum()
    gain = above(bad) - 10 * above(good)
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return STEPS
    # No row has a step between this one and the last of equal gain: cut halfway.
    same = np.flatnonzero(gain[best:] != gain[best])
    return best + (int(same[0]) - 1 if len(same) else 0) // 2


@dataclass(frozen=True)
class RuleJudge:
    """A fitted forest and the step of anomaly from which on a document is rejected.

    Without rows of both labels nothing can be calibrated: there is no forest then,
    and every document is accepted.
    """

    forest: IsolationForest | None
    limit: int = STEPS

    @classmethod
    def fit(cls, rows: np.ndarray, quality: np.ndarray) -> "RuleJudge":
        """Grow the forest on the good rows; cut where the two labels part best."""
        good = quality == 1
        if not good.any() or good.all():
            return cls(None)
        return cls._fitted(rows.min(0), rows.max(0), int(good.sum()), lambda cells, size, which: np.bincount(
            cells(rows[good == which]).ravel(), minlength=size))

    @classmethod
    def fit_all(cls, rows: DataFrame, features: list[str]) -> "RuleJudge":
        """The same over all rows of a table with the columns ``features`` and ``quality``.

        Every task sums up its own rows, so no more than the counts of regions and
        steps is gathered, whatever the number of rows.
        """
        good = F.col("quality") == 1
        ends = rows.agg(F.count_if(good).alias("good"), F.count_if(~good).alias("bad"),
                        F.array(*[F.min(f) for f in features]).alias("low"),
                        F.array(*[F.max(f) for f in features]).alias("high")).first()
        if not ends.good or not ends.bad:
            return cls(None)
        return cls._fitted(np.array(ends.low), np.array(ends.high), ends.good, lambda cells, size, which: count_cells(
            rows.where(good == which).select(*features), cells, size))

    @classmethod
    def _fitted(cls, low: np.ndarray, high: np.ndarray, n_good: int,
                count: Callable[[Callable[[np.ndarray], np.ndarray], int, bool], np.ndarray]) -> "RuleJudge":
        """``count`` tells how many of the good (or bad) rows fall into each cell."""
        splits = RandomSplits(low, high, IsolationForest.depth(n_good))
        forest = IsolationForest(splits, count(splits.places, splits.regions, True))
        good, bad = (count(lambda rows: steps(forest.score(rows)), STEPS, which) for which in (True, False))
        return cls(forest, best_limit(good, bad))

    def keeps(self, rows: np.ndarray) -> np.ndarray:
        return steps(self.forest.score(rows)) < self.limit if self.forest else np.ones(len(rows), bool)


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The columns of numbers of a batch, side by side."""
    return np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])


def count_cells(rows: DataFrame, cells: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """How often each of ``size`` cells occurs among those that ``cells`` finds for the rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(cells(matrix(batch)).ravel(), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["cell", "n"])

    counted = rows.mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, np.int64)
    total[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return total
