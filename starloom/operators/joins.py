"""Equi-joins to lookups.

The join strategy is Spark's: it broadcasts a side whose known size is small
enough, and adaptive execution re-plans from the actual shuffle sizes and
splits the partitions of hot keys. The same plan serves every input size, and
no side is computed just to be measured. Only ``keep_few`` decides itself, for
tables too large to shuffle again and again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are sent to every task at once.
SENT_KEYS = 4_000_000


def lookup_join(base: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``base`` to ``lookup`` on equal ``on`` columns (present on both sides).

    NULL keys never match, so with ``left`` they keep the row with NULL lookup
    columns; a key present n times in ``lookup`` yields n rows. Semi and anti
    joins keep ``base``'s columns in order.
    """
    joined = base.join(lookup, list(on), how)
    return joined.select(*base.columns) if how in ("left_semi", "left_anti") else joined


def keep_matching(base: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``base`` whose ``on`` values occur in ``keys`` (a semi join); never multiplies rows."""
    return lookup_join(base, keys.select(*on), on, "left_semi")


def keep_few(base: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of a large ``base`` whose ``on`` value occurs in ``keys``, which are few beside it.

    The keys go to the rows, so ``base`` is never shuffled. Many keys go in
    slices of bounded size, for each of which ``base`` is read once.
    """
    slices = keys.count() // SENT_KEYS + 1
    of = F.pmod(F.xxhash64(on), F.lit(slices))
    return reduce(DataFrame.union, [base.join(F.broadcast(keys.where(of == i)), on, "left_semi").select(*base.columns)
                                    for i in range(slices)])


def drop_matching(base: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``base`` whose ``on`` values occur nowhere in ``keys`` (an anti join)."""
    return lookup_join(base, keys.select(*on), on, "left_anti")
