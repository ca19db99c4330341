"""Aggregates by several keys at once, from a single pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_each(df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]) -> DataFrame:
    """``aggregates`` for every value of every one of the ``keys``: key_column, key_value, then the aggregates.

    The keys share one type. Each row counts once under each key; NULL is a value
    like others. Partial aggregation runs before anything is shuffled, so the
    shuffle carries one row per task and value, however often a value occurs.
    """
    own = lambda k: F.when(F.grouping(k) == 0, F.lit(k))
    grouped = df.groupingSets([[F.col(k)] for k in keys], *[F.col(k) for k in keys]).agg(
        F.coalesce(*[own(k) for k in keys]).alias("key_column"), *aggregates)
    # The columns of the other keys are NULL in every row.
    rest = [c for c in grouped.columns if c not in keys and c != "key_column"]
    return grouped.select("key_column", F.coalesce(*[F.col(k) for k in keys]).alias("key_value"), *rest)
