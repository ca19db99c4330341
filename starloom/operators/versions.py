"""Rows that repeat a key: keep the latest version and account for the others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPY, SUPERSEDED = "copy of a kept row", "superseded by a later version"


@dataclass(frozen=True)
class Versions:
    """The ``kept`` rows of a table, one per key, and those ``set_aside``.

    ``set_aside`` holds key, edited, reason, rows (how many such rows there were)
    and row (the whole row as JSON).
    """

    kept: DataFrame
    set_aside: DataFrame


def latest(df: DataFrame, key: Sequence[str], edited: str) -> DataFrame:
    """The latest row of each key by ``edited``; of rows edited at once, the one whose values sort last.

    A partial maximum per task comes before the shuffle, so a key that repeats
    without end costs one row per task.
    """
    rest = [c for c in df.columns if c not in key and c != edited]
    best = F.max(F.struct(edited, *rest)).alias("_latest")
    found = df.groupBy(*key).agg(best)
    return found.select(*[F.col(c) if c in key else F.col("_latest")[c].alias(c) for c in df.columns])


def split_versions(df: DataFrame, key: str, edited: str) -> Versions:
    """Keep the latest row of each ``key`` and set every other row aside, with the reason.

    Keys that occur once are most of a table. They are told apart by their keys
    alone and never compared or shuffled as whole rows.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    single = df.join(repeated, key, "left_anti").select(*df.columns)
    several = df.join(repeated, key, "left_semi").select(*df.columns)
    kept = latest(several, [key], edited)
    distinct = several.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    # A kept row differs from no version in any column, NULLs included.
    mark = kept.select(F.col(key).alias("_key"), F.struct(*df.columns).alias("_row"))
    same = F.col("_row").eqNullSafe(F.struct(*df.columns))
    judged = distinct.join(mark, F.col(key) == F.col("_key")).withColumn("_same", same)
    aside = judged.withColumn("_aside", F.col("_rows") - F.col("_same").cast("int")).where("_aside > 0")
    return Versions(single.unionByName(kept), aside.select(
        F.col(key).cast("string").alias("key"), F.col(edited).alias("edited"),
        F.when(F.col("_same"), F.lit(COPY)).otherwise(F.lit(SUPERSEDED)).alias("reason"),
        F.col("_aside").alias("rows"), F.to_json(F.struct(*df.columns)).alias("row")))
