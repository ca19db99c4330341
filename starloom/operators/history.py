"""Versions of a record with the days on which each is in force, and joins as of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IN_FORCE_FROM, IN_FORCE_UNTIL = "InForceFrom", "InForceUntil"


def validity_spans(versions: DataFrame, key: str, valid_from: str) -> DataFrame:
    """``versions`` with the first day on which each is in force, and the first on which it no longer is.

    A version holds from its own day until the day of the next one. The first
    version also holds on all days before it, so it has no first day; the last has
    no end. Of versions of one day only the last ever holds on it.

    ``versions`` has one row per key and ``valid_from``.
    """
    in_order = Window.partitionBy(key).orderBy(valid_from)
    day = F.col(valid_from).cast("date")
    return (versions.withColumn("_first", F.row_number().over(in_order) == 1)
            .withColumn(IN_FORCE_UNTIL, F.lead(day).over(in_order))
            .withColumn(IN_FORCE_FROM, F.when(~F.col("_first"), day))
            .select(*versions.columns, IN_FORCE_FROM, IN_FORCE_UNTIL))


def join_as_of(rows: DataFrame, history: DataFrame, key: str, day: str) -> DataFrame:
    """``rows`` with the version of ``key`` that is in force on ``day``; NULLs if there is none.

    The spans of a key cover every day once, so each row meets one version at
    most and none is lost. Both sides meet on the key, and the days are compared
    inside the join, which therefore never puts out more rows than it takes.
    """
    spans = history.withColumnRenamed(key, "_key")
    holds = (F.col(IN_FORCE_FROM).isNull() | (F.col(day) >= F.col(IN_FORCE_FROM))) & (
        F.col(IN_FORCE_UNTIL).isNull() | (F.col(day) < F.col(IN_FORCE_UNTIL)))
    # A version that holds on all days would otherwise also meet rows without a day.
    return rows.join(spans, (F.col(key) == F.col("_key")) & F.col(day).isNotNull() & holds, "left").drop(
        "_key", IN_FORCE_FROM, IN_FORCE_UNTIL)
