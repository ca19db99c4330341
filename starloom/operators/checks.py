"""Data checks: a check finds failing rows and passes when it finds none.

Both checks are single aggregations. Counting repeats aggregates partially
on every map task first, so a value held by a third of all rows reaches the
final aggregation as one partial count per task, not as its raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"


@dataclass(frozen=True)
class Check:
    """One declared check of one column of one model."""

    model: str
    column: str
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in (NOT_NULL, UNIQUE):
            raise ValueError(f"unknown check {self.kind!r}")


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL: the failures of a not_null check."""
    return df.where(F.col(column).isNull())


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts.

    These are the failures of a unique check; NULLs never fail it.
    """
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_failures(df: DataFrame, check: Check) -> DataFrame:
    """One row: the number of failures of ``check`` on ``df``.

    not_null counts NULL rows; unique counts distinct values that repeat.
    """
    if check.kind == NOT_NULL:
        failures = df.agg(F.count_if(F.col(check.column).isNull()).alias("failures"))
    else:
        failures = repeated_values(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    return failures.select(F.lit(check.model).alias("model"),
                           F.lit(check.column).alias("column_name"),
                           F.lit(check.kind).alias("check_name"),
                           F.col("failures").cast("bigint").alias("failures"))


def check_findings(df: DataFrame, check: Check) -> DataFrame:
    """What a failing check found, as (value, occurrences) rows.

    A unique check lists each repeated value as text with its count; a
    not_null check gives one row with a NULL value and the number of NULL
    rows, or nothing when there are none.
    """
    if check.kind == NOT_NULL:
        found = (df.agg(F.count_if(F.col(check.column).isNull()).alias("occurrences"))
                 .where(F.col("occurrences") > 0)
                 .select(F.lit(None).cast("string").alias("value"), "occurrences"))
    else:
        found = repeated_values(df, check.column).select(
            F.col(check.column).cast("string").alias("value"), "occurrences")
    return found.select(F.lit(check.model).alias("model"),
                        F.lit(check.column).alias("column_name"),
                        F.lit(check.kind).alias("check_name"),
                        "value", F.col("occurrences").cast("bigint").alias("occurrences"))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def check_report(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Run every check: (model, column_name, check_name, failures, passed)."""
    report = _union_all([check_failures(tables[c.model], c) for c in checks])
    return report.withColumn("passed", F.col("failures") == 0)


def check_report_findings(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Findings of every check, failing checks only."""
    return _union_all([check_findings(tables[c.model], c) for c in checks])
