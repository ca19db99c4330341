"""What stored tables say about themselves, with the checks and fill of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import Check


def column_fill(table: str, df: DataFrame) -> DataFrame:
    """Per column of ``df``: table_name, column_name, row_count, null_count; one pass over the table."""
    counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled")) for c in df.columns])
                    .alias("columns"))
    return counts.select(F.lit(table).alias("table_name"), "row_count", F.explode("columns").alias("c")).select(
        "table_name", "c.column_name", "row_count", (F.col("row_count") - F.col("c.filled")).alias("null_count"))


def document_tables(spark: SparkSession, tables: dict[str, str], checks: list[Check]) -> DataFrame:
    """One row per column of catalog tables: their descriptions, the checks declared for the column, and its fill.

    ``tables`` maps the name that checks use to the table's name in the catalog.
    Descriptions are read from the catalog, so they are what every reader sees.
    """
    rows, fills = [], []
    for name, stored in tables.items():
        about = spark.catalog.getTable(stored).description
        for ordinal, column in enumerate(spark.catalog.listColumns(stored)):
            declared = sorted(c.kind for c in checks if (c.model, c.column) == (name, column.name))
            rows.append((name, column.name, ordinal, about, column.description, declared))
        fills.append(column_fill(name, spark.table(stored)))
    listing = spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, "
                                          "table_description string, column_description string, checks array<string>")
    return listing.join(reduce(DataFrame.unionByName, fills), ["table_name", "column_name"]).select(
        *listing.columns, "row_count", "null_count")
