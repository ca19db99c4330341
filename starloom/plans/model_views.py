"""The conventions applied to DataFrames themselves, and views under display names.

``schema_catalog`` describes a set of DataFrames as catalog rowsets (tables in
the given order, columns in schema order, types as catalog codes), so the
convention jobs can derive a semantic model for any set of tables.
``publish_views`` then registers each table as a temporary view whose columns
carry display names, and keeps each column's description, type, format and
visibility as column metadata.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.catalog import Catalog, data_type_name

_CATALOG_TABLES_SCHEMA = ("ModelName string, ID bigint, Name string, Description string, "
                          "CalculationGroupID bigint, IsHidden boolean, Ordinal int")
_CATALOG_COLUMNS_SCHEMA = ("ModelName string, ID bigint, TableID bigint, ExplicitName string, "
                           "Ordinal int, ExplicitDataType bigint, Description string, "
                           "DisplayFolder string, IsHidden boolean")
_CATALOG_MEASURES_SCHEMA = ("ModelName string, ID bigint, TableID bigint, Name string, "
                            "Description string, Expression string, FormatString string, "
                            "DisplayFolder string, IsHidden boolean")


def type_code(dtype: T.DataType) -> int | None:
    """Catalog data-type code of a Spark type."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return 6
    if isinstance(dtype, T.StringType):
        return 2
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return 9
    if isinstance(dtype, T.DecimalType):
        return 10
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return 8
    if isinstance(dtype, T.BooleanType):
        return 11
    return None


def schema_catalog(spark: SparkSession, tables: dict[str, DataFrame], model: str) -> Catalog:
    """Catalog rowsets describing ``tables`` (name -> DataFrame) as one model."""
    table_rows, column_rows = [], []
    column_id = 0
    for ordinal, (name, df) in enumerate(tables.items()):
        table_rows.append((model, ordinal, name, None, 0, False, ordinal))
        for position, fld in enumerate(df.schema.fields):
            column_rows.append((model, column_id, ordinal, fld.name, position,
                                type_code(fld.dataType), fld.metadata.get("comment"),
                                None, False))
            column_id += 1
    return Catalog(
        tables=spark.createDataFrame(table_rows, _CATALOG_TABLES_SCHEMA),
        columns=spark.createDataFrame(column_rows, _CATALOG_COLUMNS_SCHEMA),
        measures=spark.createDataFrame([], _CATALOG_MEASURES_SCHEMA),
    )


@dataclass(frozen=True)
class ViewColumn:
    view_name: str
    column_name: str
    source_column: str
    data_type: str | None
    is_hidden: bool
    ordinal: int
    format_string: str | None


def view_columns(flags: DataFrame, tables: DataFrame, columns: DataFrame,
                 humanized: DataFrame) -> DataFrame:
    """One row per column of every view: display names, source column, type, visibility, position."""
    source = columns.select("ModelName", F.col("ID").alias("column_id"),
                            F.col("ExplicitName").alias("source_column"))
    formats = humanized.select("ModelName", F.col("ID").alias("column_id"), "format_string")
    out = flags.join(source, ["ModelName", "column_id"]).join(formats, ["ModelName", "column_id"])
    return out.select(
        F.col("table_name").alias("view_name"), "column_name", "source_column",
        data_type_name("data_type_code").alias("data_type"),
        F.coalesce(F.col("is_hidden"), F.lit(False)).alias("is_hidden"),
        F.col("column_ordinal").alias("ordinal"), "format_string")


def publish_views(tables: dict[str, DataFrame], listing: list[ViewColumn],
                  source_names: dict[str, str]) -> list[str]:
    """Register one temporary view per table under its display name; returns the view names.

    ``source_names`` maps a view name to the key of its table in ``tables``.
    Column metadata keeps the data type, format string and visibility.
    """
    by_view: dict[str, list[ViewColumn]] = {}
    for col in listing:
        by_view.setdefault(col.view_name, []).append(col)
    for view, cols in by_view.items():
        df = tables[source_names[view]]
        projected = df.select(*[
            F.col(c.source_column).alias(c.column_name, metadata={
                "comment": df.schema[c.source_column].metadata.get("comment", ""),
                "source_column": c.source_column, "data_type": c.data_type,
                "format_string": c.format_string, "is_hidden": c.is_hidden})
            for c in sorted(cols, key=lambda c: c.ordinal)])
        projected.createOrReplaceTempView(view)
    return sorted(by_view)
