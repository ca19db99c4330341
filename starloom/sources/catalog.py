"""Catalog rowsets: tables, columns and measures of many semantic models, as data.

``(ModelName, ID)`` identifies a row; ``ID`` alone repeats across models, so
every join between rowsets is on the model name as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.raw import read_table, require_columns

CATALOG_COLUMNS: dict[str, dict[str, str]] = {
    "catalog_tables": {
        "ModelName": "string", "ID": "bigint", "Name": "string", "Description": "string",
        "CalculationGroupID": "bigint", "IsHidden": "boolean", "Ordinal": "int"},
    "catalog_columns": {
        "ModelName": "string", "ID": "bigint", "TableID": "bigint", "ExplicitName": "string",
        "Ordinal": "int", "ExplicitDataType": "bigint", "Description": "string",
        "DisplayFolder": "string", "IsHidden": "boolean"},
    "catalog_measures": {
        "ModelName": "string", "ID": "bigint", "TableID": "bigint", "Name": "string",
        "Description": "string", "Expression": "string", "FormatString": "string",
        "DisplayFolder": "string", "IsHidden": "boolean"},
    "catalog_calculation_groups": {
        "ModelName": "string", "ID": "bigint", "TableID": "bigint", "Description": "string"},
    "catalog_calculation_items": {
        "ModelName": "string", "ID": "bigint", "CalculationGroupID": "bigint",
        "FormatStringDefinitionID": "bigint", "Name": "string", "Description": "string",
        "Expression": "string", "Ordinal": "int"},
    "catalog_format_strings": {"ModelName": "string", "ID": "bigint", "Expression": "string"},
}

# Column data-type codes of the catalog and their names.
DATA_TYPE_NAMES: dict[int, str] = {
    2: "string", 6: "int64", 8: "double", 9: "dateTime", 10: "decimal", 11: "boolean",
}
DATETIME_TYPE_CODE = 9
MONEY_TYPE_CODES = (8, 10)


@dataclass(frozen=True)
class Catalog:
    """The three catalog rowsets."""

    tables: DataFrame
    columns: DataFrame
    measures: DataFrame


def read_catalog_rowset(spark: SparkSession, source_dir: str, rowset: str) -> DataFrame:
    """One catalog rowset, reduced to its declared columns; unreadable cells load as NULL."""
    return require_columns(read_table(spark, source_dir, rowset), rowset, CATALOG_COLUMNS[rowset],
                           lenient=True)


def read_catalog(spark: SparkSession, source_dir: str) -> Catalog:
    return Catalog(
        tables=read_catalog_rowset(spark, source_dir, "catalog_tables"),
        columns=read_catalog_rowset(spark, source_dir, "catalog_columns"),
        measures=read_catalog_rowset(spark, source_dir, "catalog_measures"),
    )


def data_type_name(code) -> F.Column:
    """Name of a catalog data-type code; unknown codes give NULL."""
    code = F.col(code) if isinstance(code, str) else code
    expr = F.lit(None).cast("string")
    for value, name in sorted(DATA_TYPE_NAMES.items(), reverse=True):
        expr = F.when(code == value, F.lit(name)).otherwise(expr)
    return expr
