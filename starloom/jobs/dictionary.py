"""Data-dictionary jobs over the catalog rowsets."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.plans import dictionary
from starloom.plans.references import resolve_references
from starloom.sources.catalog import read_catalog, read_catalog_rowset
from starloom.sources.storage import publish_version, write_version

DEFAULT_TABLE_NAMES = ("dim_date",)
# Tables that calculation groups usually sit on.
GROUP_TABLE_NAMES = ("Time Intelligence", "dim_date")
BROWSED_TABLE_NAMES = ("dim_date", "fct_sales", "Time Intelligence")

# Stored dictionary tables, by dictionary table name.
STORED_NAMES = {"Tables": "dictionary_tables", "Columns": "dictionary_columns",
                "DAX Measures": "dictionary_measures", "@Dataset Metadata": "dictionary_dataset_metadata"}


def dict_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible catalog tables with description and calculation-group flag."""
    return dictionary.dict_tables(read_catalog_rowset(spark, source_dir, "catalog_tables"))


def dict_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible catalog columns with type code, display folder and description."""
    return dictionary.dict_columns(read_catalog_rowset(spark, source_dir, "catalog_columns"))


def dict_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible measures with expression, format string and folder."""
    return dictionary.dict_measures(read_catalog_rowset(spark, source_dir, "catalog_measures"))


def dict_calculation_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calculation group with its table and description."""
    return dictionary.dict_calculation_groups(read_catalog_rowset(spark, source_dir, "catalog_calculation_groups"))


def dict_calculation_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calculation item; one without a format string has the format-string id -1."""
    return dictionary.dict_calculation_items(read_catalog_rowset(spark, source_dir, "catalog_calculation_items"))


def dict_format_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every format-string definition and its expression."""
    return dictionary.dict_format_strings(read_catalog_rowset(spark, source_dir, "catalog_format_strings"))


def dict_filter_tables_to_calculation_items(spark: SparkSession, source_dir: str,
                                            table_names: Iterable[str] = GROUP_TABLE_NAMES) -> DataFrame:
    """Calculation items of the chosen tables, reached through their calculation groups."""
    return dictionary.calculation_items_for_tables(
        dict_tables(spark, source_dir), dict_calculation_groups(spark, source_dir),
        dict_calculation_items(spark, source_dir), table_names)


def dict_filter_items_and_formats(spark: SparkSession, source_dir: str, item: str | None = "YTD",
                                  format_string: str | None = None) -> DataFrame:
    """Calculation items and the format strings that they use, as one list.

    ``item`` chooses items by name and with them their format strings; a
    ``format_string`` chooses format strings by expression and with them the items
    that use them. With both, each list holds what passes both filters.
    """
    where = lambda name, value: None if value is None else F.col(name) == value
    items, formats = dictionary.items_and_formats(
        dict_calculation_items(spark, source_dir), dict_format_strings(spark, source_dir),
        item_filter=where("Calculation_Item_Name", item), format_filter=where("Format_String_Expression", format_string))
    label = lambda df, table, name: df.select(F.lit(table).alias("dictionary_table"), "ModelName", "ID",
                                              F.col(name).alias("label"))
    return label(items, "Calculation Items", "Calculation_Item_Name").unionByName(
        label(formats, "Format String Definitions", "Format_String_Expression"))


def _dictionary(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    """The dictionary's tables, columns, measures, calculation groups and calculation items."""
    return [job(spark, source_dir) for job in (dict_tables, dict_columns, dict_measures, dict_calculation_groups,
                                               dict_calculation_items)]


def dict_table_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model's tables with their numbers of measures and calculation items, and a blank row for the rest."""
    return dictionary.table_overview(*_dictionary(spark, source_dir))


def browse_data_dictionary(spark: SparkSession, source_dir: str,
                           table_names: Iterable[str] = BROWSED_TABLE_NAMES) -> DataFrame:
    """Every column, measure, calculation group and calculation item that the chosen tables lead to."""
    return dictionary.browse(*_dictionary(spark, source_dir), table_names)


def trace_measure_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each catalogued measure's expression refers to, and whether its model has it."""
    cat = read_catalog(spark, source_dir)
    return resolve_references(cat.measures, cat.tables, cat.columns)


def dict_dataset_metadata(spark: SparkSession, source_dir: str, dataset: str | None = None,
                          environment: str = dictionary.DEFAULT_ENVIRONMENT,
                          build: str = dictionary.DEFAULT_BUILD,
                          refresh_time: datetime | None = None) -> DataFrame:
    """The audit row of one dictionary refresh.

    ``dataset`` names the described model; when omitted, the first catalogued
    model name (in sort order) is used. The row is written whether or not the
    catalog holds that model.
    """
    if dataset is None:
        tables = read_catalog_rowset(spark, source_dir, "catalog_tables")
        models = tables.agg(F.min("ModelName").alias("ModelName"))
    else:
        models = spark.range(1).select(F.lit(dataset).alias("ModelName"))
    return dictionary.dataset_metadata(models, environment, build, refresh_time)


def dict_measure_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of visible measure ids per table."""
    return dictionary.measure_counts(dict_measures(spark, source_dir))


def slicer_check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visible table, whether any visible column survives."""
    return dictionary.slicer_check_columns(dict_tables(spark, source_dir),
                                           dict_columns(spark, source_dir))


def dict_columns_for_tables(spark: SparkSession, source_dir: str,
                            table_names: Iterable[str] = DEFAULT_TABLE_NAMES) -> DataFrame:
    """Dictionary columns of the chosen tables (a table filter flowing to columns)."""
    return dictionary.columns_for_tables(dict_tables(spark, source_dir),
                                         dict_columns(spark, source_dir), table_names)


def refresh_data_dictionary(spark: SparkSession, source_dir: str,
                            environment: str = dictionary.DEFAULT_ENVIRONMENT,
                            build: str = dictionary.DEFAULT_BUILD,
                            refresh_time: datetime | None = None,
                            root: str | None = None) -> DataFrame:
    """Rebuild and store the dictionary of every catalogued model, with one audit row each.

    Returns (ModelName, dictionary_table, row_count), zero counts included.
    All four tables are written before any stored table is replaced.
    """
    cat = read_catalog(spark, source_dir)
    models = (cat.tables.select("ModelName").unionByName(cat.columns.select("ModelName"))
              .unionByName(cat.measures.select("ModelName")).distinct())
    built = {
        "Tables": dictionary.dict_tables(cat.tables),
        "Columns": dictionary.dict_columns(cat.columns),
        "DAX Measures": dictionary.dict_measures(cat.measures),
        "@Dataset Metadata": dictionary.dataset_metadata(models, environment, build, refresh_time),
    }
    paths = {name: write_version(df, STORED_NAMES[name], root) for name, df in built.items()}
    stored = {name: publish_version(spark, STORED_NAMES[name], path) for name, path in paths.items()}
    counts = []
    for name, df in stored.items():
        model_col = "Dataset_Name" if name == "@Dataset Metadata" else "ModelName"
        per_model = df.groupBy(F.col(model_col).alias("ModelName")).agg(
            F.count(F.lit(1)).alias("row_count"))
        listed = lookup_join(models, per_model, ["ModelName"])
        counts.append(listed.select("ModelName", F.lit(name).alias("dictionary_table"),
                                    F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
                                    .alias("row_count")))
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out
