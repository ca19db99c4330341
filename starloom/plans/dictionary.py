"""Data dictionary: queryable tables that describe semantic models.

The dictionary lists visible tables, columns and measures, every calculation
group, calculation item and format-string definition, and one audit row per
refresh. Display names with spaces are written with underscores
(``Table_Name``). Filters between dictionary tables follow their
relationships: a table filter reaches its columns, calculation groups and,
through them, calculation items; calculation items and format strings filter
each other in both directions.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.formats import PLAIN_NUMBER_FORMAT, SHORT_NUMBER_FORMAT, format_measure, id_to_flag
from starloom.operators.joins import lookup_join

DEFAULT_ENVIRONMENT = "Development"
DEFAULT_BUILD = "0"
MISSING_FORMAT_ID = -1

DICTIONARY_TABLES = ("Tables", "Columns", "DAX Measures", "@Dataset Metadata")


def _visible(df: DataFrame) -> DataFrame:
    """Rows whose IsHidden is false; true and NULL are dropped."""
    return df.where(F.col("IsHidden") == F.lit(False))


def dict_tables(tables: DataFrame) -> DataFrame:
    return _visible(tables).select(
        "ModelName", "ID", F.col("Name").alias("Table_Name"),
        F.col("Description").alias("Table_Description"),
        id_to_flag("CalculationGroupID").alias("CalculationGroupID"))


def dict_columns(columns: DataFrame) -> DataFrame:
    """Visible columns, also those of hidden tables."""
    return _visible(columns).select(
        "ModelName", "ID", "TableID", F.col("ExplicitName").alias("Column_Name"),
        F.col("Description").alias("Column_Description"),
        F.col("ExplicitDataType").alias("Data_Type"),
        F.col("DisplayFolder").alias("Display_Folder"))


def dict_measures(measures: DataFrame) -> DataFrame:
    """Visible measures; expressions are carried as text."""
    return _visible(measures).select(
        "ModelName", "ID", "TableID", F.col("Name").alias("Measure_Name"),
        F.col("Description").alias("Measure_Description"), "Expression",
        F.col("FormatString").alias("Format_String"),
        F.col("DisplayFolder").alias("Display_Folder"))


def dict_calculation_groups(groups: DataFrame) -> DataFrame:
    return groups.select("ModelName", "ID", "TableID",
                         F.col("Description").alias("Calculation_Group_Description"))


def dict_calculation_items(items: DataFrame) -> DataFrame:
    """All calculation items; a missing format-string id becomes -1."""
    return items.select(
        "ModelName", "ID", "CalculationGroupID",
        F.coalesce(F.col("FormatStringDefinitionID"), F.lit(MISSING_FORMAT_ID).cast("bigint"))
         .alias("FormatStringDefinitionID"),
        F.col("Name").alias("Calculation_Item_Name"),
        F.col("Description").alias("Calculation_Item_Description"),
        "Expression", F.col("Ordinal").cast("bigint").alias("Ordinal"))


def dict_format_strings(formats: DataFrame) -> DataFrame:
    return formats.select("ModelName", "ID", F.col("Expression").alias("Format_String_Expression"))


def refresh_time_column(refresh_time: datetime | None = None) -> Column:
    """The refresh instant: the given time, in UTC unless it names its zone, or the time of the run."""
    if refresh_time is None:
        return F.current_timestamp()
    if refresh_time.tzinfo is None:
        refresh_time = refresh_time.replace(tzinfo=timezone.utc)
    return F.lit(refresh_time).cast("timestamp")


def dataset_metadata(models: DataFrame, environment: str = DEFAULT_ENVIRONMENT,
                     build: str = DEFAULT_BUILD, refresh_time: datetime | None = None) -> DataFrame:
    """One audit row per row of ``models`` (a ``ModelName`` column): refresh time,
    environment, build number and dataset name."""
    return models.select(
        refresh_time_column(refresh_time).alias("Last_Data_Refresh_UTC"),
        F.lit(environment).alias("Environment"), F.lit(build).alias("Build_Number"),
        F.col("ModelName").alias("Dataset_Name"))


def measure_counts(measures: DataFrame) -> DataFrame:
    """Default count of measure ids per (model, table) over the measure list."""
    return measures.groupBy("ModelName", "TableID").agg(
        F.count("ID").cast("bigint").alias("measure_count"))


def slicer_check_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Per dictionary table, 1 if any dictionary column belongs to it, else 0."""
    owners = columns.select("ModelName", F.col("TableID").alias("ID")).distinct() \
        .withColumn("_has_columns", F.lit(True))
    flagged = lookup_join(tables.select("ModelName", "ID", "Table_Name"), owners, ["ModelName", "ID"])
    return flagged.select("ModelName", "ID", "Table_Name",
                          F.col("_has_columns").isNotNull().cast("int").alias("Slicer_CheckColumns"))


def _chosen_tables(tables: DataFrame, table_names: Iterable[str]) -> DataFrame:
    names = sorted(set(table_names))
    return tables.where(F.col("Table_Name").isin(*names)).select("ModelName", "ID")


def columns_for_tables(tables: DataFrame, columns: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Dictionary columns of the chosen (visible) tables: the table filter flows to columns."""
    chosen = _chosen_tables(tables, table_names).withColumnRenamed("ID", "TableID")
    return lookup_join(columns, chosen, ["ModelName", "TableID"], "left_semi")


def calculation_items_for_tables(tables: DataFrame, groups: DataFrame, items: DataFrame,
                                 table_names: Iterable[str]) -> DataFrame:
    """Calculation items reached from chosen tables through their calculation groups."""
    chosen = _chosen_tables(tables, table_names).withColumnRenamed("ID", "TableID")
    reached_groups = lookup_join(groups, chosen, ["ModelName", "TableID"], "left_semi")
    reached = reached_groups.select("ModelName", F.col("ID").alias("CalculationGroupID"))
    return lookup_join(items, reached, ["ModelName", "CalculationGroupID"], "left_semi")


def items_and_formats(items: DataFrame, formats: DataFrame, item_filter: Column | None = None,
                      format_filter: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Calculation items and format strings, each restricted by the other's filter.

    ``items`` and ``formats`` are the dictionary tables. A filter on one side
    restricts the other through ``FormatStringDefinitionID`` = ``ID``; a side
    is restricted only when the other side is filtered.
    """
    chosen_items = items.where(item_filter) if item_filter is not None else items
    chosen_formats = formats.where(format_filter) if format_filter is not None else formats
    if format_filter is not None:
        keys = chosen_formats.select("ModelName", F.col("ID").alias("FormatStringDefinitionID"))
        chosen_items = lookup_join(chosen_items, keys, ["ModelName", "FormatStringDefinitionID"], "left_semi")
    if item_filter is not None:
        keys = chosen_items.select("ModelName", F.col("FormatStringDefinitionID").alias("ID"))
        chosen_formats = lookup_join(chosen_formats, keys, ["ModelName", "ID"], "left_semi")
    return chosen_items, chosen_formats


def table_overview(tables: DataFrame, columns: DataFrame, measures: DataFrame, groups: DataFrame,
                   items: DataFrame) -> DataFrame:
    """Measures, calculation items and the slicer flag of every dictionary table: one row per table.

    All arguments are dictionary tables. What belongs to no listed table counts in
    a blank row of its model, with ID and Table_Name NULL, so the counts add up to
    everything in the dictionary. Models without such rows have no blank row.
    """
    keys = ["ModelName", "TableID"]
    owners = groups.select("ModelName", F.col("ID").alias("CalculationGroupID"), "TableID")
    placed = lookup_join(items, owners, ["ModelName", "CalculationGroupID"])
    kinds = {"Measure_Count": measures, "Calculation_Item_Count": placed, "_columns": columns}
    counted = None
    for name, rows in kinds.items():
        own = rows.select(*keys, *[F.lit(int(k == name)).alias(k) for k in kinds])
        counted = own if counted is None else counted.unionByName(own)
    per_table = counted.groupBy(*keys).agg(*[F.sum(k).alias(k) for k in kinds])
    listed = tables.select("ModelName", F.col("ID").alias("TableID"), "Table_Name")
    missing = lookup_join(per_table, listed, keys, "left_anti").groupBy("ModelName").agg(*[F.sum(k).alias(k) for k in kinds])
    blank = missing.select("ModelName", *[F.lit(None).cast(listed.schema[c].dataType).alias(c)
                                          for c in ("TableID", "Table_Name")], *kinds)
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return lookup_join(listed, per_table, keys).select(*blank.columns).unionByName(blank).select(
        "ModelName", F.col("TableID").alias("ID"), "Table_Name", count("Measure_Count").alias("Measure_Count"),
        count("Calculation_Item_Count").alias("Calculation_Item_Count"),
        format_measure((count("_columns") > 0).cast("int"), SHORT_NUMBER_FORMAT).alias("Slicer_CheckColumns"))


def browse(tables: DataFrame, columns: DataFrame, measures: DataFrame, groups: DataFrame, items: DataFrame,
           table_names: Iterable[str]) -> DataFrame:
    """Everything that the chosen tables lead to: columns, measures, calculation groups and their items.

    All arguments are dictionary tables, so hidden tables and what belongs to them
    are never reached. One row per object, with the chosen table it was reached from.
    """
    names = sorted(set(table_names))
    chosen = tables.where(F.col("Table_Name").isin(*names)).select("ModelName", F.col("ID").alias("TableID"), "Table_Name")
    reached_groups = lookup_join(groups, chosen, ["ModelName", "TableID"], "inner")
    through = reached_groups.select("ModelName", F.col("ID").alias("CalculationGroupID"), "Table_Name")
    none = F.lit(None).cast("string")
    listed = lambda rows, kind, name, description, ordinal=none: rows.select(
        "ModelName", F.lit(kind).alias("object_type"), "ID", "Table_Name", name.alias("Object_Name"),
        F.col(description).alias("Object_Description"), ordinal.alias("Ordinal_Display"))
    own = lambda rows: lookup_join(rows, chosen, ["ModelName", "TableID"], "inner")
    return (listed(own(columns), "Column", F.col("Column_Name"), "Column_Description")
            .unionByName(listed(own(measures), "Measure", F.col("Measure_Name"), "Measure_Description"))
            .unionByName(listed(reached_groups, "Calculation Group", none, "Calculation_Group_Description"))
            .unionByName(listed(lookup_join(items, through, ["ModelName", "CalculationGroupID"], "inner"),
                                "Calculation Item", F.col("Calculation_Item_Name"), "Calculation_Item_Description",
                                format_measure("Ordinal", PLAIN_NUMBER_FORMAT))))
