"""Best-practice rules for semantic models, checked on the relationships that the conventions derive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import table_display_name
from starloom.operators.joins import drop_matching
from starloom.plans.conventions import mark_date_table, relationship_edges

#: Every model needs a time table with a key.
DATE_TABLE = "MODEL_SHOULD_HAVE_A_DATE_TABLE"
#: Every table is at an end of a relationship, but for tables of calculation groups.
RELATED = "ENSURE_TABLES_HAVE_RELATIONSHIPS"
#: No table leads on to another table and is itself led to.
SNOWFLAKE = "SNOWFLAKE_SCHEMA_ARCHITECTURE"


def breaches(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per broken rule: ModelName, rule_id and the table's display name, NULL for a whole model.

    Tables of a model with one display name count as one table. Hidden tables and
    inactive relationships take part like others.
    """
    edges = relationship_edges(tables, columns)
    ends = edges.select("ModelName", "from_column_id", F.explode(F.array(
        F.struct(F.col("from_table").alias("table_name"), F.lit(True).alias("leads"), F.lit(False).alias("led")),
        F.struct(F.col("to_table").alias("table_name"), F.lit(False).alias("leads"), F.lit(True).alias("led"))
    )).alias("end")).select("ModelName", "from_column_id", "end.*")
    # A relationship of a table with itself is one relationship, not one and another.
    roles = ends.groupBy("ModelName", "table_name").agg(
        F.max("leads").alias("leads"), F.max("led").alias("led"), F.count_distinct("from_column_id").alias("edges"))

    dated = mark_date_table(tables, columns).where(F.col("key_column").isNotNull())
    undated = drop_matching(tables.select("ModelName").distinct(), dated, ["ModelName"])
    plain = tables.where(F.col("CalculationGroupID") == 0).select(
        "ModelName", table_display_name("Name").alias("table_name")).distinct()
    lonely = drop_matching(plain, roles, ["ModelName", "table_name"])
    chained = roles.where("leads and led and edges > 1")
    named = lambda rule, found, table: found.select("ModelName", F.lit(rule).alias("rule_id"), table.alias("table_name"))
    return (named(DATE_TABLE, undated, F.lit(None).cast("string"))
            .unionByName(named(RELATED, lonely, F.col("table_name")))
            .unionByName(named(SNOWFLAKE, chained, F.col("table_name"))))
