"""A star model that can be queried, put together from what the naming conventions derive.

Nothing about the tables is written by hand: relationships, measures and the
visible columns all come from the derived definitions, and the model's tables
and columns carry the derived display names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans import conventions
from starloom.plans.semantic import Attribute, Measure, Relationship, StarModel
from starloom.sources.catalog import Catalog

#: Any sum of a measure, exact.
VALUE_TYPE = "decimal(38,4)"


@dataclass(frozen=True)
class DerivedStar:
    """A model of one fact, and the dimension columns that its readers see."""

    model: StarModel
    visible: list[Attribute]


def derived_star(tables: dict[str, DataFrame], catalog: Catalog, fact: str) -> DerivedStar:
    """The model that the conventions derive for the fact table of that source name.

    ``catalog`` describes ``tables``, which are named by source. Only definitions
    reach the driver, one row per column, relationship and measure.
    """
    edges = conventions.relationship_edges(catalog.tables, catalog.columns)
    measures = conventions.measure_definitions(catalog.tables, catalog.columns, edges)
    flags = conventions.column_flags(catalog.tables, catalog.columns, edges, measures)
    names = {r.source_name: r.display_name for r in conventions.classify_tables(catalog.tables).collect()}
    columns = flags.orderBy("table_id", "column_ordinal").select("table_name", "column_name", "is_hidden").collect()
    own = names[fact]

    def shown(source: str) -> DataFrame:
        """A table under its columns' display names, which stand in the order of the source columns."""
        return tables[source].toDF(*[c.column_name for c in columns if c.table_name == names[source]])

    related = edges.where(F.col("from_table") == own).select("from_column", "to_table", "to_column", "is_active").collect()
    summed = measures.where(F.col("table_name") == own).select(
        "measure_name", "column_name", "format_string", "description").collect()
    reached = {r.to_table for r in related}
    model = StarModel(
        fact=shown(fact),
        dimensions={names[s]: shown(s) for s in tables if names[s] in reached},
        relationships=[Relationship(r.from_column, r.to_table, r.to_column, r.is_active) for r in related],
        measures={m.measure_name: Measure(m.measure_name, m.column_name, m.measure_name, VALUE_TYPE,
                                          m.format_string, m.description) for m in summed})
    return DerivedStar(model, [Attribute(c.table_name, c.column_name) for c in columns
                               if c.table_name in reached and not c.is_hidden])
