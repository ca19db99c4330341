"""References to columns and measures in measure expressions, read from the text.

A reference is a name in square brackets. With a table name directly before it,
in single quotes or as one plain word, it means that table's column, otherwise a
measure. Nothing else of an expression is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join

_BRACKETED = r"\[[^\[\]]+\]"
#: What stands between the previous reference and a table name may hold quotes, so the name is read from its end.
_TABLE = r"(?:'([^']+)'|([\p{L}\p{N}_]+))\z"


def references_in(expression: str) -> Column:
    """An array of the distinct references of a text column: table_name (NULL for a measure), referenced_name."""
    # Every piece but the first begins with a reference.
    pieces = F.split(expression, f"(?={_BRACKETED})")
    begins = lambda piece: F.regexp_extract(piece, rf"\A\[([^\[\]]+)\]", 1)

    def reference(piece: Column, place: Column) -> Column:
        before = F.array_join(F.slice(pieces, F.lit(1), place), "")
        table = F.concat(F.regexp_extract(before, _TABLE, 1), F.regexp_extract(before, _TABLE, 2))
        return F.struct(F.nullif(table, F.lit("")).alias("table_name"), begins(piece).alias("referenced_name"))

    found = F.filter(F.transform(pieces, reference), lambda r: r["referenced_name"] != "")
    return F.array_distinct(found)


def resolve_references(measures: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Every reference of the measures and whether their own model has its target.

    Names match exactly; hidden objects count. Measures without references give no row.
    """
    refers = measures.select("ModelName", "ID", F.col("Name").alias("measure_name"),
                             F.explode(references_in("Expression")).alias("_r")).select(
        "ModelName", "ID", "measure_name", "_r.*").distinct()
    owned = columns.select("ModelName", "TableID", F.col("ExplicitName").alias("referenced_name"))
    owners = tables.select("ModelName", F.col("ID").alias("TableID"), F.col("Name").alias("_table"))
    known = (lookup_join(owned, owners, ["ModelName", "TableID"], "inner")
             .select("ModelName", "_table", "referenced_name")
             .unionByName(measures.select("ModelName", F.lit(None).cast("string").alias("_table"),
                                          F.col("Name").alias("referenced_name"))).distinct())
    # A table's name may be anything but missing, so NULL tells measures apart.
    same = [refers[c] == known[c] for c in ("ModelName", "referenced_name")]
    return refers.join(known, [*same, refers["table_name"].eqNullSafe(known["_table"])], "left").select(
        refers["ModelName"], "ID", "measure_name", "table_name", refers["referenced_name"],
        known["ModelName"].isNotNull().alias("is_found"))
