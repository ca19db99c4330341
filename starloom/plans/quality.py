"""Data checks of the star and of its raw sources.

The declared checks guard the dimension keys. The source checks find what
would make the star wrong or lossy: repeated natural keys (which multiply
dimension and fact rows), ids that point at no lookup row, order lines without
an order, orders without lines, and fact rows that reach no dimension member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.checks import NOT_NULL, UNIQUE, Check
from starloom.operators.grouping import aggregate_by_each
from starloom.operators.joins import drop_matching, lookup_join

# The nine checks declared on the dimensions.
DECLARED_CHECKS = [
    Check("dim_product", "ProductKey", NOT_NULL),
    Check("dim_product", "ProductKey", UNIQUE),
    Check("dim_product", "StockItemID", NOT_NULL),
    Check("dim_customer", "CustomerKey", NOT_NULL),
    Check("dim_customer", "CustomerKey", UNIQUE),
    Check("dim_customer", "CustomerID", NOT_NULL),
    Check("dim_customer", "CustomerID", UNIQUE),
    Check("dim_date", "DateKey", NOT_NULL),
    Check("dim_date", "DateKey", UNIQUE),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-NULL key values occurring more than once, with row and distinct-row counts.

    The repeated keys are found from the key column alone; only the rows of
    those keys are then compared whole.
    """
    repeated = (df.where(F.col(key).isNotNull())
                .groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(key))
    rows = lookup_join(df, repeated, [key], "left_semi")
    whole = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return whole.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
             "occurrences", "distinct_rows")


def raw_duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """:func:`duplicate_keys` of every table, each on its natural key."""
    return _union_all([duplicate_keys(tables[t], t, k) for t, k in keys.items()])


def orphan_lines(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose OrderID matches no order, one row per line row."""
    return drop_matching(order_lines, orders, ["OrderID"]).select(
        "OrderLineID", "OrderID", "StockItemID", "Quantity")


def orders_without_lines(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders whose OrderID occurs in no order line."""
    return drop_matching(orders, order_lines, ["OrderID"]).select(
        "OrderID", "CustomerID", F.col("OrderDate").cast("date").alias("OrderDate"))


def key_coverage(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per key column of ``dimensions``, the fact rows whose key is NULL or matches no dimension row, and their quantity.

    One pass over the fact aggregates it by all keys, so the dimension join sees
    one row per key value.
    """
    per_key = aggregate_by_each(fact, list(dimensions), [F.count(F.lit(1)).alias("_rows"), F.sum("Quantity").alias("_quantity")])
    members = _union_all([dim.select(F.lit(key).alias("key_column"), F.col(key).alias("key_value")).distinct()
                          for key, dim in dimensions.items()]).withColumn("_known", F.lit(True))
    marked = lookup_join(per_key, members, ["key_column", "key_value"])
    blank = F.col("_known").isNull()
    found = marked.groupBy("key_column").agg(
        F.sum("_rows").alias("fact_rows"), F.sum(F.when(blank, F.col("_rows"))).alias("blank_rows"),
        F.sum(F.when(blank, F.col("_quantity"))).cast("bigint").alias("blank_quantity"))
    # An empty fact has its keys all the same.
    keys = fact.sparkSession.createDataFrame([(k,) for k in dimensions], "key_column string")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return lookup_join(keys, found, ["key_column"]).select(
        "key_column", count("fact_rows"), count("blank_rows"), "blank_quantity")


def missing_lookups(base: DataFrame, id_column: str, lookup: DataFrame, lookup_name: str,
                    entity: str) -> DataFrame:
    """Distinct (entity, lookup, missing id) where the id is set but matches no lookup row."""
    present = base.where(F.col(id_column).isNotNull()).select(entity, id_column)
    missing = drop_matching(present, lookup, [id_column])
    return missing.select(entity, F.lit(lookup_name).alias("lookup"),
                          F.col(id_column).cast("bigint").alias("missing_id"))


def product_lookup_misses(stock_items: DataFrame, colors: DataFrame, suppliers: DataFrame,
                          supplier_categories: DataFrame) -> DataFrame:
    """Stock items whose colour, supplier or (matched) supplier's category is unknown."""
    item_categories = lookup_join(
        stock_items.select("StockItemID", "SupplierID"),
        suppliers.select("SupplierID", "SupplierCategoryID"), ["SupplierID"], "inner")
    return _union_all([
        missing_lookups(stock_items, "ColorID", colors, "colour", "StockItemID"),
        missing_lookups(stock_items, "SupplierID", suppliers, "supplier", "StockItemID"),
        missing_lookups(item_categories, "SupplierCategoryID", supplier_categories,
                        "supplier_category", "StockItemID"),
    ]).distinct()


def customer_lookup_misses(customers: DataFrame, categories: DataFrame,
                           buying_groups: DataFrame) -> DataFrame:
    """Customers whose category or buying group id is set but unknown."""
    return _union_all([
        missing_lookups(customers, "CustomerCategoryID", categories, "category", "CustomerID"),
        missing_lookups(customers, "BuyingGroupID", buying_groups, "buying_group", "CustomerID"),
    ]).distinct()


def time_key_check(calendar: DataFrame, table_name: str = "Date",
                   key_column: str = "Date") -> DataFrame:
    """Whether ``key_column`` can key a time table: no NULLs, no repeats, no missing days."""
    per_day = calendar.groupBy(key_column).agg(F.count(F.lit(1)).alias("_n"))
    day = F.col(key_column)
    stats = per_day.agg(
        F.coalesce(F.sum(F.when(day.isNull(), F.col("_n"))), F.lit(0)).alias("null_rows"),
        F.count_if(day.isNotNull() & (F.col("_n") > 1)).alias("repeated_values"),
        F.count_if(day.isNotNull()).alias("_days"),
        F.min(day).alias("_first"), F.max(day).alias("_last"))
    gap = F.coalesce(F.datediff("_last", "_first") + 1 - F.col("_days"), F.lit(0))
    return stats.select(
        F.lit(table_name).alias("table_name"), F.lit(key_column).alias("key_column"),
        F.col("null_rows").cast("bigint").alias("null_rows"),
        F.col("repeated_values").cast("bigint").alias("repeated_values"),
        gap.cast("bigint").alias("gap_days"),
        ((F.col("null_rows") == 0) & (F.col("repeated_values") == 0) & (gap == 0)).alias("valid"))
