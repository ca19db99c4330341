"""The order-line fact with the customer as it was when the order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import smart_date_key
from starloom.operators.history import join_as_of, validity_spans
from starloom.operators.joins import lookup_join
from starloom.operators.versions import latest
from starloom.plans.star import sales_amount
from starloom.sources.raw import read_table
from starloom.sources.storage import replace_table

CUSTOMER_HISTORY_TABLE = "customer_history"


def customer_history(spark: SparkSession, source_dir: str, root: str | None = None,
                     database: str | None = None) -> DataFrame:
    """Build and store the history: each version of every customer with the days on which it is in force."""
    customers = read_table(spark, source_dir, "sales_customers").select(
        "CustomerID", F.col("ValidFrom").cast("timestamp_ntz").alias("ValidFrom"), "CustomerName", "BuyingGroupID")
    # Copies of a version count once.
    versions = latest(customers, ["CustomerID", "ValidFrom"], "CustomerName")
    return replace_table(validity_spans(versions, "CustomerID", "ValidFrom"), CUSTOMER_HISTORY_TABLE, root, database,
                         "One row for each version of a customer, with the span of days on which it is in force")


def build_fct_orders_customer_history(spark: SparkSession, source_dir: str, root: str | None = None,
                                      database: str | None = None) -> DataFrame:
    """Every order line with the version of its customer that was in force on the order date.

    A current-state dimension moves past sales to a customer's new group; this
    fact leaves them where they were made. Orders meet the history before the
    lines do, since there are fewer of them.
    """
    history = customer_history(spark, source_dir, root, database)
    orders = read_table(spark, source_dir, "sales_orders").select(
        "OrderID", "CustomerID", F.col("OrderDate").cast("date").alias("OrderDate"))
    placed = join_as_of(orders, history, "CustomerID", "OrderDate")
    lines = read_table(spark, source_dir, "sales_order_lines").select(
        "OrderLineID", "OrderID", "Quantity", "UnitPrice")
    return lookup_join(lines, placed, ["OrderID"]).select(
        "OrderLineID", "CustomerID", F.col("ValidFrom").alias("CustomerValidFrom"), "CustomerName", "BuyingGroupID",
        smart_date_key("OrderDate").alias("DateKey"), F.col("Quantity").cast("bigint").alias("Quantity"), sales_amount())
