"""The sales star as a semantic model: three dimensions, three relationships, two measures."""

from __future__ import annotations

from starloom.functions.formats import CURRENCY_FORMAT, WHOLE_NUMBER_FORMAT
from starloom.plans.semantic import Measure, Relationship, StarModel
from starloom.plans.star import StarTables

# Measure names and formats of the sales model.
QUANTITY = Measure("# Quantity", "Quantity", "Quantity", "bigint",
                   WHOLE_NUMBER_FORMAT, "Total Quantity")
SALES_AMOUNT = Measure("£ Sales Amount", "SalesAmount", "SalesAmount", "decimal(29,4)",
                       CURRENCY_FORMAT, "Total Sales Amount")
FACT_ROWS = Measure("Fact Rows", None, "fact_rows", "bigint", WHOLE_NUMBER_FORMAT,
                    "Number of fact rows")

SALES_MEASURES = (QUANTITY, SALES_AMOUNT)

# Dimension display names and the fact column that reaches each one.
SALES_RELATIONSHIPS = [
    Relationship("CustomerKey", "Customer", "CustomerKey"),
    Relationship("ProductKey", "Product", "ProductKey"),
    Relationship("DateKey", "Date", "DateKey"),
]


def sales_model(star: StarTables) -> StarModel:
    """Orders fact with Customer, Product and Date dimensions."""
    return StarModel(
        fact=star.fct_orders,
        dimensions={"Customer": star.dim_customer, "Product": star.dim_product,
                    "Date": star.dim_date},
        relationships=list(SALES_RELATIONSHIPS),
        measures={m.name: m for m in (QUANTITY, SALES_AMOUNT, FACT_ROWS)},
    )
