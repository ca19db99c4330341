"""The sales star: customer, product and date dimensions and the order-line fact.

Dimensions flatten their lookup chains with left joins, so a NULL or unknown
id keeps the row with NULL attributes and a lookup id listed n times yields n
rows. Surrogate keys are gap-free and follow the natural key. The fact keeps
one row per order line (copies included) and per matching dimension row.

Plan shape of the fact, chosen for very large inputs: orders are joined to the
customer keys and given their date key first (orders are about a third of the
size of the lines), and only then are lines joined to orders on ``OrderID``
and to the product keys on ``StockItemID``. The date key is computed from the
order date, so the fact never joins the calendar.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import (calendar_week, iso_week, month_name, quarter_label,
                                      smart_date_key, weekday_name, weekday_number, year_end,
                                      year_start)
from starloom.operators.joins import lookup_join
from starloom.operators.keys import surrogate_key

DIM_CUSTOMER_COLUMNS = ["CustomerKey", "CustomerID", "CustomerName", "WebsiteURL",
                        "CustomerCategoryName", "BuyingGroupName"]
DIM_PRODUCT_COLUMNS = ["ProductKey", "StockItemID", "ProductName", "ProductBrand",
                       "ProductColour", "SupplierName", "SupplierReference", "SupplierCategoryName"]
DIM_DATE_COLUMNS = ["DateKey", "Date", "Year", "Quarter", "Month", "Day", "MonthNumber",
                    "DayOfWeek", "DayOfWeekName", "DayOfYear", "Week", "ISOWeek"]
FCT_ORDERS_COLUMNS = ["CustomerKey", "ProductKey", "DateKey", "Quantity", "SalesAmount"]

# What each column of the star holds, for catalogs and published views.
COLUMN_DESCRIPTIONS = {
    "CustomerKey": "Number of the customer in this build of the star",
    "CustomerID": "Id of the customer in the sales system",
    "CustomerName": "Name of the customer",
    "WebsiteURL": "Web site of the customer",
    "CustomerCategoryName": "Kind of business the customer runs",
    "BuyingGroupName": "Group that the customer buys with, if any",
    "ProductKey": "Number of the product in this build of the star",
    "StockItemID": "Id of the stock item in the warehouse system",
    "ProductName": "Name of the product",
    "ProductBrand": "Brand of the product, if it has one",
    "ProductColour": "Colour of the product, if it has one",
    "SupplierName": "Company that supplies the product",
    "SupplierReference": "Our reference at the supplier",
    "SupplierCategoryName": "Kind of goods the supplier deals in",
    "DateKey": "Date as a number: year, month and day in eight digits",
    "Date": "Calendar date",
    "Year": "Calendar year",
    "Quarter": "Quarter of the year, Qtr 1 to Qtr 4",
    "Month": "Name of the month",
    "Day": "Day of the month",
    "MonthNumber": "Month of the year, 1 to 12",
    "DayOfWeek": "Day of the week, 1 for Sunday",
    "DayOfWeekName": "Name of the weekday",
    "DayOfYear": "Day of the year, from 1",
    "Week": "Week of the calendar year; weeks start on Sunday",
    "ISOWeek": "ISO week number; weeks start on Monday",
    "OrderLineID": "Id of the order line in the sales system",
    "Quantity": "Units sold on the order line",
    "SalesAmount": "Unit price times quantity",
}

TABLE_DESCRIPTIONS = {
    "dim_customer": "One row for each customer record, with its category and buying group",
    "dim_product": "One row for each stock item, with its colour and supplier",
    "dim_date": "One row for each day of the years in which orders were placed",
    "fct_orders": "One row for each order line sold, with the keys of its customer, product and date",
}

SALES_AMOUNT_TYPE = "decimal(19,4)"

# Order dates and the fact keys that lead from them to the calendar.
ROLE_DATES = {"OrderDate": "DateKey", "ExpectedDeliveryDate": "ShipDateKey"}

# Id of an order line, which the fact keeps if the lines bring it.
LINE_ID = ["OrderLineID"]

# Day limit of the calendar as originally written: a tally of four digits.
LITERAL_CALENDAR_DAYS = 10_000


@dataclass(frozen=True)
class StarTables:
    """The four tables of the star."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fct_orders: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.dim_customer, "dim_product": self.dim_product,
                "dim_date": self.dim_date, "fct_orders": self.fct_orders}


def described(df: DataFrame) -> DataFrame:
    """``df`` with the description of each star column as its comment."""
    return df.select(*[F.col(c).alias(c, metadata={"comment": COLUMN_DESCRIPTIONS[c]})
                       if c in COLUMN_DESCRIPTIONS else F.col(c) for c in df.columns])


def build_dim_customer(customers: DataFrame, categories: DataFrame,
                       buying_groups: DataFrame) -> DataFrame:
    """One row per customer row and matching lookup rows, keyed in CustomerID order."""
    flat = lookup_join(customers, categories.select("CustomerCategoryID", "CustomerCategoryName"),
                       ["CustomerCategoryID"])
    flat = lookup_join(flat, buying_groups.select("BuyingGroupID", "BuyingGroupName"),
                       ["BuyingGroupID"])
    flat = flat.select("CustomerID", "CustomerName", "WebsiteURL",
                       "CustomerCategoryName", "BuyingGroupName")
    return surrogate_key(flat, ["CustomerID"], "CustomerKey")


def build_dim_product(stock_items: DataFrame, colors: DataFrame, suppliers: DataFrame,
                      supplier_categories: DataFrame) -> DataFrame:
    """One row per stock item row and matching lookup rows, keyed in StockItemID order.

    The supplier category hangs off the supplier, so an unknown supplier
    leaves all three supplier attributes NULL.
    """
    supplier_attrs = lookup_join(
        suppliers.select("SupplierID", "SupplierName", "SupplierReference", "SupplierCategoryID"),
        supplier_categories.select("SupplierCategoryID", "SupplierCategoryName"),
        ["SupplierCategoryID"]).drop("SupplierCategoryID")
    flat = lookup_join(stock_items, colors.select("ColorID", "ColorName"), ["ColorID"])
    flat = lookup_join(flat, supplier_attrs, ["SupplierID"])
    flat = flat.select("StockItemID",
                       F.col("StockItemName").alias("ProductName"),
                       F.col("Brand").alias("ProductBrand"),
                       F.col("ColorName").alias("ProductColour"),
                       "SupplierName", "SupplierReference", "SupplierCategoryName")
    return surrogate_key(flat, ["StockItemID"], "ProductKey")


def calendar_days(orders: DataFrame, max_days: int | None = None) -> DataFrame:
    """Every date from 1 January of the first order year to 31 December of the last.

    NULL order dates are ignored; with no order date at all the result is
    empty. ``max_days`` keeps only that many days from the start. The span is
    bounded by the calendar, not the data, so one task generates it.
    """
    bounds = orders.agg(F.min("OrderDate").alias("lo"), F.max("OrderDate").alias("hi"))
    start = year_start(F.col("lo").cast("date"))
    end = year_end(F.col("hi").cast("date"))
    if max_days is not None:
        end = F.least(end, F.date_add(start, max_days - 1))
    return bounds.select(F.explode(F.sequence(start, end)).alias("Date"))


def date_attributes(days: DataFrame) -> DataFrame:
    """The calendar's columns for a column of dates named ``Date``."""
    d = F.col("Date")
    return days.select(
        smart_date_key(d).alias("DateKey"),
        d,
        F.year(d).cast("bigint").alias("Year"),
        quarter_label(d).alias("Quarter"),
        month_name(d).alias("Month"),
        F.dayofmonth(d).cast("bigint").alias("Day"),
        F.month(d).cast("bigint").alias("MonthNumber"),
        weekday_number(d).alias("DayOfWeek"),
        weekday_name(d).alias("DayOfWeekName"),
        F.dayofyear(d).cast("bigint").alias("DayOfYear"),
        calendar_week(d).alias("Week"),
        iso_week(d).alias("ISOWeek"),
    )


def build_dim_date(orders: DataFrame, max_days: int | None = None) -> DataFrame:
    """The calendar over whole order years, one row per day, with no length cap by default."""
    return date_attributes(calendar_days(orders, max_days))


def order_keys(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """(OrderID, CustomerKey, DateKey) per order and matching customer row.

    Orders that come with ``ExpectedDeliveryDate`` also get a ``ShipDateKey``.
    """
    keyed = lookup_join(orders, dim_customer.select("CustomerID", "CustomerKey"), ["CustomerID"])
    return keyed.select("OrderID", "CustomerKey", *[
        smart_date_key(F.col(date).cast("date")).alias(key) for date, key in ROLE_DATES.items() if date in orders.columns])


def sales_amount() -> Column:
    """Unit price times quantity of an order line, exact; NULL if either is NULL."""
    return (F.col("UnitPrice") * F.col("Quantity")).cast(SALES_AMOUNT_TYPE).alias("SalesAmount")


def fact_columns(df: DataFrame) -> DataFrame:
    """Project joined lines onto the fact's columns, behind the line's id if it came along."""
    return df.select(
        *[F.col(c) for c in LINE_ID if c in df.columns],
        F.col("CustomerKey").cast("bigint").alias("CustomerKey"),
        F.col("ProductKey").cast("bigint").alias("ProductKey"),
        *[F.col(key).cast("bigint").alias(key) for key in ROLE_DATES.values() if key in df.columns],
        F.col("Quantity").cast("bigint").alias("Quantity"),
        sales_amount(),
    )


def build_fct_orders(order_lines: DataFrame, orders: DataFrame, dim_customer: DataFrame,
                     dim_product: DataFrame) -> DataFrame:
    """One row per order line and matching order, customer and product row.

    Lines of unknown orders keep NULL customer and date keys; lines of unknown
    or NULL items keep a NULL product key; orders without lines do not appear.
    SalesAmount is UnitPrice x Quantity, exact, NULL if either is NULL. Lines that
    come with ``OrderLineID`` keep it.
    """
    lines = order_lines.select(*[c for c in LINE_ID if c in order_lines.columns],
                               "OrderID", "StockItemID", "Quantity", "UnitPrice")
    joined = lookup_join(lines, order_keys(orders, dim_customer), ["OrderID"])
    joined = lookup_join(joined, dim_product.select("StockItemID", "ProductKey"), ["StockItemID"])
    return fact_columns(joined)


def literal_product_join_size(order_lines: DataFrame, orders: DataFrame,
                              dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rows the fact would have if its product join compared the line's item with itself.

    With that condition each line with an item meets every product row and a
    line without an item keeps one row, so the fact grows by a factor of the
    product count. The size is computed from counts and the product is never
    formed: per line, its order-and-customer multiplicity times the number of
    product rows (or 1 without an item). One row:
    (fact_rows, literal_rows, product_rows).
    """
    one = F.lit(1).cast("bigint")
    customer_rows = dim_customer.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("_customer_rows"))
    order_weight = (lookup_join(orders.select("OrderID", "CustomerID"), customer_rows, ["CustomerID"])
                    .groupBy("OrderID")
                    .agg(F.sum(F.coalesce(F.col("_customer_rows"), one)).alias("_order_weight")))
    item_rows = dim_product.groupBy("StockItemID").agg(F.count(F.lit(1)).alias("_item_rows"))
    lines = lookup_join(order_lines.select("OrderID", "StockItemID"), order_weight, ["OrderID"])
    lines = lookup_join(lines, item_rows, ["StockItemID"])
    weight = F.coalesce(F.col("_order_weight"), one)
    has_item = F.col("StockItemID").isNotNull()
    line_side = lines.select(
        F.lit(0).cast("bigint").alias("_products"),
        (weight * F.coalesce(F.col("_item_rows"), one)).alias("_fact"),
        F.when(has_item, weight).otherwise(0).alias("_with_item"),
        F.when(has_item, 0).otherwise(weight).alias("_without_item"))
    product_side = dim_product.select(one.alias("_products"), F.lit(0).cast("bigint").alias("_fact"),
                                      F.lit(0).cast("bigint").alias("_with_item"),
                                      F.lit(0).cast("bigint").alias("_without_item"))
    totals = line_side.unionByName(product_side).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,0)").alias(c)
          for c in ("_products", "_fact", "_with_item", "_without_item")])
    return totals.select(
        F.col("_fact").cast("bigint").alias("fact_rows"),
        (F.col("_products") * F.col("_with_item") + F.col("_without_item"))
        .cast("decimal(38,0)").alias("literal_rows"),
        F.col("_products").cast("bigint").alias("product_rows"))
