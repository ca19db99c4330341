"""Measure reports over the sales star.

Every report reads the stored star of its sources, which the first one builds,
and evaluates the two sales measures (``# Quantity`` and ``£ Sales Amount``) with :func:`star_query`:
grouped by dimension attributes, blank members included, all-blank groups
left out. Filters on a dimension restrict the fact rows they reach.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.formats import format_measure
from starloom.jobs.common import sales_star_model, star_tables
from starloom.operators.joins import lookup_join
from starloom.plans.sales import FACT_ROWS, QUANTITY, SALES_AMOUNT, SALES_MEASURES, sales_model
from starloom.plans.semantic import DimensionFilter, Relationship, star_query
from starloom.plans.star import build_fct_orders
from starloom.plans.time_intelligence import by_month, with_time_intelligence
from starloom.sources.raw import read_raw_sources, read_table

DEFAULT_CATEGORY = "Corner Store"
DEFAULT_YEAR = 2024
DEFAULT_BRAND = "Northwave"


def _by(spark: SparkSession, source_dir: str, *attributes: str) -> DataFrame:
    return star_query(sales_star_model(spark, source_dir), SALES_MEASURES, by=attributes)


def sales_by_year_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and sales amount by calendar year, month and customer category."""
    return _by(spark, source_dir, "Year", "MonthNumber", "Month", "CustomerCategoryName")


def measures_grand_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact row count and both measures over the whole fact, blank members included."""
    return star_query(sales_star_model(spark, source_dir), [FACT_ROWS, *SALES_MEASURES])


def formatted_measure_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The grand totals in the measures' display formats (``#,##0`` and ``$ #,##0``)."""
    totals = star_query(sales_star_model(spark, source_dir), SALES_MEASURES)
    return totals.select(
        format_measure(QUANTITY.output, QUANTITY.format_string).alias("quantity_display"),
        format_measure(SALES_AMOUNT.output, SALES_AMOUNT.format_string).alias("sales_amount_display"))


def quantity_by_product_colour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by product colour; colourless and unmatched lines form the blank group."""
    return _by(spark, source_dir, "ProductColour")


def sales_by_supplier_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by supplier category and supplier, through the flattened product dimension."""
    return _by(spark, source_dir, "SupplierCategoryName", "SupplierName")


def sales_by_buying_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by customer buying group."""
    return _by(spark, source_dir, "BuyingGroupName")


def _positioned(df: DataFrame, order_column: str) -> DataFrame:
    """Number the non-blank groups 1.. in ``order_column`` order; the blank group gets NULL.

    Runs on an aggregate bounded by the calendar (at most a dozen rows).
    """
    blank = F.col(order_column).isNull()
    w = Window.partitionBy(blank).orderBy(F.col(order_column))
    return df.withColumn("position", F.when(~blank, F.row_number().over(w)).cast("int"))


def sales_by_month_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by month name, positioned by month number (the month's sort column)."""
    out = _positioned(_by(spark, source_dir, "Month", "MonthNumber"), "MonthNumber")
    return out.select("position", "Month", "MonthNumber", "Quantity", "SalesAmount") \
              .orderBy(F.col("position").asc_nulls_last())


def sales_by_weekday_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by weekday name, positioned alphabetically (weekdays have no sort column)."""
    out = _positioned(_by(spark, source_dir, "DayOfWeekName"), "DayOfWeekName")
    return out.select("position", "DayOfWeekName", "Quantity", "SalesAmount") \
              .orderBy(F.col("position").asc_nulls_last())


def sales_by_year_isoweek(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by calendar year and ISO week; days of ISO weeks that straddle a year
    boundary fall into their calendar year's group."""
    return _by(spark, source_dir, "Year", "ISOWeek")


def sales_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by calendar year and quarter label."""
    return _by(spark, source_dir, "Year", "Quarter")


def sales_by_calendar_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by calendar year and Sunday-start week (1..54)."""
    return _by(spark, source_dir, "Year", "Week")


def sales_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily measures, one row per day that has fact rows."""
    return _by(spark, source_dir, "Date")


def sales_by_customer_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and fact row counts by customer name and product name."""
    model = sales_star_model(spark, source_dir)
    return star_query(model, [FACT_ROWS, *SALES_MEASURES], by=["CustomerName", "ProductName"])


def sales_for_customer_category(spark: SparkSession, source_dir: str,
                                category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Yearly measures of the fact rows whose customer is in ``category`` (exact match)."""
    model = sales_star_model(spark, source_dir)
    return star_query(model, SALES_MEASURES, by=["Year"],
                      filters=[DimensionFilter("Customer", F.col("CustomerCategoryName") == category)])


def quantity_by_product_for_year(spark: SparkSession, source_dir: str,
                                 year: int = DEFAULT_YEAR) -> DataFrame:
    """Measures by product name and brand of the fact rows dated in calendar ``year``."""
    model = sales_star_model(spark, source_dir)
    return star_query(model, SALES_MEASURES, by=["ProductName", "ProductBrand"],
                      filters=[DimensionFilter("Date", F.col("Year") == year)])


def quantity_by_customer_for_brand(spark: SparkSession, source_dir: str,
                                   brand: str = DEFAULT_BRAND) -> DataFrame:
    """Measures by customer name of the fact rows whose product has brand ``brand``."""
    model = sales_star_model(spark, source_dir)
    return star_query(model, SALES_MEASURES, by=["CustomerName"],
                      filters=[DimensionFilter("Product", F.col("ProductBrand") == brand)])


def sales_to_blank_buying_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by customer category where the buying group is blank.

    That holds for customers without a buying group and for sales to unknown
    customers.
    """
    return star_query(sales_star_model(spark, source_dir), SALES_MEASURES, by=["CustomerCategoryName"],
                      filters=[DimensionFilter("Customer", F.col("BuyingGroupName").isNull(), include_blank=True)])


def sales_by_ship_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by ship date, over the second relationship from orders to the calendar.

    That relationship is inactive everywhere else. The expected delivery date
    serves as ship date; sales without an order or shipped outside the calendar
    form the blank group.
    """
    star = star_tables(spark, source_dir)
    raw = read_raw_sources(spark, source_dir)
    orders = read_table(spark, source_dir, "sales_orders").select(*raw.orders.columns, "ExpectedDeliveryDate")
    fact = build_fct_orders(raw.order_lines, orders, star.dim_customer, star.dim_product)
    model = sales_model(replace(star, fct_orders=fact))
    shipped = Relationship("ShipDateKey", "Date", "DateKey", active=False)
    model = replace(model, relationships=[*model.relationships, shipped])
    return star_query(model.using("ShipDateKey"), SALES_MEASURES, by=["Date"])


def sales_matrix_with_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and buying customers by year, quarter and month against customer category.

    Level 0 is the total of all dates, 1 a year, 2 a quarter and 3 a month, each
    per category and for all categories together.
    """
    star = star_tables(spark, source_dir)
    dates = ["Year", "Quarter", "MonthNumber"]
    # Customers buy many lines a month; one row for each leaves little to join and to sort.
    grain = star.fct_orders.groupBy("CustomerKey", "DateKey").agg(
        F.sum("Quantity").alias("q"), F.sum("SalesAmount").alias("s"))
    grain = lookup_join(grain, star.dim_customer.select("CustomerKey", "CustomerID", "CustomerCategoryName"),
                        ["CustomerKey"])
    grain = lookup_join(grain, star.dim_date.select("DateKey", *dates), ["DateKey"])
    grain = grain.groupBy("CustomerID", "CustomerCategoryName", *dates).agg(F.sum("q").alias("q"), F.sum("s").alias("s"))
    # A customer counts in one row of each group they buy in, so the counts add up like the sums.
    groups = {f"n{level}{len(category)}": [*category, *dates[:level]]
              for level in range(4) for category in ([], ["CustomerCategoryName"])}
    rows = Window.partitionBy("CustomerID")
    orders = {True: rows.orderBy("CustomerCategoryName", *dates), False: rows.orderBy(*dates, "CustomerCategoryName")}

    def first_of(keys: list[str]) -> Column:
        group = F.struct(F.lit(0), *keys)
        again = F.lag(group).over(orders["CustomerCategoryName" in keys]).eqNullSafe(group)
        return (F.col("CustomerID").isNotNull() & ~again).cast("bigint")

    months = grain.select("*", *[first_of(keys).alias(n) for n, keys in groups.items()]).groupBy(
        *dates, "CustomerCategoryName").agg(*[F.sum(c).alias(c) for c in ["q", "s", *groups]])
    totals = months.groupingSets([[F.col(c) for c in keys] for keys in groups.values()], *dates, "CustomerCategoryName").agg(
        (3 - F.grouping("Year") - F.grouping("Quarter") - F.grouping("MonthNumber")).cast("int").alias("Level"),
        (F.grouping("CustomerCategoryName") == 1).alias("IsCategoryTotal"),
        F.sum("q").cast("bigint").alias("Quantity"), F.sum("s").cast("decimal(29,4)").alias("SalesAmount"),
        F.count(F.lit(1)).alias("_months"), *[F.sum(n).alias(n) for n in groups])
    own = F.concat(F.lit("n"), F.col("Level"), F.when(F.col("IsCategoryTotal"), "0").otherwise("1"))
    buying = F.coalesce(*[F.when(own == n, F.col(n)) for n in groups])
    # An empty fact has no combination, not even the total.
    return totals.where("_months > 0").select("Level", *dates, "IsCategoryTotal", "CustomerCategoryName", "Quantity",
                                              "SalesAmount", buying.alias("BuyingCustomers"))


def sales_star_query(spark: SparkSession, source_dir: str,
                     measures: Sequence[str] = ("# Quantity", "£ Sales Amount"),
                     by: Sequence[str] = ("Year", "Quarter", "SupplierCategoryName"),
                     filters: Sequence[DimensionFilter] = ()) -> DataFrame:
    """Any measures of the sales model by any dimension attributes under any filters."""
    return star_query(sales_star_model(spark, source_dir), list(measures), by=list(by),
                      filters=list(filters))


def sales_time_intelligence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of every calendar month with the total since January, the same month a year earlier and the growth."""
    months = by_month(sales_star_model(spark, source_dir), SALES_AMOUNT)
    return with_time_intelligence(months, SALES_AMOUNT.output)
