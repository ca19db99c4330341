"""Check jobs: the declared dimension checks and checks of the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.formats import format_date
from starloom.jobs.common import star_tables
from starloom.operators.checks import check_report, check_report_findings
from starloom.plans import quality
from starloom.plans.star import build_dim_date
from starloom.sources.raw import (NATURAL_KEYS, describe_required_columns, read_raw_sources,
                                  read_table)
from starloom.sources.storage import replace_table

QUALITY_REPORT_TABLE = "quality_report"


def run_quality_checks(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the nine declared checks on the star's dimensions and store the report.

    Returns (model, column_name, check_name, failures, passed) as stored.
    """
    report = check_report(star_tables(spark, source_dir).as_dict(), quality.DECLARED_CHECKS)
    return replace_table(report, QUALITY_REPORT_TABLE, root)


def quality_check_failing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each failing declared check found: repeated values with counts, NULL row counts."""
    return check_report_findings(star_tables(spark, source_dir).as_dict(), quality.DECLARED_CHECKS)


def raw_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys that repeat in the raw sources, with their row and distinct-row counts."""
    tables = {t: read_table(spark, source_dir, t) for t in NATURAL_KEYS}
    return quality.raw_duplicate_keys(tables, NATURAL_KEYS)


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order is unknown; they reach the fact with NULL customer and date keys."""
    lines = read_table(spark, source_dir, "sales_order_lines")
    orders = read_table(spark, source_dir, "sales_orders").select("OrderID")
    return quality.orphan_lines(lines, orders)


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that have no lines and so leave no trace in the fact."""
    orders = read_table(spark, source_dir, "sales_orders")
    lines = read_table(spark, source_dir, "sales_order_lines").select("OrderID")
    return quality.orders_without_lines(orders, lines)


def fact_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact key, the fact rows that reach no dimension member (the blank group)."""
    star = star_tables(spark, source_dir)
    return quality.key_coverage(star.fct_orders, {
        "CustomerKey": star.dim_customer, "ProductKey": star.dim_product, "DateKey": star.dim_date})


def product_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock items whose colour, supplier or supplier category id points at no lookup row."""
    raw = read_raw_sources(spark, source_dir)
    return quality.product_lookup_misses(raw.stock_items, raw.colors, raw.suppliers,
                                         raw.supplier_categories)


def customer_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose category or buying group id points at no lookup row."""
    raw = read_raw_sources(spark, source_dir)
    return quality.customer_lookup_misses(raw.customers, raw.customer_categories,
                                          raw.buying_groups)


def mark_date_table_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the calendar's Date column can key the model's time table."""
    raw = read_raw_sources(spark, source_dir)
    return quality.time_key_check(build_dim_date(raw.orders))


def validate_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each column the star build needs: its stored type and whether it is present."""
    return describe_required_columns(spark, source_dir)


def calendar_date_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dates in the model's ``yyyy-mm-dd`` display format."""
    raw = read_raw_sources(spark, source_dir)
    return build_dim_date(raw.orders).select("DateKey", format_date("Date").alias("date_display"))
