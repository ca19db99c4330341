"""Build jobs: create the star tables from the raw sources and store them as one unit.

Check failures are reported in the ``quality_report`` table and never stop the
build.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import STAR_TABLE_NAMES, current_build, read_build, star_tables, store_star
from starloom.operators.checks import check_report
from starloom.plans.documentation import document_tables
from starloom.plans.quality import DECLARED_CHECKS
from starloom.plans.star import (LITERAL_CALENDAR_DAYS, TABLE_DESCRIPTIONS, StarTables, build_dim_date, described,
                                 literal_product_join_size)
from starloom.sources.raw import read_raw_sources, read_source
from starloom.sources.storage import publish_version, qualified, replace_table

QUALITY_REPORT_TABLE = "quality_report"


def publish_star(spark: SparkSession, path: str, root: str | None = None, database: str | None = None) -> StarTables:
    """Point the catalog's star tables at a stored build, the fact last, and return its tables.

    The fact's entry is the one that readers of the whole star follow. The
    tables carry a description each, and so do their columns.
    """
    for table in STAR_TABLE_NAMES:
        publish_version(spark, qualified(table, database), f"{path}/{table}", TABLE_DESCRIPTIONS[table])
    return read_build(spark, path)


def _published(spark: SparkSession, source_dir: str, root: str | None, database: str | None) -> StarTables:
    return publish_star(spark, current_build(spark, source_dir, root), root, database)


def build_dim_customer_table(spark: SparkSession, source_dir: str, root: str | None = None,
                             database: str | None = None) -> DataFrame:
    """Publish the star of these sources and return ``dim_customer``.

    Its keys are numbered anew with every build, so it is never stored without
    the fact that refers to them. A build is made only if the sources have
    changed since the last one.
    """
    return _published(spark, source_dir, root, database).dim_customer


def build_dim_product_table(spark: SparkSession, source_dir: str, root: str | None = None,
                            database: str | None = None) -> DataFrame:
    """Publish the star of these sources and return ``dim_product``; see :func:`build_dim_customer_table`."""
    return _published(spark, source_dir, root, database).dim_product


def build_dim_date_table(spark: SparkSession, source_dir: str, root: str | None = None,
                         database: str | None = None) -> DataFrame:
    """Build and store the calendar ``dim_date`` alone, since its keys never change."""
    calendar = build_dim_date(read_source(spark, source_dir, "sales_orders"))
    return replace_table(described(calendar), "dim_date", root, database, TABLE_DESCRIPTIONS["dim_date"])


def build_fct_orders_table(spark: SparkSession, source_dir: str, root: str | None = None,
                           database: str | None = None) -> DataFrame:
    """Publish the star of these sources and return the fact; see :func:`build_dim_customer_table`."""
    return _published(spark, source_dir, root, database).fct_orders


def build_star_schema(spark: SparkSession, source_dir: str, root: str | None = None,
                      database: str | None = None) -> DataFrame:
    """Build, store, check and publish the whole star; returns (table_name, row_count) per table."""
    path = store_star(spark, source_dir, root)
    report = check_report(read_build(spark, path).as_dict(), DECLARED_CHECKS)
    replace_table(report, QUALITY_REPORT_TABLE, root, database)
    star = publish_star(spark, path, root, database)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in star.as_dict().items()]
    return reduce(DataFrame.unionByName, counts)


def dim_date_literal_day_cap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar as originally written: at most 10,000 days from its first day."""
    raw = read_raw_sources(spark, source_dir)
    return build_dim_date(raw.orders, max_days=LITERAL_CALENDAR_DAYS)


def fct_orders_literal_join_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows the fact would have if its product join compared the line's item
    with itself: the inflation that makes the literal form unusable."""
    raw = read_raw_sources(spark, source_dir)
    star = star_tables(spark, source_dir)
    return literal_product_join_size(raw.order_lines, raw.orders, star.dim_customer,
                                     star.dim_product)


def document_star_schema(spark: SparkSession, source_dir: str, root: str | None = None,
                         database: str | None = None) -> DataFrame:
    """Publish the star with its descriptions and list every column: what it holds, its checks and its fill."""
    publish_star(spark, current_build(spark, source_dir, root), root, database)
    return document_tables(spark, {t: qualified(t, database) for t in STAR_TABLE_NAMES}, DECLARED_CHECKS)
