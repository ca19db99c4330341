"""Shared steps of the jobs: the star is built once for its sources and then read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.sales import sales_model
from starloom.plans.semantic import StarModel
from starloom.plans.star import (StarTables, build_dim_customer, build_dim_date, build_dim_product,
                                 build_fct_orders, described)
from starloom.session import shuffle_partitions
from starloom.sources.builds import latest_build, list_build, new_build_path, source_fingerprint
from starloom.sources.raw import REQUIRED_COLUMNS, RawSources, read_raw_sources
from starloom.sources.storage import qualified, table_location

STAR_TABLE_NAMES = ("dim_customer", "dim_product", "dim_date", "fct_orders")


def read_build(spark: SparkSession, path: str) -> StarTables:
    """The four star tables of one build."""
    return StarTables(*(spark.read.parquet(f"{path}/{name}") for name in STAR_TABLE_NAMES))


def _by_date(fact: DataFrame) -> DataFrame:
    """The fact in date order, so that a scan for some dates skips the rest of the files."""
    order = ["DateKey", "ProductKey", "CustomerKey"]
    return fact.repartitionByRange(shuffle_partitions(fact.sparkSession), *order).sortWithinPartitions(*order)


def write_dimensions(raw: RawSources, path: str) -> None:
    """Build the three dimensions from the raw tables and write them below ``path``."""
    dims = {
        "dim_customer": build_dim_customer(raw.customers, raw.customer_categories, raw.buying_groups),
        "dim_product": build_dim_product(raw.stock_items, raw.colors, raw.suppliers, raw.supplier_categories),
        "dim_date": build_dim_date(raw.orders),
    }
    for name, dim in dims.items():
        described(dim).write.parquet(f"{path}/{name}")


def write_star(spark: SparkSession, raw: RawSources, path: str) -> StarTables:
    """Build the four star tables from the raw ones, write them below ``path`` and return them as stored.

    The fact is built from the dimensions as stored, so their keys agree.
    """
    write_dimensions(raw, path)
    stored = [spark.read.parquet(f"{path}/{name}") for name in ("dim_customer", "dim_product")]
    fact = _by_date(build_fct_orders(raw.order_lines, raw.orders, *stored))
    described(fact).write.parquet(f"{path}/fct_orders")
    return read_build(spark, path)


def store_star(spark: SparkSession, source_dir: str, root: str | None = None) -> str:
    """Build the star, store it as one unit and return its folder.

    A build that stops midway is never listed and leaves the earlier ones in use.
    """
    fingerprint = source_fingerprint(spark, source_dir, REQUIRED_COLUMNS)
    path = new_build_path(spark, root)
    write_star(spark, read_raw_sources(spark, source_dir), path)
    list_build(spark, path, fingerprint, root)
    return path


def current_build(spark: SparkSession, source_dir: str, root: str | None = None) -> str:
    """Folder of the star of ``source_dir``: the stored build while the source files are unchanged, else a new one."""
    found = latest_build(spark, source_fingerprint(spark, source_dir, REQUIRED_COLUMNS), root)
    return found or store_star(spark, source_dir, root)


def star_tables(spark: SparkSession, source_dir: str) -> StarTables:
    """The four tables of the current build of ``source_dir``."""
    return read_build(spark, current_build(spark, source_dir))


def dimension_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The stored dimensions of ``source_dir``, for jobs that make the fact themselves.

    They come from the current build of the star. If there is none, the dimensions
    are built and listed alone, without a fact.
    """
    names = [name for name in STAR_TABLE_NAMES if name != "fct_orders"]
    sources = [t for t in REQUIRED_COLUMNS if t != "sales_order_lines"]
    alone = source_fingerprint(spark, source_dir, sources)
    path = latest_build(spark, source_fingerprint(spark, source_dir, REQUIRED_COLUMNS)) or latest_build(spark, alone)
    if path is None:
        path = new_build_path(spark)
        write_dimensions(read_raw_sources(spark, source_dir), path)
        list_build(spark, path, alone)
    return {name: spark.read.parquet(f"{path}/{name}") for name in names}


def sales_star_model(spark: SparkSession, source_dir: str) -> StarModel:
    """The sales semantic model over the star of ``source_dir``."""
    return sales_model(star_tables(spark, source_dir))


def stored_star_tables(spark: SparkSession, database: str | None = None) -> StarTables:
    """The star as last published: all four tables from the build that ``fct_orders`` points at.

    One catalog entry decides, so a reader between two publishing steps still
    gets tables that belong together.
    """
    return read_build(spark, table_location(spark, qualified("fct_orders", database)).rsplit("/", 1)[0])


def stored_sales_model(spark: SparkSession, database: str | None = None) -> StarModel:
    """The sales semantic model over the published star."""
    return sales_model(stored_star_tables(spark, database))
