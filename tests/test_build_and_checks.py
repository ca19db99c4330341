"""Star build and check jobs agree with reference SQL; stored tables are replaced whole."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.jobs import build, quality
from starloom.jobs.common import STAR_TABLE_NAMES, star_tables, store_star, stored_star_tables
from starloom.sources.raw import REQUIRED_COLUMNS
from starloom.sources.storage import publish_version, table_location
from tests.reference import assert_same_rows

BUILD_JOBS = {
    "build_dim_customer": build.build_dim_customer_table,
    "build_dim_product": build.build_dim_product_table,
    "build_dim_date": build.build_dim_date_table,
    "build_fct_orders": build.build_fct_orders_table,
    "build_star_schema": build.build_star_schema,
    "dim_date_literal_day_cap": build.dim_date_literal_day_cap,
    "fct_orders_literal_join_size": build.fct_orders_literal_join_size,
}

CHECK_JOBS = [
    "run_quality_checks", "quality_check_failing_rows", "raw_duplicate_keys",
    "orphan_order_lines", "orders_without_lines", "fact_key_coverage",
    "product_lookup_misses", "customer_lookup_misses", "mark_date_table_check",
    "validate_raw_sources", "calendar_date_display",
]


@pytest.mark.parametrize("name", sorted(BUILD_JOBS))
def test_build_job_matches_reference(spark, sf001, name):
    assert_same_rows(BUILD_JOBS[name](spark, sf001), name, sf001)


@pytest.mark.parametrize("name", CHECK_JOBS)
def test_check_job_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(quality, name)(spark, sf001), name, sf001)


@pytest.mark.parametrize("name", CHECK_JOBS)
def test_check_job_matches_reference_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(quality, name)(spark, odd), name, odd)


@pytest.mark.parametrize("name", ["dim_date_literal_day_cap", "fct_orders_literal_join_size"])
def test_regression_forms_match_reference_on_odd_rows(spark, odd, name):
    assert_same_rows(BUILD_JOBS[name](spark, odd), name, odd)


def test_build_dimensions_match_reference_on_odd_rows(spark, odd):
    assert_same_rows(build.build_star_schema(spark, odd), "build_star_schema", odd)
    assert_same_rows(spark.table("dim_customer"), "build_dim_customer", odd)
    assert_same_rows(spark.table("dim_product"), "build_dim_product", odd)
    assert_same_rows(spark.table("fct_orders"), "build_fct_orders", odd)


def test_rebuild_replaces_every_table_whole(spark, sf0001):
    first = {r.table_name: r.row_count for r in build.build_star_schema(spark, sf0001).collect()}
    locations = {t: table_location(spark, t) for t in first}
    second = {r.table_name: r.row_count for r in build.build_star_schema(spark, sf0001).collect()}
    assert first == second
    for table, rows in second.items():
        assert table_location(spark, table) != locations[table]
        assert spark.table(table).count() == rows
    report = spark.table("quality_report")
    assert report.count() == 9


def test_fact_has_a_row_for_each_version_of_the_customer(spark, sf001):
    star = star_tables(spark, sf001)
    read = lambda table: spark.read.parquet(f"{sf001}/{table}.parquet")
    versions = Counter(r.CustomerID for r in star.dim_customer.select("CustomerID").collect())
    customer = {r.OrderID: r.CustomerID for r in read("sales_orders").select("OrderID", "CustomerID").collect()}
    lines = [r.OrderID for r in read("sales_order_lines").select("OrderID").collect()]
    assert max(versions.values()) > 1
    assert star.fct_orders.count() == sum(max(1, versions.get(customer.get(order), 0)) for order in lines)


def test_second_report_reads_the_stored_star_until_a_source_changes(spark, sf0001, tmp_path):
    for table in REQUIRED_COLUMNS:
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    source = str(tmp_path)
    first, second = (star_tables(spark, source).fct_orders for _ in range(2))
    assert first.inputFiles() == second.inputFiles()
    lines = spark.read.parquet(f"{source}/sales_order_lines.parquet")
    lines.limit(7).write.mode("append").parquet(f"{source}/sales_order_lines.parquet")
    assert star_tables(spark, source).fct_orders.count() > first.count()


def test_readers_between_two_publishing_steps_see_one_build(spark, sf001, sf0001):
    build.build_star_schema(spark, sf0001)
    old = stored_star_tables(spark).as_dict()
    path = store_star(spark, sf001)
    for table in STAR_TABLE_NAMES:
        seen = stored_star_tables(spark).as_dict()
        assert all(seen[t].inputFiles() == old[t].inputFiles() for t in old)
        publish_version(spark, table, f"{path}/{table}")
    new = [f for t in stored_star_tables(spark).as_dict().values() for f in t.inputFiles()]
    assert all(f"/{path.rsplit('/', 1)[1]}/" in f for f in new)


def test_dimension_keys_are_one_to_n(spark, odd):
    for table, key in (("dim_customer", "CustomerKey"), ("dim_product", "ProductKey")):
        build.build_star_schema(spark, odd)
        row = spark.table(table).agg(F.min(key), F.max(key), F.count_distinct(key), F.count("*")).first()
        assert row[0] == 1 and row[1] == row[2] == row[3]


def test_managed_table_of_the_same_name_is_never_replaced(spark, tmp_path):
    from starloom.sources.storage import NotAVersionedTable, replace_table
    spark.range(3).write.saveAsTable("keep_me_managed")
    with pytest.raises(NotAVersionedTable):
        replace_table(spark.range(5), "keep_me_managed", str(tmp_path))
    assert spark.table("keep_me_managed").count() == 3
    first = replace_table(spark.range(4), "versioned_example", str(tmp_path)).count()
    second = replace_table(spark.range(6).withColumnRenamed("id", "n"), "versioned_example",
                           str(tmp_path))
    assert (first, second.count(), second.columns) == (4, 6, ["n"])
