"""Join and key operators agree with plain Spark and brute force, hot keys and NULLs included."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.functions.formats import format_measure
from starloom.jobs.common import star_tables
from starloom.jobs.reports import quantity_by_product_for_year
from starloom.operators.keys import surrogate_key
from starloom.plans.star import build_fct_orders
from starloom.sources.raw import REQUIRED_COLUMNS, SourceSchemaError, read_raw_sources, require_columns


@pytest.fixture(scope="module")
def skewed(spark):
    # One key holds a third of the rows; NULL keys and exact copies are frequent too.
    rows = []
    for i in range(900):
        key = 7 if i % 3 == 0 else (None if i % 10 == 1 else i % 40)
        rows.append((key, i % 5, f"r{i % 50}"))
    rows += [(7, 1, "copy")] * 60
    base = spark.createDataFrame(rows, "k bigint, n int, s string").repartition(6)
    lookup = spark.createDataFrame(
        [(7, "seven"), (7, "seven again"), (3, "three"), (None, "null key"), (99, "unused")]
        + [(k, f"v{k}") for k in range(10, 40)], "k bigint, label string")
    return base, lookup


def _matches(rows, lookup, how):
    """The join by hand: every row against every lookup row."""
    out = Counter()
    for row in rows:
        found = [label for k, label in lookup if k is not None and k == row[0]]
        if how == "left_semi":
            out[row] += bool(found)
        elif how == "left_anti":
            out[row] += not found
        else:
            for label in found or ([None] if how == "left" else []):
                out[(*row, label)] += 1
    return +out


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_with_hot_and_null_keys(spark, skewed, how, threshold):
    base, lookup = skewed
    expected = _matches([tuple(r) for r in base.collect()], [tuple(r) for r in lookup.collect()], how)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        assert Counter(tuple(r) for r in lookup_join(base, lookup, ["k"], how).collect()) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_surrogate_key_is_gap_free_in_key_order(spark, skewed, partitions):
    base, _ = skewed
    keyed = surrogate_key(base, ["k"], "sk", partitions=partitions).collect()
    assert sorted(r.sk for r in keyed) == list(range(1, len(keyed) + 1))
    ordered = sorted(keyed, key=lambda r: r.sk)

    def order(r):
        return (r.k is not None, r.k if r.k is not None else 0, r.n, r.s)
    assert [order(r) for r in ordered] == sorted(order(r) for r in keyed)
    assert Counter((r.k, r.n, r.s) for r in keyed) == Counter(tuple(r) for r in base.collect())


def test_surrogate_key_same_under_any_partitioning(spark, skewed):
    base, _ = skewed
    a = {(r.sk, r.k, r.n, r.s) for r in surrogate_key(base, ["k"], "sk", partitions=2).collect()}
    b = {(r.sk, r.k, r.n, r.s) for r in surrogate_key(base.repartition(5), ["k"], "sk", partitions=7).collect()}
    assert a == b


def test_surrogate_key_of_empty_input(spark):
    empty = spark.createDataFrame([], "k bigint, v string")
    assert surrogate_key(empty, ["k"], "sk").count() == 0
    assert surrogate_key(empty, ["k"], "sk").columns == ["sk", "k", "v"]


def test_large_dimensions_read_the_order_lines_once(spark, sf001):
    raw = read_raw_sources(spark, sf001)
    dims = [spark.read.parquet(f"{sf001}/{t}.parquet").select(k, F.monotonically_increasing_id().alias(name))
            for t, k, name in (("sales_customers", "CustomerID", "CustomerKey"),
                               ("warehouse_stock_items", "StockItemID", "ProductKey"))]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = build_fct_orders(raw.order_lines, raw.orders, *dims)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("sales_order_lines.parquet") == 1
    assert "SortMergeJoin" in plan and "NestedLoopJoin" not in plan and "Python" not in plan


def test_prices_keep_their_stored_scale(spark, sf0001, tmp_path):
    for table in REQUIRED_COLUMNS:
        source = spark.read.parquet(f"{sf0001}/{table}.parquet")
        if table == "sales_order_lines":
            source = source.withColumn("UnitPrice", F.lit("1.2345").cast("decimal(18,4)")).withColumn("Quantity", F.lit(3))
        source.write.parquet(f"{tmp_path}/{table}.parquet")
    amounts = star_tables(spark, str(tmp_path)).fct_orders.select("SalesAmount").distinct().collect()
    assert [str(r.SalesAmount) for r in amounts] == ["3.7035"]


def test_missing_column_stops_the_build(spark, sf0001, tmp_path):
    for table in REQUIRED_COLUMNS:
        source = spark.read.parquet(f"{sf0001}/{table}.parquet").limit(5)
        source.drop("StockItemID" if table == "sales_order_lines" else "none").write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(SourceSchemaError, match="StockItemID"):
        star_tables(spark, str(tmp_path))


def test_unreadable_cells_load_as_null(spark):
    cells = spark.createDataFrame([("M", "12", "#,0"), ("M", "twelve", "0")], "ModelName string, ID string, Expression string")
    loaded = require_columns(cells, "rowset", {"ModelName": "string", "ID": "bigint"}, lenient=True)
    assert [r.ID for r in loaded.collect()] == [12, None]
    with pytest.raises(SourceSchemaError):
        require_columns(cells, "rowset", {"ID": "bigint"})


@pytest.mark.parametrize("pattern, text", [("#,##0", "1,234,568"), ("#,0", "1,234,568"), ("0", "1234568"),
                                           ("$ #,##0", "$ 1,234,568")])
def test_number_formats(spark, pattern, text):
    number = F.lit("1234567.5").cast("decimal(18,2)")
    assert spark.range(1).select(format_measure(number, pattern)).first()[0] == text


def test_date_filter_reaches_the_fact_scan(spark, sf001):
    report = quantity_by_product_for_year(spark, sf001, 2024)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(DateKey,20240101), LessThanOrEqual(DateKey,20241231)" in plan
    assert "sales_order_lines" not in plan
