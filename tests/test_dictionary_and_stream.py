"""Dictionary jobs agree with reference SQL; the streamed fact equals the batch fact."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from starloom.jobs import dictionary
from starloom.jobs.common import star_tables
from starloom.jobs.streaming import fct_orders_stream
from starloom.plans import dictionary as plans
from starloom.plans.references import references_in, resolve_references
from starloom.sources.raw import read_raw_sources, source_path
from starloom.streaming.fact_stream import fixed_lookups
from tests.reference import assert_same_rows

DICTIONARY_JOBS = ["dict_tables", "dict_columns", "dict_measures", "dict_measure_counts",
                   "slicer_check_columns", "dict_columns_for_tables", "dict_calculation_groups",
                   "dict_calculation_items", "dict_format_strings", "dict_filter_tables_to_calculation_items",
                   "dict_filter_items_and_formats", "dict_table_overview", "browse_data_dictionary",
                   "trace_measure_references"]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
@pytest.mark.parametrize("name", DICTIONARY_JOBS)
def test_dictionary_job_matches_reference(spark, data_root, folder, name):
    source = f"{data_root}/{folder}"
    assert assert_same_rows(getattr(dictionary, name)(spark, source), name, source) > 0


def test_dataset_metadata_row(spark, sf001):
    when = datetime(2024, 3, 7, 12, 30, 15)
    instant = when.replace(tzinfo=timezone.utc).timestamp()
    rows = dictionary.dict_dataset_metadata(spark, sf001, dataset="No Such Model", environment="Test",
                                            build="42", refresh_time=when).collect()
    assert [(r[0].timestamp(), *r[1:]) for r in rows] == [(instant, "Test", "42", "No Such Model")]
    default = dictionary.dict_dataset_metadata(spark, sf001).first()
    assert (default.Environment, default.Build_Number) == ("Development", "0")


def test_refresh_lists_every_model_and_table(spark, sf001, tmp_path):
    out = dictionary.refresh_data_dictionary(spark, sf001, root=str(tmp_path)).collect()
    models = {r.ModelName for r in spark.read.parquet(f"{sf001}/catalog_tables.parquet").collect()}
    assert {(r.ModelName, r.dictionary_table) for r in out} == {
        (m, t) for m in models for t in plans.DICTIONARY_TABLES}
    assert all(r.row_count == 1 for r in out if r.dictionary_table == "@Dataset Metadata")
    visible = {r.ModelName: r.row_count for r in out if r.dictionary_table == "Tables"}
    assert sum(visible.values()) == spark.table("dictionary_tables").count()


def test_calculation_items_and_format_strings_filter_each_other(spark):
    # Made-up rowsets: two items, one with a format string and one without.
    items = spark.createDataFrame(
        [("M", 1, 7, 100, "Current", None, "SELECTEDMEASURE()", 0),
         ("M", 2, 7, None, "Prior Year", None, "CALCULATE(SELECTEDMEASURE())", 1)],
        "ModelName string, ID bigint, CalculationGroupID bigint, FormatStringDefinitionID bigint, "
        "Name string, Description string, Expression string, Ordinal int")
    formats = spark.createDataFrame([("M", 100, "#,##0"), ("M", 101, "0.0%")],
                                    "ModelName string, ID bigint, Expression string")
    d_items, d_formats = plans.dict_calculation_items(items), plans.dict_format_strings(formats)
    assert sorted(r.FormatStringDefinitionID for r in d_items.collect()) == [-1, 100]
    chosen_items, chosen_formats = plans.items_and_formats(
        d_items, d_formats, item_filter=F.col("Calculation_Item_Name") == "Current")
    assert [r.ID for r in chosen_formats.collect()] == [100]
    chosen_items, chosen_formats = plans.items_and_formats(
        d_items, d_formats, format_filter=F.col("Format_String_Expression") == "0.0%")
    assert chosen_items.count() == 0 and chosen_formats.count() == 1
    unfiltered_items, unfiltered_formats = plans.items_and_formats(d_items, d_formats)
    assert unfiltered_items.count() == 2 and unfiltered_formats.count() == 2


def test_format_strings_choose_the_items_that_use_them(spark, data_root):
    source = f"{data_root}/sf0.1"
    items = {(r.ModelName, r.ID): r for r in dictionary.dict_calculation_items(spark, source).collect()}
    formats = {(r.ModelName, r.ID): r.Format_String_Expression for r in dictionary.dict_format_strings(spark, source).collect()}
    used = [(m, r.FormatStringDefinitionID) for (m, _), r in items.items() if (m, r.FormatStringDefinitionID) in formats]
    wanted = formats[used[0]]
    rows = dictionary.dict_filter_items_and_formats(spark, source, item=None, format_string=wanted).collect()
    of = lambda table: {(r.ModelName, r.ID) for r in rows if r.dictionary_table == table}
    assert of("Format String Definitions") == {k for k, expression in formats.items() if expression == wanted}
    assert of("Calculation Items") == {k for k, r in items.items()
                                       if formats.get((k[0], r.FormatStringDefinitionID)) == wanted}


def test_references_in_expressions(spark):
    # Made-up expressions with quoted, bare and missing table names.
    cases = {
        "DIVIDE([Cost], SUM('fct_sales'[Quantity]))": {(None, "Cost"), ("fct_sales", "Quantity")},
        "SUM(fct_sales[Quantity]) + SUM(fct_sales[Quantity])": {("fct_sales", "Quantity")},
        "SUM('Time Intelligence'[ Day ])": {("Time Intelligence", " Day ")},
        "IF([a] = 'x', 'it''s'[b], État_2[c])": {(None, "a"), ("s", "b"), ("État_2", "c")},
        "'a' [b] + []": {(None, "b")}, "[a][b]": {(None, "a"), (None, "b")}, "'x[y]'[z]": {("x", "y"), ("x[y]", "z")},
        "1 + 1": set(), "": set(),
    }
    df = spark.createDataFrame([(e,) for e in cases], "e string")
    for row in df.select("e", references_in("e").alias("found")).collect():
        assert {tuple(r) for r in row.found} == cases[row.e], row.e


def test_references_are_looked_up_in_their_own_model(spark):
    # Two made-up models; only M has the column, and names match exactly.
    t = spark.createDataFrame([("M", 1, "fct_sales"), ("N", 1, "fct_sales")], "ModelName string, ID bigint, Name string")
    c = spark.createDataFrame([("M", 1, "Quantity"), ("N", 1, "quantity")],
                              "ModelName string, TableID bigint, ExplicitName string")
    m = spark.createDataFrame([("M", 1, "Sold", "SUM('fct_sales'[Quantity]) + [Sold]"), ("N", 1, "Units", "SUM(fct_sales[Quantity]) + [Sold]")],
                              "ModelName string, ID bigint, Name string, Expression string")
    found = {(r.ModelName, r.table_name, r.referenced_name): r.is_found for r in resolve_references(m, t, c).collect()}
    assert found == {("M", "fct_sales", "Quantity"): True, ("M", None, "Sold"): True,
                     ("N", "fct_sales", "Quantity"): False, ("N", None, "Sold"): False}


def test_overview_counts_everything_once(spark, data_root):
    source = f"{data_root}/odd"
    rows = dictionary.dict_table_overview(spark, source).collect()
    assert sum(r.Measure_Count for r in rows) == dictionary.dict_measures(spark, source).count()
    assert sum(r.Calculation_Item_Count for r in rows) == dictionary.dict_calculation_items(spark, source).count()


def test_browsing_never_reaches_objects_of_hidden_tables(spark):
    # A made-up model whose second table is hidden, each with a column of its own.
    tables = spark.createDataFrame([("M", 1, "dim_date", None, 0, False), ("M", 2, "dim_date", None, 0, True)],
                                   "ModelName string, ID bigint, Name string, Description string, CalculationGroupID bigint, IsHidden boolean")
    columns = spark.createDataFrame([("M", 10, 1, "Year", None, 6, None, False), ("M", 20, 2, "Secret", None, 6, None, False)],
                                    "ModelName string, ID bigint, TableID bigint, ExplicitName string, Description string, "
                                    "ExplicitDataType bigint, DisplayFolder string, IsHidden boolean")
    measures = spark.createDataFrame([], "ModelName string, ID bigint, TableID bigint, Name string, Description string, "
                                         "Expression string, FormatString string, DisplayFolder string, IsHidden boolean")
    groups = spark.createDataFrame([("M", 5, 1, "Periods"), ("M", 6, 2, None)], "ModelName string, ID bigint, TableID bigint, Description string")
    items = spark.createDataFrame([("M", 50, 5, None, "YTD", None, "x", -1), ("M", 60, 6, None, "QTD", None, "x", 3)],
                                  "ModelName string, ID bigint, CalculationGroupID bigint, FormatStringDefinitionID bigint, "
                                  "Name string, Description string, Expression string, Ordinal int")
    found = plans.browse(plans.dict_tables(tables), plans.dict_columns(columns), plans.dict_measures(measures),
                         plans.dict_calculation_groups(groups), plans.dict_calculation_items(items), ["dim_date"])
    assert {(r.object_type, r.ID, r.Object_Name, r.Ordinal_Display) for r in found.collect()} == {
        ("Column", 10, "Year", None), ("Calculation Group", 5, None, None), ("Calculation Item", 50, "YTD", "-1")}


def test_stream_takes_no_file_beside_the_order_lines(spark, sf001, tmp_path):
    for entry in os.listdir(sf001):
        if entry.endswith(".parquet"):
            os.symlink(f"{sf001}/{entry}", tmp_path / entry)
    os.symlink(f"{sf001}/sales_order_lines.parquet", tmp_path / "sales_order_lines.parquet.bak")
    assert _rows(fct_orders_stream(spark, str(tmp_path))) == _rows(star_tables(spark, sf001).fct_orders)


def _source_with_lines(spark, sf001, folder, parts):
    """A source folder whose order lines are a folder that files arrive in."""
    for entry in os.listdir(sf001):
        if entry.endswith(".parquet") and entry != "sales_order_lines.parquet":
            os.symlink(f"{sf001}/{entry}", folder / entry)
    lines = spark.read.parquet(source_path(sf001, "sales_order_lines"))
    for i in range(parts):
        yield lines.where(F.pmod(F.col("OrderLineID"), F.lit(parts)) == i).write.mode("append").parquet(
            str(folder / "sales_order_lines.parquet"))


def test_stream_job_goes_on_where_it_stopped(spark, sf001, tmp_path):
    source = str(tmp_path)
    arriving = _source_with_lines(spark, sf001, tmp_path, 3)
    next(arriving)
    first = fct_orders_stream(spark, source).count()
    for _ in arriving:
        pass
    got = Counter(tuple(r) for r in fct_orders_stream(spark, source).collect())
    assert first < sum(got.values())
    assert got == Counter(tuple(r) for r in fct_orders_stream(spark, source).collect())
    expected = Counter(tuple(r) for r in star_tables(spark, sf001).fct_orders.collect())
    assert got == expected


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_job_builds_no_second_fact(spark, sf001, tmp_path, monkeypatch):
    for _ in _source_with_lines(spark, sf001, tmp_path, 1):
        pass
    with monkeypatch.context() as patch:
        patch.setattr("starloom.jobs.common.build_fct_orders", None)
        got = _rows(fct_orders_stream(spark, str(tmp_path)))
    assert got == _rows(star_tables(spark, str(tmp_path)).fct_orders)


def test_stream_job_sees_orders_placed_later(spark, sf001, tmp_path):
    source, orders = str(tmp_path), tmp_path / "sales_orders.parquet"
    arriving = _source_with_lines(spark, sf001, tmp_path, 2)
    next(arriving)
    orders.unlink()
    placed = spark.read.parquet(source_path(sf001, "sales_orders"))
    placed.where("OrderID % 2 = 0").write.parquet(str(orders))
    fct_orders_stream(spark, source)
    placed.where("OrderID % 2 = 1").write.mode("append").parquet(str(orders))
    next(arriving)
    assert _rows(fct_orders_stream(spark, source)) == _rows(star_tables(spark, sf001).fct_orders)


def test_stream_job_starts_anew_after_line_files_changed(spark, sf001, tmp_path):
    source, lines = str(tmp_path), tmp_path / "sales_order_lines.parquet"
    for _ in _source_with_lines(spark, sf001, tmp_path, 2):
        pass
    fct_orders_stream(spark, source)
    kept, replaced = spark.read.parquet(str(lines)).limit(50).toPandas(), sorted(lines.glob("part-*.parquet"))
    schema = spark.read.parquet(str(lines)).schema
    spark.createDataFrame(kept, schema).coalesce(1).write.parquet(str(tmp_path / "corrected"))
    new = next((tmp_path / "corrected").glob("part-*.parquet")).read_bytes()
    for crc in lines.glob(".*.crc"):
        crc.unlink()
    replaced[0].write_bytes(new)
    after_replacing = _rows(fct_orders_stream(spark, source))
    assert after_replacing == _rows(star_tables(spark, source).fct_orders)
    replaced[1].unlink()
    after_removing = _rows(fct_orders_stream(spark, source))
    assert after_removing == _rows(star_tables(spark, source).fct_orders) != after_replacing


def test_half_written_stream_lookups_are_written_again(spark, sf001, tmp_path):
    star, raw = star_tables(spark, sf001), read_raw_sources(spark, sf001)
    keys = star.dim_product.select("StockItemID", "ProductKey")
    keys.limit(1).write.parquet(str(tmp_path / "stopped" / "product_keys"))
    for _ in range(2):
        _, products = fixed_lookups(raw.orders, star.dim_customer, star.dim_product, str(tmp_path))
        assert products.count() == keys.count()
    assert sum(1 for entry in tmp_path.iterdir() if entry.name not in ("stopped", "ready")) == 1
