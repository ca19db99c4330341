"""Convention jobs agree with the naming rules, on hand-made rows and on whole catalogs."""

from __future__ import annotations

import pytest
from starloom.plans import best_practices


def _names(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def _catalog(spark, tables, columns):
    t = spark.createDataFrame(tables, "ModelName string, ID bigint, Name string, Description string, "
                                      "CalculationGroupID bigint, IsHidden boolean, Ordinal int")
    c = spark.createDataFrame(columns, "ModelName string, ID bigint, TableID bigint, ExplicitName string, "
                                       "Ordinal int, ExplicitDataType bigint, Description string, "
                                       "DisplayFolder string, IsHidden boolean")
    return t, c


def _model(table_names, column_names):
    """A model of tables and their columns, all whole numbers, under ids in the order given."""
    tables = [("M", i, name, None, 0, False, i) for i, name in enumerate(table_names)]
    columns = [("M", 100 * t + c, t, name, c, 6, None, None, False)
               for t, names in enumerate(column_names) for c, name in enumerate(names)]
    return tables, columns


BREACHES = {
    "none": (["dim_date", "fct_sales"], [["DateKey", "Date"], ["DateKey"]], set()),
    "no date table": (["dim_day", "fct_sales"], [["DayKey"], ["DayKey"]], {("MODEL_SHOULD_HAVE_A_DATE_TABLE", None)}),
    "date table without its key": (["dim_date", "fct_sales"], [["DateKey"], ["DateKey"]],
                                   {("MODEL_SHOULD_HAVE_A_DATE_TABLE", None)}),
    "lonely table": (["dim_date", "fct_sales", "dim_shop"], [["DateKey", "Date"], ["DateKey"], ["ShopKey"]],
                     {("ENSURE_TABLES_HAVE_RELATIONSHIPS", "Shop")}),
    "chain": (["dim_date", "fct_sales", "fct_visits"], [["DateKey", "Date"], ["Key", "DateKey"], ["SalesKey"]],
              {("SNOWFLAKE_SCHEMA_ARCHITECTURE", "Sales")}),
    # One relationship that leads from a table to itself is no chain.
    "self": (["dim_date", "fct_sales"], [["Date"], ["SalesKey"]], {("ENSURE_TABLES_HAVE_RELATIONSHIPS", "Date")}),
}


@pytest.mark.parametrize("case", BREACHES)
def test_each_model_breaks_only_its_rule(spark, case):
    table_names, column_names, expected = BREACHES[case]
    t, c = _catalog(spark, *_model(table_names, column_names))
    assert {(r.rule_id, r.table_name) for r in best_practices.breaches(t, c).collect()} == expected


def test_tables_of_calculation_groups_need_no_relationship(spark):
    tables, columns = _model(["dim_date", "fct_sales"], [["DateKey", "Date"], ["DateKey"]])
    t, c = _catalog(spark, [*tables, ("M", 9, "Time Intelligence", None, 5, False, 9)], columns)
    assert best_practices.breaches(t, c).isEmpty()
