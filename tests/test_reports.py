"""Measure reports agree with independently written reference SQL."""

from __future__ import annotations

import pytest

from starloom.jobs import reports

# Reports whose reference SQL goes by another name.
NAMED = {"star_query_blank_member_filter": "sales_to_blank_buying_groups",
         "sales_by_ship_date_inactive": "sales_by_ship_date"}
REPORTS = [
    "sales_by_year_month_category", "measures_grand_total", "formatted_measure_totals",
    "quantity_by_product_colour", "sales_by_supplier_category", "sales_by_buying_group",
    "sales_by_month_sorted", "sales_by_weekday_name", "sales_by_year_isoweek",
    "sales_by_quarter", "sales_by_calendar_week", "sales_by_date", "sales_by_customer_product",
    "sales_for_customer_category", "quantity_by_product_for_year",
    "quantity_by_customer_for_brand", "sales_matrix_with_subtotals", *NAMED,
]


def test_grouped_measures_add_up_to_grand_total(spark, sf001):
    total = reports.measures_grand_total(spark, sf001).first()
    for name in ["quantity_by_product_colour", "sales_by_buying_group", "sales_by_date"]:
        df = getattr(reports, name)(spark, sf001)
        sums = df.agg({"Quantity": "sum", "SalesAmount": "sum"}).first()
        assert sums["sum(Quantity)"] == total["Quantity"]
        assert sums["sum(SalesAmount)"] == total["SalesAmount"]


def test_filter_that_accepts_the_blank_member(spark, odd):
    from collections import Counter

    from pyspark.sql import functions as F

    from starloom.jobs.common import sales_star_model
    from starloom.plans.sales import QUANTITY
    from starloom.plans.semantic import DimensionFilter, star_query

    model = sales_star_model(spark, odd)
    blank_or_group = F.col("BuyingGroupName").isNull() | (F.col("BuyingGroupName") == "Lakeside Co-op")
    got = star_query(model, [QUANTITY], by=["Year"],
                     filters=[DimensionFilter("Customer", blank_or_group, include_blank=True)])
    customers = model.dimensions["Customer"].select("CustomerKey", "BuyingGroupName").collect()
    passing = {r.CustomerKey for r in customers
               if r.BuyingGroupName is None or r.BuyingGroupName == "Lakeside Co-op"}
    known = {r.CustomerKey for r in customers}
    years = {r.DateKey: r.Year for r in model.dimensions["Date"].select("DateKey", "Year").collect()}
    want = Counter()
    for r in model.fact.select("CustomerKey", "DateKey", "Quantity").collect():
        if (r.CustomerKey in passing or r.CustomerKey not in known) and r.Quantity is not None:
            want[years.get(r.DateKey)] += r.Quantity
    assert {r.Year: r.Quantity for r in got.collect()} == dict(want)


def test_measure_query_never_shuffles_fact_rows_when_dimensions_broadcast(spark, sf001):
    plan = reports.sales_by_customer_product(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "NestedLoopJoin" not in plan
    # The fact is aggregated to its key grain before any dimension attribute is joined.
    assert plan.count("HashAggregate") >= 4


def test_matrix_counts_customers_without_copying_their_rows(spark, sf0001, capsys):
    # A distinct count would copy every customer's months for each of the eight kinds of totals.
    reports.sales_matrix_with_subtotals(spark, sf0001).explain(True)
    assert "distinct" not in capsys.readouterr().out.lower()
