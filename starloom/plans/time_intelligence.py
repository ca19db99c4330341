"""Calculations over a calendar's months: running totals, the year before, growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.plans.semantic import Measure, StarModel


def by_month(model: StarModel, measure: Measure, calendar: str = "Date") -> DataFrame:
    """The measure for every month of the calendar: Year, MonthNumber and the measure's column.

    Months without fact rows are listed with NULL. Fact rows without a day of the
    calendar belong to no month.
    """
    rel = model.relationship(calendar)
    days = model.dimensions[calendar].select(F.col(rel.to_column).alias(rel.from_column), "Year", "MonthNumber")
    # The fact shrinks to one row per day before it meets the calendar.
    daily = model.fact.groupBy(rel.from_column).agg(measure.partial().alias("_day"))
    return (lookup_join(days, daily, [rel.from_column]).groupBy("Year", "MonthNumber")
            .agg(measure.final(F.col("_day")).alias(measure.output)))


def with_time_intelligence(months: DataFrame, value: str) -> DataFrame:
    """``months`` with three columns behind ``value``: its total since January, its amount in the same
    month of the year before, and the growth from that as a fraction.

    ``months`` has one row per Year and MonthNumber. A total without any amount is
    NULL, and so is growth from nothing or from zero.
    """
    kind = months.schema[value].dataType
    since_january = Window.partitionBy("Year").orderBy("MonthNumber")
    before = months.select((F.col("Year") + 1).alias("Year"), "MonthNumber", F.col(value).alias(f"{value}PriorYear"))
    prior = F.col(f"{value}PriorYear")
    growth = (F.col(value) - prior).cast("double") / F.nullif(prior, F.lit(0)).cast("double")
    return lookup_join(months.withColumn(f"{value}YTD", F.sum(value).over(since_january).cast(kind)), before,
                       ["Year", "MonthNumber"]).withColumn("Growth", growth)
