"""Facts that follow edits: kept current in batches, with customer history, and from cleaned sources."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starloom.jobs import build, clean, history, incremental, reports
from starloom.operators.history import join_as_of, validity_spans
from starloom.operators.versions import COPY, SUPERSEDED, split_versions
from starloom.operators import joins
from starloom.sources.upserts import StoredFact
from tests.reference import assert_same_rows

JOBS = {"build_clean_star": clean.build_clean_star,
        "build_fct_orders_customer_history": history.build_fct_orders_customer_history,
        "sales_time_intelligence": reports.sales_time_intelligence}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, data_root, folder, name):
    source = f"{data_root}/{folder}"
    assert assert_same_rows(JOBS[name](spark, source), name, source) > 0


def test_refresh_does_not_depend_on_the_first_load(spark, sf0001):
    # The second one has everything in its first load, the third one nothing.
    for until in (datetime(2026, 6, 1), datetime(2030, 1, 1)):
        assert_same_rows(incremental.refresh_fct_orders_incremental(spark, sf0001, until),
                         "refresh_fct_orders_incremental", sf0001)


LINES = "OrderLineID bigint, OrderID bigint, StockItemID bigint, Quantity int, UnitPrice decimal(18,2), LastEditedWhen timestamp_ntz"
ORDERS = "OrderID bigint, CustomerID bigint, OrderDate date, LastEditedWhen timestamp_ntz"


def _line(line, order, quantity, day):
    return (line, order, 7, quantity, None if quantity == 3 else Decimal(2), datetime(2024, 1, day))


def _taken(spark, folder, batches, width=10):
    fact = StoredFact(spark, str(folder), width)
    for name, lines, orders in batches:
        fact.take(name, spark.createDataFrame(lines, LINES), spark.createDataFrame(orders, ORDERS))
    return fact


def test_any_split_into_batches_gives_the_same_fact(spark, tmp_path):
    # Made-up edits: lines move between orders, orders arrive late and change customers, rows repeat.
    rng = random.Random(3)
    lines = [_line(rng.randrange(40), rng.randrange(12), rng.randrange(5), d) for d in range(1, 29) for _ in range(3)]
    lines = list({(x[0], x[-1]): x for x in lines}.values()) * 2
    orders = list({(o, d): (o, rng.randrange(5), date(2023, 1, d), datetime(2024, 1, d)) for d in range(1, 29)
                   for o in rng.sample(range(10), 2)}.values())
    edited = lambda row: row[-1]
    last = {}
    for row in sorted(lines, key=edited):
        last[row[0]] = row
    placed = {o[0]: o for o in sorted(orders, key=edited)}
    expected = sorted((i, o, placed[o][1] if o in placed else None, 20230100 + placed[o][2].day if o in placed else None, q,
                       None if price is None else q * price) for i, o, _, q, price, _ in last.values())
    for number, cuts in enumerate(([], [15], [4, 9, 20])):
        edges = [0, *cuts, 99]
        batches = [(f"{a}", [x for x in lines if a < x[-1].day <= b], [x for x in orders if a < x[-1].day <= b])
                   for a, b in zip(edges, edges[1:])]
        if number == 2:
            batches.reverse()  # the latest edit counts, also if it comes in first
        rows = _taken(spark, tmp_path / str(number), batches).rows().collect()
        assert sorted((r.OrderLineID, r.OrderID, r.CustomerID, r.DateKey, r.Quantity, r.SalesAmount) for r in rows) == expected


def test_repeated_and_stopped_batches_change_nothing(spark, tmp_path, monkeypatch):
    first = ("a", [_line(1, 1, 1, 1), _line(25, 2, 1, 1)], [(1, 5, date(2023, 1, 1), datetime(2024, 1, 1))])
    second = ("b", [_line(1, 1, 4, 2)], [])
    fact = _taken(spark, tmp_path, [first])
    before = (fact.batches(), fact.part_paths(), fact.rows().collect())
    assert not fact.take("a", spark.createDataFrame([_line(1, 1, 2, 9)], LINES), spark.createDataFrame([], ORDERS))
    assert (fact.batches(), fact.part_paths(), fact.rows().collect()) == before

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr("starloom.sources.upserts.json", SimpleNamespace(dumps=stop))  # everything is written but the log
        with pytest.raises(KeyboardInterrupt):
            _taken(spark, tmp_path, [second])
    assert (fact.batches(), fact.part_paths(), fact.rows().collect()) == before
    assert _taken(spark, tmp_path, [second]).rows().where("OrderLineID = 1").first().Quantity == 4


def test_parts_without_changes_are_not_rewritten(spark, tmp_path):
    fact = _taken(spark, tmp_path, [("a", [_line(i, i // 10, 1, 1) for i in range(30)], [])])
    old = fact.part_paths()
    # A correction of line 5, and order 2, whose lines 20 to 29 came before it.
    _taken(spark, tmp_path, [("b", [_line(5, 0, 2, 2)], [(2, 8, date(2023, 1, 1), datetime(2024, 1, 2))])])
    new = fact.part_paths()
    assert {part for part in old if old[part] != new[part]} == {0, 2}
    assert fact.rows().where("CustomerID = 8").count() == 10


def test_a_batch_writes_only_the_rows_it_changes(spark, tmp_path):
    _taken(spark, tmp_path, [("a", [_line(i, i // 10, 1, 1) for i in range(30)], []),
                             ("b", [_line(5, 0, 2, 2)], [(2, 8, date(2023, 1, 1), datetime(2024, 1, 2))])])
    # All 30 lines at first, then line 5 and the ten lines of order 2.
    assert spark.read.parquet(*[str(p) for p in tmp_path.glob("batches/*/fact/part=*")]).count() == 30 + 1 + 10


def test_many_keys_are_matched_in_slices(spark, monkeypatch):
    monkeypatch.setattr(joins, "SENT_KEYS", 7)
    keys = spark.range(0, 60, 3).union(spark.range(0, 60, 3))
    found = joins.keep_few(spark.range(50).union(spark.range(5)), keys, "id")
    assert sorted(r.id for r in found.collect()) == sorted([*range(0, 50, 3), 0, 3])


def test_repeated_refresh_takes_no_batch_again(spark, sf0001, tmp_path):
    until = datetime(2026, 9, 1)
    first = incremental.refresh_fct_orders_incremental(spark, sf0001, until, str(tmp_path))
    log = len(os.listdir(tmp_path / "batches"))
    again = incremental.refresh_fct_orders_incremental(spark, sf0001, until, str(tmp_path))
    assert len(os.listdir(tmp_path / "batches")) == log
    assert Counter(first.collect()) == Counter(again.collect())


def test_version_in_force_before_on_and_between_dates(spark):
    at = lambda day, hour=0: datetime(2024, 3, day, hour)
    versions = [(1, at(10, 8), "a"), (1, at(10, 9), "b"), (1, at(20, 23), "c"), (2, at(15), "d")]
    spans = validity_spans(spark.createDataFrame(versions, "k bigint, since timestamp_ntz, name string"), "k", "since")
    days = [1, 9, 10, 11, 19, 20, 21, 31]
    rows = [(k, date(2024, 3, d)) for k in (1, 2, 3, None) for d in days] + [(1, None)]

    def in_force(key, day):
        own = sorted(v for v in versions if v[0] == key)
        started = [v for v in own if day and v[1].date() <= day]
        return (started or own)[-1 if started else 0][2] if own and day else None

    found = join_as_of(spark.createDataFrame(rows, "k bigint, day date"), spans, "k", "day")
    assert found.columns == ["k", "day", "since", "name"]
    assert Counter((r.k, r.day, r.name) for r in found.collect()) == Counter((k, d, in_force(k, d)) for k, d in rows)


def test_rows_set_aside_are_all_accounted_for(spark):
    rows = [(1, 1, "a"), (1, 1, "a"), (1, 2, None), (1, 2, None), (2, 1, "x"), (3, 5, "p"), (3, 5, "q")]
    split = split_versions(spark.createDataFrame(rows, "id bigint, edited int, name string"), "id", "edited")
    assert Counter(map(tuple, split.kept.collect())) == Counter([(1, 2, None), (2, 1, "x"), (3, 5, "q")])
    assert {(r.key, r.edited, r.reason, r.rows) for r in split.set_aside.collect()} == {
        ("1", 1, SUPERSEDED, 2), ("1", 2, COPY, 1), ("3", 5, SUPERSEDED, 1)}


def test_clean_star_passes_its_checks_and_ignores_repeated_rows(spark, sf0001, tmp_path):
    expected = Counter(clean.build_clean_star(spark, sf0001).collect())
    assert spark.table(clean.REPORT_TABLE).where("passed").count() == 9
    raw = sum(spark.read.parquet(f"{sf0001}/{t}.parquet").count() for t in clean.NATURAL_KEYS)
    kept = sum(spark.read.parquet(f"{sf0001}/{t}.parquet").select(k).distinct().count() for t, k in clean.NATURAL_KEYS.items())
    assert spark.table(clean.SET_ASIDE_TABLE).agg(F.sum("rows")).first()[0] == raw - kept
    for table in clean.NATURAL_KEYS:
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        rows.union(rows.limit(40)).write.parquet(f"{tmp_path}/{table}.parquet")
    assert Counter(clean.build_clean_star(spark, str(tmp_path)).collect()) == expected


def test_documentation_is_read_from_the_stored_tables(spark, sf0001):
    rows = build.document_star_schema(spark, sf0001).collect()
    assert len(rows) == 31 and all(r.table_description.strip() and r.column_description.strip() for r in rows)
    by_column = {(r.table_name, r.column_name): r for r in rows}
    assert by_column["dim_customer", "CustomerID"].checks == ["not_null", "unique"]
    assert by_column["dim_product", "StockItemID"].checks == ["not_null"]
    for (table, column), r in by_column.items():
        df = spark.table(table)
        assert (r.row_count, r.null_count) == (df.count(), df.where(F.col(column).isNull()).count())
        assert df.columns[r.ordinal] == column
        assert df.schema[column].metadata["comment"] == r.column_description
        assert spark.catalog.getTable(table).description == r.table_description
