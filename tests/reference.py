"""Run reference SQL in DuckDB over a source folder and compare with Spark results."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from starloom.jobs.sql import reference_sql


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet dataset of ``source_dir``."""
    con = duckdb.connect()
    for entry in sorted(os.listdir(source_dir)):
        if entry.endswith(".parquet"):
            path = os.path.join(source_dir, entry)
            pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {entry[:-8]} AS SELECT * FROM read_parquet('{pattern}')")
    return con


def reference_rows(name: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_over(source_dir)
    cur = con.execute(reference_sql(name))
    columns = [d[0] for d in cur.description]
    return columns, [tuple(r) for r in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, name: str, source_dir: str) -> int:
    """The Spark result equals the reference result as a multiset of rows, same columns."""
    s_cols, s_rows = spark_rows(df)
    r_cols, r_rows = reference_rows(name, source_dir)
    assert s_cols == r_cols, (s_cols, r_cols)
    s_count, r_count = Counter(s_rows), Counter(r_rows)
    only_spark = list((s_count - r_count).elements())[:5]
    only_ref = list((r_count - s_count).elements())[:5]
    assert not only_spark and not only_ref, f"spark-only {only_spark}; reference-only {only_ref}"
    return len(s_rows)
