"""Streaming job: the order-line fact kept current from arriving order-line files."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.common import dimension_tables
from starloom.sources.builds import source_fingerprint
from starloom.sources.raw import REQUIRED_COLUMNS, read_raw_sources, source_path
from starloom.sources.storage import warehouse_root
from starloom.streaming.fact_stream import StreamFolders, consumed_files_unchanged, run_fact_stream

_LINES = "sales_order_lines"


def _current_run(spark: SparkSession, source_dir: str, lines: str) -> StreamFolders:
    """The first run below the warehouse that still fits the source's files, or a new one."""
    fingerprint = source_fingerprint(spark, source_dir, [t for t in REQUIRED_COLUMNS if t != _LINES])
    runs = (StreamFolders.under(f"{warehouse_root(spark)}/fct_orders_stream/{fingerprint}/{i}") for i in count())
    return next(run for run in runs if consumed_files_unchanged(spark, lines, run))


def fct_orders_stream(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the streamed fact of ``source_dir`` up to date and return its rows.

    Every call takes the order-line files that have arrived since the last one.
    When orders or dimensions have changed, or line files already taken were
    replaced or removed, a new run takes all lines again.

    A ``folder`` given to hold the fact, its lookups and the progress is one run
    for good: dimensions and orders stay as they were when its first call began.
    """
    # A glob lets the file source take the lines whether they are one file or a
    # folder that new files keep arriving in. This one matches their exact name only.
    name = source_path(source_dir, _LINES)
    lines = f"{name[:-1]}[{name[-1]}]"
    folders = StreamFolders.under(folder) if folder else _current_run(spark, source_dir, lines)
    raw = read_raw_sources(spark, source_dir)
    dims = dimension_tables(spark, source_dir)
    return run_fact_stream(spark, lines, raw.orders, dims["dim_customer"], dims["dim_product"], folders)
