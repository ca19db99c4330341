"""The order-line fact loaded once and then kept current from monthly edits."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.builds import source_fingerprint
from starloom.sources.raw import read_table
from starloom.sources.storage import exists, warehouse_root
from starloom.sources.upserts import StoredFact

_TABLES = {"sales_order_lines": ["OrderLineID", "OrderID", "StockItemID", "Quantity", "UnitPrice", "LastEditedWhen"],
           "sales_orders": ["OrderID", "CustomerID", "OrderDate", "LastEditedWhen"]}
FACT_COLUMNS = ["OrderLineID", "OrderID", "CustomerID", "StockItemID", "DateKey", "Quantity", "SalesAmount"]


def refresh_fct_orders_incremental(spark: SparkSession, source_dir: str,
                                   loaded_until: datetime = datetime(2025, 1, 1),
                                   folder: str | None = None) -> DataFrame:
    """Bring the stored fact up to date and return it: one row per order line in its latest edit.

    The first load takes all rows edited before ``loaded_until``; later ones come
    in by the month of their edit, oldest first. Months that are in already are
    left out, so a repeated call does no work and one after a stop goes on.

    The fact lies in ``folder``. Without one it has a folder of its own for each
    state of the source files, so changed files lead to a new load.
    """
    lines, orders = (read_table(spark, source_dir, t).select(*columns) for t, columns in _TABLES.items())
    if folder is None:
        state = source_fingerprint(spark, source_dir, _TABLES)
        folder = f"{warehouse_root(spark)}/fct_orders_incremental/{state}-{loaded_until:%Y%m%dT%H%M%S}"
    fact = StoredFact(spark, folder)
    moment = F.lit(loaded_until.isoformat(sep=" ")).cast("timestamp_ntz")
    edited = F.col("LastEditedWhen").cast("timestamp_ntz")
    fact.take("first load", lines.where(edited < moment), orders.where(edited < moment))

    taken = fact.batches()
    month = F.date_format(edited, "yyyy-MM").alias("month")
    months = lines.where(edited >= moment).select(month).union(orders.where(edited >= moment).select(month)).distinct()
    waiting = sorted(r.month for r in months.collect() if r.month not in taken)
    if waiting:
        # One pass deals the edits out by month, so a batch reads its own files only.
        arrived = f"{folder}/arrived/{uuid.uuid4().hex}"
        for table, rows in zip(_TABLES, (lines, orders)):
            later = rows.where(edited >= moment).withColumn("month", month).where(F.col("month").isin(waiting))
            later.repartitionByRange("month", _TABLES[table][0]).write.partitionBy("month").parquet(f"{arrived}/{table}")
    for name in waiting:
        fact.take(name, *(spark.read.schema(rows.schema).parquet(f"{arrived}/{table}/month={name}")
                          if exists(spark, f"{arrived}/{table}/month={name}") else rows.limit(0)
                          for table, rows in zip(_TABLES, (lines, orders))))
    return fact.rows().select(*FACT_COLUMNS)
