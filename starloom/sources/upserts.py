"""An order-line fact kept current by batches of edits, stored part by part.

A batch brings new and corrected order lines and orders. It may hold a line
before its order or an order before its lines, and copies of either. The latest
edit of each id counts, whatever the order in which batches come in.

A batch writes the rows that it changes and no others: its own lines, and lines of
its orders that came before. They are filed by part, a range of consecutive line
ids. Readers take the last version of each line. The last step of a batch adds one
row to a log: the name of the batch and where its rows lie. Readers follow the log,
so they see a batch whole or not at all, one that stopped midway leaves no trace,
and one that is in the log is not taken again. One writer at a time may take batches.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import smart_date_key
from starloom.operators.joins import keep_few, lookup_join
from starloom.operators.versions import latest
from starloom.plans.star import sales_amount
from starloom.sources.storage import exists

_LOG = "number int, batch string, path string, lines_per_part bigint, parts array<bigint>"
# Of versions edited at once the one whose values sort last counts, in the state that was taken last.
_FACT = ("OrderLineID bigint, LineEdited timestamp_ntz, OrderID bigint, StockItemID bigint, Quantity bigint, "
         "SalesAmount decimal(19,4), Taken int, CustomerID bigint, DateKey bigint")
_ORDERS = "OrderID bigint, OrderEdited timestamp_ntz, CustomerID bigint, DateKey bigint"


@dataclass(frozen=True)
class StoredFact:
    """The fact in ``folder``. A new one is cut into parts of ``lines_per_part`` line ids each."""

    spark: SparkSession
    folder: str
    lines_per_part: int = 1_000_000

    def _log(self) -> list[Row]:
        """One row for each batch taken, oldest first."""
        path = f"{self.folder}/taken"
        return self.spark.read.schema(_LOG).parquet(path).orderBy("number").collect() if exists(self.spark, path) else []

    def batches(self) -> list[str]:
        """Names of the batches that are in, oldest first."""
        return [entry.batch for entry in self._log()]

    def part_paths(self) -> dict[int, list[str]]:
        """Where the rows of each part lie, oldest first."""
        paths: dict[int, list[str]] = {}
        for entry in self._log():
            for part in entry.parts:
                paths.setdefault(part, []).append(f"{entry.path}/fact/part={part}")
        return paths

    def _versions(self, log: list[Row]) -> DataFrame:
        """All versions of all lines that the batches of the log have written."""
        paths = [f"{entry.path}/fact" for entry in log if entry.parts]
        return (self.spark.read.schema(_FACT).option("recursiveFileLookup", True).parquet(*paths) if paths
                else self.spark.createDataFrame([], _FACT))

    def rows(self) -> DataFrame:
        """The fact as it stands: one row per order line, without the time of its edit."""
        return latest(self._versions(self._log()), ["OrderLineID"], "LineEdited").drop("LineEdited", "Taken")

    def take(self, batch: str, lines: DataFrame, orders: DataFrame) -> bool:
        """Bring in a batch of order lines and orders; False if it was in already.

        Both tables come with their source columns, ``LastEditedWhen`` among them.
        """
        log = self._log()
        if any(entry.batch == batch for entry in log):
            return False
        width = log[0].lines_per_part if log else self.lines_per_part
        target = f"{self.folder}/batches/{uuid.uuid4().hex}"

        edited = F.col("LastEditedWhen").cast("timestamp_ntz")
        orders.select("OrderID", edited.alias("OrderEdited"), "CustomerID", smart_date_key("OrderDate").alias("DateKey")
                      ).write.parquet(f"{target}/orders")
        changed = self.spark.read.schema(_ORDERS).parquet(f"{target}/orders")
        known = self.spark.read.schema(_ORDERS).parquet(*[f"{e.path}/orders" for e in log], f"{target}/orders")
        rows = lines.select("OrderLineID", edited.alias("LineEdited"), "OrderID", "StockItemID",
                            F.col("Quantity").cast("bigint").alias("Quantity"), sales_amount())
        if log:
            # Only orders of this batch and of its lines can change anything.
            ids = changed.select("OrderID")
            known = keep_few(known, ids.union(lines.select("OrderID")), "OrderID")
            rows = rows.unionByName(keep_few(self._versions(log), ids, "OrderID").select(*rows.columns))

        found = latest(known, ["OrderID"], "OrderEdited").drop("OrderEdited")
        part = F.floor(F.col("OrderLineID") / width).cast("bigint")
        # All versions of a line meet in its part, so one shuffle serves both the choice and the files.
        whole = lookup_join(rows, found, ["OrderID"]).withColumns({"Taken": F.lit(len(log)), "part": part}).repartition("part")
        latest(whole, ["part", "OrderLineID"], "LineEdited").write.partitionBy("part").parquet(f"{target}/fact")

        written = self.spark.read.schema(f"{_FACT}, part bigint").parquet(f"{target}/fact")
        entry = {"number": len(log), "batch": batch, "path": target, "lines_per_part": width,
                 "parts": sorted(r.part for r in written.select("part").distinct().collect())}
        row = self.spark.range(1).select(F.from_json(F.lit(json.dumps(entry)), _LOG).alias("entry")).select("entry.*")
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/taken")
        return True
