"""Keep the order-line fact current while order lines arrive as files.

Order lines are read with Structured Streaming's file source; everything else
(orders and the keyed dimensions) is fixed for the run. Before the stream
starts, the two lookups the fact needs are written once to the run's folder:
(OrderID, CustomerKey, DateKey) and (StockItemID, ProductKey). Each
micro-batch then joins its new lines to those stored lookups and appends fact
rows to a Parquet sink.

The sink and the source offsets share one checkpoint folder, so every input
file is turned into fact rows exactly once: a restart with the same folders
resumes after the last committed batch, and readers of the sink folder only
see files of committed batches.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.star import fact_columns, order_keys
from starloom.sources.raw import REQUIRED_COLUMNS, require_columns
from starloom.sources.storage import exists

@dataclass(frozen=True)
class StreamFolders:
    """Where a fact stream keeps its lookups, its output and its progress."""

    lookups: str
    output: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamFolders":
        root = root.rstrip("/")
        return cls(f"{root}/lookups", f"{root}/fct_orders", f"{root}/checkpoint")


def fixed_lookups(orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                  folder: str) -> tuple[DataFrame, DataFrame]:
    """The stream's two lookups, written by its first run and read by all later ones.

    They are written below a new name, which is noted once both are complete; a
    run that stopped before leaves no note, and the next one writes them anew.
    """
    spark = orders.sparkSession
    noted = spark.read.schema("path string").parquet(f"{folder}/ready") if exists(spark, f"{folder}/ready") else None
    row = noted.orderBy("path").first() if noted is not None else None
    path = row.path if row else f"{folder}/{uuid.uuid4().hex}"
    if not row:
        order_keys(orders, dim_customer).write.parquet(f"{path}/order_keys")
        dim_product.select("StockItemID", "ProductKey").write.parquet(f"{path}/product_keys")
        spark.range(1).select(F.lit(path).alias("path")).write.mode("append").parquet(f"{folder}/ready")
    return spark.read.parquet(f"{path}/order_keys"), spark.read.parquet(f"{path}/product_keys")


def consumed_files_unchanged(spark: SparkSession, lines_path: str, folders: StreamFolders) -> bool:
    """Whether every line file that the run in ``folders`` has taken is still there as it was.

    The source's log in the checkpoint names the files taken, with their times.
    """
    log = f"{folders.checkpoint}/sources/0"
    if not exists(spark, log):
        return True
    entry = F.from_json("value", "path string, timestamp bigint")
    taken = spark.read.text(log).where(F.col("value").startswith("{")).select(entry.alias("e")).select("e.*")
    here = spark.read.format("binaryFile").load(lines_path).select(
        F.col("_metadata.file_path").alias("path"),
        F.unix_millis("_metadata.file_modification_time").alias("timestamp"))
    # Local paths are written with one slash or with three.
    same_form = F.regexp_replace("path", "^file:/+", "file:/")
    return taken.withColumn("path", same_form).join(
        here.withColumn("path", same_form), ["path", "timestamp"], "left_anti").isEmpty()


def start_fact_stream(spark: SparkSession, lines_path: str, order_lookup: DataFrame,
                      product_lookup: DataFrame, folders: StreamFolders,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``lines_path`` (a folder or glob of Parquet files)."""
    schema = spark.read.parquet(lines_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = require_columns(reader.parquet(lines_path), "sales_order_lines", REQUIRED_COLUMNS["sales_order_lines"])
    joined = lines.join(order_lookup, ["OrderID"], "left")
    joined = joined.join(product_lookup, ["StockItemID"], "left")
    writer = (fact_columns(joined).writeStream.format("parquet")
              .option("path", folders.output)
              .option("checkpointLocation", folders.checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_fact_stream(spark: SparkSession, lines_path: str, orders: DataFrame,
                    dim_customer: DataFrame, dim_product: DataFrame, folders: StreamFolders,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every line file available now, then return the sink's fact rows.

    Called again with the same folders it goes on where the last run stopped.
    """
    lookups = fixed_lookups(orders, dim_customer, dim_product, folders.lookups)
    query = start_fact_stream(spark, lines_path, *lookups, folders, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(folders.output)
