"""Complete builds of the star, each kept in one folder and found by its sources.

A build's tables are written below a folder of their own. Only when all of them
are there is the build listed, with a fingerprint of the source files it was
made from. Readers take all tables from one listed build, so they never mix
two, and a build is used again only while its source files are unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.raw import source_path
from starloom.sources.storage import exists, warehouse_root

_LIST = "path string, fingerprint string, built timestamp"
#: Goes up whenever the tables of a build change in columns, rows or order, so older builds are not used again.
BUILD_VERSION = 2


def source_fingerprint(spark: SparkSession, source_dir: str, tables: Iterable[str]) -> str:
    """A digest of the names, sizes and times of all files of the tables; no file is opened.

    ``BUILD_VERSION`` takes part, since the same files give another build once
    the code that makes it has changed.
    """
    files = spark.read.format("binaryFile").load([source_path(source_dir, t) for t in tables])
    line = F.concat_ws("|", "path", "length", F.unix_micros("modificationTime"))
    lines = F.array_join(F.array_sort(F.collect_list(line)), "\n")
    return files.agg(F.sha2(F.concat_ws("\n", F.lit(BUILD_VERSION), lines), 256)).first()[0]


def new_build_path(spark: SparkSession, root: str | None = None) -> str:
    return f"{root or warehouse_root(spark)}/star_builds/{uuid.uuid4().hex}"


def list_build(spark: SparkSession, path: str, fingerprint: str, root: str | None = None) -> None:
    """Make a complete build visible to readers."""
    row = spark.range(1).select(F.lit(path).alias("path"), F.lit(fingerprint).alias("fingerprint"),
                                F.current_timestamp().alias("built"))
    row.coalesce(1).write.mode("append").parquet(f"{root or warehouse_root(spark)}/star_build_list")


def latest_build(spark: SparkSession, fingerprint: str, root: str | None = None) -> str | None:
    """Folder of the newest build of these sources, if there is one."""
    listed = f"{root or warehouse_root(spark)}/star_build_list"
    if not exists(spark, listed):
        return None
    row = spark.read.schema(_LIST).parquet(listed).where(F.col("fingerprint") == fingerprint).orderBy(F.desc("built")).first()
    return row.path if row else None


def outdated_builds(spark: SparkSession, before: datetime, root: str | None = None) -> DataFrame:
    """Builds made before a moment (UTC) that a newer build of the same sources has replaced: path, built.

    Readers may still scan them, so nothing is removed here; the operator of the
    warehouse removes these folders once no reader is left.
    """
    listed = f"{root or warehouse_root(spark)}/star_build_list"
    if not exists(spark, listed):
        return spark.createDataFrame([], "path string, built timestamp")
    newest = Window.partitionBy("fingerprint").orderBy(F.desc("built"))
    builds = spark.read.schema(_LIST).parquet(listed).withColumn("age", F.row_number().over(newest))
    moment = F.lit(before.replace(tzinfo=before.tzinfo or timezone.utc)).cast("timestamp")
    return builds.where((F.col("age") > 1) & (F.col("built") < moment)).select("path", "built")
