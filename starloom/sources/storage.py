"""Stored tables that are replaced whole, never half-written.

Each build writes a new version folder ``<root>/<table>/v-<stamp>-<id>`` and
only then points the catalog table at it, so a reader sees either the previous
version or the new one. A stopped build leaves at most an unreferenced folder;
rerunning it writes a fresh version. Older version folders are left in place
for readers that may still be scanning them; retention is the operator's
choice. Several tables built together are all written before any of them is
published, which keeps the window in which their versions differ to the few
catalog updates at the end.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where stored tables live by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def qualified(table: str, database: str | None = None) -> str:
    return f"{database}.{table}" if database else table


def new_version_path(root: str, table: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{table}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table: str, root: str | None = None) -> str:
    """Write ``df`` to a new version folder of ``table`` and return its path."""
    path = new_version_path(root or warehouse_root(df.sparkSession), table)
    df.write.mode("errorifexists").parquet(path)
    return path


class NotAVersionedTable(RuntimeError):
    """A catalog table of that name exists but owns its data, so it is never replaced."""


def publish_version(spark: SparkSession, name: str, path: str, description: str | None = None) -> DataFrame:
    """Point catalog table ``name`` at the version folder ``path``; returns the table.

    A ``description`` becomes the table's comment; without one the table keeps its own.

    Only tables that point at a folder (external tables, as this module
    creates) are swapped; dropping such a table removes the catalog entry and
    leaves every version folder in place. A managed table of the same name is
    refused, since dropping it would delete data.
    """
    stored_schema = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if (table.tableType or "").upper() != "EXTERNAL":
            raise NotAVersionedTable(f"{name} is a {table.tableType} table; choose another name")
        description = description or table.description
        if spark.table(name).schema == stored_schema:
            if description != table.description:
                spark.sql(f"COMMENT ON TABLE {_quote(name)} IS :description", {"description": description})
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {_quote(name)}")
    spark.catalog.createTable(name, path=path, source="parquet", description=description)
    return spark.table(name)


def replace_table(df: DataFrame, table: str, root: str | None = None,
                  database: str | None = None, description: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and swap the catalog entry to it."""
    path = write_version(df, table, root)
    return publish_version(df.sparkSession, qualified(table, database), path, description)


def table_location(spark: SparkSession, table: str) -> str:
    """Folder the catalog entry of ``table`` currently points at."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").collect():
        if row.col_name == "Location":
            return row.data_type
    raise LookupError(f"no location recorded for {table}")
