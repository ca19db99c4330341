"""Raw operational tables, read by logical name from a source folder.

Each raw table is one Parquet dataset ``<source_dir>/<name>.parquet``. The star
build needs only some columns of each; :data:`REQUIRED_COLUMNS` lists them and
the types they must be usable as. Other columns are ignored, and because only
the required columns are selected, Parquet column pruning keeps them unread.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns the star build reads from each raw table, with the type each is cast to;
# a plain "decimal" keeps the precision and scale that are stored.
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    "sales_customers": {
        "CustomerID": "bigint", "CustomerName": "string", "WebsiteURL": "string",
        "CustomerCategoryID": "bigint", "BuyingGroupID": "bigint"},
    "sales_customer_categories": {"CustomerCategoryID": "bigint", "CustomerCategoryName": "string"},
    "sales_buying_groups": {"BuyingGroupID": "bigint", "BuyingGroupName": "string"},
    "warehouse_stock_items": {
        "StockItemID": "bigint", "StockItemName": "string", "Brand": "string",
        "ColorID": "bigint", "SupplierID": "bigint"},
    "warehouse_colors": {"ColorID": "bigint", "ColorName": "string"},
    "purchasing_suppliers": {
        "SupplierID": "bigint", "SupplierName": "string", "SupplierReference": "string",
        "SupplierCategoryID": "bigint"},
    "purchasing_supplier_categories": {"SupplierCategoryID": "bigint", "SupplierCategoryName": "string"},
    "sales_orders": {"OrderID": "bigint", "CustomerID": "bigint", "OrderDate": "date"},
    "sales_order_lines": {
        "OrderID": "bigint", "StockItemID": "bigint", "Quantity": "int", "UnitPrice": "decimal"},
}

# The natural key of each raw table.
NATURAL_KEYS: dict[str, str] = {
    "sales_customers": "CustomerID",
    "sales_customer_categories": "CustomerCategoryID",
    "sales_buying_groups": "BuyingGroupID",
    "warehouse_stock_items": "StockItemID",
    "warehouse_colors": "ColorID",
    "purchasing_suppliers": "SupplierID",
    "purchasing_supplier_categories": "SupplierCategoryID",
    "sales_orders": "OrderID",
    "sales_order_lines": "OrderLineID",
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SourceSchemaError(ValueError):
    """A raw table lacks a column the build needs, or holds it in an unusable type."""


def source_path(source_dir: str, table: str) -> str:
    """Location of one raw table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """All columns of one table of the source folder."""
    return spark.read.parquet(source_path(source_dir, table))


def _usable(found: T.DataType, wanted: str) -> bool:
    if wanted in ("bigint", "int"):
        return isinstance(found, _INTEGRAL)
    if wanted == "string":
        return isinstance(found, T.StringType)
    if wanted == "boolean":
        return isinstance(found, T.BooleanType)
    if wanted == "date":
        return isinstance(found, (T.DateType, T.TimestampType, T.TimestampNTZType))
    if wanted.startswith("decimal"):
        return isinstance(found, (T.DecimalType, *_INTEGRAL))
    return False


def require_columns(df: DataFrame, table: str, required: dict[str, str],
                    lenient: bool = False) -> DataFrame:
    """Select and cast the required columns, failing on a missing or unusable one.

    With ``lenient`` a column may have any type, and a value that does not
    convert becomes NULL instead of failing the job.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in fields]
    if missing:
        raise SourceSchemaError(f"{table} lacks required columns {missing}")
    unusable = [f"{c} ({fields[c].simpleString()})" for c, t in required.items()
                if not _usable(fields[c], t)]
    if unusable and not lenient:
        raise SourceSchemaError(f"{table} holds columns in unusable types: {unusable}")
    if lenient:
        return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in required.items()])
    as_stored = lambda found: found if isinstance(found, T.DecimalType) else "decimal(19,0)"
    return df.select(*[F.col(c).cast(as_stored(fields[c]) if t == "decimal" else t).alias(c)
                       for c, t in required.items()])


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table by logical name, reduced to its required columns."""
    return require_columns(read_table(spark, source_dir, table), table, REQUIRED_COLUMNS[table])


@dataclass(frozen=True)
class RawSources:
    """The nine raw tables of the star build, each reduced to its required columns."""

    customers: DataFrame
    customer_categories: DataFrame
    buying_groups: DataFrame
    stock_items: DataFrame
    colors: DataFrame
    suppliers: DataFrame
    supplier_categories: DataFrame
    orders: DataFrame
    order_lines: DataFrame


def raw_sources(tables: dict[str, DataFrame]) -> RawSources:
    """The nine raw tables from a mapping of their logical names."""
    return RawSources(
        customers=tables["sales_customers"],
        customer_categories=tables["sales_customer_categories"],
        buying_groups=tables["sales_buying_groups"],
        stock_items=tables["warehouse_stock_items"],
        colors=tables["warehouse_colors"],
        suppliers=tables["purchasing_suppliers"],
        supplier_categories=tables["purchasing_supplier_categories"],
        orders=tables["sales_orders"],
        order_lines=tables["sales_order_lines"],
    )


def read_raw_sources(spark: SparkSession, source_dir: str) -> RawSources:
    """Read and validate all nine raw tables; raises :class:`SourceSchemaError` first."""
    return raw_sources({name: read_source(spark, source_dir, name) for name in REQUIRED_COLUMNS})


def describe_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per required (table, column): the stored type, NULL if absent, and presence.

    Reads only the Parquet footers (schemas), never the rows.
    """
    rows = []
    for table, required in REQUIRED_COLUMNS.items():
        fields = {f.name: f.dataType for f in read_table(spark, source_dir, table).schema.fields}
        for column in required:
            found = fields.get(column)
            rows.append((table, column, found.simpleString() if found else None, found is not None))
    schema = "table_name string, column_name string, found_type string, present boolean"
    return spark.createDataFrame(rows, schema)
