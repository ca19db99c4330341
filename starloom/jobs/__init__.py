"""Jobs: each takes a SparkSession and a source folder and returns a DataFrame.

A source folder holds the raw operational tables and the catalog rowsets as
Parquet datasets named after the tables (``sales_orders.parquet``, ...).
"""
