"""Reading the input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYLOADS = "trip_payloads"
CSV_LINES = "trip_csv_lines"
STORE = "trip_store"
STORE_WIDE = "trip_store_wide"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table; Parquet, so filters and column pruning reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw_table(spark: SparkSession, tables_dir: str, name: str, tasks: int | None = None) -> DataFrame:
    """An input table of raw text about to be parsed; ``tasks`` deals few large files over that many tasks."""
    table = read_table(spark, tables_dir, name)
    return table.repartition(tasks) if tasks else table
