"""Batch loads into the trip table and the report jobs built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.operators import analytics as A
from cabflow.operators.clean import clean_trips
from cabflow.plans.tables import PAYLOADS, STORE, read_raw_table, table_path
from cabflow.schema import PARTITION_FIELDS, SUMMARY_SCHEMA
from cabflow.session import work_dir
from cabflow.sinks import table as sink
from cabflow.sources.csv import read_csv_files
from cabflow.sources.payloads import decode_payloads


def load_csv_files(spark: SparkSession, landing_path: str, table: str, mode: str = "overwrite") -> DataFrame:
    """Batch CSV load: read landed files, clean, write the day-partitioned table.

    Reads every CSV file below ``landing_path`` with a header and an all-text
    schema, cleans the rows, and writes them to ``table`` (overwrite replaces
    the whole table; nothing is written when no row is kept). Returns the
    table as stored.
    """
    cleaned = clean_trips(read_csv_files(spark, landing_path, line_numbers=False))
    sink.write_trips(cleaned, table, mode, PARTITION_FIELDS)
    return sink.read_trips(spark, table)


def load_json_payloads(payloads: DataFrame, table: str, mode: str = "append", payload_col: str = "payload") -> DataFrame:
    """Batch JSON load without the gate: decode bodies, clean, append to the table.

    Corrupt bodies simply yield nothing; retried bodies are kept once per copy.
    """
    decoded = decode_payloads(payloads, payload_col, keep=())
    sink.write_trips(clean_trips(decoded), table, mode, PARTITION_FIELDS)
    return sink.read_trips(payloads.sparkSession, table)


def batch_etl_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cleaned payload table to a new day-partitioned table and read it back."""
    table = work_dir(spark, "json-load")
    return load_json_payloads(read_raw_table(spark, tables_dir, PAYLOADS), table)


def _write_one_document(df: DataFrame, path: str) -> None:
    """Write a one-row, one-column text result as a single file."""
    df.coalesce(1).write.mode("overwrite").text(path)


def summary_report(spark: SparkSession, table: str, output: str) -> DataFrame:
    """The summary endpoint as a job: metrics of the stored table, also written as JSON.

    A missing table is an error; an existing empty table gives zeros. The JSON
    document keeps the seven keys in order and writes a null average as null.
    """
    trips = sink.read_trips(spark, table)
    summary = A.summary_stats(trips)
    document = summary.select(
        F.to_json(F.struct(*[f.name for f in SUMMARY_SCHEMA.fields]), {"ignoreNullFields": "false"}).alias("value")
    )
    _write_one_document(document, output)
    return spark.read.schema(_summary_json_schema()).json(output)


def _summary_json_schema() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SUMMARY_SCHEMA.fields)


def top_pickup_report(spark: SparkSession, table: str, output: str, limit: int = A.DEFAULT_LIMIT) -> DataFrame:
    """The top-pickup endpoint as a job: the first ``limit`` pairs, also written as one JSON array.

    The limit is checked before anything is read; a missing table is an error.
    """
    A.check_limit(limit)
    trips = sink.read_trips(spark, table)
    top = A.top_pickup_locations(trips, limit)
    ranked = top.withColumn("_rank", F.row_number().over(_rank_window()))
    entries = F.array_sort(F.collect_list(F.struct("_rank", A.LAT, A.LON, "trip_count")))
    objects = F.transform(
        entries,
        lambda e: F.struct(e[A.LAT].alias(A.LAT), e[A.LON].alias(A.LON), e["trip_count"].alias("trip_count")),
    )
    document = ranked.agg(F.to_json(objects, {"ignoreNullFields": "false"}).alias("value"))
    _write_one_document(document, output)
    return top


def _rank_window() -> Window:
    return Window.orderBy(*A.rank_order())


def trip_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary report over the stored trip table, written as one JSON document."""
    return summary_report(spark, table_path(tables_dir, STORE), work_dir(spark, "summary-report"))


def top_pickup_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 pickup report over the stored trip table, written as one JSON array."""
    return top_pickup_report(spark, table_path(tables_dir, STORE), work_dir(spark, "top-report"))
