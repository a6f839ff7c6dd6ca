"""Jobs that write the trip table in each mode and read back what it holds.

Every job writes under a fresh folder below the session's checkpoint folder
and returns a lazy read of the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import analytics as A
from cabflow.plans.tables import STORE, STORE_WIDE, read_table, table_path
from cabflow.schema import PARTITION_FIELDS, STORED_FIELDS
from cabflow.session import work_dir
from cabflow.sinks import table as sink

DAY = list(PARTITION_FIELDS)


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORE).select(*STORED_FIELDS)


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table's rows with the fourteen columns in stored order; missing is an error."""
    return sink.read_trips(spark, table_path(tables_dir, STORE))


def sink_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all days, then overwrite with only the latest day: earlier days are gone."""
    trips = _store(spark, tables_dir)
    path = work_dir(spark, "overwrite")
    sink.write_trips(trips, path, "overwrite", DAY)
    key = A.day_key(F.col("pickup_year"), F.col("pickup_month"), F.col("pickup_day"))
    latest = trips.agg(F.max(key)).first()[0]
    sink.write_trips(trips.where(key == F.lit(latest)), path, "overwrite", DAY)
    return sink.read_trips(spark, path)


def sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all rows to a new location (creating it), then append them again."""
    trips = _store(spark, tables_dir)
    path = work_dir(spark, "append")
    sink.write_trips(trips, path, "append", DAY)
    sink.write_trips(trips, path, "append", DAY)
    return sink.read_trips(spark, path)


def _month_twelve(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("pickup_month") == 12)


def sink_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ignore mode: the first write creates the table, the second changes nothing."""
    trips = _store(spark, tables_dir)
    path = work_dir(spark, "ignore")
    sink.write_trips(_month_twelve(trips), path, "ignore", DAY)
    sink.write_trips(trips, path, "ignore", DAY)
    return sink.read_trips(spark, path)


def sink_error_if_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-if-exists mode: the second write raises and leaves the table intact."""
    trips = _store(spark, tables_dir)
    path = work_dir(spark, "errorifexists")
    sink.write_trips(_month_twelve(trips), path, "errorifexists", DAY)
    try:
        sink.write_trips(trips, path, "errorifexists", DAY)
    except sink.TableExistsError:
        pass
    else:
        raise RuntimeError("writing over an existing table did not fail")
    return sink.read_trips(spark, path)


def sink_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all rows laid out by pickup day; rows per partition read back.

    On a second table of the latest day, an append that names no partition
    columns keeps the layout, and one that names others is refused.
    """
    trips = _store(spark, tables_dir)
    path, second = work_dir(spark, "partitioned"), work_dir(spark, "partitioned-appends")
    sink.write_trips(trips, path, "overwrite", tuple(DAY))
    day = F.struct(*DAY)
    latest = trips.where(day == trips.agg(F.max(day)).scalar())
    for _ in range(2):
        sink.write_trips(latest, second, "append", None if sink.table_exists(spark, second) else DAY)
    expected = 2 * latest.count()
    if sink.table_exists(spark, second) and sink.table_layout(spark, second) != DAY:
        raise RuntimeError("an append without partition columns changed the layout")
    try:
        sink.write_trips(latest, second, "append", ["vendor_id"])
    except sink.TableLayoutError:
        pass
    else:
        if expected:
            raise RuntimeError("an append with other partition columns was not refused")
    if expected and sink.read_trips(spark, second).count() != expected:
        raise RuntimeError("the appended rows do not read back")
    return A.partition_row_counts(sink.read_trips(spark, path))


def sink_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append rows with two extra columns: the table widens to sixteen columns.

    A further append whose passenger_count is text is refused before
    anything is written.
    """
    trips = _store(spark, tables_dir)
    wide = read_table(spark, tables_dir, STORE_WIDE)
    path = work_dir(spark, "evolution")
    sink.write_trips(trips, path, "overwrite", DAY)
    sink.write_trips(wide, path, "append", DAY)
    conflicting = wide.withColumn("passenger_count", F.col("passenger_count").cast("string"))
    try:
        sink.write_trips(conflicting, path, "append", DAY)
    except sink.SchemaConflictError:
        pass
    else:
        raise RuntimeError("an append with a conflicting column type was not refused")
    return sink.read_trips(spark, path, extra_columns=True)


def sink_file_row_cap(spark: SparkSession, tables_dir: str, cap: int = sink.DEFAULT_MAX_RECORDS_PER_FILE) -> DataFrame:
    """Write with at most ``cap`` rows per data file; one row per file with its row count."""
    trips = _store(spark, tables_dir)
    path = work_dir(spark, "row-cap")
    sink.write_trips(trips, path, "overwrite", DAY, max_records_per_file=cap)
    return sink.file_row_counts(spark, path)


def sink_skip_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty input in every mode: no table created, none changed, nothing raised."""
    trips = _store(spark, tables_dir)
    # No stored trip lacks a pickup time, so this is the table's schema without rows.
    empty = trips.where(F.col("pickup_datetime").isNull())
    fresh = work_dir(spark, "empty-new")
    existing = work_dir(spark, "empty-existing")
    sink.write_trips(trips, existing, "overwrite", DAY)
    for mode in ("overwrite", "append", "ignore", "errorifexists"):
        if sink.write_trips(empty, fresh, mode, DAY) or sink.table_exists(spark, fresh):
            raise RuntimeError(f"an empty {mode} write created a table")
        if sink.write_trips(empty, existing, mode, DAY):
            raise RuntimeError(f"an empty {mode} write changed a table")
    return sink.read_trips(spark, existing)
