"""Upkeep of the stored trip table: reloading and repairing days, and its daily summary."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.clean import clean_trips
from cabflow.plans.raw import source_csv
from cabflow.plans.tables import STORE, STORE_WIDE, read_table
from cabflow.schema import PARTITION_FIELDS, STORED_FIELDS
from cabflow.session import work_dir
from cabflow.sinks.daily_summary import add_to_daily_summary, daily_summary
from cabflow.sinks.table import append_load, read_trips, rewrite_days, write_trips


def _stored_table(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    """The stored trips as a table of their own, laid out by pickup day, for jobs that change it."""
    path = work_dir(spark, purpose)
    write_trips(read_table(spark, tables_dir, STORE).select(*STORED_FIELDS), path, "append", PARTITION_FIELDS)
    return path


def reload_days(spark: SparkSession, table: str, delivered: DataFrame, start: date, end: date) -> None:
    """Replace the pickup days from ``start`` to ``end`` that ``delivered`` (cleaned trips) has rows of.

    All other days stay as they are, also those in the range that the delivery lacks.
    """
    day = F.make_date(*PARTITION_FIELDS)
    rewrite_days(spark, table, lambda stored: delivered.where(day.between(F.lit(start), F.lit(end))))


def reload_trip_days(
    spark: SparkSession, tables_dir: str, start: date = date(2024, 1, 1), end: date = date(2024, 1, 31)
) -> DataFrame:
    """The stored table after the landed CSV lines have replaced its days in a range."""
    table = _stored_table(spark, tables_dir, "reload")
    reload_days(spark, table, clean_trips(source_csv(spark, tables_dir)), start, end)
    return read_trips(spark, table)


def one_row_per_trip(stored: DataFrame) -> DataFrame:
    """All rows of the days that hold a trip more than once, with one row left of each trip.

    A trip is what agrees in all stored columns; nulls agree, as do NaNs. Of
    columns beyond these, the row with the least values stays.
    """
    trips = stored.groupBy(*STORED_FIELDS)
    repeated = trips.agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(*PARTITION_FIELDS).distinct()
    # One row per day at most, however many trips there are.
    touched = stored.join(F.broadcast(repeated), list(PARTITION_FIELDS), "left_semi")
    others = [c for c in stored.columns if c not in STORED_FIELDS]
    if not others:
        return touched.dropDuplicates(list(STORED_FIELDS))
    return touched.groupBy(*STORED_FIELDS).agg(F.min(F.struct(*others)).alias("rest")).select(*STORED_FIELDS, "rest.*")


def repair_replayed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after trips that replayed appends had repeated are down to one row each."""
    table = _stored_table(spark, tables_dir, "repair")
    rewrite_days(spark, table, one_row_per_trip)
    return read_trips(spark, table)


def daily_summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary per pickup day, written from the stored trips and refreshed after an append."""
    table, summary = _stored_table(spark, tables_dir, "summarised"), work_dir(spark, "daily-summary")
    add_to_daily_summary(read_trips(spark, table), summary, "stored-trips")
    appended = read_table(spark, tables_dir, STORE_WIDE).select(*STORED_FIELDS)
    append_load(appended.hint("rebalance", *PARTITION_FIELDS), table, "later-trips")
    add_to_daily_summary(appended, summary, "later-trips")
    return daily_summary(spark, summary)
