"""Jobs that query the stored trip table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import analytics as A
from cabflow.plans.tables import STORE, read_table


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORE)


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven whole-table metrics over the stored trips."""
    return A.summary_stats(_store(spark, tables_dir))


def summary_stats_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary of the stored table with every row removed: one row of zeros.

    The rows are removed by a predicate no stored row satisfies (pickup time
    is never null), so the table is still scanned and its schema kept.
    """
    emptied = _store(spark, tables_dir).where(F.col("pickup_datetime").isNull())
    return A.summary_stats(emptied)


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per exact pickup pair."""
    return A.location_counts(_store(spark, tables_dir))


def locations_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pickup pair with its position in the busiest-first ranking."""
    return A.locations_by_count(_store(spark, tables_dir))


def top_pickup_locations(spark: SparkSession, tables_dir: str, limit: int = A.DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` busiest pickup pairs (1 to 100, default 10)."""
    return A.top_pickup_locations(_store(spark, tables_dir), limit)


def top_pickups_by_bounds(spark: SparkSession, tables_dir: str, limit: int = A.DEFAULT_LIMIT) -> DataFrame:
    """The busiest pickup points, for tables with very many points that rarely repeat."""
    return A.top_pickups_by_bounds(_store(spark, tables_dir), limit)


def results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary and the top-10 list as JSON text."""
    return A.results_json(_store(spark, tables_dir))


def first_and_last_day(trips: DataFrame) -> tuple[date, date]:
    """The earliest and latest pickup day present (one small aggregate)."""
    key = A.day_key(F.col("pickup_year"), F.col("pickup_month"), F.col("pickup_day"))
    row = trips.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if row is None or row["lo"] is None:
        today = date.today()
        return today, today

    def to_date(k: int) -> date:
        return date(k // 10000, (k // 100) % 100, k % 100)

    return to_date(row["lo"]), to_date(row["hi"])


def summary_for_date_range(
    spark: SparkSession, tables_dir: str, start: date | str | None = None, end: date | str | None = None
) -> DataFrame:
    """Summary over a range of pickup days; by default the first half of the stored days."""
    trips = _store(spark, tables_dir)
    if start is None or end is None:
        lo, hi = first_and_last_day(trips)
        start = start or lo
        end = end or date.fromordinal((lo.toordinal() + hi.toordinal()) // 2)
    return A.summary_for_date_range(trips, start, end)


def top_pickups_for_date_range(
    spark: SparkSession,
    tables_dir: str,
    start: date | str | None = None,
    end: date | str | None = None,
    limit: int = A.DEFAULT_LIMIT,
) -> DataFrame:
    """Top-N pickup pairs over a range of pickup days; by default the first half of the stored days."""
    A.check_limit(limit)
    trips = _store(spark, tables_dir)
    if start is None or end is None:
        lo, hi = first_and_last_day(trips)
        start = start or lo
        end = end or date.fromordinal((lo.toordinal() + hi.toordinal()) // 2)
    return A.top_pickups_for_date_range(trips, start, end, limit)


def partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored pickup day."""
    return A.partition_row_counts(_store(spark, tables_dir))


def distinct_pickup_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct exact pickup pairs."""
    return A.distinct_pickup_points(_store(spark, tables_dir))


def approx_distinct_pickup_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the distinct pickup pairs."""
    return A.approx_distinct_pickup_points(_store(spark, tables_dir))


def approx_top_pickup_locations(spark: SparkSession, tables_dir: str, k: int = A.DEFAULT_LIMIT) -> DataFrame:
    """Heavy-hitter pickup pairs with estimated counts, from a bounded-memory sketch."""
    return A.approx_top_pickup_locations(_store(spark, tables_dir), k)
