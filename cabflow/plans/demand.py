"""Jobs on the demand for taxis, of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import clean, demand, gate
from cabflow.plans.raw import gated_clean_trips
from cabflow.plans.tables import PAYLOADS, STORE, read_table
from cabflow.schema import PARTITION_FIELDS


def taxi_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that leave and reach each area by hour of day, from the stored trips."""
    return demand.taxi_balance(read_table(spark, tables_dir, STORE))


def taxis_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours driven and most trips at once per day, from the stored trips."""
    return demand.taxis_in_use(read_table(spark, tables_dir, STORE))


def pickup_hotspots(spark: SparkSession, tables_dir: str, factor: float = 2) -> DataFrame:
    """Areas where stored pickups concentrate."""
    return demand.pickup_hotspots(read_table(spark, tables_dir, STORE), factor)


def pickup_day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the trips of each pickup day had arrived, from the payloads that pass gate and cleaner."""
    accepted = gate.accepted_trips(read_table(spark, tables_dir, PAYLOADS), keep=("received_at",))
    kept = clean.clean_typed(accepted, keep=("received_at",))
    return demand.day_completeness(kept.select(F.make_date(*PARTITION_FIELDS).alias("pickup_date"), "received_at"))


def fare_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The amount charged on each incoming trip beside what stored trips of its kind cost."""
    checked = demand.expected_amounts(read_table(spark, tables_dir, STORE), gated_clean_trips(spark, tables_dir))
    return checked.select("seq", "total_amount", "expected_amount")
