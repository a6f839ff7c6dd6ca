"""Synthetic trips with the distribution of the ingest traffic generator.

Rows come from ``spark.range``; every field is drawn from a hash of (seed,
field, row id), so the output is the same for any number of partitions or
executors and the generator scales like any other Spark source. Draws are
uniform and independent; integer ranges are inclusive:

* pickup: ``anchor`` minus 0-300 whole seconds; dropoff: pickup plus 5-45
  whole minutes;
* vendor 1 or 2; passengers 1-6;
* distance 0.5-10.0 miles and amount 5.0-80.0 dollars, two decimals;
* longitudes -74.01 to -73.93 and latitudes 40.70 to 40.80, rounded to
  ``coordinate_decimals`` (6 in the original traffic; fewer decimals make
  pickup points repeat, which is what top-N needs to be interesting).

Every generated row passes both the ingest gate and the cleaner.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schema import TRIP_FIELDS

_TWO_53 = float(2**53)


def _uniform(seed: int, field: str) -> Column:
    """A draw in [0, 1) from a hash of (seed, field, id)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(field), F.col("id"))
    return F.pmod(h, F.lit(2**53)).cast(T.DoubleType()) / F.lit(_TWO_53)


def _int_between(seed: int, field: str, low: int, high: int) -> Column:
    return (F.lit(low) + F.floor(_uniform(seed, field) * F.lit(high - low + 1))).cast(T.IntegerType())


def _between(seed: int, field: str, low: float, high: float, decimals: int) -> Column:
    return F.round(F.lit(low) + _uniform(seed, field) * F.lit(high - low), decimals)


def generate_trips(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    anchor: datetime | None = None,
    coordinate_decimals: int = 6,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` synthetic trips: ``seq`` and the ten typed trip fields."""
    anchor = anchor or datetime(2024, 1, 15, 12, 0, tzinfo=timezone.utc)
    if anchor.tzinfo is None:
        anchor = anchor.replace(tzinfo=timezone.utc)
    anchor_micros = int(anchor.timestamp() * 1_000_000)
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(0, rows)
    pickup_micros = F.lit(anchor_micros) - _int_between(seed, "pickup", 0, 300).cast("long") * 1_000_000
    dropoff_micros = pickup_micros + _int_between(seed, "duration", 5, 45).cast("long") * 60_000_000
    d = coordinate_decimals
    return base.select(
        F.col("id").alias("seq"),
        _int_between(seed, "vendor", 1, 2).alias("vendor_id"),
        F.timestamp_micros(pickup_micros).alias("pickup_datetime"),
        F.timestamp_micros(dropoff_micros).alias("dropoff_datetime"),
        _int_between(seed, "passengers", 1, 6).alias("passenger_count"),
        _between(seed, "distance", 0.5, 10.0, 2).alias("trip_distance"),
        _between(seed, "pickup_lon", -74.01, -73.93, d).alias("pickup_longitude"),
        _between(seed, "pickup_lat", 40.70, 40.80, d).alias("pickup_latitude"),
        _between(seed, "dropoff_lon", -74.01, -73.93, d).alias("dropoff_longitude"),
        _between(seed, "dropoff_lat", 40.70, 40.80, d).alias("dropoff_latitude"),
        _between(seed, "amount", 5.0, 80.0, 2).alias("total_amount"),
    )


def to_payloads(trips: DataFrame) -> DataFrame:
    """Trips as ingest request bodies: seq, received_at (the pickup) and payload JSON."""
    body = F.to_json(
        F.struct(*TRIP_FIELDS),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "ignoreNullFields": "false"},
    )
    return trips.select("seq", F.col("pickup_datetime").alias("received_at"), body.alias("payload"))
