"""Rollups of what the ingest stream stored: location counts and summary sums, merged in levels.

Each load leaves a small rollup. Every ``FAN`` triggers of a stream, theirs are
merged into one of the next level, every ``FAN`` of these into one above, and so
on. A reader takes the largest that there are, so the number of rollups it opens
grows with the logarithm of the triggers. Merging the last trigger's rollup again
gives the same rollup.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.analytics import location_counts, merged_sums, partial_sums
from cabflow.sinks.table import list_folders

FAN = 16
SUMS = "trips long, distance_sum double, distance_max double, amount_sum double, passenger_rows long, passenger_sum long"
LOCATIONS = "pickup_latitude double, pickup_longitude double, trip_count long"


def merged_locations(parts: DataFrame) -> DataFrame:
    return parts.groupBy("pickup_latitude", "pickup_longitude").agg(F.sum("trip_count").cast("long").alias("trip_count"))


def write_rollups(stored: DataFrame, locations: str, summary: str, load: str) -> None:
    """Write the rollups of the rows that one load stored, in place of earlier ones of this load."""
    location_counts(stored).write.mode("overwrite").parquet(f"{locations}/0/{load}")
    stored.agg(*partial_sums()).write.mode("overwrite").parquet(f"{summary}/0/{load}")


def merge_level(
    spark: SparkSession, path: str, stream: str, trigger: int, schema: str, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """After a trigger of a stream, write the merged rollups that it completes."""
    level, number = 1, trigger + 1
    while number % FAN == 0:
        number //= FAN
        below = [f"{stream}-{i:012d}" for i in range((number - 1) * FAN, number * FAN)]
        # Triggers that stored nothing left no rollup.
        found = [f"{path}/{level - 1}/{x}" for x in sorted(set(below).intersection(list_folders(spark, f"{path}/{level - 1}")))]
        if found:
            merged = merge(spark.read.schema(schema).parquet(*found))
            merged.write.mode("overwrite").parquet(f"{path}/{level}/{stream}-{number - 1:012d}")
        level += 1


def merge_rollups(spark: SparkSession, locations: str, summary: str, stream: str, trigger: int) -> None:
    merge_level(spark, locations, stream, trigger, LOCATIONS, merged_locations)
    merge_level(spark, summary, stream, trigger, SUMS, lambda parts: parts.agg(*merged_sums()))


def largest(spark: SparkSession, path: str) -> list[str]:
    """The fewest rollups that hold everything stored."""
    levels = {int(x): list_folders(spark, f"{path}/{x}") for x in list_folders(spark, path)}
    blocks = {(level, name) for level, names in levels.items() for name in names}

    def covered(level: int, name: str) -> bool:
        stream, number, *replayed = name.split("-")
        above = ((high, f"{stream}-{int(number) // FAN ** (high - level):012d}") for high in levels if high > level)
        return not replayed and any(x in blocks for x in above)

    return [f"{path}/{level}/{name}" for level, name in sorted(blocks) if not covered(level, name)]


def read_rollups(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rollups that together hold everything stored; none before anything is."""
    paths = largest(spark, path)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
