"""A table of summary metrics per pickup day, kept current while trips are appended.

Each refresh reads the appended trips only and merges their sums with those of
the days so far, so its cost follows what is new, and a late trip changes its own
day however old that is. The summary has one row per day; a refresh writes all of
them as a new version, which readers see once it is complete. Each load counts
once, also if its refresh is repeated. Refreshes run one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators.analytics import merged_sums, metrics_of_sums, partial_sums
from cabflow.schema import PARTITION_FIELDS
from cabflow.sinks.loads import LoadLog
from cabflow.sinks.table import list_folders


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions, oldest first."""
    hidden = set(LoadLog(spark, path).unfinished())
    return [x for x in list_folders(spark, path) if x.partition("-")[2] not in hidden]


def add_to_daily_summary(trips: DataFrame, path: str, load: str) -> bool:
    """Count the trips of one load in the summary at ``path``, once; False if they were counted before."""
    spark = trips.sparkSession

    def write(writing: str) -> None:
        sums = trips.groupBy(*PARTITION_FIELDS).agg(*partial_sums())
        done, number = _versions(spark, path), len(list_folders(spark, path))
        if done:
            before = spark.read.parquet(f"{path}/{done[-1]}")
            sums = before.unionByName(sums).groupBy(*PARTITION_FIELDS).agg(*merged_sums())
        sums.coalesce(1).write.parquet(f"{path}/{number:09d}-{writing}")

    return LoadLog(spark, path).add(load, write)


def daily_summary(spark: SparkSession, path: str) -> DataFrame:
    """One row per pickup day that holds trips: the day and the seven summary metrics. A missing summary is an error."""
    versions = _versions(spark, path)
    if not versions:
        raise ValueError(f"no summary at {path}")
    return spark.read.parquet(f"{path}/{versions[-1]}").select(*PARTITION_FIELDS, *metrics_of_sums())
