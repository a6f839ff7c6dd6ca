"""Live analytics over the ingest stream's stored batches.

The stream writes, per micro-batch, a rollup of the rows it stored: trip
counts per pickup pair and the summary's partial sums. Combining them (:mod:`cabflow.streaming.rollups`) gives the same answers as the batch queries over the
stored table at that moment, while each micro-batch only aggregates its own
rows. Pending (unreleased) rows never appear, since rollups cover stored
rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators.analytics import check_limit, merged_sums, metrics_of_sums, rank_order
from cabflow.streaming.ingest import IngestLayout
from cabflow.streaming.rollups import LOCATIONS, SUMS, merged_locations, read_rollups


def live_summary(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The seven summary metrics over the rows stored so far (zeros before any)."""
    parts = read_rollups(spark, layout.live_summary, SUMS)
    return parts.agg(*merged_sums()).select(*metrics_of_sums())


def live_location_counts(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Trips per exact pickup pair over the rows stored so far."""
    return merged_locations(read_rollups(spark, layout.live_locations, LOCATIONS))


def live_top_pickups(spark: SparkSession, layout: IngestLayout, limit: int = 10) -> DataFrame:
    """The ``limit`` busiest pickup pairs over the rows stored so far."""
    check_limit(limit)
    return live_location_counts(spark, layout).orderBy(*rank_order()).limit(limit)
