"""Jobs compared with independent SQL run in DuckDB over the same tables."""

import os

import pytest

from cabflow.plans import demand, raw, stored, upkeep
from cabflow.plans.sql import load

from helpers import assert_same_rows, duckdb_rows

CASES = [
    ("summary_stats", stored.summary_stats, False),
    ("summary_stats_empty", stored.summary_stats_empty, False),
    ("location_counts", stored.location_counts, False),
    ("locations_by_count", stored.locations_by_count, True),
    ("top_pickup_locations", stored.top_pickup_locations, True),
    ("summary_for_date_range", stored.summary_for_date_range, False),
    ("top_pickups_for_date_range", stored.top_pickups_for_date_range, True),
    ("partition_row_counts", stored.partition_row_counts, False),
    ("distinct_pickup_points", stored.distinct_pickup_points, False),
    ("cast_int", raw.cast_int, False),
    ("cast_double", raw.cast_double, False),
    ("source_csv", raw.source_csv, False),
    ("parse_timestamps", raw.parse_timestamps, False),
    ("date_parts", raw.date_parts, False),
    ("project_trip_columns", raw.project_trip_columns, False),
    ("drop_null_required", raw.drop_null_required, False),
    ("filter_positive_measures", raw.filter_positive_measures, False),
    ("filter_positive_duration", raw.filter_positive_duration, False),
    ("daily_summary_refresh", upkeep.daily_summary_refresh, False),
    ("repair_replayed_trips", upkeep.repair_replayed_trips, False),
    ("taxi_balance", demand.taxi_balance, False),
    ("taxis_in_use", demand.taxis_in_use, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, scale, name, job, ordered):
    tables = os.path.join(data_root, scale)
    df = job(spark, tables)
    if name == "locations_by_count":
        df = df.orderBy("position")
    actual = df.collect()
    expected = duckdb_rows(tables, load(name))
    assert_same_rows(actual, expected, ordered=ordered)
