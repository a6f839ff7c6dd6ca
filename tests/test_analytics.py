"""Summary, rankings, JSON export and sketches on small made-up trip tables."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from cabflow.operators import analytics as A
from cabflow.schema import STORED_SCHEMA


def trips(spark, points, passengers=1):
    rows = []
    for i, (lat, lon) in enumerate(points):
        rows.append((1, None, None, passengers, 1.0 + i, -73.9, lat, lon, 40.7, 10.0 + i, 2024, 1, 1, 0))
    schema = STORED_SCHEMA
    df = spark.createDataFrame(rows, "vendor_id int, pickup_datetime timestamp, dropoff_datetime timestamp, "
                               "passenger_count int, trip_distance double, pickup_longitude double, "
                               "lat double, lon double, dropoff_latitude double, total_amount double, "
                               "pickup_year int, pickup_month int, pickup_day int, pickup_hour int")
    return df.select(
        "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
        F.col("lon").alias("pickup_longitude"), F.col("lat").alias("pickup_latitude"),
        F.col("pickup_longitude").alias("dropoff_longitude"), "dropoff_latitude", "total_amount",
        "pickup_year", "pickup_month", "pickup_day", "pickup_hour",
    ).select(*[f.name for f in schema.fields])


ODD_POINTS = [
    (40.7, -73.9), (40.7, -73.9), (float("nan"), 1.0), (float("nan"), 1.0), (None, 1.0), (None, 1.0),
    (0.0, 2.0), (-0.0, 2.0), (None, None), (40.8, -73.9), (40.6, -73.9), (40.6, None),
]


def test_location_pair_rules(spark):
    counts = {(r.pickup_latitude, r.pickup_longitude): r.trip_count
              for r in A.location_counts(trips(spark, ODD_POINTS)).collect()}
    assert counts[(40.7, -73.9)] == 2
    assert counts[(None, 1.0)] == 2
    assert counts[(0.0, 2.0)] == 2
    assert sum(v for k, v in counts.items() if k[0] is not None and math.isnan(k[0])) == 2
    assert sum(counts.values()) == len(ODD_POINTS)
    assert A.distinct_pickup_points(trips(spark, ODD_POINTS)).first().distinct_points == len(counts)


def test_top_locations_order_and_prefix(spark):
    df = trips(spark, ODD_POINTS)
    full = [tuple(r) for r in A.locations_by_count(df).orderBy("position").collect()]
    ranks = [(r[1], r[2], r[3]) for r in full]
    for k in range(1, len(ranks) + 1):
        top = [tuple(r) for r in A.top_pickup_locations(df, k).collect()]
        assert [(repr(a), repr(b), c) for a, b, c in top] == [(repr(a), repr(b), c) for a, b, c in ranks[:k]]
    # count 2 first; then by latitude ascending with NaN after numbers and null last
    lats = [r[0] for r in ranks if r[2] == 2]
    assert lats[0] == 0.0 and lats[1] == 40.7 and math.isnan(lats[2]) and lats[3] is None


@pytest.mark.parametrize("limit", [0, 101, -1, 2.5, True])
def test_limit_is_checked(spark, limit):
    with pytest.raises(ValueError):
        A.top_pickup_locations(trips(spark, ODD_POINTS), limit)


def test_summary_of_empty_and_null_passenger_tables(spark):
    df = trips(spark, ODD_POINTS)
    empty = A.summary_stats(df.where(F.lit(False))).first()
    assert tuple(empty) == (0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    no_passengers = A.summary_stats(df.withColumn("passenger_count", F.lit(None).cast("int"))).first()
    assert no_passengers.total_trips == len(ODD_POINTS) and no_passengers.average_passengers is None
    assert A.top_pickup_locations(df.where(F.lit(False))).count() == 0


def test_results_json_shape(spark):
    df = trips(spark, ODD_POINTS).withColumn("passenger_count", F.lit(None).cast("int"))
    row = A.results_json(df).first()
    summary = json.loads(row.summary_json)
    assert list(summary) == ["total_trips", "total_distance", "average_distance", "max_distance",
                             "total_revenue", "average_fare", "average_passengers"]
    assert summary["average_passengers"] is None and summary["total_trips"] == len(ODD_POINTS)
    top = json.loads(row.top_locations_json)
    assert [list(x) for x in top][0] == ["pickup_latitude", "pickup_longitude", "trip_count"]
    assert [x["trip_count"] for x in top] == sorted((x["trip_count"] for x in top), reverse=True)


def test_sketches_within_bounds(spark, data_root):
    store = spark.read.parquet(os.path.join(data_root, "sf0.01", "trip_store.parquet"))
    exact = A.distinct_pickup_points(store).first().distinct_points
    approx = A.approx_distinct_pickup_points(store).first().approx_points
    assert abs(approx - exact) <= 0.05 * exact
    n = store.count()
    counts = {(r.pickup_latitude, r.pickup_longitude): r.trip_count for r in A.location_counts(store).collect()}
    top = A.approx_top_pickup_locations(store, 10).collect()
    assert len(top) <= 10
    for r in top:
        assert abs(r.trip_count_estimate - counts[(r.pickup_latitude, r.pickup_longitude)]) <= 0.001 * n
    kth = sorted(counts.values(), reverse=True)[9]
    chosen = {(r.pickup_latitude, r.pickup_longitude) for r in top}
    for pair, c in counts.items():
        if c > kth + 2 * 0.001 * n:
            assert pair in chosen
        if c < kth - 2 * 0.001 * n:
            assert pair not in chosen


def test_date_range_adds_up(spark, data_root):
    store = spark.read.parquet(os.path.join(data_root, "sf0.01", "trip_store.parquet"))
    a = A.summary_for_date_range(store, "2023-01-01", "2024-01-10").first()
    b = A.summary_for_date_range(store, "2024-01-11", "2025-12-31").first()
    whole = A.summary_stats(store).first()
    assert a.total_trips + b.total_trips == whole.total_trips
    assert math.isclose(a.total_revenue + b.total_revenue, whole.total_revenue, rel_tol=1e-9)


def test_distinct_estimate_ignores_split_and_order(spark, data_root):
    store = spark.read.parquet(os.path.join(data_root, "sf0.01", "trip_store.parquet"))
    one = A.approx_distinct_pickup_points(store.coalesce(1)).first().approx_points
    many = A.approx_distinct_pickup_points(store.repartition(13)).first().approx_points
    sorted_input = A.approx_distinct_pickup_points(store.orderBy("pickup_longitude")).first().approx_points
    assert one == many == sorted_input


@pytest.mark.parametrize("limit, classes", [(10, 1 << 16), (10, 8), (1, 64), (100, 512)])
def test_top_pickups_by_bounds_are_those_of_the_full_count(spark, limit, classes):
    pairs = [(float(i % 7), float(i % 11)) for i in range(900)] + [(float(i), -1.0) for i in range(400)]
    pairs += [(None, 1.0)] * 40 + [(float("nan"), 1.0)] * 40 + [(0.0, 50.0), (-0.0, 50.0)] * 30
    trips = spark.createDataFrame(pairs, "pickup_latitude double, pickup_longitude double")
    for table in (trips, trips.limit(3), trips.limit(0)):
        expected = A.top_pickup_locations(table, limit).collect()
        assert repr(A.top_pickups_by_bounds(table, limit, classes).collect()) == repr(expected)
