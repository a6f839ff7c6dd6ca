"""Demand for taxis against plain Python, on whole tables and on trips made up for these tests."""

import datetime as dt
import os
from collections import Counter
from statistics import median

import pytest

from helpers import assert_same_rows

from cabflow.operators import demand as D
from cabflow.plans import demand, raw

UTC = dt.timezone.utc


def plain_hotspots(trips, factor):
    inside = [(a, b) for a, b in trips if a is not None and b is not None and -90 <= a <= 90 and -180 <= b <= 180]
    cells = {}
    for a, b in inside:
        cells.setdefault((round(a * 1e6) // 1000, round(b * 1e6) // 1000), []).append((a, b))
    busy = {c for c, p in cells.items() if len(p) >= factor * len(inside) / len(cells)}
    out = []
    while busy:
        todo, spot = [min(busy)], []
        while todo:
            c = todo.pop()
            if c in busy:
                busy.remove(c)
                spot.append(c)
                todo += [(c[0] + i, c[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        points = [p for c in spot for p in cells[c]]
        means = [sum(x) / len(points) for x in zip(*points)]
        out.append((*min(spot), len(spot), len(points), *means))
    return out


@pytest.mark.parametrize("factor", [2, 0.1])
def test_hotspots(spark, tables, factor):
    store = spark.read.parquet(os.path.join(tables, "trip_store.parquet"))
    points = [tuple(r) for r in store.select("pickup_latitude", "pickup_longitude").collect()]
    assert_same_rows(demand.pickup_hotspots(spark, tables, factor).collect(), plain_hotspots(points, factor))


def test_a_long_chain_is_one_hotspot(spark):
    chain = [(-0.0005 + 0.001 * i, 0.001 * abs(i % 40 - 20)) for i in range(200)]
    trips = spark.createDataFrame(chain + [(float("nan"), 0.0), (None, 1.0), (95.0, 0.0)], "pickup_latitude double, pickup_longitude double")
    rows = D.pickup_hotspots(trips, 1).collect()
    assert_same_rows(rows, plain_hotspots(chain, 1))
    assert len(rows) == 1 and D.pickup_hotspots(trips.limit(0)).collect() == []


def test_arrival_of_pickup_days(spark, tables):
    seqs = raw.gated_clean_trips(spark, tables).select("seq", "pickup_year", "pickup_month", "pickup_day")
    received = spark.read.parquet(os.path.join(tables, "trip_payloads.parquet")).select("seq", "received_at")
    days = {}
    for r in seqs.join(received, "seq").collect():
        days.setdefault(dt.date(r.pickup_year, r.pickup_month, r.pickup_day), []).append(r.received_at)
    expected = [(day, len(t), sorted(t)[len(t) - len(t) // 100 - 1], max(t)) for day, t in days.items()]
    assert_same_rows(demand.pickup_day_completeness(spark, tables).collect(), expected)


def test_place_of_the_sought_arrival(spark):
    at = lambda m: dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=m)
    for minutes in ([*range(300)], [5] * 150 + [500] * 3, [0] * 99 + [70], [1] * 100, [3]):
        rows = spark.createDataFrame([(dt.date(2024, 1, 1), at(m)) for m in minutes], "pickup_date date, received_at timestamp")
        got = D.day_completeness(rows).first()
        n = len(minutes)
        assert got.trips == n and got.complete_at.timestamp() == at(sorted(minutes)[n - n // 100 - 1]).timestamp()


def test_trips_under_way(spark):
    at = lambda h: dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=h)
    trips = [(at(23), at(25)), (at(23.5), at(24)), (at(24), at(24.5)), (at(30), at(31)), (at(31), at(32)), (at(5), at(5)), (at(9), at(8)), (at(47), at(97))]
    got = {r.day.day: (r.taxi_hours, r.peak_trips, r.peak_at.timestamp()) for r in
           D.taxis_in_use(spark.createDataFrame(trips, "pickup_datetime timestamp, dropoff_datetime timestamp")).collect()}
    when = lambda h: at(h).timestamp()
    assert got == {1: (1.5, 2, when(23.5)), 2: (4.5, 2, when(24)), 3: (24.0, 1, when(48)), 4: (24.0, 1, when(72)), 5: (1.0, 1, when(96))}


def test_fares(spark, tables):
    rows = demand.fare_check(spark, tables).collect()
    assert Counter(r.seq for r in rows) == Counter(r.seq for r in raw.gated_clean_trips(spark, tables).select("seq").collect())
    amounts = [r.total_amount for r in spark.read.parquet(os.path.join(tables, "trip_store.parquet")).select("total_amount").collect()]
    middle = median(amounts)
    finite = [r for r in rows if r.total_amount < float("inf")]
    error = sum(abs(r.expected_amount - r.total_amount) for r in finite)
    assert error <= 0.7 * sum(abs(middle - r.total_amount) for r in finite)
    assert all(0 < r.expected_amount < 1e7 for r in rows)
    odd = spark.createDataFrame([(float("inf"),), (float("nan"),), (-1.0,), (1e300,), (None,)], "trip_distance double")
    store = spark.read.parquet(os.path.join(tables, "trip_store.parquet"))
    assert all(0 < r.expected_amount < 1e7 for r in D.expected_amounts(store, odd).collect())
    assert {r.expected_amount for r in D.expected_amounts(store.limit(0), odd).collect()} == {None}
