"""The synthetic trip source: reproducible, in range, and accepted by gate and cleaner."""

from pyspark.sql import functions as F

from cabflow.operators import clean, gate
from cabflow.sources.generate import generate_trips, to_payloads

from helpers import normalise


def test_same_rows_for_any_partitioning(spark):
    a = generate_trips(spark, 500, seed=7, partitions=1)
    b = generate_trips(spark, 500, seed=7, partitions=9)
    assert normalise(a.collect()) == normalise(b.collect())
    assert normalise(generate_trips(spark, 50, seed=8).collect()) != normalise(a.limit(50).collect())


def test_ranges(spark):
    df = generate_trips(spark, 2000, seed=1)
    r = df.agg(
        F.min("vendor_id"), F.max("vendor_id"), F.min("passenger_count"), F.max("passenger_count"),
        F.min("trip_distance"), F.max("trip_distance"), F.min("pickup_latitude"), F.max("pickup_latitude"),
        F.min("total_amount"), F.max("total_amount"),
        F.min(F.unix_seconds("dropoff_datetime") - F.unix_seconds("pickup_datetime")),
        F.max(F.unix_seconds("dropoff_datetime") - F.unix_seconds("pickup_datetime")),
    ).first()
    assert (r[0], r[1], r[2], r[3]) == (1, 2, 1, 6)
    assert 0.5 <= r[4] and r[5] <= 10.0 and 40.70 <= r[6] and r[7] <= 40.80 and 5.0 <= r[8] and r[9] <= 80.0
    assert 5 * 60 <= r[10] and r[11] <= 45 * 60


def test_generated_payloads_pass_gate_and_cleaner(spark):
    payloads = to_payloads(generate_trips(spark, 300, seed=3))
    assert gate.accepted_trips(payloads).count() == 300
    assert clean.clean_trips(gate.accepted_trips(payloads), keep=("seq",)).count() == 300
