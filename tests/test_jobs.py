"""The registered write and stream jobs, and records with inferred types."""

import os

from pyspark.sql import functions as F

from helpers import assert_same_rows

from cabflow.operators import analytics as A
from cabflow.plans import raw, sinks, streams
from cabflow.schema import STORED_FIELDS, TRIP_FIELDS
from cabflow.sources.records import payload_records


def test_write_jobs_leave_the_rows_of_their_mode(spark, tables):
    store = spark.read.parquet(os.path.join(tables, "trip_store.parquet")).select(*STORED_FIELDS)
    day = F.struct("pickup_year", "pickup_month", "pickup_day")
    latest = store.where(day == store.agg(F.max(day)).scalar()).collect()
    december = store.where("pickup_month = 12").collect()
    assert 0 < len(latest) < store.count() and december
    assert_same_rows(sinks.sink_append(spark, tables).collect(), store.unionAll(store).collect())
    assert_same_rows(sinks.sink_overwrite(spark, tables).collect(), latest)
    assert_same_rows(sinks.sink_ignore(spark, tables).collect(), december)
    assert_same_rows(sinks.sink_error_if_exists(spark, tables).collect(), december)


def test_stream_counts_equal_those_of_full_batches(spark, tables):
    full = raw.count_batches(spark, tables).where(~F.col("pending")).select("seq")
    stored = raw.gated_clean_trips(spark, tables).join(full, "seq").drop("seq").persist()
    assert stored.count()
    assert_same_rows(streams.stream_late_data(spark, tables).collect(), A.partition_row_counts(stored).collect())
    assert_same_rows(streams.stream_location_counts(spark, tables).collect(), A.location_counts(stored).collect())


def test_records_take_their_types_from_the_values(spark):
    # Bodies made up for this test, two of them deliberately broken.
    bodies = [
        '{"vendor_id": 1, "trip_distance": 2.5, "total_amount": 7, "pickup_datetime": "2024-01-03T08:00:00Z"}',
        '{"vendor_id": 2, "trip_distance": 3, "total_amount": 8.25, "extra": [1]}',
        "[1, 2]", '{"vendor_id": 3', None,
    ]
    got = payload_records(spark.createDataFrame(list(enumerate(bodies)), "seq long, payload string"))
    types = {f.name: f.dataType.simpleString() for f in got.schema.fields}
    assert list(types) == ["seq", *TRIP_FIELDS]
    assert (types["vendor_id"], types["trip_distance"], types["total_amount"]) == ("bigint", "double", "double")
    assert types["pickup_datetime"] == types["passenger_count"] == "string"
    values = got.orderBy("seq").select("seq", "vendor_id", "trip_distance", "total_amount", "pickup_datetime").collect()
    assert [tuple(r) for r in values] == [(0, 1, 2.5, 7.0, "2024-01-03T08:00:00Z"), (1, 2, 3.0, 8.25, None)]
