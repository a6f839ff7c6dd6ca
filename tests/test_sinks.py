"""Write modes, layout and schema checks, row caps, compaction: small made-up tables."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import normalise

from cabflow.sinks import table as sink
from cabflow.sinks.compaction import compact_partitions
from cabflow.schema import TRIP_FIELDS

DAY = ["pickup_year", "pickup_month", "pickup_day"]


@pytest.fixture()
def store(spark, data_root):
    return sink.read_trips(spark, os.path.join(data_root, "sf0.001", "trip_store.parquet"))


def rows(df):
    return normalise(df.collect())


def test_overwrite_replaces_whole_table(spark, store, scratch):
    path = f"{scratch}/t"
    sink.write_trips(store, path, "overwrite", DAY)
    day = store.where(F.col("pickup_day") == 2)
    sink.write_trips(day, path, "overwrite", DAY)
    assert rows(sink.read_trips(spark, path)) == rows(day)


def test_append_keeps_duplicates(spark, store, scratch):
    path = f"{scratch}/t"
    sink.write_trips(store, path, "append", DAY)
    sink.write_trips(store, path, "append", DAY)
    assert rows(sink.read_trips(spark, path)) == normalise(store.collect() * 2)


def test_ignore_and_error_if_exists(spark, store, scratch):
    path = f"{scratch}/t"
    december = store.where(F.col("pickup_month") == 12)
    assert sink.write_trips(december, path, "errorifexists", DAY)
    assert not sink.write_trips(store, path, "ignore", DAY)
    with pytest.raises(sink.TableExistsError):
        sink.write_trips(store, path, "errorifexists", DAY)
    assert rows(sink.read_trips(spark, path)) == rows(december)


def test_layout_is_reused_and_enforced(spark, store, scratch):
    path = f"{scratch}/t"
    sink.write_trips(store, path, "overwrite", tuple(DAY))
    sink.write_trips(store, path, "append")  # no columns named: the table's layout is used
    assert sink.read_trips(spark, path).count() == 2 * store.count()
    with pytest.raises(sink.TableLayoutError):
        sink.write_trips(store, path, "append", ["vendor_id"])
    assert sink.read_trips(spark, path).count() == 2 * store.count()


def test_schema_evolution_and_conflict(spark, store, scratch, data_root):
    path = f"{scratch}/t"
    wide = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_store_wide.parquet"))
    sink.write_trips(store, path, "overwrite", DAY)
    sink.write_trips(wide, path, "append", DAY)
    back = sink.read_trips(spark, path, extra_columns=True)
    assert back.columns[-2:] == ["tip_amount", "payment_type"]
    assert back.where(F.col("tip_amount").isNotNull()).count() == wide.where(F.col("tip_amount").isNotNull()).count()
    assert sorted(r.payment_type for r in back.where(F.col("payment_type").isNotNull()).collect()) == sorted(
        r.payment_type for r in wide.where(F.col("payment_type").isNotNull()).collect()
    )
    before = back.count()
    with pytest.raises(sink.SchemaConflictError):
        sink.write_trips(wide.withColumn("passenger_count", F.col("passenger_count").cast("string")), path, "append", DAY)
    assert sink.read_trips(spark, path, extra_columns=True).count() == before


def test_row_cap(spark, scratch):
    df = spark.range(100).select(F.col("id").cast("int").alias("x")).coalesce(1)
    path = f"{scratch}/t"
    sink.write_trips(df, path, "overwrite", max_records_per_file=30)
    assert sorted(r.row_count for r in sink.file_row_counts(spark, path).collect()) == [10, 30, 30, 30]


def test_empty_input_does_nothing(spark, store, scratch):
    empty = store.where(F.lit(False))
    fresh, existing = f"{scratch}/fresh", f"{scratch}/existing"
    sink.write_trips(store, existing, "overwrite", DAY)
    for mode in ("overwrite", "append", "ignore", "errorifexists"):
        assert not sink.write_trips(empty, fresh, mode, DAY)
        assert not sink.table_exists(spark, fresh)
        assert not sink.write_trips(empty, existing, mode, DAY)
    assert rows(sink.read_trips(spark, existing)) == rows(store)


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        sink.read_trips(spark, f"{scratch}/nothing-here").count()


def test_compaction_keeps_rows_and_never_adds_files(spark, store, scratch):
    path = f"{scratch}/t"
    store.repartition(8).write.option("maxRecordsPerFile", 5).partitionBy(*DAY).parquet(path)
    before = {tuple(r[:3]): r.files for r in sink.partition_file_stats(spark, path, DAY).collect()}
    assert compact_partitions(spark, path, target_file_bytes=1 << 20) > 0
    after = {tuple(r[:3]): r.files for r in sink.partition_file_stats(spark, path, DAY).collect()}
    assert after.keys() == before.keys()
    assert all(after[k] <= before[k] for k in before)
    assert rows(sink.read_trips(spark, path)) == rows(store)
    compact_partitions(spark, path, target_file_bytes=1 << 20)
    assert rows(sink.read_trips(spark, path)) == rows(store)


def test_existing_empty_table_reads_as_empty(spark, store, scratch):
    from cabflow.plans.etl import summary_report, top_pickup_report

    path = f"{scratch}/t"
    # A partitioned write of no rows leaves a table folder without data files.
    store.where(F.lit(False)).write.partitionBy(*DAY).parquet(path)
    assert sink.read_trips(spark, path).count() == 0
    assert tuple(summary_report(spark, path, f"{scratch}/summary").first()) == (0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert top_pickup_report(spark, path, f"{scratch}/top").count() == 0
    with pytest.raises(ValueError):
        top_pickup_report(spark, path, f"{scratch}/top2", limit=0)


def test_compaction_takes_the_layout_from_the_table(spark, scratch):
    # Some days with one file and others with more, under a partition level beyond the day.
    rows = spark.range(40).selectExpr("id as x", "id % 3 as pickup_day", "concat('load-', id % 2) as load")
    for part in (rows, rows.where("pickup_day = 1")):
        part.coalesce(1).write.mode("append").partitionBy("pickup_day", "load").parquet(f"{scratch}/t")
    before = sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect()))
    with pytest.raises(sink.TableLayoutError):
        compact_partitions(spark, f"{scratch}/t", ["pickup_day"])
    assert compact_partitions(spark, f"{scratch}/t") == 2
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect())) == before
