"""Loads that are added once, days that are replaced, and the summary per day."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, normalise

from cabflow.operators.clean import clean_trips
from cabflow.plans import raw, streams, upkeep
from cabflow.schema import PARTITION_FIELDS, STORED_FIELDS
from cabflow.sinks import loads
from cabflow.sinks import table as sink
from cabflow.sinks.compaction import compact_partitions
from cabflow.sinks.daily_summary import add_to_daily_summary, daily_summary


@pytest.fixture(scope="module")
def store(spark, tables):
    return spark.read.parquet(os.path.join(tables, "trip_store.parquet")).select(*STORED_FIELDS).persist()


def rows(df):
    return normalise(df.collect())


def test_a_load_is_added_once_and_whole(spark, store, scratch):
    path = f"{scratch}/t"
    assert sink.append_load(store, path, "monday")
    assert not sink.append_load(store, path, "monday")

    def half(df, path):
        sink.write_days(df.limit(100), path)
        raise RuntimeError("made-up failure after some rows")

    with pytest.raises(RuntimeError, match="made-up"):
        sink.append_load(store, path, "tuesday", write=half)
    assert spark.read.parquet(path).count() == store.count() + 100
    assert rows(sink.read_trips(spark, path)) == rows(store)
    # What may still be going on keeps compaction away, until someone says otherwise.
    with pytest.raises(loads.TableBusyError):
        compact_partitions(spark, path)
    assert sink.append_load(store, path, "tuesday")
    compact_partitions(spark, path)
    assert rows(sink.read_trips(spark, path)) == rows(store.unionAll(store))
    assert not sink.append_load(store, path, "monday")


def test_loads_and_rewrites_wait_for_each_other(spark, store, scratch, monkeypatch):
    monkeypatch.setattr(loads, "PATIENCE", 0)
    log = loads.LoadLog(spark, f"{scratch}/t")
    with log.rewriting():
        with pytest.raises(loads.TableBusyError):
            log.add("late", lambda writing: None)
        with pytest.raises(loads.TableBusyError), log.rewriting():
            pass
    with log.appending(), pytest.raises(loads.TableBusyError), log.rewriting():
        pass
    assert log.add("late", lambda writing: None, "a note\nof two lines")
    assert log.note("late") == "a note\nof two lines" and log.unfinished() == []


def test_columns_are_learnt_without_opening_data_files(spark, store, scratch):
    path = f"{scratch}/t"
    sink.write_trips(store, path, "append", PARTITION_FIELDS)
    sink.write_trips(store.withColumn("tip", F.lit(1.5)), path, "append")
    assert sink.read_table(spark, path).schema["tip"].dataType.simpleString() == "double"
    with pytest.raises(sink.SchemaConflictError):
        sink.write_trips(store.withColumn("tip", F.lit("much")), path, "append")
    # A table that others wrote has no list of columns until the first append.
    store.write.partitionBy(*PARTITION_FIELDS).parquet(f"{scratch}/other")
    assert sink.kept_schema(spark, f"{scratch}/other") is None
    sink.write_trips(store, f"{scratch}/other", "append")
    assert set(sink.kept_schema(spark, f"{scratch}/other").names) == set(STORED_FIELDS)
    assert sink.read_trips(spark, f"{scratch}/other").count() == 2 * store.count()


def test_reload_replaces_delivered_days_only(spark, tables, store):
    delivered = clean_trips(raw.source_csv(spark, tables))
    day = F.make_date(*PARTITION_FIELDS)
    new = delivered.where(day.between(F.lit(date(2024, 1, 5)), F.lit(date(2024, 1, 9))))
    kept = store.join(new.select(*PARTITION_FIELDS).distinct(), list(PARTITION_FIELDS), "left_anti").select(*STORED_FIELDS)
    got = upkeep.reload_trip_days(spark, tables, date(2024, 1, 5), date(2024, 1, 9)).collect()
    assert_same_rows(got, new.unionByName(kept).collect())


def test_repair_touches_repeated_days_only(spark, store, scratch):
    path = f"{scratch}/t"
    one = store.dropDuplicates().withColumn("tip", F.lit(1.0))
    sink.write_trips(one, path, "append", PARTITION_FIELDS)
    sink.write_trips(one.where("pickup_day = 7").withColumn("tip", F.lit(2.0)), path, "append")
    files = lambda: {r.path for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).where("pickup_day != 7").select("path").collect()}
    before = files()
    for _ in range(2):
        sink.rewrite_days(spark, path, upkeep.one_row_per_trip)
        assert rows(sink.read_trips(spark, path, extra_columns=True)) == rows(one)
    assert files() == before


def test_daily_summary_counts_each_load_once(spark, store, scratch):
    path = f"{scratch}/summary"
    with pytest.raises(ValueError):
        daily_summary(spark, path)
    parts = store.randomSplit([0.2, 0.5, 0.3], seed=1)
    for i in (0, 1, 1, 2, 0):
        add_to_daily_summary(parts[i], path, f"part-{i}")
    add_to_daily_summary(store, f"{scratch}/fresh", "all")
    assert_same_rows(daily_summary(spark, path).collect(), daily_summary(spark, f"{scratch}/fresh").collect())


def test_replayed_dead_letters_and_the_pending_tail(spark, tables):
    replayed = streams.dead_letter_replay(spark, tables, fail=(0, 2)).collect()
    expected = raw.batch_row_counts(spark, tables).collect()
    assert {(r.batch_id, r.rows) for r in replayed} == {(r.batch_id, r.rows_kept) for r in expected}
    assert {r.batch_id for r in replayed if r.first_outcome == "dead_letter"} == {0, 2}
    assert {r.outcome for r in replayed} == {"stored"}
    pending = raw.count_batches(spark, tables).where("pending").select("seq")
    held = raw.accepted_trips(spark, tables).join(pending, "seq")
    assert_same_rows(streams.stream_pending_tail(spark, tables).collect(), held.collect())
