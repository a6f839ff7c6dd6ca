"""The ingest stream against its batch equivalent, across restarts, failures and replays."""

import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import normalise

from cabflow.operators import analytics as A
from cabflow.operators import clean, gate
from cabflow.operators.batching import count_batches
from cabflow.operators.clean import clean_trips
from cabflow.plans.etl import load_json_payloads
from cabflow.schema import PARTITION_FIELDS
from cabflow.sinks.compaction import compact_partitions
from cabflow.sinks.table import TableLayoutError, partition_file_stats, read_trips, write_trips
from cabflow.streaming import ingest, landing, live
from cabflow.streaming.landing import LandingBatch, run_csv_landing


def made_up_payloads(spark, start, n):
    """Payload rows made up for these tests; every seventh is refused, every ninth drops."""
    rows = []
    for seq in range(start, start + n):
        record = {
            "vendor_id": 1 + seq % 2,
            "pickup_datetime": f"2024-01-{1 + seq % 28:02d}T10:00:00Z",
            "dropoff_datetime": f"2024-01-{1 + seq % 28:02d}T{'10:00:00' if seq % 9 == 0 else '10:20:00'}Z",
            "passenger_count": 1 + seq % 4,
            "trip_distance": 1.5,
            "pickup_longitude": -73.98 - (seq % 5) / 1000,
            "pickup_latitude": 40.75,
            "dropoff_longitude": -73.9,
            "dropoff_latitude": 40.7,
            "total_amount": 10.0 if seq % 7 else -1.0,
        }
        rows.append((seq * 10, None, json.dumps(record)))
    return spark.createDataFrame(rows, "seq long, received_at timestamp, payload string")


def land(df, folder):
    df.coalesce(1).write.mode("overwrite").parquet(folder)


def expected_table(payloads):
    accepted = gate.accepted_trips(payloads)
    batched = count_batches(accepted).where(~F.col("pending"))
    return clean.clean_typed(batched.select(*accepted.columns)).select(*clean.STORED_FIELDS)


def rows(df):
    return normalise(df.collect())


def test_stream_equals_batch_and_restart_resumes(spark, scratch):
    first, second = made_up_payloads(spark, 0, 150), made_up_payloads(spark, 150, 330)
    root, landing = f"{scratch}/ingest", f"{scratch}/landing"
    land(first, f"{landing}/a")
    layout = ingest.run_ingest(spark, landing, root)
    assert ingest.stored_trips(spark, layout).count() == 0  # fewer than 200 accepted: all pending
    assert ingest.pending_rows(spark, layout).count() == gate.accepted_trips(first).count()
    assert tuple(live.live_summary(spark, layout).first()) == (0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    land(second, f"{landing}/b")
    ingest.run_ingest(spark, landing, root)
    everything = first.unionByName(second)
    assert rows(ingest.stored_trips(spark, layout)) == rows(expected_table(everything))
    audit = ingest.audit(spark, layout).orderBy("batch_id").collect()
    assert [r.batch_id for r in audit] == list(range(len(audit)))
    assert all(r.rows_received == 200 for r in audit)
    assert sum(r.rows_kept for r in audit) == ingest.stored_trips(spark, layout).count()
    quarantined = {r.seq for r in ingest.quarantine(spark, layout).collect()}
    assert quarantined == {r.seq for r in gate.reject_report(everything).collect()}
    summary = live.live_summary(spark, layout).first()
    assert summary.total_trips == ingest.stored_trips(spark, layout).count()
    assert [tuple(r) for r in live.live_top_pickups(spark, layout, 3).collect()] == [
        tuple(r) for r in A.top_pickup_locations(ingest.stored_trips(spark, layout), 3).collect()
    ]


def test_replayed_micro_batch_adds_nothing(spark, scratch):
    payloads = made_up_payloads(spark, 0, 500)
    layout = ingest.IngestLayout(f"{scratch}/ingest")
    step = ingest.IngestBatch(layout, ingest.stream_identity(spark, layout))
    step(payloads, 0)
    once = rows(ingest.stored_trips(spark, layout))
    step(payloads, 0)  # the same micro-batch again, as after a failure before commit
    assert rows(ingest.stored_trips(spark, layout)) == once
    assert ingest.audit(spark, layout).count() == ingest.audit(spark, layout).select("batch_id").distinct().count()


def test_failed_batch_is_dead_lettered(spark, scratch):
    payloads = made_up_payloads(spark, 0, 700)
    landing, root = f"{scratch}/landing", f"{scratch}/ingest"
    land(payloads, landing)
    layout = ingest.run_ingest(spark, landing, root, fail_batches=(1,))
    audit = {r.batch_id: r.outcome for r in ingest.audit(spark, layout).collect()}
    assert audit[1] == "dead_letter" and all(o == "stored" for b, o in audit.items() if b != 1)
    dead = ingest.dead_letters(spark, layout)
    assert dead.count() == 200 and {r.batch_id for r in dead.select("batch_id").distinct().collect()} == {1}
    expected = count_batches(gate.accepted_trips(payloads)).where(~F.col("pending") & (F.col("batch_id") != 1))
    kept = clean.clean_typed(expected.select("seq", *clean.TRIP_FIELDS), keep=("seq",))
    assert ingest.stored_trips(spark, layout).count() == kept.count()
    books = ingest.accounting(spark, layout, payloads).first()
    assert books.dead_lettered == 200 and books.payloads == 700
    assert books.payloads == books.rejected + books.pending + books.dropped + books.stored + books.dead_lettered


def test_payloads_of_one_file_are_judged_on_all_cores(spark, scratch):
    made_up_payloads(spark, 0, 100).coalesce(1).write.parquet(f"{scratch}/one")
    one = spark.read.parquet(f"{scratch}/one")
    cores = spark.sparkContext.defaultParallelism
    assert one.rdd.getNumPartitions() == 1
    assert ingest.spread(one).rdd.getNumPartitions() == cores
    assert rows(ingest.spread(one)) == rows(one)
    many = one.repartition(cores + 1)
    assert ingest.spread(many) is many


def test_repeated_landing_batch_is_not_parsed_again(spark, scratch):
    lines = expected_table(made_up_payloads(spark, 0, 900)).select(*[F.col(f).cast("string") for f in clean.TRIP_FIELDS])
    step = LandingBatch(f"{scratch}/trips", "lines")
    step(lines, 0)
    once = rows(read_trips(spark, f"{scratch}/trips"))
    unreadable = lines.withColumn("vendor_id", F.raise_error(F.lit("made-up failure: parsed again")).cast("string"))
    step(unreadable, 0)
    assert once and rows(read_trips(spark, f"{scratch}/trips")) == once


def test_small_landing_batches_share_the_cleaner_and_are_written_by_many_tasks(spark, scratch, monkeypatch):
    lines = expected_table(made_up_payloads(spark, 0, 900)).select(*clean.TRIP_FIELDS)
    lines.repartition(3).write.option("header", True).csv(f"{scratch}/landing")
    built = []
    monkeypatch.setattr(landing, "clean_trips", lambda df: built.append(df) or clean_trips(df))
    before = spark.conf.get(landing.SMALLEST_TASK)
    table = run_csv_landing(spark, f"{scratch}/landing", f"{scratch}/csv", max_files_per_trigger=1)
    assert rows(table) == rows(clean_trips(lines))
    assert len(built) == 1
    writings = {}
    for name in map(os.path.basename, table.inputFiles()):
        _, task, writing = name.split("-", 2)
        writings.setdefault(writing, set()).add(task)
    assert len(writings) == 3 and min(map(len, writings.values())) > 1
    assert spark.conf.get(landing.SMALLEST_TASK) == before


def test_landing_batch_without_kept_rows_adds_nothing(spark, scratch):
    lines = expected_table(made_up_payloads(spark, 0, 900)).select(*[F.col(f).cast("string") for f in clean.TRIP_FIELDS])
    dropped = lines.withColumn("trip_distance", F.lit("0"))
    step = LandingBatch(f"{scratch}/trips", "lines")
    step(dropped, 0)
    assert not os.path.exists(f"{scratch}/trips")
    step(lines, 1)
    stored = read_trips(spark, f"{scratch}/trips")
    once, files = rows(stored), set(stored.inputFiles())
    step(dropped, 2)
    again = read_trips(spark, f"{scratch}/trips")
    assert once and rows(again) == once and set(again.inputFiles()) == files


class CountedWrites(ingest.IngestBatch):
    """Counts the writes of rows, trials included."""

    writes = 0

    def _write_rows(self, table_rows, path):
        self.writes += 1
        super()._write_rows(table_rows, path)


def test_writes_do_not_grow_with_the_failing_batches(spark, scratch):
    payloads = made_up_payloads(spark, 0, 400)
    layout = ingest.IngestLayout(f"{scratch}/ingest")
    failing = range(1, 60, 3)
    step = CountedWrites(layout, ingest.stream_identity(spark, layout), batch_size=5, fail_batches=failing)
    step(payloads, 0)
    audit = {r.batch_id: r.outcome for r in ingest.audit(spark, layout).collect()}
    assert len(audit) > 40 and {b for b, o in audit.items() if o == "dead_letter"} == set(failing).intersection(audit)
    assert step.writes == 2  # one trial of the batches that are not at fault, then their load


class HalfWritten(ingest.IngestBatch):
    """Batches whose table write fails after some of their rows are in the table."""

    failing = frozenset()

    def _ready(self, released, batches):
        self.doomed = bool(self.failing.intersection(batches))
        return super()._ready(released, batches)

    def _write_rows(self, table_rows, path):
        super()._write_rows(table_rows, path)
        if self.doomed:
            raise RuntimeError("made-up failure after the write")


def check_books(spark, layout, payloads, dead):
    books = ingest.accounting(spark, layout, payloads).first()
    assert books.dead_lettered == 200 * dead == ingest.dead_letters(spark, layout).count()
    assert books.payloads == books.rejected + books.pending + books.dropped + books.stored + books.dead_lettered


@pytest.mark.parametrize("first, then", [((), (1,)), ((1,), ()), ((0,), (1,)), ((0, 1), ())])
def test_outcomes_are_settled_once(spark, scratch, first, then):
    payloads = made_up_payloads(spark, 0, 700)
    layout = ingest.IngestLayout(f"{scratch}/ingest")
    step = HalfWritten(layout, ingest.stream_identity(spark, layout))
    for failing in (first, then):  # the same micro-batch twice, as after a failure before its commit
        step.failing = frozenset(failing)
        step(payloads, 0)
        check_books(spark, layout, payloads, len(first))
        assert read_trips(spark, layout.table).count() == ingest.stored_trips(spark, layout).count()
    assert ingest.replay_dead_letters(spark, layout) == len(first)
    step(payloads, 0)  # and once more after the replay of its dead letters
    assert ingest.replay_dead_letters(spark, layout) == 0
    check_books(spark, layout, payloads, 0)
    assert rows(ingest.stored_trips(spark, layout)) == rows(expected_table(payloads))
    assert live.live_summary(spark, layout).first().total_trips == expected_table(payloads).count()
    outcomes = {r.batch_id: (r.first_outcome, r.outcome) for r in ingest.audit(spark, layout).collect()}
    assert outcomes == {b: ("dead_letter" if b in first else "stored", "stored") for b in outcomes}


def test_all_writers_share_one_table(spark, scratch):
    root = f"{scratch}/shared"
    first, second = made_up_payloads(spark, 0, 900), made_up_payloads(spark, 900, 450)
    land(first, f"{scratch}/one")
    land(second, f"{scratch}/two")
    loaded = load_json_payloads(first, f"{root}/trips").count()
    layouts = []
    for name, payloads in (("one", first), ("two", second)):
        layouts.append(ingest.run_ingest(spark, f"{scratch}/{name}", root, checkpoint=f"{scratch}/checkpoint-{name}"))
    for layout, payloads in zip(layouts, (first, second)):
        check_books(spark, layout, payloads, 0)
    expected = expected_table(first).unionByName(expected_table(second)).count() + loaded
    lines = f"{scratch}/lines"
    expected_table(first).select(*clean.TRIP_FIELDS).write.option("header", True).csv(lines)
    run_csv_landing(spark, lines, root, checkpoint=f"{scratch}/checkpoint-lines")
    write_trips(expected_table(second), layout.table, "append")
    write_trips(expected_table(second), layout.table, "append", PARTITION_FIELDS)
    expected += expected_table(first).count() + 2 * expected_table(second).count()
    assert ingest.stored_trips(spark, layout).count() == read_trips(spark, layout.table).count() == expected
    everything = rows(ingest.stored_trips(spark, layout))
    most_files = lambda: partition_file_stats(spark, layout.table, PARTITION_FIELDS).agg(F.max("files")).first()[0]
    assert most_files() >= 6
    compact_partitions(spark, layout.table)
    assert most_files() == 1  # whoever wrote them
    assert rows(ingest.stored_trips(spark, layout)) == everything
    # A micro-batch that comes again adds nothing, although its files are gone.
    ingest.IngestBatch(layouts[0], ingest.stream_identity(spark, layouts[0]))(first, 0)
    assert rows(read_trips(spark, layout.table)) == everything


def test_stream_refuses_a_table_of_another_layout(spark, scratch):
    payloads = made_up_payloads(spark, 0, 450)
    land(payloads, f"{scratch}/landing")
    write_trips(expected_table(payloads), f"{scratch}/ingest/trips", "append", PARTITION_FIELDS[:2])
    with pytest.raises(TableLayoutError):
        ingest.run_ingest(spark, f"{scratch}/landing", f"{scratch}/ingest")


class CrashBeforeStateWrite(ingest.IngestBatch):
    """A micro-batch that fails after its table writes, before recording its state."""

    def _buffer_and_store(self, spark, accepted, epoch, epoch_key):
        original = ingest._write_state

        def crash(*args, **kwargs):
            raise RuntimeError("made-up crash for the test")

        ingest._write_state = crash
        try:
            super()._buffer_and_store(spark, accepted, epoch, epoch_key)
        finally:
            ingest._write_state = original


def test_crash_mid_batch_then_replay(spark, scratch):
    payloads = made_up_payloads(spark, 0, 650)
    layout = ingest.IngestLayout(f"{scratch}/ingest")
    stream = ingest.stream_identity(spark, layout)
    try:
        CrashBeforeStateWrite(layout, stream)(payloads, 0)
    except RuntimeError:
        pass
    assert ingest.pending_rows(spark, layout).count() == 0  # no state recorded yet
    ingest.IngestBatch(layout, stream)(payloads, 0)  # the replay after restart
    assert rows(ingest.stored_trips(spark, layout)) == rows(expected_table(payloads))
    accepted = gate.accepted_trips(payloads).count()
    assert ingest.pending_rows(spark, layout).count() == accepted % 200


def test_new_checkpoint_appends(spark, scratch):
    first, second = made_up_payloads(spark, 0, 450), made_up_payloads(spark, 450, 450)
    land(first, f"{scratch}/landing-one")
    land(second, f"{scratch}/landing-two")
    root = f"{scratch}/ingest"
    ingest.run_ingest(spark, f"{scratch}/landing-one", root, checkpoint=f"{scratch}/checkpoint-one")
    layout = ingest.run_ingest(spark, f"{scratch}/landing-two", root, checkpoint=f"{scratch}/checkpoint-two")
    expected = expected_table(first).unionByName(expected_table(second))
    assert rows(ingest.stored_trips(spark, layout)) == rows(expected)
