"""Jobs that run the ingest stream over the payload table and report on it.

Each job streams trip_payloads through the ingest job into a fresh folder
under the session's checkpoint folder, waits until every payload has been
read, and returns one view of what the stream produced.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.analytics import partition_row_counts
from cabflow.plans.tables import PAYLOADS, read_table, table_path
from cabflow.schema import BATCH_SIZE
from cabflow.session import work_dir
from cabflow.streaming import ingest, live


def _run(spark: SparkSession, tables_dir: str, **options) -> ingest.IngestLayout:
    return ingest.run_ingest(spark, table_path(tables_dir, PAYLOADS), work_dir(spark, "ingest"), **options)


def ingest_trip_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored trip table after the whole payload stream."""
    return ingest.stored_trips(spark, _run(spark, tables_dir))


def stream_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream's audit table: rows received and kept per processed batch."""
    return ingest.audit(spark, _run(spark, tables_dir)).select("batch_id", "rows_received", "rows_kept")


def stream_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream's quarantine table of refused payloads."""
    return ingest.quarantine(spark, _run(spark, tables_dir))


def released_batches(spark: SparkSession, layout: ingest.IngestLayout) -> DataFrame:
    """Batches released by the stream's count buffer: ids, seq range and size."""
    return ingest.audit(spark, layout).select(
        "batch_id", "first_seq", "last_seq", F.col("rows_received").alias("row_count")
    )


def stream_failure_isolation(spark: SparkSession, tables_dir: str, fail: tuple[int, ...] = (1,)) -> DataFrame:
    """Outcome per batch when the writes of the batches in ``fail`` are made to fail."""
    released = ingest.audit(spark, _run(spark, tables_dir, fail_batches=fail))
    rows = F.when(F.col("outcome") == "dead_letter", F.col("rows_received")).otherwise(F.col("rows_kept"))
    return released.select("batch_id", "outcome", rows.alias("rows"))


def dead_letter_replay(spark: SparkSession, tables_dir: str, fail: Iterable[int] | None = None) -> DataFrame:
    """Outcome per batch, at first and after its replay, when the first writes of the batches in ``fail`` fail.

    By default every tenth batch fails. The replay runs twice, which must not change anything.
    """
    payloads = read_table(spark, tables_dir, PAYLOADS)
    failing = range(1, payloads.count() // BATCH_SIZE + 1, 10) if fail is None else fail
    layout = _run(spark, tables_dir, fail_batches=failing)
    ingest.replay_dead_letters(spark, layout)
    if ingest.replay_dead_letters(spark, layout):
        raise RuntimeError("a second replay found dead letters")
    stored = ingest.stored_per_batch(spark, layout)
    outcomes = ingest.audit(spark, layout).join(stored, ["stream", "batch_id"], "left")
    return outcomes.select("batch_id", "first_outcome", "outcome", F.coalesce("rows", F.lit(0)).alias("rows"))


def stream_pending_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted payloads that the count buffer still holds after the whole stream."""
    return ingest.pending_rows(spark, _run(spark, tables_dir))


def stream_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per pickup day of the stored table; late trips land in their own day."""
    return partition_row_counts(ingest.stored_trips(spark, _run(spark, tables_dir)))


def stream_live_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live summary after the whole stream."""
    return live.live_summary(spark, _run(spark, tables_dir))


def stream_live_top_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live top-10 pickup points after the whole stream."""
    return live.live_top_pickups(spark, _run(spark, tables_dir))


def stream_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live per-pair trip counts after the whole stream."""
    return live.live_location_counts(spark, _run(spark, tables_dir))


def ingest_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every payload went in the ingest job, reconciled from what the stream wrote."""
    layout = _run(spark, tables_dir)
    return ingest.accounting(spark, layout, read_table(spark, tables_dir, PAYLOADS))
