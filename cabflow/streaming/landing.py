"""Continuous load of landed CSV trip files.

Files are read as they land (file stream source, declared all-text schema,
header line), cleaned like the batch CSV load, and appended to the
day-partitioned trip table. Each micro-batch is one load of the table, named
by the stream identity and the micro-batch number and added once, so a restart
from the checkpoint neither skips nor repeats lines. No gate and no 200-row
batching apply here.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.clean import clean_trips
from cabflow.schema import PARTITION_FIELDS, RAW_TRIP_SCHEMA, TRIP_FIELDS
from cabflow.sinks.loads import LoadLog
from cabflow.sinks.table import append_load, check_day_layout, read_trips, table_exists
from cabflow.sources.csv import _not_header
from cabflow.streaming.ingest import IngestLayout, stream_identity

#: Setting for the least bytes that adaptive execution gives a task after a shuffle.
SMALLEST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Landed CSV lines as the batch load cleans them."""
    return clean_trips(_not_header(lines.select(*[F.when(F.col(f) != "", F.col(f)).alias(f) for f in TRIP_FIELDS])))


class LandingBatch:
    """Store micro-batches of landed CSV lines, each as one load of the table."""

    def __init__(self, table: str, stream: str):
        self.table = table
        self.stream = stream

    def __call__(self, lines: DataFrame, epoch: int) -> None:
        """Clean and store one micro-batch of lines."""
        self.store(clean_lines(lines), epoch)

    def store(self, trips: DataFrame, epoch: int) -> None:
        """``foreachBatch`` function of a stream of cleaned trips."""
        spark, load = trips.sparkSession, f"{self.stream}-{epoch:012d}"
        if LoadLog(spark, self.table).note(load) is not None:
            return  # A repeated micro-batch adds nothing, so its files are not parsed again.
        # Without a kept row no table is created. The check stops at the first kept row.
        if table_exists(spark, self.table) or not trips.isEmpty():
            with many_write_tasks(spark):
                append_load(trips.hint("rebalance", *PARTITION_FIELDS), self.table, load)


@contextmanager
def many_write_tasks(spark: SparkSession) -> Iterator[None]:
    """Have all cores write a small micro-batch, which adaptive execution would leave to one task.

    Each pickup day is a file of its own, and opening files takes longer than filling them.
    """
    before = spark.conf.get(SMALLEST_TASK)
    spark.conf.set(SMALLEST_TASK, "1b")
    try:
        yield
    finally:
        spark.conf.set(SMALLEST_TASK, before)


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (
        spark.readStream.schema(RAW_TRIP_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "false")  # a header with other names or another order is an error
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.csv(landing)


def run_csv_landing(
    spark: SparkSession,
    landing: str,
    root: str,
    max_files_per_trigger: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Load every file landed so far (resuming from the checkpoint) and return the table."""
    layout = IngestLayout(root, checkpoint)
    check_day_layout(spark, layout.table)
    stream = stream_identity(spark, layout)
    query = (
        # Cleaned as a stream, so the cleaner's columns are built once and not for each micro-batch.
        clean_lines(landing_stream(spark, landing, max_files_per_trigger))
        .writeStream.foreachBatch(LandingBatch(layout.table, stream).store)
        .option("checkpointLocation", layout.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_trips(spark, layout.table)
