"""The ingest stream: gate, count-buffer, clean and store trip payloads.

Each micro-batch of payloads goes through these steps inside
``foreachBatch``:

1. the gate judges every payload; refused ones are written to the
   quarantine table at once, one row per failing field;
2. accepted rows join the pending tail held from earlier micro-batches
   (fewer than ``batch_size`` rows, kept in a small state table under the
   stream's checkpoint folder) and are ranked by arrival sequence with the
   distributed ranking of :mod:`cabflow.operators.ordering`; every full block
   of ``batch_size`` rows is released as one batch, numbered on from the
   batches released before, and the rest becomes the new pending tail;
3. released batches are cleaned and appended to the day-partitioned trip
   table in one write; if it fails, trial writes to a scratch folder find the
   batches at fault (all at once if the error names them), which go whole to a
   dead-letter table, and the others are written again (if that fails too, the
   stream stops). Each batch gets an audit row with rows received and kept and
   its outcome;
4. per-micro-batch rollups (location counts and summary partial sums) of the
   stored rows are written for live analytics;
5. the new pending tail is written as the state version of this micro-batch.

Every write is keyed by the stream's identity and the micro-batch number. The
trip table takes each such load once (:mod:`cabflow.sinks.loads`), and the log of
loads settles which batches were dead letters; all else is written with dynamic
partition overwrite. A micro-batch replayed after a failure therefore adds no
rows, whatever became of the table meanwhile. The stream identity is created with
the checkpoint, so a new checkpoint on new input appends and never overwrites
earlier rows.

Dead letters stay until :func:`replay_dead_letters` stores them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabflow.operators.batching import batch_columns
from cabflow.operators.clean import clean_typed, cleaner_keeps
from cabflow.operators.gate import judge_payloads
from cabflow.operators.ordering import with_positions
from cabflow.schema import (
    BATCH_KEY,
    BATCH_SIZE,
    LOAD_KEY,
    PARTITION_FIELDS,
    PAYLOAD_SCHEMA,
    STORED_FIELDS,
    STORED_SCHEMA,
    TRIP_FIELDS,
    TYPED_TRIP_SCHEMA,
)
from cabflow.session import ensure_checkpoint_dir, work_dir
from cabflow.sinks.loads import LoadLog, finished_rows
from cabflow.sinks.table import append_load, check_day_layout, read_table, table_exists, write_days
from cabflow.streaming.rollups import merge_rollups, write_rollups

EPOCH_KEY = "ingest_epoch"
#: A day's rows of one micro-batch are split into files of this many batches.
BATCHES_PER_FILE = 5_000


class BatchWriteError(RuntimeError):
    """A failed table write that knows which batches are at fault."""

    def __init__(self, message: str, batches: Iterable[int]):
        super().__init__(message)
        self.batches = frozenset(batches)


class InjectedWriteFailure(BatchWriteError):
    """A table write made to fail on purpose (see ``fail_batches``)."""


@dataclass(frozen=True)
class IngestLayout:
    """Where one ingest deployment keeps its tables, state and checkpoint.

    The checkpoint (with the buffer state and the stream identity) lives under
    ``root`` unless ``checkpoint_root`` names another folder; several
    checkpoints can feed the same tables.
    """

    root: str
    checkpoint_root: str | None = None

    def _at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def table(self) -> str:
        return self._at("trips")

    @property
    def quarantine(self) -> str:
        return self._at("quarantine")

    @property
    def audit(self) -> str:
        return self._at("audit")

    @property
    def dead_letter(self) -> str:
        return self._at("dead_letter")

    @property
    def live_locations(self) -> str:
        return self._at("live/location_counts")

    @property
    def live_summary(self) -> str:
        return self._at("live/summary_parts")

    @property
    def checkpoint(self) -> str:
        return self.checkpoint_root.rstrip("/") if self.checkpoint_root else self._at("checkpoint")

    @property
    def buffer_state(self) -> str:
        return f"{self.checkpoint}/buffer_state"

    @property
    def stream_id_file(self) -> str:
        return f"{self.checkpoint}/stream_id"


# --- small file-system helpers (driver side, metadata only) ----------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stream_identity(spark: SparkSession, layout: IngestLayout) -> str:
    """The identity tied to this checkpoint, created on first use."""
    fs, p = _fs(spark, layout.stream_id_file)
    if fs.exists(p):
        stream = fs.open(p)
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            return reader.readLine().strip()
        finally:
            stream.close()
    identity = uuid.uuid4().hex[:16]
    out = fs.create(p, False)
    try:
        out.write(bytearray(identity.encode("utf-8")))
    finally:
        out.close()
    return identity


def _state_root(layout: IngestLayout, stream: str) -> str:
    # Namespaced by stream identity: a new checkpoint never reads another stream's tail.
    return f"{layout.buffer_state}/stream={stream}"


def _state_versions(spark: SparkSession, layout: IngestLayout, stream: str) -> list[int]:
    fs, p = _fs(spark, _state_root(layout, stream))
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("epoch=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "meta/_SUCCESS")
        ):
            versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


_TAIL_SCHEMA = T.StructType([T.StructField("seq", T.LongType())] + TYPED_TRIP_SCHEMA.fields)
_META_SCHEMA = T.StructType(
    [T.StructField("released_batches", T.LongType()), T.StructField("accepted_rows", T.LongType())]
)


def _read_state(
    spark: SparkSession, layout: IngestLayout, stream: str, before_epoch: int
) -> tuple[DataFrame, int, int]:
    """The pending tail and counters as of the latest state version below ``before_epoch``."""
    latest = before_epoch - 1
    fs, done = _fs(spark, f"{_state_root(layout, stream)}/epoch={latest}/meta/_SUCCESS")
    if not fs.exists(done):
        # Every trigger leaves a version, so the past ones are searched only where the last is missing.
        versions = [v for v in _state_versions(spark, layout, stream) if v < before_epoch]
        if not versions:
            return spark.createDataFrame([], _TAIL_SCHEMA), 0, 0
        latest = versions[-1]
    base = f"{_state_root(layout, stream)}/epoch={latest}"
    meta = spark.read.schema(_META_SCHEMA).parquet(f"{base}/meta").first()
    tail = spark.read.schema(_TAIL_SCHEMA).parquet(f"{base}/tail")
    return tail, int(meta["released_batches"]), int(meta["accepted_rows"])


def _write_state(
    spark: SparkSession, layout: IngestLayout, stream: str, epoch: int, tail: DataFrame, released: int, accepted: int
) -> None:
    base = f"{_state_root(layout, stream)}/epoch={epoch}"
    tail.repartition(1).write.mode("overwrite").parquet(f"{base}/tail")
    spark.createDataFrame([(released, accepted)], _META_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{base}/meta"
    )


def _overwrite_partitions(df: DataFrame, path: str, columns: Iterable[str]) -> None:
    """Replace exactly the partitions present in ``df`` (idempotent on replay)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def spread(payloads: DataFrame) -> DataFrame:
    """The payloads, dealt over all cores if they come in fewer parts, as from one large landed file.

    Judging a payload costs far more than moving it.
    """
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    return payloads.repartition(cores) if payloads.rdd.getNumPartitions() < cores else payloads


def batch_key(stream: F.Column, batch_id: F.Column) -> F.Column:
    """The name of a batch among those of all streams."""
    return F.concat(stream, F.lit("-"), F.lpad(batch_id.cast("string"), 12, "0"))


def stored_form(released: DataFrame, stream: F.Column) -> DataFrame:
    """Released rows, cleaned, with the key of their batch; one file per day, or several for a day with very many batches."""
    stored = clean_typed(released, keep=("batch_id",)).withColumn(BATCH_KEY, batch_key(stream, F.col("batch_id")))
    return stored.repartition(*PARTITION_FIELDS, F.floor(F.col("batch_id") / BATCHES_PER_FILE)).drop("batch_id")


def replay_of(epoch_key: str) -> str:
    """The name of the load that stores the dead letters of a micro-batch."""
    return f"{epoch_key}-replayed"


# --- the micro-batch function ----------------------------------------------


class IngestBatch:
    """``foreachBatch`` function of the ingest stream (see the module docstring)."""

    def __init__(self, layout: IngestLayout, stream: str, batch_size: int = BATCH_SIZE, fail_batches: Iterable[int] = ()):
        self.layout = layout
        self.stream = stream
        self.batch_size = batch_size
        self.fail_batches = frozenset(int(b) for b in fail_batches)

    def __call__(self, payloads: DataFrame, epoch: int) -> None:
        spark = payloads.sparkSession
        ensure_checkpoint_dir(spark)
        epoch_key = f"{self.stream}-{epoch:012d}"
        judged = judge_payloads(spread(payloads), keep=("seq", "payload"))
        # Only refused bodies are needed later (for the quarantine); keep the cache small.
        refused_body = F.when(F.size("failures") > 0, F.col("payload")).alias("payload")
        judged = judged.select("seq", refused_body, *[c for c in judged.columns if c not in ("seq", "payload")])
        judged = judged.persist()
        try:
            self._quarantine(judged, epoch_key)
            accepted = judged.where(F.size("failures") == 0).select("seq", *TRIP_FIELDS)
            self._buffer_and_store(spark, accepted, epoch, epoch_key)
        finally:
            judged.unpersist()

    def _quarantine(self, judged: DataFrame, epoch_key: str) -> None:
        emitted = judged.select("seq", "payload", F.inline_outer("failures"))
        refused = emitted.where(F.col("rule").isNotNull()).select(
            "seq", "field", "rule", "payload", F.lit(epoch_key).alias(EPOCH_KEY)
        )
        if not refused.isEmpty():
            _overwrite_partitions(refused, self.layout.quarantine, [EPOCH_KEY])

    def _buffer_and_store(self, spark: SparkSession, accepted: DataFrame, epoch: int, epoch_key: str) -> None:
        tail, released_before, accepted_before = _read_state(spark, self.layout, self.stream, epoch)
        candidates = tail.unionByName(accepted)
        # Both inputs are cheap to read twice (a small state table and the
        # persisted gate output), so only the sorted rows are materialised.
        ranked = with_positions(candidates, [F.asc("seq")], "_rank", "_held", materialize_input=False)
        batch_id, pending = batch_columns("_rank", "_held", self.batch_size, released_before)
        batched = ranked.select(*candidates.columns, batch_id, pending, "_held").persist()
        try:
            counts = batched.agg(
                F.count(F.lit(1)).alias("held"), F.count_if(~F.col("pending")).alias("released")
            ).first()
            held, released_rows = int(counts["held"]), int(counts["released"])
            new_batches = released_rows // self.batch_size
            if new_batches:
                self._store(spark, batched.where(~F.col("pending")), released_before, new_batches, epoch_key)
            merge_rollups(spark, self.layout.live_locations, self.layout.live_summary, self.stream, epoch)
            new_tail = batched.where(F.col("pending")).select(*_TAIL_SCHEMA.fieldNames())
            accepted_now = held - int(tail.count()) if held else 0
            _write_state(
                spark,
                self.layout,
                self.stream,
                epoch,
                new_tail,
                released_before + new_batches,
                accepted_before + accepted_now,
            )
        finally:
            batched.unpersist()

    def _write_rows(self, rows: DataFrame, path: str) -> None:
        write_days(rows, path)

    def _ready(self, released: DataFrame, batches: Iterable[int]) -> DataFrame:
        """The released rows, which hold these batches, as the table stores them."""
        hit = sorted(self.fail_batches.intersection(batches))
        if hit:
            raise InjectedWriteFailure(f"write of {len(hit)} batches made to fail, the first is {hit[0]}", hit)
        return stored_form(released, F.lit(self.stream))

    def _failing(self, released: DataFrame, batches: Sequence[int], trials: str) -> list[int]:
        """Those of the batches that cannot be written, found by trial writes.

        Batches that an error names are set aside together, and the others tried again.
        Where it names none, ever smaller halves are tried: one failing batch among n
        costs about 2 log2(n) trials, not n.
        """
        try:
            self._write_rows(self._ready(released, batches), f"{trials}/{uuid.uuid4().hex}")
            return []
        except Exception as error:
            if len(batches) == 1:
                return list(batches)
            named = error.batches.intersection(batches) if isinstance(error, BatchWriteError) else ()
        if named:
            others = [b for b in batches if b not in named]
            rest = released.where(~F.col("batch_id").isin(*named))
            return sorted([*named, *(self._failing(rest, others, trials) if others else [])])
        half = len(batches) // 2
        lower = F.col("batch_id") < batches[half]
        return self._failing(released.where(lower), batches[:half], trials) + self._failing(
            released.where(~lower), batches[half:], trials
        )

    def _dead_batches(self, spark: SparkSession, released: DataFrame, batches: Sequence[int]) -> list[int]:
        trials = work_dir(spark, "trial-writes")
        try:
            return self._failing(released, batches, trials)
        finally:
            fs, folder = _fs(spark, trials)
            fs.delete(folder, True)

    def _write_batches(self, released: DataFrame, batches: range, epoch_key: str) -> list[int]:
        """Store the released batches as one load, and those that cannot be stored as dead letters; return these."""
        spark, table = released.sparkSession, self.layout.table
        settled = LoadLog(spark, table).note(epoch_key)
        if settled is not None:
            return [int(x) for x in settled.split(",") if x]
        try:
            append_load(self._ready(released, batches), table, epoch_key, write=self._write_rows)
            return []
        except Exception:
            dead = self._dead_batches(spark, released, batches)
        failed, note = F.col("batch_id").isin(dead), ",".join(map(str, dead))
        if dead:
            rows = released.where(failed).drop("pending", "_held").withColumns(
                {BATCH_KEY: batch_key(F.lit(self.stream), F.col("batch_id")), EPOCH_KEY: F.lit(epoch_key)}
            )
            _overwrite_partitions(rows, self.layout.dead_letter, [EPOCH_KEY])
        if len(dead) < len(batches):
            good = self._ready(released.where(~failed), sorted(set(batches).difference(dead)))
            append_load(good, table, epoch_key, note, self._write_rows)
        else:
            LoadLog(spark, table).finish(epoch_key, note=note)
        return dead

    def _store(self, spark: SparkSession, released: DataFrame, first_batch: int, count: int, epoch_key: str) -> None:
        dead = self._write_batches(released, range(first_batch, first_batch + count), epoch_key)
        failed = F.col("batch_id").isin(dead)
        # A micro-batch may come again after its dead letters have been stored.
        replayed = LoadLog(spark, self.layout.table).note(replay_of(epoch_key)) is not None
        audit = released.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows_received"),
            F.count_if(cleaner_keeps()).alias("rows_kept"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        # Audit rows are keyed by micro-batch: a replay rewrites all of them at once.
        audit = audit.select(
            "*",
            F.when(failed & F.lit(not replayed), "dead_letter").otherwise("stored").alias("outcome"),
            F.when(failed, "dead_letter").otherwise("stored").alias("first_outcome"),
            F.lit(self.stream).alias("stream"),
            F.lit(epoch_key).alias(EPOCH_KEY),
        )
        _overwrite_partitions(audit, self.layout.audit, [EPOCH_KEY])
        if len(dead) < count:
            write_rollups(clean_typed(released.where(~failed)), self.layout.live_locations, self.layout.live_summary, epoch_key)


# --- starting and running ----------------------------------------------------


def stream_source_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source accepts for a folder, or for a single file.

    The file source takes a plain path as its partition base folder, which
    must be a folder; a single file is therefore named by a glob matching
    exactly that file.
    """
    fs, p = _fs(spark, source)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        name = p.getName()
        return f"{p.getParent().toString()}/{name[:-1]}[{name[-1]}]"
    return source


def payload_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payload files (seq, received_at, payload) as a stream, with a declared schema.

    Files are found in nested folders too, as landing areas usually are.
    """
    reader = spark.readStream.schema(PAYLOAD_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, source))


def start_ingest(
    spark: SparkSession,
    payloads: DataFrame,
    root: str,
    batch_size: int = BATCH_SIZE,
    fail_batches: Iterable[int] = (),
    available_now: bool = True,
    processing_time: str | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream over a streaming DataFrame of payloads."""
    layout = IngestLayout(root, checkpoint)
    ensure_checkpoint_dir(spark)
    check_day_layout(spark, layout.table)
    stream = stream_identity(spark, layout)
    writer = (
        payloads.writeStream.foreachBatch(IngestBatch(layout, stream, batch_size, fail_batches))
        .option("checkpointLocation", layout.checkpoint)
        .queryName(f"ingest_{stream}")
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_ingest(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    checkpoint: str | None = None,
    **options,
) -> IngestLayout:
    """Run the ingest stream over everything at ``source`` and wait for it to finish."""
    query = start_ingest(
        spark, payload_stream(spark, source, max_files_per_trigger), root, checkpoint=checkpoint, **options
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return IngestLayout(root, checkpoint)


# --- reading what the stream wrote -------------------------------------------


def _read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    if table_exists(spark, path):
        return read_table(spark, path)
    return spark.createDataFrame([], schema)


_AUDIT_SCHEMA = (
    "batch_id long, rows_received long, rows_kept long, first_seq long, last_seq long, "
    f"outcome string, first_outcome string, stream string, {EPOCH_KEY} string"
)


def _audit_rows(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    if not table_exists(spark, layout.audit):
        return spark.createDataFrame([], _AUDIT_SCHEMA)
    return spark.read.schema(_AUDIT_SCHEMA).parquet(layout.audit)


def _dead_rows(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The dead letters that wait, with the keys of their batch and micro-batch."""
    hidden = [T.StructField(BATCH_KEY, T.StringType()), T.StructField(EPOCH_KEY, T.StringType())]
    schema = T.StructType([*_TAIL_SCHEMA.fields, T.StructField("batch_id", T.LongType()), *hidden])
    if not table_exists(spark, layout.dead_letter):
        return spark.createDataFrame([], schema)
    dead = _audit_rows(spark, layout).where("outcome = 'dead_letter'")
    keys = dead.select(batch_key(F.col("stream"), F.col("batch_id")).alias(BATCH_KEY))
    return spark.read.schema(schema).parquet(layout.dead_letter).join(keys, BATCH_KEY, "left_semi")


def _stored_rows(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The trip table with its batch keys."""
    hidden = [T.StructField(LOAD_KEY, T.StringType()), T.StructField(BATCH_KEY, T.StringType())]
    schema = T.StructType([*STORED_SCHEMA.fields, *hidden])
    if not table_exists(spark, layout.table):
        return spark.createDataFrame([], schema)
    # All writers of this table have these columns, so no file is opened to learn them.
    return finished_rows(spark.read.schema(schema).parquet(layout.table), layout.table)


def stored_trips(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The stored trip table, whoever wrote its rows: fourteen columns, batch keys hidden."""
    return _stored_rows(spark, layout).select(*STORED_FIELDS)


def stored_per_batch(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """stream, batch_id and rows: what the table holds of each ingested batch."""
    counts = _stored_rows(spark, layout).where(F.col(BATCH_KEY).isNotNull()).groupBy(BATCH_KEY).agg(F.count(F.lit(1)).alias("rows"))
    parts = F.split(BATCH_KEY, "-")
    return counts.select(F.get(parts, F.lit(0)).alias("stream"), F.get(parts, F.lit(1)).cast("long").alias("batch_id"), "rows")


def _refused(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return _read_or_empty(spark, layout.quarantine, f"seq long, field string, rule string, payload string, {EPOCH_KEY} string")


def quarantine(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Refused payloads, one row per failing field: seq, field, rule, payload."""
    return _refused(spark, layout).select("seq", "field", "rule", "payload")


def audit(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """One row per processed batch: ids, seq range, rows received and kept, outcome now and at first."""
    return _audit_rows(spark, layout).drop(EPOCH_KEY)


def dead_letters(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Accepted rows of the batches that could not be written and have not been replayed."""
    return _dead_rows(spark, layout).drop(BATCH_KEY, EPOCH_KEY)


def replay_dead_letters(spark: SparkSession, layout: IngestLayout) -> int:
    """Clean and store all dead letters once the cause is fixed; return how many batches that were.

    The batches of each micro-batch are one load, so a replay that stops halfway
    can be repeated, and a second replay finds nothing to do. Live analytics and
    the audit follow. Not to be run while the stream is running.
    """
    ensure_checkpoint_dir(spark)
    waiting = _audit_rows(spark, layout).where("outcome = 'dead_letter'")
    replayed = 0
    # One step per micro-batch that failed, each as large as a micro-batch.
    for row in waiting.groupBy(EPOCH_KEY, "stream").agg(F.count(F.lit(1)).alias("batches")).orderBy(EPOCH_KEY).collect():
        epoch_key = row[EPOCH_KEY]
        rows = _dead_rows(spark, layout).where(F.col(EPOCH_KEY) == epoch_key)
        append_load(stored_form(rows, F.lit(row["stream"])), layout.table, replay_of(epoch_key))
        write_rollups(clean_typed(rows), layout.live_locations, layout.live_summary, replay_of(epoch_key))
        # The audit is marked last; until then the micro-batch counts as waiting.
        marked = _audit_rows(spark, layout).where(F.col(EPOCH_KEY) == epoch_key).withColumn("outcome", F.lit("stored"))
        _overwrite_partitions(marked.checkpoint(), layout.audit, [EPOCH_KEY])
        replayed += row["batches"]
    return replayed


def pending_rows(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The accepted rows currently held in the buffer of the layout's stream (fewer than one batch)."""
    if not table_exists(spark, layout.stream_id_file):
        return spark.createDataFrame([], _TAIL_SCHEMA)
    stream = stream_identity(spark, layout)
    versions = _state_versions(spark, layout, stream)
    if not versions:
        return spark.createDataFrame([], _TAIL_SCHEMA)
    return spark.read.schema(_TAIL_SCHEMA).parquet(f"{_state_root(layout, stream)}/epoch={versions[-1]}/tail")


def accounting(spark: SparkSession, layout: IngestLayout, payloads: DataFrame) -> DataFrame:
    """One row reconciling where every payload of the layout's stream went, from what it wrote.

    payloads (all rows that this stream read), rejected (distinct refused seqs in the
    quarantine), pending (rows held in the buffer), dropped (rows of stored
    batches the cleaner removed), stored (its rows in the trip table) and
    dead_lettered (rows of batches whose write failed). Nothing is lost when
    payloads = rejected + pending + dropped + stored + dead_lettered.
    """
    stream = stream_identity(spark, layout)
    own = lambda key: F.col(key).startswith(stream + "-")
    batches = audit(spark, layout).where(F.col("stream") == stream).agg(
        F.coalesce(F.sum(F.when(F.col("outcome") == "stored", F.col("rows_received") - F.col("rows_kept"))), F.lit(0))
        .cast("long")
        .alias("dropped"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "dead_letter", F.col("rows_received"))), F.lit(0))
        .cast("long")
        .alias("dead_lettered"),
    )
    parts = [
        payloads.agg(F.count(F.lit(1)).alias("v")).select(F.lit("payloads").alias("k"), "v"),
        _refused(spark, layout).where(own(EPOCH_KEY)).agg(F.count_distinct("seq").alias("v")).select(F.lit("rejected").alias("k"), "v"),
        pending_rows(spark, layout).agg(F.count(F.lit(1)).alias("v")).select(F.lit("pending").alias("k"), "v"),
        batches.select(F.lit("dropped").alias("k"), F.col("dropped").alias("v")),
        _stored_rows(spark, layout).where(own(BATCH_KEY)).agg(F.count(F.lit(1)).alias("v")).select(F.lit("stored").alias("k"), "v"),
        batches.select(F.lit("dead_lettered").alias("k"), F.col("dead_lettered").alias("v")),
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    names = ("payloads", "rejected", "pending", "dropped", "stored", "dead_lettered")
    return combined.agg(*[F.coalesce(F.max(F.when(F.col("k") == n, F.col("v"))), F.lit(0)).cast("long").alias(n) for n in names])


__all__ = [
    "BatchWriteError",
    "IngestBatch",
    "IngestLayout",
    "InjectedWriteFailure",
    "accounting",
    "audit",
    "dead_letters",
    "payload_stream",
    "pending_rows",
    "quarantine",
    "replay_dead_letters",
    "run_ingest",
    "start_ingest",
    "stored_trips",
]
