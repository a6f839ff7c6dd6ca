"""Compaction: rewrite the small files left by many small appends.

Every 200-row ingest batch adds a small file to each pickup day it touches.
Compaction rewrites each such day into fewer, larger files without changing
its rows:

1. one aggregate over the table's file metadata gives, per partition, its
   file count and bytes (a table the size of the partition count);
2. partitions with more than one file get a target file count of
   min(current files, ceil(bytes / target size)), so no partition ever ends
   with more files than it had, and a large day still gets several files;
3. their rows are hash-partitioned by (partition columns, salt), the salt a
   deterministic hash of the row modulo the target count, so one hot day is
   spread over several tasks and writes at most its target number of files;
4. the result is checkpointed, which cuts the read of the table out of the
   plan, then written back with dynamic partition overwrite, which replaces
   exactly the compacted partitions.

Running it again changes no rows. Loads of all kinds lie side by side in their
days, so their files are merged whoever wrote them; the log of loads
(:mod:`cabflow.sinks.loads`) still knows each, and keeps others from writing
meanwhile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cabflow.session import ensure_checkpoint_dir
from cabflow.sinks.loads import LoadLog, finished_rows
from cabflow.sinks.table import TableLayoutError, partition_file_stats, read_table, table_layout

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_partitions(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    drop_unfinished: bool = False,
) -> int:
    """Compact the partitions of the table at ``path``; return how many were rewritten.

    The partition columns are the table's own; naming others is an error, as
    files written under another layout would make the table unreadable. While a
    load is being written this raises, unless ``drop_unfinished`` gives it up.
    """
    ensure_checkpoint_dir(spark)
    columns = table_layout(spark, path)
    if partition_by is not None and list(partition_by) != columns:
        raise TableLayoutError(f"table at {path} is laid out by {columns}, not {list(partition_by)}")
    with LoadLog(spark, path).rewriting(drop_unfinished):
        return _compact(spark, path, columns, fmt, target_file_bytes)


def _compact(spark: SparkSession, path: str, columns: Sequence[str], fmt: str, target_file_bytes: int) -> int:
    stats = partition_file_stats(spark, path, columns, fmt)
    wanted = F.least(F.col("files"), F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_file_bytes))))
    plan = stats.where(F.col("files") > 1).select(*columns, wanted.cast("int").alias("_files"))
    # One row per partition that needs work; materialised so its size is known.
    plan = plan.checkpoint(eager=True)
    partitions = plan.count()
    if partitions == 0:
        return 0
    total_files = plan.agg(F.sum("_files")).first()[0]
    table = finished_rows(read_table(spark, path, fmt), path)
    data_columns = [c for c in table.columns if c not in columns]
    chosen = table.join(plan, on=columns)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in data_columns]), F.col("_files"))
    spread = chosen.repartition(int(total_files), *[F.col(c) for c in columns], salt)
    rewritten = spread.select(*table.columns).checkpoint(eager=True)
    (
        rewritten.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .save(path)
    )
    return partitions
