"""The day-partitioned trip table: write modes, layout and schema checks, reads.

The table is a folder of Parquet files (any file format Spark can write
works through ``fmt``). Plain file tables lack a transaction log, so the
checks a table format would do are done here before writing:

* an empty input writes nothing in every mode (no table created, none
  truncated, no error);
* the columns of all rows are kept in a small file beside the data, so neither
  reads nor appends open old data files to learn them;
* an append reuses the layout (partition columns) the table already has and
  refuses a different one, since rows appended under another layout would be
  invisible to readers;
* an append whose column types conflict with the table is refused before
  anything is written, so the table stays readable;
* overwrite replaces the whole table (static partition overwrite), not only
  the partitions written.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from cabflow.schema import BATCH_KEY, LOAD_KEY, PARTITION_FIELDS, STORED_FIELDS, STORED_SCHEMA
from cabflow.session import ensure_checkpoint_dir
from cabflow.sinks.loads import LoadLog, finished_rows

DEFAULT_MAX_RECORDS_PER_FILE = 268_435_456
MODES = {"overwrite": "overwrite", "append": "append", "ignore": "ignore", "errorifexists": "errorifexists",
         "error": "errorifexists", "error_if_exists": "errorifexists", "default": "errorifexists"}


class TableExistsError(RuntimeError):
    """Raised by an error-if-exists write to a location that already holds a table."""


class TableLayoutError(ValueError):
    """Raised when an append names partition columns other than the table's own."""


class SchemaConflictError(ValueError):
    """Raised when an append would change the type of an existing column."""


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if the location exists (a folder or file Spark would treat as a table)."""
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, in order; none if it is missing."""
    fs, p = _filesystem(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def table_layout(spark: SparkSession, path: str) -> list[str]:
    """The partition columns of an existing table, read from its folder names.

    Follows the first ``name=value`` folder at each level, so the cost is one
    listing per partition level, whatever the table size.
    """
    fs, p = _filesystem(spark, path)
    columns: list[str] = []
    current = p
    while True:
        children = [s for s in fs.listStatus(current) if s.isDirectory()]
        named = [s for s in children if "=" in s.getPath().getName() and not s.getPath().getName().startswith(("_", "."))]
        if not named:
            return columns
        first = named[0].getPath()
        columns.append(first.getName().split("=", 1)[0])
        current = first


def check_day_layout(spark: SparkSession, path: str) -> None:
    """Refuse a table whose folders are not laid out by pickup day."""
    if table_exists(spark, path):
        layout = table_layout(spark, path)
        if layout and layout != list(PARTITION_FIELDS):
            raise TableLayoutError(f"table at {path} is laid out by {layout}, not {list(PARTITION_FIELDS)}")


#: Spark skips files whose names begin like this when it reads a table.
SCHEMA_FILE = "_columns.json"


def kept_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The columns of all rows of a table as its writers noted them; None if they did not."""
    fs, p = _filesystem(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")
    if not fs.exists(p):
        return None
    source = fs.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()
    return T.StructType.fromJson(json.loads(text))


def widen_schema(spark: SparkSession, path: str, incoming: T.StructType) -> None:
    """Check the columns of an append and note those that are new, before any of its rows are written."""
    known = kept_schema(spark, path)
    existing = known or read_table(spark, path).schema
    check_append_schema(incoming, existing)
    names = {f.name.lower() for f in existing.fields}
    added = [T.StructField(f.name, f.dataType) for f in incoming.fields if f.name.lower() not in names]
    if added or known is None:
        keep_schema(spark, path, T.StructType([*existing.fields, *added]))


def keep_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    fs, p = _filesystem(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")
    plain = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
    out = fs.create(p, True)
    try:
        out.write(bytearray(plain.json().encode("utf-8")))
    finally:
        out.close()


def _partition_list(partition_by: Sequence[str] | str | None) -> list[str] | None:
    if partition_by is None:
        return None
    if isinstance(partition_by, str):
        return [partition_by]
    return list(partition_by)


def check_append_schema(incoming: T.StructType, existing: T.StructType) -> None:
    """Refuse an append that changes the type of a column the table already has."""
    have = {f.name.lower(): f.dataType for f in existing.fields}
    conflicts = [
        f"{f.name}: table has {have[f.name.lower()].simpleString()}, input has {f.dataType.simpleString()}"
        for f in incoming.fields
        if f.name.lower() in have and have[f.name.lower()] != f.dataType
        and not isinstance(f.dataType, T.NullType)
    ]
    if conflicts:
        raise SchemaConflictError("conflicting column types: " + "; ".join(conflicts))


def write_trips(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | str | None = None,
    fmt: str = "parquet",
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
    rebalance: bool = True,
) -> bool:
    """Write ``df`` as a table at ``path``; return False when nothing was written.

    ``mode`` is overwrite (default), append, ignore or errorifexists.
    ``partition_by`` names the layout; any sequence of names works, and an
    append with none reuses the table's layout. ``max_records_per_file`` caps
    rows per data file. With ``rebalance``, rows of one partition are gathered
    into few tasks before writing (Spark's rebalance hint, which adaptive
    execution splits when a partition is large), so each day gets a few
    well-sized files instead of one small file per task.
    """
    if mode.lower() not in MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    mode = MODES[mode.lower()]
    spark = df.sparkSession
    columns = _partition_list(partition_by)
    if df.isEmpty():
        return False
    exists = table_exists(spark, path)
    if exists and mode == "ignore":
        return False
    if exists and mode == "errorifexists":
        raise TableExistsError(f"a table already exists at {path}")
    if exists and mode == "append":
        layout = table_layout(spark, path)
        if columns is None:
            columns = layout
        elif [c.lower() for c in columns] != [c.lower() for c in layout]:
            raise TableLayoutError(f"table at {path} is laid out by {layout}, not {columns}")
        if fmt == "parquet":
            widen_schema(spark, path, df.schema)
        else:
            check_append_schema(df.schema, read_table(spark, path, fmt).schema)
    if columns and rebalance:
        df = df.hint("rebalance", *columns)
    writer = (
        df.write.format(fmt)
        .mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", int(max_records_per_file))
    )
    if columns:
        writer = writer.partitionBy(*columns)
    with LoadLog(spark, path).appending() if mode == "append" else nullcontext():
        writer.save(path)
    if fmt == "parquet" and not (exists and mode == "append"):
        keep_schema(spark, path, df.schema)
    return True


def append_load(rows: DataFrame, path: str, load: str, note: str = "", write: Callable[[DataFrame, str], None] | None = None) -> bool:
    """Append ``rows`` to the day-partitioned table as the load of this name, once; False if it was added before.

    ``write`` writes the rows to the path, by default as they are partitioned.
    """
    spark = rows.sparkSession

    def save(writing: str) -> None:
        named = rows.withColumn(LOAD_KEY, F.lit(writing))
        exists = table_exists(spark, path)
        if exists:
            widen_schema(spark, path, named.schema)
        (write or write_days)(named, path)
        if not exists and table_exists(spark, path):
            keep_schema(spark, path, named.schema)

    return LoadLog(spark, path).add(load, save, note)


def write_days(rows: DataFrame, path: str) -> None:
    """Add rows to their pickup days."""
    rows.write.mode("append").partitionBy(*PARTITION_FIELDS).parquet(path)


def rewrite_days(
    spark: SparkSession, path: str, change: Callable[[DataFrame], DataFrame], drop_unfinished: bool = False
) -> None:
    """Replace the pickup days that ``change`` returns rows of; all other days stay untouched.

    ``change`` gets all rows of the table with their hidden columns. Its result is
    written to the session's checkpoint folder first, so it may read the very days
    that it replaces.
    """
    ensure_checkpoint_dir(spark)
    check_day_layout(spark, path)
    with LoadLog(spark, path).rewriting(drop_unfinished):
        rows = change(finished_rows(read_table(spark, path), path)).checkpoint()
        if rows.isEmpty():
            return
        widen_schema(spark, path, rows.schema)
        (
            rows.hint("rebalance", *PARTITION_FIELDS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_FIELDS)
            .parquet(path)
        )


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Everything stored at ``path`` with all columns that any row has. Missing is an error."""
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        schema = kept_schema(spark, path)
        reader = reader.schema(schema) if schema else reader.option("mergeSchema", "true")
    return reader.load(path)


def read_trips(spark: SparkSession, path: str, fmt: str = "parquet", extra_columns: bool = False) -> DataFrame:
    """The stored trip table with its fourteen columns in stored order.

    Partition columns come back last from a file scan; they are put back in
    place and cast to the stored types. With ``extra_columns``, columns added
    by schema evolution follow, in table order. The keys of loads and batches
    stay hidden, and so do rows of loads that have not finished. A missing table
    raises.
    """
    try:
        df = finished_rows(read_table(spark, path, fmt), path)
    except AnalysisException as exc:
        # A table folder holding no data file (an empty partitioned write) has no
        # schema to infer; it is an existing, empty table. A missing folder still raises.
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc) or not table_exists(spark, path):
            raise
        df = spark.read.schema(STORED_SCHEMA).format(fmt).load(path)
    types = {f.name: f.dataType for f in STORED_SCHEMA.fields}
    cols = [F.col(c).cast(types[c]).alias(c) for c in STORED_FIELDS]
    if extra_columns:
        cols += [F.col(c) for c in df.columns if c not in types and c not in (LOAD_KEY, BATCH_KEY)]
    return df.select(*cols)


def file_row_counts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per data file of a table: file_path and row_count."""
    df = read_table(spark, path, fmt)
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def partition_file_stats(spark: SparkSession, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Per partition: number of data files and their total size in bytes.

    Uses file listings only (Spark's binary-file source without its content
    column), so no data file is opened, whatever the table size.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{fmt}")
        .load(path)
        .select(*partition_by, "length")
    )
    return listing.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
