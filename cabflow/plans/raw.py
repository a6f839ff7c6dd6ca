"""Jobs over raw input: CSV landing lines and JSON ingest payloads.

The CSV jobs expose each cleaning step on its own (typing, null drop, the two
filters, date parts); the payload jobs expose the decoder, the ingest gate,
count batching and how the gate and the cleaner compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.parsing import to_double, to_int, to_timestamp_utc, utc_date_parts
from cabflow.operators import batching, clean, gate
from cabflow.plans.tables import CSV_LINES, PAYLOADS, read_raw_table
from cabflow.schema import DOUBLE_FIELDS, INT_FIELDS, TIMESTAMP_FIELDS, TRIP_FIELDS
from cabflow.sources import csv as csv_source
from cabflow.sources import records
from cabflow.sources.payloads import decode_payloads, decode_with_presence

LINEAGE = ("source_file", "line_no")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_table(spark, tables_dir, CSV_LINES)


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_table(spark, tables_dir, PAYLOADS)


# --- CSV lines: the cleaner's steps, one at a time -------------------------


def source_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV lines as read with a header: text fields, repeated headers left out."""
    return csv_source.landed_lines(_lines(spark, tables_dir))


def cast_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor and passenger text converted to int, per line."""
    return _lines(spark, tables_dir).select(*LINEAGE, *[to_int(f).alias(f) for f in INT_FIELDS])


def cast_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance, coordinates and amount text converted to double, per line."""
    return _lines(spark, tables_dir).select(*LINEAGE, *[to_double(f).alias(f) for f in DOUBLE_FIELDS])


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff text parsed into UTC timestamps, per line."""
    return _lines(spark, tables_dir).select(
        *LINEAGE, *[to_timestamp_utc(f).alias(f) for f in TIMESTAMP_FIELDS]
    )


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup timestamp and its UTC year, month, day and hour, per line."""
    pickup = to_timestamp_utc("pickup_datetime")
    parts = utc_date_parts(pickup)
    return _lines(spark, tables_dir).select(
        *LINEAGE, pickup.alias("pickup_datetime"), *[c.alias(n) for n, c in parts.items()]
    )


def project_trip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten trip fields of every line, typed, lineage columns dropped."""
    return clean.project_trip_columns(_lines(spark, tables_dir))


def drop_null_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines that have both timestamps, a distance and an amount."""
    return clean.drop_null_required(clean.project_trip_columns(_lines(spark, tables_dir)))


def filter_positive_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines whose distance and amount are positive."""
    return clean.filter_positive_measures(clean.project_trip_columns(_lines(spark, tables_dir)))


def filter_positive_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines whose dropoff is strictly after pickup."""
    return clean.filter_positive_duration(clean.project_trip_columns(_lines(spark, tables_dir)))


# --- JSON payloads ----------------------------------------------------------


def source_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload bodies decoded into the ten fields as text, corrupt bodies flagged."""
    return decode_payloads(_payloads(spark, tables_dir))


def source_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload bodies as records whose column types are inferred from the values."""
    return records.payload_records(_payloads(spark, tables_dir))


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaner alone over decoded payloads, seq carried."""
    decoded = decode_payloads(_payloads(spark, tables_dir))
    return clean.clean_trips(decoded, keep=("seq",))


def validate_required_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate part one per payload."""
    return gate.validate_required_types(_payloads(spark, tables_dir))


def validate_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate part two for payloads passing part one."""
    return gate.validate_ranges(_payloads(spark, tables_dir))


def accepted_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads the gate accepts, with the values as the gate reads them."""
    return gate.accepted_trips(_payloads(spark, tables_dir))


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused payloads: one row per failing field, body verbatim."""
    return gate.reject_report(_payloads(spark, tables_dir))


def gate_cleaner_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload counts by (gate accepts, cleaner keeps).

    Each body is decoded once; the cleaner's verdict (on the decoded text)
    and the gate's verdict are both taken from that one decode.
    """
    decoded = decode_with_presence(_payloads(spark, tables_dir), keep=("seq",))
    carried = ["seq", "is_object", *TRIP_FIELDS, *[f"has_{f}" for f in TRIP_FIELDS]]
    typed = decoded.select(*carried, *clean.typed_columns(decoded, prefix="_typed_"))
    verdict = typed.select(*carried, clean.cleaner_keeps(prefix="_typed_").alias("_cleaner"))
    judged = gate.judge_decoded(verdict, keep=("seq", "_cleaner"))
    verdicts = judged.select(
        (F.size("failures") == 0).alias("gate_accepts"), F.col("_cleaner").alias("cleaner_keeps")
    )
    return verdicts.groupBy("gate_accepts", "cleaner_keeps").agg(F.count(F.lit(1)).alias("payloads"))


def gated_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted payloads the cleaner keeps, before batching, seq carried."""
    return clean.clean_typed(gate.accepted_trips(_payloads(spark, tables_dir)), keep=("seq",))


def count_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch number and pending flag of every accepted payload."""
    accepted = gate.accepted_trips(_payloads(spark, tables_dir)).select("seq")
    return batching.count_batches(accepted)


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per full batch: rows received (always the batch size) and rows the cleaner keeps."""
    accepted = gate.accepted_trips(_payloads(spark, tables_dir))
    # Only the cleaner's verdict goes through the ranking, not the ten values behind it.
    judged = accepted.select("seq", clean.cleaner_keeps().alias("kept"))
    batched = batching.count_batches(judged).where(~F.col("pending"))
    return batched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_received"), F.count_if("kept").alias("rows_kept")
    )


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused payloads per UTC day of arrival, failing field and rule."""
    judged = gate.judge_payloads(_payloads(spark, tables_dir), keep=("received_at",))
    failed = judged.select("received_at", F.inline_outer("failures")).where(F.col("rule").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    return failed.groupBy(day.alias("arrival_day"), "field", "rule").agg(F.count(F.lit(1)).alias("payloads"))


def resent_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trips that arrived more than once, by equal values, and the amount counted too often."""
    same = gate.accepted_trips(_payloads(spark, tables_dir)).groupBy(*TRIP_FIELDS)
    found = same.agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("copies"))
    surplus = (F.col("total_amount") * (F.col("copies") - 1)).alias("surplus_amount")
    return found.where("copies > 1").select("first_seq", "last_seq", "copies", surplus)
