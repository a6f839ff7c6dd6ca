"""The ingest gate: decide per payload whether a trip record is acceptable.

The gate is stricter than the cleaner about types and looser about time
order. A payload is accepted when it is one JSON object holding all ten trip
keys (exact case), none null, where:

* vendor_id and passenger_count are whole numbers in the signed 32-bit range,
  written as JSON numbers (1 or 1.0) or as strings holding one ("2.0");
  passenger_count must also be > 0;
* trip_distance and total_amount are numbers or numeric strings > 0, NaN
  failing and Infinity passing;
* the four coordinates are any numbers or numeric strings, NaN and Infinity
  included;
* each timestamp is ISO-8601 text with a time part (no zone means UTC), or an
  epoch number / numeric string in seconds, or in milliseconds when its
  magnitude exceeds 2e10.

Booleans and other text fail. Each field is judged on its own and gets the
first failing rule of 'missing' (key absent), 'null', 'type' (not coercible)
and 'range' (coercible but not > 0). A body that is not a JSON object fails as
a whole with the rule 'body'.

Everything is a single projection over the payload rows: no shuffle, no
Python, so the gate scales with the input and runs inside code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.parsing import (
    double_from_trimmed,
    epoch_decimal_to_timestamp,
    is_decimal_text,
    iso_datetime_with_time,
    strip_ws,
    whole_int_from_trimmed,
)
from cabflow.operators.rows import rows_where
from cabflow.schema import INT_FIELDS, POSITIVE_FIELDS, TIMESTAMP_FIELDS, TRIP_FIELDS
from cabflow.sources.payloads import decode_with_presence

_FAILURE = T.StructType([T.StructField("field", T.StringType()), T.StructField("rule", T.StringType())])


def judge_payloads(
    payloads: DataFrame, payload_col: str = "payload", keep: Sequence[str] = ("seq",)
) -> DataFrame:
    """Per payload: ``keep`` columns, ``is_object``, the ten values as the gate reads
    them (typed; null where not coercible) and ``failures``, an array of
    (field, rule) structs in trip-field order. An empty array means accepted.

    The work is split into projections (decode, trim, parse, judge) whose
    intermediate columns are each computed once per row.
    """
    keep = tuple(keep)
    return judge_decoded(decode_with_presence(payloads, payload_col, keep), keep)


def judge_decoded(decoded: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """:func:`judge_payloads` for bodies already decoded with presence flags."""
    keep = tuple(keep)
    flags = [F.col(f"has_{f}") for f in TRIP_FIELDS]
    trimmed = decoded.select(
        *keep, "is_object", *flags, *TRIP_FIELDS, *[strip_ws(f).alias(f"_t_{f}") for f in TRIP_FIELDS]
    )
    parsed_cols = []
    for f in TRIP_FIELDS:
        t = F.col(f"_t_{f}")
        if f in INT_FIELDS:
            parsed = whole_int_from_trimmed(t)
        elif f in TIMESTAMP_FIELDS:
            epoch = epoch_decimal_to_timestamp(t.try_cast(T.DecimalType(38, 9)))
            parsed = F.when(is_decimal_text(t), epoch).otherwise(iso_datetime_with_time(t, trimmed=True))
        else:
            parsed = double_from_trimmed(t)
        parsed_cols.append(parsed.alias(f"_p_{f}"))
    parsed = trimmed.select(*keep, "is_object", *flags, *TRIP_FIELDS, *parsed_cols)

    values, rules = [], []
    for f in TRIP_FIELDS:
        value = F.col(f"_p_{f}")
        rule = F.when(~F.col(f"has_{f}"), "missing").when(F.col(f).isNull(), "null").when(value.isNull(), "type")
        if f in POSITIVE_FIELDS:
            rule = rule.when(~((value > 0) & ~F.isnan(value.cast(T.DoubleType()))), "range")
        values.append(value.alias(f))
        rules.append(rule.alias(f"_r_{f}"))
    judged = parsed.select(*keep, "is_object", *values, *rules)

    failures = [
        F.when(F.col(f"_r_{f}").isNotNull(), F.struct(F.lit(f).alias("field"), F.col(f"_r_{f}").alias("rule")))
        for f in TRIP_FIELDS
    ]
    body = F.array(F.struct(F.lit(None).cast(T.StringType()).alias("field"), F.lit("body").alias("rule")))
    failure_list = F.when(F.col("is_object"), F.array_compact(F.array(*failures))).otherwise(body)
    return judged.select(
        *keep, "is_object", *TRIP_FIELDS, failure_list.cast(T.ArrayType(_FAILURE)).alias("failures")
    )


def validate_required_types(payloads: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Gate part one: fields that are missing, null or not coercible, ignoring > 0 rules.

    Columns: ``keep``, is_object, failed_fields (array of field names in trip
    order; all ten for a body that is not a JSON object).
    """
    judged = judge_payloads(payloads, keep=keep)
    names = F.transform(F.filter("failures", lambda x: x["rule"] != "range"), lambda x: x["field"])
    all_fields = F.array(*[F.lit(f) for f in TRIP_FIELDS])
    failed = F.when(F.col("is_object"), names).otherwise(all_fields)
    return judged.select(*keep, "is_object", failed.alias("failed_fields"))


def validate_ranges(payloads: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Gate part two, for payloads that pass part one: positive-value failures.

    Columns: ``keep``, failed_fields (those of passenger_count, trip_distance,
    total_amount that are not > 0, in that order; NaN fails, Infinity passes).
    """
    judged = judge_payloads(payloads, keep=keep)
    type_ok = F.col("is_object") & F.forall("failures", lambda x: x["rule"] == "range")
    named = judged.select(*keep, type_ok.alias("_type_ok"), F.transform("failures", lambda x: x["field"]).alias("failed_fields"))
    return rows_where(named, F.col("_type_ok"), ["failed_fields"], keep)


def accepted_trips(payloads: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Payloads the gate accepts: ``keep`` columns and the ten typed values."""
    judged = judge_payloads(payloads, keep=keep)
    return rows_where(judged, F.size("failures") == 0, TRIP_FIELDS, keep)


def reject_report(payloads: DataFrame, payload_col: str = "payload", seq_col: str = "seq") -> DataFrame:
    """Quarantine report: one row per refused payload and failing field.

    Columns: seq, field, rule, payload (the body verbatim). A body that is not
    a JSON object gives one row with a null field and the rule 'body'.
    """
    judged = judge_payloads(payloads, payload_col, keep=(seq_col, payload_col))
    # An outer generator, so that no size(failures) > 0 filter is inferred and
    # pushed below the gate's projections; accepted payloads give one row with
    # a null rule, dropped above the generator.
    emitted = judged.select(
        F.col(seq_col).alias("seq"), F.col(payload_col).alias("payload"), F.inline_outer("failures")
    )
    return emitted.where(F.col("rule").isNotNull()).select("seq", "field", "rule", "payload")

