"""The cleaner: type raw trip fields, drop unusable rows, add UTC date parts.

Each step is a stateless DataFrame -> DataFrame function, so the same code
serves batch loads and streaming micro-batches. Rows that fail a rule vanish
without a report; the separate ingest gate (:mod:`cabflow.operators.gate`) is
the check that explains refusals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.parsing import to_double, to_int, to_timestamp_utc, utc_date_parts
from cabflow.operators.rows import rows_where
from cabflow.schema import INT_FIELDS, STORED_FIELDS, TIMESTAMP_FIELDS, TRIP_FIELDS


def _typed_field(df: DataFrame, name: str) -> Column:
    """The field converted to its trip type; text is parsed, typed input is kept."""
    dtype = df.schema[name].dataType  # raises if the field is absent
    c = F.col(name)
    if name in TIMESTAMP_FIELDS:
        if isinstance(dtype, T.TimestampType):
            return c
        # Wall-clock values (text or timestamp without zone) are read as UTC.
        return to_timestamp_utc(c.cast(T.StringType()))
    if name in INT_FIELDS:
        if isinstance(dtype, T.IntegerType):
            return c
        if isinstance(dtype, T.StringType):
            return to_int(c)
        return c.cast(T.DoubleType()).try_cast(T.IntegerType())
    if isinstance(dtype, T.DoubleType):
        return c
    if isinstance(dtype, T.StringType):
        return to_double(c)
    return c.try_cast(T.DoubleType())


def typed_columns(df: DataFrame, prefix: str = "") -> list[Column]:
    """The ten trip fields typed as the cleaner reads them, named ``prefix`` + field."""
    return [_typed_field(df, f).alias(prefix + f) for f in TRIP_FIELDS]


def project_trip_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Exactly the ten trip fields, in trip order and typed; ``keep`` columns go first.

    Text is converted as the cleaner does (see :mod:`cabflow.functions.parsing`).
    Other columns are dropped. A missing trip field raises instead of becoming
    a null column.
    """
    missing = [f for f in TRIP_FIELDS if f not in df.columns]
    if missing:
        raise ValueError(f"trip fields missing from input: {', '.join(missing)}")
    return df.select(*keep, *[_typed_field(df, f).alias(f) for f in TRIP_FIELDS])


def drop_null_required(df: DataFrame) -> DataFrame:
    """Drop rows missing either timestamp, the distance or the amount; NaN counts as missing."""
    ok = (
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & F.col("trip_distance").isNotNull()
        & F.col("total_amount").isNotNull()
        & ~F.isnan("trip_distance")
        & ~F.isnan("total_amount")
    )
    return df.where(ok)


def filter_positive_measures(df: DataFrame) -> DataFrame:
    """Keep rows whose distance and amount are both greater than zero.

    Spark orders NaN above every number, so on its own this keeps NaN; the
    cleaner removes NaN in :func:`drop_null_required` first.
    """
    return df.where((F.col("trip_distance") > 0) & (F.col("total_amount") > 0))


def filter_positive_duration(df: DataFrame) -> DataFrame:
    """Keep rows whose dropoff instant is strictly after the pickup instant."""
    return df.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))


def add_date_parts(df: DataFrame) -> DataFrame:
    """Add pickup_year, pickup_month, pickup_day and pickup_hour, taken in UTC."""
    return df.withColumns(utc_date_parts("pickup_datetime"))


def clean_typed(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the cleaner's row rules to typed trips and add the date parts.

    Equivalent to :func:`drop_null_required`, :func:`filter_positive_measures`
    and :func:`filter_positive_duration` in turn; the combined verdict is
    computed once per row so typed values parsed from text are not re-parsed
    inside a pushed-down filter.
    """
    judged = df.select(*keep, *TRIP_FIELDS, cleaner_keeps().alias("_kept"))
    kept = rows_where(judged, F.col("_kept"), TRIP_FIELDS, keep)
    return add_date_parts(kept).select(*keep, *STORED_FIELDS)


def clean_trips(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The cleaner: type the ten fields, drop bad rows, add UTC date parts.

    Gives the fourteen stored columns (after ``keep``). Null or junk vendors,
    passenger counts and coordinates never drop a row; they become null.
    Cleaning a cleaned table changes nothing.
    """
    return clean_typed(project_trip_columns(df, keep), keep)


def cleaner_keeps(prefix: str = "") -> Column:
    """Boolean column: would the cleaner keep this row of typed trip fields?

    The typed fields are read from columns named ``prefix`` + field name.
    """
    distance, amount = F.col(prefix + "trip_distance"), F.col(prefix + "total_amount")
    pickup, dropoff = F.col(prefix + "pickup_datetime"), F.col(prefix + "dropoff_datetime")
    verdict = (
        pickup.isNotNull()
        & dropoff.isNotNull()
        & distance.isNotNull()
        & amount.isNotNull()
        & ~F.isnan(distance)
        & ~F.isnan(amount)
        & (distance > 0)
        & (amount > 0)
        & (dropoff > pickup)
    )
    return F.coalesce(verdict, F.lit(False))

