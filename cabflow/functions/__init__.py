"""Column-level functions: text parsing, casts and UTC date parts."""

from cabflow.functions.parsing import (
    epoch_to_timestamp,
    iso_datetime_with_time,
    strip_ws,
    to_double,
    to_int,
    to_timestamp_utc,
    utc_date_parts,
)

__all__ = [
    "epoch_to_timestamp",
    "iso_datetime_with_time",
    "strip_ws",
    "to_double",
    "to_int",
    "to_timestamp_utc",
    "utc_date_parts",
]
