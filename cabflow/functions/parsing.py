"""Column expressions that turn trip text into typed values.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM. They are independent of
the session time zone: text without a zone is read as UTC, and date parts are
taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The non-finite double spellings the cleaner accepts, in any letter case.
NON_FINITE_TEXT = r"(?i)^(nan|[+-]?infinity)$"
# ISO-8601 calendar date, optionally followed by 'T' or one space and HH:MM,
# optional :SS, optional fraction of up to six digits, optional zone.
ISO_TIMESTAMP_TEXT = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?$"
)

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(_WHITE_SPACE))


def is_decimal_text(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_TEXT)


def to_double(c: Column | str) -> Column:
    """Text to double the way the cleaner reads measures and coordinates.

    A decimal number gives the nearest double; NaN, Infinity and -Infinity in
    any letter case give those values; anything else (null, blank, 'NA',
    'n/a', a column name) gives null. No range check.
    """
    return double_from_trimmed(strip_ws(c))


def double_from_trimmed(t: Column) -> Column:
    """:func:`to_double` for text already stripped of surrounding white space."""
    return F.when(is_decimal_text(t), t.try_cast(T.DoubleType())).when(
        t.rlike(NON_FINITE_TEXT), t.try_cast(T.DoubleType())
    )


def to_decimal(t: Column, scale: int) -> Column:
    """Stripped number text to a decimal of 38 digits, ``scale`` of them after the point; null if it does not fit.

    Exponents may be of any size. Spark's cast writes out all zeros of a number
    and fails for exponents near the 32-bit limit, so it only gets numbers of
    a size that a decimal can hold.
    """
    size = F.abs(t.try_cast(T.DoubleType()))
    exact = F.when(size.between(1e-39, 1e39), t.try_cast(T.DecimalType(38, scale)))
    return F.when(size < 1e-39, F.lit(0).cast(T.DecimalType(38, scale))).otherwise(exact)


def to_int(c: Column | str) -> Column:
    """Text to a 32-bit integer the way the cleaner reads vendor and passengers.

    A decimal number is truncated toward zero ('7.5' gives 7); junk, NaN,
    infinities and values outside the signed 32-bit range give null. Without
    an exponent the digits before the point are taken from the text itself, so
    no fraction, however long, is rounded.
    """
    return int_from_trimmed(strip_ws(c))


def int_from_trimmed(t: Column) -> Column:
    """:func:`to_int` for text already stripped of surrounding white space."""
    exact = to_decimal(t, 18)
    # Text beyond the decimal's range is either huge (outside int32, null) or,
    # with a large negative exponent, a fraction of one that truncates to 0.
    tiny = exact.isNull() & (F.abs(t.try_cast(T.DoubleType())) < 1)
    scientific = F.coalesce(exact.try_cast(T.IntegerType()), F.when(tiny, F.lit(0)))
    return F.when(is_decimal_text(t), F.when(_has_exponent(t), scientific).otherwise(_digits_before_point(t)))


def _has_exponent(t: Column) -> Column:
    return F.contains(F.lower(t), F.lit("e"))


def _digits_before_point(t: Column) -> Column:
    """The integer part of a plain decimal number; a missing one is 0."""
    digits = F.substring_index(t, ".", 1)
    return F.when(digits.isin("", "+", "-"), F.lit(0)).otherwise(digits.try_cast(T.IntegerType()))


def whole_int_from_trimmed(t: Column) -> Column:
    """A whole number in the signed 32-bit range from stripped text, or null.

    ``2.0`` is whole; a fraction with any digit but zero is not, however long.
    """
    no_fraction = t.rlike(r"^[^.]*(\.0*)?$")
    exact, near = to_decimal(t, 18), t.try_cast(T.DoubleType())
    whole = (exact == F.floor(exact)) & (exact.cast(T.DoubleType()) == near)
    scientific = F.when(whole, exact.try_cast(T.IntegerType()))
    plain = F.when(no_fraction, _digits_before_point(t))
    return F.when(is_decimal_text(t), F.when(_has_exponent(t), scientific).otherwise(plain))


def _iso_to_timestamp(t: Column, require_time: bool) -> Column:
    """Validate ISO text with one regex, then normalise it with plain string functions.

    After validation the layout is fixed: the date is characters 1-10, HH:MM
    characters 12-16, then optional seconds and fraction, then an optional
    'Z' or a six-character +HH:MM zone. Spark's cast needs seconds before a
    zone, so missing seconds become ':00' and a missing zone becomes 'Z'.
    """
    length = F.length(t)
    has_time = length > 10
    zone_is_offset = has_time & F.substring(t, -6, 1).isin("+", "-")
    zone_is_z = has_time & t.endswith("Z")
    core_len = F.when(zone_is_offset, length - 6).when(zone_is_z, length - 1).otherwise(length)
    zone = F.when(zone_is_offset, F.substring(t, -6, 6)).otherwise(F.lit("Z"))
    seconds = F.when(core_len > 16, t.substr(F.lit(17), core_len - 16)).otherwise(F.lit(":00"))
    normalised = F.when(
        has_time,
        F.concat(F.substring(t, 1, 10), F.lit("T"), F.substring(t, 12, 5), seconds, zone),
    ).otherwise(F.concat(F.substring(t, 1, 10), F.lit("T00:00:00Z")))
    ok = t.rlike(ISO_TIMESTAMP_TEXT)
    if require_time:
        ok = ok & has_time
    return F.when(ok, normalised.try_cast(T.TimestampType()))


def to_timestamp_utc(c: Column | str) -> Column:
    """Text to a timestamp the way the cleaner reads pickup and dropoff.

    Accepts an ISO-8601 date with an optional time ('T' or one space, HH:MM,
    optional seconds and up to six fraction digits) and an optional 'Z' or
    +HH:MM/-HH:MM zone. No zone means UTC; a date alone means midnight.
    Impossible dates, US order, bare times, epoch numbers and junk give null.
    Microseconds are kept.
    """
    return _iso_to_timestamp(strip_ws(c), require_time=False)


def iso_datetime_with_time(c: Column | str, trimmed: bool = False) -> Column:
    """Like :func:`to_timestamp_utc` but requires a time part (the ingest gate's rule)."""
    return _iso_to_timestamp(_col(c) if trimmed else strip_ws(c), require_time=True)


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch text to a timestamp: seconds, or milliseconds when |value| > 2e10.

    Values that are not finite decimals, or that fall outside years 1-9999,
    give null.
    """
    t = strip_ws(c)
    return epoch_decimal_to_timestamp(F.when(is_decimal_text(t), to_decimal(t, 9)))


def epoch_decimal_to_timestamp(value: Column) -> Column:
    """Epoch seconds (or milliseconds when |value| > 2e10) as a decimal, to a timestamp."""
    seconds = F.when(F.abs(value) > F.lit(2e10), value / F.lit(1000)).otherwise(value)
    in_range = (seconds > F.lit(-62135596800)) & (seconds < F.lit(253402300800))
    micros = F.round(seconds * F.lit(1_000_000)).cast(T.LongType())
    return F.when(in_range, F.timestamp_micros(micros))


def utc_date_parts(ts: Column | str, prefix: str = "pickup") -> dict[str, Column]:
    """Year, month, day of month and hour of a timestamp, taken in UTC.

    Computed from epoch seconds, so the result never depends on the session
    time zone. A null timestamp gives null parts.
    """
    secs = F.unix_seconds(_col(ts))
    day = F.date_from_unix_date(F.floor(secs / F.lit(_SECONDS_PER_DAY)).cast(T.IntegerType()))
    hour = F.floor(F.pmod(secs, F.lit(_SECONDS_PER_DAY)) / F.lit(3600)).cast(T.IntegerType())
    return {
        f"{prefix}_year": F.year(day),
        f"{prefix}_month": F.month(day),
        f"{prefix}_day": F.dayofmonth(day),
        f"{prefix}_hour": hour,
    }
