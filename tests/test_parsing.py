"""Text conversions of the cleaner, on small rows built here (odd values included)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cabflow.functions.parsing import (
    epoch_to_timestamp,
    to_double,
    to_int,
    to_timestamp_utc,
    utc_date_parts,
    whole_int_from_trimmed,
)

UTC = dt.timezone.utc


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


INT_CASES = [
    ("2.0", 2), ("7.5", 7), ("-7.9", -7), ("-1", -1), (" 3 ", 3), ("\t4\n", 4), ("1e3", 1000),
    ("99999999999", None), ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("2147483648", None), ("NaN", None), ("Infinity", None), ("VTS", None), ("", None), ("  ", None),
    ("NA", None), ("vendor_id", None), (None, None), ("1.5f", None), ("0x10", None),
]


@pytest.mark.parametrize("text,expected", INT_CASES)
def test_to_int(spark, text, expected):
    row = _one_column(spark, [text]).select(to_int("s").alias("v")).first()
    assert row.v == expected


DOUBLE_CASES = [
    (" 1.81 ", 1.81), ("0", 0.0), ("-3.5", -3.5), ("999", 999.0), (".5", 0.5), ("5.", 5.0), ("1e-3", 0.001),
    ("Infinity", math.inf), ("-infinity", -math.inf), ("NaN", "nan"), ("nan", "nan"),
    ("NA", None), ("n/a", None), ("", None), (" ", None), ("trip_distance", None), ("1d", None), (None, None),
]


@pytest.mark.parametrize("text,expected", DOUBLE_CASES)
def test_to_double(spark, text, expected):
    value = _one_column(spark, [text]).select(to_double("s").alias("v")).first().v
    if expected == "nan":
        assert math.isnan(value)
    else:
        assert value == expected


TS_CASES = [
    ("2024-01-01T04:30:00-05:00", dt.datetime(2024, 1, 1, 9, 30, tzinfo=UTC)),
    ("2024-12-31T23:30:00-05:00", dt.datetime(2025, 1, 1, 4, 30, tzinfo=UTC)),
    ("2024-01-01", dt.datetime(2024, 1, 1, tzinfo=UTC)),
    ("2024-01-01 10:00", dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)),
    ("2024-01-01T10:00Z", dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)),
    ("2024-01-01T10:00+01:00", dt.datetime(2024, 1, 1, 9, 0, tzinfo=UTC)),
    (" 2024-01-01 10:00:01.5 ", dt.datetime(2024, 1, 1, 10, 0, 1, 500000, tzinfo=UTC)),
    ("2025-08-06T09:30:00.000001Z", dt.datetime(2025, 8, 6, 9, 30, 0, 1, tzinfo=UTC)),
    ("2024-01-01T10:00:00+00:00", dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)),
    ("2024-02-31T00:00:00", None), ("2025-02-30T00:00:00", None), ("2024-13-01", None),
    ("01/05/2024 08:14", None), ("08:00:00", None), ("1702909447", None), ("NA", None), ("", None),
    ("2024-01-01T10:00:00.1234567", None), ("2024-01-01T24:00:00", None), ("not-a-time", None), (None, None),
]


@pytest.mark.parametrize("text,expected", TS_CASES)
def test_to_timestamp_utc(spark, text, expected):
    value = _one_column(spark, [text]).select(to_timestamp_utc("s").alias("v")).first().v
    if expected is None:
        assert value is None
    else:
        # The session zone is UTC, so Spark hands back naive UTC wall-clock values.
        assert value == expected.astimezone(UTC).replace(tzinfo=None)


def test_timestamps_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = _one_column(spark, ["2023-12-31T23:30:00-05:00", "2024-01-01 00:30"])
        ts = to_timestamp_utc("s")
        parts = utc_date_parts(ts)
        rows = df.select(F.unix_micros(ts).alias("us"), *[c.alias(n) for n, c in parts.items()]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[0].us == int(dt.datetime(2024, 1, 1, 4, 30, tzinfo=UTC).timestamp() * 1_000_000)
    assert (rows[0].pickup_year, rows[0].pickup_month, rows[0].pickup_day, rows[0].pickup_hour) == (2024, 1, 1, 4)
    assert (rows[1].pickup_year, rows[1].pickup_month, rows[1].pickup_day, rows[1].pickup_hour) == (2024, 1, 1, 0)


def test_date_parts_before_1970(spark):
    df = _one_column(spark, ["1969-12-31T23:59:59Z"])
    parts = utc_date_parts(to_timestamp_utc("s"))
    row = df.select(*[c.alias(n) for n, c in parts.items()]).first()
    assert (row.pickup_year, row.pickup_month, row.pickup_day, row.pickup_hour) == (1969, 12, 31, 23)


def test_long_fractions_are_cut_not_rounded(spark):
    texts = ["7.9999999999999999999", "-0.99999999999999999999", "-7.99999999999999999999", "+.9", "5.", "2147483647.9", "2147483648.1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", to_int("t").alias("n")).collect()
    assert [r.n for r in sorted(rows)] == [7, 0, -7, 0, 5, 2147483647, None]


def test_exponents_of_any_size_are_read(spark):
    texts = ["1e2147483647", "-12e2147483646", "1e-2147483647", "0e2147483647", "1e-99999999999", "2.5e1", "1e10"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select(
        "i", to_int("t").alias("n"), whole_int_from_trimmed(F.col("t")).alias("whole"), epoch_to_timestamp("t").isNull().alias("no_time")
    ).collect()
    assert [r.n for r in sorted(rows)] == [None, None, 0, 0, 0, 25, None]
    assert [r.whole for r in sorted(rows)][5:] == [25, None]
    assert [r.no_time for r in sorted(rows)][:2] == [True, True]
