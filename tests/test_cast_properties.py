"""Property checks of the cleaner's casts against Python on generated text."""

import math
import re
from decimal import MAX_EMAX, MIN_EMIN, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.functions.parsing import to_double, to_int

DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
NON_FINITE = re.compile(r"(?i)(nan|[+-]?infinity)")
WHITE = " \t\n\r\f\v"

pieces = st.sampled_from(["", "-", "+", "0", "7", "12", ".", "5", "e", "E", "-3", "+2", " ", "\t", "NaN",
                          "Infinity", "inf", "x", "1e", "99999999999", "2147483647", "2147483648", ",", "d"])
texts = st.lists(pieces, min_size=1, max_size=5).map("".join)


def python_double(t):
    s = t.strip(WHITE)
    if DECIMAL.fullmatch(s) or NON_FINITE.fullmatch(s):
        return float(s)
    return None


def python_int(t):
    s = t.strip(WHITE)
    if not DECIMAL.fullmatch(s):
        return None
    with localcontext() as ctx:
        ctx.Emax, ctx.Emin, ctx.prec = MAX_EMAX, MIN_EMIN, 60
        d = Decimal(s)
        if abs(d) >= Decimal("1e20"):
            return None
        value = int(d.to_integral_value(rounding="ROUND_DOWN"))
    return value if -(2**31) <= value <= 2**31 - 1 else None


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=100, max_size=200))
def test_casts_agree_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, s string")
    rows = df.select("i", to_double("s").alias("d"), to_int("s").alias("n")).orderBy("i").collect()
    for row, text in zip(rows, values):
        expected = python_double(text)
        if expected is None or row.d is None:
            assert row.d == expected, text
        elif math.isnan(expected):
            assert math.isnan(row.d), text
        else:
            assert row.d == expected, text
        assert row.n == python_int(text), text
