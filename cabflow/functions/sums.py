"""Sums of doubles that don't depend on the order of the rows.

Adding doubles rounds each time, so the last digits of a plain sum change with
the way a table is split into tasks. Here each value is cut into whole numbers of
a few bits, which add up exactly in any order, and only the totals are rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits per part. Sums of such parts fit a long up to some 8e12 rows.
PART = float(1 << 20)
#: Parts below the point: values are added to the 60th binary place.
PARTS = 3


def steady_sum(value: Column) -> Column:
    """The sum of a column of doubles, bit for bit the same for any order of its rows; null without values.

    Values from 2**20 on, infinities and NaN are added the plain way.
    """
    usual = F.abs(value) < PART  # not so for NaN, which counts as larger than all numbers
    rest = F.when(usual, value)
    sums = []
    for _ in range(PARTS + 1):
        whole = F.floor(rest)
        sums.append(F.sum(whole))
        rest = (rest - whole) * PART
    total = sums[-1] / PART
    for part in sums[-2:0:-1]:
        total = (part + total) / PART
    total = sums[0] + total
    large = F.sum(F.when(~usual, value))
    return F.coalesce(total + large, total, large)
