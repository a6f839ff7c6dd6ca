"""Row selection that keeps an expensive verdict computed once.

Catalyst pushes a filter below the projection that computes its inputs and
rewrites it in terms of the projection's own inputs. For a cheap predicate
that is what we want; for a verdict built from dozens of parsed fields it
means the whole parse runs again inside the filter, where no common
subexpressions are shared. Here each row goes through a one-element array
that is null when the row is not wanted; an *outer* generator (for which
Spark infers no filter to push down) emits it, and the null rows are then
dropped by a filter on the generator's output, which cannot move below it.
The verdict stays a plain column read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` + ``columns`` of the rows where ``condition`` is true."""
    marked = F.struct(F.lit(True).alias("_chosen"), *[F.col(c) for c in columns])
    chosen = F.when(condition, F.array(marked))
    emitted = df.select(*keep, F.inline_outer(chosen))
    return emitted.where(F.col("_chosen")).select(*keep, *columns)
