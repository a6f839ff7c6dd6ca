"""Tumbling count windows: every ``size`` accepted records, in arrival order, form a batch.

At ingest, a buffer releases a batch when its 200th accepted record arrives
and keeps a shorter tail pending. Over a table this becomes a numbering
problem: rank the accepted rows by arrival sequence (gaps in the
sequence do not matter) and cut the ranks into blocks. The ranking is
distributed (:func:`cabflow.operators.ordering.with_positions`), never a
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators.ordering import with_positions
from cabflow.schema import BATCH_SIZE


def batch_columns(rank: str, total: str, size: int = BATCH_SIZE, offset: int = 0):
    """batch_id and pending for 1-based ``rank`` among ``total`` rows."""
    r = F.col(rank) - 1
    batch_id = (F.floor(r / F.lit(size)).cast(T.LongType()) + F.lit(offset)).alias("batch_id")
    full_rows = F.floor(F.col(total) / F.lit(size)) * F.lit(size)
    pending = (F.col(rank) > full_rows).alias("pending")
    return batch_id, pending


def count_batches(
    accepted: DataFrame, size: int = BATCH_SIZE, seq: str = "seq", offset: int = 0
) -> DataFrame:
    """Add batch_id and pending to accepted rows ranked by ``seq``.

    batch_id = (rank - 1) div size, counting from ``offset``; pending is true
    exactly for the rows of a last batch holding fewer than ``size`` rows.
    Every other batch holds exactly ``size`` rows.
    """
    if size < 1:
        raise ValueError("batch size must be at least 1")
    ranked = with_positions(accepted, [F.asc(seq)], "_rank", "_accepted")
    batch_id, pending = batch_columns("_rank", "_accepted", size, offset)
    return ranked.select(*accepted.columns, batch_id, pending)
