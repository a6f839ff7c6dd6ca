"""Dense row positions in a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark (``orderBy``), the
sorted partitions are checkpointed so that every later read sees the same
partitions in the same order, and each row's position is its partition's
offset (a running sum over one count per partition, a table no larger than the
partition count) plus its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.session import ensure_checkpoint_dir


def with_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    total_name: str | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order``, which should be total.

    Ties (if ``order`` is not total) get distinct positions in an arbitrary
    but fixed order. With ``total_name``, every row also carries the total
    row count. The input (unless ``materialize_input`` is false, for input
    that is cheap to read twice, such as a persisted DataFrame) and the sorted
    rows are each written once to the session's checkpoint folder, which must
    be on storage every executor can reach.
    """
    ensure_checkpoint_dir(df.sparkSession)
    columns = df.columns
    # Range partitioning samples its input in a job of its own; materialising
    # the input first keeps an expensive upstream plan from running twice.
    source = df.checkpoint(eager=True) if materialize_input else df
    fixed = source.orderBy(*order).checkpoint(eager=True)
    part = F.spark_partition_id()
    tagged = fixed.select(
        *columns,
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_index"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    # One row per partition of the sorted data: small and bounded, so broadcast.
    joined = tagged.join(F.broadcast(offsets), "_part")
    extra = [F.col("_total").alias(total_name)] if total_name else []
    return joined.select(*columns, (F.col("_offset") + F.col("_index") + 1).alias(name), *extra)
