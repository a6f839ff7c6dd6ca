"""Queries over stored trips: the summary, pickup-location counts and rankings.

A pickup location is an exact (latitude, longitude) pair of doubles: no
rounding, grid or zone. Spark's grouping already treats null as a value,
NaN as equal to NaN and -0.0 as equal to 0.0, which is the pair rule here.
All aggregates run as partial (map-side) plus final hash aggregation, so a
location holding a large share of all trips costs one partial row per task,
not a hot shuffle partition.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.sums import steady_sum
from cabflow.operators.ordering import with_positions
from cabflow.schema import SUMMARY_SCHEMA

LAT, LON = "pickup_latitude", "pickup_longitude"


def rank_order() -> tuple[Column, Column, Column]:
    """Busiest first; ties by latitude then longitude ascending, NaN after every
    number and null after NaN, so the order is total over distinct pairs."""
    return (F.desc("trip_count"), F.asc_nulls_last(LAT), F.asc_nulls_last(LON))


MIN_LIMIT, MAX_LIMIT, DEFAULT_LIMIT = 1, 100, 10


def summary_stats(trips: DataFrame) -> DataFrame:
    """Seven whole-table metrics in one aggregate: always exactly one row.

    total_trips, total/average/max distance, total revenue, average fare (the
    mean total_amount) and average passengers (mean over non-null counts,
    zeros included). A table without rows gives 0 everywhere; a table whose
    passenger counts are all null gives a null average_passengers. The result does
    not depend on the order of the rows, to the last bit.
    """
    rows = F.count(F.lit(1))
    distance, amount = steady_sum(F.col("trip_distance")), steady_sum(F.col("total_amount"))

    def unless_empty(metric: Column) -> Column:
        return F.when(rows == 0, F.lit(0.0)).otherwise(metric)

    return trips.agg(
        rows.alias("total_trips"),
        unless_empty(distance).alias("total_distance"),
        unless_empty(distance / F.nullif(F.count("trip_distance"), F.lit(0))).alias("average_distance"),
        unless_empty(F.max("trip_distance")).alias("max_distance"),
        unless_empty(amount).alias("total_revenue"),
        unless_empty(amount / F.nullif(F.count("total_amount"), F.lit(0))).alias("average_fare"),
        unless_empty(F.avg("passenger_count")).alias("average_passengers"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_SCHEMA.fields])


def partial_sums() -> list[Column]:
    """Aggregates of trips that :func:`merged_sums` can add up later, whatever way the trips are split."""
    return [
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("distance_sum"),
        F.max("trip_distance").alias("distance_max"),
        F.sum("total_amount").alias("amount_sum"),
        F.count("passenger_count").alias("passenger_rows"),
        F.sum("passenger_count").cast("long").alias("passenger_sum"),
    ]


def merged_sums() -> list[Column]:
    """The partial sums of several parts as those of all their trips."""
    added = [F.sum(c).alias(c) for c in ("trips", "distance_sum", "amount_sum", "passenger_rows", "passenger_sum")]
    return [*added, F.max("distance_max").alias("distance_max")]


def metrics_of_sums() -> list[Column]:
    """The seven metrics of :func:`summary_stats` from partial sums; zeros where there were no trips."""
    trips = F.coalesce("trips", F.lit(0))
    per_passenger_row = F.when(F.col("passenger_rows") > 0, F.col("passenger_sum") / F.col("passenger_rows"))
    metrics = [
        F.col("distance_sum"), F.col("distance_sum") / F.col("trips"), F.col("distance_max"),
        F.col("amount_sum"), F.col("amount_sum") / F.col("trips"), per_passenger_row,
    ]
    columns = [trips, *(F.when(trips == 0, F.lit(0.0)).otherwise(m) for m in metrics)]
    return [c.cast(f.dataType).alias(f.name) for c, f in zip(columns, SUMMARY_SCHEMA.fields)]


def location_counts(trips: DataFrame) -> DataFrame:
    """Trips per exact pickup pair: pickup_latitude, pickup_longitude, trip_count."""
    return trips.groupBy(LAT, LON).agg(F.count(F.lit(1)).alias("trip_count"))


def locations_by_count(trips: DataFrame) -> DataFrame:
    """Every pickup pair with its 1-based position in :func:`rank_order`.

    Positions are assigned without a single-partition window (see
    :func:`cabflow.operators.ordering.with_positions`), so this scales to any
    number of distinct pairs.
    """
    ranked = with_positions(location_counts(trips), rank_order(), "position")
    return ranked.select("position", LAT, LON, "trip_count")


def check_limit(limit: int) -> int:
    """Validate a top-N size: an integer from 1 to 100."""
    if isinstance(limit, bool) or not isinstance(limit, int) or not MIN_LIMIT <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be an integer from {MIN_LIMIT} to {MAX_LIMIT}, got {limit!r}")
    return limit


def top_pickup_locations(trips: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` busiest pickup pairs in rank order (a prefix of the full ranking).

    Planned as a bounded top-k (TakeOrderedAndProject): each task keeps only
    its best ``limit`` pairs, so nothing close to the whole table is sorted.
    """
    check_limit(limit)
    return location_counts(trips).orderBy(*rank_order()).limit(limit)


#: Classes of pickup pairs whose counts bound those of the pairs in them.
PAIR_CLASSES = 1 << 16


def top_pickups_by_bounds(trips: DataFrame, limit: int = DEFAULT_LIMIT, classes: int = PAIR_CLASSES) -> DataFrame:
    """:func:`top_pickup_locations` without shuffling pairs that cannot be among the first.

    Most pairs of a very large table occur once, and counting them all moves
    nearly every row. Here pairs fall into classes by a hash, and no pair occurs
    more often than its class. The pairs of the largest classes are counted
    first; whatever class is smaller than the last of their best ``limit`` is out,
    and the rest are counted in full. Three passes over two columns, exact results.
    """
    check_limit(limit)
    of_pair = F.pmod(F.xxhash64(_canonical(LAT), _canonical(LON)), F.lit(classes)).cast("int")
    points = trips.select(LAT, LON, of_pair.alias("class"))
    sizes = points.groupBy("class").agg(F.count(F.lit(1)).alias("rows"))
    # At most ``classes`` rows, so that both lists below may go to every task.
    largest = sizes.orderBy(F.desc("rows"), "class").limit(4 * limit).select("class")
    first = location_counts(points.join(F.broadcast(largest), "class", "left_semi")).orderBy(*rank_order()).limit(limit).collect()
    least = first[-1]["trip_count"] if len(first) == limit else 0
    possible = sizes.where(F.col("rows") >= least).select("class")
    return location_counts(points.join(F.broadcast(possible), "class", "left_semi")).orderBy(*rank_order()).limit(limit)


def distinct_pickup_points(trips: DataFrame) -> DataFrame:
    """One row: distinct_points, the number of exact pickup pairs (0 when empty)."""
    return location_counts(trips).agg(F.count(F.lit(1)).alias("distinct_points"))


def _canonical(c: str) -> Column:
    """One bit pattern per value: -0.0 becomes 0.0 and every NaN the same NaN."""
    col = F.col(c)
    return F.when(F.isnan(col), F.lit(float("nan"))).when(col == 0.0, F.lit(0.0)).otherwise(col)


def approx_distinct_pickup_points(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: approx_points, a HyperLogLog++ estimate of the distinct pickup pairs.

    Memory is fixed by ``rsd`` (relative standard deviation), whatever the
    table size; sketches merge across tasks in any order, so the estimate
    does not depend on how the input is split. An empty table gives 0.
    """
    pair = F.struct(_canonical(LAT).alias("lat"), _canonical(LON).alias("lon"))
    return trips.agg(F.approx_count_distinct(pair, rsd).cast(T.DoubleType()).alias("approx_points"))


def _pair_key(c: str) -> Column:
    # Spark renders doubles in the shortest text that reads back exactly.
    return F.coalesce(_canonical(c).cast(T.StringType()), F.lit("null"))


def _from_key(c: Column) -> Column:
    return F.when(c != "null", c.cast(T.DoubleType()))


def approx_top_pickup_locations(trips: DataFrame, k: int = DEFAULT_LIMIT, eps: float = 0.001) -> DataFrame:
    """Heavy-hitter pickup pairs with estimated counts, in bounded memory.

    Uses Spark's frequent-items sketch (``approx_top_k``), which tracks a
    fixed number of items per task and merges sketches; each estimate is
    within ``eps`` times the row count of the true count. At most ``k`` rows of
    pickup_latitude, pickup_longitude, trip_count_estimate, by estimate
    descending.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # The sketch's error bound is 3.5 / (map size); track enough items that it
    # stays under eps whatever power-of-two map size the sketch picks.
    tracked = max(k, int(math.ceil(4.0 / eps)))
    key = F.concat(_pair_key(LAT), F.lit(" "), _pair_key(LON))
    top = trips.select(key.alias("pair")).agg(
        F.expr(f"approx_top_k(pair, {int(k)}, {tracked})").alias("top")
    )
    items = top.select(F.posexplode("top").alias("rank", "it"))
    parts = F.split(F.col("it.item"), " ")
    return items.select(
        _from_key(parts.getItem(0)).alias(LAT),
        _from_key(parts.getItem(1)).alias(LON),
        F.col("it.count").cast(T.DoubleType()).alias("trip_count_estimate"),
        "rank",
    ).orderBy("rank").drop("rank")


def partition_row_counts(trips: DataFrame) -> DataFrame:
    """Rows per pickup day: pickup_year, pickup_month, pickup_day, trip_count."""
    return trips.groupBy("pickup_year", "pickup_month", "pickup_day").agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def day_key(y: Column, m: Column, d: Column) -> Column:
    return y * 10000 + m * 100 + d


def trips_between(trips: DataFrame, start: date, end: date) -> DataFrame:
    """Rows whose pickup day (year, month, day parts) lies in [start, end].

    The predicate uses only the partition columns, so on a day-partitioned
    table Spark reads only the matching day folders; the year bound is also
    pushed into Parquet row-group statistics.
    """
    start, end = _as_date(start), _as_date(end)
    y, m, d = F.col("pickup_year"), F.col("pickup_month"), F.col("pickup_day")
    key = day_key(y, m, d)
    lo = start.year * 10000 + start.month * 100 + start.day
    hi = end.year * 10000 + end.month * 100 + end.day
    return trips.where(y.between(start.year, end.year) & key.between(lo, hi))


def _as_date(value: date | str) -> date:
    return date.fromisoformat(value) if isinstance(value, str) else value


def summary_for_date_range(trips: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """The seven summary metrics over the pickup days from ``start`` to ``end`` inclusive."""
    return summary_stats(trips_between(trips, start, end))


def top_pickups_for_date_range(
    trips: DataFrame, start: date | str, end: date | str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Top-N pickup pairs among trips picked up from ``start`` to ``end`` inclusive."""
    check_limit(limit)
    return top_pickup_locations(trips_between(trips, start, end), limit)


def results_json(trips: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """One row of two JSON texts: the summary object and the top-N list.

    summary_json keeps the seven keys in order and writes nulls as null;
    top_locations_json is an array of {pickup_latitude, pickup_longitude,
    trip_count} objects in rank order. The two single-row results are
    combined by an aggregate over their union, not a join.
    """
    keep_nulls = {"ignoreNullFields": "false"}
    summary = summary_stats(trips)
    summary_json = summary.select(
        F.to_json(F.struct(*summary.columns), keep_nulls).alias("summary_json"),
        F.lit(None).cast(T.StringType()).alias("top_locations_json"),
    )
    ranked = top_pickup_locations(trips, limit).withColumn(
        "rank", F.row_number().over(Window.orderBy(*rank_order()))
    )
    entries = F.array_sort(F.collect_list(F.struct("rank", LAT, LON, "trip_count")))
    objects = F.transform(
        entries, lambda e: F.struct(e[LAT].alias(LAT), e[LON].alias(LON), e["trip_count"].alias("trip_count"))
    )
    top_json = ranked.agg(
        F.lit(None).cast(T.StringType()).alias("summary_json"),
        F.to_json(objects, keep_nulls).alias("top_locations_json"),
    )
    both = summary_json.unionByName(top_json)
    return both.agg(
        F.first("summary_json", ignorenulls=True).alias("summary_json"),
        F.first("top_locations_json", ignorenulls=True).alias("top_locations_json"),
    )
