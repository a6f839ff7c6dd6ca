"""Where and when taxis are needed: trips under way, balance of areas, hotspots, arrival of data, usual fares.

Times are UTC whatever the session's time zone, and count to the microsecond.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.session import ensure_checkpoint_dir

DAY, MINUTE = 86_400_000_000, 60_000_000
#: Cells are numbered in one long by latitude, then longitude.
CELLS_AROUND = 1_000_000


def utc_hour(time: Column) -> Column:
    return (F.pmod(F.floor(F.unix_seconds(time) / 3600), F.lit(24))).cast("int")


def day_of_micros(micros: Column) -> Column:
    # Whole seconds first: their quotient is exact in a double, that of microseconds need not be.
    return F.floor(F.floor(micros / 1_000_000) / 86_400)


def cell(coordinate: Column, per_degree: int) -> Column:
    """The number of the cell, ``per_degree`` to one degree, that a coordinate lies in once taken to a millionth."""
    return F.floor(F.round(coordinate * 1_000_000).cast("long") / (1_000_000 // per_degree)).cast("int")


def on_earth(latitude: Column, longitude: Column) -> Column:
    """Whether both are within their range; not so for null and NaN."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def taxi_balance(trips: DataFrame) -> DataFrame:
    """Per area of a hundredth of a degree and hour of day: trips that leave and reach it, and the surplus of arrivals."""
    ends = [
        F.struct(F.col(f"{end}_latitude").alias("lat"), F.col(f"{end}_longitude").alias("lon"),
                 utc_hour(F.col(f"{end}_datetime")).alias("hour"), F.lit(end == "pickup").alias("leaves"))
        for end in ("pickup", "dropoff")
    ]
    points = trips.select(F.inline(F.array(*ends))).where(on_earth(F.col("lat"), F.col("lon")))
    areas = points.groupBy(cell(F.col("lat"), 100).alias("lat_cell"), cell(F.col("lon"), 100).alias("lon_cell"), "hour")
    counts = areas.agg(F.count_if("leaves").alias("departures"), F.count_if(~F.col("leaves")).alias("arrivals"))
    return counts.withColumn("surplus", F.col("arrivals") - F.col("departures"))


def taxis_in_use(trips: DataFrame) -> DataFrame:
    """Per UTC day: hours driven with passengers, the most trips under way at once, and when that was first so.

    The number under way is followed minute by minute, each minute by itself, and
    the minutes of a day are then put together, so a busy day is no single task.
    """
    start, end = F.unix_micros("pickup_datetime"), F.unix_micros("dropoff_datetime")
    driven = trips.select(start.alias("start"), end.alias("end")).where(F.col("end") > F.col("start"))
    days = F.explode(F.sequence(day_of_micros(F.col("start")), day_of_micros(F.col("end") - 1))).alias("day")
    midnight = F.col("day") * DAY
    parts = driven.select("start", "end", days).select(
        "day", F.greatest("start", midnight).alias("start"), F.least("end", midnight + DAY).alias("end")
    )
    # What ends at midnight leaves with the day.
    changes = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("micros")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("micros")),
    )
    moments = parts.select("day", F.inline(changes)).groupBy("day", "at").agg(
        F.sum("change").alias("change"), F.sum("micros").alias("micros")
    )
    minute = F.floor((F.col("at") - midnight) / MINUTE)
    within = Window.partitionBy("day", "minute").orderBy("at")
    followed = moments.withColumn("minute", minute).withColumn("count", F.sum("change").over(within))
    # The highest count, and the first moment of it.
    highest = lambda count: F.max(F.struct(count.alias("count"), (-F.col("at")).alias("before")))
    minutes = followed.groupBy("day", "minute").agg(
        highest(F.col("count")).alias("top"), F.sum("change").alias("change"), F.sum("micros").alias("micros")
    )
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    joined = minutes.select(
        "day", "micros", (-F.col("top.before")).alias("at"), (F.col("top.count") + F.coalesce(F.sum("change").over(earlier), F.lit(0))).alias("count"),
        (F.col("minute") < 1440).alias("within"),
    )
    peak = F.max(F.when(F.col("within"), F.struct("count", (-F.col("at")).alias("before"))))
    return joined.groupBy("day").agg((F.sum("micros") / 3.6e9).alias("taxi_hours"), peak.alias("peak")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "taxi_hours",
        F.col("peak.count").alias("peak_trips"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
    )


def joined_cells(cells: DataFrame) -> DataFrame:
    """``id`` and ``root`` of each cell: the smallest id that a chain of touching cells leads to.

    ``cells`` has one column ``id`` (latitude cell times ``CELLS_AROUND`` plus
    longitude cell). Each round takes the smallest root around and then that
    cell's own root, so the rounds grow with the logarithm of the longest chain
    in most cases. Each round is written to the checkpoint folder.
    """
    steps = F.array(*(F.lit(a * CELLS_AROUND + b) for a, b in product((-1, 0, 1), repeat=2)))
    touching = cells.select("id", F.explode(F.transform(steps, lambda s: F.col("id") + s)).alias("other"))
    links = touching.join(cells.select(F.col("id").alias("other")), "other", "left_semi").checkpoint()
    roots, before = cells.select("id", F.col("id").alias("root")), None
    while True:
        around = links.join(roots.select(F.col("id").alias("other"), "root"), "other").groupBy("id").agg(F.min("root").alias("root"))
        beyond = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        roots = around.join(beyond, "root").select("id", F.col("further").alias("root")).checkpoint()
        state = roots.agg(F.sum("root")).first()[0]
        if state == before:
            return roots
        before = state


def pickup_hotspots(trips: DataFrame, factor: float = 2) -> DataFrame:
    """Areas of touching busy cells, a thousandth of a degree each way, with their pickups.

    A cell is busy if it has ``factor`` times the pickups of the mean cell that has any.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    latitude, longitude = F.col("pickup_latitude"), F.col("pickup_longitude")
    counted = trips.where(on_earth(latitude, longitude)).groupBy(
        (cell(latitude, 1000).cast("long") * CELLS_AROUND + cell(longitude, 1000)).alias("id")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum(latitude).alias("lat"), F.sum(longitude).alias("lon")).checkpoint()
    mean = counted.agg(F.avg("trips")).first()[0] or 0
    busy = counted.where(F.col("trips") >= factor * mean)
    spots = busy.join(joined_cells(busy.select("id")), "id").groupBy("root").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("trips").alias("trip_count"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon")
    )
    # Longitude cells lie between -180,000 and 180,000, so they round away from the latitude cell.
    lat_cell = F.round(F.col("root") / CELLS_AROUND).cast("long")
    return spots.select(
        lat_cell.cast("int").alias("lat_cell"), (F.col("root") - lat_cell * CELLS_AROUND).cast("int").alias("lon_cell"),
        "cells", "trip_count", (F.col("lat") / F.col("trip_count")).alias("latitude"), (F.col("lon") / F.col("trip_count")).alias("longitude"),
    )


def day_completeness(arrivals: DataFrame) -> DataFrame:
    """Per pickup day: its trips, when 99 in 100 had arrived, and when the last had.

    ``arrivals`` has pickup_date and received_at. The hour that holds the sought
    arrival comes from counts per hour; only that hour's arrivals are put in order.
    """
    ensure_checkpoint_dir(arrivals.sparkSession)
    hour = F.floor(F.unix_seconds("received_at") / 3600)
    moments = arrivals.groupBy("pickup_date", hour.alias("hour"), "received_at").agg(F.count(F.lit(1)).alias("trips")).checkpoint()
    hours = moments.groupBy("pickup_date", "hour").agg(F.sum("trips").alias("arrived"), F.max("received_at").alias("last_at"))
    day = Window.partitionBy("pickup_date")
    upto = F.sum("arrived").over(day.orderBy("hour"))
    placed = hours.select(
        "pickup_date", "hour", "arrived", upto.alias("upto"), F.sum("arrived").over(day).alias("n"), F.max("last_at").over(day).alias("last_at")
    ).withColumn("place", F.col("n") - F.floor(F.col("n") / 100))
    sought = placed.where((F.col("place") <= F.col("upto")) & (F.col("place") > F.col("upto") - F.col("arrived")))
    # One row per pickup day.
    within = moments.join(F.broadcast(sought), ["pickup_date", "hour"])
    reached = F.col("upto") - F.col("arrived") + F.sum("trips").over(day.orderBy("received_at"))
    found = within.withColumn("reached", reached).where("reached >= place")
    return found.groupBy("pickup_date").agg(
        F.max("n").alias("trips"), F.min("received_at").alias("complete_at"), F.max("last_at").alias("last_at")
    )


#: Distance classes per factor of e, and the highest class.
CLASSES, LAST_CLASS = 16, 120
#: Amounts count up to this when fares are learnt.
HIGHEST_FARE = 1e6


def distance_class(distance: Column) -> Column:
    """A class of similar distances; infinite and NaN ones belong to the last."""
    known = F.when(F.isnan(distance) | (distance > 1e6), F.lit(1e6)).otherwise(F.greatest(distance, F.lit(0.0)))
    return F.least(F.floor(F.log1p(known) * CLASSES), F.lit(LAST_CLASS)).cast("int")


def expected_amounts(stored: DataFrame, trips: DataFrame) -> DataFrame:
    """``trips`` with expected_amount, the median amount of stored trips of similar distance.

    Distances that no stored trip has get the median of all. Null only if nothing is stored.
    """
    median = F.percentile_approx(F.least("total_amount", F.lit(HIGHEST_FARE)), 0.5, F.lit(10_000))
    learnt = stored.groupBy(distance_class(F.col("trip_distance")).alias("class")).agg(median.alias("usual"))
    # One row per distance class, at most LAST_CLASS + 1.
    matched = trips.withColumn("class", distance_class(F.col("trip_distance"))).join(F.broadcast(learnt), "class", "left")
    overall = stored.agg(median.alias("usual")).first()["usual"]
    return matched.withColumn("expected_amount", F.coalesce("usual", F.lit(overall).cast("double"))).drop("class", "usual")
