"""Pickups per zone and hour: their forecast, and hours far from the usual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.staging import DEFAULT_END, DEFAULT_START, filter_period


def demand_forecast(
    staged: DataFrame, zones: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, prior: float = 2.0
) -> DataFrame:
    """Expected pickups of every zone for each hour of the seven days from ``end`` on,
    learned from trips picked up in [start, end): 168 rows per zone.

    Most zones see few trips in any one hour, so their own counts are mostly noise.
    A zone's trips are therefore first spread over the week as all trips are. Its own
    mean for the hour then counts the more, the more trips there are to back it:
    rates are taken as gamma-distributed around that first guess with shape
    ``prior``, and the forecast is their mean given the counts.

    Trips shrink to one row per zone and hour of the week inside each task.
    """
    first, after = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    days = (after - first).days
    if first.time() != dt.time() or after.time() != dt.time() or days < 7:
        raise ValueError(f"start and end must be midnights at least a week apart, got {start!r} and {end!r}")

    day = F.pmod(F.datediff(F.col("pickup_at").cast("date"), F.lit(after.date())), F.lit(7))
    hours = filter_period(staged, start, end).select("pickup_location_id", (day * 24 + F.hour("pickup_at")).alias("slot"))
    counts = hours.groupBy("pickup_location_id", "slot").agg(F.count("*").alias("n"))
    # 168 rows at most.
    week = counts.groupBy("slot").agg(F.sum("n").alias("slot_n"))
    week = week.select("slot", (F.col("slot_n") / F.sum("slot_n").over(Window.partitionBy(F.lit(0)))).alias("share"))

    grid = zones.select(
        F.col("location_id").cast("int").alias("pickup_location_id"), F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot")
    )
    known = grid.join(counts, ["pickup_location_id", "slot"], "left").join(F.broadcast(week), "slot", "left")
    ahead = F.floor(F.col("slot") / 24).cast("int")
    times = F.floor((ahead + days) / 7)  # how often the period has this weekday
    guess = F.sum("n").over(Window.partitionBy("pickup_location_id")) * F.col("share") / times
    rate = (F.coalesce("n", F.lit(0)) + prior) / (prior / guess + times)
    return known.select(
        "pickup_location_id",
        F.date_add(F.lit(after.date()), ahead).alias("trip_date"),
        (F.col("slot") % 24).cast("long").alias("pickup_hour"),
        # No trips in the zone, or none anywhere at this hour: none expected.
        F.coalesce(rate, F.lit(0.0)).alias("expected_trips"),
    )


def _median(sorted_values: Column) -> Column:
    """Median of a sorted array: the mean of its middle two values, if there are two."""
    size = F.size(sorted_values)
    low, high = (sorted_values[F.floor((size + shift) / 2).cast("int")] for shift in (-1, 0))
    return (low + high) / F.lit(2.0)


def demand_anomalies(staged: DataFrame, start: str, end: str, threshold: float = 3.0) -> DataFrame:
    """Zone hours of [start, end) with far more or fewer pickups than usual for the
    weekday and hour.

    The usual number is the median over all dates with that weekday, dates without
    trips included. An hour stands out if it is more than ``threshold`` spreads away;
    the spread is the median distance from the usual number, but at least its square
    root, by which counts vary anyway, and at least one.

    Trips shrink to hourly counts inside each task. A zone's counts for one weekday
    and hour then fit in one row, with one number for each week of the period.
    """
    first, after = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    if first.time() != dt.time() or after.time() != dt.time() or first >= after:
        raise ValueError(f"start and end must be midnights in order, got {start!r} and {end!r}")
    trips = filter_period(staged, start, end).select(
        "pickup_location_id", F.col("pickup_at").cast("date").alias("trip_date"), F.hour("pickup_at").cast("long").alias("pickup_hour")
    )
    counts = trips.groupBy("pickup_location_id", "trip_date", "pickup_hour").agg(F.count("*").alias("n"))
    day = F.pmod(F.datediff("trip_date", F.lit(first.date())), F.lit(7)).alias("day")
    # Without a trip on any of its dates, an hour has nothing unusual.
    weekly = counts.groupBy("pickup_location_id", "pickup_hour", day).agg(F.map_from_entries(F.collect_list(F.struct("trip_date", "n"))).alias("known"))
    dates = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit((after - first).days // 7)), lambda week: F.date_add(F.lit(first.date()), F.col("day") + 7 * week)),
        lambda date: date < F.lit(after.date()),
    )
    weekly = weekly.withColumn("dates", dates)
    weekly = weekly.withColumn("counts", F.transform("dates", lambda date: F.coalesce(F.col("known")[date], F.lit(0))))
    weekly = weekly.withColumn("usual_trips", _median(F.array_sort("counts")))
    away = F.array_sort(F.transform("counts", lambda n: F.abs(n - F.col("usual_trips"))))
    weekly = weekly.withColumn("spread", F.greatest(_median(away), F.sqrt("usual_trips"), F.lit(1.0)))
    hours = weekly.select("*", F.explode(F.arrays_zip(F.col("dates").alias("trip_date"), F.col("counts").alias("total_trips"))).alias("at"))
    far = F.abs(F.col("at.total_trips") - F.col("usual_trips")) > threshold * F.col("spread")
    return hours.where(far).select("pickup_location_id", "at.trip_date", "pickup_hour", "at.total_trips", "usual_trips")
