"""Where trips go, how many are under way at once, and the cabs they take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import ntz, trip_date
from farebox.functions.numeric import units
from farebox.operators.enrich import with_zones
from farebox.operators.marts import rounded
from farebox.operators.staging import DEFAULT_END, DEFAULT_START

HOUR_MICROS = 3_600_000_000


def zone_flows(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup and dropoff zone: trips, median and 90th-percentile minutes, mean
    fare and revenue.

    Trips are first counted per pair and duration, so a busy pair shrinks inside
    each task and the exact percentiles are read off running counts. Zone names
    join the finished rows, not the trips.
    """
    pair = ["pickup_location_id", "dropoff_location_id"]
    counts = staged.groupBy(*pair, "trip_duration_minutes").agg(
        F.count("*").alias("n"), F.sum(units(F.col("fare_amount"))).alias("fare"), F.sum(units(F.col("total_amount"))).alias("total")
    )
    every = Window.partitionBy(*pair)
    running = every.orderBy("trip_duration_minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns({"reached": F.sum("n").over(running), "trips": F.sum("n").over(every)})

    def percentile(tenths: int) -> Column:
        return F.min(F.when(10 * F.col("reached") >= tenths * F.col("trips"), F.col("trip_duration_minutes")))

    flows = counts.groupBy(*pair).agg(
        F.sum("n").alias("total_trips"),
        percentile(5).alias("median_duration_minutes"),
        percentile(9).alias("p90_duration_minutes"),
        F.sum("fare").alias("fare"),
        F.sum("total").alias("total"),
    )
    return with_zones(flows, zones).select(
        *pair, "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough",
        "total_trips", "median_duration_minutes", "p90_duration_minutes",
        rounded("CAST(fare AS DOUBLE) / CAST(total_trips * 10000 AS DOUBLE)", 2, "avg_fare_usd"),
        rounded("CAST(total AS DOUBLE) / 10000D", 2, "total_revenue_usd"),
    )


def trips_in_progress(staged: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per clock hour of [start, end): the most trips under way at any instant, and
    their mean number over the hour. Hours without trips have zeros.

    Every pickup adds one and every dropoff takes one away. These changes are
    summed per instant before they are shuffled, and running counts stay within
    an hour; only one row per hour meets in one place, to carry trips over.
    """
    first = dt.datetime.fromisoformat(start)
    n_hours = (dt.datetime.fromisoformat(end) - first) // dt.timedelta(hours=1)
    changes = staged.where("dropoff_at > pickup_at").select(
        F.explode(
            F.array(
                F.struct(F.col("pickup_at").alias("at"), F.lit(1).alias("change")),
                F.struct(F.col("dropoff_at").alias("at"), F.lit(-1).alias("change")),
            )
        ).alias("event")
    ).select("event.*").where(F.col("at") < ntz(end))
    # Calendar parts, so that no session time zone moves an hour.
    hour = F.datediff(F.col("at").cast("date"), F.lit(first.date())) * 24 + F.hour("at") - first.hour
    within = F.minute("at") * F.lit(60_000_000).cast("long") + F.expr("CAST(extract(SECOND FROM at) * 1000000 AS LONG)")
    changes = changes.select(hour.cast("long").alias("hour"), within.alias("micros"), "change")
    # Each hour has its first instant, with or without a change there.
    hours = staged.sparkSession.range(n_hours).select(F.col("id").alias("hour"), F.lit(0).cast("long").alias("micros"), F.lit(0).alias("change"))
    instants = changes.unionByName(hours).groupBy("hour", "micros").agg(F.sum("change").alias("change"))
    running = Window.partitionBy("hour").orderBy("micros").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_hour = instants.withColumn("level", F.sum("change").over(running)).groupBy("hour").agg(
        F.sum("change").alias("change"),
        F.max("level").alias("peak"),
        F.sum(F.col("change") * (F.lit(HOUR_MICROS) - F.col("micros"))).alias("busy"),
    )
    earlier = Window.partitionBy(F.lit(0)).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return per_hour.withColumn("carried", carried).select(
        (ntz(start) + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("hour_start"),
        (F.col("carried") + F.col("peak")).alias("peak_trips"),
        ((F.col("carried") * HOUR_MICROS + F.col("busy")).cast("double") / float(HOUR_MICROS)).alias("avg_trips"),
    )


def fleet_plan(staged: DataFrame) -> DataFrame:
    """Per pickup date and zone: how many cabs must start the date there, and how many
    end there, if the fewest cabs serve all of the date's trips without ever
    driving empty.

    A cab that has dropped someone off waits in that zone for a later pickup. Which
    of the waiting cabs takes it doesn't matter, so no trips are paired: a zone needs
    as many cabs from the start as its pickups ever run ahead of its dropoffs. Both
    are summed per instant before they are shuffled, and running counts stay within
    an hour, so that a busy zone is dealt over many tasks.
    """
    pickup = F.struct(F.col("pickup_location_id").alias("location_id"), F.col("pickup_at").alias("at"), F.lit(1).alias("ahead"))
    dropoff = F.struct(F.col("dropoff_location_id").alias("location_id"), F.col("dropoff_at").alias("at"), F.lit(-1).alias("ahead"))
    events = staged.where("dropoff_at > pickup_at").select(
        trip_date(F.col("pickup_at")).alias("trip_date"), F.explode(F.array(pickup, dropoff)).alias("event")
    )
    zone = ["trip_date", "location_id"]
    # A cab is free for a pickup at the very instant of its dropoff.
    instants = events.select("trip_date", "event.*").groupBy(*zone, "at").agg(F.sum("ahead").alias("ahead"))
    hour = F.datediff(F.col("at").cast("date"), F.col("trip_date")) * 24 + F.hour("at")
    running = Window.partitionBy(*zone, "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = instants.withColumn("hour", hour).withColumn("level", F.sum("ahead").over(running)).groupBy(*zone, "hour").agg(
        F.sum("ahead").alias("ahead"), F.max("level").alias("peak")
    )
    earlier = Window.partitionBy(*zone).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("ahead").over(earlier), F.lit(0))
    zones = hours.withColumn("peak", carried + F.col("peak")).groupBy(*zone).agg(
        F.greatest(F.max("peak"), F.lit(0)).alias("start_cabs"), F.sum("ahead").alias("ahead")
    )
    return zones.select(*zone, "start_cabs", (F.col("start_cabs") - F.col("ahead")).alias("end_cabs"))
