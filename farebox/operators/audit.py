"""Trips that deserve a second look: recorded twice, or charged far from the usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.numeric import units

RECORD = ["vendor_id", "pickup_location_id", "dropoff_location_id", "pickup_at", "dropoff_at", "fare_amount"]


def _seconds(at: Column) -> Column:
    """Whole seconds since 1970 on the wall clock, whatever the session's time zone."""
    days = F.datediff(at.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86_400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)


def near_repeat_trips(staged: DataFrame, seconds: int = 60, dollars: int = 1) -> DataFrame:
    """Records that nearly repeat an earlier one of the same vendor and zones: pickup and
    dropoff each at most ``seconds`` apart, fares at most ``dollars``.

    Per such record: ``trips``, the rows that are equal in all columns of ``RECORD``,
    ``earlier_records``, how many different earlier records it nearly repeats, and
    pickup, dropoff and fare of the first of them. Records are ordered by pickup, then
    dropoff, then fare.

    Equal rows are counted first, so copies are never paired. Records then meet in
    cells of twice the tolerance in both times; a cell holds the trips between two
    zones that began and ended within the same two minutes, however long the period.
    """
    if seconds < 1:
        raise ValueError("seconds must be at least 1")
    width = 2 * seconds
    begun, ended = _seconds(F.col("pickup_at")), _seconds(F.col("dropoff_at"))

    def cell(at: Column) -> Column:
        return F.floor(at / width)

    records = staged.where("dropoff_at is not null").groupBy(*RECORD).agg(F.count("*").alias("trips"))
    same = RECORD[:3]
    earlier = records.select(
        *same, F.struct("pickup_at", "dropoff_at", "fare_amount").alias("first"), cell(begun).alias("begun"), cell(ended).alias("ended")
    )
    # An earlier record began in [pickup - seconds, pickup] and ended within either side of the dropoff.
    later = records.withColumn("begun", F.explode(F.sequence(cell(begun - seconds), cell(begun))))
    later = later.withColumn("ended", F.explode(F.sequence(cell(ended - seconds), cell(ended + seconds))))
    apart = F.make_dt_interval(secs=F.lit(seconds))
    near = later.join(earlier, [*same, "begun", "ended"]).where(
        (F.col("first") < F.struct("pickup_at", "dropoff_at", "fare_amount"))
        & (F.col("pickup_at") <= F.col("first.pickup_at") + apart)
        & F.col("dropoff_at").between(F.col("first.dropoff_at") - apart, F.col("first.dropoff_at") + apart)
        & (F.abs(units(F.col("fare_amount")) - units(F.col("first.fare_amount"))) <= dollars * 10_000)
    )
    found = near.groupBy(*RECORD, "trips").agg(F.count("*").alias("earlier_records"), F.min("first").alias("first"))
    return found.select(
        *RECORD, "trips", "earlier_records",
        F.col("first.pickup_at").alias("first_pickup_at"),
        F.col("first.dropoff_at").alias("first_dropoff_at"),
        F.col("first.fare_amount").alias("first_fare_amount"),
    )


def fare_models(enriched: DataFrame) -> DataFrame:
    """Per pickup borough, the least-squares line of the fare over miles and minutes:
    ``base_usd``, ``usd_per_mile``, ``usd_per_minute``, and ``spread_usd``, the standard
    deviation of the fares around it.

    The line follows from means, variances and covariances, which each task adds up for
    itself, so one row per task and borough is shuffled. Where miles and minutes don't
    vary, or only together, the line is level at the mean fare.
    """
    miles, minutes, fare = F.col("trip_distance"), F.col("trip_duration_minutes").cast("double"), F.col("fare_amount")
    sums = enriched.groupBy("pickup_borough").agg(
        F.count("*").alias("total_trips"),
        *(F.avg(c).alias(f"mean_{n}") for n, c in {"d": miles, "m": minutes, "f": fare}.items()),
        F.var_pop(miles).alias("dd"), F.var_pop(minutes).alias("mm"), F.var_pop(fare).alias("ff"),
        F.covar_pop(miles, minutes).alias("dm"), F.covar_pop(miles, fare).alias("df"), F.covar_pop(minutes, fare).alias("mf"),
    )
    # With a determinant this small beside its parts, rounding alone would set the slopes.
    sums = sums.withColumn("det", F.expr("CASE WHEN dd * mm - dm * dm > 1e-9 * dd * mm THEN dd * mm - dm * dm END"))
    lines = sums.withColumns({
        "usd_per_mile": F.expr("coalesce((df * mm - mf * dm) / det, 0D)"),
        "usd_per_minute": F.expr("coalesce((mf * dd - df * dm) / det, 0D)"),
    })
    return lines.select(
        "pickup_borough", "total_trips",
        F.expr("mean_f - usd_per_mile * mean_d - usd_per_minute * mean_m").alias("base_usd"),
        "usd_per_mile", "usd_per_minute",
        F.expr("sqrt(greatest(ff - usd_per_mile * df - usd_per_minute * mf, 0D))").alias("spread_usd"),
    )


def unusual_fares(enriched: DataFrame, spreads: float = 4.0) -> DataFrame:
    """Trips whose fare is more than ``spreads`` standard deviations from what their
    pickup borough's line expects, with that expectation. Repeated rows stay."""
    # One row per borough name of the zone lookup, and one for zones missing from it.
    models = F.broadcast(fare_models(enriched).withColumnRenamed("pickup_borough", "borough"))
    expected = F.expr("base_usd + usd_per_mile * trip_distance + usd_per_minute * trip_duration_minutes")
    trips = enriched.join(models, F.col("pickup_borough").eqNullSafe(F.col("borough"))).withColumn("expected_fare_usd", expected)
    over = F.col("fare_amount") - F.col("expected_fare_usd")
    return trips.where(F.abs(over) > spreads * F.col("spread_usd") + 0.005).select(
        "pickup_borough", "pickup_location_id", "dropoff_location_id", "trip_date", "pickup_hour",
        "trip_distance", "trip_duration_minutes", "fare_amount", "expected_fare_usd",
        F.try_divide(over, F.col("spread_usd")).alias("spreads_off"),
    )
