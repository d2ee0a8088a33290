"""Staging: standard names, a minute duration, and removal of invalid and
physically implausible trips.

All filters compare bare raw columns with literals, so Catalyst pushes the
period, distance, fare, total and passenger bounds into the parquet scan.
Staging is a narrow transformation: no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import ntz, trip_duration

DEFAULT_START = "2024-01-01 00:00:00"
DEFAULT_END = "2024-02-01 00:00:00"

# Thresholds of the validity and plausibility rules.
MAX_DISTANCE = 100
SHORT_MINUTES = 2
SHORT_MILES = 3
MAX_MPH = 80

STAGED_COLUMNS = [
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_at",
    "dropoff_at",
    "trip_duration_minutes",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]


def stage_zones(raw_zones: DataFrame) -> DataFrame:
    """The zone lookup with standard names; nothing filtered or trimmed."""
    return raw_zones.select(
        F.col("LocationID").cast("long").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone").alias("service_zone"),
    )


def project_trips(raw_trips: DataFrame) -> DataFrame:
    """The twelve raw columns staging keeps, renamed, plus the minute duration."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return raw_trips.select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        pickup.cast("timestamp_ntz").alias("pickup_at"),
        dropoff.cast("timestamp_ntz").alias("dropoff_at"),
        trip_duration(pickup, dropoff).alias("trip_duration_minutes"),
        F.col("passenger_count").cast("long").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("payment_type").cast("long").alias("payment_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
    )


def narrow_period(start: str, end: str, lo: str, hi: str) -> tuple[str, str]:
    """The part of the period [start, end) inside [lo, hi), as wall-clock texts.

    Queries that only need some dates stage just those pickups, so the range
    reaches the parquet scan as a bare comparison and row groups outside it
    are skipped by their statistics. An empty overlap gives an empty range.
    """
    fmt = "%Y-%m-%d %H:%M:%S"
    a = max(dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(lo))
    b = min(dt.datetime.fromisoformat(end), dt.datetime.fromisoformat(hi))
    b = max(a, b)
    return a.strftime(fmt), b.strftime(fmt)


def period_rule(start: str = DEFAULT_START, end: str = DEFAULT_END) -> Column:
    """start <= pickup < end on wall-clock time; the dropoff is not bounded."""
    pickup = F.col("pickup_at")
    return (pickup >= ntz(start)) & (pickup < ntz(end))


def validity_rule(max_distance: float = MAX_DISTANCE) -> Column:
    """Positive distance below the cap, positive fare, total and passengers,
    and a non-negative duration. A NULL makes the rule NULL, which drops the row."""
    return (
        (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < max_distance)
        & (F.col("fare_amount") > 0)
        & (F.col("total_amount") > 0)
        & (F.col("passenger_count") > 0)
        & (F.col("trip_duration_minutes") >= 0)
    )


def plausibility_rule(
    short_minutes: int = SHORT_MINUTES, short_miles: float = SHORT_MILES, max_mph: float = MAX_MPH
) -> Column:
    """Short trips may not exceed ``short_miles``; longer ones may not exceed
    ``max_mph`` on the unrounded minute speed."""
    minutes, miles = F.col("trip_duration_minutes"), F.col("trip_distance")
    speed = F.try_divide(F.lit(60) * miles, minutes)
    return ((minutes < short_minutes) & (miles <= short_miles)) | (
        (minutes >= short_minutes) & (speed <= max_mph)
    )


def filter_period(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Trips picked up in [start, end)."""
    return trips.where(period_rule(start, end))


def filter_valid(trips: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Trips that pass the validity rule."""
    return trips.where(validity_rule(max_distance))


def filter_plausible(
    trips: DataFrame,
    short_minutes: int = SHORT_MINUTES,
    short_miles: float = SHORT_MILES,
    max_mph: float = MAX_MPH,
) -> DataFrame:
    """Trips that pass the short-trip and speed rules."""
    return trips.where(plausibility_rule(short_minutes, short_miles, max_mph))


def stage_trips(
    raw_trips: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    max_distance: float = MAX_DISTANCE,
    short_minutes: int = SHORT_MINUTES,
    short_miles: float = SHORT_MILES,
    max_mph: float = MAX_MPH,
) -> DataFrame:
    """Raw trips of the period, renamed, minus invalid and implausible rows.
    Repeated rows are all kept: trips have no key."""
    return (
        project_trips(raw_trips)
        .transform(filter_period, start, end)
        .transform(filter_valid, max_distance)
        .transform(filter_plausible, short_minutes, short_miles, max_mph)
    )


OUTCOMES = ["period", "validity", "plausibility", "kept"]


def rejected_trip_counts(
    raw_trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, **limits
) -> DataFrame:
    """Every raw trip's outcome, by the first rule group it fails, counted.

    Always four rows (period, validity, plausibility, kept); the counts add up
    to the raw row count. One global aggregate, so the only data exchanged is
    one partial row per task.
    """
    max_distance = limits.get("max_distance", MAX_DISTANCE)
    plaus = plausibility_rule(
        limits.get("short_minutes", SHORT_MINUTES),
        limits.get("short_miles", SHORT_MILES),
        limits.get("max_mph", MAX_MPH),
    )
    staged = project_trips(raw_trips)
    outcome = (
        F.when(~F.coalesce(period_rule(start, end), F.lit(False)), "period")
        .when(~F.coalesce(validity_rule(max_distance), F.lit(False)), "validity")
        .when(~F.coalesce(plaus, F.lit(False)), "plausibility")
        .otherwise("kept")
    )
    counts = staged.select(outcome.alias("outcome")).agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    )
    return counts.unpivot([], OUTCOMES, "outcome", "row_count").select(
        "outcome", F.col("row_count").cast("long")
    )
