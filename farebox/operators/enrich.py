"""Trip-grain enrichment: zone names, time grains, payment method, tip rate,
speed and the airport flag.

The zone dimension joins twice (pickup and dropoff). It is broadcast only
after a bounded row count proves it small; the same broadcast then serves
both joins. Past the bound the joins shuffle on the location id, and adaptive
execution splits the hot pickup zone's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import hour_of, trip_date, weekday_name
from farebox.functions.trips import avg_speed_mph, is_airport_trip, payment_method, tip_pct

# Largest dimension broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000

ENRICHED_COLUMNS = [
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_zone",
    "pickup_borough",
    "dropoff_zone",
    "dropoff_borough",
    "trip_date",
    "pickup_hour",
    "pickup_day_of_week",
    "trip_distance",
    "trip_duration_minutes",
    "passenger_count",
    "payment_type",
    "payment_method",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "tip_pct",
    "avg_speed_mph",
    "is_airport_trip",
]


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    even when the answer is no. It is made anew for every job, since the table
    may have grown.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def _zone_side(zones: DataFrame, prefix: str) -> DataFrame:
    return zones.select(
        F.col("location_id").alias(f"{prefix}_zone_key"),
        F.col("zone_name").alias(f"{prefix}_zone"),
        F.col("borough").alias(f"{prefix}_borough"),
    )


def join_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join adding pickup_zone and pickup_borough; unmatched trips stay."""
    side = _zone_side(zones, "pickup")
    return trips.join(
        side, trips["pickup_location_id"].cast("long") == side["pickup_zone_key"], "left"
    ).drop("pickup_zone_key")


def join_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join adding dropoff_zone and dropoff_borough; unmatched trips stay."""
    side = _zone_side(zones, "dropoff")
    return trips.join(
        side, trips["dropoff_location_id"].cast("long") == side["dropoff_zone_key"], "left"
    ).drop("dropoff_zone_key")


def with_zones(staged: DataFrame, zones: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Staged trips with pickup and dropoff zone names and boroughs."""
    dim = checked_broadcast(zones, broadcast_max_rows)
    return staged.transform(join_pickup_zone, dim).transform(join_dropoff_zone, dim)


def time_grain_columns(pickup: str = "pickup_at") -> dict:
    """trip_date, pickup_hour (0-23) and the full English weekday, all from the
    wall-clock pickup time."""
    at = F.col(pickup)
    return {
        "trip_date": trip_date(at),
        "pickup_hour": hour_of(at),
        "pickup_day_of_week": weekday_name(trip_date(at)),
    }


def time_grains(trips: DataFrame, pickup: str = "pickup_at") -> DataFrame:
    """``trips`` with its time grain columns added."""
    return trips.select("*", *[c.alias(n) for n, c in time_grain_columns(pickup).items()])


def enrichment_columns() -> dict:
    """Derived columns of the enriched grain by name, over staged columns plus zones."""
    return {
        **time_grain_columns(),
        "payment_method": payment_method(F.col("payment_type")),
        "tip_pct": tip_pct(F.col("tip_amount"), F.col("fare_amount")),
        "avg_speed_mph": avg_speed_mph(F.col("trip_distance"), F.col("trip_duration_minutes")),
        "is_airport_trip": is_airport_trip(F.col("pickup_zone"), F.col("dropoff_zone")),
    }


def trip_measures(staged: DataFrame) -> DataFrame:
    """Staged trips with every derived column that needs no zone: for results that
    look up zones once per group, or not at all."""
    derived = enrichment_columns()
    return staged.select("*", *[derived[n].alias(n) for n in ("trip_date", "pickup_hour", "payment_method", "tip_pct")])


def enriched_select(names: list[str]) -> list:
    """Select list producing ``names`` from staged trips joined with zones."""
    derived = enrichment_columns()
    return [derived[n].alias(n) if n in derived else F.col(n) for n in names]


def enrich_trips(staged: DataFrame, zones: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per staged trip with its 21 enriched columns; never more or fewer
    while zone ids are unique."""
    return with_zones(staged, zones, broadcast_max_rows).select(*enriched_select(ENRICHED_COLUMNS))
