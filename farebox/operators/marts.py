"""The four aggregate marts.

Every mart measure is a count, an exact sum or an exact mean, so all of them
derive from additive partial columns: a trip count, an airport-trip count,
and per measure a long sum of 1/10,000 units and a non-NULL count. The same
partials can be summed again at any coarser grain, which gives:

* map-side combining for every group, so a hot zone or date is reduced
  inside each task before the shuffle;
* one scan of the trips for a full build: ``trip_rollup`` aggregates once to
  the finest grain the marts share (date, hour, pickup zone, payment method),
  and each mart re-aggregates that small table;
* hourly patterns without joining trips to their own aggregate: both the
  hourly counts and the observed dates come from the (date, hour) partials.

Each ``mart_*`` function accepts enriched trips or a rollup of them. To build a
single mart, ``by_pickup_zone`` groups trips on the zone's id and looks up names
for the groups, not for every trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import month_key, weekday_name, weekday_order
from farebox.functions.numeric import ratio_sql, rnd_sql, units
from farebox.functions.trips import is_airport
from farebox.operators.enrich import checked_broadcast, join_dropoff_zone, join_pickup_zone, trip_measures

# Measure name -> (enriched column, decimals held exactly).
MEASURES = {
    "distance": ("trip_distance", 4),
    "duration": ("trip_duration_minutes", 0),
    "passengers": ("passenger_count", 0),
    "fare": ("fare_amount", 4),
    "tip": ("tip_amount", 4),
    "total": ("total_amount", 4),
    "tip_pct": ("tip_pct", 4),
}

ROLLUP_KEYS = ["trip_date", "pickup_hour", "payment_method"]


def partial_names() -> list[str]:
    """The additive columns, all longs."""
    names = ["n_trips", "n_airport"]
    for m in MEASURES:
        names += [f"s_{m}", f"c_{m}"]
    return names


def is_rollup(df: DataFrame) -> bool:
    """Whether ``df`` already holds additive partial columns."""
    return "n_trips" in df.columns


def partials(df: DataFrame, keys: list, extra: list | None = None) -> DataFrame:
    """Additive partial columns per group of ``keys``, from trips or from
    partials, plus any ``extra`` aggregate columns. Airport trips are counted
    where ``df`` tells them."""
    if is_rollup(df):
        aggs = [F.sum(n).alias(n) for n in partial_names() if n in df.columns]
    else:
        aggs = [F.count(F.lit(1)).alias("n_trips")]
        if "is_airport_trip" in df.columns:
            aggs.append(F.count_if(F.col("is_airport_trip")).alias("n_airport"))
        for m, (col, scale) in MEASURES.items():
            aggs += [F.sum(units(F.col(col), scale)).alias(f"s_{m}"), F.count(col).alias(f"c_{m}")]
    return df.groupBy(*keys).agg(*aggs, *(extra or []))


def by_pickup_zone(staged: DataFrame, zones: DataFrame, keys: list[str]) -> DataFrame:
    """Staged trips as partials per ``keys`` and pickup zone, with the zone's names."""
    grouped = partials(trip_measures(staged), [*keys, "pickup_location_id"])
    return join_pickup_zone(grouped, checked_broadcast(zones))


def trip_rollup(staged: DataFrame, zones: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Staged trips reduced to the finest grain the marts share, and to ``keys``.

    A trip's own zones matter only for the count of airport trips. Trips to an
    airport are told one by one; all trips of a group come from the same zone, so
    that is looked up per group.
    """
    dim = checked_broadcast(zones)
    trips = join_dropoff_zone(trip_measures(staged), dim).withColumn("is_airport_trip", is_airport(F.col("dropoff_zone")))
    grouped = join_pickup_zone(partials(trips, [*keys, *ROLLUP_KEYS, "pickup_location_id"]), dim)
    n_airport = F.when(is_airport(F.col("pickup_zone")), F.col("n_trips")).otherwise(F.col("n_airport"))
    return grouped.withColumn("n_airport", n_airport)


def mean_sql(m: str) -> str:
    """SQL text: exact mean of measure ``m`` from partials; NULL without values."""
    return ratio_sql(f"s_{m}", f"c_{m}" + ("" if MEASURES[m][1] == 0 else f" * {10 ** MEASURES[m][1]}"))


def total_sql(m: str) -> str:
    """SQL text: exact sum of measure ``m`` from partials."""
    return ratio_sql(f"s_{m}", f"CAST({10 ** MEASURES[m][1]} AS BIGINT)")


def rounded(sql: str, places: int, name: str) -> Column:
    """A SQL measure rounded to ``places`` decimals under ``name``."""
    return F.expr(rnd_sql(sql, places)).alias(name)


def mart_trip_summary(enriched: DataFrame) -> DataFrame:
    """Per date and pickup zone: trips, rounded means and revenue."""
    return partials(enriched, ["trip_date", "pickup_location_id", "pickup_zone", "pickup_borough"]).select(
        "trip_date",
        "pickup_location_id",
        "pickup_zone",
        "pickup_borough",
        F.col("n_trips").alias("total_trips"),
        rounded(mean_sql("distance"), 2, "avg_distance_miles"),
        rounded(mean_sql("duration"), 1, "avg_duration_minutes"),
        rounded(mean_sql("fare"), 2, "avg_fare_usd"),
        rounded(mean_sql("tip"), 2, "avg_tip_usd"),
        rounded(total_sql("total"), 2, "total_revenue_usd"),
        rounded(mean_sql("passengers"), 1, "avg_passengers"),
    )


def mart_daily_kpis(enriched: DataFrame) -> DataFrame:
    """Per date: trips, revenue, tips, mean fare, duration and tip rate, airport share."""
    return partials(enriched, ["trip_date"]).select(
        "trip_date",
        F.col("n_trips").alias("total_trips"),
        rounded(total_sql("total"), 2, "total_revenue_usd"),
        rounded(total_sql("tip"), 2, "total_tip_usd"),
        rounded(mean_sql("fare"), 2, "avg_fare_usd"),
        rounded(mean_sql("duration"), 1, "avg_duration_minutes"),
        rounded(mean_sql("tip_pct"), 4, "avg_tip_pct"),
        rounded(ratio_sql("n_airport", "n_trips"), 4, "airport_trip_share"),
    )


def _by_date_hour(enriched: DataFrame) -> DataFrame:
    return partials(enriched, ["trip_date", "pickup_hour"]).select(
        "*",
        month_key(F.col("trip_date")).alias("pickup_month"),
        weekday_name(F.col("trip_date")).alias("pickup_day_of_week"),
    )


def weekday_occurrences(enriched: DataFrame) -> DataFrame:
    """Per month and weekday, the number of distinct dates that have a trip."""
    return _occurrences(_by_date_hour(enriched))


def _occurrences(by_date_hour: DataFrame) -> DataFrame:
    return by_date_hour.groupBy("pickup_month", "pickup_day_of_week").agg(
        F.count_distinct("trip_date").alias("n_dates")
    )


def mart_hourly_patterns(enriched: DataFrame) -> DataFrame:
    """Per month, weekday and hour: trips, trips per observed date, mean fare and tip rate.

    Trips are reduced to (date, hour) partials first. The observed dates of a
    (month, weekday) come from a window over those few rows (at most five
    dates x 24 hours per window), so one aggregation of the trips feeds both
    the hourly groups and the date counts, and no join is needed.
    """
    by_date_hour = _by_date_hour(enriched)
    dates = F.size(F.collect_set("trip_date").over(Window.partitionBy("pickup_month", "pickup_day_of_week")))
    with_dates = by_date_hour.select("*", dates.alias("n_dates"))
    hourly = partials(
        with_dates, ["pickup_month", "pickup_day_of_week", "pickup_hour"], [F.max("n_dates").alias("n_dates")]
    )
    return hourly.select(
        "pickup_month",
        "pickup_day_of_week",
        "pickup_hour",
        F.col("n_trips").alias("total_trips"),
        rounded(ratio_sql("n_trips", "n_dates"), 1, "avg_trips_per_day"),
        rounded(mean_sql("fare"), 2, "avg_fare_usd"),
        rounded(mean_sql("tip_pct"), 4, "avg_tip_pct"),
    )


def mart_payment_mix(enriched: DataFrame) -> DataFrame:
    """Per pickup borough, payment method and hour over the whole period:
    trips, mean tip and tip rate, and the method's share of its borough-hour.
    The share window runs over the aggregated rows, never over trips."""
    grouped = partials(enriched, ["pickup_borough", "payment_method", "pickup_hour"])
    return grouped.select(
        "pickup_borough",
        "payment_method",
        "pickup_hour",
        F.col("n_trips").alias("total_trips"),
        rounded(mean_sql("tip"), 2, "avg_tip_usd"),
        rounded(mean_sql("tip_pct"), 4, "avg_tip_pct"),
        rounded(
            ratio_sql("n_trips", "sum(n_trips) OVER (PARTITION BY pickup_borough, pickup_hour)"), 4, "payment_share"
        ),
    )


def mart_order(name: str) -> list:
    """Stored sort order of a mart."""
    return {
    "mart_trip_summary": [F.col("trip_date").asc(), F.col("total_trips").desc()],
    "mart_daily_kpis": [F.col("trip_date").asc()],
    "mart_hourly_patterns": [
        F.col("pickup_month").asc(),
        weekday_order(F.col("pickup_day_of_week")).asc(),
        F.col("pickup_hour").asc(),
    ],
    "mart_payment_mix": [
        F.col("pickup_borough").asc_nulls_last(),
        F.col("pickup_hour").asc(),
        F.col("payment_method").asc(),
    ],
    }[name]

MART_BUILDERS = {
    "mart_trip_summary": mart_trip_summary,
    "mart_daily_kpis": mart_daily_kpis,
    "mart_hourly_patterns": mart_hourly_patterns,
    "mart_payment_mix": mart_payment_mix,
}


def all_marts(source: DataFrame) -> dict[str, DataFrame]:
    """The four marts in stored order, from enriched trips or their rollup."""
    return {name: build(source).orderBy(*mart_order(name)) for name, build in MART_BUILDERS.items()}
