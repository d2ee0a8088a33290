"""Serving queries over the marts: top-k lookups, headline figures, shares,
the demand matrix and ordered series.

They read marts only. Marts are small (dates x zones at most), so the
shuffles here move aggregated rows, never trips. Ties are broken
deterministically and NULL sorts last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import WEEKDAYS, in_month, month_key, weekday_order
from farebox.functions.numeric import exact_ratio, exact_sum, share_of_total, units, units_mean, units_value, weighted_mean

DEFAULT_DATE = "2024-01-01"
DEFAULT_MONTH = "2024-01"
EXPLORE_DATE = "2024-01-15"
ZONE_SORT_KEYS = ("total_trips", "total_revenue_usd", "avg_fare_usd")

ZONE_COLUMNS = [
    "pickup_zone",
    "pickup_borough",
    "total_trips",
    "avg_fare_usd",
    "avg_duration_minutes",
    "total_revenue_usd",
]
ZONE_MEASURES = [
    "pickup_zone",
    "pickup_borough",
    "total_trips",
    "avg_distance_miles",
    "avg_duration_minutes",
    "avg_fare_usd",
    "avg_tip_usd",
    "total_revenue_usd",
    "avg_passengers",
]


def _date_lit(date: str):
    return F.lit(date).cast("date")


def zone_summary(
    summary: DataFrame,
    date: str = DEFAULT_DATE,
    borough: str | None = None,
    top: int = 10,
    order_by: str = "total_trips",
) -> DataFrame:
    """Top pickup zones of one date by a chosen measure, optionally in one borough.

    An unknown sort key is rejected before any data is read; a date without
    trips gives no rows. Spark plans the sort and limit as a per-partition top-k.
    """
    if order_by not in ZONE_SORT_KEYS:
        raise ValueError(f"order_by must be one of {', '.join(ZONE_SORT_KEYS)}; got {order_by!r}")
    rows = summary.where(F.col("trip_date") == _date_lit(date))
    if borough is not None:
        rows = rows.where(F.col("pickup_borough") == F.lit(borough))
    return (
        rows.orderBy(F.col(order_by).desc_nulls_last(), F.col("pickup_location_id").asc_nulls_last())
        .limit(top)
        .select("trip_date", *ZONE_COLUMNS)
    )


def busiest_zones(summary: DataFrame, date: str = DEFAULT_DATE, borough: str | None = None, top: int = 10) -> DataFrame:
    """Top zones of a date by trips, without the date column."""
    return zone_summary(summary, date, borough, top, "total_trips").drop("trip_date")


def daily_top_zones(summary: DataFrame, top: int = 10) -> DataFrame:
    """For every date, its top zones by trips with their rank (1 first).

    Each date holds at most one row per pickup zone, so the window partitions
    stay small however many trips there are.
    """
    w = Window.partitionBy("trip_date").orderBy(
        F.col("total_trips").desc_nulls_last(), F.col("pickup_location_id").asc_nulls_last()
    )
    return (
        summary.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= top)
        .select("trip_date", "rank", "pickup_location_id", *ZONE_COLUMNS)
    )


def explore_zones(
    summary: DataFrame, date: str | None = None, boroughs: Sequence[str] | None = None, top: int = 10
) -> DataFrame:
    """Top zones of a date by trips across a list of boroughs, all seven measures.

    Without a date, 2024-01-15 is used when it lies within the mart's dates,
    else the first mart date (a scalar subquery, evaluated once). Without a
    list every non-NULL borough counts; an empty list gives no rows.
    """
    if date is None:
        bounds = summary.agg(F.struct(F.min("trip_date").alias("lo"), F.max("trip_date").alias("hi"))).scalar()
        lo, hi = bounds["lo"], bounds["hi"]
        wanted = _date_lit(EXPLORE_DATE)
        day = F.when((wanted >= lo) & (wanted <= hi), wanted).otherwise(lo)
    else:
        day = _date_lit(date)
    rows = summary.where(F.col("trip_date") == day)
    if boroughs is None:
        rows = rows.where(F.col("pickup_borough").isNotNull())
    elif len(boroughs) == 0:
        rows = rows.where(F.lit(False))
    else:
        rows = rows.where(F.col("pickup_borough").isin(list(boroughs)))
    return (
        rows.orderBy(F.col("total_trips").desc_nulls_last(), F.col("pickup_location_id").asc_nulls_last())
        .limit(top)
        .select(*ZONE_MEASURES)
    )


def _revenue_by_zone_name(summary: DataFrame) -> DataFrame:
    return summary.groupBy("pickup_zone", "pickup_borough").agg(
        exact_sum(F.col("total_revenue_usd")).alias("total_revenue_usd"),
        F.sum("total_trips").alias("total_trips"),
    )


def revenue_order() -> list:
    """Revenue descending, ties by zone then borough ascending, NULL last."""
    return [
        F.col("total_revenue_usd").desc_nulls_last(),
        F.col("pickup_zone").asc_nulls_last(),
        F.col("pickup_borough").asc_nulls_last(),
    ]


def top_zones_by_revenue(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Top zones by revenue over all dates; ids sharing a name and borough merge."""
    return _revenue_by_zone_name(summary).orderBy(*revenue_order()).limit(limit)


def month_top_zones(summary: DataFrame, month: str = DEFAULT_MONTH, limit: int = 10) -> DataFrame:
    """``top_zones_by_revenue`` within one month."""
    rows = summary.where(in_month(F.col("trip_date"), month))
    return top_zones_by_revenue(rows, limit)


def monthly_top_zones(summary: DataFrame, limit: int = 10) -> DataFrame:
    """For every month at once, its top zones by revenue with their rank."""
    by_month = summary.select("*", month_key(F.col("trip_date")).alias("month"))
    grouped = by_month.groupBy("month", "pickup_zone", "pickup_borough").agg(
        exact_sum(F.col("total_revenue_usd")).alias("total_revenue_usd"),
        F.sum("total_trips").alias("total_trips"),
    )
    w = Window.partitionBy("month").orderBy(*revenue_order())
    return (
        grouped.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= limit)
        .select("month", "rank", "pickup_zone", "pickup_borough", "total_revenue_usd", "total_trips")
    )


def date_bounds(daily: DataFrame) -> DataFrame:
    """First and last date of the daily mart; one row, NULLs when empty."""
    return daily.agg(F.min("trip_date").alias("min_date"), F.max("trip_date").alias("max_date"))


def distinct_boroughs(summary: DataFrame) -> DataFrame:
    """Distinct pickup boroughs, sorted, NULL last."""
    return summary.select("pickup_borough").distinct().orderBy(F.col("pickup_borough").asc_nulls_last())


def distinct_months(hourly: DataFrame) -> DataFrame:
    """Distinct months of the hourly mart, sorted."""
    return hourly.select("pickup_month").distinct().orderBy(F.col("pickup_month").asc_nulls_last())


def overall_kpis(daily: DataFrame) -> DataFrame:
    """Sums and trip-weighted means over every date of the daily mart; one row."""
    w = F.col("total_trips")
    return daily.agg(
        F.sum("total_trips").alias("total_trips"),
        exact_sum(F.col("total_revenue_usd")).alias("total_revenue_usd"),
        exact_sum(F.col("total_tip_usd")).alias("total_tip_usd"),
        weighted_mean(F.col("avg_fare_usd"), w).alias("avg_fare_usd"),
        weighted_mean(F.col("avg_duration_minutes"), w).alias("avg_duration_minutes"),
    )


def _month_figures() -> list:
    w = F.col("total_trips")
    return [
        F.sum("total_trips").alias("total_trips"),
        exact_sum(F.col("total_revenue_usd")).alias("total_revenue_usd"),
        weighted_mean(F.col("avg_fare_usd"), w).alias("avg_fare_usd"),
        weighted_mean(F.col("avg_duration_minutes"), w).alias("avg_duration_minutes"),
        weighted_mean(F.col("airport_trip_share"), w).alias("airport_trip_share"),
    ]


def month_kpis(daily: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Headline figures of one month; an empty month gives one all-NULL row."""
    return daily.where(in_month(F.col("trip_date"), month)).agg(*_month_figures())


def monthly_kpis_all(daily: DataFrame) -> DataFrame:
    """``month_kpis`` for every month with daily rows."""
    return daily.groupBy(month_key(F.col("trip_date")).alias("month")).agg(*_month_figures())


def borough_revenue(summary: DataFrame) -> DataFrame:
    """Revenue per pickup borough with its share of the total, largest first.

    The grand total is a window over the grouped rows: one row per borough
    (bounded by the zone dimension), so the unpartitioned window is tiny and
    the summary is read once.
    """
    grouped = summary.groupBy("pickup_borough").agg(F.sum(units(F.col("total_revenue_usd"))).alias("u"))
    total = F.sum("u").over(Window.partitionBy())
    return grouped.select(
        "pickup_borough",
        units_value(F.col("u")).alias("total_revenue_usd"),
        exact_ratio(F.col("u"), total).alias("revenue_share"),
    ).orderBy(F.col("total_revenue_usd").desc_nulls_last(), F.col("pickup_borough").asc_nulls_last())


def airport_split(daily: DataFrame) -> DataFrame:
    """Airport and non-airport trips rebuilt from daily trips and rounded shares."""
    share_units = units(F.col("airport_trip_share"))
    trips = F.col("total_trips")
    sums = daily.agg(
        F.sum(share_units * trips).alias("a"),
        F.sum((F.lit(10**4) - share_units) * trips).alias("b"),
    )
    return sums.select(
        units_value(F.col("a")).alias("airport_trips"),
        units_value(F.col("b")).alias("non_airport_trips"),
        exact_ratio(F.col("a"), F.col("a") + F.col("b")).alias("airport_share"),
    )


def hourly_for_month(hourly: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Hourly-pattern rows of one month; an unknown month gives none."""
    return hourly.where(F.col("pickup_month") == F.lit(month))


def demand_matrix(hourly: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips of one month as weekday x hour: always seven rows, Monday first,
    columns h00 to h23, NULL where the mart has no row.

    One conditional aggregation over the month's rows plus one placeholder
    row per weekday, so every weekday appears without a join.
    """
    rows = hourly_for_month(hourly, month).where(F.col("pickup_day_of_week").isin(WEEKDAYS))
    placeholders = hourly.sparkSession.createDataFrame(
        [(d, None, None) for d in WEEKDAYS], "pickup_day_of_week string, pickup_hour bigint, total_trips bigint"
    )
    cells = rows.select("pickup_day_of_week", "pickup_hour", "total_trips").unionByName(placeholders)
    hour, trips = F.col("pickup_hour"), F.col("total_trips")
    return (
        cells.groupBy("pickup_day_of_week")
        .agg(*[F.sum(F.when(hour == h, trips)).cast("long").alias(f"h{h:02d}") for h in range(24)])
        .orderBy(weekday_order(F.col("pickup_day_of_week")))
    )


def tip_curve(hourly: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Mean tip rate by weekday and hour for one month, Monday first."""
    return (
        hourly_for_month(hourly, month)
        .select("pickup_day_of_week", "pickup_hour", "avg_tip_pct")
        .orderBy(weekday_order(F.col("pickup_day_of_week")), F.col("pickup_hour"))
    )


def daily_series(daily: DataFrame) -> DataFrame:
    """Every daily KPI row in date order."""
    return daily.orderBy("trip_date")


def month_trend(daily: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Date, trips and revenue of one month in date order; gaps stay gaps."""
    return (
        daily.where(in_month(F.col("trip_date"), month))
        .select("trip_date", "total_trips", "total_revenue_usd")
        .orderBy("trip_date")
    )


def payment_mix_by_borough(payment_mix: DataFrame) -> DataFrame:
    """Per borough and method: trips, trip-weighted mean tip, share of the borough."""
    grouped = payment_mix.groupBy("pickup_borough", "payment_method").agg(
        F.sum("total_trips").alias("total_trips"),
        F.sum(units(F.col("avg_tip_usd")) * F.col("total_trips")).alias("tip_units"),
        F.count("avg_tip_usd").alias("tipped_rows"),
    )
    share = share_of_total("total_trips", ["pickup_borough"])
    avg_tip = F.when(F.col("tipped_rows") > 0, units_mean(F.col("tip_units"), F.col("total_trips")))
    return grouped.select(
        "pickup_borough", "payment_method", "total_trips", avg_tip.alias("avg_tip_usd"), share.alias("trip_share")
    )


def payment_mix_by_hour(payment_mix: DataFrame, borough: str | None = None) -> DataFrame:
    """Per hour and method: trips and share of the hour; the borough filter
    applies before shares are taken."""
    rows = payment_mix if borough is None else payment_mix.where(F.col("pickup_borough") == F.lit(borough))
    grouped = rows.groupBy("pickup_hour", "payment_method").agg(F.sum("total_trips").alias("total_trips"))
    share = share_of_total("total_trips", ["pickup_hour"])
    return grouped.select("pickup_hour", "payment_method", "total_trips", share.alias("trip_share"))
