"""Text digests of the marts, one per date, per month, or overall.

Lines are built with JVM string functions and joined in rank order after a
sorted ``collect_list`` per group; a group holds at most ``top`` lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.text import grouped, or_none, ordered_join, percent, plain
from farebox.operators import serving


def _zone_line() -> Column:
    """'- ZONE (BOROUGH): TRIPS trips, avg fare $FARE, avg duration DUR mins, revenue $REV'."""
    return F.concat(
        F.lit("- "),
        or_none(F.col("pickup_zone")),
        F.lit(" ("),
        or_none(F.col("pickup_borough")),
        F.lit("): "),
        grouped(F.col("total_trips"), 0),
        F.lit(" trips, avg fare $"),
        plain(F.col("avg_fare_usd"), 2),
        F.lit(", avg duration "),
        plain(F.col("avg_duration_minutes"), 1),
        F.lit(" mins, revenue $"),
        grouped(F.col("total_revenue_usd"), 2),
    )


def _revenue_line() -> Column:
    """'- ZONE (BOROUGH): $REVENUE revenue, TRIPS trips'."""
    return F.concat(
        F.lit("- "),
        or_none(F.col("pickup_zone")),
        F.lit(" ("),
        or_none(F.col("pickup_borough")),
        F.lit("): $"),
        grouped(F.col("total_revenue_usd"), 2),
        F.lit(" revenue, "),
        grouped(F.col("total_trips"), 0),
        F.lit(" trips"),
    )


def daily_zone_digest(summary: DataFrame, borough: str | None = None, top: int = 10) -> DataFrame:
    """For every date, one line per top zone by trips: trip_date, digest."""
    rows = summary if borough is None else summary.where(F.col("pickup_borough") == F.lit(borough))
    ranked = serving.daily_top_zones(rows, top)
    return ranked.groupBy("trip_date").agg(ordered_join(F.lit(True), F.col("rank"), _zone_line()).alias("digest"))


def monthly_kpi_digest(daily: DataFrame, summary: DataFrame, top: int = 10) -> DataFrame:
    """For every month, the headline figures and its top revenue zones: month, digest."""
    kpis = serving.monthly_kpis_all(daily)
    zones = serving.monthly_top_zones(summary, top).groupBy("month").agg(
        ordered_join(F.lit(True), F.col("rank"), _revenue_line()).alias("zone_lines")
    )
    digest = F.concat_ws(
        "\n",
        F.concat(F.lit("Total trips: "), grouped(F.col("total_trips"), 0)),
        F.concat(F.lit("Total revenue: $"), grouped(F.col("total_revenue_usd"), 2)),
        F.concat(F.lit("Average fare: $"), grouped(F.col("avg_fare_usd"), 2)),
        F.concat(F.lit("Average trip duration: "), plain(F.col("avg_duration_minutes"), 1), F.lit(" minutes")),
        F.concat(F.lit("Airport trip share: "), percent(F.col("airport_trip_share")), F.lit("%")),
        F.lit(""),
        F.lit("Top revenue zones:"),
        F.col("zone_lines"),
    )
    return kpis.join(zones, "month", "left").select("month", digest.alias("digest"))


def overall_digest(daily: DataFrame, summary: DataFrame, top: int = 5) -> DataFrame:
    """One summary text of every date with the top revenue zones; no row for an empty mart."""
    top_zones = serving.top_zones_by_revenue(summary, top)
    # At most ``top`` rows after the limit, so the unpartitioned window is tiny.
    rank = F.row_number().over(Window.orderBy(*serving.revenue_order()))
    lines = (
        top_zones.select("*", rank.alias("rank"))
        .agg(ordered_join(F.lit(True), F.col("rank"), _revenue_line()).alias("lines"))
        .select("lines")
        .scalar()
    )
    k = serving.overall_kpis(daily).where(F.col("total_trips").isNotNull())
    digest = F.concat(
        F.lit("Month summary: "),
        grouped(F.col("total_trips"), 0),
        F.lit(" trips, $"),
        grouped(F.col("total_revenue_usd"), 2),
        F.lit(" total revenue, avg fare $"),
        grouped(F.col("avg_fare_usd"), 2),
        F.lit(", avg duration "),
        plain(F.col("avg_duration_minutes"), 1),
        F.lit(" minutes.\n\nTop "),
        F.lit(str(top)),
        F.lit(" zones by revenue:\n"),
        lines,
    )
    return k.select(digest.alias("digest"))
