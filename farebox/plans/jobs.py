"""Multi-step jobs: the raw load, the mart build and the monthly report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import in_month, parse_month, weekday_order
from farebox.operators import serving
from farebox.operators.enrich import enrich_trips
from farebox.operators.marts import all_marts, trip_rollup
from farebox.operators.staging import DEFAULT_END, DEFAULT_START, stage_trips, stage_zones
from farebox.sources import store


def load_source(spark: SparkSession, mode: str, settings: dict, target: str) -> DataFrame:
    """Resolve a local, fixture or cloud source, read the trip file with its own
    schema and the zones with the declared one, and replace the raw tables
    under ``target``; returns their row counts. Missing settings fail before
    anything is read, naming every missing one."""
    from farebox.sources import readers

    trips_uri, zones_uri = readers.resolve_source(spark, mode, settings)
    return store.load_raw(spark, readers.read_trips(spark, trips_uri), readers.read_zones(spark, zones_uri), target)


def build_marts(
    spark: SparkSession,
    raw_trips: DataFrame,
    raw_zones: DataFrame,
    target: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Rebuild and store all four marts; returns table_name, row_count per mart.

    Trips are scanned once: staged and reduced to the shared rollup, which is
    checkpointed; the four marts are small aggregates of it. Staged trips are
    never stored.
    """
    rollup = store.cut_lineage(trip_rollup(stage_trips(raw_trips, start, end), stage_zones(raw_zones)))
    return store.write_marts(spark, all_marts(rollup), target)


@dataclass
class MonthlyReport:
    """The four tables behind the monthly board report: headline KPIs (one
    row, with the month and its label such as 'January 2024'), the daily
    trend, the top revenue zones and the hourly patterns."""

    kpis: DataFrame
    trend: DataFrame
    top_zones: DataFrame
    hourly: DataFrame


def monthly_report(daily: DataFrame, summary: DataFrame, hourly: DataFrame, month: str) -> MonthlyReport:
    """KPIs, daily trend, top revenue zones and hourly patterns of one month.
    A malformed month, or one without trips, is an error."""
    first, _ = parse_month(month)
    if daily.where(in_month(F.col("trip_date"), month)).limit(1).count() == 0:
        raise ValueError(f"no trips in {month}")
    label = F.date_format(F.lit(first), "MMMM yyyy")
    return MonthlyReport(
        kpis=serving.month_kpis(daily, month).select(
            F.lit(month).alias("month"), label.alias("month_label"), "*"
        ),
        trend=serving.month_trend(daily, month),
        top_zones=serving.month_top_zones(summary, month),
        hourly=serving.hourly_for_month(hourly, month),
    )


def stack_report(report: MonthlyReport) -> DataFrame:
    """The report's four tables as one long table: section, item, column_name, value.

    ``item`` identifies the row within its section: 'month' for the KPIs, the
    date for the trend, the two-digit rank for top zones, and
    'N Weekday HH' for hourly rows.
    """

    def long(df: DataFrame, section: str, item) -> DataFrame:
        cols = [c for c in df.columns if c != "_item"]
        text = df.select(item.alias("_item"), *[F.col(c).cast("string").alias(c) for c in cols])
        return text.unpivot(["_item"], cols, "column_name", "value").select(
            F.lit(section).alias("section"), F.col("_item").alias("item"), "column_name", "value"
        )

    # At most ten rows after the limit, so the unpartitioned window is tiny.
    rank = F.row_number().over(Window.orderBy(*serving.revenue_order()))
    ranked = report.top_zones.select(F.lpad(rank.cast("string"), 2, "0").alias("_item"), "*")
    hourly_item = F.format_string(
        "%d %s %02d", weekday_order(F.col("pickup_day_of_week")), F.col("pickup_day_of_week"), F.col("pickup_hour")
    )
    return (
        long(report.kpis, "kpis", F.lit("month"))
        .unionByName(long(report.trend, "trend", F.col("trip_date").cast("string")))
        .unionByName(long(ranked, "top_zones", F.col("_item")))
        .unionByName(long(report.hourly, "hourly", hourly_item))
    )


def refresh_and_test(
    spark: SparkSession,
    trips_uri: str,
    zones_uri: str,
    target: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Load the raw tables, rebuild the marts, then run every data-quality
    check over the stored tables and store the report; returns the report."""
    from farebox.operators import quality
    from farebox.sources import readers

    store.load_raw(spark, readers.read_trips(spark, trips_uri), readers.read_zones(spark, zones_uri), target)
    raw_trips, raw_zones = store.read_raw(spark, target)
    build_marts(spark, raw_trips, raw_zones, target, start, end)
    marts = store.read_marts(spark, target)
    staged, zones = stage_trips(raw_trips, start, end), stage_zones(raw_zones)
    report = quality.dq_report(staged, zones, enrich_trips(staged, zones), marts, start, end)
    path = store.table_path(target, "quality", "dq_report")
    store.write_table(report.coalesce(1), path)
    return store.read_table(spark, path)
