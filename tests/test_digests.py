"""Text digests of small hand-built marts against literal texts."""

import datetime as dt

import pytest

from farebox.operators import digests

DAY = dt.date(2024, 1, 15)


@pytest.fixture(scope="module")
def marts(spark):
    summary = spark.createDataFrame(
        [
            (DAY, 132, "JFK Airport", "Queens", 1200, 15.5, 37.65, 64.285, 9.0, 98765.4, 1.4),
            (DAY, 237, "Upper East Side South", "Manhattan", 3456, 1.8, 9.04, 12.5, 2.5, 54321.0, 1.2),
            (dt.date(2024, 1, 16), 237, "Upper East Side South", "Manhattan", 10, 1.8, 9.0, 12.0, 2.5, 1000.006, 1.2),
        ],
        "trip_date date, pickup_location_id int, pickup_zone string, pickup_borough string, total_trips long, "
        "avg_distance_miles double, avg_duration_minutes double, avg_fare_usd double, avg_tip_usd double, "
        "total_revenue_usd double, avg_passengers double",
    )
    daily = spark.createDataFrame(
        [(DAY, 4000, 150000.5, 9000.0, 20.0, 12.0, 0.2, 0.25)],
        "trip_date date, total_trips long, total_revenue_usd double, total_tip_usd double, avg_fare_usd double, "
        "avg_duration_minutes double, avg_tip_pct double, airport_trip_share double",
    )
    return daily, summary


def test_daily_zone_digest(marts):
    got = {r.trip_date: r.digest for r in digests.daily_zone_digest(marts[1]).collect()}
    assert got[DAY].splitlines() == [
        "- Upper East Side South (Manhattan): 3,456 trips, avg fare $12.50, avg duration 9.0 mins, revenue $54,321.00",
        "- JFK Airport (Queens): 1,200 trips, avg fare $64.28, avg duration 37.6 mins, revenue $98,765.40",
    ]
    assert len(got) == 2


def test_monthly_kpi_digest(marts):
    (row,) = digests.monthly_kpi_digest(*marts).collect()
    assert row.month == "2024-01"
    assert row.digest.splitlines() == [
        "Total trips: 4,000",
        "Total revenue: $150,000.50",
        "Average fare: $20.00",
        "Average trip duration: 12.0 minutes",
        "Airport trip share: 25.0%",
        "",
        "Top revenue zones:",
        "- JFK Airport (Queens): $98,765.40 revenue, 1,200 trips",
        "- Upper East Side South (Manhattan): $55,321.01 revenue, 3,466 trips",
    ]


def test_overall_digest(marts):
    (row,) = digests.overall_digest(*marts).collect()
    assert row.digest.splitlines() == [
        "Month summary: 4,000 trips, $150,000.50 total revenue, avg fare $20.00, avg duration 12.0 minutes.",
        "",
        "Top 5 zones by revenue:",
        "- JFK Airport (Queens): $98,765.40 revenue, 1,200 trips",
        "- Upper East Side South (Manhattan): $55,321.01 revenue, 3,466 trips",
    ]


def test_number_formats_match_python(spark):
    from pyspark.sql import functions as F

    from farebox.functions.text import grouped, percent, plain

    values = [0.0, 0.005, 0.015, 1.005, 2.675, 1234.5, 1234567.891, 999.995, -1234.565, 0.1251, 12.25, 0.02753458]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(
        "x", grouped(F.col("x"), 2).alias("g2"), plain(F.col("x"), 1).alias("p1"), percent(F.col("x")).alias("pc")
    ).collect()
    for r in rows:
        assert r.g2 == f"{r.x:,.2f}"
        assert r.p1 == f"{r.x:.1f}"
        assert r.pc + "%" == f"{r.x:.1%}"
