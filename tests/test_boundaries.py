"""Threshold and trap rows with hand-computed expectations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators.enrich import enrich_trips
from farebox.operators.marts import mart_hourly_patterns, trip_rollup
from farebox.operators.staging import rejected_trip_counts, stage_trips, stage_zones
from tests.builders import trip, trips_df, ts, zones_df


def staged_rows(spark, *rows):
    return stage_trips(trips_df(spark, list(rows))).collect()


def enriched_rows(spark, *rows):
    return enrich_trips(stage_trips(trips_df(spark, list(rows))), stage_zones(zones_df(spark))).collect()


def test_base_trip(spark):
    (r,) = enriched_rows(spark, trip())
    assert (r.trip_duration_minutes, r.avg_speed_mph, r.tip_pct) == (10, 12.0, 0.2)
    assert (r.pickup_day_of_week, r.pickup_hour, r.payment_method) == ("Monday", 10, "Credit card")
    assert (r.pickup_zone, r.dropoff_borough, r.is_airport_trip) == ("Alpha Park", "Queens", False)
    assert r.trip_date == dt.date(2024, 1, 15)


@pytest.mark.parametrize(
    "changes, kept",
    [
        ({"tpep_pickup_datetime": ts("2024-01-01 00:00:00"), "tpep_dropoff_datetime": ts("2024-01-01 00:10:00")}, True),
        ({"tpep_pickup_datetime": ts("2024-02-01 00:00:00"), "tpep_dropoff_datetime": ts("2024-02-01 00:10:00")}, False),
        ({"tpep_pickup_datetime": ts("2023-12-31 23:59:59"), "tpep_dropoff_datetime": ts("2024-01-01 00:10:00")}, False),
        ({"tpep_pickup_datetime": ts("2024-01-31 23:55:00"), "tpep_dropoff_datetime": ts("2024-02-01 00:05:00")}, True),
        ({"trip_distance": 0.0, "tpep_dropoff_datetime": ts("2024-01-15 12:00:00")}, False),
        ({"trip_distance": 99.99, "tpep_dropoff_datetime": ts("2024-01-15 12:00:00")}, True),
        ({"trip_distance": 100.0, "tpep_dropoff_datetime": ts("2024-01-15 12:00:00")}, False),
        ({"fare_amount": 0.0}, False),
        ({"total_amount": 0.0}, False),
        ({"passenger_count": 0}, False),
        ({"passenger_count": None}, False),
        ({"tpep_dropoff_datetime": None}, False),
        ({"fare_amount": None}, False),
        ({"trip_distance": None}, False),
        ({"tpep_pickup_datetime": ts("2024-01-15 10:01:01"), "tpep_dropoff_datetime": ts("2024-01-15 10:00:59")}, False),
        ({"tpep_pickup_datetime": ts("2024-01-15 10:00:59"), "tpep_dropoff_datetime": ts("2024-01-15 10:02:00"), "trip_distance": 3.0}, False),
        ({"tpep_dropoff_datetime": ts("2024-01-15 10:01:00"), "trip_distance": 3.0}, True),
        ({"tpep_dropoff_datetime": ts("2024-01-15 10:01:00"), "trip_distance": 3.01}, False),
        ({"tpep_dropoff_datetime": ts("2024-01-15 10:03:00"), "trip_distance": 4.0}, True),
        ({"tpep_dropoff_datetime": ts("2024-01-15 10:03:00"), "trip_distance": 4.01}, False),
    ],
)
def test_staging_rules(spark, changes, kept):
    assert len(staged_rows(spark, trip(**changes))) == (1 if kept else 0)


def test_minute_boundaries_not_elapsed_time(spark):
    crossing = trip(tpep_pickup_datetime=ts("2024-01-15 10:00:59"), tpep_dropoff_datetime=ts("2024-01-15 10:01:01"))
    backwards = trip(tpep_pickup_datetime=ts("2024-01-15 10:00:50"), tpep_dropoff_datetime=ts("2024-01-15 10:00:10"))
    late = trip(tpep_pickup_datetime=ts("2024-01-31 23:55:00"), tpep_dropoff_datetime=ts("2024-02-01 00:05:00"))
    rows = {r.trip_duration_minutes: r for r in enriched_rows(spark, crossing, backwards, late)}
    assert rows[1].avg_speed_mph == 120.0
    assert rows[0].avg_speed_mph is None
    assert rows[10].trip_date == dt.date(2024, 1, 31)


def test_speed_limits_are_inclusive(spark):
    fast_short = trip(tpep_dropoff_datetime=ts("2024-01-15 10:01:00"), trip_distance=3.0)
    exactly_80 = trip(tpep_dropoff_datetime=ts("2024-01-15 10:03:00"), trip_distance=4.0)
    speeds = sorted(r.avg_speed_mph for r in enriched_rows(spark, fast_short, exactly_80))
    assert speeds == [80.0, 180.0]


def test_payment_methods_and_tips(spark):
    rows = enriched_rows(
        spark,
        trip(payment_type=0),
        trip(payment_type=None),
        trip(payment_type=5),
        trip(payment_type=2, tip_amount=-1.0),
        trip(payment_type=3, tip_amount=None),
        trip(payment_type=4),
    )
    got = sorted((r.payment_type if r.payment_type is not None else -1, r.payment_method, r.tip_pct) for r in rows)
    assert got == [
        (-1, "Unknown", 0.2),
        (0, "Unknown", 0.2),
        (2, "Cash", -0.1),
        (3, "No charge", None),
        (4, "Dispute", 0.2),
        (5, "Unknown", 0.2),
    ]


def test_unknown_zones_and_airport_flag(spark):
    rows = enriched_rows(
        spark,
        trip(PULocationID=999),
        trip(PULocationID=999, DOLocationID=20),
        trip(DOLocationID=20),
        trip(),
        trip(),
    )
    got = sorted(((r.pickup_location_id, r.dropoff_location_id), r.pickup_zone, r.is_airport_trip) for r in rows)
    assert got == [
        ((10, 11), "Alpha Park", False),
        ((10, 11), "Alpha Park", False),
        ((10, 20), "Alpha Park", True),
        ((999, 11), None, None),
        ((999, 20), None, True),
    ]


def test_observed_dates_per_weekday(spark):
    monday_10 = trip(tpep_pickup_datetime=ts("2024-01-01 10:00:00"), tpep_dropoff_datetime=ts("2024-01-01 10:10:00"))
    monday_11 = trip(tpep_pickup_datetime=ts("2024-01-08 11:00:00"), tpep_dropoff_datetime=ts("2024-01-08 11:10:00"))
    staged, zones = stage_trips(trips_df(spark, [monday_10, monday_11])), stage_zones(zones_df(spark))
    for source in (enrich_trips(staged, zones), trip_rollup(staged, zones)):
        got = sorted((r.pickup_hour, r.avg_trips_per_day) for r in mart_hourly_patterns(source).collect())
        assert got == [(10, 0.5), (11, 0.5)]


def test_rejected_counts_cover_every_row(spark):
    rows = [
        trip(),
        trip(),
        trip(tpep_pickup_datetime=None),
        trip(tpep_pickup_datetime=ts("2024-03-01 10:00:00"), tpep_dropoff_datetime=ts("2024-03-01 10:10:00")),
        trip(fare_amount=-5.0),
        trip(tpep_dropoff_datetime=None),
        trip(tpep_dropoff_datetime=ts("2024-01-15 10:01:00"), trip_distance=3.5),
    ]
    got = {r.outcome: r.row_count for r in rejected_trip_counts(trips_df(spark, rows)).collect()}
    assert got == {"period": 2, "validity": 2, "plausibility": 1, "kept": 2}


def test_results_do_not_depend_on_zone_or_partitioning(spark, sf001):
    from farebox.operators.marts import all_marts
    from farebox.plans import catalog

    def build(repartition):
        trips = catalog.trips(spark, sf001)
        if repartition:
            trips = trips.repartition(7)
        enriched = enrich_trips(stage_trips(trips), stage_zones(catalog.zones(spark, sf001)))
        return {n: sorted(map(tuple, df.collect()), key=str) for n, df in all_marts(enriched).items()}

    plain = build(False)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = build(True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert plain == shifted


def test_rollup_gives_the_same_marts(spark, sf001):
    from farebox.operators.marts import all_marts
    from farebox.plans import catalog

    rollup = trip_rollup(catalog.stage_trips(spark, sf001), catalog.stage_zones(spark, sf001))
    direct = {n: sorted(map(tuple, df.collect()), key=str) for n, df in all_marts(catalog.enrich_trips(spark, sf001)).items()}
    rolled = {n: sorted(map(tuple, df.collect()), key=str) for n, df in all_marts(rollup).items()}
    assert direct == rolled


def test_duration_across_daylight_saving_change(spark):
    # 2024-03-10 02:00 does not exist in New York; wall-clock minutes still count.
    start = ts("2024-03-10 01:50:00")
    rows = [trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=20))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (r,) = stage_trips(trips_df(spark, rows), "2024-03-01 00:00:00", "2024-04-01 00:00:00").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert r.trip_duration_minutes == 20


def test_month_arguments_are_checked():
    from farebox.functions.calendar import parse_month

    assert parse_month("2024-12") == (dt.date(2024, 12, 1), dt.date(2025, 1, 1))
    for bad in ["2024-01\n", "２０２４-01", "2024-13", "2024-1", "24-01", "2024/01", "", None]:
        with pytest.raises(ValueError):
            parse_month(bad)


def test_exact_mean_tie_rounds_half_away(spark):
    from farebox.operators.marts import mart_trip_summary

    tips = [0.0, 0.0, 5.76, 3.83, 5.92, 3.48]  # exact mean 3.165
    rows = [trip(tip_amount=t) for t in tips]
    enriched = enrich_trips(stage_trips(trips_df(spark, rows)), stage_zones(zones_df(spark)))
    (r,) = mart_trip_summary(enriched.repartition(3)).select(F.col("avg_tip_usd")).collect()
    assert r.avg_tip_usd == 3.17


def test_time_grains(spark):
    from farebox.operators.enrich import time_grains

    rows = [trip(tpep_pickup_datetime=ts("2024-01-07 23:59:59"), tpep_dropoff_datetime=ts("2024-01-08 00:05:00"))]
    (r,) = time_grains(stage_trips(trips_df(spark, rows))).collect()
    assert (r.trip_date, r.pickup_hour, r.pickup_day_of_week) == (dt.date(2024, 1, 7), 23, "Sunday")


def test_rollup_gives_the_same_marts_on_odd_tables(spark, data_root):
    from farebox.operators.marts import all_marts
    from farebox.plans import catalog

    odd = f"{data_root}/odd"
    rollup = trip_rollup(catalog.stage_trips(spark, odd), catalog.stage_zones(spark, odd))
    direct = {n: sorted(map(tuple, df.collect()), key=str) for n, df in all_marts(catalog.enrich_trips(spark, odd)).items()}
    rolled = {n: sorted(map(tuple, df.collect()), key=str) for n, df in all_marts(rollup).items()}
    assert direct == rolled
