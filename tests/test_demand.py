"""The demand forecast, its error on a week it never saw, and unusual hours."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators.demand import demand_anomalies, demand_forecast
from farebox.operators.staging import stage_trips, stage_zones
from farebox.plans import catalog
from tests.builders import trip, trips_df, ts, zones_df


def _staged(spark, pickups, start, end):
    rows = [trip(tpep_pickup_datetime=at, tpep_dropoff_datetime=at + dt.timedelta(minutes=10)) for at in pickups]
    return stage_trips(trips_df(spark, rows), start, end)


def test_every_zone_and_hour_has_a_row_and_later_trips_change_nothing(spark):
    start, end = "2024-01-01 00:00:00", "2024-01-17 00:00:00"
    # Mondays at 8: two trips, then one; the third Monday has none.
    known = [ts("2024-01-01 08:10:00"), ts("2024-01-01 08:20:00"), ts("2024-01-08 08:59:59")]
    zones = stage_zones(zones_df(spark))
    rows = demand_forecast(_staged(spark, known, start, end), zones, start, end).collect()
    assert len({(r.pickup_location_id, r.trip_date, r.pickup_hour) for r in rows}) == len(rows) == 5 * 168
    found = {(r.pickup_location_id, str(r.trip_date), r.pickup_hour): r.expected_trips for r in rows if r.expected_trips}
    assert found == {(10, "2024-01-22", 8): pytest.approx(1.0)}

    later = _staged(spark, [*known, ts("2024-01-17 00:00:00"), ts("2024-01-20 08:00:00")], start, "2024-02-01 00:00:00")
    assert sorted(demand_forecast(later, zones, start, end).collect()) == sorted(rows)


def test_no_trips_means_none_expected(spark):
    rows = demand_forecast(_staged(spark, [ts("2023-01-01 00:00:00")], "2024-01-01", "2024-01-08"), stage_zones(zones_df(spark))).collect()
    assert {r.expected_trips for r in rows} == {0.0}


@pytest.mark.parametrize("start, end", [("2024-01-01 00:00:00", "2024-01-07 00:00:00"), ("2024-01-01 06:00:00", "2024-02-01 06:00:00")])
def test_periods_must_be_whole_days_of_a_week_or_more(spark, start, end):
    with pytest.raises(ValueError, match="midnights"):
        demand_forecast(_staged(spark, [], start, end), stage_zones(zones_df(spark)), start, end)


def test_beats_repeating_last_week(spark, sf01):
    keys = ["pickup_location_id", "trip_date", "pickup_hour"]

    def counts(start, end, name, shift=0):
        staged = stage_trips(catalog.trips(spark, sf01), start, end)
        at = [F.date_add(F.col("pickup_at").cast("date"), shift).alias("trip_date"), F.hour("pickup_at").cast("long").alias("pickup_hour")]
        return staged.select("pickup_location_id", *at).groupBy(*keys).agg(F.count("*").alias(name))

    real = counts("2024-02-01 00:00:00", "2024-02-08 00:00:00", "real")
    repeated = counts("2024-01-25 00:00:00", "2024-02-01 00:00:00", "repeated", 7)
    both = catalog.demand_forecast(spark, sf01).join(real, keys, "left").join(repeated, keys, "left").fillna(0)
    error, naive, expected, total = both.agg(
        F.avg(F.pow(F.col("expected_trips") - F.col("real"), 2)),
        F.avg(F.pow(F.col("repeated") - F.col("real"), 2)),
        F.sum("expected_trips"),
        F.sum("real"),
    ).first()
    assert error < 0.7 * naive
    assert abs(expected - total) < 0.25 * total


def test_hours_far_from_the_usual_stand_out(spark):
    start, end = "2024-01-01 00:00:00", "2024-01-31 00:00:00"
    # Mondays at 8: 1, 9, 1, 1, 2 trips. Tuesdays at 8: 20 trips, but none on the last.
    pickups = [ts(f"2024-01-{day:02} 08:{minute:02}:00") for day, n in [(1, 1), (8, 9), (15, 1), (22, 1), (29, 2)] for minute in range(n)]
    pickups += [ts(f"2024-01-{day:02} 08:{minute:02}:00") for day in (2, 9, 16, 23) for minute in range(20)]
    rows = demand_anomalies(_staged(spark, pickups, start, end), start, end).collect()
    found = {(r.pickup_location_id, str(r.trip_date), r.pickup_hour, r.total_trips, r.usual_trips) for r in rows}
    assert found == {(10, "2024-01-08", 8, 9, 1.0), (10, "2024-01-30", 8, 0, 20.0)}
    assert demand_anomalies(_staged(spark, [], start, end), start, end).collect() == []
    with pytest.raises(ValueError, match="midnights"):
        demand_anomalies(_staged(spark, [], start, end), end, start)
