"""Cabs and their trips, against plain versions on small made-up days."""

import datetime as dt
import random
from collections import Counter

from farebox.operators.movement import fleet_plan, trips_in_progress, zone_flows
from farebox.operators.staging import stage_trips, stage_zones
from tests.builders import trip, trips_df, ts, zones_df


def _made_up_trips(seed, count):
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        at = ts("2024-01-10 22:00:00") + dt.timedelta(minutes=rng.randrange(0, 360, 5), seconds=rng.choice([0, 0, 30]))
        end = at + dt.timedelta(minutes=rng.randrange(0, 90, 5))
        rows.append(trip(tpep_pickup_datetime=at, tpep_dropoff_datetime=end, PULocationID=rng.choice([10, 10, 11, 999]), DOLocationID=rng.choice([10, 11, 20]), trip_distance=0.5))
    return rows + rows[:3]


def _fewest_cabs(trips):
    """First and last zones of a plan with the fewest cabs, by augmenting paths over
    all pairs of trips that one cab could serve in a row."""
    nexts = [[j for j, b in enumerate(trips) if a[3] == b[2] and a[1] <= b[0]] for a in trips]
    before = {}

    def extend(i, seen):
        for j in nexts[i]:
            if j not in seen:
                seen.add(j)
                if j not in before or extend(before[j], seen):
                    before[j] = i
                    return True
        return False

    for i in range(len(trips)):
        extend(i, set())
    starts = Counter(b[2] for j, b in enumerate(trips) if j not in before)
    ends = Counter(a[3] for i, a in enumerate(trips) if i not in before.values())
    return starts, ends


def test_fleet_plan_uses_the_fewest_cabs(spark):
    for seed in range(3):
        staged = stage_trips(trips_df(spark, _made_up_trips(seed, 60)))
        rows = [(r.pickup_at, r.dropoff_at, r.pickup_location_id, r.dropoff_location_id) for r in staged.collect() if r.dropoff_at > r.pickup_at]
        want = {}
        for day in {r[0].date() for r in rows}:
            trips = [r for r in rows if r[0].date() == day]
            starts, ends = _fewest_cabs(trips)
            want |= {(day, zone): (starts[zone], ends[zone]) for r in trips for zone in r[2:]}
        assert {(r.trip_date, r.location_id): (r.start_cabs, r.end_cabs) for r in fleet_plan(staged).collect()} == want


def test_a_cab_is_free_at_the_instant_of_its_dropoff(spark):
    first = trip(tpep_pickup_datetime=ts("2024-01-10 10:00:00"), tpep_dropoff_datetime=ts("2024-01-10 10:10:30"))
    second = trip(PULocationID=11, DOLocationID=10, tpep_pickup_datetime=ts("2024-01-10 10:10:30"), tpep_dropoff_datetime=ts("2024-01-10 10:20:00"))
    early = trip(PULocationID=11, DOLocationID=10, tpep_pickup_datetime=ts("2024-01-10 10:10:29"), tpep_dropoff_datetime=ts("2024-01-10 10:20:00"))

    def plan(*rows):
        return {r.location_id: (r.start_cabs, r.end_cabs) for r in fleet_plan(stage_trips(trips_df(spark, rows))).collect()}

    assert plan(first, second) == {10: (1, 1), 11: (0, 0)}
    assert plan(first, early) == {10: (1, 1), 11: (1, 1)}
    assert plan() == {}


def test_trips_in_progress_by_minute(spark):
    staged = stage_trips(trips_df(spark, _made_up_trips(5, 40)))
    trips = [(r.pickup_at, r.dropoff_at) for r in staged.collect() if r.dropoff_at > r.pickup_at]
    for r in trips_in_progress(staged).collect():
        end = r.hour_start + dt.timedelta(hours=1)
        moments = [r.hour_start, *(a for a, _ in trips if r.hour_start <= a < end)]
        assert r.peak_trips == max(sum(a <= m < b for a, b in trips) for m in moments)
        busy = sum((min(b, end) - max(a, r.hour_start)).total_seconds() for a, b in trips if a < end and b > r.hour_start)
        assert abs(r.avg_trips - busy / 3600) < 1e-9


def test_zone_flows_by_sorting(spark):
    staged = stage_trips(trips_df(spark, _made_up_trips(6, 80)))
    minutes = {}
    for r in staged.collect():
        minutes.setdefault((r.pickup_location_id, r.dropoff_location_id), []).append(r.trip_duration_minutes)
    flows = zone_flows(staged, stage_zones(zones_df(spark))).collect()
    assert len(flows) == len(minutes)
    for r in flows:
        own = sorted(minutes[r.pickup_location_id, r.dropoff_location_id])
        n = len(own)
        assert (r.total_trips, r.median_duration_minutes, r.p90_duration_minutes) == (n, own[-(-n // 2) - 1], own[-(-9 * n // 10) - 1])
        assert (r.avg_fare_usd, r.total_revenue_usd) == (10.0, 12.0 * n)
