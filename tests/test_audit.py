"""Repeated records and unusual fares, against plain versions on made-up trips."""

import datetime as dt
import random
from collections import Counter

import numpy as np

from farebox.operators.audit import RECORD, fare_models, near_repeat_trips, unusual_fares
from farebox.operators.enrich import enrich_trips
from farebox.operators.staging import stage_trips, stage_zones
from tests.builders import trip, trips_df, ts, zones_df


def test_near_repeats_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(150):
        at = ts("2024-01-10 23:55:00") + dt.timedelta(seconds=rng.randrange(600), microseconds=rng.choice([0, 0, 500_000]))
        end = at + dt.timedelta(seconds=rng.choice([300, 330, 390]))
        rows.append(trip(VendorID=rng.choice([1, 1, 2]), tpep_pickup_datetime=at, tpep_dropoff_datetime=end, fare_amount=rng.choice([9.0, 10.0, 10.01, 11.01]), PULocationID=rng.choice([10, 999])))
    staged = stage_trips(trips_df(spark, rows + rows[:40]))
    counts = Counter(tuple(r[c] for c in RECORD) for r in staged.collect())
    minute, want = dt.timedelta(minutes=1), {}
    for b in counts:
        near = [
            a[3:] for a in counts
            if a[:3] == b[:3] and a[3:] < b[3:] and b[3] - a[3] <= minute and abs(b[4] - a[4]) <= minute and round(100 * abs(b[5] - a[5])) <= 100
        ]
        if near:
            want[b] = (counts[b], len(near), *min(near))
    got = near_repeat_trips(staged).collect()
    assert len(got) == len(want) > 20
    assert {tuple(r)[:6]: tuple(r)[6:] for r in got} == want


def test_tolerances_include_their_ends(spark):
    first = trip()
    at, end = first[1], first[2]

    def repeats(seconds, cents):
        other = trip(tpep_pickup_datetime=at + dt.timedelta(seconds=seconds), tpep_dropoff_datetime=end - dt.timedelta(seconds=seconds), fare_amount=10 + cents / 100)
        return near_repeat_trips(stage_trips(trips_df(spark, [first, other]))).count()

    assert [repeats(60, 100), repeats(61, 0), repeats(0, 101), repeats(0, 0)] == [1, 0, 0, 0]


def _enriched(spark, rows):
    return enrich_trips(stage_trips(trips_df(spark, rows)), stage_zones(zones_df(spark)))


def test_fare_lines_equal_least_squares(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        minutes, miles, zone = rng.randrange(5, 60), rng.uniform(0.5, 5), rng.choice([10, 11, 999])
        fare = round(3 + 2.5 * miles + 0.6 * minutes + rng.gauss(0, 0.5) + (zone == 11), 2)
        rows.append(trip(PULocationID=zone, trip_distance=miles, fare_amount=fare, tpep_dropoff_datetime=ts("2024-01-15 10:00:00") + dt.timedelta(minutes=minutes)))
    rows.append(trip(trip_distance=2.0, fare_amount=95.0))
    enriched = _enriched(spark, rows)
    trips = enriched.collect()
    far = []
    for model in fare_models(enriched).collect():
        own = [r for r in trips if r.pickup_borough == model.pickup_borough]
        inputs = np.array([[1, r.trip_distance, r.trip_duration_minutes] for r in own], float)
        fares = np.array([r.fare_amount for r in own])
        line = np.linalg.lstsq(inputs, fares, rcond=None)[0]
        off = fares - inputs @ line
        assert np.allclose([model.base_usd, model.usd_per_mile, model.usd_per_minute, model.spread_usd], [*line, off.std()])
        far += [r.fare_amount for r, o in zip(own, off) if abs(o) > 4 * off.std()]
    got = unusual_fares(enriched).collect()
    assert sorted(r.fare_amount for r in got) == sorted(far) and 95.0 in far


def test_level_line_where_trips_do_not_vary(spark):
    rows = [trip(fare_amount=f) for f in [10.0, 12.0]]
    (model,) = fare_models(_enriched(spark, rows)).collect()
    assert (model.base_usd, model.usd_per_mile, model.usd_per_minute, model.spread_usd) == (11.0, 0.0, 0.0, 1.0)
    assert unusual_fares(_enriched(spark, rows)).collect() == []
    assert unusual_fares(_enriched(spark, [])).collect() == []
