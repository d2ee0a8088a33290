"""Marts that grow by deliveries equal marts built from all trips at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators.enrich import enrich_trips
from farebox.operators.marts import MART_BUILDERS
from farebox.operators.staging import stage_trips, stage_zones
from farebox.plans import catalog, deliveries
from farebox.sources import store
from tests.builders import trip, trips_df, ts, zones_df


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _files(folder):
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in folder.glob("deliveries/mart_*/trip_date=*/part-*")}


def _equal_to_rebuild(spark, target, trips, zones):
    enriched = enrich_trips(stage_trips(trips), stage_zones(zones))
    stored = deliveries.read_marts(spark, target)
    assert set(stored) == set(MART_BUILDERS)
    for name, build in MART_BUILDERS.items():
        assert stored[name].dtypes == build(enriched).dtypes
        assert _rows(stored[name]) == _rows(build(enriched)), name


def test_marts_after_each_delivery_equal_a_rebuild(spark, sf001, tmp_path):
    trips, zones, target = catalog.trips(spark, sf001), catalog.zones(spark, sf001), str(tmp_path)
    ended = F.col("tpep_dropoff_datetime")
    deliveries.start_marts(spark, trips.where(ended < "2024-01-15"), zones, target)
    before = _files(tmp_path)
    found = _rows(deliveries.add_delivery(spark, trips, zones, target, "2024-01-15"))
    assert [r[0] for r in found][-1] == dt.date(2024, 1, 15)
    _equal_to_rebuild(spark, target, trips.where(ended < "2024-01-16"), zones)
    # The files of dates without new trips are still the same.
    touched = {f"trip_date={r[0]}" for r in found}
    after = _files(tmp_path)
    assert before and all(after.get(f) == at for f, at in before.items() if f.split("/")[2] not in touched)

    assert _rows(deliveries.add_delivery(spark, trips, zones, target, "2024-01-15")) == found
    _equal_to_rebuild(spark, target, trips.where(ended < "2024-01-16"), zones)


def test_a_repeated_run_mends_one_that_stopped(spark, sf001, tmp_path, monkeypatch):
    trips, zones, target = catalog.trips(spark, sf001), catalog.zones(spark, sf001), str(tmp_path)
    ended = F.col("tpep_dropoff_datetime")
    deliveries.start_marts(spark, trips.where(ended < "2024-01-10"), zones, target)

    def stop(*args):
        raise RuntimeError("stopped")

    for step in ("write_partitions", "replace_tables"):
        with monkeypatch.context() as patch:
            whole = getattr(store, step)
            # Partials are written before the step fails.
            patch.setattr(store, step, lambda df, path, *a, **k: whole(df, path, *a, **k) if "partials" in str(path) else stop())
            with pytest.raises(RuntimeError, match="stopped"):
                deliveries.add_delivery(spark, trips, zones, target, "2024-01-10")
    deliveries.add_delivery(spark, trips, zones, target, "2024-01-10")
    _equal_to_rebuild(spark, target, trips.where(ended < "2024-01-11"), zones)


def test_a_delivery_without_valid_trips_and_a_missing_store(spark, tmp_path):
    night = trip(tpep_pickup_datetime=ts("2024-01-14 23:50:00"), tpep_dropoff_datetime=ts("2024-01-15 00:05:00"))
    trips, zones = trips_df(spark, [trip(tpep_pickup_datetime=ts("2024-01-14 10:00:00"), tpep_dropoff_datetime=ts("2024-01-14 10:10:00")), night, night]), zones_df(spark)
    with pytest.raises(store.StoreNotFoundError):
        deliveries.read_marts(spark, str(tmp_path))
    deliveries.start_marts(spark, trips.limit(0), zones, str(tmp_path))
    assert deliveries.read_marts(spark, str(tmp_path))["mart_daily_kpis"].collect() == []
    assert deliveries.add_delivery(spark, trips, zones, str(tmp_path), "2024-01-20").collect() == []
    deliveries.add_delivery(spark, trips, zones, str(tmp_path), "2024-01-14")
    # Trips that began on the evening before update that date.
    assert _rows(deliveries.add_delivery(spark, trips, zones, str(tmp_path), "2024-01-15")) == [(dt.date(2024, 1, 14), 2, 3, 36.0)]
    assert deliveries.add_delivery(spark, trips, zones, str(tmp_path), "2024-01-16").collect() == []
    _equal_to_rebuild(spark, str(tmp_path), trips, zones)
