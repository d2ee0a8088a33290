"""Every check passes on clean data and fails on input corrupted for it."""

import pytest
from pyspark.sql import functions as F

from farebox.operators import quality as Q
from farebox.operators.enrich import enrich_trips
from farebox.operators.marts import MART_BUILDERS
from farebox.operators.staging import project_trips, stage_trips, stage_zones
from farebox.plans import catalog


@pytest.fixture(scope="module")
def clean(spark, sf001):
    staged = stage_trips(catalog.trips(spark, sf001)).cache()
    zones = stage_zones(catalog.zones(spark, sf001)).cache()
    enriched = enrich_trips(staged, zones).cache()
    marts = {n: b(enriched).cache() for n, b in MART_BUILDERS.items()}
    return staged, zones, enriched, marts


def some(df, col="pickup_location_id"):
    """A deterministic subset of rows to corrupt."""
    return F.col(col) % 7 == 0


def report(staged, zones, enriched, marts):
    return {(r.relation, r.check): r.failures for r in Q.dq_report(staged, zones, enriched, marts).collect()}


def test_clean_report_has_86_checks(clean):
    staged, zones, enriched, marts = clean
    got = report(staged, zones, enriched, marts)
    assert len(got) == 86
    failing = {k for k, v in got.items() if v}
    # The generated feed keeps unknown zones, vendor 7, payment 5, NULL and negative tips.
    assert failing <= {
        ("stg_yellow_trips", "accepted_values:vendor_id"),
        ("stg_yellow_trips", "accepted_values:payment_type"),
        ("stg_yellow_trips", "relationships:pickup_location_id"),
        ("stg_yellow_trips", "relationships:dropoff_location_id"),
        ("stg_taxi_zones", "not_null:service_zone"),
        ("int_trips_enriched", "accepted_values:payment_type"),
        ("int_trips_enriched", "relationships:pickup_location_id"),
        ("int_trips_enriched", "relationships:dropoff_location_id"),
        ("int_trips_enriched", "not_null:tip_pct"),
        ("int_trips_enriched", "not_null:is_airport_trip"),
        ("int_trips_enriched", "tip_not_negative"),
        ("mart_trip_summary", "relationships:pickup_location_id"),
        ("mart_trip_summary", "not_null:pickup_zone"),
        ("mart_trip_summary", "not_null:pickup_borough"),
        ("mart_trip_summary", "not_null:avg_tip_usd"),
        ("mart_payment_mix", "not_null:pickup_borough"),
        ("mart_payment_mix", "not_null:avg_tip_usd"),
        ("mart_payment_mix", "not_null:avg_tip_pct"),
        ("mart_daily_kpis", "not_null:avg_tip_pct"),
        ("mart_hourly_patterns", "not_null:avg_tip_pct"),
    }
    for key in [
        ("stg_yellow_trips", "filter_bounds"),
        ("stg_yellow_trips", "short_trip_cap"),
        ("stg_taxi_zones", "unique:location_id"),
        ("int_trips_enriched", "no_fanout"),
        ("int_trips_enriched", "hour_bounds"),
        ("int_trips_enriched", "speed_bounds"),
        ("int_trips_enriched", "zero_duration_speed"),
        ("mart_trip_summary", "count_reconciles"),
        ("mart_trip_summary", "revenue_reconciles"),
        ("mart_trip_summary", "summary_grain"),
        ("mart_trip_summary", "metrics_positive"),
        ("mart_trip_summary", "date_range"),
        ("mart_payment_mix", "shares_sum_to_one"),
    ]:
        assert got[key] == 0, key


def test_staged_checks_fail_on_corruption(clean, spark, sf001):
    staged, zones, enriched, marts = clean
    bad = staged.withColumn("vendor_id", F.when(some(staged), None).otherwise(F.lit(9)))
    got = report(bad, zones, enriched, marts)
    assert got[("stg_yellow_trips", "not_null:vendor_id")] > 0
    assert got[("stg_yellow_trips", "accepted_values:vendor_id")] > 0
    moved = staged.withColumn("pickup_location_id", F.when(some(staged), F.lit(999)).otherwise(F.col("pickup_location_id")))
    assert Q.dq_relationships(moved, zones).where("location_id = 999").count() == 1
    unfiltered = project_trips(catalog.trips(spark, sf001))
    assert Q.dq_filter_bounds(unfiltered).count() > 0
    assert Q.dq_short_trip_cap(unfiltered).count() > 0


def test_a_bad_value_in_every_coded_column_is_found(clean):
    staged, zones, enriched, marts = clean
    known = {tuple(r)[:3] for r in Q.dq_accepted_values(staged, zones, enriched, marts).collect()}

    def spoiled(df, *columns):
        """``df`` with one more row that has a made-up bad value in each column."""
        bad = {c: F.lit(77 if dict(df.dtypes)[c] in ("int", "bigint") else " cash ").cast(df.schema[c].dataType) for c in columns}
        return df.unionByName(df.limit(1).withColumns(bad))

    found = Q.dq_accepted_values(
        spoiled(staged, "vendor_id", "payment_type"),
        spoiled(zones, "borough"),
        spoiled(enriched, "payment_type", "payment_method", "pickup_day_of_week"),
        {
            "mart_payment_mix": spoiled(marts["mart_payment_mix"], "payment_method"),
            "mart_hourly_patterns": spoiled(marts["mart_hourly_patterns"], "pickup_day_of_week"),
        },
    )
    assert {tuple(r) for r in found.collect() if tuple(r)[:3] not in known} == {
        ("stg_yellow_trips", "vendor_id", "77", 1),
        ("stg_yellow_trips", "payment_type", "77", 1),
        ("stg_taxi_zones", "borough", " cash ", 1),
        ("int_trips_enriched", "payment_type", "77", 1),
        ("int_trips_enriched", "payment_method", " cash ", 1),
        ("int_trips_enriched", "pickup_day_of_week", " cash ", 1),
        ("mart_payment_mix", "payment_method", " cash ", 1),
        ("mart_hourly_patterns", "pickup_day_of_week", " cash ", 1),
    }


def test_zone_duplicates_fail_unique_and_fanout(clean):
    staged, zones, enriched, marts = clean
    doubled = zones.unionByName(zones.where("location_id = 237"))
    assert Q.dq_unique(doubled).collect()[0].row_count == 2
    fanned = enrich_trips(staged, doubled)
    (row,) = Q.dq_no_fanout(staged, fanned).collect()
    assert row.enriched_rows > row.staged_rows


def test_enriched_checks_fail_on_corruption(clean):
    staged, zones, enriched, marts = clean
    assert Q.dq_hour_bounds(enriched.withColumn("pickup_hour", F.col("pickup_hour") + 24)).count() == enriched.count()
    assert Q.dq_speed_bounds(enriched.withColumn("avg_speed_mph", F.col("avg_speed_mph") * 60)).count() > 0
    assert Q.dq_tip_not_negative(enriched.withColumn("tip_pct", -F.col("tip_pct"))).count() > 0
    zero_speed = enriched.withColumn("avg_speed_mph", F.coalesce("avg_speed_mph", F.lit(0.0)))
    assert Q.dq_zero_duration_speed(zero_speed).count() > 0
    nulls = {r.column_name: r.failures for r in Q.dq_not_null(enriched.withColumn("fare_amount", F.lit(None).cast("double"))).collect()}
    assert nulls["fare_amount"] == enriched.count()


def test_mart_checks_fail_on_corruption(clean):
    staged, zones, enriched, marts = clean
    summary = marts["mart_trip_summary"]
    assert Q.dq_metrics_positive(summary.withColumn("total_revenue_usd", -F.col("total_revenue_usd"))).count() == summary.count()
    assert Q.dq_date_range(summary.withColumn("trip_date", F.date_add("trip_date", 31))).count() == summary.count()
    dup = summary.unionByName(summary.where(some(summary)))
    assert Q.dq_summary_grain(dup).count() > 0
    daily, hourly, payment = marts["mart_daily_kpis"], marts["mart_hourly_patterns"], marts["mart_payment_mix"]
    assert Q.dq_daily_grain(daily.unionByName(daily.limit(2))).count() == 2
    assert Q.dq_hourly_grain(hourly.unionByName(hourly.limit(3))).count() == 3
    assert Q.dq_payment_grain(payment.unionByName(payment.limit(3))).count() == 3
    missing_day = summary.where(F.col("trip_date") != F.lit("2024-01-15").cast("date"))
    assert Q.dq_count_reconciles(missing_day, enriched).count() == 1
    assert Q.dq_revenue_reconciles(missing_day, enriched).count() == 1
    assert Q.dq_shares_sum_to_one(payment.where(F.col("payment_method") != "Cash")).count() > 0
    got = report(staged, zones, enriched, dict(marts, mart_trip_summary=missing_day))
    assert got[("mart_trip_summary", "count_reconciles")] == 1


def test_empty_marts_pass_reconciliation(clean):
    staged, zones, enriched, marts = clean
    empty = marts["mart_trip_summary"].where(F.lit(False))
    assert Q.dq_count_reconciles(empty, enriched).count() == 0
    assert Q.dq_revenue_reconciles(empty, enriched).count() == 0
