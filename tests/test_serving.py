"""Serving queries with non-default parameters, against plain Python over the
marts computed by the reference SQL."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from farebox.operators import marts_sql, serving
from farebox.plans import catalog
from tests.oracle import duck_rows


def _dicts(data_dir, sql):
    cols, rows = duck_rows(data_dir, sql)
    return [dict(zip(cols, r)) for r in rows]


@pytest.fixture(scope="module")
def marts(spark, sf01):
    enriched = catalog.enrich_trips(spark, sf01)
    from farebox.operators import marts as M

    spark_marts = {n: b(enriched).cache() for n, b in M.MART_BUILDERS.items()}
    want = {
        "summary": _dicts(sf01, marts_sql.MART_TRIP_SUMMARY_SQL),
        "daily": _dicts(sf01, marts_sql.MART_DAILY_KPIS_SQL),
        "hourly": _dicts(sf01, marts_sql.MART_HOURLY_PATTERNS_SQL),
        "payment": _dicts(sf01, marts_sql.MART_PAYMENT_MIX_SQL),
    }
    return spark_marts, want


def _close(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-12))


def _same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), (g, w)


@pytest.mark.parametrize(
    "date, borough, top, order_by",
    [
        ("2024-01-15", None, 3, "total_trips"),
        ("2024-01-15", "Manhattan", 5, "total_revenue_usd"),
        ("2024-01-31", "Queens", 10, "avg_fare_usd"),
        ("2024-01-20", "manhattan", 10, "total_trips"),
        ("1999-01-01", None, 10, "total_trips"),
    ],
)
def test_zone_summary_parameters(marts, date, borough, top, order_by):
    spark_marts, want = marts
    rows = [r for r in want["summary"] if r["trip_date"] == dt.date.fromisoformat(date)]
    if borough is not None:
        rows = [r for r in rows if r["pickup_borough"] == borough]
    rows.sort(key=lambda r: (-r[order_by], r["pickup_location_id"]))
    cols = ["trip_date", "pickup_zone", "pickup_borough", "total_trips", "avg_fare_usd", "avg_duration_minutes", "total_revenue_usd"]
    expected = [tuple(r[c] for c in cols) for r in rows[:top]]
    got = [tuple(r) for r in serving.zone_summary(spark_marts["mart_trip_summary"], date, borough, top, order_by).collect()]
    _same(got, expected)


def test_zone_summary_rejects_unknown_sort_key(marts):
    spark_marts, _ = marts
    with pytest.raises(ValueError):
        serving.zone_summary(spark_marts["mart_trip_summary"], order_by="avg_tip_usd")


@pytest.mark.parametrize("boroughs", [["Queens", "Bronx"], [], ["Nowhere"]])
def test_explore_zones_lists(marts, boroughs):
    spark_marts, want = marts
    day = dt.date(2024, 1, 9)
    rows = [r for r in want["summary"] if r["trip_date"] == day and r["pickup_borough"] in boroughs]
    rows.sort(key=lambda r: (-r["total_trips"], r["pickup_location_id"]))
    cols = serving.ZONE_MEASURES
    got = [tuple(r) for r in serving.explore_zones(spark_marts["mart_trip_summary"], "2024-01-09", boroughs, 4).collect()]
    _same(got, [tuple(r[c] for c in cols) for r in rows[:4]])


def test_explore_zones_falls_back_to_first_date(marts):
    spark_marts, want = marts
    late = spark_marts["mart_trip_summary"].where("trip_date >= DATE'2024-01-20'")
    first = min(r["trip_date"] for r in want["summary"] if r["trip_date"] >= dt.date(2024, 1, 20))
    got = serving.explore_zones(late).collect()
    n_first = sum(1 for r in want["summary"] if r["trip_date"] == first and r["pickup_borough"] is not None)
    assert 0 < len(got) == min(10, n_first)
    on_first = {r["pickup_zone"] for r in want["summary"] if r["trip_date"] == first}
    assert {r.pickup_zone for r in got} <= on_first


@pytest.mark.parametrize("borough", [None, "Brooklyn", "Nowhere"])
def test_payment_mix_by_hour_borough(marts, borough):
    spark_marts, want = marts
    totals = defaultdict(int)
    for r in want["payment"]:
        if borough is None or r["pickup_borough"] == borough:
            totals[(r["pickup_hour"], r["payment_method"])] += r["total_trips"]
    per_hour = defaultdict(int)
    for (h, _), n in totals.items():
        per_hour[h] += n
    expected = sorted((h, m, n, n / per_hour[h]) for (h, m), n in totals.items())
    got = sorted(tuple(r) for r in serving.payment_mix_by_hour(spark_marts["mart_payment_mix"], borough).collect())
    _same(got, expected)


def test_month_queries_on_an_empty_and_a_malformed_month(marts):
    spark_marts, _ = marts
    daily, summary, hourly = spark_marts["mart_daily_kpis"], spark_marts["mart_trip_summary"], spark_marts["mart_hourly_patterns"]
    assert [tuple(r) for r in serving.month_kpis(daily, "2023-11").collect()] == [(None,) * 5]
    assert serving.month_trend(daily, "2023-11").count() == 0
    assert serving.month_top_zones(summary, "2023-11").count() == 0
    assert serving.hourly_for_month(hourly, "2023-11").count() == 0
    assert serving.tip_curve(hourly, "2023-11").count() == 0
    for bad in ["2024-13", "24-01", "January"]:
        for fn, df in [(serving.month_kpis, daily), (serving.month_trend, daily), (serving.month_top_zones, summary)]:
            with pytest.raises(ValueError):
                fn(df, bad)


def test_top_zones_limits_and_merge_by_name(marts):
    spark_marts, want = marts
    merged = defaultdict(lambda: [0, 0])
    for r in want["summary"]:
        merged[(r["pickup_zone"], r["pickup_borough"])][0] += round(r["total_revenue_usd"] * 100)
        merged[(r["pickup_zone"], r["pickup_borough"])][1] += r["total_trips"]
    ordered = sorted(merged.items(), key=lambda kv: (-kv[1][0], kv[0][0] is None, kv[0][0] or "", kv[0][1] is None, kv[0][1] or ""))
    expected = [(z, b, c / 100, n) for (z, b), (c, n) in ordered[:3]]
    got = [tuple(r) for r in serving.top_zones_by_revenue(spark_marts["mart_trip_summary"], 3).collect()]
    _same(got, expected)


@pytest.mark.parametrize("date, borough, order_by", [("2024-01-15", "Manhattan", "total_revenue_usd"), ("2024-01-31", None, "avg_fare_usd"), ("2024-03-01", None, "total_trips")])
def test_date_lookup_stages_only_that_date(spark, sf01, marts, date, borough, order_by):
    spark_marts, _ = marts
    whole = serving.zone_summary(spark_marts["mart_trip_summary"], date, borough, 5, order_by).collect()
    sliced = catalog.zone_summary_on(spark, sf01, date, borough, 5, order_by).collect()
    assert [tuple(r) for r in sliced] == [tuple(r) for r in whole]
