"""Column helpers against exact rational arithmetic."""

import datetime
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.functions.numeric import exact_ratio, rnd, units


def py_rnd(x: float, places: int) -> float:
    scaled = x * float(10**places)
    whole = Fraction(scaled)
    r = math.floor(abs(whole) + Fraction(1, 2))
    return math.copysign(r, scaled) / float(10**places)


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**60), 2**60), st.integers(-(2**60), 2**60).filter(lambda d: d != 0)),
        min_size=1,
        max_size=40,
    )
)
def test_exact_ratio_is_nearest_double(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(exact_ratio(F.col("n"), F.col("d")).alias("q")).collect()]
    for (n, d), q in zip(pairs, got):
        if abs(n) < 2**53 and abs(d) < 2**53:
            assert q == n / d  # IEEE division of exact operands: correctly rounded
            assert abs(Fraction(q) - Fraction(n, d)) <= abs(Fraction(math.nextafter(q, math.inf)) - Fraction(q))
        else:
            assert math.isclose(q, float(Fraction(n, d)), rel_tol=1e-15)


def test_exact_ratio_nulls(spark):
    df = spark.createDataFrame([(1, 0), (None, 3), (3, None)], "n long, d long")
    assert [r.q for r in df.select(exact_ratio(F.col("n"), F.col("d")).alias("q")).collect()] == [None, None, None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=50), st.sampled_from([1, 2, 4]))
def test_rnd_rounds_half_away_from_zero(spark, cents, places):
    values = [c / 1000.0 for c in cents] + [1.005, 2.675, -2.5, 0.125, 1.0049999999999999]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(rnd(F.col("x"), places).alias("y")).collect()]
    assert got == [py_rnd(v, places) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-10**10, 10**10), min_size=1, max_size=50))
def test_units_round_trip_two_decimal_money(spark, cents):
    df = spark.createDataFrame([(c / 100.0,) for c in cents], "x double")
    got = [r.u for r in df.select(units(F.col("x")).alias("u")).collect()]
    assert got == [c * 100 for c in cents]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(min_value=datetime.datetime(2023, 12, 25), max_value=datetime.datetime(2024, 4, 5)),
            st.integers(-3 * 86400, 3 * 86400),
        ),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from(["UTC", "America/New_York"]),
)
def test_trip_duration_counts_minute_boundaries(spark, pairs, zone):
    from farebox.functions.calendar import trip_duration

    rows = [(a.replace(microsecond=0), a.replace(microsecond=0) + datetime.timedelta(seconds=s)) for a, s in pairs]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r.m for r in df.select(trip_duration(F.col("a"), F.col("b")).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

    def floor_minute(t):
        return t.replace(second=0, microsecond=0)

    want = [int((floor_minute(b) - floor_minute(a)).total_seconds() // 60) for a, b in rows]
    assert got == want
