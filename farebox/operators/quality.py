"""Data-quality checks on staged trips, the zone dimension, enriched trips
and the marts.

Each ``dq_*`` function returns the violating rows (or keys, or one
mismatch row), so an empty result is a pass. ``dq_report`` runs the whole
suite as one table of (relation, check, failures, passed). Row-level checks
of one relation are fused into a single aggregate of ``count_if`` columns,
so the trips are scanned once per relation rather than once per check, and
the only data shuffled is one partial row per task. The rules here are
written independently of the staging filters they verify.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import WEEKDAYS, ntz
from farebox.functions.numeric import rnd, units, units_value
from farebox.functions.trips import PAYMENT_METHODS, UNKNOWN_METHOD
from farebox.operators.enrich import checked_broadcast
from farebox.operators.staging import DEFAULT_END, DEFAULT_START

# Accepted values of the coded columns.
VENDOR_IDS = [1, 2, 6]
PAYMENT_TYPES = [0, 1, 2, 3, 4]
BOROUGHS = ["Bronx", "Brooklyn", "EWR", "Manhattan", "N/A", "Queens", "Staten Island", "Unknown"]
METHODS = [*PAYMENT_METHODS.values(), UNKNOWN_METHOD]

DEFAULT_FIRST_DATE = "2024-01-01"
DEFAULT_LAST_DATE = "2024-01-31"

ENRICHED_NOT_NULL = [
    "pickup_location_id",
    "dropoff_location_id",
    "trip_date",
    "pickup_day_of_week",
    "payment_method",
    "fare_amount",
    "total_amount",
    "tip_pct",
    "is_airport_trip",
]
STAGED_NOT_NULL = [
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_at",
    "dropoff_at",
    "trip_duration_minutes",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
]
ZONES_NOT_NULL = ["location_id", "borough", "zone_name", "service_zone"]
LOCATION_COLUMNS = ["pickup_location_id", "dropoff_location_id"]


# Generic helpers ------------------------------------------------------------


def violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true (NULL is not a violation)."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring in more than one row, with ``row_count``; NULLs group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def outside(col: str, values: Sequence) -> Column:
    """A non-NULL value not in ``values``; exact comparison."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(values))


def _known_ids(zones: DataFrame) -> DataFrame:
    return checked_broadcast(zones.select(F.col("location_id").alias("_zone_id")).where(F.col("_zone_id").isNotNull()).distinct())


def with_known_flags(df: DataFrame, zones: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Adds ``<column>_known``: whether the id has a zone row. Joins against
    the distinct id set, so rows never multiply."""
    ids = _known_ids(zones)
    for c in columns:
        side = ids.select(F.col("_zone_id").alias(f"_{c}_id"), F.lit(True).alias(f"{c}_known"))
        df = df.join(side, df[c].cast("long") == side[f"_{c}_id"], "left").drop(f"_{c}_id")
    return df


# Row checks on staged trips ---------------------------------------------------


def filter_bound_failures(start: str = DEFAULT_START, end: str = DEFAULT_END) -> Column:
    """True when any staging rule is false; a comparison with NULL is no violation."""
    dur, miles = F.col("trip_duration_minutes"), F.col("trip_distance")
    failed = [
        F.col("pickup_at") < ntz(start),
        F.col("pickup_at") >= ntz(end),
        miles <= 0,
        miles >= 100,
        F.col("fare_amount") <= 0,
        F.col("total_amount") <= 0,
        F.col("passenger_count") <= 0,
        dur < 0,
        (dur < 2) & (miles > 3),
        (dur >= 2) & (F.try_divide(F.lit(60) * miles, dur) > 80),
    ]
    out = F.lit(False)
    for f in failed:
        out = out | F.coalesce(f, F.lit(False))
    return out


def short_trip_failures() -> Column:
    """Trips under two minutes that are longer than three miles."""
    return (F.col("trip_duration_minutes") < 2) & (F.col("trip_distance") > 3)


def dq_filter_bounds(staged: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Staged rows for which some staging rule is false."""
    return violations(staged, filter_bound_failures(start, end))


def dq_short_trip_cap(staged: DataFrame) -> DataFrame:
    """Staged rows under two minutes and over three miles."""
    return violations(staged, short_trip_failures())


# Row checks on enriched trips -------------------------------------------------


def hour_failures() -> Column:
    """Pickup hour missing or outside 0-23."""
    h = F.col("pickup_hour")
    return h.isNull() | (h < 0) | (h > 23)


def speed_failures() -> Column:
    """Two minutes or more with a speed outside 0-80 mph."""
    s = F.col("avg_speed_mph")
    return (F.col("trip_duration_minutes") >= 2) & s.isNotNull() & ((s < 0) | (s > 80))


def negative_tip_failures() -> Column:
    """A negative tip rate."""
    return F.col("tip_pct") < 0


def zero_duration_speed_failures() -> Column:
    """A zero-minute trip that carries a speed."""
    return (F.col("trip_duration_minutes") == 0) & F.col("avg_speed_mph").isNotNull()


def dq_hour_bounds(enriched: DataFrame) -> DataFrame:
    """Enriched rows with a missing or out-of-range pickup hour."""
    return violations(enriched, hour_failures())


def dq_speed_bounds(enriched: DataFrame) -> DataFrame:
    """Enriched rows of two minutes or more with a speed outside 0-80 mph."""
    return violations(enriched, speed_failures())


def dq_tip_not_negative(enriched: DataFrame) -> DataFrame:
    """Enriched rows with a negative tip rate."""
    return violations(enriched, negative_tip_failures())


def dq_zero_duration_speed(enriched: DataFrame) -> DataFrame:
    """Enriched zero-minute rows that carry a speed."""
    return violations(enriched, zero_duration_speed_failures())


def dq_not_null(enriched: DataFrame, columns: Sequence[str] = ENRICHED_NOT_NULL) -> DataFrame:
    """NULL count of each column that must never be NULL; one row per column."""
    return _fused(enriched, {c: F.col(c).isNull() for c in columns}).select(
        F.col("check").alias("column_name"), "failures", (F.col("failures") == 0).alias("passed")
    )


# Dimension checks -------------------------------------------------------------


def dq_unique(zones: DataFrame) -> DataFrame:
    """Zone ids listed more than once (NULL ids ignored)."""
    return duplicate_keys(zones.where(F.col("location_id").isNotNull()), ["location_id"])


def dq_accepted_values(staged: DataFrame, zones: DataFrame, enriched: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values outside the accepted lists of all coded columns,
    with row counts."""
    parts = [
        _bad_values(staged, "stg_yellow_trips", {"vendor_id": VENDOR_IDS, "payment_type": PAYMENT_TYPES}),
        _bad_values(zones, "stg_taxi_zones", {"borough": BOROUGHS}),
        _bad_values(
            enriched,
            "int_trips_enriched",
            {"payment_type": PAYMENT_TYPES, "payment_method": METHODS, "pickup_day_of_week": WEEKDAYS},
        ),
        _bad_values(marts["mart_payment_mix"], "mart_payment_mix", {"payment_method": METHODS}),
        _bad_values(marts["mart_hourly_patterns"], "mart_hourly_patterns", {"pickup_day_of_week": WEEKDAYS}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bad_values(df: DataFrame, relation: str, accepted: dict[str, Sequence]) -> DataFrame:
    """One pass over ``df``: each row yields its out-of-list (column, value)
    pairs, which are counted with map-side combining."""
    pairs = F.array(
        *[
            F.when(outside(c, vals), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
            for c, vals in accepted.items()
        ]
    )
    exploded = df.select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p"))
    return exploded.groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(relation).alias("relation"), "column_name", "value", "row_count"
    )


def dq_relationships(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Per location column, non-NULL ids without a zone row and their trip counts.

    One pass: each trip yields its (column, id) pairs, which are reduced to
    one row per id (map-side first), so the anti-join sees only ids.
    """
    ids = _known_ids(zones)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("location_id")) for c in LOCATION_COLUMNS]
    )
    per_id = (
        staged.select(F.explode(pairs).alias("p"))
        .where(F.col("p.location_id").isNotNull())
        .groupBy("p.column_name", "p.location_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    missing = per_id.join(ids, per_id["location_id"].cast("long") == ids["_zone_id"], "left_anti")
    return missing.select("column_name", "location_id", "row_count")


# Mart checks ------------------------------------------------------------------


def dq_metrics_positive(summary: DataFrame) -> DataFrame:
    """Summary rows with no trips or non-positive revenue."""
    return violations(summary, (F.col("total_trips") <= 0) | (F.col("total_revenue_usd") <= 0))


def dq_date_range(summary: DataFrame, first: str = DEFAULT_FIRST_DATE, last: str = DEFAULT_LAST_DATE) -> DataFrame:
    """Summary rows dated before ``first`` or after ``last``."""
    d = F.col("trip_date")
    return violations(summary, (d < F.lit(first).cast("date")) | (d > F.lit(last).cast("date")))


def dq_summary_grain(summary: DataFrame) -> DataFrame:
    """Repeated (date, pickup zone) keys."""
    return duplicate_keys(summary, ["trip_date", "pickup_location_id"])


def dq_daily_grain(daily: DataFrame) -> DataFrame:
    """Repeated dates."""
    return duplicate_keys(daily, ["trip_date"])


def dq_hourly_grain(hourly: DataFrame) -> DataFrame:
    """Repeated (month, weekday, hour) keys."""
    return duplicate_keys(hourly, ["pickup_month", "pickup_day_of_week", "pickup_hour"])


def dq_payment_grain(payment_mix: DataFrame) -> DataFrame:
    """Repeated (borough, method, hour) keys."""
    return duplicate_keys(payment_mix, ["pickup_borough", "payment_method", "pickup_hour"])


def dq_shares_sum_to_one(payment_mix: DataFrame) -> DataFrame:
    """(borough, hour) groups whose rounded shares, summed and rounded to 2
    places, are not 1. The sum is exact, so row order cannot change it."""
    sums = payment_mix.groupBy("pickup_borough", "pickup_hour").agg(
        rnd(units_value(F.sum(units(F.col("payment_share")))), 2).alias("share_sum")
    )
    return sums.where(F.col("share_sum") != 1)


# Reconciliations: one-row aggregates compared through scalar subqueries ------


def dq_no_fanout(staged: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row if staged and enriched row counts differ."""
    enriched_rows = enriched.agg(F.count(F.lit(1))).scalar()
    return (
        staged.agg(F.count(F.lit(1)).alias("staged_rows"))
        .select("staged_rows", enriched_rows.alias("enriched_rows"))
        .where(F.col("staged_rows") != F.col("enriched_rows"))
    )


def dq_count_reconciles(summary: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row if the summary mart's trips differ from the enriched count;
    an empty mart sums to NULL and returns nothing."""
    enriched_trips = enriched.agg(F.count(F.lit(1))).scalar()
    return (
        summary.agg(F.sum("total_trips").cast("long").alias("mart_trips"))
        .select("mart_trips", enriched_trips.alias("enriched_trips"))
        .where(F.col("mart_trips") != F.col("enriched_trips"))
    )


def dq_revenue_reconciles(summary: DataFrame, enriched: DataFrame, per_row: float = 0.01) -> DataFrame:
    """One row if summary revenue and trip revenue differ by more than
    ``per_row`` per mart row. Both sums are exact."""
    enriched_revenue = enriched.agg(units_value(F.sum(units(F.col("total_amount"))))).scalar()
    mart = summary.agg(
        units_value(F.sum(units(F.col("total_revenue_usd")))).alias("mart_revenue"),
        (F.count(F.lit(1)) * F.lit(per_row)).cast("double").alias("allowed"),
    )
    return mart.select("mart_revenue", enriched_revenue.alias("enriched_revenue"), "allowed").where(
        F.abs(F.col("mart_revenue") - F.col("enriched_revenue")) > F.col("allowed")
    )


# The whole suite --------------------------------------------------------------


def _fused_row(df: DataFrame, checks: dict[str, Column], extra: Sequence[Column] = ()) -> DataFrame:
    """One aggregate row: ``extra`` columns plus, per check, its failing-row
    count in column ``c<i>``."""
    return df.agg(*extra, *[F.count_if(F.coalesce(p, F.lit(False))).alias(f"c{i}") for i, p in enumerate(checks.values())])


def _unfold(row: DataFrame, relation: str, checks: dict[str, Column]) -> DataFrame:
    """(relation, check, failures) rows from a ``_fused_row`` result."""
    pairs = ", ".join(f"'{name}', CAST(c{i} AS BIGINT)" for i, name in enumerate(checks))
    return row.select(
        F.lit(relation).alias("relation"), F.expr(f"stack({len(checks)}, {pairs})").alias("check", "failures")
    )


def _fused(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """(check, failures) for checks of one relation, from one aggregate."""
    return _unfold(_fused_row(df, checks), "", checks).select("check", "failures")


@dataclass
class _Combined:
    row: DataFrame  # one row: c<i> failing-row counts and the named sums
    checks: list  # (relation, check) of column c<i>


def _combined_row(sources: list) -> _Combined:
    """One aggregate over several relations. ``sources`` holds (relation, df,
    checks, sums): each relation contributes its check flags and the values
    to sum; the other relations' columns are NULL in its rows."""
    checks = [(rel, name, pred) for rel, _, preds, _ in sources for name, pred in preds.items()]
    sum_names = [name for _, _, _, sums in sources for name in sums]
    parts = []
    for rel, df, _, sums in sources:
        cols = [
            (F.coalesce(pred, F.lit(False)) if r == rel else F.lit(None).cast("boolean")).alias(f"c{i}")
            for i, (r, _, pred) in enumerate(checks)
        ]
        cols += [(sums[n] if n in sums else F.lit(None).cast("long")).alias(n) for n in sum_names]
        parts.append(df.select(*cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    row = union.agg(
        *[F.count_if(F.col(f"c{i}")).alias(f"c{i}") for i in range(len(checks))],
        *[F.sum(n).alias(n) for n in sum_names],
    )
    return _Combined(row, [(rel, name) for rel, name, _ in checks])


def _count_of(relation: str, check: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit(check).alias("check"), F.col("failures").cast("long")
    )


def dq_report(
    staged: DataFrame,
    zones: DataFrame,
    enriched: DataFrame,
    marts: dict[str, DataFrame],
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """All 86 checks as (relation, check, failures, passed).

    ``failures`` counts violating rows for row checks, repeated keys for
    grain and uniqueness checks, and is 1 for a failed reconciliation. Marts
    must hold no date outside the pickup period ``start`` to ``end``.
    """
    summary, daily = marts["mart_trip_summary"], marts["mart_daily_kpis"]
    hourly, payment = marts["mart_hourly_patterns"], marts["mart_payment_mix"]
    loc = ["pickup_location_id", "dropoff_location_id"]

    staged_checks = {f"not_null:{c}": F.col(c).isNull() for c in STAGED_NOT_NULL}
    staged_checks["accepted_values:vendor_id"] = outside("vendor_id", VENDOR_IDS)
    staged_checks["accepted_values:payment_type"] = outside("payment_type", PAYMENT_TYPES)
    for c in loc:
        staged_checks[f"relationships:{c}"] = F.col(c).isNotNull() & F.col(f"{c}_known").isNull()
    staged_checks["filter_bounds"] = filter_bound_failures(start, end)
    staged_checks["short_trip_cap"] = short_trip_failures()

    enriched_checks = {f"not_null:{c}": F.col(c).isNull() for c in ENRICHED_NOT_NULL}
    enriched_checks["accepted_values:payment_type"] = outside("payment_type", PAYMENT_TYPES)
    enriched_checks["accepted_values:payment_method"] = outside("payment_method", METHODS)
    enriched_checks["accepted_values:pickup_day_of_week"] = outside("pickup_day_of_week", WEEKDAYS)
    for c in loc:
        enriched_checks[f"relationships:{c}"] = F.col(c).isNotNull() & F.col(f"{c}_known").isNull()
    enriched_checks["hour_bounds"] = hour_failures()
    enriched_checks["speed_bounds"] = speed_failures()
    enriched_checks["tip_not_negative"] = negative_tip_failures()
    enriched_checks["zero_duration_speed"] = zero_duration_speed_failures()

    zone_checks = {f"not_null:{c}": F.col(c).isNull() for c in ZONES_NOT_NULL}
    zone_checks["accepted_values:borough"] = outside("borough", BOROUGHS)

    summary_checks = {f"not_null:{c}": F.col(c).isNull() for c in summary.columns}
    summary_checks["relationships:pickup_location_id"] = F.col("pickup_location_id").isNotNull() & F.col(
        "pickup_location_id_known"
    ).isNull()
    summary_checks["metrics_positive"] = (F.col("total_trips") <= 0) | (F.col("total_revenue_usd") <= 0)
    summary_checks["date_range"] = (F.col("trip_date") < ntz(start).cast("date")) | (
        F.col("trip_date").cast("timestamp_ntz") >= ntz(end)
    )
    hourly_checks = {f"not_null:{c}": F.col(c).isNull() for c in hourly.columns}
    hourly_checks["accepted_values:pickup_day_of_week"] = outside("pickup_day_of_week", WEEKDAYS)
    payment_checks = {f"not_null:{c}": F.col(c).isNull() for c in payment.columns}
    payment_checks["accepted_values:payment_method"] = outside("payment_method", METHODS)
    daily_checks = {f"not_null:{c}": F.col(c).isNull() for c in daily.columns}

    # Staged trips, enriched trips and the summary mart feed one aggregate:
    # a tagged union in which every check is a boolean column, so each
    # source is read once and the reconciliations compare numbers of the
    # same single result row.
    one = F.lit(1).cast("long")
    combined = _combined_row(
        [
            ("stg_yellow_trips", with_known_flags(staged, zones, loc), staged_checks, {"staged_rows": one}),
            (
                "int_trips_enriched",
                with_known_flags(enriched, zones, loc),
                enriched_checks,
                {"enriched_rows": one, "enriched_units": units(F.col("total_amount"))},
            ),
            (
                "mart_trip_summary",
                with_known_flags(summary, zones, ["pickup_location_id"]),
                summary_checks,
                {
                    "mart_rows": one,
                    "mart_trips": F.col("total_trips").cast("long"),
                    "mart_units": units(F.col("total_revenue_usd")),
                },
            ),
        ]
    )
    m = F.col
    revenue_gap = F.abs(units_value(m("mart_units")) - units_value(m("enriched_units")))

    def rows(name: str) -> Column:
        # A relation without rows has no count.
        return F.coalesce(m(name), F.lit(0))

    flags = [
        ("int_trips_enriched", "no_fanout", rows("enriched_rows") != rows("staged_rows")),
        ("mart_trip_summary", "count_reconciles", m("mart_trips") != m("enriched_rows")),
        ("mart_trip_summary", "revenue_reconciles", revenue_gap > m("mart_rows") * F.lit(0.01)),
    ]
    flagged = combined.row.select(
        "*", *[F.coalesce(cond, F.lit(False)).cast("long").alias(f"flag{i}") for i, (_, _, cond) in enumerate(flags)]
    )
    entries = [(rel, name, f"c{i}") for i, (rel, name) in enumerate(combined.checks)]
    entries += [(rel, name, f"flag{i}") for i, (rel, name, _) in enumerate(flags)]
    stacked = ", ".join(f"'{rel}', '{name}', CAST({col} AS BIGINT)" for rel, name, col in entries)
    parts = [
        flagged.select(F.expr(f"stack({len(entries)}, {stacked})").alias("relation", "check", "failures")),
        _unfold(_fused_row(zones, zone_checks), "stg_taxi_zones", zone_checks),
        _count_of("stg_taxi_zones", "unique:location_id", dq_unique(zones)),
        _count_of("mart_trip_summary", "summary_grain", dq_summary_grain(summary)),
        _unfold(_fused_row(daily, daily_checks), "mart_daily_kpis", daily_checks),
        _count_of("mart_daily_kpis", "daily_grain", dq_daily_grain(daily)),
        _unfold(_fused_row(hourly, hourly_checks), "mart_hourly_patterns", hourly_checks),
        _count_of("mart_hourly_patterns", "hourly_grain", dq_hourly_grain(hourly)),
        _unfold(_fused_row(payment, payment_checks), "mart_payment_mix", payment_checks),
        _count_of("mart_payment_mix", "payment_grain", dq_payment_grain(payment)),
        _count_of("mart_payment_mix", "shares_sum_to_one", dq_shares_sum_to_one(payment)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("relation", "check", "failures", (F.col("failures") == 0).alias("passed"))
