"""Per-trip derived measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.numeric import rnd

# Payment type codes of the meter feed and their names; any other code,
# 0 and NULL included, is 'Unknown'.
PAYMENT_METHODS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute"}
UNKNOWN_METHOD = "Unknown"


def payment_method(code: Column) -> Column:
    """Payment type code as a method name; unknown codes and NULL give 'Unknown'."""
    expr = None
    for value, name in PAYMENT_METHODS.items():
        expr = F.when(code == value, name) if expr is None else expr.when(code == value, name)
    return expr.otherwise(UNKNOWN_METHOD)


def tip_pct(tip: Column, fare: Column) -> Column:
    """Tip over fare as a fraction, 4 places, uncapped; NULL for a NULL tip or zero fare."""
    return rnd(F.try_divide(tip, fare), 4)


def avg_speed_mph(miles: Column, minutes: Column) -> Column:
    """60 * miles / minutes, 2 places; NULL for zero minutes."""
    return rnd(F.try_divide(F.lit(60) * miles, minutes), 2)


def is_airport(zone: Column) -> Column:
    """The zone name contains 'airport' in any case."""
    return zone.ilike("%airport%")


def is_airport_trip(pickup_zone: Column, dropoff_zone: Column) -> Column:
    """Either zone name contains 'airport' in any case; SQL three-valued OR, so
    an unknown zone gives NULL unless the other end is an airport."""
    return is_airport(pickup_zone) | is_airport(dropoff_zone)
