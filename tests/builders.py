"""Small hand-built trip and zone tables for unit tests. All values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

TRIPS = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

BASE_PICKUP = dt.datetime(2024, 1, 15, 10, 0, 0)
BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": BASE_PICKUP,
    "tpep_dropoff_datetime": BASE_PICKUP + dt.timedelta(minutes=10),
    "passenger_count": 1,
    "trip_distance": 2.0,
    "PULocationID": 10,
    "DOLocationID": 11,
    "payment_type": 1,
    "fare_amount": 10.0,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "total_amount": 12.0,
}


def trip(**changes):
    row = dict(BASE)
    row.update(changes)
    return tuple(row[f.name] for f in TRIPS.fields)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIPS)


def zones_df(spark, extra=()):
    # Zones 10 and 11 are ordinary; 20 is an airport by name; 30 shares a name with 31.
    rows = [
        (10, "Manhattan", "Alpha Park", "Yellow Zone"),
        (11, "Queens", "Beta Heights", "Boro Zone"),
        (20, "Queens", "Gamma AirPort", "Airports"),
        (30, "Bronx", "Twin Name", "Boro Zone"),
        (31, "Bronx", "Twin Name", "Boro Zone"),
        *extra,
    ]
    return spark.createDataFrame(rows, "LocationID bigint, Borough string, Zone string, service_zone string")
