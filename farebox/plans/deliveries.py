"""Marts kept up to date delivery by delivery.

Trips arrive on the date of their dropoff, so a delivery mostly holds trips of
that date and some that began the day before. Each delivery is stored as additive
partials, in a folder of its own: adding it again replaces the same folder and
changes nothing. The two dated marts have a folder for each trip date, and only the
dates that a delivery touches are written anew. The two marts without dates are
small and are rebuilt from the partials, never from the trips.

A job that stops part-way is repeated as a whole; it then ends in the same marts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import marts as M
from farebox.operators.staging import DEFAULT_END, DEFAULT_START, stage_trips, stage_zones
from farebox.sources import store

DATED = ("mart_trip_summary", "mart_daily_kpis")
UNDATED = ("mart_hourly_patterns", "mart_payment_mix")
_PARTIALS = (
    "delivery_date date, trip_date date, pickup_hour long, pickup_location_id int, pickup_zone string, pickup_borough string, "
    "payment_method string, " + ", ".join(f"{name} long" for name in M.partial_names())
)


def _partials(raw_trips: DataFrame, raw_zones: DataFrame, start: str, end: str) -> DataFrame:
    """The partials that all marts share, for each delivery on its own."""
    trips = stage_trips(raw_trips, start, end).withColumn("delivery_date", F.col("dropoff_at").cast("date"))
    return M.trip_rollup(trips, stage_zones(raw_zones), ["delivery_date"])


def _stored_partials(spark: SparkSession, target: str) -> DataFrame:
    """The partials of all deliveries. Without any there is no store to read."""
    try:
        return spark.read.schema(_PARTIALS).parquet(store.table_path(target, "deliveries", "partials"))
    except AnalysisException as missing:
        raise store.StoreNotFoundError(f"no deliveries are stored under {target}") from missing


def _write_marts(spark: SparkSession, target: str, dates: list[dt.date] | None) -> None:
    """Bring the stored marts up to date with the stored partials. Of the dated marts
    only ``dates`` are written, or all."""
    partials = _stored_partials(spark, target)
    touched = partials
    if dates is not None:
        # A trip ends on the date it began or later.
        touched = partials.where(F.col("trip_date").isin(dates) & (F.col("delivery_date") >= F.lit(min(dates))))
    for name in DATED:
        path = store.table_path(target, "deliveries", name)
        store.write_partitions(M.MART_BUILDERS[name](touched), path, "trip_date", M.mart_order(name)[1:], keep_others=dates is not None)
    undated = {name: M.MART_BUILDERS[name](partials).orderBy(*M.mart_order(name)) for name in UNDATED}
    store.replace_tables(spark, store.table_path(target, "deliveries", "undated"), undated)


def start_marts(
    spark: SparkSession, raw_trips: DataFrame, raw_zones: DataFrame, target: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> None:
    """Build all marts under ``target`` from the deliveries so far, replacing what is there."""
    path = store.table_path(target, "deliveries", "partials")
    store.write_partitions(_partials(raw_trips, raw_zones, start, end), path, "delivery_date", keep_others=False)
    _write_marts(spark, target, None)


def add_delivery(
    spark: SparkSession,
    raw_trips: DataFrame,
    raw_zones: DataFrame,
    target: str,
    delivery_date: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Add the trips of ``raw_trips`` that ended on ``delivery_date`` to the marts under
    ``target``.

    Returns (trip_date, added_trips, total_trips, total_revenue_usd) for each date that
    the delivery has trips of, the totals being those of the updated daily mart. The
    marts then equal a rebuild from all deliveries. A delivery without valid trips
    changes nothing.
    """
    day = dt.date.fromisoformat(delivery_date)
    ended = F.col("tpep_dropoff_datetime")
    arrived = raw_trips.where((ended >= F.lit(day).cast("timestamp_ntz")) & (ended < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")))
    store.write_partitions(_partials(arrived, raw_zones, start, end), store.table_path(target, "deliveries", "partials"), "delivery_date")
    own = _stored_partials(spark, target).where(F.col("delivery_date") == F.lit(day))
    added = own.groupBy("trip_date").agg(F.sum("n_trips").alias("added_trips"))
    dates = [r.trip_date for r in added.select("trip_date").collect()]
    if dates:
        _write_marts(spark, target, dates)
    daily = read_marts(spark, target)["mart_daily_kpis"].where(F.col("trip_date").isin(dates))
    return added.join(daily, "trip_date").select("trip_date", "added_trips", "total_trips", "total_revenue_usd")


def read_marts(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The four marts under ``target``, in the columns of a full build."""
    marts = {name: build(_stored_partials(spark, target)) for name, build in M.MART_BUILDERS.items()}
    for name in DATED:
        table = spark.read.schema(marts[name].schema).parquet(store.table_path(target, "deliveries", name))
        marts[name] = table.select(*marts[name].columns)
    return marts | {name: store.read_table(spark, store.table_path(target, "deliveries", "undated"), name) for name in UNDATED}
