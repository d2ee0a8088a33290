"""Reference SQL (DuckDB dialect) for trips recorded twice, over ``trip_records``."""

from farebox.operators.staging_sql import STAGE_TRIPS_SQL

NEAR_REPEAT_TRIPS_SQL = f"""
WITH records AS (
  SELECT vendor_id, pickup_location_id, dropoff_location_id, pickup_at, dropoff_at, fare_amount, count(*) AS trips
  FROM ({STAGE_TRIPS_SQL}) GROUP BY ALL),
pairs AS (
  SELECT b.*, a.pickup_at AS first_pickup_at, a.dropoff_at AS first_dropoff_at, a.fare_amount AS first_fare_amount
  FROM records a JOIN records b USING (vendor_id, pickup_location_id, dropoff_location_id)
  WHERE (a.pickup_at, a.dropoff_at, a.fare_amount) < (b.pickup_at, b.dropoff_at, b.fare_amount)
    AND b.pickup_at - a.pickup_at <= INTERVAL 1 MINUTE
    AND b.dropoff_at BETWEEN a.dropoff_at - INTERVAL 1 MINUTE AND a.dropoff_at + INTERVAL 1 MINUTE
    AND abs(a.fare_amount::DECIMAL(18,4) - b.fare_amount::DECIMAL(18,4)) <= 1)
SELECT vendor_id, pickup_location_id, dropoff_location_id, pickup_at, dropoff_at, fare_amount, trips,
       count(*) OVER record AS earlier_records, first_pickup_at, first_dropoff_at, first_fare_amount
FROM pairs
WINDOW record AS (PARTITION BY vendor_id, pickup_location_id, dropoff_location_id, pickup_at, dropoff_at, fare_amount)
QUALIFY row_number() OVER (
  PARTITION BY vendor_id, pickup_location_id, dropoff_location_id, pickup_at, dropoff_at, fare_amount
  ORDER BY first_pickup_at, first_dropoff_at, first_fare_amount) = 1
"""
