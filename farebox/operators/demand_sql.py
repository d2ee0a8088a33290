"""Reference SQL (DuckDB dialect) for unusual zone hours, over ``trip_records``."""

from farebox.operators.staging_sql import STAGE_TRIPS_SQL

DEMAND_ANOMALIES_SQL = f"""
WITH trips AS ({STAGE_TRIPS_SQL.replace("2024-02-01", "2024-04-01")}),
hours AS (
  SELECT pickup_location_id, day::DATE AS trip_date, pickup_hour
  FROM (SELECT DISTINCT pickup_location_id FROM trips), generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) days (day),
       range(24) clock (pickup_hour)),
counts AS (
  SELECT pickup_location_id, pickup_at::DATE AS trip_date, hour(pickup_at) AS pickup_hour, count(*) AS n FROM trips GROUP BY ALL),
totals AS (
  SELECT *, coalesce(n, 0) AS total_trips,
         median(coalesce(n, 0)) OVER (PARTITION BY pickup_location_id, pickup_hour, dayofweek(trip_date)) AS usual_trips
  FROM hours LEFT JOIN counts USING (pickup_location_id, trip_date, pickup_hour)),
spreads AS (
  SELECT *, median(abs(total_trips - usual_trips)) OVER (PARTITION BY pickup_location_id, pickup_hour, dayofweek(trip_date)) AS distance
  FROM totals)
SELECT pickup_location_id, trip_date, pickup_hour, total_trips, usual_trips
FROM spreads WHERE abs(total_trips - usual_trips) > 3 * greatest(distance, sqrt(usual_trips), 1)
"""
