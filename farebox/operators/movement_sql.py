"""Reference SQL (DuckDB dialect) for zone flows, trips in
progress and the fleet plan."""

from farebox.operators.staging_sql import ENRICH_TRIPS_SQL, STAGE_TRIPS_SQL

ZONE_FLOWS_SQL = f"""
SELECT pickup_location_id, dropoff_location_id, pickup_zone, pickup_borough, dropoff_zone, dropoff_borough,
       count(*) AS total_trips,
       quantile_disc(trip_duration_minutes, 0.5) AS median_duration_minutes,
       quantile_disc(trip_duration_minutes, 0.9) AS p90_duration_minutes,
       round(sum(fare_amount::DECIMAL(18,4))::DOUBLE / count(*) * 100) / 100 AS avg_fare_usd,
       round(sum(total_amount::DECIMAL(18,4))::DOUBLE * 100) / 100 AS total_revenue_usd
FROM ({ENRICH_TRIPS_SQL})
GROUP BY ALL
"""

# The number under way can only rise at a pickup, so its peak is at one of them
# or at the start of the hour.
TRIPS_IN_PROGRESS_SQL = f"""
WITH trips AS (SELECT pickup_at, dropoff_at FROM ({STAGE_TRIPS_SQL}) WHERE dropoff_at > pickup_at),
hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
instants AS (SELECT hour_start AS moment FROM hours UNION SELECT pickup_at FROM trips),
levels AS (
  SELECT moment, count(pickup_at) AS level FROM instants LEFT JOIN trips ON pickup_at <= moment AND moment < dropoff_at GROUP BY moment),
peaks AS (SELECT date_trunc('hour', moment) AS hour_start, max(level) AS peak_trips FROM levels GROUP BY 1),
busy AS (
  SELECT hour_start, sum(epoch_us(least(dropoff_at, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(pickup_at, hour_start))) AS micros
  FROM hours JOIN trips ON pickup_at < hour_start + INTERVAL 1 HOUR AND dropoff_at > hour_start GROUP BY 1)
SELECT hour_start, peak_trips, coalesce(micros, 0)::DOUBLE / 3600000000 AS avg_trips
FROM peaks LEFT JOIN busy USING (hour_start)
"""

# A zone needs as many cabs from the start as pickups have ever run ahead of dropoffs.
FLEET_CHAINING_SQL = f"""
WITH trips AS (SELECT *, pickup_at::DATE AS trip_date FROM ({STAGE_TRIPS_SQL}) WHERE dropoff_at > pickup_at),
events AS (
  SELECT trip_date, pickup_location_id AS location_id, pickup_at AS moment, 1 AS ahead FROM trips
  UNION ALL SELECT trip_date, dropoff_location_id, dropoff_at, -1 FROM trips),
levels AS (
  SELECT *, sum(ahead) OVER (PARTITION BY trip_date, location_id ORDER BY moment RANGE UNBOUNDED PRECEDING) AS level FROM events)
SELECT trip_date, location_id, greatest(max(level), 0)::BIGINT AS start_cabs, (greatest(max(level), 0) - sum(ahead))::BIGINT AS end_cabs
FROM levels GROUP BY trip_date, location_id
"""
