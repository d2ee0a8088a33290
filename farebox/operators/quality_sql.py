"""Reference SQL (DuckDB dialect) for the data-quality checks of the
default period, over ``trip_records`` and ``zone_lookup``."""

from farebox.operators.marts_sql import ENRICHED_CTE, MART_CTES, over_marts
from farebox.operators.staging_sql import ENRICH_TRIPS_SQL, STAGE_TRIPS_SQL, STAGE_ZONES_SQL

_STAGED = f"WITH staged AS ({STAGE_TRIPS_SQL}), zones AS ({STAGE_ZONES_SQL}), {ENRICHED_CTE}\n"

_NOT_NULL = [
    "pickup_location_id", "dropoff_location_id", "trip_date", "pickup_day_of_week",
    "payment_method", "fare_amount", "total_amount", "tip_pct", "is_airport_trip",
]

DQ_NOT_NULL_SQL = f"WITH {ENRICHED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM enriched"
    for c in _NOT_NULL
)

DQ_UNIQUE_SQL = f"""
SELECT location_id, CAST(count(*) AS BIGINT) AS row_count FROM ({STAGE_ZONES_SQL}) z
WHERE location_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

_METHODS = "'Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown'"
_WEEKDAYS = "'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'"
_BOROUGHS = "'Bronx', 'Brooklyn', 'EWR', 'Manhattan', 'N/A', 'Queens', 'Staten Island', 'Unknown'"
# (relation, its table here, column, accepted values)
_ACCEPTED = [
    ("stg_yellow_trips", "staged", "vendor_id", "1, 2, 6"),
    ("stg_yellow_trips", "staged", "payment_type", "0, 1, 2, 3, 4"),
    ("stg_taxi_zones", "zones", "borough", _BOROUGHS),
    ("int_trips_enriched", "enriched", "payment_type", "0, 1, 2, 3, 4"),
    ("int_trips_enriched", "enriched", "payment_method", _METHODS),
    ("int_trips_enriched", "enriched", "pickup_day_of_week", _WEEKDAYS),
    ("mart_payment_mix", "mart_payment_mix", "payment_method", _METHODS),
    ("mart_hourly_patterns", "mart_hourly_patterns", "pickup_day_of_week", _WEEKDAYS),
]

DQ_ACCEPTED_VALUES_SQL = (
    f"WITH staged AS ({STAGE_TRIPS_SQL}), zones AS ({STAGE_ZONES_SQL}), {MART_CTES}\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{relation}' AS relation, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, count(*) AS row_count "
        f"FROM {table} WHERE {column} NOT IN ({values}) GROUP BY {column}"
        for relation, table, column, values in _ACCEPTED
    )
)

DQ_RELATIONSHIPS_SQL = _STAGED + """
SELECT 'pickup_location_id' AS column_name, pickup_location_id AS location_id, CAST(count(*) AS BIGINT) AS row_count
FROM staged WHERE pickup_location_id IS NOT NULL
  AND pickup_location_id NOT IN (SELECT location_id FROM zones WHERE location_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'dropoff_location_id', dropoff_location_id, CAST(count(*) AS BIGINT)
FROM staged WHERE dropoff_location_id IS NOT NULL
  AND dropoff_location_id NOT IN (SELECT location_id FROM zones WHERE location_id IS NOT NULL)
GROUP BY 2
"""

DQ_FILTER_BOUNDS_SQL = f"""
SELECT * FROM ({STAGE_TRIPS_SQL}) s
WHERE coalesce(pickup_at < TIMESTAMP '2024-01-01', false) OR coalesce(pickup_at >= TIMESTAMP '2024-02-01', false)
   OR coalesce(trip_distance <= 0 OR trip_distance >= 100, false)
   OR coalesce(fare_amount <= 0, false) OR coalesce(total_amount <= 0, false)
   OR coalesce(passenger_count <= 0, false) OR coalesce(trip_duration_minutes < 0, false)
   OR coalesce(trip_duration_minutes < 2 AND trip_distance > 3, false)
   OR coalesce(trip_duration_minutes >= 2 AND 60 * trip_distance / trip_duration_minutes > 80, false)
"""

DQ_SHORT_TRIP_CAP_SQL = f"""
SELECT * FROM ({STAGE_TRIPS_SQL}) s WHERE trip_duration_minutes < 2 AND trip_distance > 3
"""

DQ_HOUR_BOUNDS_SQL = f"WITH {ENRICHED_CTE}\nSELECT * FROM enriched WHERE pickup_hour IS NULL OR pickup_hour NOT BETWEEN 0 AND 23"

DQ_SPEED_BOUNDS_SQL = f"""WITH {ENRICHED_CTE}
SELECT * FROM enriched WHERE trip_duration_minutes >= 2 AND avg_speed_mph IS NOT NULL
  AND (avg_speed_mph < 0 OR avg_speed_mph > 80)"""

DQ_TIP_NOT_NEGATIVE_SQL = f"WITH {ENRICHED_CTE}\nSELECT * FROM enriched WHERE tip_pct < 0"

DQ_ZERO_DURATION_SPEED_SQL = (
    f"WITH {ENRICHED_CTE}\nSELECT * FROM enriched WHERE trip_duration_minutes = 0 AND avg_speed_mph IS NOT NULL"
)

DQ_METRICS_POSITIVE_SQL = over_marts(
    "SELECT * FROM mart_trip_summary WHERE total_trips <= 0 OR total_revenue_usd <= 0"
)

DQ_DATE_RANGE_SQL = over_marts(
    "SELECT * FROM mart_trip_summary WHERE trip_date < DATE '2024-01-01' OR trip_date > DATE '2024-01-31'"
)

DQ_SUMMARY_GRAIN_SQL = over_marts("""
SELECT trip_date, pickup_location_id, CAST(count(*) AS BIGINT) AS row_count
FROM mart_trip_summary GROUP BY 1, 2 HAVING count(*) > 1""")

DQ_DAILY_GRAIN_SQL = over_marts(
    "SELECT trip_date, CAST(count(*) AS BIGINT) AS row_count FROM mart_daily_kpis GROUP BY 1 HAVING count(*) > 1"
)

DQ_HOURLY_GRAIN_SQL = over_marts("""
SELECT pickup_month, pickup_day_of_week, pickup_hour, CAST(count(*) AS BIGINT) AS row_count
FROM mart_hourly_patterns GROUP BY 1, 2, 3 HAVING count(*) > 1""")

DQ_PAYMENT_GRAIN_SQL = over_marts("""
SELECT pickup_borough, payment_method, pickup_hour, CAST(count(*) AS BIGINT) AS row_count
FROM mart_payment_mix GROUP BY 1, 2, 3 HAVING count(*) > 1""")

DQ_SHARES_SUM_TO_ONE_SQL = over_marts("""
SELECT pickup_borough, pickup_hour,
       round(CAST(sum(CAST(payment_share AS DECIMAL(18,4))) AS DOUBLE) * 100) / 100 AS share_sum
FROM mart_payment_mix GROUP BY 1, 2
HAVING round(CAST(sum(CAST(payment_share AS DECIMAL(18,4))) AS DOUBLE) * 100) / 100 <> 1""")

DQ_NO_FANOUT_SQL = f"""
SELECT staged_rows, enriched_rows
FROM (SELECT CAST(count(*) AS BIGINT) AS staged_rows,
             (SELECT CAST(count(*) AS BIGINT) FROM ({ENRICH_TRIPS_SQL}) y) AS enriched_rows
      FROM ({STAGE_TRIPS_SQL}) x) c
WHERE staged_rows <> enriched_rows
"""

DQ_COUNT_RECONCILES_SQL = over_marts("""
SELECT mart_trips, enriched_trips
FROM (SELECT CAST(sum(total_trips) AS BIGINT) AS mart_trips,
             (SELECT CAST(count(*) AS BIGINT) FROM enriched) AS enriched_trips
      FROM mart_trip_summary) c
WHERE mart_trips <> enriched_trips""")

DQ_REVENUE_RECONCILES_SQL = over_marts("""
SELECT mart_revenue, enriched_revenue, allowed
FROM (SELECT CAST(sum(CAST(total_revenue_usd AS DECIMAL(18,2))) AS DOUBLE) AS mart_revenue,
             (SELECT CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) FROM enriched) AS enriched_revenue,
             CAST(0.01 * count(*) AS DOUBLE) AS allowed
      FROM mart_trip_summary) c
WHERE abs(mart_revenue - enriched_revenue) > allowed""")
