"""Reference SQL (DuckDB dialect) for the marts, over ``trip_records`` and
``zone_lookup``. Means and sums are taken exactly with DECIMAL arithmetic,
then rounded by scaling, rounding half away from zero and scaling back."""

from farebox.operators.staging_sql import ENRICH_TRIPS_SQL, STAGE_TRIPS_SQL


def _mean(col: str, places: int) -> str:
    # The exact mean as the nearest double: the DECIMAL sum scaled to a whole
    # number and the count scaled alike are both exact doubles, and IEEE
    # division rounds their quotient correctly.
    scale = 10**places
    exact = (
        f"CAST(CAST(sum(CAST({col} AS DECIMAL(18,4))) * 10000 AS HUGEINT) AS DOUBLE)"
        f" / CAST(count({col}) * 10000 AS DOUBLE)"
    )
    return f"round({exact} * {scale}) / {scale}"


def _sum(col: str, places: int) -> str:
    scale = 10**places
    return f"round(CAST(sum(CAST({col} AS DECIMAL(18,4))) AS DOUBLE) * {scale}) / {scale}"


ENRICHED_CTE = f"enriched AS ({ENRICH_TRIPS_SQL})"

MART_TRIP_SUMMARY_BODY = f"""
SELECT trip_date, pickup_location_id, pickup_zone, pickup_borough,
       CAST(count(*) AS BIGINT) AS total_trips,
       {_mean('trip_distance', 2)} AS avg_distance_miles,
       {_mean('trip_duration_minutes', 1)} AS avg_duration_minutes,
       {_mean('fare_amount', 2)} AS avg_fare_usd,
       {_mean('tip_amount', 2)} AS avg_tip_usd,
       {_sum('total_amount', 2)} AS total_revenue_usd,
       {_mean('passenger_count', 1)} AS avg_passengers
FROM enriched
GROUP BY 1, 2, 3, 4
"""

MART_DAILY_KPIS_BODY = f"""
SELECT trip_date,
       CAST(count(*) AS BIGINT) AS total_trips,
       {_sum('total_amount', 2)} AS total_revenue_usd,
       {_sum('tip_amount', 2)} AS total_tip_usd,
       {_mean('fare_amount', 2)} AS avg_fare_usd,
       {_mean('trip_duration_minutes', 1)} AS avg_duration_minutes,
       {_mean('tip_pct', 4)} AS avg_tip_pct,
       round(CAST(count(*) FILTER (WHERE is_airport_trip) AS DOUBLE) / count(*) * 10000) / 10000
           AS airport_trip_share
FROM enriched
GROUP BY 1
"""

WEEKDAY_OCCURRENCES_BODY = """
SELECT strftime(trip_date, '%Y-%m') AS pickup_month, pickup_day_of_week,
       CAST(count(DISTINCT trip_date) AS BIGINT) AS n_dates
FROM enriched
GROUP BY 1, 2
"""

MART_HOURLY_PATTERNS_BODY = f"""
SELECT pickup_month, pickup_day_of_week, pickup_hour, count(*) AS total_trips,
       round(count(*)::DOUBLE / any_value(observed_days) * 10) / 10 AS avg_trips_per_day,
       {_mean('fare_amount', 2)} AS avg_fare_usd, {_mean('tip_pct', 4)} AS avg_tip_pct
FROM (
  SELECT *, strftime(trip_date, '%Y-%m') AS pickup_month,
         count(DISTINCT trip_date) OVER (PARTITION BY strftime(trip_date, '%Y-%m'), pickup_day_of_week) AS observed_days
  FROM enriched)
GROUP BY pickup_month, pickup_day_of_week, pickup_hour
"""

MART_PAYMENT_MIX_BODY = f"""
SELECT pickup_borough, payment_method, pickup_hour, total_trips, avg_tip_usd, avg_tip_pct,
       round(CAST(total_trips AS DOUBLE)
             / sum(total_trips) OVER (PARTITION BY pickup_borough, pickup_hour) * 10000) / 10000
           AS payment_share
FROM (
  SELECT pickup_borough, payment_method, pickup_hour,
         CAST(count(*) AS BIGINT) AS total_trips,
         {_mean('tip_amount', 2)} AS avg_tip_usd,
         {_mean('tip_pct', 4)} AS avg_tip_pct
  FROM enriched GROUP BY 1, 2, 3) g
"""

MART_CTES = (
    f"{ENRICHED_CTE},\n"
    f"mart_trip_summary AS ({MART_TRIP_SUMMARY_BODY}),\n"
    f"mart_daily_kpis AS ({MART_DAILY_KPIS_BODY}),\n"
    f"mart_hourly_patterns AS ({MART_HOURLY_PATTERNS_BODY}),\n"
    f"mart_payment_mix AS ({MART_PAYMENT_MIX_BODY})"
)


def over_marts(body: str) -> str:
    """A statement with the enriched trips and the four marts as CTEs."""
    return f"WITH {MART_CTES}\n{body}"


MART_TRIP_SUMMARY_SQL = over_marts("SELECT * FROM mart_trip_summary")
MART_DAILY_KPIS_SQL = over_marts("SELECT * FROM mart_daily_kpis")
WEEKDAY_OCCURRENCES_SQL = f"WITH {ENRICHED_CTE}\n{WEEKDAY_OCCURRENCES_BODY}"
MART_HOURLY_PATTERNS_SQL = over_marts("SELECT * FROM mart_hourly_patterns")
MART_PAYMENT_MIX_SQL = over_marts("SELECT * FROM mart_payment_mix")

MART_ROW_COUNTS_SQL = over_marts("""
SELECT 'mart_trip_summary' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM mart_trip_summary
UNION ALL SELECT 'mart_daily_kpis', CAST(count(*) AS BIGINT) FROM mart_daily_kpis
UNION ALL SELECT 'mart_hourly_patterns', CAST(count(*) AS BIGINT) FROM mart_hourly_patterns
UNION ALL SELECT 'mart_payment_mix', CAST(count(*) AS BIGINT) FROM mart_payment_mix
""")

# The trips that had ended by 2024-01-15, on the dates that this day's delivery touches.
MART_INCREMENTAL_REFRESH_SQL = f"""
SELECT pickup_at::DATE AS trip_date, count(*) FILTER (dropoff_at >= '2024-01-15') AS added_trips, count(*) AS total_trips,
       {_sum('total_amount', 2)} AS total_revenue_usd
FROM ({STAGE_TRIPS_SQL}) WHERE dropoff_at < '2024-01-16'
GROUP BY 1 HAVING added_trips > 0
"""
