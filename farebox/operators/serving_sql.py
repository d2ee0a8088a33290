"""Reference SQL (DuckDB dialect) for the serving queries, over the marts of
the default period (see ``marts_sql.over_marts``). Default parameters:
date 2024-01-01, month 2024-01, top 10."""

from farebox.operators.marts_sql import over_marts

_ZONE_COLS = "pickup_zone, pickup_borough, total_trips, avg_fare_usd, avg_duration_minutes, total_revenue_usd"

ZONE_SUMMARY_SQL = over_marts(f"""
SELECT trip_date, {_ZONE_COLS} FROM mart_trip_summary
WHERE trip_date = DATE '2024-01-01'
ORDER BY total_trips DESC, pickup_location_id LIMIT 10
""")

BUSIEST_ZONES_SQL = over_marts(f"""
SELECT {_ZONE_COLS} FROM mart_trip_summary
WHERE trip_date = DATE '2024-01-01'
ORDER BY total_trips DESC, pickup_location_id LIMIT 10
""")

DAILY_TOP_ZONES_SQL = over_marts(f"""
SELECT * FROM (
  SELECT trip_date,
         CAST(row_number() OVER (PARTITION BY trip_date
                                 ORDER BY total_trips DESC, pickup_location_id) AS INTEGER) AS rank,
         pickup_location_id, {_ZONE_COLS}
  FROM mart_trip_summary) r
WHERE rank <= 10
""")

EXPLORE_ZONES_SQL = over_marts("""
SELECT pickup_zone, pickup_borough, total_trips, avg_distance_miles, avg_duration_minutes,
       avg_fare_usd, avg_tip_usd, total_revenue_usd, avg_passengers
FROM mart_trip_summary
WHERE trip_date = (SELECT CASE WHEN DATE '2024-01-15' BETWEEN min(trip_date) AND max(trip_date)
                               THEN DATE '2024-01-15' ELSE min(trip_date) END
                   FROM mart_trip_summary)
  AND pickup_borough IN (SELECT DISTINCT pickup_borough FROM mart_trip_summary
                         WHERE pickup_borough IS NOT NULL)
ORDER BY total_trips DESC, pickup_location_id LIMIT 10
""")

_BY_NAME = """
SELECT pickup_zone, pickup_borough,
       CAST(sum(CAST(total_revenue_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue_usd,
       CAST(sum(total_trips) AS BIGINT) AS total_trips
FROM mart_trip_summary {where}
GROUP BY 1, 2
ORDER BY total_revenue_usd DESC, pickup_zone NULLS LAST, pickup_borough NULLS LAST
LIMIT {limit}
"""

TOP_ZONES_BY_REVENUE_SQL = over_marts(_BY_NAME.format(where="", limit=10))

MONTH_TOP_ZONES_SQL = over_marts(
    _BY_NAME.format(where="WHERE strftime(trip_date, '%Y-%m') = '2024-01'", limit=10)
)

MONTHLY_TOP_ZONES_SQL = over_marts("""
SELECT * FROM (
  SELECT month,
         CAST(row_number() OVER (PARTITION BY month ORDER BY total_revenue_usd DESC,
                                 pickup_zone NULLS LAST, pickup_borough NULLS LAST) AS INTEGER) AS rank,
         pickup_zone, pickup_borough, total_revenue_usd, total_trips
  FROM (SELECT strftime(trip_date, '%Y-%m') AS month, pickup_zone, pickup_borough,
               CAST(sum(CAST(total_revenue_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue_usd,
               CAST(sum(total_trips) AS BIGINT) AS total_trips
        FROM mart_trip_summary GROUP BY 1, 2, 3) g) r
WHERE rank <= 10
""")

DATE_BOUNDS_SQL = over_marts(
    "SELECT min(trip_date) AS min_date, max(trip_date) AS max_date FROM mart_daily_kpis"
)

DISTINCT_BOROUGHS_SQL = over_marts(
    "SELECT DISTINCT pickup_borough FROM mart_trip_summary ORDER BY 1 NULLS LAST"
)

DISTINCT_MONTHS_SQL = over_marts("SELECT DISTINCT pickup_month FROM mart_hourly_patterns ORDER BY 1")

_WEIGHTED = "CAST(sum(CAST({v} AS DECIMAL(18,4)) * total_trips) AS DOUBLE) / sum(total_trips)"

OVERALL_KPIS_SQL = over_marts(f"""
SELECT CAST(sum(total_trips) AS BIGINT) AS total_trips,
       CAST(sum(CAST(total_revenue_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue_usd,
       CAST(sum(CAST(total_tip_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_tip_usd,
       {_WEIGHTED.format(v='avg_fare_usd')} AS avg_fare_usd,
       {_WEIGHTED.format(v='avg_duration_minutes')} AS avg_duration_minutes
FROM mart_daily_kpis
""")

_MONTH_FIGURES = f"""
       CAST(sum(total_trips) AS BIGINT) AS total_trips,
       CAST(sum(CAST(total_revenue_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue_usd,
       {_WEIGHTED.format(v='avg_fare_usd')} AS avg_fare_usd,
       {_WEIGHTED.format(v='avg_duration_minutes')} AS avg_duration_minutes,
       {_WEIGHTED.format(v='airport_trip_share')} AS airport_trip_share
"""

MONTH_KPIS_SQL = over_marts(f"""
SELECT {_MONTH_FIGURES} FROM mart_daily_kpis WHERE strftime(trip_date, '%Y-%m') = '2024-01'
""")

MONTHLY_KPIS_ALL_SQL = over_marts(f"""
SELECT strftime(trip_date, '%Y-%m') AS month, {_MONTH_FIGURES} FROM mart_daily_kpis GROUP BY 1
""")

BOROUGH_REVENUE_SQL = over_marts("""
SELECT pickup_borough, CAST(r AS DOUBLE) AS total_revenue_usd,
       CAST(r AS DOUBLE) / CAST(sum(r) OVER () AS DOUBLE) AS revenue_share
FROM (SELECT pickup_borough, sum(CAST(total_revenue_usd AS DECIMAL(18,2))) AS r
      FROM mart_trip_summary GROUP BY 1) g
ORDER BY total_revenue_usd DESC, pickup_borough NULLS LAST
""")

AIRPORT_SPLIT_SQL = over_marts("""
SELECT CAST(a AS DOUBLE) AS airport_trips, CAST(b AS DOUBLE) AS non_airport_trips,
       CAST(a AS DOUBLE) / nullif(CAST(a + b AS DOUBLE), 0) AS airport_share
FROM (SELECT sum(total_trips * CAST(airport_trip_share AS DECIMAL(18,4))) AS a,
             sum(total_trips * (1 - CAST(airport_trip_share AS DECIMAL(18,4)))) AS b
      FROM mart_daily_kpis) s
""")

_HOURS = ",\n".join(
    f"       CAST(max(total_trips) FILTER (WHERE pickup_hour = {h}) AS BIGINT) AS h{h:02d}" for h in range(24)
)

DEMAND_MATRIX_SQL = over_marts(f"""
SELECT d.pickup_day_of_week,
{_HOURS}
FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5),
             ('Saturday', 6), ('Sunday', 7)) d(pickup_day_of_week, pos)
LEFT JOIN (SELECT * FROM mart_hourly_patterns WHERE pickup_month = '2024-01') h
  ON h.pickup_day_of_week = d.pickup_day_of_week
GROUP BY d.pickup_day_of_week, d.pos
ORDER BY d.pos
""")

TIP_CURVE_SQL = over_marts("""
SELECT pickup_day_of_week, pickup_hour, avg_tip_pct FROM mart_hourly_patterns
WHERE pickup_month = '2024-01'
ORDER BY CASE pickup_day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2
         WHEN 'Wednesday' THEN 3 WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5
         WHEN 'Saturday' THEN 6 ELSE 7 END, pickup_hour
""")

HOURLY_FOR_MONTH_SQL = over_marts("SELECT * FROM mart_hourly_patterns WHERE pickup_month = '2024-01'")

DAILY_SERIES_SQL = over_marts("SELECT * FROM mart_daily_kpis ORDER BY trip_date")

MONTH_TREND_SQL = over_marts("""
SELECT trip_date, total_trips, total_revenue_usd FROM mart_daily_kpis
WHERE trip_date >= DATE '2024-01-01' AND trip_date < DATE '2024-02-01' ORDER BY trip_date
""")

PAYMENT_MIX_BY_BOROUGH_SQL = over_marts("""
SELECT pickup_borough, payment_method, total_trips,
       CASE WHEN tipped > 0 THEN CAST(tip_units AS DOUBLE) / total_trips END AS avg_tip_usd,
       CAST(total_trips AS DOUBLE) / sum(total_trips) OVER (PARTITION BY pickup_borough) AS trip_share
FROM (SELECT pickup_borough, payment_method,
             CAST(sum(total_trips) AS BIGINT) AS total_trips,
             sum(CAST(avg_tip_usd AS DECIMAL(18,2)) * total_trips) AS tip_units,
             count(avg_tip_usd) AS tipped
      FROM mart_payment_mix GROUP BY 1, 2) g
""")

PAYMENT_MIX_BY_HOUR_SQL = over_marts("""
SELECT pickup_hour, payment_method, total_trips,
       CAST(total_trips AS DOUBLE) / sum(total_trips) OVER (PARTITION BY pickup_hour) AS trip_share
FROM (SELECT pickup_hour, payment_method, CAST(sum(total_trips) AS BIGINT) AS total_trips
      FROM mart_payment_mix GROUP BY 1, 2) g
""")
