"""Reference SQL (DuckDB dialect) for the text digests, over the marts of the
default period. DuckDB's ``format`` rounds like Python's format specs."""

from farebox.operators.marts_sql import over_marts

DAILY_ZONE_DIGEST_SQL = over_marts("""
SELECT trip_date,
       string_agg(line, chr(10) ORDER BY total_trips DESC, pickup_location_id) AS digest
FROM (
  SELECT trip_date, total_trips, pickup_location_id,
         '- ' || coalesce(pickup_zone, 'None') || ' (' || coalesce(pickup_borough, 'None') || '): '
           || format('{:,}', total_trips) || ' trips, avg fare $' || format('{:.2f}', avg_fare_usd)
           || ', avg duration ' || format('{:.1f}', avg_duration_minutes) || ' mins, revenue $'
           || format('{:,.2f}', total_revenue_usd) AS line,
         row_number() OVER (PARTITION BY trip_date ORDER BY total_trips DESC, pickup_location_id) AS rank
  FROM mart_trip_summary) r
WHERE rank <= 10
GROUP BY trip_date
""")

_REVENUE_LINE = (
    "'- ' || coalesce(pickup_zone, 'None') || ' (' || coalesce(pickup_borough, 'None') || '): $' "
    "|| format('{:,.2f}', total_revenue_usd) || ' revenue, ' "
    "|| format('{:,.0f}', CAST(total_trips AS DOUBLE)) || ' trips'"
)

_MONTH_ZONES = f"""
  SELECT month, string_agg(line, chr(10) ORDER BY rank) AS lines
  FROM (
    SELECT month, {_REVENUE_LINE} AS line,
           row_number() OVER (PARTITION BY month ORDER BY total_revenue_usd DESC,
                              pickup_zone NULLS LAST, pickup_borough NULLS LAST) AS rank
    FROM (SELECT strftime(trip_date, '%Y-%m') AS month, pickup_zone, pickup_borough,
                 CAST(sum(CAST(total_revenue_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue_usd,
                 sum(total_trips) AS total_trips
          FROM mart_trip_summary GROUP BY 1, 2, 3) g) r
  WHERE rank <= 10
  GROUP BY month
"""

_WEIGHTED = "CAST(sum(CAST({v} AS DECIMAL(18,4)) * total_trips) AS DOUBLE) / sum(total_trips)"

MONTHLY_KPI_DIGEST_SQL = over_marts(f"""
SELECT k.month,
       'Total trips: ' || format('{{:,.0f}}', CAST(k.total_trips AS DOUBLE)) || chr(10)
       || 'Total revenue: $' || format('{{:,.2f}}', k.total_revenue_usd) || chr(10)
       || 'Average fare: $' || format('{{:,.2f}}', k.avg_fare_usd) || chr(10)
       || 'Average trip duration: ' || format('{{:.1f}}', k.avg_duration_minutes) || ' minutes' || chr(10)
       || 'Airport trip share: ' || format('{{:.1f}}', k.airport_trip_share * 100) || '%' || chr(10) || chr(10)
       || 'Top revenue zones:' || coalesce(chr(10) || z.lines, '') AS digest
FROM (SELECT strftime(trip_date, '%Y-%m') AS month, sum(total_trips) AS total_trips,
             CAST(sum(CAST(total_revenue_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue_usd,
             {_WEIGHTED.format(v='avg_fare_usd')} AS avg_fare_usd,
             {_WEIGHTED.format(v='avg_duration_minutes')} AS avg_duration_minutes,
             {_WEIGHTED.format(v='airport_trip_share')} AS airport_trip_share
      FROM mart_daily_kpis GROUP BY 1) k
LEFT JOIN ({_MONTH_ZONES}) z ON z.month = k.month
""")

OVERALL_DIGEST_SQL = over_marts(f"""
SELECT 'Month summary: ' || format('{{:,.0f}}', CAST(k.total_trips AS DOUBLE)) || ' trips, $'
       || format('{{:,.2f}}', k.total_revenue_usd) || ' total revenue, avg fare $'
       || format('{{:,.2f}}', k.avg_fare_usd) || ', avg duration '
       || format('{{:.1f}}', k.avg_duration_minutes) || ' minutes.' || chr(10) || chr(10)
       || 'Top 5 zones by revenue:' || chr(10)
       || (SELECT string_agg(line, chr(10) ORDER BY rank)
           FROM (SELECT {_REVENUE_LINE} AS line,
                        row_number() OVER (ORDER BY total_revenue_usd DESC, pickup_zone NULLS LAST,
                                           pickup_borough NULLS LAST) AS rank
                 FROM (SELECT pickup_zone, pickup_borough,
                              CAST(sum(CAST(total_revenue_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue_usd,
                              sum(total_trips) AS total_trips
                       FROM mart_trip_summary GROUP BY 1, 2) g) r
           WHERE rank <= 5) AS digest
FROM (SELECT sum(total_trips) AS total_trips,
             CAST(sum(CAST(total_revenue_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue_usd,
             {_WEIGHTED.format(v='avg_fare_usd')} AS avg_fare_usd,
             {_WEIGHTED.format(v='avg_duration_minutes')} AS avg_duration_minutes
      FROM mart_daily_kpis) k
WHERE k.total_trips IS NOT NULL
""")
