SELECT 'clean_trips' AS relation, 'view' AS kind, count(*) AS row_count,
       sum(fare_amount) AS control_total
FROM ${clean_trips}
UNION ALL
SELECT 'clean_trips_strict', 'view', count(*), sum(fare_amount) FROM ${clean_trips_strict}
UNION ALL
SELECT 'trips_with_hours', 'view', count(*), sum(fare_amount) FROM raw_trips
UNION ALL
SELECT 'daily_revenue', 'table', count(*), sum(total_revenue) FROM ${daily_revenue}
UNION ALL
SELECT 'long_trip_revenue', 'table', count(*), sum(long_trip_revenue) FROM ${long_trip_revenue}
UNION ALL
SELECT 'trip_date_dimension', 'table', count(*), NULL FROM ${trip_date_dimension}
UNION ALL
SELECT 'location_dimension', 'table', count(*), NULL FROM taxi_zones
UNION ALL
SELECT 'trip_fact', 'table', count(*), sum(fare_amount) FROM ${trip_fact}
UNION ALL
SELECT 'incremental_trip_fact', 'table', count(*), sum(fare_amount) FROM ${clean_trips}
