WITH declared AS (
    SELECT 'raw_trips' AS table_name, column_name, column_type FROM (DESCRIBE raw_trips)
    UNION ALL
    SELECT 'raw_orders', column_name, column_type FROM (DESCRIBE raw_orders)
),
cells AS (
    SELECT 'raw_trips' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
frequencies AS (
    SELECT table_name, column_name, value, count(cells.column_name) AS n,
           try_cast(if(column_type SIMILAR TO '.*(INT|DECIMAL).*', value, NULL) AS DECIMAL(38, 2))
               AS number
    FROM declared
    LEFT JOIN cells USING (table_name, column_name)
    GROUP BY table_name, column_name, column_type, value
)
SELECT table_name, column_name,
       sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       min(number) AS min_value,
       max(number) AS max_value
FROM frequencies
GROUP BY ALL
