WITH earlier AS (
    SELECT trip_extracts.* REPLACE (next_run AS run_no)
    FROM trip_extracts
    JOIN ${extract_runs} AS runs USING (run_no)
    WHERE next_run IS NOT NULL
),
compared AS (
    SELECT run_no, trip_id,
           CASE
               WHEN a.trip_id IS NULL THEN 'insert'
               WHEN b.trip_id IS NULL THEN 'delete'
               ELSE 'update'
           END AS change_type,
           concat_ws(
               ',',
               if(a.pickup_datetime IS DISTINCT FROM b.pickup_datetime, 'pickup_datetime', NULL),
               if(a.dropoff_datetime IS DISTINCT FROM b.dropoff_datetime, 'dropoff_datetime', NULL),
               if(a.passenger_count IS DISTINCT FROM b.passenger_count, 'passenger_count', NULL),
               if(a.trip_distance IS DISTINCT FROM b.trip_distance, 'trip_distance', NULL),
               if(a.fare_amount IS DISTINCT FROM b.fare_amount, 'fare_amount', NULL),
               if(a.tip_amount IS DISTINCT FROM b.tip_amount, 'tip_amount', NULL),
               if(a.total_amount IS DISTINCT FROM b.total_amount, 'total_amount', NULL),
               if(
                   a.trip_duration_min IS DISTINCT FROM b.trip_duration_min,
                   'trip_duration_min',
                   NULL
               ),
               if(a.loaded_at IS DISTINCT FROM b.loaded_at, 'loaded_at', NULL)
           ) AS names,
           (b.loaded_at > a.loaded_at) IS NOT TRUE AS unannounced
    FROM earlier AS a
    FULL JOIN trip_extracts AS b USING (run_no, trip_id)
)
SELECT run_no, trip_id, change_type,
       if(change_type = 'update', names, NULL) AS changed_columns,
       if(change_type = 'update', unannounced, NULL) AS silent
FROM compared
WHERE change_type <> 'update' OR names <> ''
