WITH refreshed AS (
    SELECT * EXCLUDE (run_no, taken)
    FROM ${incremental_sources}
    WHERE run_no = (SELECT max(run_no) FROM trip_extracts)
)
SELECT coalesce(kept.trip_id, refreshed.trip_id) AS trip_id,
       CASE
           WHEN kept.trip_id IS NULL THEN 'missing'
           WHEN refreshed.trip_id IS NULL THEN 'orphaned'
           ELSE 'stale'
       END AS drift,
       kept.fare_amount AS stored_fare,
       kept.loaded_at AS stored_loaded_at,
       refreshed.fare_amount AS refreshed_fare,
       refreshed.loaded_at AS refreshed_loaded_at
FROM ${incremental_trip_fact} AS kept
FULL JOIN refreshed ON kept.trip_id = refreshed.trip_id
WHERE kept IS DISTINCT FROM refreshed
