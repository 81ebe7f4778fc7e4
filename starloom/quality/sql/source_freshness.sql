WITH ages AS (
    SELECT run_no, max(loaded_at) AS newest_loaded_at,
           epoch_us(started_at) - epoch_us(max(loaded_at)) AS micros
    FROM build_runs
    LEFT JOIN trip_extracts USING (run_no)
    GROUP BY run_no, started_at
)
SELECT run_no, newest_loaded_at, micros // 1000000 AS age_seconds,
       CASE
           WHEN micros IS NULL OR micros > 24 * 3600000000 THEN 'error'
           WHEN micros > 6 * 3600000000 THEN 'warn'
           ELSE 'pass'
       END AS status
FROM ages
