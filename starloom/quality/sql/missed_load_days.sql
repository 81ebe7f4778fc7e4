WITH posts AS (
    SELECT run_date FROM run_log WHERE status = 'LOADED'
    UNION SELECT min(run_date) - 1 FROM run_log
    UNION SELECT max(run_date) + 1 FROM run_log
),
gaps AS (
    SELECT run_date + 1 AS first_date, lead(run_date) OVER (ORDER BY run_date) - 1 AS last_date
    FROM posts
)
SELECT first_date, last_date,
       (last_date - first_date + 1)::INTEGER AS missed_days,
       (
           SELECT count(*) FROM run_log
           WHERE status = 'SKIPPED' AND run_date BETWEEN first_date AND last_date
       ) AS skipped_runs,
       (
           SELECT count(*) FROM raw_trips
           WHERE pickup_datetime::DATE + 1 BETWEEN first_date AND last_date
       ) AS waiting_trips
FROM gaps
WHERE first_date <= last_date
