WITH gaps AS (
    SELECT loaded_at AS last_loaded_at, lead(loaded_at) OVER (ORDER BY loaded_at) AS next_loaded_at
    FROM (SELECT DISTINCT loaded_at FROM raw_trips WHERE loaded_at IS NOT NULL)
)
SELECT *, date_sub('second', last_loaded_at, next_loaded_at) AS gap_seconds,
       if(next_loaded_at > last_loaded_at + INTERVAL 24 HOURS, 'error', 'warn') AS status
FROM gaps
WHERE next_loaded_at > last_loaded_at + INTERVAL 6 HOURS
