SELECT id, run_date, status, created_at FROM run_log
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM run_log)
           + row_number() OVER (ORDER BY arrived_at, file_id),
       run_date,
       if(row_count >= 100, 'LOADED', 'SKIPPED'),
       arrived_at
FROM ${delivery_sizes}
