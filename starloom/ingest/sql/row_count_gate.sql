WITH ruled AS (
    SELECT file_id, row_count,
           unnest([100, 1000, 1000, 1]) AS min_rows,
           unnest(['skip', 'skip', 'raise', 'raise']) AS on_fail
    FROM ${delivery_sizes}
)
SELECT file_id, min_rows, on_fail, row_count, if(row_count >= min_rows, 'pass', on_fail) AS outcome
FROM ruled
