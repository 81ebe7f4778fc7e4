SELECT file_id,
       if(row_count >= 100, 'LOADED', 'SKIPPED') AS status,
       row_count AS rows_read,
       count(trip_id) AS rows_accepted,
       if(row_count >= 100, row_count - count(trip_id), 0) AS rows_rejected,
       count(*) FILTER (inserted) AS rows_inserted,
       count(*) FILTER (NOT inserted) AS rows_duplicate
FROM ${delivery_sizes} AS sizes
LEFT JOIN ${offered_trips} AS offered USING (file_id)
GROUP BY file_id, row_count
