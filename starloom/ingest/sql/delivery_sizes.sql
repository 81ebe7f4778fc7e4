SELECT file_id, run_date, arrived_at, count(*) FILTER (line_text <> '') AS row_count
FROM trip_files
LEFT JOIN trip_lines USING (file_id)
GROUP BY ALL
