-- The parsing records of the files that pass the gate, and whether the load inserts each.
SELECT parsed.*, arrived_at AS loaded_at,
       row_number() OVER (PARTITION BY trip_id ORDER BY arrived_at, file_id, line_no) = 1
           AND trip_id NOT IN (SELECT trip_id FROM raw_trips) AS inserted
FROM ${parse_trip_records} AS parsed
JOIN ${delivery_sizes} AS sizes USING (file_id)
WHERE row_count >= 100
